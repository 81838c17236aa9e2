"""Registry of the predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vigilake.plans.cross_topic import queries as cross_topic
from vigilake.plans.firewall import queries as firewall
from vigilake.plans.gateway import queries as gateway
from vigilake.plans.gold import queries as gold
from vigilake.plans.ingestion import queries as ingestion
from vigilake.plans.layers import queries as layers
from vigilake.plans.learning import queries as learning
from vigilake.plans.logins import queries as logins
from vigilake.plans.maintenance import queries as maintenance
from vigilake.plans.quality import queries as quality
from vigilake.plans.reports import queries as reports

Query = Callable[[SparkSession, str], DataFrame]
AREAS = (
    layers,
    gold,
    reports,
    maintenance,
    quality,
    ingestion,
    logins,
    firewall,
    gateway,
    cross_topic,
    learning,
)


def all_queries() -> dict[str, Query]:
    """Return the public query functions of all areas, keyed by name."""
    return {
        name: member
        for module in AREAS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
