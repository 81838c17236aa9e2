"""Log topic definitions. All topic-specific configuration lives here so the jobs stay generic."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from vigilake import schemas
from vigilake.schemas import DATE, LONG, TEXT, TIME, schema


@dataclass(frozen=True)
class Topic:
    """Configuration for one type of log message and the tables derived from it.

    Attributes:
        name: Name of the broker topic and of its Bronze and Silver tables.
        payload: Schema of the message payload.
        outcome: Column holding the result of the login, connection or request.
        bad_when: SQL predicate on the outcome column that identifies bad events.
        good_when: SQL predicate that identifies good events. A row may match neither predicate.
        keys: Grouping keys for bad event counts in Gold; the source IP column comes first.
        lateness_minutes: Watermark delay for the bounded-state streams.
        metric: Base name for the Gold table and its checkpoint.
        count_column: Name of the count column in Gold.
        serving_table: Name of the table that dashboards read.
        report_table: Name of the daily summary table.
        report_total: Name of the total column in the daily summary table.
    """

    name: str
    payload: StructType
    outcome: str
    bad_when: str
    good_when: str
    keys: tuple[str, ...]
    lateness_minutes: int
    metric: str
    count_column: str
    serving_table: str
    report_table: str
    report_total: str

    @property
    def address(self) -> str:
        """Name of the source IP column."""
        return self.keys[0]

    @property
    def is_bad(self) -> Column:
        return expr(self.bad_when)

    @property
    def is_good(self) -> Column:
        return expr(self.good_when)

    @property
    def silver_schema(self) -> StructType:
        return StructType([*schemas.ARRIVAL_SCHEMA, *self.payload])

    @property
    def gold_schema(self) -> StructType:
        key_fields = dict.fromkeys(self.keys, TEXT)
        return schema(
            window_start=TIME,
            window_end=TIME,
            **key_fields,
            **{self.count_column: LONG},
        )

    @property
    def report_schema(self) -> StructType:
        return schema(report_date=DATE, **{self.report_total: LONG}, top_ip=TEXT)


# Predicates, watermark delays and names for the three topics. Dashboards depend on these table and column names.
AUTH = Topic(
    name="auth_logs",
    payload=schemas.AUTH_PAYLOAD_SCHEMA,
    outcome="status",
    bad_when="status = 'failed'",
    good_when="status = 'success'",
    keys=("source_ip",),
    lateness_minutes=10,
    metric="brute_force",
    count_column="failed_attempts",
    serving_table="auth_realtime_metrics",
    report_table="daily_auth",
    report_total="total_attempts",
)
FIREWALL = Topic(
    name="firewall_events",
    payload=schemas.FIREWALL_PAYLOAD_SCHEMA,
    outcome="action",
    bad_when="action = 'blocked'",
    good_when="action = 'allowed'",
    keys=("source_ip", "threat_level"),
    lateness_minutes=5,
    metric="firewall_blocked",
    count_column="blocked_connections",
    serving_table="firewall_realtime_metrics",
    report_table="daily_firewall",
    report_total="total_blocks",
)
API = Topic(
    name="api_gateway_logs",
    payload=schemas.API_PAYLOAD_SCHEMA,
    outcome="status",
    bad_when="status >= 400",
    good_when="status IN (200, 201)",
    keys=("client_ip", "endpoint"),
    lateness_minutes=5,
    metric="api_error",
    count_column="error_count",
    serving_table="api_realtime_metrics",
    report_table="daily_api",
    report_total="total_errors",
)
TOPICS = (AUTH, FIREWALL, API)


def get_topic(name: str) -> Topic:
    """Return the topic with this exact name, or raise `ValueError` if there is none."""
    for topic in TOPICS:
        if topic.name == name:
            return topic
    raise ValueError(
        f"unknown topic {name!r}; choose from {', '.join(topic.name for topic in TOPICS)}"
    )
