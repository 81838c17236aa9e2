"""The hourly job: validate Bronze and, only if it passes, compact the topic's tables and refresh Gold."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from vigilake.analytics.quality import MAX_MALFORMED_PERCENT, topic_quality
from vigilake.concurrency import run_concurrently
from vigilake.jobs.compaction import compact_topic
from vigilake.jobs.rebuild import refresh_gold
from vigilake.sources.lake import Lakehouse
from vigilake.topics import TOPICS, Topic


class ValidationResult(NamedTuple):
    topic: str
    bronze_rows: int
    malformed_rows: int
    status: str

    @property
    def passed(self) -> bool:
        return self.status == "passed"


def maintain_topic(
    lake: Lakehouse,
    topic: Topic,
    max_percent: float = MAX_MALFORMED_PERCENT,
    since: date | None = None,
) -> ValidationResult:
    """Validate, compact and refresh a topic. If it has no rows or too many malformed rows, only report the result."""
    quality = topic_quality(
        lake.bronze(topic).read(since), topic, max_percent=max_percent
    ).first()
    validation = ValidationResult(
        topic.name, quality.row_count, quality.malformed_rows, quality.status
    )
    if validation.passed:
        compact_topic(lake, topic)
        refresh_gold(lake, topic)
    return validation


def run_hourly(
    lake: Lakehouse,
    topics: Sequence[Topic] = TOPICS,
    max_percent: float = MAX_MALFORMED_PERCENT,
    since: date | None = None,
) -> list[ValidationResult]:
    """Run maintenance for each topic independently. The job is safe to rerun.

    `since` limits validation to rows ingested on or after that date, so a long clean history cannot mask new errors.
    """
    return run_concurrently(
        lake.spark,
        lambda topic: maintain_topic(lake, topic, max_percent, since),
        topics,
    )
