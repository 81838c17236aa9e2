"""Reference SQL for validating query results against DuckDB."""

import inspect
from collections.abc import Callable
from pathlib import Path
from string import Template

# Macros that SQL statements reference as `$name`.
_SQL_MACROS = {
    "arrival": "timezone('UTC', kafka_timestamp) AS sent, timezone('UTC', ingestion_timestamp) AS landed",
    "event_time": r"""
        CASE WHEN regexp_full_match(
            "timestamp", ' *\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d{1,6})?)?)?(Z|[+-]\d\d:\d\d)? *'
        ) THEN
            try_cast(regexp_extract("timestamp", '\d{4}-\d\d-\d\d([T ][\d:.]+)?') AS TIMESTAMP)
            - coalesce(try_cast(regexp_extract("timestamp", '\+(\d\d:\d\d)', 1) AS INTERVAL), INTERVAL 0 HOUR)
            + coalesce(try_cast(regexp_extract("timestamp", '-(\d\d:\d\d)', 1) AS INTERVAL), INTERVAL 0 HOUR)
        END AS event_time""",
    "window_start": "date_trunc('minute', event_time) - to_minutes(unnest(range(5))) AS window_start",
    # Matches a JSON fragment with no braces outside string literals.
    "flat": r"""[^{}"]|"(?:[^"\\]|\\.)*["]""",
    "ipv4": r"(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]\d|\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]\d|\d)",
}


def with_shared_views(select_sql: str) -> str:
    """Prepend the views in `shared_views.sql` to a DuckDB query and expand its `$name` macros."""
    views_sql = Path(__file__).with_name("shared_views.sql").read_text(encoding="utf-8")
    return Template(f"{views_sql}\nSELECT * FROM (\n{select_sql}\n)").substitute(
        _SQL_MACROS
    )


def expected_sql(query: Callable) -> str | None:
    """Return the query's naive DuckDB reference SQL, or None if its result cannot be specified in SQL."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return (
        with_shared_views(path.read_text(encoding="utf-8")) if path.exists() else None
    )
