"""Spark session creation and default configuration tuned for the jobs."""

import os
import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

WRITE_SETTINGS = {
    # Unlike the default INT96, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Each task writes to only a few partitions. Concurrent writers avoid sorting its rows by partition column.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}

DEFAULTS = {
    **WRITE_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if this adds a shuffle for the downstream operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the call site of every Column takes longer than running a small micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Number of active `preferring` contexts using each setting, keyed by (session ID, config key).
_setting_ref_counts: Counter[tuple[str, str]] = Counter()
_ref_counts_lock = threading.Lock()


def object_store_settings(environment: Mapping[str, str]) -> dict[str, str]:
    """Return the settings that point `s3a://` paths at the S3-compatible store in `AWS_ENDPOINT_URL`, if set.

    Credentials are left out of the Spark config because S3A reads the standard AWS environment variables.
    """
    endpoint = environment.get("AWS_ENDPOINT_URL")
    if not endpoint:
        return {}
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": "true",
    }


def get_spark(
    app_name: str = "vigilake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Configure the master, memory and connector jars via `spark-submit` or `settings`."""
    config = {**DEFAULTS, **object_store_settings(os.environ), **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings` as defaults, without overriding values explicitly set on the session.

    Concurrent jobs share a session, so each setting is reference-counted and unset when its last user exits.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _ref_counts_lock:
        managed_keys = [
            key
            for key in settings
            if (session_id, key) in _setting_ref_counts
            or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, settings[key])
            _setting_ref_counts[session_id, key] += 1
    try:
        yield
    finally:
        with _ref_counts_lock:
            for key in managed_keys:
                _setting_ref_counts[session_id, key] -= 1
                if not _setting_ref_counts[session_id, key]:
                    del _setting_ref_counts[session_id, key]
                    spark.conf.unset(key)
