"""Input datasets for the built-in queries, each a Parquet file or directory at `<data_dir>/<name>.parquet`.

`data_dir` can also be a lakehouse root, whose Bronze and Silver tables are used when no export exists.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vigilake import schemas
from vigilake.operators.frames import union_all
from vigilake.sources.files import Folder, write_files
from vigilake.sources.lake import Lakehouse
from vigilake.sources.table import Table, file_stream_reader
from vigilake.topics import TOPICS, Topic

# Micro-batch size limit for streams that start with a large backlog. Files are read in no particular order.
MICRO_BATCH_BYTES = 256 * 2**30

SCHEMAS = {
    "wire_records": schemas.WIRE_SCHEMA,
    "bronze_records": schemas.BRONZE_SCHEMA,
    **{topic.name: topic.silver_schema for topic in TOPICS},
    "lake_files": schemas.FILE_LISTING_SCHEMA,
    "file_actions": schemas.FILE_ACTIONS_SCHEMA,
    "threat_ranges": schemas.THREAT_RANGES_SCHEMA,
}


def location(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def _find_fallback_tables(spark: SparkSession, data_dir: str, name: str) -> list[Table]:
    if Folder(spark, location(data_dir, name)).exists():
        return []
    lake = Lakehouse(spark, data_dir)
    silver_tables = [lake.silver(topic) for topic in TOPICS if topic.name == name]
    tables = map(lake.bronze, TOPICS) if name == "bronze_records" else silver_tables
    return [table for table in tables if table.exists()]


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    if tables := _find_fallback_tables(spark, data_dir, name):
        return union_all(table.read() for table in tables).select(*SCHEMAS[name].names)
    return spark.read.schema(SCHEMAS[name]).parquet(location(data_dir, name))


def read_silver(spark: SparkSession, data_dir: str) -> dict[Topic, DataFrame]:
    """Read the Silver table for each topic."""
    return {topic: read(spark, data_dir, topic.name) for topic in TOPICS}


def stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    batch_bytes: int | None = MICRO_BATCH_BYTES,
) -> DataFrame:
    """Stream a table in place, with no ordering guarantee. If `batch_bytes` is None, read it in one micro-batch."""
    if tables := _find_fallback_tables(spark, data_dir, name):
        return union_all(table.read_stream() for table in tables).select(
            *SCHEMAS[name].names
        )
    return stream_files(spark, location(data_dir, name), SCHEMAS[name], batch_bytes)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    batch_bytes: int | None = MICRO_BATCH_BYTES,
) -> DataFrame:
    """Stream a single Parquet file, or all existing and new files under a directory."""
    if not Folder(spark, path).exists():
        raise FileNotFoundError(path)
    # The file source accepts only directories and globs, so write the last path component as a glob.
    parent, separator, name = path.rstrip("/").rpartition("/")
    options = {} if batch_bytes is None else {"maxBytesPerTrigger": batch_bytes}
    return file_stream_reader(spark, schema).load(
        f"{parent}{separator}{{{name}}}", recursiveFileLookup=True, **options
    )


def write_by_topic(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a new directory, partitioned by topic, and read it back."""
    write_files(df, path, split_by="topic")
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
