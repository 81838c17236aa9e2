"""Convert to and from Kafka records, and deduplicate Bronze rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    current_timestamp,
    lit,
    make_valid_utf8,
    pmod,
    shiftright,
    struct,
    to_json,
)

from vigilake.operators.skew import Lookup
from vigilake.sources.scratch import materialize
from vigilake.topics import Topic

PARTITION_KEY = ("topic", "partition")
RECORD_ID = (*PARTITION_KEY, "offset")

# A bitmap word has one bit for each of 2^6 consecutive offsets; an offset range covers 2^10 offsets.
_WORD_BITS = 6
_OFFSET_RANGE_BITS = 10


def filter_by_topic(records_df: DataFrame, topic: Topic) -> DataFrame:
    return records_df.filter(col("topic") == topic.name)


def to_bronze(records_df: DataFrame, ingestion_time: Column | None = None) -> DataFrame:
    """Decode Kafka records into Bronze rows, replacing invalid UTF-8 with U+FFFD.

    `ingestion_time` defaults to the current timestamp.
    """
    return records_df.select(
        make_valid_utf8(col("key").cast("string")).alias("key"),
        make_valid_utf8(col("value").cast("string")).alias("raw_json"),
        *RECORD_ID,
        col("timestamp").alias("kafka_timestamp"),
        (current_timestamp() if ingestion_time is None else ingestion_time).alias(
            "ingestion_timestamp"
        ),
    )


def to_messages(silver_df: DataFrame, topic: Topic) -> DataFrame:
    """Serialize Silver rows as Kafka messages whose JSON payload round-trips exactly."""
    payload = to_json(struct(*topic.payload.names), {"ignoreNullFields": "false"})
    return silver_df.select(
        lit(topic.name).alias("topic"),
        lit(None).cast("binary").alias("key"),
        payload.cast("binary").alias("value"),
        col("kafka_timestamp").alias("timestamp"),
    )


def aggregate_offset_bitmaps(bronze_df: DataFrame) -> DataFrame:
    """Return the row count, distinct offset count and min/max offset per partition and 64-offset bitmap `word`.

    Bitmaps give an exact distinct count while shuffling one row per word instead of one per record.
    """
    offset_bit = call_function(
        "shiftleft", lit(1).cast("long"), pmod("offset", lit(2**_WORD_BITS)).cast("int")
    )
    return bronze_df.groupBy(
        *PARTITION_KEY, shiftright("offset", _WORD_BITS).alias("word")
    ).agg(
        count("*").alias("rows"),
        bit_count(bit_or(offset_bit)).alias("offsets"),
        F.min("offset").alias("lowest"),
        F.max("offset").alias("highest"),
    )


def split_by_duplicate_ranges(bronze_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split Bronze into rows known to be unique and rows in offset ranges that contain duplicates.

    A restarted consumer replays contiguous offsets, so the first DataFrame holds nearly all of Bronze. It
    needs no shuffle as long as the list of affected ranges is small enough to broadcast.
    """
    duplicates_df = aggregate_offset_bitmaps(bronze_df).filter(
        col("rows") > col("offsets")
    )
    ranges_df = duplicates_df.select(
        *PARTITION_KEY, shiftright("lowest", _OFFSET_RANGE_BITS).alias("stretch")
    ).distinct()
    lookup = Lookup(materialize(ranges_df), ranges_df.columns)
    keyed_df = bronze_df.withColumn("stretch", shiftright("offset", _OFFSET_RANGE_BITS))
    return lookup.join(keyed_df, "left_anti").drop("stretch"), lookup.join(
        keyed_df, "left_semi"
    ).drop("stretch")


def deduplicate_records(bronze_df: DataFrame) -> DataFrame:
    """Keep the earliest row for each Kafka record and add its ingestion count as `landings`."""
    unique_df, candidates_df = split_by_duplicate_ranges(bronze_df)
    record = struct("ingestion_timestamp", "kafka_timestamp", "key", "raw_json")
    deduped_df = candidates_df.groupBy(*RECORD_ID).agg(
        F.min(record).alias("first"), count("*").alias("landings")
    )
    return unique_df.withColumn("landings", lit(1)).unionByName(
        deduped_df.select(*RECORD_ID, "first.*", "landings")
    )
