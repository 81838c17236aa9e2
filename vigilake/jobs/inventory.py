"""Spark-based listing of a table's files in storage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_extract

from vigilake.sources.table import BATCH_COLUMN, LANDING_DIR, Table

# Captures a data file's folder relative to the table root. Files elsewhere are not managed by the table.
_FOLDER_PATTERN = (
    rf"/(data/[0-9a-f]{{32}}(?:/\w+=[^/]+)?|{LANDING_DIR}/{BATCH_COLUMN}=\d+)/[^/]+\z"
)


def list_data_files(table: Table, folders: Sequence[str] = ("",)) -> DataFrame:
    """List the `path`, `folder`, `size_bytes` and `modified_at` of data files in `folders` without opening them.

    By default, all of the table's data files are listed, including unreferenced ones.
    """
    table.folder.ensure("")
    file_glob = f"*.{{{table.storage_format},{table.storage_format}.gz}}"
    listing_df = table.spark.read.format("binaryFile").load(
        [table.folder / name for name in folders],
        recursiveFileLookup=True,
        pathGlobFilter=file_glob,
    )
    files_df = listing_df.select(
        "path",
        regexp_extract("path", _FOLDER_PATTERN, 1).alias("folder"),
        col("length").alias("size_bytes"),
        col("modificationTime").alias("modified_at"),
    )
    return files_df.filter(col("folder") != "")


def stored_folders(files_df: DataFrame) -> DataFrame:
    """Aggregate `list_data_files` by `folder`, the unit of compaction and retention, adding its streaming `batch`."""
    return files_df.groupBy("folder").agg(
        regexp_extract("folder", rf"{BATCH_COLUMN}=(\d+)", 1)
        .try_cast("long")
        .alias("batch"),
        count("*").alias("files"),
        F.sum("size_bytes").alias("size_bytes"),
        F.max("modified_at").alias("modified_at"),
    )
