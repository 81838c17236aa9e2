"""Layout of lakehouse tables and checkpoints under a root directory."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from vigilake import schemas
from vigilake.sources.files import FORMATS
from vigilake.sources.jdbc import Database, JdbcTable
from vigilake.sources.scratch import create_scratch_folder
from vigilake.sources.table import Table
from vigilake.topics import Topic


@dataclass(frozen=True)
class Lakehouse:
    """Provides access to the tables and checkpoints under `root`.

    Serving and report tables are stored in `database` if configured, and otherwise under `<root>/serving`.
    Both streaming and batch jobs write tables in `storage_format`.
    """

    spark: SparkSession
    root: str
    database: Database | None = None
    storage_format: str = "parquet"

    def __post_init__(self):
        if self.storage_format not in FORMATS:
            raise ValueError(
                f"unknown storage format {self.storage_format!r}; choose from {', '.join(FORMATS)}"
            )

    @classmethod
    def scratch(
        cls, spark: SparkSession, storage_format: str = "parquet"
    ) -> "Lakehouse":
        """Create an empty lakehouse in shared scratch storage that lasts until the application exits."""
        return cls(spark, create_scratch_folder(spark), storage_format=storage_format)

    def table(
        self,
        name: str,
        schema: StructType | None = None,
        split_by: str | None = None,
        by_hour: bool = False,
    ) -> Table:
        return Table(
            self.spark,
            f"{self.root}/{name}",
            schema,
            split_by,
            by_hour,
            self.storage_format,
        )

    def bronze(self, topic: Topic) -> Table:
        return self.table(
            f"bronze/{topic.name}",
            schemas.BRONZE_SCHEMA,
            split_by="ingestion_timestamp",
        )

    def silver(self, topic: Topic) -> Table:
        return self.table(
            f"silver/{topic.name}", topic.silver_schema, split_by="ingestion_timestamp"
        )

    def payload(self, topic: Topic) -> StructType:
        """Return the current payload schema of the topic's Silver table, which reprocessing may have changed."""
        return self.silver(topic).schema()[len(schemas.ARRIVAL_SCHEMA) :]

    def gold(self, topic: Topic) -> Table:
        return self.table(f"gold/{topic.metric}_metrics", topic.gold_schema)

    def maintained(self, topic: Topic) -> dict[str, Table]:
        """Return the tables subject to compaction and retention, keyed by layer in processing order."""
        return {"bronze": self.bronze(topic), "silver": self.silver(topic)}

    def layers(self, topic: Topic) -> dict[str, Table]:
        return {**self.maintained(topic), "gold": self.gold(topic)}

    def serving(self, topic: Topic) -> Table | JdbcTable:
        return self._served(topic.serving_table, topic.gold_schema)

    def report(self, topic: Topic) -> Table | JdbcTable:
        return self._served(topic.report_table, topic.report_schema)

    def _served(self, name: str, schema: StructType) -> Table | JdbcTable:
        if self.database is None:
            return self.table(f"serving/{name}", schema)
        return JdbcTable(self.spark, self.database, name)

    def checkpoint(self, stream_name: str) -> str:
        return f"{self.root}/checkpoints/{stream_name}"
