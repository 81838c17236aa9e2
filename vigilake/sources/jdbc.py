"""Serving and report tables in a relational database.

Executors load rows into a staging table in parallel. A single transaction then copies them into the target
table that dashboards read and records the batch ID. Readers never see a partial write, and neither task
retries nor replayed micro-batches create duplicate rows.
"""

from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField

from vigilake.operators.frames import create_local_df
from vigilake.schemas import LONG, TEXT, schema
from vigilake.sources.scratch import cached
from vigilake.sources.versions import BatchId

_LEDGER_SCHEMA = schema(source=TEXT, number=LONG)
_MAX_LOAD_ATTEMPTS = 3

# Spark's `numPartitions` option, which caps the number of concurrent JDBC connections.
_MAX_CONNECTIONS = 32


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. `properties` are Spark JDBC options, such as `user` and `password`."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)


class JdbcTable:
    """A database table with the same write interface as a lakehouse table, created on first write."""

    def __init__(self, spark: SparkSession, database: Database, name: str):
        self.spark = spark
        self.name = name
        self._url = database.url
        self._properties = dict(database.properties)
        self._ledger = f"{name}_deliveries"
        self._quote = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            database.url
        ).quoteIdentifier

    def read(self) -> DataFrame:
        """Read the table in parallel, range-partitioned on its first column (a timestamp or date)."""
        reader = self.spark.read.format("jdbc").options(
            url=self._url, dbtable=self.name, **self._properties
        )
        table_df = reader.load()
        partition_col = self._quote(table_df.columns[0])
        bounds_query = f"(SELECT MIN({partition_col}) AS low, MAX({partition_col}) AS high FROM {self.name}) extent"
        bounds_df = self.spark.read.jdbc(
            self._url, bounds_query, properties=self._properties
        )
        lower, upper = bounds_df.select(
            *[col(name).cast("string") for name in bounds_df.columns]
        ).first()
        if lower == upper:
            return table_df
        num_partitions = min(
            _MAX_CONNECTIONS, self.spark.sparkContext.defaultParallelism
        )
        return reader.load(
            partitionColumn=table_df.columns[0],
            lowerBound=lower,
            upperBound=upper,
            numPartitions=num_partitions,
        )

    def append(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        self._deliver(df, batch_id, replacing=None)

    def replace(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        self._deliver(df, batch_id, replacing="1 = 1")

    def upsert(
        self, df: DataFrame, keys: Sequence[str], batch_id: BatchId | None = None
    ) -> None:
        """Upsert `df` on `keys`. Only string keys may be null, and they are compared with null-safe equality.

        The non-string keys are indexed. If there are no string keys, the index is unique, so the database
        prevents concurrent runs from inserting duplicate keys.
        """
        match_condition = " AND ".join(
            self._equals_staged(df.schema[key]) for key in keys
        )
        self._write(df.limit(0), self.name, "ignore")
        if index_columns := [key for key in keys if df.schema[key].dataType != TEXT]:
            self._ensure_index(index_columns, is_unique=len(index_columns) == len(keys))
        self._deliver(
            df,
            batch_id,
            replacing=f"EXISTS (SELECT 1 FROM {{staging}} staged WHERE {match_condition})",
        )

    def _ensure_index(self, columns: Sequence[str], is_unique: bool) -> None:
        with closing(self._connect()) as connection:
            metadata = connection.getMetaData()
            index = f"{self.name}_key"
            stored_name = (
                self.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else self.name
            )
            with closing(
                metadata.getIndexInfo(
                    None, connection.getSchema(), stored_name, False, True
                )
            ) as indexes:
                while indexes.next():
                    if (indexes.getString("INDEX_NAME") or "").lower() == index.lower():
                        return
            index_type = "UNIQUE INDEX" if is_unique else "INDEX"
            _execute(
                connection,
                f"CREATE {index_type} {index} ON {self.name} ({', '.join(map(self._quote, columns))})",
            )

    def _equals_staged(self, key: StructField) -> str:
        source, target = (
            f"{table}.{self._quote(key.name)}" for table in ("staged", self.name)
        )
        if key.dataType != TEXT:
            return f"{source} = {target}"
        if self._url.startswith("jdbc:derby:"):
            # Spark stores strings as CLOB in Derby. CLOBs are not comparable, so cast to the maximum-length VARCHAR.
            source, target = (
                f"CAST({column} AS VARCHAR(32672))" for column in (source, target)
            )
        # The first condition allows a hash join; the second distinguishes null from the empty string.
        return f"COALESCE({source}, '') = COALESCE({target}, '') AND ({source} = {target} OR {source} IS NULL AND {target} IS NULL)"

    def _deliver(
        self, df: DataFrame, batch_id: BatchId | None, replacing: str | None
    ) -> None:
        """Delete the rows matching the `replacing` predicate and insert `df` in a single transaction."""
        self._write(df.limit(0), self.name, "ignore")
        empty_ledger_df = create_local_df(self.spark, [], _LEDGER_SCHEMA)
        self._write(
            empty_ledger_df,
            self._ledger,
            "ignore",
            createTableColumnTypes="source VARCHAR(255)",
        )
        staging_table = f"{self.name}_{uuid4().hex[:12]}"
        columns = ", ".join(map(self._quote, df.columns))
        with closing(self._connect()) as connection:
            if batch_id is not None and self._is_noted(connection, batch_id):
                return
            self._write(df.limit(0), staging_table, "error")
            try:
                self._load(connection, df, staging_table)
                connection.setAutoCommit(False)
                if replacing is not None:
                    _execute(
                        connection,
                        f"DELETE FROM {self.name} WHERE {replacing.format(staging=staging_table)}",
                    )
                _execute(
                    connection,
                    f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging_table}",
                )
                if batch_id is not None:
                    self._note(connection, batch_id)
                connection.commit()
            finally:
                if not connection.getAutoCommit():
                    connection.rollback()
                    connection.setAutoCommit(True)
                _execute(connection, f"DROP TABLE {staging_table}")

    def _load(self, connection, df: DataFrame, staging_table: str) -> None:
        """Load the staging table, clearing it and retrying on a row count mismatch.

        A task lost just after it commits is retried by Spark, which duplicates its rows.
        """
        with cached(df):
            expected_count = df.count()
            for _ in range(_MAX_LOAD_ATTEMPTS):
                self._write(df, staging_table, "append")
                if _count(connection, staging_table) == expected_count:
                    return
                _execute(connection, f"DELETE FROM {staging_table}")
        raise RuntimeError(
            f"could not load exactly {expected_count} rows for {self.name}"
        )

    def _is_noted(self, connection, batch_id: BatchId) -> bool:
        predicate = f"{self._quote('source')} = ? AND {self._quote('number')} >= ?"
        return _count(connection, f"{self._ledger} WHERE {predicate}", *batch_id) > 0

    def _note(self, connection, batch_id: BatchId) -> None:
        _execute(
            connection,
            f"DELETE FROM {self._ledger} WHERE {self._quote('source')} = ?",
            batch_id.source,
        )
        _execute(connection, f"INSERT INTO {self._ledger} VALUES (?, ?)", *batch_id)

    def _write(self, df: DataFrame, table: str, mode: str, **options: str) -> None:
        properties = {
            "numPartitions": str(_MAX_CONNECTIONS),
            **self._properties,
            **options,
        }
        df.write.jdbc(self._url, table, mode, properties)

    def _connect(self):
        properties = self.spark._jvm.java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        return self.spark._jvm.java.sql.DriverManager.getConnection(
            self._url, properties
        )


def _prepare_statement(connection, sql: str, params: Sequence):
    statement = connection.prepareStatement(sql)
    for position, value in enumerate(params, start=1):
        statement.setObject(position, value)
    return closing(statement)


def _execute(connection, sql: str, *params) -> None:
    with _prepare_statement(connection, sql, params) as statement:
        statement.executeUpdate()


def _count(connection, from_clause: str, *params) -> int:
    with _prepare_statement(
        connection, f"SELECT COUNT(*) FROM {from_clause}", params
    ) as statement:
        result = statement.executeQuery()
        result.next()
        return result.getLong(1)
