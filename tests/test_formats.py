import gzip
import json

import pytest
from pyspark.sql.functions import lit, nullif, timestamp_micros, unix_micros

from tests.builders import at, make_event, make_df
from tests.comparison import assert_same_rows, collect_rows
from tests.test_maintenance import LakeFeeder, list_files, utc_now_plus
from vigilake.cli import main
from vigilake.jobs.compaction import compact_topic
from vigilake.jobs.inventory import list_data_files
from vigilake.jobs.migration import copy_table, describe_rows
from vigilake.jobs.reconcile import layer_counts
from vigilake.jobs.retention import vacuum_topic
from vigilake.plans.catalog import all_queries
from vigilake.sources.files import FORMATS
from vigilake.sources.lake import Lakehouse
from vigilake.sources.table import Table
from vigilake.streaming.medallion import LAYERS
from vigilake.topics import AUTH, FIREWALL

# Synthetic names that exercise serialization edge cases in each storage format.
NAMES = [None, "", " ", "null", 'a\n"b"\t\\', "é😀", "é😀"]
CONNECTIONS = [
    make_event(at(microseconds=1), rule_name=name, bytes_transferred=2**63 - 1)
    for name in NAMES
]


@pytest.mark.parametrize("storage_format", ["orc", "json"])
def test_streams_and_maintenance_work_in_every_format(spark, tmp_path, storage_format):
    lake = Lakehouse(spark, str(tmp_path / "lake"), storage_format=storage_format)
    feed = LakeFeeder(lake, tmp_path)
    feed()
    compact_topic(lake, AUTH)
    assert (
        vacuum_topic(lake, AUTH, utc_now_plus(hours=169))["silver"].deleted_files == 1
    )
    feed(LAYERS)
    assert collect_rows(layer_counts(lake, [AUTH])) == [(AUTH.name, 4, 4, 5, 20)]
    assert ".parquet" not in {path.suffix for path in list_files(lake.root)}
    with pytest.raises(ValueError, match=f"stored as {storage_format}"):
        Lakehouse(spark, lake.root).silver(AUTH).read()


def test_rejects_unknown_format(spark, tmp_path):
    with pytest.raises(ValueError, match="choose from"):
        Lakehouse(spark, str(tmp_path), storage_format="tablets")


@pytest.mark.parametrize("storage_format", ["orc", "json"])
def test_migrated_table_is_readable_with_plain_spark(
    spark, lake, tmp_path, storage_format
):
    lake.silver(FIREWALL).append(
        make_df(spark, [*CONNECTIONS, make_event(at(days=3))], FIREWALL.silver_schema)
    )
    files_before = list_files(lake.root)
    command = ["migrate", lake.root, str(tmp_path / "new"), storage_format]
    assert [main(command), main(command)] == [0, 1] and list_files(
        lake.root
    ) == files_before
    migrated_df = spark.read.load(
        f"{tmp_path}/new/silver/{FIREWALL.name}", storage_format, FIREWALL.silver_schema
    )
    assert_same_rows(
        migrated_df.select(*FIREWALL.silver_schema.names), lake.silver(FIREWALL).read()
    )


def test_json_copy_is_gzip_compressed(spark, lake, tmp_path):
    source = lake.table("rules")
    target = Lakehouse(spark, str(tmp_path / "new"), storage_format="json").table(
        "rules"
    )
    source.append(
        spark.range(0, 5000, 1, 1).selectExpr(
            "id", "concat('rule ', id % 7) AS rule_name"
        )
    )
    copy_table(source, target)
    (compressed,) = (path.read_bytes() for path in (tmp_path / "new").rglob("part-*"))
    decompressed = gzip.decompress(compressed)
    assert sorted(json.loads(line)["id"] for line in decompressed.splitlines()) == list(
        range(5000)
    )
    assert len(compressed) < len(decompressed) / 5


def test_plain_and_compressed_json_files_are_read_and_listed_together(
    spark, tmp_path, monkeypatch
):
    table = Lakehouse(spark, str(tmp_path), storage_format="json").table("numbers")
    table.append(spark.range(0, 2, 1, 1))
    monkeypatch.setitem(FORMATS["json"], "compression", "none")
    table.append(spark.range(2, 4, 1, 1))
    assert_same_rows(table.read(), spark.range(4))
    assert sorted(
        path.rpartition(".")[2]
        for (path,) in collect_rows(list_data_files(table).select("path"))
    ) == ["gz", "json"]


def test_mismatched_copy_is_not_published(spark, lake, monkeypatch):
    source = lake.silver(FIREWALL)
    target = lake.table("copy")
    source.append(make_df(spark, CONNECTIONS, FIREWALL.silver_schema))
    stage = target.stage
    empty_to_null = nullif("rule_name", lit(""))
    monkeypatch.setattr(
        target, "stage", lambda df: stage(df.withColumn("rule_name", empty_to_null))
    )
    with pytest.raises(RuntimeError, match="differs"):
        copy_table(source, target)
    assert not target.exists()


def test_copy_is_verified_and_profiled_in_one_read(spark, data_dirs, monkeypatch):
    read_folders = Table.read_folders
    formats_read = []

    def spy_read_folders(table, *args):
        formats_read.append(table.storage_format)
        return read_folders(table, *args)

    monkeypatch.setattr(Table, "read_folders", spy_read_folders)
    report = collect_rows(
        all_queries()["lake_format_migration"](spark, data_dirs["awkward"])
    )
    # Each of the nine ORC tables is read a second time as the source of the JSON copy.
    assert (len(report), formats_read.count("orc"), formats_read.count("json")) == (
        27,
        18,
        9,
    )


@pytest.mark.parametrize("storage_format", ["orc", "json"])
@pytest.mark.parametrize(
    ("stored", "counts"),
    [([], (0, 0)), ([{}, {}], (2, 1)), (CONNECTIONS[:3] * 2, (6, 3))],
)
def test_copy_stats_match_target_table(
    spark, lake, tmp_path, storage_format, stored, counts
):
    source = lake.silver(FIREWALL)
    target_lake = Lakehouse(spark, str(tmp_path / "new"), storage_format=storage_format)
    source.append(make_df(spark, stored, FIREWALL.silver_schema))
    stats = copy_table(
        source, target_lake.silver(FIREWALL), describe_rows(source.read()).toArrow()
    )
    assert collect_rows(stats.select(["row_count", "distinct_rows"])) == [counts]
    assert_same_rows(stats, describe_rows(target_lake.silver(FIREWALL).read()))
    assert_same_rows(
        stats.select(["row_count", "checksum"]),
        copy_table(source, target_lake.table("undescribed")),
    )


def test_copy_with_different_duplicates_than_profiled_source_is_not_published(
    spark, lake, monkeypatch
):
    def make_firewall_df(rule_names):
        return make_df(
            spark,
            [make_event(at(), rule_name=name) for name in rule_names],
            FIREWALL.silver_schema,
        )

    source = lake.silver(FIREWALL)
    target = lake.table("copy")
    source.append(make_firewall_df("aab"))
    stage = target.stage
    monkeypatch.setattr(target, "stage", lambda _: stage(make_firewall_df("abb")))
    with pytest.raises(RuntimeError, match="differs"):
        copy_table(source, target, describe_rows(source.read()).toArrow())
    assert not target.exists()


def test_copy_stats_preserve_timestamp_beyond_year_9999(spark, lake):
    source = lake.table("windows")
    micros = 253_402_300_800_000_001
    source.append(
        spark.range(1).select(
            lit("last").alias("name"), timestamp_micros(lit(micros)).alias("end")
        )
    )
    stats = copy_table(
        source, lake.table("copy"), describe_rows(source.read()).toArrow()
    )
    assert collect_rows(
        spark.createDataFrame(stats).select(unix_micros("latest_time"))
    ) == [(micros,)]
