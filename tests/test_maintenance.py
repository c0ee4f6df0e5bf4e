import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from helpers import data_dir, rows
from pluvio.operators import maintenance as M
from pluvio.plans import compaction
from pluvio.schemas import DATA_FILES, TABLE_VERSIONS, VERSION_FILES
from pluvio.session import shared_dir
from pluvio.sources import storage
from pluvio.sources.tables import read_observations, read_table

NOW = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def ago(days):
    return NOW - dt.timedelta(days=days)


def test_expiry_keeps_current_and_ignores_unpublished(spark):
    versions = spark.createDataFrame(
        [
            ("s.t", 1, ago(20), "v1", True),
            ("s.t", 2, ago(10), "v2", True),
            ("s.t", 3, ago(7), "v3", True),
            ("s.t", 4, ago(1), "v4", True),
            ("s.one", 1, ago(30), "o1", True),
            ("s.crash", 1, ago(30), "c1", True),
            ("s.crash", 2, ago(29), "c2", False),
        ],
        TABLE_VERSIONS,
    )
    got = sorted((r.table_name, r.version) for r in M.expired_versions(versions, NOW).collect())
    assert got == [("s.t", 1), ("s.t", 2)]
    stale = [(r.table_name, r.version) for r in M.stale_unpublished_versions(versions, NOW).collect()]
    assert stale == [("s.crash", 2)]
    summary = {r.table_name: (r.versions, r.published, r.expired, r.retained, r.current_version) for r in M.retention_summary(versions, NOW).collect()}
    assert summary == {"s.t": (4, 4, 2, 2, 4), "s.one": (1, 1, 0, 1, 1), "s.crash": (2, 1, 0, 1, 1)}


def test_orphans(spark):
    versions = spark.createDataFrame([("s.t", 1, ago(30), "v1", True)], TABLE_VERSIONS)
    refs = spark.createDataFrame([("s.t", 1, "file:///t/a"), ("s.t", 1, "file:///t/gone")], VERSION_FILES)
    listing = spark.createDataFrame(
        [
            ("file:/t/a", 10, ago(30)),
            ("file:/t/new", 5, ago(1)),
            ("file:/t/old", 7, ago(8)),
            ("file:/t/_temporary/x", 0, ago(9)),
            ("file:/t/.x.crc", 0, ago(9)),
        ],
        DATA_FILES,
    )
    got = sorted(r.path for r in M.orphan_files(listing, refs, versions, NOW).collect())
    assert got == ["file:/t/.x.crc", "file:/t/_temporary/x", "file:/t/old"]
    inventory = {r.path: (r.listed, r.size, r.versions) for r in M.live_file_inventory(listing, refs, versions, NOW).collect()}
    assert inventory == {"file:/t/a": (True, 10, 1), "file:/t/gone": (False, None, 1)}
    plan = rows(M.table_maintenance_plan(versions, refs, listing, NOW).collect())
    assert plan == rows([("delete_file", p) for p in got])


def test_compaction_candidates(spark):
    versions = spark.createDataFrame([("s.t", 1, ago(3), "v1", True), ("s.t", 2, ago(2), "v2", False)], TABLE_VERSIONS)
    refs = spark.createDataFrame(
        [("s.t", 1, f"file:///l/t/data/ingestion_timestamp_ms=5/{i}") for i in range(3)]
        + [("s.t", 1, "file:///l/t/data/ingestion_timestamp_ms=6/0"), ("s.t", 2, "file:///l/t/data/ingestion_timestamp_ms=6/1")],
        VERSION_FILES,
    )
    listing = spark.createDataFrame(
        [(f"file:/l/t/data/ingestion_timestamp_ms=5/{i}", 10, ago(3)) for i in range(3)]
        + [("file:/l/t/data/ingestion_timestamp_ms=6/0", 10, ago(3)), ("file:/l/t/data/ingestion_timestamp_ms=6/1", 10, ago(2))],
        DATA_FILES,
    )
    got = [tuple(r) for r in M.compaction_candidates(versions, refs, listing, threshold=100).collect()]
    assert got == [("s.t", 5, 3, 30)]


def test_compaction_rewrites_small_files_keeping_rows(spark):
    table = f"{shared_dir(spark)}/compact-{uuid.uuid4().hex[:8]}"
    obs = read_table(spark, data_dir("odd"), "precip_obs").where(F.col("ingestion_timestamp_ms").isNull() | (F.col("ingestion_timestamp_ms") < 1768000000000))
    obs.repartition(6).write.partitionBy("ingestion_timestamp_ms").parquet(table)
    before = rows(read_observations(spark, table).collect())
    files_before = compaction.partition_files(spark, table).groupBy("folder").count().collect()
    assert max(r["count"] for r in files_before) > 1
    result = compaction.compact_table(spark, table)
    assert result.partitions == sum(1 for r in files_before if r["count"] > 1)
    after = compaction.partition_files(spark, table).groupBy("folder").count().collect()
    assert all(r["count"] == 1 for r in after)
    assert rows(read_observations(spark, table).collect()) == before
    assert os.path.isdir(result.retired_dir.removeprefix("file:"))
    assert compaction.compact_table(spark, table).partitions == 0


def test_compaction_leaves_large_files_and_heeds_the_target_size(spark, tmp_path):
    table = str(tmp_path / "observations")
    rows_ = spark.range(40_000).selectExpr("uuid() station", "'Q' datatype", "id date", "array('') attributes", "id value", "id % 2 ingestion_timestamp_ms")
    rows_.where("ingestion_timestamp_ms = 0").repartition(2).write.partitionBy("ingestion_timestamp_ms").parquet(table)
    rows_.where("ingestion_timestamp_ms = 1").repartition(20).write.mode("append").partitionBy("ingestion_timestamp_ms").parquet(table)
    sizes = {r.folder[-1]: (r.n, r.low, r.total) for r in compaction.partition_files(spark, table).groupBy("folder").agg(
        F.count("*").alias("n"), F.min("size").alias("low"), F.sum("size").alias("total")).collect()}
    target = sizes["0"][1]
    result = compaction.compact_table(spark, table, target_bytes=target)
    assert (result.partitions, result.files_before) == (1, 20)
    assert 1 <= result.files_after <= sizes["1"][2] // target
    assert compaction.compact_table(spark, table, target_bytes=target).partitions == 0
    assert read_observations(spark, table).distinct().count() == 40_000


def test_interrupted_swap_is_finished(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "observations")
    obs = read_table(spark, data_dir("odd"), "precip_obs").where("ingestion_timestamp_ms < 1768000000000 OR ingestion_timestamp_ms IS NULL")
    obs.repartition(3).write.partitionBy("ingestion_timestamp_ms").parquet(table)
    before, rename, calls = rows(read_observations(spark, table).collect()), storage.rename, []

    def stops_half_way(*args):
        calls.append(args)
        if len(calls) == 4:
            raise OSError("made-up crash between the two renames of a partition")
        return rename(*args)

    monkeypatch.setattr(storage, "rename", stops_half_way)
    with pytest.raises(OSError):
        compaction.compact_table(spark, table)
    monkeypatch.undo()
    assert rows(read_observations(spark, table).collect()) != before
    compaction.finish_swaps(spark, table)
    assert rows(read_observations(spark, table).collect()) == before


def test_partition_file_stats(spark):
    listing = spark.createDataFrame(
        [("file:/l/t/data/ingestion_timestamp_ms=5/a", 10, ago(3)), ("file:///l/t/data/ingestion_timestamp_ms=5/b", 30, ago(3)), ("file:/l/t/data/x", 1, ago(3))],
        DATA_FILES,
    )
    got = rows(M.partition_file_stats(listing).collect())
    assert got == rows([("/l/t", 5, 2, 40, 10, 30), ("/l/t", None, 1, 1, 1, 1)])


def test_register_tables_is_idempotent(spark):
    from pluvio.sources.tables import register_tables

    table = f"{shared_dir(spark)}/reg-{uuid.uuid4().hex[:8]}"
    read_table(spark, data_dir("sf0.001"), "precip_obs").write.partitionBy("ingestion_timestamp_ms").parquet(table)
    db = f"pluvio_{uuid.uuid4().hex[:8]}"
    for _ in range(2):
        register_tables(spark, db, {"precip_obs": table})
    n = spark.table(f"{db}.precip_obs").count()
    assert n == read_table(spark, data_dir("sf0.001"), "precip_obs").count()


def test_live_files_survive_under_a_hidden_parent_folder(spark, tmp_path):
    from pluvio.plans.maintain import maintain

    table = str(tmp_path / "_lake" / "obs")
    rows = "SELECT 'A' station, 'Q' datatype, 1L date, array('') attributes, 1L value, 5L ingestion_timestamp_ms"
    spark.sql(rows).write.partitionBy("ingestion_timestamp_ms").parquet(table)
    plan = maintain(spark, str(tmp_path / "state"), table, "p", now=dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc))
    assert not [r.target for r in plan.collect() if r.target.endswith(".parquet")]


def test_rerun_after_a_crash_keeps_the_published_statistics(spark, tmp_path):
    from pluvio.plans import maintain, refresh

    root, empty = str(tmp_path / "state"), spark.createDataFrame([], "station string, total_observations long, missing_observations long, missing_pct double")
    refresh.write_stats(spark, empty, root, "p", 7)
    folder = refresh.write_stats(spark, empty, root, "p", 7)
    refresh.write_stats(spark, empty, root, "p", 7)
    refresh.publish_state(spark, [refresh.StateRow("p", 7, folder)], root)
    versions, files = maintain.stats_versions(spark, root, "p")
    listed = versions.collect()
    assert len({v.version for v in listed}) == 3
    assert [v.path.rsplit("/", 1)[-1] for v in listed if v.published] == [folder]
    assert {f.version for f in files.collect()} == {v.version for v in listed}


def test_setup_creates_absent_tables_and_keeps_existing_rows(spark):
    from pluvio.sources.tables import describe_tables, set_up_tables

    db = f"pluvio_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{shared_dir(spark)}/{db}'")
    set_up_tables(spark, db)
    spark.sql(f"INSERT INTO {db}.precip_15 VALUES ('A', 'QPCP', 1, array('x'), 5, 7), (NULL, NULL, NULL, NULL, NULL, NULL)")
    first = rows(describe_tables(spark, db).collect())
    set_up_tables(spark, db)
    assert rows(describe_tables(spark, db).collect()) == first
    counts = {(r.table_name, r["rows"]) for r in describe_tables(spark, db).collect()}
    assert counts == {("precip_15", 2), ("station_missing_stats", 0), ("pipeline_state", 0)}
    assert [r.column_name for r in describe_tables(spark, db).where("partitioned").collect()] == ["ingestion_timestamp_ms"]
