"""Summaries per batch: the same findings as full scans, from little data."""

import pathlib

import pytest
from pyspark.sql import functions as F

from helpers import data_dir, rows
from pluvio.operators import audit
from pluvio.operators.quality import station_missing_stats
from pluvio.plans import summaries
from pluvio.plans.summaries import BatchSummaries, stations_over
from pluvio.schemas import OBSERVATIONS, STAMP, STATION_STATS
from pluvio.sources.tables import read_observations, read_table


def observations(spark, stamp, stations, missing=0):
    made = [(s, "QPCP", i, [], 99999 if i < missing else i, stamp) for i, s in enumerate(stations)]
    return spark.createDataFrame(made, OBSERVATIONS)


def add(batch, table):
    batch.coalesce(1).write.mode("append").partitionBy(STAMP).parquet(table)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_same_mismatches_as_a_full_recompute(spark, scale, tmp_path):
    obs, stats = (read_table(spark, data_dir(scale), name) for name in ("precip_obs", "station_stats"))
    table = str(tmp_path / "obs")
    obs.repartition(STAMP).write.partitionBy(STAMP).parquet(table)
    kept = BatchSummaries(spark, str(tmp_path / "summaries"), buckets=8)
    assert kept.update(table) == obs.select(STAMP).distinct().count()
    expected = rows(audit.reconcile_stats_full(obs, stats).collect())
    assert expected and rows(kept.reconcile(stats).collect()) == expected
    assert kept.differing_buckets(station_missing_stats(obs)) == []

    exact = obs.groupBy((F.col(STAMP) % 7).alias("k")).agg(
        F.countDistinct(STAMP) + F.max(F.col(STAMP).isNull().cast("int")), F.count("*"), F.count_if(F.col("value") == 99999), F.countDistinct("station")
    )
    assert rows(stations_over(kept.batches(), (F.col(STAMP) % 7).alias("k")).collect()) == rows(exact.collect())


def test_matching_buckets_are_not_read(spark, tmp_path):
    table = str(tmp_path / "obs")
    add(observations(spark, 1, [f"S{i}" for i in range(40)], missing=9), table)
    kept = BatchSummaries(spark, str(tmp_path / "summaries"), buckets=8)
    kept.update(table)
    right = station_missing_stats(read_observations(spark, table))
    wrong = right.withColumn("total_observations", F.col("total_observations") + (F.col("station") == "S3").cast("int")).checkpoint()
    (bucket,) = kept.differing_buckets(wrong)
    # Neither the observations nor the counts of other buckets can be read from here on.
    for file in [*pathlib.Path(table).rglob("*.parquet"), *pathlib.Path(kept.root).rglob("bucket=*/*.parquet")]:
        if file.parent.name != f"bucket={bucket}":
            file.write_bytes(b"unreadable")
            file.with_name(f".{file.name}.crc").unlink()
    assert [tuple(r)[:5] for r in kept.reconcile(wrong).collect()] == [("S3", 1, 2, 1, 1)]


@pytest.mark.parametrize(
    "stored",
    [
        [("A", 1, 0, 0.0), ("A", 1, 1, 1.0)],  # The two rows add up to the right counts.
        [("A", 2, 1, 0.5), ("B", 0, 0, None)],
        [("A", 2, 1, 0.5), ("B", None, None, None)],
        [("A", 2, 1, None)],
        [("A", 2, 1, 50.0)],
        [("A", 2, 1, float("nan"))],
        [],
        [("A", 2, 1, 0.5)],
    ],
)
def test_faults_that_checksums_do_not_show(spark, tmp_path, stored):
    table = str(tmp_path / "obs")
    add(observations(spark, 1, ["A", "A"], missing=1), table)
    kept = BatchSummaries(spark, str(tmp_path / "summaries"), buckets=1)
    kept.update(table)
    stats = spark.createDataFrame(stored, STATION_STATS)
    expected = audit.reconcile_stats_full(read_observations(spark, table), stats)
    assert rows(kept.reconcile(stats).collect()) == rows(expected.collect())


def test_updates_read_only_changed_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(summaries, "WRITES_BEFORE_MERGE", 3)
    table = str(tmp_path / "obs")
    kept = BatchSummaries(spark, str(tmp_path / "summaries"), buckets=4)

    def check():
        found = kept.batches().select(STAMP, "rows", "missing")
        exact = read_observations(spark, table).groupBy(STAMP).agg(F.count("*"), F.count_if(F.col("value") == 99999))
        assert rows(found.collect()) == rows(exact.collect())
        assert kept.differing_buckets(station_missing_stats(read_observations(spark, table))) == []

    assert kept.batches().count() == 0
    for stamp in (1, 2, None, 4):
        add(observations(spark, stamp, ["A", "B", None, ""], missing=1), table)
        assert kept.update(table) == 1
        check()
    # The fourth update has brought all batches together.
    assert kept.index().select("write").distinct().count() == 1
    assert kept.update(table) == 0
    add(observations(spark, 2, ["C"]), table)
    assert kept.update(table) == 1
    check()
    (tmp_path / "obs" / f"{STAMP}=1").rename(tmp_path / "elsewhere")
    assert kept.update(table) == 0
    check()


def test_tables_without_partitions_are_refused(spark, tmp_path):
    table = str(tmp_path / "obs")
    observations(spark, 1, ["A"]).write.parquet(table)
    with pytest.raises(Exception, match="not in a partition folder"):
        BatchSummaries(spark, str(tmp_path / "summaries")).update(table)
