import uuid

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import rows
from pluvio.operators import audit, incremental, quality
from pluvio.plans import refresh
from pluvio.schemas import OBSERVATIONS, RUN_STATE, STATION_STATS
from pluvio.session import shared_dir
from pluvio.sources import storage

A = 1262304900000
BATCH_1 = [
    ("A", "QPCP", A, ["", "", "HT"], 0, 1000),
    ("A", "QPCP", A + 900000, ["a", "", ""], 99999, 1000),
    ("A", "QGAG", A + 900000, None, 10, 1000),
    ("B", "QPCP", A, [""], 99999, 1000),
]
BATCH_2 = [
    ("A", "QPCP", A + 1800000, ["HT"], 99999, 2000),
    ("A", "QPCP", None, None, None, 2000),
    ("C", "QPCP", A, ["HT"], 99998, 2000),
    ("C", "QPCP", A, ["HT"], 99998, 2000),
]


def _root(spark):
    return f"{shared_dir(spark)}/t-{uuid.uuid4().hex[:8]}"


def _stats(df):
    return {r.station: (r.total_observations, r.missing_observations, round(r.missing_pct, 12)) for r in df.collect()}


def test_refresh_sequence(spark):
    root = _root(spark)
    refresh.initialise(spark, root)
    empty = spark.createDataFrame([], OBSERVATIONS)
    assert refresh.refresh(spark, root, empty).high == 0
    assert refresh.current_stats(spark, root).count() == 0

    obs = spark.createDataFrame(BATCH_1, OBSERVATIONS)
    assert refresh.refresh(spark, root, obs).high == 1000
    assert _stats(refresh.current_stats(spark, root)) == {"A": (3, 1, round(1 / 3, 12)), "B": (1, 1, 1.0)}

    obs = spark.createDataFrame(BATCH_1 + BATCH_2, OBSERVATIONS)
    assert refresh.refresh(spark, root, obs).high == 2000
    final = {"A": (5, 2, 0.4), "B": (1, 1, 1.0), "C": (2, 0, 0.0)}
    assert _stats(refresh.current_stats(spark, root)) == final

    # Nothing new: statistics unchanged, a state version still published.
    versions = len(refresh.state_versions(spark, root))
    assert refresh.refresh(spark, root, obs).high == 2000
    assert len(refresh.state_versions(spark, root)) == versions + 1
    assert _stats(refresh.current_stats(spark, root)) == final

    # A row written around the append, below the watermark, is never folded in
    # and reconciliation reports its station.
    late = spark.createDataFrame(BATCH_1 + BATCH_2 + [("A", "QPCP", A, None, 1, 1500)], OBSERVATIONS)
    refresh.refresh(spark, root, late)
    assert _stats(refresh.current_stats(spark, root)) == final
    report = audit.reconcile_stats(late, refresh.current_stats(spark, root)).collect()
    assert [r.station for r in report] == ["A"]


def test_null_station_matches_null(spark):
    rows_ = BATCH_1 + [(None, "QPCP", A, None, 99999, 1000)]
    stats = incremental.station_deltas(spark.createDataFrame(rows_, OBSERVATIONS)).select(
        "station",
        F.col("total_delta").alias("total_observations"),
        F.col("missing_delta").alias("missing_observations"),
        (F.col("missing_delta") / F.col("total_delta")).alias("missing_pct"),
    )
    deltas = incremental.station_deltas(spark.createDataFrame([(None, "QPCP", A, None, 1, 2000)], OBSERVATIONS))
    merged = _stats(incremental.upsert_add(stats, deltas))
    assert merged[None] == (2, 1, 0.5)
    plain = [tuple(r) for r in incremental.upsert_add(stats, deltas, null_safe=False).where("station IS NULL").collect()]
    assert sorted(plain) == [(None, 1, 0, 0.0), (None, 1, 1, 1.0)]


def test_upsert_keeps_repeats_and_drift(spark):
    stats = spark.createDataFrame(
        [("A", 10, 1, 0.1), ("A", 10, 1, 0.1), ("Z", 5, 5, 100.0)], STATION_STATS
    )
    deltas = spark.createDataFrame([("A", 2, 1), ("N", 4, 0)], "station string, total_delta bigint, missing_delta bigint")
    got = rows(incremental.upsert_add(stats, deltas).collect())
    assert got == rows([("A", 12, 2, 2 / 12), ("A", 12, 2, 2 / 12), ("Z", 5, 5, 100.0), ("N", 4, 0, 0.0)])


def test_watermark_rows(spark):
    state = spark.createDataFrame(
        [("p", 5), ("p", 7), ("P", 9), ("p ", 11), (None, 13), ("p", None), ("q", 1)], RUN_STATE
    )
    assert incremental.watermark_value(state, "p") == 7
    assert incremental.watermark_value(state, "absent") == 0
    new = rows(incremental.upsert_replace(state, "p", 20).collect())
    assert new == rows([("P", 9), ("p ", 11), (None, 13), ("q", 1), ("p", 20)])


def test_crash_before_publish_is_rerun_safe(spark):
    root = _root(spark)
    refresh.initialise(spark, root)
    obs = spark.createDataFrame(BATCH_1 + BATCH_2, OBSERVATIONS)
    folded = refresh.fold(spark, root, obs)
    # Made-up partial output of a writer that died mid-write.
    storage.write_text(spark, f"{root}/stats/station_missing_stats/wm={folded.last_ingestion_timestamp_ms}-{uuid.uuid4().hex[:12]}/part-0.parquet", "x")
    assert refresh.current_stats(spark, root).count() == 0
    refresh.refresh(spark, root, obs)
    assert _stats(refresh.current_stats(spark, root)) == {"A": (5, 2, 0.4), "B": (1, 1, 1.0), "C": (2, 0, 0.0)}


def test_only_the_published_statistics_folder_is_read(spark):
    root = _root(spark)
    refresh.initialise(spark, root)
    refresh.refresh(spark, root, spark.createDataFrame(BATCH_1, OBSERVATIONS))
    # A complete but different leftover with the same watermark, as a crashed run may leave it.
    for _ in range(4):
        refresh.write_stats(spark, spark.createDataFrame([("X", 9, 9, 1.0)], STATION_STATS), root, refresh.DEFAULT_PIPELINE, 1000)
    obs = spark.createDataFrame(BATCH_1 + BATCH_2, OBSERVATIONS)
    refresh.refresh(spark, root, obs)
    assert audit.reconcile_stats(obs, refresh.current_stats(spark, root)).count() == 0


@settings(max_examples=4, deadline=None)
@given(st.lists(st.integers(min_value=1, max_value=4), min_size=1, max_size=3), st.data())
def test_any_batch_split_equals_full_recompute(spark, cuts, data):
    # Observations over four stamps, refreshed after an arbitrary choice of stamps.
    base = [(s, "QPCP", A + i, None, v, stamp) for i, (s, v, stamp) in enumerate(
        data.draw(st.lists(st.tuples(st.sampled_from(["A", "B", None]), st.sampled_from([0, 99999, None]),
                                     st.integers(min_value=1, max_value=4)), min_size=1, max_size=12)))]
    obs = spark.createDataFrame(base, OBSERVATIONS)
    root = _root(spark)
    refresh.initialise(spark, root)
    for high in sorted(set(cuts)):
        refresh.refresh(spark, root, obs, high=high)
    refresh.refresh(spark, root, obs)
    stored = refresh.current_stats(spark, root)
    assert rows(stored.collect()) == rows(quality.station_missing_stats(obs).collect())
    assert audit.reconcile_stats(obs, stored).count() == 0


@pytest.mark.parametrize(
    "change, reported",
    [
        (lambda s: s, []),
        (lambda s: s.withColumn("total_observations", F.when(F.col("station") == "A", 6).otherwise(F.col("total_observations"))), ["A"]),
        (lambda s: s.where("station <> 'B'"), ["B"]),
        (lambda s: s.withColumn("missing_pct", F.when(F.col("station") == "C", F.col("missing_pct") + 1e-12).otherwise(F.col("missing_pct"))), []),
        (lambda s: s.withColumn("missing_pct", F.when(F.col("station") == "C", F.col("missing_pct") + 1e-6).otherwise(F.col("missing_pct"))), ["C"]),
        (lambda s: s.withColumn("missing_pct", F.when(F.col("station") == "C", F.lit(None)).otherwise(F.col("missing_pct"))), ["C"]),
    ],
)
def test_reconciliation_reports(spark, change, reported):
    obs = spark.createDataFrame(BATCH_1 + BATCH_2, OBSERVATIONS)
    stats = quality.station_missing_stats(obs)
    got = [r.station for r in audit.reconcile_stats(obs, change(stats)).collect()]
    assert got == reported


def test_reconciliation_caps_at_fifty(spark):
    obs = spark.createDataFrame(BATCH_1 + BATCH_2, OBSERVATIONS)
    extra = spark.createDataFrame([(f"Z{i:03d}", 1, 0, 0.0) for i in range(60)], STATION_STATS)
    stats = quality.station_missing_stats(obs).unionByName(extra)
    report = audit.reconcile_stats(obs, stats).collect()
    assert len(report) == 50 and report[0].station == "Z000" and report[0].recompute_total is None
    assert audit.reconcile_stats_full(obs, stats).count() == 60


def test_fold_unique_equals_upsert_on_unique_statistics(spark):
    stats = spark.createDataFrame([("A", 10, 1, 0.1), (None, 4, 4, 1.0), ("Z", 5, 5, 1.0)], STATION_STATS)
    deltas = spark.createDataFrame(
        [("A", 2, 1), (None, 1, 0), ("N", 4, 0)], "station string, total_delta bigint, missing_delta bigint"
    )
    assert rows(incremental.fold_unique(stats, deltas).collect()) == rows(incremental.upsert_add(stats, deltas).collect())
