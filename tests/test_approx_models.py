import math

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from pluvio.functions.columns import is_valid_reading
from pluvio.operators import approx, models, quality
from pluvio.sources.tables import read_table


@pytest.fixture(scope="module")
def obs(spark):
    return read_table(spark, data_dir("sf0.01"), "precip_obs")


def test_distinct_stations_within_bounds(spark, obs):
    exact = {
        r[0]: (r[1], r[2])
        for r in obs.groupBy("ingestion_timestamp_ms").agg(F.count(F.lit(1)), F.count_distinct("station")).collect()
    }
    for r in approx.approx_distinct_stations(obs).collect():
        rows_, stations = exact[r.ingestion_timestamp_ms]
        assert r.rows == rows_
        if stations <= 100:
            assert r.stations == stations
        else:
            assert abs(r.stations - stations) <= 0.05 * stations


def _rank_ok(values, answer, q):
    n = len(values)
    wanted = math.ceil(q * n)
    tol = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == answer]
    return bool(ranks) and any(abs(rk - wanted) <= tol for rk in ranks)


def test_value_quantiles_within_rank_bounds(spark, obs):
    valid = obs.where(is_valid_reading("value"))
    readings = {}
    for r in valid.groupBy("station", "datatype").agg(F.sort_array(F.collect_list("value")).alias("v")).collect():
        readings[(r.station, r.datatype)] = r.v
    got = approx.approx_value_quantiles(obs).collect()
    assert len(got) == len(readings)
    for r in got:
        values = readings[(r.station, r.datatype)]
        assert r.readings == len(values)
        assert _rank_ok(values, r.p50, 0.5) and _rank_ok(values, r.p95, 0.95)


def test_missing_pct_quantiles_within_rank_bounds(spark, obs):
    ratios = sorted(r.missing_pct for r in quality.station_missing_stats(obs.where("station IS NOT NULL")).collect())
    got = approx.approx_missing_pct_quantiles(obs).collect()[0]
    assert got.stations == len(ratios)
    for q, v in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        assert _rank_ok(ratios, v, q)


def test_heavy_stations_bounds(spark, obs):
    total = obs.count()
    counts = {r.station: r["count"] for r in obs.where("station IS NOT NULL").groupBy("station").count().collect()}
    got = {r.station: r.rows for r in approx.approx_heavy_stations(obs).collect()}
    for station, n in counts.items():
        if n >= 0.01 * total:
            assert station in got
        if n < 0.005 * total:
            assert station not in got
    for station, est in got.items():
        assert abs(est - counts[station]) <= 0.001 * total


def test_heavy_stations_exact_on_skewed_partitions(spark):
    # Made-up rows: one hot station across many small partitions.
    df = spark.createDataFrame([("HOT" if i % 3 else f"S{i}", i) for i in range(3000)], "station string, i int").repartition(7)
    got = {r.station: r.rows for r in approx.approx_heavy_stations(df).collect()}
    assert set(got) == {"HOT"} and got["HOT"] == 2000


def test_risk_model_beats_network_rate_on_later_batches(spark, obs):
    stamps = sorted(r[0] for r in obs.select("ingestion_timestamp_ms").distinct().collect() if r[0] is not None)
    split = stamps[len(stamps) * 2 // 3]
    scored = models.missing_risk_model(obs, split).collect()
    assert scored
    history = obs.where(F.col("ingestion_timestamp_ms") <= split)
    network = history.agg(F.avg(F.coalesce((F.col("value") == 99999).cast("int"), F.lit(0)))).first()[0]
    model_err = sum(abs(r.expected_missing - r.actual_missing) for r in scored)
    base_err = sum(abs(r.rows * network - r.actual_missing) for r in scored)
    assert model_err < base_err


def test_outage_anomaly_flags_a_planted_outage(spark):
    day = 86_400_000
    rows_ = []
    for d in range(20):
        for slot in range(96):
            value = 99999 if (d == 13 or slot == 0) else 1
            rows_.append(("S", "QPCP", 1262304000000 + d * day + slot * 900_000, None, value, 1))
    df = spark.createDataFrame(rows_, "station string, datatype string, date bigint, attributes array<string>, value bigint, ingestion_timestamp_ms bigint")
    flagged = models.station_outage_anomaly(df).collect()
    assert [str(r.obs_day) for r in flagged] == ["2010-01-14"]
