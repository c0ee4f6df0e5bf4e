"""Learned and statistical views of missing data.

``missing_risk_model`` learns how likely each station is to report the
sentinel at each UTC hour of day from batches up to a training watermark,
and scores newer batches with the expected number of missing readings.
The model is a hierarchy of smoothed rates - station and hour, backed off to
the station, backed off to the network - fitted with grouped counts, so
training is two aggregations and scoring is a join on (station, hour).

``station_outage_anomaly`` compares each station-day's sentinel count with
the count the station's own usual rate (from its other days) predicts, and
flags days far above it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions.columns import MISSING_SENTINEL, MS_PER_DAY, MS_PER_HOUR, floor_div, is_missing, ratio, utc_day
from pluvio.schemas import STAMP


def _hour_of_day(ms: str) -> F.Column:
    return (floor_div(ms, MS_PER_HOUR) - floor_div(ms, MS_PER_DAY) * F.lit(24)).cast("int")


def fit_missing_rates(
    history: DataFrame, station_prior: float = 20.0, hour_prior: float = 20.0, sentinel: int = MISSING_SENTINEL
) -> tuple[DataFrame, float]:
    """Smoothed P(sentinel) per (station, hour of day), NULL hour for undated rows.

    Returns the rate table and the network-wide rate.

    ``rate = (missing + hour_prior * station_rate) / (rows + hour_prior)`` with
    ``station_rate`` itself smoothed toward the network rate by
    ``station_prior`` pseudo-rows.
    """
    rows = history.select("station", _hour_of_day("date").alias("hour"), is_missing("value", sentinel).alias("m"))
    cell = rows.groupBy("station", "hour").agg(F.count(F.lit(1)).alias("n"), F.count_if("m").alias("k"))
    station = cell.groupBy("station").agg(F.sum("n").alias("sn"), F.sum("k").alias("sk"))
    overall = station.agg(F.sum("sn").alias("gn"), F.sum("sk").alias("gk")).first()
    g_rate = (overall["gk"] / overall["gn"]) if overall["gn"] else 0.0
    station = station.withColumn(
        "station_rate", (F.col("sk") + F.lit(station_prior * g_rate)) / (F.col("sn") + F.lit(station_prior))
    )
    fitted = cell.join(station, "station").select(
        "station",
        "hour",
        ((F.col("k") + F.lit(hour_prior) * F.col("station_rate")) / (F.col("n") + F.lit(hour_prior))).alias("rate"),
        "station_rate",
    )
    return fitted, g_rate


def score_batches(
    new_rows: DataFrame, rates: DataFrame, network_rate: float, sentinel: int = MISSING_SENTINEL
) -> DataFrame:
    """Expected and actual sentinel readings per new batch and station.

    Unseen (station, hour) cells fall back to the station's rate, unseen
    stations to the network rate.
    """
    per_station = rates.groupBy("station").agg(F.first("station_rate").alias("station_rate"))
    rows = new_rows.select("station", STAMP, _hour_of_day("date").alias("hour"), is_missing("value", sentinel).alias("m"))
    cell = rows.groupBy(STAMP, "station", "hour").agg(F.count(F.lit(1)).alias("n"), F.count_if("m").alias("k"))
    scored = (
        cell.join(rates.select("station", "hour", "rate"), ["station", "hour"], "left")
        .join(per_station, ["station"], "left")
        .withColumn("p", F.coalesce("rate", "station_rate", F.lit(float(network_rate))))
    )
    out = scored.groupBy(STAMP, "station").agg(
        F.sum("n").cast("long").alias("rows"),
        F.sum(F.col("p") * F.col("n")).alias("expected_missing"),
        F.sum("k").cast("long").alias("actual_missing"),
    )
    return out.withColumn("risk", ratio("expected_missing", "rows"))


def missing_risk_model(obs: DataFrame, train_until: int, sentinel: int = MISSING_SENTINEL) -> DataFrame:
    """Fit on batches stamped at or below ``train_until``; score the later ones."""
    history = obs.where(F.col(STAMP) <= F.lit(train_until))
    later = obs.where(F.col(STAMP) > F.lit(train_until))
    rates, network_rate = fit_missing_rates(history, sentinel=sentinel)
    return score_batches(later, rates, network_rate, sentinel)


def station_outage_anomaly(
    obs: DataFrame, z_threshold: float = 4.0, min_missing: int = 3, sentinel: int = MISSING_SENTINEL
) -> DataFrame:
    """Station-days with far more sentinel readings than the station usually reports.

    The station's usual rate is taken from all of its *other* days (leave one
    out, so an outage does not raise its own baseline), lightly smoothed. A
    day is flagged when its sentinel count lies ``z_threshold`` binomial
    standard deviations above the count that rate predicts for the day's
    readings, with at least ``min_missing`` sentinels. Stations that are
    always silent have a high usual rate and are not flagged; a normally
    reporting station's bad day is. Per-day counts and per-station totals
    are two aggregations joined on the station.
    """
    days = (
        obs.where(F.col("station").isNotNull() & F.col("date").isNotNull())
        .groupBy("station", utc_day("date").alias("obs_day"))
        .agg(F.count(F.lit(1)).alias("total"), F.count_if(is_missing("value", sentinel)).alias("missing"))
    )
    totals = days.groupBy("station").agg(F.sum("total").alias("n_all"), F.sum("missing").alias("m_all"))
    rest_n = F.col("n_all") - F.col("total")
    rest_m = F.col("m_all") - F.col("missing")
    rate = (rest_m + F.lit(0.5)) / (rest_n + F.lit(1.0))
    expected = F.col("total") * rate
    spread = F.sqrt(F.col("total") * rate * (F.lit(1.0) - rate))
    scored = days.join(totals, "station").select(
        "station",
        "obs_day",
        "total",
        "missing",
        ratio("missing", "total").alias("missing_pct"),
        rate.alias("baseline_pct"),
        expected.alias("expected_missing"),
        F.when(rest_n > 0, (F.col("missing") - expected) / spread).alias("z_score"),
    )
    return scored.where((F.col("z_score") >= F.lit(z_threshold)) & (F.col("missing") >= F.lit(min_missing)))
