"""Approximate reports for dashboards over very large tables.

Tasks build partial results that are small, and only these are shuffled:

* distinct stations per batch: a theta sketch (exact up to its nominal
  entries, then a relative error of about ``1/sqrt(k)``);
* value quantiles: Spark's ``percentile_approx`` (Greenwald-Khanna summaries,
  rank error ``1/accuracy``);
* heavy stations: exact counts per station, compared with a share of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions.columns import MISSING_SENTINEL, is_valid_reading
from pluvio.operators.quality import station_missing_stats
from pluvio.schemas import STAMP


def approx_distinct_stations(obs: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Approximate distinct non-NULL stations per batch, with exact row counts.

    With ``lg_nom_entries=14`` the sketch is exact up to 16384 distinct
    stations and has a relative standard error near 0.8% beyond.
    """
    # Sketches skip empty strings, but a station may have an empty name.
    named = F.concat(F.lit("="), F.col("station"))
    return obs.groupBy(STAMP).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(
            F.theta_sketch_estimate(F.theta_sketch_agg(named, lg_nom_entries)), F.lit(0)
        ).cast("long").alias("stations"),
    )


def approx_value_quantiles(
    obs: DataFrame, quantiles: tuple[float, float] = (0.5, 0.95), accuracy: int = 1000, sentinel: int = MISSING_SENTINEL
) -> DataFrame:
    """Approximate median and 95th percentile of valid readings per station and datatype.

    The rank error is at most ``1/accuracy`` of the group's readings (0.1% by
    default); returned values are readings of the group.
    """
    valid = obs.where(is_valid_reading("value", sentinel))
    q = valid.groupBy("station", "datatype").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("value", list(quantiles), accuracy).alias("q"),
    )
    return q.select("station", "datatype", "readings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def approx_missing_pct_quantiles(obs: DataFrame, accuracy: int = 10000, sentinel: int = MISSING_SENTINEL) -> DataFrame:
    """Approximate p50/p90/p99 of the per-station missing ratio, and the exact station count."""
    ratios = station_missing_stats(obs.where(F.col("station").isNotNull()), sentinel)
    q = ratios.agg(
        F.count(F.lit(1)).alias("stations"),
        F.percentile_approx("missing_pct", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select(
        "stations", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_heavy_stations(obs: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Stations holding at least ``min_share`` of all rows, with their row counts.

    A grouped count combines rows before the shuffle, so one row per station
    and task moves; the counts are exact, which any tolerance allows.
    """
    least = min_share * obs.count()
    counts = obs.where(F.col("station").isNotNull()).groupBy("station").agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("rows") >= F.lit(least))
