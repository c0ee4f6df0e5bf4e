"""Building blocks of the incremental statistics refresh.

The statistics store additive counters (total and missing observations per
station), so folding a new range of batches is: count the new rows per
station, add the counts to the stored rows, and recompute the ratio from the
new totals. The watermark is the highest batch stamp already folded in; the
range folded by one refresh is ``low < stamp <= high`` with ``high`` fixed
when the refresh starts, so batches landing meanwhile wait for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.columns import MISSING_SENTINEL, is_missing, ratio
from pluvio.schemas import STAMP

DEFAULT_PIPELINE = "station_missing_stats"


def watermark(state: DataFrame, name: str = DEFAULT_PIPELINE) -> DataFrame:
    """One row: the pipeline name and its stored high-water mark (0 if none).

    Names match exactly; other cases or trailing spaces are other pipelines.
    """
    return state.where(F.col("pipeline_name") == F.lit(name)).agg(
        F.lit(name).alias("pipeline_name"),
        F.coalesce(F.max("last_ingestion_timestamp_ms"), F.lit(0).cast("long")).alias("last_ingestion_timestamp_ms"),
    )


WATERMARK_LOOKUP_SQL = """
SELECT 'station_missing_stats' AS pipeline_name,
       coalesce(max(last_ingestion_timestamp_ms), 0) AS last_ingestion_timestamp_ms
FROM run_state WHERE pipeline_name = 'station_missing_stats'
"""


def watermark_value(state: DataFrame, name: str = DEFAULT_PIPELINE) -> int:
    """The stored high-water mark as a Python int (one aggregated row)."""
    return int(watermark(state, name).first()["last_ingestion_timestamp_ms"])


def highest_stamp_above(obs: DataFrame, low: int) -> int | None:
    """Largest stamp above ``low``, or None when nothing is new."""
    return obs.where(F.col(STAMP) > F.lit(low)).agg(F.max(STAMP)).first()[0]


def since(obs: DataFrame, low: int, high: int) -> DataFrame:
    """Rows of batches in ``(low, high]``; a literal range that prunes stamp partitions."""
    return obs.where((F.col(STAMP) > F.lit(low)) & (F.col(STAMP) <= F.lit(high)))


INCREMENTAL_SCAN_SQL = """
WITH w AS (SELECT coalesce(max(last_ingestion_timestamp_ms), 0) AS low FROM run_state
           WHERE pipeline_name = 'station_missing_stats'),
h AS (SELECT max(ingestion_timestamp_ms) AS high FROM precip_obs)
SELECT station, datatype, "date", attributes, value, ingestion_timestamp_ms
FROM precip_obs, w, h
WHERE ingestion_timestamp_ms > w.low AND ingestion_timestamp_ms <= h.high
"""


def station_deltas(rows: DataFrame, sentinel: int = MISSING_SENTINEL) -> DataFrame:
    """New observations and new sentinel observations per station (NULL one group)."""
    return rows.groupBy("station").agg(
        F.count(F.lit(1)).alias("total_delta"),
        F.count_if(is_missing("value", sentinel)).alias("missing_delta"),
    )


STATION_DELTAS_SQL = """
WITH w AS (SELECT coalesce(max(last_ingestion_timestamp_ms), 0) AS low FROM run_state
           WHERE pipeline_name = 'station_missing_stats'),
h AS (SELECT max(ingestion_timestamp_ms) AS high FROM precip_obs)
SELECT station, count(*) AS total_delta, count(*) FILTER (WHERE value = 99999) AS missing_delta
FROM precip_obs, w, h
WHERE ingestion_timestamp_ms > w.low AND ingestion_timestamp_ms <= h.high
GROUP BY station
"""


def upsert_add(stats: DataFrame, deltas: DataFrame, null_safe: bool = True) -> DataFrame:
    """Fold per-station deltas into stored statistics.

    A stored row whose station equals a delta's (NULL matching NULL when
    ``null_safe``) gets both deltas added and its ratio recomputed from the
    new totals; a delta without a stored row is inserted; every other stored
    row - drift and repeats included - is kept unchanged. One full outer
    sort-merge join on the station key; both sides hold at most one row per
    station, except repeated stored rows, which each pair on their own.
    """
    s = stats.select(
        F.col("station").alias("s_station"),
        F.col("total_observations").alias("s_total"),
        F.col("missing_observations").alias("s_missing"),
        F.col("missing_pct").alias("s_pct"),
        F.lit(True).alias("s_present"),
    )
    d = deltas.select(
        F.col("station").alias("d_station"),
        F.col("total_delta").alias("d_total"),
        F.col("missing_delta").alias("d_missing"),
        F.lit(True).alias("d_present"),
    )
    cond = s.s_station.eqNullSafe(d.d_station) if null_safe else s.s_station == d.d_station
    j = s.join(d, cond, "full_outer")
    matched = F.col("s_present") & F.col("d_present")
    inserted = F.col("d_present") & F.col("s_present").isNull()
    new_total = F.col("s_total") + F.col("d_total")
    new_missing = F.col("s_missing") + F.col("d_missing")
    return j.select(
        F.when(inserted, F.col("d_station")).otherwise(F.col("s_station")).alias("station"),
        F.when(matched, new_total).when(inserted, F.col("d_total")).otherwise(F.col("s_total")).alias("total_observations"),
        F.when(matched, new_missing).when(inserted, F.col("d_missing")).otherwise(F.col("s_missing")).alias("missing_observations"),
        F.when(matched, ratio(new_missing, new_total))
        .when(inserted, ratio("d_missing", "d_total"))
        .otherwise(F.col("s_pct"))
        .alias("missing_pct"),
    )


def fold_unique(stats: DataFrame, deltas: DataFrame) -> DataFrame:
    """``upsert_add`` for statistics that hold at most one row per station.

    With unique stations, adding deltas is a plain aggregation: the stored
    rows and the deltas are unioned and summed per station (NULL stations
    forming one group), which takes one shuffle instead of a join's two.
    Every ratio is recomputed from the counts, so this is for statistics the
    library built itself (unique and consistent by construction); stored
    tables of unknown history go through ``upsert_add``, which keeps
    untouched rows exactly as stored.
    """
    both = stats.select(
        "station",
        F.col("total_observations").alias("t"),
        F.col("missing_observations").alias("m"),
    ).unionByName(
        deltas.select("station", F.col("total_delta").alias("t"), F.col("missing_delta").alias("m"))
    )
    summed = both.groupBy("station").agg(
        F.sum("t").cast("long").alias("total_observations"), F.sum("m").cast("long").alias("missing_observations")
    )
    return summed.withColumn("missing_pct", ratio("missing_observations", "total_observations"))


ADDITIVE_UPSERT_SQL = """
WITH w AS (SELECT coalesce(max(last_ingestion_timestamp_ms), 0) AS low FROM run_state
           WHERE pipeline_name = 'station_missing_stats'),
h AS (SELECT max(ingestion_timestamp_ms) AS high FROM precip_obs),
d AS (
  SELECT station, count(*) AS total_delta, count(*) FILTER (WHERE value = 99999) AS missing_delta
  FROM precip_obs, w, h
  WHERE ingestion_timestamp_ms > w.low AND ingestion_timestamp_ms <= h.high
  GROUP BY station
), s AS (SELECT *, true AS present FROM station_stats)
SELECT CASE WHEN s.present THEN s.station ELSE d.station END AS station,
       CASE WHEN s.present AND d.total_delta IS NOT NULL THEN s.total_observations + d.total_delta
            WHEN s.present THEN s.total_observations ELSE d.total_delta END AS total_observations,
       CASE WHEN s.present AND d.total_delta IS NOT NULL THEN s.missing_observations + d.missing_delta
            WHEN s.present THEN s.missing_observations ELSE d.missing_delta END AS missing_observations,
       CASE WHEN s.present AND d.total_delta IS NOT NULL
              THEN (s.missing_observations + d.missing_delta)::DOUBLE / (s.total_observations + d.total_delta)
            WHEN s.present THEN s.missing_pct ELSE d.missing_delta::DOUBLE / d.total_delta END AS missing_pct
FROM s FULL OUTER JOIN d ON s.station IS NOT DISTINCT FROM d.station
"""


def upsert_replace(state: DataFrame, name: str, value: int) -> DataFrame:
    """Replace all state rows of pipeline ``name`` with one row holding ``value``.

    Every row of another pipeline (NULL names included) is kept unchanged.
    """
    spark = state.sparkSession
    new_row = spark.createDataFrame([(name, int(value))], "pipeline_name string, last_ingestion_timestamp_ms bigint")
    return state.where(~F.col("pipeline_name").eqNullSafe(F.lit(name))).unionByName(new_row)


WATERMARK_ADVANCE_SQL = """
WITH w AS (SELECT coalesce(max(last_ingestion_timestamp_ms), 0) AS low FROM run_state
           WHERE pipeline_name = 'station_missing_stats'),
n AS (SELECT coalesce(max(ingestion_timestamp_ms), (SELECT low FROM w)) AS new_ts
      FROM precip_obs WHERE ingestion_timestamp_ms > (SELECT low FROM w))
SELECT pipeline_name, last_ingestion_timestamp_ms FROM run_state
WHERE pipeline_name IS DISTINCT FROM 'station_missing_stats'
UNION ALL
SELECT 'station_missing_stats', new_ts FROM n
"""


def pending_backlog(obs: DataFrame, state: DataFrame) -> DataFrame:
    """Rows, batches and next stamp waiting above each pipeline's watermark.

    The observations are reduced to one row per stamp first. Each pipeline's
    watermark is then placed in stamp order with the per-stamp rows (a union
    sorted on the stamp, newest first, with a watermark before equal stamps), and
    suffix sums over that small ordered list give what lies above it - an
    as-of lookup without pairing pipelines with stamps.
    """
    per_stamp = (
        obs.where(F.col(STAMP).isNotNull())
        .groupBy(STAMP)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            F.col(STAMP).alias("pos"),
            F.lit(0).alias("kind"),
            F.lit(None).cast("string").alias("pipeline_name"),
            "rows",
        )
    )
    marks = (
        state.where(F.col("pipeline_name").isNotNull())
        .groupBy("pipeline_name")
        .agg(F.coalesce(F.max("last_ingestion_timestamp_ms"), F.lit(0).cast("long")).alias("pos"))
        .select("pos", F.lit(1).alias("kind"), "pipeline_name", F.lit(None).cast("long").alias("rows"))
    )
    ordered = Window.orderBy(F.col("pos").desc(), F.col("kind").desc()).rowsBetween(Window.unboundedPreceding, -1)
    combined = per_stamp.unionByName(marks)
    scanned = combined.select(
        "pos",
        "kind",
        "pipeline_name",
        F.coalesce(F.sum("rows").over(ordered), F.lit(0)).cast("long").alias("pending_rows"),
        F.count("rows").over(ordered).cast("long").alias("pending_batches"),
        F.min(F.when(F.col("kind") == 0, F.col("pos"))).over(ordered).alias("next_stamp"),
    )
    return scanned.where(F.col("kind") == 1).select(
        "pipeline_name", F.col("pos").alias("watermark"), "pending_rows", "pending_batches", "next_stamp"
    )


PENDING_BACKLOG_SQL = """
WITH w AS (
  SELECT pipeline_name, coalesce(max(last_ingestion_timestamp_ms), 0) AS watermark
  FROM run_state WHERE pipeline_name IS NOT NULL GROUP BY pipeline_name
)
SELECT w.pipeline_name, w.watermark,
       count(o.ingestion_timestamp_ms) AS pending_rows,
       count(DISTINCT o.ingestion_timestamp_ms) AS pending_batches,
       min(o.ingestion_timestamp_ms) AS next_stamp
FROM w LEFT JOIN precip_obs o ON o.ingestion_timestamp_ms > w.watermark
GROUP BY w.pipeline_name, w.watermark
"""
