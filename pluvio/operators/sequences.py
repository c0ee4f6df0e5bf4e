"""Order-dependent reports: running statistics, late arrivals, runs and gaps.

These need, for each station, the previous observation time or batch. A
window over a whole station would put a hot station (a large share of all
rows) into one task, so every operator here first reduces the rows to a
summary whose size does not grow with a station's row count, or splits a
station's timeline into fixed time buckets:

* per (station, stamp) summaries have one row per batch a station appears in;
* per (station, bucket) summaries have one row per day a station reports.

Windows then run per (station, bucket) on bounded groups, and only the small
summaries are windowed per station. Results are joined back on the same keys
the rows are already partitioned by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.columns import MISSING_SENTINEL, MS_PER_DAY, MS_PER_SLOT, floor_div, is_missing, ratio
from pluvio.schemas import STAMP

_BEFORE = (Window.unboundedPreceding, -1)


def stats_history(obs: DataFrame, sentinel: int = MISSING_SENTINEL) -> DataFrame:
    """Per-station statistics as they stood after each batch.

    One row per station and stamp at which the station has rows, with counts
    over all of its rows stamped at or below that stamp (NULL stamps ignored).
    """
    per_batch = (
        obs.where(F.col(STAMP).isNotNull())
        .groupBy("station", STAMP)
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(is_missing("value", sentinel)).alias("m"))
    )
    running = Window.partitionBy("station").orderBy(STAMP).rowsBetween(Window.unboundedPreceding, 0)
    return per_batch.select(
        "station",
        STAMP,
        F.sum("n").over(running).cast("long").alias("total_observations"),
        F.sum("m").over(running).cast("long").alias("missing_observations"),
    ).withColumn("missing_pct", ratio("missing_observations", "total_observations"))


STATS_HISTORY_SQL = """
WITH b AS (
  SELECT station, ingestion_timestamp_ms, count(*) AS n, count(*) FILTER (WHERE value = 99999) AS m
  FROM precip_obs WHERE ingestion_timestamp_ms IS NOT NULL GROUP BY 1, 2
)
SELECT station, ingestion_timestamp_ms,
       CAST(sum(n) OVER w AS BIGINT) AS total_observations,
       CAST(sum(m) OVER w AS BIGINT) AS missing_observations,
       (sum(m) OVER w)::DOUBLE / (sum(n) OVER w) AS missing_pct
FROM b
WINDOW w AS (PARTITION BY station ORDER BY ingestion_timestamp_ms ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


BATCH_REPLAY_SQL = """
SELECT station, count(*) AS total_observations,
       count(*) FILTER (WHERE value = 99999) AS missing_observations,
       (count(*) FILTER (WHERE value = 99999))::DOUBLE / count(*) AS missing_pct
FROM precip_obs WHERE ingestion_timestamp_ms IS NOT NULL
GROUP BY station
"""


def batch_station_churn(obs: DataFrame) -> DataFrame:
    """Stations each batch inserts, updates and leaves untouched in the statistics.

    Works on distinct (station, stamp) pairs and each station's first stamp;
    the running count of stations seen before a stamp is a window over the
    per-stamp summary, which has one row per batch.
    """
    pairs = obs.where(F.col(STAMP).isNotNull()).select("station", STAMP).distinct()
    first = pairs.groupBy("station").agg(F.min(STAMP).alias("first_stamp"))
    tagged = pairs.alias("p").join(
        first.alias("f"), F.col("p.station").eqNullSafe(F.col("f.station")), "inner"
    ).select(F.col(f"p.{STAMP}").alias(STAMP), F.col("f.first_stamp"))
    per_stamp = tagged.groupBy(STAMP).agg(
        F.count_if(F.col(STAMP) == F.col("first_stamp")).alias("new_stations"),
        F.count_if(F.col(STAMP) > F.col("first_stamp")).alias("updated_stations"),
    )
    seen_before = F.coalesce(F.sum("new_stations").over(Window.orderBy(STAMP).rowsBetween(*_BEFORE)), F.lit(0))
    return per_stamp.select(
        STAMP,
        "new_stations",
        "updated_stations",
        (seen_before - F.col("updated_stations")).cast("long").alias("untouched_stations"),
    )


BATCH_STATION_CHURN_SQL = """
WITH p AS (SELECT DISTINCT station, ingestion_timestamp_ms AS s FROM precip_obs WHERE ingestion_timestamp_ms IS NOT NULL),
st AS (SELECT DISTINCT s FROM p),
f AS (SELECT station, min(s) AS first_s FROM p GROUP BY station)
SELECT st.s AS ingestion_timestamp_ms,
  (SELECT count(*) FROM f WHERE f.first_s = st.s) AS new_stations,
  (SELECT count(*) FROM p JOIN f ON p.station IS NOT DISTINCT FROM f.station WHERE p.s = st.s AND f.first_s < st.s) AS updated_stations,
  (SELECT count(*) FROM f WHERE f.first_s < st.s) -
  (SELECT count(*) FROM p JOIN f ON p.station IS NOT DISTINCT FROM f.station WHERE p.s = st.s AND f.first_s < st.s) AS untouched_stations
FROM st
"""


def late_observations(obs: DataFrame) -> DataFrame:
    """Rows older than an observation of the same station ingested earlier.

    ``prior_max_date`` of a row is the largest date of its station among rows
    with a strictly smaller stamp. It is computed on the per-(station, stamp)
    summary and joined back on (station, stamp); Spark turns that join into a
    broadcast at run time when the measured summary is small.
    """
    base = obs.where(F.col("station").isNotNull() & F.col("date").isNotNull() & F.col(STAMP).isNotNull()).select(
        "station", "date", STAMP
    )
    per_batch = base.groupBy("station", STAMP).agg(F.max("date").alias("batch_max"))
    prior = per_batch.select(
        "station",
        STAMP,
        F.max("batch_max")
        .over(Window.partitionBy("station").orderBy(STAMP).rowsBetween(*_BEFORE))
        .alias("prior_max_date"),
    ).where(F.col("prior_max_date").isNotNull())
    return (
        base.join(prior, ["station", STAMP])
        .where(F.col("date") < F.col("prior_max_date"))
        .select("station", "date", STAMP, "prior_max_date", (F.col("prior_max_date") - F.col("date")).alias("lateness_ms"))
    )


LATE_OBSERVATIONS_SQL = """
WITH b AS (
  SELECT station, "date", ingestion_timestamp_ms FROM precip_obs
  WHERE station IS NOT NULL AND "date" IS NOT NULL AND ingestion_timestamp_ms IS NOT NULL
), m AS (SELECT station, ingestion_timestamp_ms, max("date") AS bm FROM b GROUP BY 1, 2),
p AS (
  SELECT station, ingestion_timestamp_ms,
         max(bm) OVER (PARTITION BY station ORDER BY ingestion_timestamp_ms
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_date
  FROM m
)
SELECT b.station, b."date", b.ingestion_timestamp_ms, p.prior_max_date, p.prior_max_date - b."date" AS lateness_ms
FROM b JOIN p USING (station, ingestion_timestamp_ms)
WHERE b."date" < p.prior_max_date
"""


def _station_times(obs: DataFrame, bucket_ms: int, sentinel: int) -> DataFrame:
    """Distinct (station, day bucket, time) with a missing flag.

    The grouping combines repeated rows map-side before anything is shuffled,
    so a station-day with very many copies of its readings reaches the
    windows as one row per distinct time.
    """
    base = (
        obs.where(F.col("station").isNotNull() & F.col("date").isNotNull())
        .select(
            "station", "date", floor_div("date", bucket_ms).alias("bucket"), is_missing("value", sentinel).alias("miss")
        )
        # Stated explicitly (it always holds) so that both uses of these rows
        # plan the same shuffle and Spark reuses it instead of running it twice.
        .where(F.col("bucket").isNotNull())
    )
    return base.groupBy("station", "bucket", "date").agg(F.max("miss").alias("miss"))


def reporting_gaps(obs: DataFrame, slot_ms: int = MS_PER_SLOT, bucket_ms: int = MS_PER_DAY) -> DataFrame:
    """Consecutive reported times of a station more than one slot apart.

    The predecessor of a time is the previous time in its (station, day)
    bucket, or for a bucket's first time the last time of the station's
    previous non-empty bucket (a lag over the per-bucket summary).
    """
    times = _station_times(obs, bucket_ms, MISSING_SENTINEL).select("station", "bucket", "date")
    in_bucket = Window.partitionBy("station", "bucket").orderBy("date")
    with_prev = times.withColumn("prev_in", F.lag("date").over(in_bucket))
    summary = times.groupBy("station", "bucket").agg(F.max("date").alias("bucket_last"))
    prev_bucket = summary.select(
        "station", "bucket", F.lag("bucket_last").over(Window.partitionBy("station").orderBy("bucket")).alias("prev_bucket_last")
    )
    joined = with_prev.join(prev_bucket, ["station", "bucket"])
    prev = F.coalesce(F.col("prev_in"), F.col("prev_bucket_last"))
    return (
        joined.where(prev.isNotNull() & ((F.col("date") - prev) > F.lit(slot_ms)))
        .select(
            "station",
            prev.alias("gap_start"),
            F.col("date").alias("gap_end"),
            (floor_div(F.col("date") - prev, slot_ms) - F.lit(1)).alias("skipped_slots"),
        )
    )


REPORTING_GAPS_SQL = """
WITH t AS (SELECT DISTINCT station, "date" FROM precip_obs WHERE station IS NOT NULL AND "date" IS NOT NULL),
p AS (SELECT station, "date", lag("date") OVER (PARTITION BY station ORDER BY "date") AS prev FROM t)
SELECT station, prev AS gap_start, "date" AS gap_end, CAST(floor(("date" - prev) / 900000) AS BIGINT) - 1 AS skipped_slots
FROM p WHERE prev IS NOT NULL AND "date" - prev > 900000
"""


def missing_runs(obs: DataFrame, bucket_ms: int = MS_PER_DAY, sentinel: int = MISSING_SENTINEL) -> DataFrame:
    """Maximal runs of consecutive missing observation times per station.

    A time is missing if any row of the station at that time carries the
    sentinel. Every missing time belongs to the run that follows the last
    non-missing time before it, so runs are groups of (station, last
    non-missing time before). That "last before" is a running max inside the
    (station, day) bucket, completed by the running max over the station's
    earlier buckets from the per-bucket summary. The final grouping is a plain
    aggregation, so even a very long outage is merged map-side.
    """
    times = _station_times(obs, bucket_ms, sentinel)
    ok_time = F.when(~F.col("miss"), F.col("date"))
    in_bucket = Window.partitionBy("station", "bucket").orderBy("date").rowsBetween(*_BEFORE)
    marked = times.withColumn("last_ok_in", F.max(ok_time).over(in_bucket))
    summary = times.groupBy("station", "bucket").agg(F.max(ok_time).alias("bucket_last_ok"))
    earlier = summary.select(
        "station",
        "bucket",
        F.max("bucket_last_ok")
        .over(Window.partitionBy("station").orderBy("bucket").rowsBetween(*_BEFORE))
        .alias("last_ok_before"),
    )
    joined = marked.where(F.col("miss")).join(earlier, ["station", "bucket"])
    anchor = F.coalesce(F.col("last_ok_in"), F.col("last_ok_before"))
    return (
        joined.groupBy("station", anchor.alias("anchor"))
        .agg(
            F.min("date").alias("run_start"),
            F.max("date").alias("run_end"),
            F.count(F.lit(1)).alias("run_length"),
        )
        .drop("anchor")
    )


MISSING_RUNS_SQL = """
WITH t AS (
  SELECT station, "date", bool_or(coalesce(value = 99999, false)) AS miss
  FROM precip_obs WHERE station IS NOT NULL AND "date" IS NOT NULL GROUP BY 1, 2
), g AS (
  SELECT *, row_number() OVER (PARTITION BY station ORDER BY "date")
          - row_number() OVER (PARTITION BY station, miss ORDER BY "date") AS grp
  FROM t
)
SELECT station, min("date") AS run_start, max("date") AS run_end, count(*) AS run_length
FROM g WHERE miss GROUP BY station, grp
"""
