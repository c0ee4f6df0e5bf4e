"""Rainfall analysis: heaviest totals, storms, revised figures and estimates of missing readings.

All reports start from the de-duplicated precipitation readings of known
stations and times. A station's timeline is cut into day buckets, so that a
station with a large share of all rows is spread over many tasks. Buckets
are dealt out to as many tasks as combine the stored copies, so that the rows
a task has to order do not grow with the table. Only summaries with a few rows
per station and day are ordered per station.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.columns import MISSING_SENTINEL, MS_PER_DAY, MS_PER_HOUR, col, floor_div, is_missing, is_valid_reading, utc_day
from pluvio.operators.dedup import DEDUP_OBSERVATIONS_SQL, by_reading, combining_tasks, dedup_values
from pluvio.schemas import STAMP

PRECIPITATION = "QPCP"
DURATIONS_MIN = (15, 60, 360, 1440)
STORM_GAP_MS = 6 * MS_PER_HOUR
# One reading in this many is hidden to measure the error of the estimates.
HIDDEN_EVERY = 10


def precipitation(obs: DataFrame, datatype: str = PRECIPITATION) -> DataFrame:
    """Stored rows of one datatype with a station and a time."""
    return obs.where((F.col("datatype") == datatype) & F.col("station").isNotNull() & F.col("date").isNotNull())


def is_usable(value: str | Column, sentinel: int = MISSING_SENTINEL) -> Column:
    """True for readings from 0 up to the codes just below the sentinel."""
    return F.coalesce(col(value), F.lit(-1)).between(0, sentinel - 10)


def peak_rainfall(obs: DataFrame, durations_min: Sequence[int] = DURATIONS_MIN) -> DataFrame:
    """Heaviest total of each station within each duration, and when it ended.

    A window may reach back into the bucket before, so each bucket also gets
    the readings at the end of the previous one. They only add to totals; no
    window ends at them. All durations share one shuffle and one sort.
    """
    longest = max(durations_min) * 60_000
    width = max(longest, MS_PER_DAY)
    stored = precipitation(obs)
    tasks = combining_tasks(stored)
    readings = dedup_values(stored, tasks).where(is_usable("value")).select("station", "date", "value")
    own = floor_div("date", width)
    near_end = F.col("date") > (own + 1) * width - longest
    buckets = F.when(near_end, F.array(own, own + 1)).otherwise(F.array(own))
    spread = readings.select("*", F.explode(buckets).alias("bucket")).repartition(tasks, "station", "bucket")
    timeline = Window.partitionBy("station", "bucket").orderBy("date")
    peaks = []
    for minutes in durations_min:
        within = timeline.rangeBetween(1 - minutes * 60_000, 0)
        peaks.append(
            F.struct(
                F.lit(minutes).alias("duration_min"),
                F.sum("value").over(within).alias("total"),
                F.count("value").over(within).alias("readings"),
            )
        )
    totals = spread.select("station", "date", "bucket", F.array(*peaks).alias("peaks")).where(F.col("bucket") == own)
    each = totals.select("station", "date", F.inline("peaks"))
    # The greatest total, and among equal ones the earliest time.
    best = F.max(F.struct("total", (-F.col("date")).alias("earliest"), "readings")).alias("best")
    return each.groupBy("station", "duration_min").agg(best).select(
        "station",
        "duration_min",
        F.col("best.total").alias("precip_max"),
        (-F.col("best.earliest")).alias("window_end"),
        F.col("best.readings").alias("readings"),
    )


PEAK_RAINFALL_SQL = """
WITH d AS (""" + DEDUP_OBSERVATIONS_SQL + """),
r AS (SELECT station, "date" AS t, value FROM d
      WHERE datatype = 'QPCP' AND station IS NOT NULL AND "date" IS NOT NULL AND value BETWEEN 0 AND 99989),
w AS (
  SELECT station, 15 AS duration_min, t, sum(value) OVER x AS total, count(*) OVER x AS n FROM r
  WINDOW x AS (PARTITION BY station ORDER BY t RANGE BETWEEN 899999 PRECEDING AND CURRENT ROW)
  UNION ALL
  SELECT station, 60, t, sum(value) OVER x, count(*) OVER x FROM r
  WINDOW x AS (PARTITION BY station ORDER BY t RANGE BETWEEN 3599999 PRECEDING AND CURRENT ROW)
  UNION ALL
  SELECT station, 360, t, sum(value) OVER x, count(*) OVER x FROM r
  WINDOW x AS (PARTITION BY station ORDER BY t RANGE BETWEEN 21599999 PRECEDING AND CURRENT ROW)
  UNION ALL
  SELECT station, 1440, t, sum(value) OVER x, count(*) OVER x FROM r
  WINDOW x AS (PARTITION BY station ORDER BY t RANGE BETWEEN 86399999 PRECEDING AND CURRENT ROW)
)
SELECT station, duration_min, CAST(total AS BIGINT) AS precip_max, t AS window_end, n AS readings FROM w
QUALIFY row_number() OVER (PARTITION BY station, duration_min ORDER BY total DESC, t) = 1
"""


def storm_events(obs: DataFrame, gap_ms: int = STORM_GAP_MS, bucket_ms: int = MS_PER_DAY) -> DataFrame:
    """Storms: wet readings of a station, each at most ``gap_ms`` after the one before.

    Each bucket is first cut into pieces of storms, a few rows per station and
    day. Pieces less than a gap apart are then joined along the station's
    timeline. A missing reading counts where the wet readings around it belong
    to one storm; if the next one lies in a later bucket, that shows only when
    the pieces are joined.
    """
    stored = precipitation(obs)
    tasks = combining_tasks(stored)
    readings = dedup_values(stored, tasks).where(is_missing("value") | (is_usable("value") & (F.col("value") > 0)))
    missing = is_missing("value")
    readings = readings.select(
        "station",
        "date",
        floor_div("date", bucket_ms).alias("bucket"),
        F.when(~missing, F.col("value")).alias("rain"),
        F.when(~missing, F.col("date")).alias("wet_at"),
    ).repartition(tasks, "station", "bucket")
    order = Window.partitionBy("station", "bucket").orderBy("date")
    before, upto = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.unboundedPreceding, 0)
    around = readings.withColumns(
        {
            "last_wet": F.max("wet_at").over(before),
            "next_wet": F.min("wet_at").over(order.rowsBetween(1, Window.unboundedFollowing)),
        }
    )
    begins = F.coalesce(F.col("wet_at") - F.col("last_wet") > gap_ms, F.col("wet_at").isNotNull())
    enclosed = F.coalesce(F.col("next_wet") - F.col("last_wet") <= gap_ms, F.lit(False))
    pieces = (
        around.withColumn("begins", begins.cast("int"))
        .withColumn("piece", F.sum("begins").over(upto))
        .groupBy("station", "bucket", "piece")
        .agg(
            F.min("wet_at").alias("start"),
            F.max("wet_at").alias("end"),
            F.count("rain").alias("wet"),
            F.sum("rain").alias("total"),
            F.max("rain").alias("peak"),
            F.count_if(F.col("rain").isNull() & enclosed).alias("missing_inside"),
            F.count_if(F.col("rain").isNull() & ~enclosed).alias("missing_after"),
        )
    )
    line = Window.partitionBy("station").orderBy("bucket", "piece")
    before, upto = line.rowsBetween(Window.unboundedPreceding, -1), line.rowsBetween(Window.unboundedPreceding, 0)
    linked = pieces.withColumns(
        {
            "last_end": F.max("end").over(before),
            "end_so_far": F.max("end").over(upto),
            "next_start": F.min("start").over(line.rowsBetween(1, Window.unboundedFollowing)),
        }
    )
    begins = F.coalesce(F.col("start") - F.col("last_end") > gap_ms, F.col("start").isNotNull() & F.col("last_end").isNull())
    goes_on = F.coalesce(F.col("next_start") - F.col("end_so_far") <= gap_ms, F.lit(False))
    return (
        linked.withColumn("begins", begins.cast("int"))
        .withColumn("storm", F.sum("begins").over(upto))
        .where("storm > 0")
        .groupBy("station", "storm")
        .agg(
            F.min("start").alias("storm_start"),
            F.max("end").alias("storm_end"),
            F.sum("wet").alias("wet_readings"),
            F.sum("total").alias("precip_total"),
            F.max("peak").alias("peak_value"),
            F.sum(F.col("missing_inside") + F.when(goes_on, F.col("missing_after")).otherwise(0)).alias("missing_readings"),
        )
        .drop("storm")
    )


STORM_EVENTS_SQL = """
WITH d AS (""" + DEDUP_OBSERVATIONS_SQL + """),
r AS (SELECT station, "date" AS t, value FROM d WHERE datatype = 'QPCP' AND station IS NOT NULL AND "date" IS NOT NULL),
w AS (SELECT *, lag(t) OVER (PARTITION BY station ORDER BY t) AS prev FROM r WHERE value BETWEEN 1 AND 99989),
g AS (SELECT *, sum(CASE WHEN prev IS NULL OR t - prev > 21600000 THEN 1 ELSE 0 END) OVER (PARTITION BY station ORDER BY t) AS storm FROM w),
s AS (
  SELECT station, min(t) AS storm_start, max(t) AS storm_end, count(*) AS wet_readings,
         CAST(sum(value) AS BIGINT) AS precip_total, max(value) AS peak_value
  FROM g GROUP BY station, storm
)
SELECT s.*, (SELECT count(*) FROM r WHERE r.station = s.station AND r.value = 99999
             AND r.t BETWEEN s.storm_start AND s.storm_end) AS missing_readings
FROM s
"""


def daily_revisions(obs: DataFrame, published_up_to: int) -> DataFrame:
    """Daily totals that were published and that later batches changed.

    Published figures rest on the batches up to the stamp ``published_up_to``,
    current ones on all batches. Both come out of one pass: for each reading,
    the value in force then and the value in force now.
    """
    stamped = precipitation(obs).where(F.col(STAMP).isNotNull())
    per_stamp = by_reading(stamped.select("station", "date", STAMP, "value"), ["station", "date"]).groupBy("station", "date", STAMP).agg(F.max("value").alias("value"))
    then = F.when(F.col(STAMP) <= published_up_to, F.col(STAMP))
    readings = per_stamp.groupBy("station", "date").agg(
        F.max_by("value", then).alias("old"), F.max_by("value", STAMP).alias("new")
    )
    figures = []
    for side in ("old", "new"):
        valid = is_valid_reading(side)
        figures.append(F.nullif(F.count_if(valid), F.lit(0)).alias(f"{side}_readings"))
        figures.append(F.sum(F.when(valid, F.col(side))).alias(f"{side}_total"))
    daily = readings.groupBy("station", utc_day("date").alias("obs_day")).agg(*figures)
    same = F.col("old_readings").eqNullSafe(F.col("new_readings")) & F.col("old_total").eqNullSafe(F.col("new_total"))
    return daily.where(F.col("old_readings").isNotNull() & ~same)


_DAILY_SQL = """
SELECT station, DATE '1970-01-01' + CAST(floor("date" / 86400000) AS INTEGER) AS obs_day,
       count(*) AS readings, CAST(sum(value) AS BIGINT) AS total
FROM (SELECT * FROM {rows}
      QUALIFY row_number() OVER (PARTITION BY station, "date" ORDER BY ingestion_timestamp_ms DESC, value DESC NULLS LAST) = 1)
WHERE value <> 99999 GROUP BY 1, 2
"""

DAILY_REVISIONS_SQL = """
WITH m AS (SELECT coalesce(max(last_ingestion_timestamp_ms), 0) AS mark FROM run_state
           WHERE pipeline_name = 'station_missing_stats_daily'),
c AS (SELECT * FROM precip_obs WHERE datatype = 'QPCP' AND station IS NOT NULL AND "date" IS NOT NULL
      AND ingestion_timestamp_ms IS NOT NULL),
p AS (SELECT c.* FROM c, m WHERE ingestion_timestamp_ms <= mark),
o AS (""" + _DAILY_SQL.format(rows="p") + """),
n AS (""" + _DAILY_SQL.format(rows="c") + """)
SELECT o.station, o.obs_day, o.readings AS old_readings, o.total AS old_total, n.readings AS new_readings, n.total AS new_total
FROM o LEFT JOIN n ON o.station = n.station AND o.obs_day = n.obs_day
WHERE o.readings IS DISTINCT FROM n.readings OR o.total IS DISTINCT FROM n.total
"""


def _estimates(known: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` with ``estimate``: the median of the station's known readings, else the network's.

    Exact medians merge counts per distinct value. There are fewer than
    100,000 of those, however many rows a station has.
    """
    overall = known.agg(F.median("value")).first()[0]
    medians = known.groupBy("station").agg(F.median("value").alias("estimate"))
    return wanted.join(medians, "station", "left").withColumn("estimate", F.coalesce("estimate", F.lit(overall).cast("double")))


def fill_missing_readings(obs: DataFrame) -> DataFrame:
    """An estimate for every missing precipitation reading; null only if there is no usable reading at all."""
    readings = dedup_values(precipitation(obs))
    return _estimates(readings.where(is_usable("value")), readings.where(is_missing("value")).select("station", "date"))


def fill_error(obs: DataFrame) -> DataFrame:
    """Mean absolute error of the estimates, per station, on a tenth of the usable readings that is hidden from them."""
    usable = dedup_values(precipitation(obs)).where(is_usable("value"))
    hidden = F.pmod(F.xxhash64("station", "date"), F.lit(HIDDEN_EVERY)) == 0
    tested = _estimates(usable.where(~hidden), usable.where(hidden).select("station", "date", "value"))
    return tested.groupBy("station").agg(
        F.count("*").alias("hidden_readings"), F.avg(F.abs(F.col("estimate") - F.col("value"))).alias("mean_abs_error")
    )
