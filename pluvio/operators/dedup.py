"""Repeated and re-ingested observations.

The API can be paged over the same date range twice, and a batch can carry
exact repeats, so the same reading may be stored several times. These
operators find the copies and keep one row per (station, datatype, time).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions.columns import MISSING_SENTINEL
from pluvio.operators.quality import station_missing_stats
from pluvio.schemas import OBSERVATION_COLUMNS, STAMP


READING = ["station", "datatype", "date"]
# Stored rows that one task combines, so that its memory does not depend on the size of the table.
ROWS_PER_TASK = 1_000_000


def combining_tasks(rows: DataFrame) -> int:
    """How many tasks combine ``rows``, which are counted first: it follows their number, and is at least the session's own."""
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // ROWS_PER_TASK))


def by_reading(rows: DataFrame, keys: Sequence[str] = READING, tasks: int | None = None) -> DataFrame:
    """All copies of a reading in one task, so that every grouping on it and more columns runs there without a further shuffle.

    Most readings have few copies. Combining them in the tasks that read the table would
    keep nearly all their rows in memory and still shuffle them. The number of partitions is
    given, as Spark would else merge them by size, and shuffled readings take few bytes each.
    """
    return rows.repartition(tasks or combining_tasks(rows), *keys)


def duplicate_observations(obs: DataFrame) -> DataFrame:
    """Observation groups stored more than once, with where they were stored.

    Rows are grouped on (station, datatype, date, value, attributes) with NULL
    equal to NULL and arrays compared element by element. Distinct stamps are
    counted in two aggregation levels, both where the copies of a reading have met.
    Spark aggregates structs in sorted order, so both levels share one sort, which
    can spill, and no table of all groups is held.
    """
    keys = ["station", "datatype", "date", "value", "attributes"]
    per_stamp = by_reading(obs.select(*keys, STAMP)).groupBy(*keys, STAMP).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.when(F.col(STAMP).isNotNull(), F.struct(STAMP))).alias("batch")
    )
    return (
        per_stamp.groupBy(*keys)
        .agg(
            F.sum("n").cast("long").alias("copies"),
            F.count("batch").alias("batches"),
            F.min("batch")[STAMP].alias("first_stamp"),
            F.max("batch")[STAMP].alias("last_stamp"),
        )
        .where(F.col("copies") > 1)
    )


DUPLICATE_OBSERVATIONS_SQL = """
SELECT station, datatype, "date", value, attributes, count(*) AS copies,
       count(DISTINCT ingestion_timestamp_ms) AS batches,
       min(ingestion_timestamp_ms) AS first_stamp, max(ingestion_timestamp_ms) AS last_stamp
FROM precip_obs
GROUP BY station, datatype, "date", value, attributes
HAVING count(*) > 1
"""


def dedup_observations(obs: DataFrame) -> DataFrame:
    """One row per (station, datatype, date), preferring the latest ingestion.

    Within a key the kept row has the highest stamp, then the greatest value,
    then the greatest comma-joined attributes (NULL lowest each time). The
    choice is a ``max`` over a struct ordered by those fields (a sort-based
    aggregation, since the buffer holds text). It keeps one row per key in memory,
    however often a key is repeated.
    Rows with a NULL date have no observation time to match on and are all
    kept unchanged. Jobs that need only the kept value use ``dedup_values``.
    """
    dated = by_reading(obs.select(*OBSERVATION_COLUMNS).where(F.col("date").isNotNull()))
    best = F.max(
        F.struct(
            F.col(STAMP).alias("s"),
            F.col("value").alias("v"),
            F.array_join("attributes", ",").alias("j"),
            F.col("attributes").alias("a"),
        )
    ).alias("best")
    kept = dated.groupBy("station", "datatype", "date").agg(best)
    kept = kept.select(
        "station",
        "datatype",
        "date",
        F.col("best.a").alias("attributes"),
        F.col("best.v").alias("value"),
        F.col("best.s").alias(STAMP),
    )
    undated = obs.where(F.col("date").isNull()).select(*OBSERVATION_COLUMNS)
    return kept.unionByName(undated)


DEDUP_OBSERVATIONS_SQL = """
SELECT station, datatype, "date", attributes, value, ingestion_timestamp_ms FROM (
  SELECT *, row_number() OVER (
    PARTITION BY station, datatype, "date"
    ORDER BY ingestion_timestamp_ms DESC NULLS LAST, value DESC NULLS LAST,
             array_to_string(attributes, ',') DESC NULLS LAST) AS rn
  FROM precip_obs WHERE "date" IS NOT NULL)
WHERE rn = 1
UNION ALL
SELECT station, datatype, "date", attributes, value, ingestion_timestamp_ms FROM precip_obs WHERE "date" IS NULL
"""


# Stands in for a NULL stamp when ordering: lower than every real stamp.
_NULL_STAMP_ORDER = -(2**63)


def dedup_values(obs: DataFrame, tasks: int | None = None) -> DataFrame:
    """Station, datatype, date and value of the rows ``dedup_observations`` keeps.

    The kept value is the greatest value among the copies with the highest
    stamp; the attributes tie-break can only choose between copies with equal
    stamp and value, so it never changes the value. That makes the choice two
    fixed-width hash aggregations - the greatest value per (key, stamp), then
    the value at the greatest stamp per key - after one shuffle, with no
    sort and no string or array in the aggregation buffers. ``tasks`` is for
    callers that know ``combining_tasks`` already.
    """
    order_stamp = F.coalesce(F.col(STAMP), F.lit(_NULL_STAMP_ORDER)).alias("s")
    dated = by_reading(obs.where(F.col("date").isNotNull()).select(*READING, order_stamp, "value"), tasks=tasks)
    per_stamp = dated.groupBy("station", "datatype", "date", "s").agg(F.max("value").alias("v"))
    kept = per_stamp.groupBy("station", "datatype", "date").agg(F.max_by("v", "s").alias("value"))
    undated = obs.where(F.col("date").isNull()).select("station", "datatype", "date", "value")
    return kept.unionByName(undated)


def dedup_missing_stats(obs: DataFrame, sentinel: int = MISSING_SENTINEL) -> DataFrame:
    """Per-station missing-data profile after removing repeats and re-ingestions."""
    return station_missing_stats(dedup_values(obs), sentinel)


DEDUP_MISSING_STATS_SQL = """
WITH d AS (""" + DEDUP_OBSERVATIONS_SQL + """)
SELECT station, count(*) AS total_observations,
       count(*) FILTER (WHERE value = 99999) AS missing_observations,
       (count(*) FILTER (WHERE value = 99999))::DOUBLE / count(*) AS missing_pct
FROM d GROUP BY station
"""

DAILY_PRECIP_TOTALS_SQL = """
WITH d AS (""" + DEDUP_OBSERVATIONS_SQL + """)
SELECT station, DATE '1970-01-01' + CAST(floor("date" / 86400000) AS INTEGER) AS obs_day,
       count(*) AS readings, CAST(sum(value) AS BIGINT) AS precip_total
FROM d
WHERE datatype = 'QPCP' AND station IS NOT NULL AND "date" IS NOT NULL AND value IS NOT NULL AND value <> 99999
GROUP BY 1, 2
"""
