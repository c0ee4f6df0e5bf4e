"""Missing-data profiles and reading-quality reports over the observation table.

All operators here are grouped aggregations. Spark plans them as a partial
(map-side) aggregation, one shuffle on the grouping keys and a final merge, so
a station that holds a large share of the rows adds rows to many map-side
partial aggregates but only one small partial result per task to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.columns import (
    MISSING_SENTINEL,
    MS_PER_DAY,
    MS_PER_SLOT,
    SLOTS_PER_DAY,
    floor_div,
    is_missing,
    is_valid_reading,
    ratio,
    utc_day,
    utc_hour_start,
)
from pluvio.functions.text import canonical_station
from pluvio.session import shared_dir


def missing_profile(obs: DataFrame, keys: list[str | Column], sentinel: int = MISSING_SENTINEL) -> DataFrame:
    """Per-group row count, sentinel count and their ratio.

    Every row counts toward the total, including NULL readings, NULL dates
    and repeated rows; only the exact sentinel counts as missing. NULL keys
    form their own group.
    """
    return (
        obs.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("total_observations"),
            F.count_if(is_missing("value", sentinel)).alias("missing_observations"),
        )
        .withColumn("missing_pct", ratio("missing_observations", "total_observations"))
    )


def station_missing_stats(obs: DataFrame, sentinel: int = MISSING_SENTINEL) -> DataFrame:
    """Full recompute of the per-station missing-data profile."""
    return missing_profile(obs, ["station"], sentinel)


STATION_MISSING_STATS_SQL = """
SELECT station,
       count(*) AS total_observations,
       count(*) FILTER (WHERE value = 99999) AS missing_observations,
       (count(*) FILTER (WHERE value = 99999))::DOUBLE / count(*) AS missing_pct
FROM precip_obs
GROUP BY station
"""


def missing_by_datatype(obs: DataFrame, sentinel: int = MISSING_SENTINEL) -> DataFrame:
    """Missing-data profile per station and measurement kind."""
    return missing_profile(obs, ["station", "datatype"], sentinel)


MISSING_BY_DATATYPE_SQL = """
SELECT station, datatype,
       count(*) AS total_observations,
       count(*) FILTER (WHERE value = 99999) AS missing_observations,
       (count(*) FILTER (WHERE value = 99999))::DOUBLE / count(*) AS missing_pct
FROM precip_obs
GROUP BY station, datatype
"""


def daily_missing_profile(obs: DataFrame, sentinel: int = MISSING_SENTINEL) -> DataFrame:
    """Missing-data profile per station and UTC observation day (NULL date: NULL day)."""
    with_day = obs.select("station", "value", utc_day("date").alias("obs_day"))
    return missing_profile(with_day, ["station", "obs_day"], sentinel)


DAILY_MISSING_PROFILE_SQL = """
SELECT station,
       DATE '1970-01-01' + CAST(floor("date" / 86400000) AS INTEGER) AS obs_day,
       count(*) AS total_observations,
       count(*) FILTER (WHERE value = 99999) AS missing_observations,
       (count(*) FILTER (WHERE value = 99999))::DOUBLE / count(*) AS missing_pct
FROM precip_obs
GROUP BY 1, 2
"""


def _slot_bits(slot_column: str, low: bool) -> Column:
    """One-hot bit of a day slot in the low (0-63) or high (64-95) word."""
    if low:
        return F.expr(f"CASE WHEN {slot_column} < 64 THEN shiftleft(CAST(1 AS BIGINT), {slot_column}) END")
    return F.expr(f"CASE WHEN {slot_column} >= 64 THEN shiftleft(CAST(1 AS BIGINT), {slot_column} - 64) END")


def daily_completeness(obs: DataFrame, sentinel: int = MISSING_SENTINEL) -> DataFrame:
    """Share of the 96 fifteen-minute slots of each station-day with a usable reading.

    Each row sets one bit of a 96-bit slot mask held in two ``bigint`` words;
    the per-day masks are OR-ed together by a fixed-width hash aggregation
    (partial aggregation included) and the set bits are counted at the end.
    This counts distinct slots without a distinct-aggregate expansion or any
    per-group collection.
    """
    base = obs.where(F.col("station").isNotNull() & F.col("date").isNotNull())
    day_index = floor_div("date", MS_PER_DAY)
    slot_in_day = (floor_div("date", MS_PER_SLOT) - day_index * F.lit(SLOTS_PER_DAY)).cast("int")
    valid = is_valid_reading("value", sentinel)
    marked = base.select(
        "station",
        F.date_from_unix_date(day_index.cast("int")).alias("obs_day"),
        slot_in_day.alias("slot"),
        valid.alias("valid"),
    ).select(
        "station",
        "obs_day",
        _slot_bits("slot", True).alias("lo"),
        _slot_bits("slot", False).alias("hi"),
        "valid",
    )
    per_day = marked.groupBy("station", "obs_day").agg(
        F.bit_or("lo").alias("lo"),
        F.bit_or("hi").alias("hi"),
        F.bit_or(F.when(F.col("valid"), F.col("lo"))).alias("vlo"),
        F.bit_or(F.when(F.col("valid"), F.col("hi"))).alias("vhi"),
    )

    def bits(c: str) -> Column:
        return F.coalesce(F.bit_count(F.col(c)), F.lit(0)).cast("long")

    return per_day.select(
        "station",
        "obs_day",
        (bits("lo") + bits("hi")).alias("slots_reported"),
        (bits("vlo") + bits("vhi")).alias("slots_valid"),
        ((bits("vlo") + bits("vhi")).cast("double") / F.lit(float(SLOTS_PER_DAY))).alias("completeness"),
    )


DAILY_COMPLETENESS_SQL = """
SELECT station,
       DATE '1970-01-01' + CAST(floor("date" / 86400000) AS INTEGER) AS obs_day,
       count(DISTINCT floor("date" / 900000)) AS slots_reported,
       count(DISTINCT floor("date" / 900000)) FILTER (WHERE value IS NOT NULL AND value <> 99999) AS slots_valid,
       (count(DISTINCT floor("date" / 900000)) FILTER (WHERE value IS NOT NULL AND value <> 99999))::DOUBLE / 96 AS completeness
FROM precip_obs
WHERE station IS NOT NULL AND "date" IS NOT NULL
GROUP BY 1, 2
"""


def station_coverage_calendar(obs: DataFrame) -> DataFrame:
    """Reported and valid slots of every station on every day from its first to its last, silent days included.

    Each day on which a station reported also yields the silent days up to the
    next such day, so the calendar needs no join.
    """
    days = daily_completeness(obs).drop("completeness")
    next_day = F.lead("obs_day").over(Window.partitionBy("station").orderBy("obs_day"))
    until = F.coalesce(F.date_sub(next_day, 1), F.col("obs_day"))
    each = days.withColumn("until", until).select("*", F.explode(F.sequence("obs_day", "until")).alias("day"))
    reported = F.col("day") == F.col("obs_day")
    return each.select(
        "station",
        F.col("day").alias("obs_day"),
        *[F.when(reported, F.col(c)).otherwise(0).alias(c) for c in ("slots_reported", "slots_valid")],
    )


STATION_COVERAGE_CALENDAR_SQL = """
WITH d AS (""" + DAILY_COMPLETENESS_SQL + """),
c AS (SELECT station, CAST(unnest(generate_series(min(obs_day)::TIMESTAMP, max(obs_day)::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS obs_day
      FROM d GROUP BY station)
SELECT c.station, c.obs_day, coalesce(d.slots_reported, 0) AS slots_reported, coalesce(d.slots_valid, 0) AS slots_valid
FROM c LEFT JOIN d ON c.station = d.station AND c.obs_day = d.obs_day
"""


def hourly_precip_totals(obs: DataFrame, datatype: str = "QPCP", sentinel: int = MISSING_SENTINEL) -> DataFrame:
    """Hourly totals per station from valid readings of one datatype."""
    valid = obs.where(
        (F.col("datatype") == datatype)
        & F.col("station").isNotNull()
        & F.col("date").isNotNull()
        & is_valid_reading("value", sentinel)
    )
    return valid.groupBy("station", utc_hour_start("date").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("value").alias("precip_total")
    )


HOURLY_PRECIP_TOTALS_SQL = """
SELECT station, make_timestamp(CAST(floor("date" / 3600000) * 3600000 * 1000 AS BIGINT)) AS hour_start,
       count(*) AS readings, CAST(sum(value) AS BIGINT) AS precip_total
FROM precip_obs
WHERE datatype = 'QPCP' AND station IS NOT NULL AND "date" IS NOT NULL
  AND value IS NOT NULL AND value <> 99999
GROUP BY 1, 2
"""


def daily_precip_totals(deduplicated: DataFrame, datatype: str = "QPCP", sentinel: int = MISSING_SENTINEL) -> DataFrame:
    """Daily totals per station over de-duplicated observations (each reading once)."""
    valid = deduplicated.where(
        (F.col("datatype") == datatype)
        & F.col("station").isNotNull()
        & F.col("date").isNotNull()
        & is_valid_reading("value", sentinel)
    )
    return valid.groupBy("station", utc_day("date").alias("obs_day")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("value").alias("precip_total")
    )


def value_range_check(obs: DataFrame, sentinel: int = MISSING_SENTINEL) -> DataFrame:
    """Rows per station and reading class (ok, sentinel, null, negative, near_sentinel)."""
    v = F.col("value")
    value_class = (
        F.when(v.isNull(), F.lit("null"))
        .when(v == sentinel, F.lit("sentinel"))
        .when(v < 0, F.lit("negative"))
        .when(v.between(sentinel - 9, sentinel - 1) | (v > sentinel), F.lit("near_sentinel"))
        .otherwise(F.lit("ok"))
    )
    return obs.groupBy("station", value_class.alias("value_class")).agg(F.count(F.lit(1)).alias("rows"))


VALUE_RANGE_CHECK_SQL = """
SELECT station,
       CASE WHEN value IS NULL THEN 'null'
            WHEN value = 99999 THEN 'sentinel'
            WHEN value < 0 THEN 'negative'
            WHEN value BETWEEN 99990 AND 99998 OR value > 99999 THEN 'near_sentinel'
            ELSE 'ok' END AS value_class,
       count(*) AS rows
FROM precip_obs
GROUP BY 1, 2
"""


def attribute_flag_counts(obs: DataFrame) -> DataFrame:
    """Occurrences of each flag token at each list position (from 1).

    Distinct stations per (position, token) are counted in two aggregation
    levels - first per (position, token, station), then per (position, token)
    - so both levels combine map-side and no per-group set is built.
    """
    tokens = obs.where(F.col("attributes").isNotNull()).select(
        "station", F.posexplode("attributes").alias("pos", "token")
    )
    per_station = tokens.groupBy((F.col("pos") + 1).cast("int").alias("position"), "token", "station").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_station.groupBy("position", "token").agg(
        F.sum("n").cast("long").alias("occurrences"),
        F.count("station").alias("stations"),
    )


ATTRIBUTE_FLAG_COUNTS_SQL = """
WITH t AS (
  SELECT station, unnest(attributes) AS token, generate_subscripts(attributes, 1) AS position
  FROM precip_obs WHERE attributes IS NOT NULL
)
SELECT CAST(position AS INTEGER) AS position, token, count(*) AS occurrences,
       count(DISTINCT station) AS stations
FROM t GROUP BY 1, 2
"""


def daily_rollup(obs: DataFrame, sentinel: int = MISSING_SENTINEL) -> DataFrame:
    """Observation and missing counts per (day, datatype), per day, and overall.

    A ROLLUP over (obs_day, datatype); the level label comes from the grouping
    id, so real NULL days or datatypes stay distinguishable from subtotals.
    """
    with_day = obs.select(utc_day("date").alias("obs_day"), "datatype", "value")
    rolled = with_day.rollup("obs_day", "datatype").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("total"),
        F.count_if(is_missing("value", sentinel)).alias("missing"),
    )
    level = F.when(F.col("gid") == 0, "day_datatype").otherwise("day")
    parts = rolled.where("gid < 3").select(level.alias("level"), "obs_day", "datatype", "total", "missing")
    # The grand total comes from the days, so that an empty table has one as well.
    totals = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("total", "missing")]
    overall = parts.where("level = 'day'").agg(*totals)
    return parts.unionByName(overall.withColumn("level", F.lit("all")), allowMissingColumns=True)


DAILY_ROLLUP_SQL = """
SELECT CASE grouping(obs_day, datatype) WHEN 0 THEN 'day_datatype' WHEN 1 THEN 'day' ELSE 'all' END AS level,
       obs_day, datatype, count(*) AS total, count(*) FILTER (WHERE value = 99999) AS missing
FROM (SELECT DATE '1970-01-01' + CAST(floor("date" / 86400000) AS INTEGER) AS obs_day, datatype, value FROM precip_obs)
GROUP BY ROLLUP (obs_day, datatype)
"""


def _station_ratios(obs: DataFrame, sentinel: int) -> DataFrame:
    return station_missing_stats(obs.where(F.col("station").isNotNull()), sentinel)


def worst_stations(obs: DataFrame, min_total: int = 100, n: int = 20, sentinel: int = MISSING_SENTINEL) -> DataFrame:
    """The ``n`` stations with the highest missing ratio among those with enough rows.

    The ordering is a top-k (``TakeOrderedAndProject``): every task keeps its
    own best ``n`` and only those reach the final merge.
    """
    ranked = (
        _station_ratios(obs, sentinel)
        .where(F.col("total_observations") >= min_total)
        .orderBy(F.desc("missing_pct"), F.desc("total_observations"), F.asc("station"))
        .limit(n)
    )
    order = Window.orderBy(F.desc("missing_pct"), F.desc("total_observations"), F.asc("station"))
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "station",
        "total_observations",
        "missing_observations",
        "missing_pct",
    )


WORST_STATIONS_SQL = """
WITH s AS (
  SELECT station, count(*) AS total_observations,
         count(*) FILTER (WHERE value = 99999) AS missing_observations,
         (count(*) FILTER (WHERE value = 99999))::DOUBLE / count(*) AS missing_pct
  FROM precip_obs WHERE station IS NOT NULL GROUP BY station
)
SELECT CAST(row_number() OVER (ORDER BY missing_pct DESC, total_observations DESC, station ASC) AS INTEGER) AS rank,
       station, total_observations, missing_observations, missing_pct
FROM s WHERE total_observations >= 100
ORDER BY rank LIMIT 20
"""


def nearest_rank_percentiles(values: DataFrame, column: str, percents: list[int]) -> DataFrame:
    """One row: ``n``, the number of non-NULL values, their exact percentiles as ``p<percent>``, and ``highest``.

    For p, the smallest value that at least p percent of all values do not exceed.
    Different values are spread over tasks by range and ranked there; one task
    only adds up the sizes of these ranges, so none holds all values.
    """
    shared_dir(values.sparkSession)
    counts = values.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("copies"))
    # Stored, so that the ranges are the same in both uses.
    ranges = counts.repartitionByRange(column).withColumn("range", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("range").agg(F.sum("copies").alias("size"))
    sizes = sizes.select(
        "range", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"), F.sum("size").over(Window.partitionBy()).alias("n")
    )
    rank = F.col("before") + F.sum("copies").over(Window.partitionBy("range").orderBy(column))
    ranked = ranges.join(sizes, "range").withColumn("rank", rank)
    return ranked.agg(
        F.coalesce(F.max("n"), F.lit(0)).alias("n"),
        *[F.min(F.when(F.col("rank") * 100 >= F.col("n") * p, F.col(column))).alias(f"p{p}") for p in percents],
        F.max(column).alias("highest"),
    )


def missing_pct_percentiles(obs: DataFrame, sentinel: int = MISSING_SENTINEL) -> DataFrame:
    """Exact nearest-rank percentiles (p50, p90, p99) of the per-station ratio, and the highest one."""
    found = nearest_rank_percentiles(_station_ratios(obs, sentinel), "missing_pct", [50, 90, 99])
    return found.withColumnsRenamed({"n": "stations", "highest": "max_pct"})


MISSING_PCT_PERCENTILES_SQL = """
WITH s AS (
  SELECT (count(*) FILTER (WHERE value = 99999))::DOUBLE / count(*) AS r
  FROM precip_obs WHERE station IS NOT NULL GROUP BY station
), k AS (SELECT r, row_number() OVER (ORDER BY r) AS rk, count(*) OVER () AS n FROM s)
SELECT CAST(max(n) AS BIGINT) AS stations,
       max(r) FILTER (WHERE rk = greatest(1, ceil(0.50 * n))) AS p50,
       max(r) FILTER (WHERE rk = greatest(1, ceil(0.90 * n))) AS p90,
       max(r) FILTER (WHERE rk = greatest(1, ceil(0.99 * n))) AS p99,
       max(r) AS max_pct
FROM k
"""


def missing_pct_histogram(obs: DataFrame, bands: int = 10, sentinel: int = MISSING_SENTINEL) -> DataFrame:
    """Stations per band of missing ratio; ``bands`` rows, empty bands included."""
    spark = obs.sparkSession
    r = F.col("missing_pct")
    guess = F.floor(r * bands).cast("int")
    # floor(r * bands) can land one band off when r * bands rounds across an
    # integer; settle on the band b with b / bands <= r < (b + 1) / bands.
    exact = (
        F.when((guess + 1) / F.lit(float(bands)) <= r, guess + 1)
        .when(guess / F.lit(float(bands)) > r, guess - 1)
        .otherwise(guess)
    )
    band = F.least(exact, F.lit(bands - 1)).cast("int")
    counts = _station_ratios(obs, sentinel).groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("stations"))
    all_bands = spark.range(bands).select(F.col("id").cast("int").alias("band"))
    return (
        all_bands.join(counts, "band", "left")
        .select(
            "band",
            (F.col("band") / F.lit(float(bands))).alias("lower"),
            F.coalesce(F.col("stations"), F.lit(0)).cast("long").alias("stations"),
        )
    )


MISSING_PCT_HISTOGRAM_SQL = """
WITH s AS (
  SELECT (count(*) FILTER (WHERE value = 99999))::DOUBLE / count(*) AS r
  FROM precip_obs WHERE station IS NOT NULL GROUP BY station
), b AS (SELECT CAST(least(floor(r * 10), 9) AS INTEGER) AS band FROM s)
SELECT CAST(g.band AS INTEGER) AS band, g.band / 10.0 AS lower, count(b.band) AS stations
FROM range(10) g(band) LEFT JOIN b ON b.band = g.band
GROUP BY g.band
"""


def station_name_variants(obs: DataFrame, stats: DataFrame) -> DataFrame:
    """Station ids stored under several spellings (case, spaces, Unicode width).

    Only the distinct station texts of both tables reach the vectorised
    Unicode normalisation helper (it is marked non-deterministic so the
    optimiser never moves it below the de-duplication onto every row).
    Observation rows are counted per text by a normal aggregation, joined to
    the texts, and one aggregation per canonical form collects the spellings
    (a handful per form) and sums the rows.
    """
    texts = (
        obs.select("station")
        .union(stats.select("station"))
        .where(F.col("station").isNotNull())
        .distinct()
    )
    canon = texts.withColumn("canonical", canonical_station(F.col("station")))
    row_counts = obs.where(F.col("station").isNotNull()).groupBy("station").agg(F.count(F.lit(1)).alias("rows"))
    per_form = canon.join(row_counts, "station", "left").groupBy("canonical").agg(
        F.count(F.lit(1)).alias("n"),
        F.array_sort(F.collect_list("station")).alias("spellings"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("obs_rows"),
    )
    return per_form.where(F.col("n") >= 2).select("canonical", "spellings", "obs_rows")
