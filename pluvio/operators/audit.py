"""Audits of the observation and statistics tables.

* ``ingestion_overview`` / ``latest_sample`` prove ingestion is happening.
* ``station_overview`` / ``batch_profile`` / ``batch_freshness`` profile coverage.
* ``align_stats`` / ``reconcile_stats`` compare stored statistics with a full
  recompute; no mismatch means the incrementally kept aggregate is valid.
* ``stats_validation`` checks the stored statistics on their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.columns import MISSING_SENTINEL, is_missing, millis_to_timestamp, ratio
from pluvio.operators.quality import station_missing_stats
from pluvio.schemas import STAMP


def ingestion_overview(obs: DataFrame) -> DataFrame:
    """One row: row count and the ranges of observation and ingestion times."""
    return obs.agg(
        F.count(F.lit(1)).alias("rows"),
        millis_to_timestamp(F.min("date")).alias("min_observation_ts"),
        millis_to_timestamp(F.max("date")).alias("max_observation_ts"),
        millis_to_timestamp(F.min(STAMP)).alias("first_ingest_ts"),
        millis_to_timestamp(F.max(STAMP)).alias("last_ingest_ts"),
    )


INGESTION_OVERVIEW_SQL = """
SELECT count(*) AS rows,
       make_timestamp(min("date") * 1000) AS min_observation_ts,
       make_timestamp(max("date") * 1000) AS max_observation_ts,
       make_timestamp(min(ingestion_timestamp_ms) * 1000) AS first_ingest_ts,
       make_timestamp(max(ingestion_timestamp_ms) * 1000) AS last_ingest_ts
FROM precip_obs
"""


def latest_sample(obs: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most recently ingested rows under a total order.

    Newest stamp first (NULL stamps last), ties broken on every other column
    ascending with NULL first, so the sample is deterministic. Planned as a
    top-k: each task keeps its own first ``n`` rows.
    """
    return obs.orderBy(
        F.col(STAMP).desc_nulls_last(),
        F.col("station").asc_nulls_first(),
        F.col("datatype").asc_nulls_first(),
        F.col("date").asc_nulls_first(),
        F.col("value").asc_nulls_first(),
        F.col("attributes").asc_nulls_first(),
    ).limit(n)


LATEST_SAMPLE_SQL = """
SELECT station, datatype, "date", attributes, value, ingestion_timestamp_ms FROM precip_obs
ORDER BY ingestion_timestamp_ms DESC NULLS LAST, station NULLS FIRST, datatype NULLS FIRST,
         "date" NULLS FIRST, value NULLS FIRST, attributes NULLS FIRST
LIMIT 20
"""


def station_overview(obs: DataFrame) -> DataFrame:
    """Per-station coverage: rows, batches, unparsed dates and time ranges.

    Distinct batches are counted in two aggregation levels (per station and
    stamp, then per station) so both combine map-side.
    """
    per_batch = obs.groupBy("station", STAMP).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("date").isNull()).alias("null_dates"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return per_batch.groupBy("station").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count(STAMP).alias("batches"),
        F.sum("null_dates").cast("long").alias("null_dates"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.min(STAMP).alias("first_stamp"),
        F.max(STAMP).alias("last_stamp"),
    )


STATION_OVERVIEW_SQL = """
SELECT station, count(*) AS rows, count(DISTINCT ingestion_timestamp_ms) AS batches,
       count(*) FILTER (WHERE "date" IS NULL) AS null_dates,
       min("date") AS first_date, max("date") AS last_date,
       min(ingestion_timestamp_ms) AS first_stamp, max(ingestion_timestamp_ms) AS last_stamp
FROM precip_obs GROUP BY station
"""


def batch_profile(obs: DataFrame, sentinel: int = MISSING_SENTINEL) -> DataFrame:
    """Quality profile of each ingestion batch (NULL stamp is one group)."""
    per_station = obs.groupBy(STAMP, "station").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_missing("value", sentinel)).alias("missing"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_if(F.col("date").isNull()).alias("null_dates"),
    )
    return (
        per_station.groupBy(STAMP)
        .agg(
            F.sum("rows").cast("long").alias("rows"),
            F.count("station").alias("stations"),
            F.sum("missing").cast("long").alias("missing"),
            F.sum("null_values").cast("long").alias("null_values"),
            F.sum("null_dates").cast("long").alias("null_dates"),
        )
        .withColumn("missing_pct", ratio("missing", "rows"))
    )


BATCH_PROFILE_SQL = """
SELECT ingestion_timestamp_ms, count(*) AS rows, count(DISTINCT station) AS stations,
       count(*) FILTER (WHERE value = 99999) AS missing,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE "date" IS NULL) AS null_dates,
       (count(*) FILTER (WHERE value = 99999))::DOUBLE / count(*) AS missing_pct
FROM precip_obs GROUP BY ingestion_timestamp_ms
"""


def batch_freshness(obs: DataFrame) -> DataFrame:
    """How far each batch's stamp lags the newest observation it carries."""
    return (
        obs.where(F.col(STAMP).isNotNull())
        .groupBy(STAMP)
        .agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))
        .withColumn("lag_ms", F.col(STAMP) - F.col("max_date"))
    )


BATCH_FRESHNESS_SQL = """
SELECT ingestion_timestamp_ms, min("date") AS min_date, max("date") AS max_date,
       ingestion_timestamp_ms - max("date") AS lag_ms
FROM precip_obs WHERE ingestion_timestamp_ms IS NOT NULL GROUP BY ingestion_timestamp_ms
"""

RECONCILE_COLUMNS = [
    "station",
    "recompute_total",
    "stats_total",
    "recompute_missing",
    "stats_missing",
    "recompute_pct",
    "stats_pct",
]


def _mismatch(tolerance: float) -> Column:
    rp, sp = F.col("recompute_pct"), F.col("stats_pct")
    return (
        ~F.col("recompute_total").eqNullSafe(F.col("stats_total"))
        | ~F.col("recompute_missing").eqNullSafe(F.col("stats_missing"))
        | (rp.isNotNull() & sp.isNotNull() & (F.abs(rp - sp) > F.lit(tolerance)))
        | (rp.isNull() != sp.isNull())
    )


def align_stats(obs: DataFrame, stats: DataFrame, null_safe: bool = True) -> DataFrame:
    """Pair a full recompute with the stored statistics, station by station (see ``pair_stats``)."""
    return pair_stats(station_missing_stats(obs), stats, null_safe)


def pair_stats(recomputed: DataFrame, stats: DataFrame, null_safe: bool = True) -> DataFrame:
    """Pair recomputed statistics with the stored ones.

    A full outer join on station (NULL matching NULL unless ``null_safe`` is
    False); every stored row pairs on its own, unpaired rows on either side
    keep NULLs for the other. ``r_present``/``s_present`` tell which side
    exists. Both inputs are one row per station (or close), so the join is a
    sort-merge join on the station key.
    """
    r = recomputed.select(
        F.col("station").alias("r_station"),
        F.col("total_observations").alias("recompute_total"),
        F.col("missing_observations").alias("recompute_missing"),
        F.col("missing_pct").alias("recompute_pct"),
        F.lit(True).alias("r_present"),
    )
    s = stats.select(
        F.col("station").alias("s_station"),
        F.col("total_observations").alias("stats_total"),
        F.col("missing_observations").alias("stats_missing"),
        F.col("missing_pct").alias("stats_pct"),
        F.lit(True).alias("s_present"),
    )
    cond = r.r_station.eqNullSafe(s.s_station) if null_safe else r.r_station == s.s_station
    joined = r.join(s, cond, "full_outer")
    return joined.select(
        F.when(F.col("r_present"), F.col("r_station")).otherwise(F.col("s_station")).alias("station"),
        *RECONCILE_COLUMNS[1:],
        F.coalesce(F.col("r_present"), F.lit(False)).alias("r_present"),
        F.coalesce(F.col("s_present"), F.lit(False)).alias("s_present"),
    )


def stats_alignment(obs: DataFrame, stats: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Every recompute/stored pair with a status label."""
    aligned = align_stats(obs, stats)
    status = (
        F.when(~F.col("s_present"), F.lit("only_recompute"))
        .when(~F.col("r_present"), F.lit("only_stats"))
        .when(_mismatch(tolerance), F.lit("mismatch"))
        .otherwise(F.lit("match"))
    )
    return aligned.select(*RECONCILE_COLUMNS, status.alias("status"))


def reconcile_stats_full(obs: DataFrame, stats: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Every mismatching pair, in no particular order (for repair at scale)."""
    return mismatches(align_stats(obs, stats), tolerance)


def mismatches(pairs: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """The pairs whose sides differ."""
    return pairs.where(_mismatch(tolerance)).select(*RECONCILE_COLUMNS)


def repaired_stats(obs: DataFrame, stats: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """The stored statistics with all rows of every mismatching station replaced by the recompute.

    Rows of other stations stay as they are, repeats included. A station
    without observations loses its rows.
    """
    pairs = align_stats(obs, stats).withColumn("wrong", _mismatch(tolerance))
    station = Window.partitionBy("station")
    pairs = pairs.withColumns(
        {"wrong": F.max("wrong").over(station), "copy": F.row_number().over(station.orderBy("recompute_total"))}
    )
    kept = pairs.where(~F.col("wrong") | (F.col("r_present") & (F.col("copy") == 1)))

    def pick(measure: str) -> Column:
        return F.when(F.col("wrong"), F.col(f"recompute_{measure}")).otherwise(F.col(f"stats_{measure}"))

    return kept.select(
        "station",
        pick("total").alias("total_observations"),
        pick("missing").alias("missing_observations"),
        pick("pct").alias("missing_pct"),
    )


def reconcile_stats(obs: DataFrame, stats: DataFrame, tolerance: float = 1e-9, limit: int = 50) -> DataFrame:
    """The first ``limit`` mismatches ordered by station, then the other columns.

    No rows means the stored aggregate equals the full recompute. The cap is
    the report's purpose; use ``reconcile_stats_full`` for every mismatch.
    """
    return reconcile_stats_full(obs, stats, tolerance).orderBy(
        *[F.col(c).asc_nulls_first() for c in RECONCILE_COLUMNS]
    ).limit(limit)


_RECONCILE_PAIRS_SQL = """
WITH r AS (
  SELECT station, count(*) AS total_observations,
         count(*) FILTER (WHERE value = 99999) AS missing_observations,
         (count(*) FILTER (WHERE value = 99999))::DOUBLE / count(*) AS missing_pct
  FROM precip_obs GROUP BY station
), s AS (SELECT *, row_number() OVER () AS sid FROM station_stats),
d AS (
  SELECT CASE WHEN r.total_observations IS NOT NULL THEN r.station ELSE s.station END AS station,
         r.total_observations AS recompute_total, s.total_observations AS stats_total,
         r.missing_observations AS recompute_missing, s.missing_observations AS stats_missing,
         r.missing_pct AS recompute_pct, s.missing_pct AS stats_pct,
         r.total_observations IS NOT NULL AS r_present, s.sid IS NOT NULL AS s_present
  FROM r FULL OUTER JOIN s ON r.station IS NOT DISTINCT FROM s.station
), m AS (
  SELECT *, (recompute_total IS DISTINCT FROM stats_total
             OR recompute_missing IS DISTINCT FROM stats_missing
             OR (recompute_pct IS NOT NULL AND stats_pct IS NOT NULL AND abs(recompute_pct - stats_pct) > 1e-9)
             OR ((recompute_pct IS NULL) <> (stats_pct IS NULL))) AS mismatch
  FROM d
)
"""

RECONCILE_STATS_FULL_SQL = _RECONCILE_PAIRS_SQL + """
SELECT station, recompute_total, stats_total, recompute_missing, stats_missing, recompute_pct, stats_pct
FROM m WHERE mismatch
"""

RECONCILE_STATS_SQL = RECONCILE_STATS_FULL_SQL + """
ORDER BY station NULLS FIRST, recompute_total NULLS FIRST, stats_total NULLS FIRST,
         recompute_missing NULLS FIRST, stats_missing NULLS FIRST, recompute_pct NULLS FIRST, stats_pct NULLS FIRST
LIMIT 50
"""

STATS_ALIGNMENT_SQL = _RECONCILE_PAIRS_SQL + """
SELECT station, recompute_total, stats_total, recompute_missing, stats_missing, recompute_pct, stats_pct,
       CASE WHEN NOT s_present THEN 'only_recompute' WHEN NOT r_present THEN 'only_stats'
            WHEN mismatch THEN 'mismatch' ELSE 'match' END AS status
FROM m
"""


def stats_validation(stats: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Stored statistics rows that are impossible on their own, with reasons.

    Repeated stations are found with a window count per station; the stored
    statistics hold about one row per station, so every window group is tiny.
    """
    t, m, p = F.col("total_observations"), F.col("missing_observations"), F.col("missing_pct")
    repeats = F.count(F.lit(1)).over(Window.partitionBy("station"))
    expected = m.cast("double") / t.cast("double")
    checks = [
        ("null_station", F.col("station").isNull()),
        ("repeated_station", F.col("station").isNotNull() & (repeats > 1)),
        ("bad_total", t.isNull() | (t < 1)),
        ("bad_missing", m.isNull() | (m < 0) | (t.isNotNull() & (m > t))),
        ("null_pct", p.isNull()),
        ("pct_out_of_range", p.isNotNull() & ((p < 0) | (p > 1))),
        (
            "pct_inconsistent",
            p.isNotNull() & t.isNotNull() & m.isNotNull() & (t != 0) & (F.abs(p - expected) > F.lit(tolerance)),
        ),
    ]
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull()
    )
    out = stats.select("station", "total_observations", "missing_observations", "missing_pct", F.array_sort(reasons).alias("reasons"))
    return out.where(F.size("reasons") > 0)


STATS_VALIDATION_SQL = """
WITH s AS (SELECT *, count(*) OVER (PARTITION BY station) AS n FROM station_stats),
r AS (
  SELECT station, total_observations, missing_observations, missing_pct,
         list_sort(list_filter([
           CASE WHEN station IS NULL THEN 'null_station' END,
           CASE WHEN station IS NOT NULL AND n > 1 THEN 'repeated_station' END,
           CASE WHEN total_observations IS NULL OR total_observations < 1 THEN 'bad_total' END,
           CASE WHEN missing_observations IS NULL OR missing_observations < 0
                     OR missing_observations > total_observations THEN 'bad_missing' END,
           CASE WHEN missing_pct IS NULL THEN 'null_pct' END,
           CASE WHEN missing_pct < 0 OR missing_pct > 1 THEN 'pct_out_of_range' END,
           CASE WHEN total_observations <> 0
                 AND abs(missing_pct - missing_observations::DOUBLE / total_observations) > 1e-9
                THEN 'pct_inconsistent' END], lambda x: x IS NOT NULL)) AS reasons
  FROM s
)
SELECT * FROM r WHERE len(reasons) > 0
"""


def refresh_audit_log(log: DataFrame, obs: DataFrame) -> DataFrame:
    """For each published refresh: the batch range it folded, its rows and stations, and the statistics it left.

    Batches are numbered in stamp order, and the two ends of each range are
    placed among them. The range is then a list of batch numbers, so rows are
    found by an equality join on the batch. Only one row per batch and per
    refresh is ever ordered as a whole.
    """
    wm = F.col("last_ingestion_timestamp_ms")
    previous = F.lag(wm, 1, 0).over(Window.partitionBy("pipeline_name").orderBy("refresh_id"))
    ranges = log.where("published").select("refresh_id", "pipeline_name", previous.alias("low"), wm.alias("high"), "stats_path")

    counts = obs.where(F.col(STAMP).isNotNull()).groupBy(STAMP, "station").agg(F.count("*").alias("n"))
    no_id = F.lit(None).cast("long")
    batches = counts.select(F.col(STAMP).alias("at"), F.lit(0).alias("end"), no_id.alias("refresh_id")).distinct()
    ends = ranges.where("high > low").select("refresh_id", F.inline(F.array(
        F.struct(F.col("low").alias("at"), F.lit(1).alias("end")), F.struct(F.col("high").alias("at"), F.lit(2).alias("end")))))
    upto = Window.orderBy("at", "end").rowsBetween(Window.unboundedPreceding, 0)
    placed = batches.unionByName(ends).withColumn("batch", F.count_if(F.col("end") == 0).over(upto))

    numbers = placed.where("end = 0").select(F.col("at").alias(STAMP), "batch")
    spans = placed.where("end > 0").groupBy("refresh_id").agg(F.min("batch").alias("first"), F.max("batch").alias("last"))
    folded = spans.where("last > first").select("refresh_id", F.explode(F.sequence(F.col("first") + 1, F.col("last"))).alias("batch"))
    per_station = folded.join(numbers, "batch").join(counts, STAMP).groupBy("refresh_id", "station").agg(F.sum("n").alias("n"))
    totals = per_station.groupBy("refresh_id").agg(F.sum("n").alias("rows_folded"), F.count("*").alias("stations_touched"))
    return ranges.join(totals, "refresh_id", "left").select(
        "refresh_id",
        "pipeline_name",
        "low",
        "high",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows_folded", "stations_touched")],
        "stats_path",
    )


REFRESH_AUDIT_LOG_SQL = """
WITH r AS (
  SELECT refresh_id, pipeline_name, last_ingestion_timestamp_ms AS high, stats_path,
         lag(last_ingestion_timestamp_ms, 1, 0) OVER (PARTITION BY pipeline_name ORDER BY refresh_id) AS low
  FROM refresh_log WHERE published
)
SELECT refresh_id, any_value(pipeline_name) AS pipeline_name, any_value(low) AS low, any_value(high) AS high,
       count(o.ingestion_timestamp_ms) AS rows_folded,
       count(DISTINCT o.station) + CAST(coalesce(bool_or(o.ingestion_timestamp_ms IS NOT NULL AND o.station IS NULL), false) AS BIGINT)
         AS stations_touched,
       any_value(stats_path) AS stats_path
FROM r LEFT JOIN precip_obs o ON o.ingestion_timestamp_ms > r.low AND o.ingestion_timestamp_ms <= r.high
GROUP BY refresh_id
"""
