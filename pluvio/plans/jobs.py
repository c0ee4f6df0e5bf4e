"""Runnable jobs over a folder of tables.

Every function here takes ``(spark, data_dir)``: ``data_dir`` holds the
tables as ``<name>.parquet`` (a file or a partitioned folder) - the landed
observations (``precip_obs``), raw API records (``raw_records``), the API
response archive (``api_pages``), stored statistics (``station_stats``),
pipeline state (``run_state``) and the maintenance listings
(``table_versions``, ``version_files``, ``data_files``). Each returns a
DataFrame; jobs that write use a fresh folder under the session's shared
folder (``spark.checkpoint.dir``).

Job parameters have module-level defaults so a scheduler can call any job
with just the session and the folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.operators import approx, audit, dedup, incremental, maintenance, models, quality, rainfall, sequences
from pluvio.plans import full_run, ingest, refresh, reload, repair
from pluvio.session import new_work_dir
from pluvio.sources import pages as page_ops
from pluvio.sources.tables import read_table

PIPELINE = incremental.DEFAULT_PIPELINE
# The pipeline whose watermark says up to which batch daily totals were published.
DAILY_PIPELINE = "station_missing_stats_daily"
# Reference time of the maintenance reports over the archived listings.
MAINTENANCE_AS_OF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
# Stamp given to a normalised batch when the caller does not choose one.
DEFAULT_BATCH_MS = 1_775_000_000_000
SMALL_FILE_BYTES = 100 * 1024 * 1024
WORST_MIN_TOTAL = 100


def _obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "precip_obs")


# --- missing-data profiles -------------------------------------------------


def station_missing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full recompute of the per-station missing-data profile."""
    return quality.station_missing_stats(_obs(spark, data_dir))


def missing_by_datatype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-data profile per station and measurement kind."""
    return quality.missing_by_datatype(_obs(spark, data_dir))


def daily_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-data profile per station and UTC observation day, to see when stations went silent."""
    return quality.daily_missing_profile(_obs(spark, data_dir))


def daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each station-day's 96 fifteen-minute slots with a usable reading."""
    return quality.daily_completeness(_obs(spark, data_dir))


def hourly_precip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly totals of valid QPCP readings per station."""
    return quality.hourly_precip_totals(_obs(spark, data_dir))


def daily_precip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals of valid QPCP readings per station, each reading counted once after de-duplication."""
    return quality.daily_precip_totals(dedup.dedup_values(_obs(spark, data_dir)))


def value_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per station and value class (usable, sentinel, null, negative, sentinel-like)."""
    return quality.value_range_check(_obs(spark, data_dir))


def attribute_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each flag token appears at each position of the attribute lists."""
    return quality.attribute_flag_counts(_obs(spark, data_dir))


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation and missing counts by day and datatype, with daily subtotals and a grand total."""
    return quality.daily_rollup(_obs(spark, data_dir))


def worst_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 stations with the highest missing ratio among those with enough observations."""
    return quality.worst_stations(_obs(spark, data_dir), min_total=WORST_MIN_TOTAL)


def missing_pct_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank p50/p90/p99 of the per-station missing ratio."""
    return quality.missing_pct_percentiles(_obs(spark, data_dir))


def missing_pct_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations per tenth of missing ratio, all ten bands listed."""
    return quality.missing_pct_histogram(_obs(spark, data_dir))


def station_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station ids stored under several spellings (case, spaces, Unicode width)."""
    return quality.station_name_variants(_obs(spark, data_dir), read_table(spark, data_dir, "station_stats"))


def station_coverage_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported and valid slots of every station and day, silent days included."""
    return quality.station_coverage_calendar(_obs(spark, data_dir))


# --- rainfall --------------------------------------------------------------


def peak_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heaviest precipitation of each station within 15 minutes, an hour, six hours and a day."""
    return rainfall.peak_rainfall(_obs(spark, data_dir))


def storm_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storms of each station, with total, peak and the missing readings that make a total doubtful."""
    return rainfall.storm_events(_obs(spark, data_dir))


def daily_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published daily totals that later batches changed."""
    published_up_to = incremental.watermark_value(_state(spark, data_dir), DAILY_PIPELINE)
    return rainfall.daily_revisions(_obs(spark, data_dir), published_up_to)


def fill_missing_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """An estimate for every missing precipitation reading."""
    return rainfall.fill_missing_readings(_obs(spark, data_dir))


def fill_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the estimates of missing readings are off, measured on hidden readings."""
    return rainfall.fill_error(_obs(spark, data_dir))


# --- duplicates ------------------------------------------------------------


def duplicate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations stored more than once, with how often and under which stamps."""
    return dedup.duplicate_observations(_obs(spark, data_dir))


def dedup_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station, datatype and time, preferring the latest ingestion."""
    return dedup.dedup_observations(_obs(spark, data_dir))


def dedup_missing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-station missing-data profile after removing repeats and re-ingestions."""
    return dedup.dedup_missing_stats(_obs(spark, data_dir))


# --- time order ------------------------------------------------------------


def missing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal runs of consecutive missing observation times per station (outages)."""
    return sequences.missing_runs(_obs(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps longer than one 15-minute slot between a station's consecutive observation times."""
    return sequences.reporting_gaps(_obs(spark, data_dir))


def late_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows older than observations of the same station ingested in earlier batches."""
    return sequences.late_observations(_obs(spark, data_dir))


def stats_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-station statistics as they stood after each batch."""
    return sequences.stats_history(_obs(spark, data_dir))


def batch_station_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations each batch inserts, updates and leaves untouched in the statistics."""
    return sequences.batch_station_churn(_obs(spark, data_dir))


# --- audits ----------------------------------------------------------------


def ingestion_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and observation/ingestion time ranges: proof that ingestion happens."""
    return audit.ingestion_overview(_obs(spark, data_dir))


def latest_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most recently ingested rows under a total order, to eyeball values."""
    return audit.latest_sample(_obs(spark, data_dir))


def station_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-station coverage: rows, batches, unparsed dates, time ranges."""
    return audit.station_overview(_obs(spark, data_dir))


def batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality profile of each ingestion batch."""
    return audit.batch_profile(_obs(spark, data_dir))


def batch_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each batch's stamp lags the newest observation it carries."""
    return audit.batch_freshness(_obs(spark, data_dir))


def reconcile_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 50 stations whose stored statistics differ from a full recompute."""
    return audit.reconcile_stats(_obs(spark, data_dir), read_table(spark, data_dir, "station_stats"))


def reconcile_stats_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station whose stored statistics differ from a full recompute."""
    return audit.reconcile_stats_full(_obs(spark, data_dir), read_table(spark, data_dir, "station_stats"))


def stats_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomputed and stored statistics side by side with a match status."""
    return audit.stats_alignment(_obs(spark, data_dir), read_table(spark, data_dir, "station_stats"))


def stats_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored statistics rows that are impossible on their own, with reasons."""
    return audit.stats_validation(read_table(spark, data_dir, "station_stats"))


def refresh_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each published refresh folded into the statistics."""
    return audit.refresh_audit_log(read_table(spark, data_dir, "refresh_log"), _obs(spark, data_dir))


# --- incremental building blocks -------------------------------------------


def _state(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_state")


def _range(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int, int | None]:
    obs = _obs(spark, data_dir)
    low = incremental.watermark_value(_state(spark, data_dir), PIPELINE)
    return obs, low, incremental.highest_stamp_above(obs, low)


def watermark_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pipeline's stored high-water mark (0 when none)."""
    return incremental.watermark(_state(spark, data_dir), PIPELINE)


def incremental_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation rows of the batches above the watermark, up to the current highest stamp."""
    obs, low, high = _range(spark, data_dir)
    if high is None:
        return obs.limit(0)
    return incremental.since(obs, low, high)


def station_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and new-sentinel observation counts per station above the watermark."""
    return incremental.station_deltas(incremental_scan(spark, data_dir))


def additive_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored statistics with the new deltas folded in."""
    return incremental.upsert_add(read_table(spark, data_dir, "station_stats"), station_deltas(spark, data_dir))


def watermark_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state table with the pipeline's watermark moved to the highest new stamp."""
    _, low, new = _range(spark, data_dir)
    return incremental.upsert_replace(_state(spark, data_dir), PIPELINE, low if new is None else new)


def pending_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and batches waiting above each pipeline's watermark."""
    return incremental.pending_backlog(_obs(spark, data_dir), _state(spark, data_dir))


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a new layout with the stored statistics and state, then refresh it once."""
    root = new_work_dir(spark, "refresh")
    refresh.initialise(spark, root, read_table(spark, data_dir, "station_stats"), _state(spark, data_dir), PIPELINE)
    refresh.refresh(spark, root, _obs(spark, data_dir), PIPELINE)
    return refresh.current_stats(spark, root, PIPELINE)


def station_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the stations whose stored statistics differ from a full recompute."""
    root = new_work_dir(spark, "repair")
    refresh.initialise(spark, root, read_table(spark, data_dir, "station_stats"), _state(spark, data_dir), PIPELINE)
    return repair.repair_stations(spark, root, _obs(spark, data_dir), PIPELINE)


def batch_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild statistics from empty state, one refresh per batch."""
    root = new_work_dir(spark, "replay")
    refresh.replay_batches(spark, root, _obs(spark, data_dir), PIPELINE)
    return refresh.current_stats(spark, root, PIPELINE)


# --- ingestion -------------------------------------------------------------


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_pages")


def page_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record of every successfully fetched page."""
    return page_ops.flatten_pages(_pages(spark, data_dir))


def page_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page requests the client makes per archived run."""
    return page_ops.page_request_plan(_pages(spark, data_dir))


def page_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-run summary of requests, attempts, outcome, records and count disagreements."""
    return page_ops.page_run_audit(_pages(spark, data_dir))


def unknown_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record fields the observation schema does not declare (schema drift)."""
    return page_ops.unknown_fields(_pages(spark, data_dir))


def normalize_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records with split flags, UTC epoch-ms dates and one batch stamp."""
    return page_ops.normalize_records(read_table(spark, data_dir, "raw_records"), DEFAULT_BATCH_MS)


def record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set invalid raw records aside in a new quarantine table and return it."""
    folder = new_work_dir(spark, "quarantine")
    bad, _ = ingest.quarantine_and_normalize(
        spark, read_table(spark, data_dir, "raw_records"), f"{folder}/quarantine", DEFAULT_BATCH_MS
    )
    return bad


def paged_api_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived fetch runs into a new observation table."""
    table = f"{new_work_dir(spark, 'ingest')}/observations"
    return ingest.ingest_archive(spark, _pages(spark, data_dir), table)


def range_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived fetch runs so that a range fetched again replaces its earlier rows, then refresh the statistics."""
    root = new_work_dir(spark, "reload")
    loaded = reload.reload_archive(spark, _pages(spark, data_dir), f"{root}/observations")
    refresh.initialise(spark, root, name=PIPELINE)
    refresh.refresh(spark, root, loaded, PIPELINE)
    return loaded


def end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up, ingest the archive, refresh and maintain, in a new folder."""
    root = new_work_dir(spark, "run")
    stats, _ = full_run.run_once(spark, root, _pages(spark, data_dir), PIPELINE)
    return stats


# --- maintenance -----------------------------------------------------------


def _listings(spark: SparkSession, data_dir: str):
    return (
        read_table(spark, data_dir, "table_versions"),
        read_table(spark, data_dir, "version_files"),
        read_table(spark, data_dir, "data_files"),
    )


def expired_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published, non-current versions older than the 7-day retention."""
    return maintenance.expired_versions(read_table(spark, data_dir, "table_versions"), MAINTENANCE_AS_OF)


def retention_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: versions listed, published, expiring and staying."""
    return maintenance.retention_summary(read_table(spark, data_dir, "table_versions"), MAINTENANCE_AS_OF)


def stale_unpublished_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpublished versions older than the retention (left by crashed writes)."""
    return maintenance.stale_unpublished_versions(read_table(spark, data_dir, "table_versions"), MAINTENANCE_AS_OF)


def orphan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed files older than the retention that no retained version references."""
    versions, version_files, data_files = _listings(spark, data_dir)
    return maintenance.orphan_files(data_files, version_files, versions, MAINTENANCE_AS_OF)


def orphan_bytes_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphaned files and bytes per table folder."""
    versions, version_files, data_files = _listings(spark, data_dir)
    return maintenance.orphan_bytes_by_table(data_files, version_files, versions, MAINTENANCE_AS_OF)


def live_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file a retained version needs, with its listed size."""
    versions, version_files, data_files = _listings(spark, data_dir)
    return maintenance.live_file_inventory(data_files, version_files, versions, MAINTENANCE_AS_OF)


def partition_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """File counts and sizes per table folder and stamp partition."""
    return maintenance.partition_file_stats(read_table(spark, data_dir, "data_files"))


def compaction_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partitions whose current version holds several small files."""
    versions, version_files, data_files = _listings(spark, data_dir)
    return maintenance.compaction_candidates(versions, version_files, data_files, SMALL_FILE_BYTES)


def table_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The planned removals: expired versions, then orphan files."""
    versions, version_files, data_files = _listings(spark, data_dir)
    return maintenance.table_maintenance_plan(versions, version_files, data_files, MAINTENANCE_AS_OF)


# --- approximate and learned -----------------------------------------------


def approx_distinct_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct stations per batch (theta sketch), exact row counts."""
    return approx.approx_distinct_stations(_obs(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of valid readings per station and datatype."""
    return approx.approx_value_quantiles(_obs(spark, data_dir))


def approx_missing_pct_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of the per-station missing ratio."""
    return approx.approx_missing_pct_quantiles(_obs(spark, data_dir))


def approx_heavy_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations holding at least 1% of all rows, from one pass of frequent-items summaries."""
    return approx.approx_heavy_stations(_obs(spark, data_dir))


def missing_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on batches up to the pipeline's watermark and score the batches after it."""
    low = incremental.watermark_value(_state(spark, data_dir), PIPELINE)
    return models.missing_risk_model(_obs(spark, data_dir), low)


def station_outage_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days with far more sentinel readings than the station's usual rate predicts."""
    return models.station_outage_anomaly(_obs(spark, data_dir))

