"""Every job with reference SQL against DuckDB, on the regular, the odd and a skewed table."""

import duckdb
import pytest

from helpers import assert_same, data_dir, duck
from pluvio.operators import audit, dedup, incremental, maintenance, quality, rainfall, sequences
from pluvio.plans import jobs

CASES = {
    "station_missing_stats": (jobs.station_missing_stats, quality.STATION_MISSING_STATS_SQL),
    "missing_by_datatype": (jobs.missing_by_datatype, quality.MISSING_BY_DATATYPE_SQL),
    "daily_missing_profile": (jobs.daily_missing_profile, quality.DAILY_MISSING_PROFILE_SQL),
    "daily_completeness": (jobs.daily_completeness, quality.DAILY_COMPLETENESS_SQL),
    "hourly_precip_totals": (jobs.hourly_precip_totals, quality.HOURLY_PRECIP_TOTALS_SQL),
    "daily_precip_totals": (jobs.daily_precip_totals, dedup.DAILY_PRECIP_TOTALS_SQL),
    "missing_runs": (jobs.missing_runs, sequences.MISSING_RUNS_SQL),
    "reporting_gaps": (jobs.reporting_gaps, sequences.REPORTING_GAPS_SQL),
    "duplicate_observations": (jobs.duplicate_observations, dedup.DUPLICATE_OBSERVATIONS_SQL),
    "dedup_observations": (jobs.dedup_observations, dedup.DEDUP_OBSERVATIONS_SQL),
    "dedup_missing_stats": (jobs.dedup_missing_stats, dedup.DEDUP_MISSING_STATS_SQL),
    "reconcile_stats": (jobs.reconcile_stats, audit.RECONCILE_STATS_SQL),
    "reconcile_stats_full": (jobs.reconcile_stats_full, audit.RECONCILE_STATS_FULL_SQL),
    "stats_alignment": (jobs.stats_alignment, audit.STATS_ALIGNMENT_SQL),
    "ingestion_overview": (jobs.ingestion_overview, audit.INGESTION_OVERVIEW_SQL),
    "latest_sample": (jobs.latest_sample, audit.LATEST_SAMPLE_SQL),
    "station_overview": (jobs.station_overview, audit.STATION_OVERVIEW_SQL),
    "batch_profile": (jobs.batch_profile, audit.BATCH_PROFILE_SQL),
    "batch_freshness": (jobs.batch_freshness, audit.BATCH_FRESHNESS_SQL),
    "stats_history": (jobs.stats_history, sequences.STATS_HISTORY_SQL),
    "partition_file_stats": (jobs.partition_file_stats, maintenance.PARTITION_FILE_STATS_SQL),
    "expired_versions": (jobs.expired_versions, maintenance.EXPIRED_VERSIONS_SQL),
    "stale_unpublished_versions": (jobs.stale_unpublished_versions, maintenance.STALE_UNPUBLISHED_VERSIONS_SQL),
    "late_observations": (jobs.late_observations, sequences.LATE_OBSERVATIONS_SQL),
    "value_range_check": (jobs.value_range_check, quality.VALUE_RANGE_CHECK_SQL),
    "attribute_flag_counts": (jobs.attribute_flag_counts, quality.ATTRIBUTE_FLAG_COUNTS_SQL),
    "worst_stations": (jobs.worst_stations, quality.WORST_STATIONS_SQL),
    "missing_pct_percentiles": (jobs.missing_pct_percentiles, quality.MISSING_PCT_PERCENTILES_SQL),
    "missing_pct_histogram": (jobs.missing_pct_histogram, quality.MISSING_PCT_HISTOGRAM_SQL),
    "daily_rollup": (jobs.daily_rollup, quality.DAILY_ROLLUP_SQL),
    "stats_validation": (jobs.stats_validation, audit.STATS_VALIDATION_SQL),
    "batch_station_churn": (jobs.batch_station_churn, sequences.BATCH_STATION_CHURN_SQL),
    "watermark_lookup": (jobs.watermark_lookup, incremental.WATERMARK_LOOKUP_SQL),
    "incremental_scan": (jobs.incremental_scan, incremental.INCREMENTAL_SCAN_SQL),
    "station_deltas": (jobs.station_deltas, incremental.STATION_DELTAS_SQL),
    "additive_upsert": (jobs.additive_upsert, incremental.ADDITIVE_UPSERT_SQL),
    "watermark_advance": (jobs.watermark_advance, incremental.WATERMARK_ADVANCE_SQL),
    "incremental_refresh": (jobs.incremental_refresh, incremental.ADDITIVE_UPSERT_SQL),
    "pending_backlog": (jobs.pending_backlog, incremental.PENDING_BACKLOG_SQL),
    "station_coverage_calendar": (jobs.station_coverage_calendar, quality.STATION_COVERAGE_CALENDAR_SQL),
    "peak_rainfall": (jobs.peak_rainfall, rainfall.PEAK_RAINFALL_SQL),
    "storm_events": (jobs.storm_events, rainfall.STORM_EVENTS_SQL),
    "daily_revisions": (jobs.daily_revisions, rainfall.DAILY_REVISIONS_SQL),
    "refresh_audit_log": (jobs.refresh_audit_log, audit.REFRESH_AUDIT_LOG_SQL),
    "batch_replay": (jobs.batch_replay, sequences.BATCH_REPLAY_SQL),
}

SLOW = {"batch_replay"}


@pytest.fixture(scope="module")
def connections():
    return {scale: duck(data_dir(scale)) for scale in ("sf0.001", "sf0.01", "odd")}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, connections, name, scale):
    if name in SLOW and scale != "odd":
        scale = "sf0.001"
    fn, sql = CASES[name]
    assert_same(fn(spark, data_dir(scale)), connections[scale], sql)


SKEW_CASES = [
    "station_missing_stats", "daily_completeness", "missing_runs", "reporting_gaps",
    "dedup_observations", "dedup_missing_stats", "duplicate_observations", "late_observations",
    "stats_history", "batch_station_churn", "daily_precip_totals", "peak_rainfall", "storm_events",
]


@pytest.fixture(scope="module")
def skewed(tmp_path_factory):
    """A made-up observation table where one station and one copy group hold a third of the rows."""
    import random

    import pyarrow as pa
    import pyarrow.parquet as pq

    rng = random.Random(7)
    rows = []
    base = 1262304000000
    for i in range(3000):
        station = rng.choice(["A", "B", "C", None, "c", "C "])
        date = base + rng.randrange(0, 3 * 96) * 900_000 if rng.random() > 0.02 else None
        value = rng.choice([0, 1, 5, 99999, 99999, None, -3])
        stamp = 1_700_000_000_000 + rng.randrange(0, 6) * 86_400_000 if rng.random() > 0.01 else None
        attrs = rng.choice([None, [""], ["", "", "HT"], ["a", None]])
        rows.append((station, "QPCP" if rng.random() > 0.3 else "QGAG", date, attrs, value, stamp))
    hot = ("HOT", "QPCP", base, ["", "", "HT"], 99999, 1_700_000_000_000)
    rows += [hot] * 1000 + [("HOT", "QPCP", base + 900_000 * k, None, 0, 1_700_086_400_000) for k in range(600)]
    cols = list(zip(*rows))
    table = pa.table(
        {
            "station": pa.array(cols[0], pa.string()),
            "datatype": pa.array(cols[1], pa.string()),
            "date": pa.array(cols[2], pa.int64()),
            "attributes": pa.array(cols[3], pa.list_(pa.string())),
            "value": pa.array(cols[4], pa.int64()),
            "ingestion_timestamp_ms": pa.array(cols[5], pa.int64()),
        }
    )
    folder = tmp_path_factory.mktemp("skewed")
    pq.write_table(table, folder / "precip_obs.parquet", row_group_size=500)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW precip_obs AS SELECT * FROM read_parquet('{folder}/precip_obs.parquet')")
    return str(folder), con


@pytest.mark.parametrize("name", SKEW_CASES)
def test_skewed_table_matches_reference_sql(spark, skewed, name):
    folder, con = skewed
    fn, sql = CASES[name]
    assert_same(fn(spark, folder), con, sql)
