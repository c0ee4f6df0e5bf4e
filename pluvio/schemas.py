"""Explicit schemas of every table the library reads or writes.

Reading with a declared schema keeps types stable across files (a partition
column of small integers would otherwise be inferred as ``int``) and lets the
Parquet reader prune columns without inference passes.
"""

from __future__ import annotations

from pyspark.sql import types as T

STAMP = "ingestion_timestamp_ms"

# Observation table, partitioned by the batch stamp.
OBSERVATIONS = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("datatype", T.StringType()),
        T.StructField("date", T.LongType()),
        T.StructField("attributes", T.ArrayType(T.StringType())),
        T.StructField("value", T.LongType()),
        T.StructField(STAMP, T.LongType()),
    ]
)
OBSERVATION_COLUMNS = [f.name for f in OBSERVATIONS.fields]

# Flattened API records before normalisation.
RAW_RECORDS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("page_offset", T.LongType()),
        T.StructField("station", T.StringType()),
        T.StructField("datatype", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("attributes", T.StringType()),
        T.StructField("value", T.LongType()),
    ]
)

# Archive of API responses, one row per HTTP attempt.
API_PAGES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("dataset_id", T.StringType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("page_offset", T.LongType()),
        T.StructField("page_limit", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# Per-station missing-data statistics.
STATION_STATS = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("total_observations", T.LongType()),
        T.StructField("missing_observations", T.LongType()),
        T.StructField("missing_pct", T.DoubleType()),
    ]
)

# One high-water mark per pipeline name.
RUN_STATE = T.StructType(
    [
        T.StructField("pipeline_name", T.StringType()),
        T.StructField("last_ingestion_timestamp_ms", T.LongType()),
    ]
)

# Every state row that a statistics refresh has written.
REFRESH_LOG = T.StructType(
    [
        T.StructField("refresh_id", T.LongType()),
        T.StructField("pipeline_name", T.StringType()),
        T.StructField("last_ingestion_timestamp_ms", T.LongType()),
        T.StructField("stats_path", T.StringType()),
        T.StructField("published", T.BooleanType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

# Version listing of maintained tables.
TABLE_VERSIONS = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("path", T.StringType()),
        T.StructField("published", T.BooleanType()),
    ]
)

# Data files referenced by each version.
VERSION_FILES = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("path", T.StringType()),
    ]
)

# File listing of table storage.
DATA_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

TABLES = {
    "precip_obs": OBSERVATIONS,
    "raw_records": RAW_RECORDS,
    "api_pages": API_PAGES,
    "station_stats": STATION_STATS,
    "run_state": RUN_STATE,
    "refresh_log": REFRESH_LOG,
    "table_versions": TABLE_VERSIONS,
    "version_files": VERSION_FILES,
    "data_files": DATA_FILES,
}
