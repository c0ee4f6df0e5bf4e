"""Table maintenance planning over version and file listings.

Versions are committed table states; each references data files. A table's
current version is its highest *published* version (a crash can leave a
newer, unpublished one behind). With a retention period (7 days by default):

* an *expired* version is published, not current, and committed strictly
  before ``now - retention``;
* *retained* versions are the other published versions;
* an *orphan* is a listed file older than the cutoff that no retained version
  references.

File URIs are compared after normalisation (``file:///x``, ``file:/x`` and
``/x`` are the same file); everything else is an exact text comparison. All
plans here are DataFrames: the listings are joined on the normalised path
with ordinary shuffled joins, never collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.columns import canonical_path, partition_value, table_root

DEFAULT_RETENTION = dt.timedelta(days=7)


def _cutoff(now: dt.datetime, retention: dt.timedelta) -> Column:
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    cutoff_us = int((now - retention).timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(cutoff_us))


def version_roles(versions: DataFrame, now: dt.datetime, retention: dt.timedelta = DEFAULT_RETENTION) -> DataFrame:
    """Distinct versions with ``current``, ``expired`` and ``retained`` flags.

    Repeated listing rows of one (table, version) are copies and count once.
    ``current`` is the highest published version of each table (a per-table
    window over the version listing, which has one row per version).
    """
    distinct = versions.dropDuplicates(["table_name", "version"])
    current_version = F.max(F.when(F.col("published"), F.col("version"))).over(Window.partitionBy("table_name"))
    cutoff = _cutoff(now, retention)
    with_current = distinct.withColumn("current_version", current_version)
    is_current = F.col("published") & (F.col("version") == F.col("current_version"))
    expired = F.col("published") & ~is_current & (F.col("committed_at") < cutoff)
    return with_current.select(
        "table_name",
        "version",
        "committed_at",
        "path",
        "published",
        "current_version",
        F.coalesce(is_current, F.lit(False)).alias("current"),
        F.coalesce(expired, F.lit(False)).alias("expired"),
        F.coalesce(F.col("published") & ~expired, F.lit(False)).alias("retained"),
    )


def expired_versions(versions: DataFrame, now: dt.datetime, retention: dt.timedelta = DEFAULT_RETENTION) -> DataFrame:
    """Published, non-current versions committed before the cutoff."""
    return version_roles(versions, now, retention).where("expired").select("table_name", "version", "committed_at", "path")


EXPIRED_VERSIONS_SQL = """
WITH v AS (SELECT DISTINCT ON (table_name, version) * FROM table_versions),
c AS (SELECT table_name, max(version) FILTER (WHERE published) AS cur FROM v GROUP BY table_name)
SELECT v.table_name, v.version, v.committed_at, v.path
FROM v JOIN c USING (table_name)
WHERE v.published AND v.version <> c.cur AND v.committed_at < TIMESTAMPTZ '2026-03-25 00:00:00+00'
"""


def retention_summary(versions: DataFrame, now: dt.datetime, retention: dt.timedelta = DEFAULT_RETENTION) -> DataFrame:
    """Per table: listed, published, expiring and staying versions, and the current one."""
    roles = version_roles(versions, now, retention)
    listed = versions.groupBy("table_name").agg(F.count(F.lit(1)).alias("versions"))
    per_table = roles.groupBy("table_name").agg(
        F.count_if("published").alias("published"),
        F.count_if("expired").alias("expired"),
        F.max("current_version").alias("current_version"),
    )
    return listed.join(per_table, "table_name").select(
        "table_name",
        "versions",
        "published",
        "expired",
        (F.col("published") - F.col("expired")).alias("retained"),
        "current_version",
    )


def stale_unpublished_versions(versions: DataFrame, now: dt.datetime, retention: dt.timedelta = DEFAULT_RETENTION) -> DataFrame:
    """Unpublished versions older than the retention (left by crashed writes)."""
    return versions.where(~F.col("published") & (F.col("committed_at") < _cutoff(now, retention))).select(
        "table_name", "version", "committed_at", "path"
    )


STALE_UNPUBLISHED_VERSIONS_SQL = """
SELECT table_name, version, committed_at, path FROM table_versions
WHERE NOT published AND committed_at < TIMESTAMPTZ '2026-03-25 00:00:00+00'
"""


def retained_references(
    versions: DataFrame, version_files: DataFrame, now: dt.datetime, retention: dt.timedelta = DEFAULT_RETENTION
) -> DataFrame:
    """(table_name, version, canonical path) of every file a retained version uses."""
    retained = version_roles(versions, now, retention).where("retained").select("table_name", "version")
    return version_files.join(retained, ["table_name", "version"], "left_semi").select(
        "table_name", "version", canonical_path("path").alias("cpath")
    )


def orphan_files(
    data_files: DataFrame,
    version_files: DataFrame,
    versions: DataFrame,
    now: dt.datetime,
    retention: dt.timedelta = DEFAULT_RETENTION,
) -> DataFrame:
    """Listed files older than the cutoff that no retained version references.

    Empty, hidden and temporary files follow the same rule. A left anti join
    on the normalised path; both sides are shuffled on that path.
    """
    referenced = retained_references(versions, version_files, now, retention).select("cpath").distinct()
    old = data_files.where(F.col("modified_at") < _cutoff(now, retention)).withColumn("cpath", canonical_path("path"))
    return old.join(referenced, "cpath", "left_anti").select("path", "size", "modified_at")


def orphan_bytes_by_table(
    data_files: DataFrame,
    version_files: DataFrame,
    versions: DataFrame,
    now: dt.datetime,
    retention: dt.timedelta = DEFAULT_RETENTION,
) -> DataFrame:
    """Orphaned files and bytes per table folder."""
    orphans = orphan_files(data_files, version_files, versions, now, retention)
    return orphans.groupBy(table_root("path").alias("table_root")).agg(
        F.count(F.lit(1)).alias("orphan_files"), F.sum("size").cast("long").alias("orphan_bytes")
    )


def live_file_inventory(
    data_files: DataFrame,
    version_files: DataFrame,
    versions: DataFrame,
    now: dt.datetime,
    retention: dt.timedelta = DEFAULT_RETENTION,
) -> DataFrame:
    """Every file a retained version needs, whether it is listed, and its size."""
    refs = retained_references(versions, version_files, now, retention)
    per_file = refs.groupBy("cpath").agg(F.count_distinct("table_name", "version").alias("versions"))
    listed = data_files.select(canonical_path("path").alias("cpath"), "size").groupBy("cpath").agg(
        F.max("size").alias("size"), F.lit(True).alias("listed")
    )
    return per_file.join(listed, "cpath", "left").select(
        F.col("cpath").alias("path"),
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
        "size",
        "versions",
    )


def partition_file_stats(data_files: DataFrame) -> DataFrame:
    """File counts and sizes per table folder and stamp partition."""
    return data_files.groupBy(table_root("path").alias("table_root"), partition_value("path").alias("partition_value")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size").cast("long").alias("bytes"),
        F.min("size").alias("min_size"),
        F.max("size").alias("max_size"),
    )


PARTITION_FILE_STATS_SQL = """
SELECT regexp_replace(split_part(path, '/data/', 1), '^(file:)?/+', '/') AS table_root,
       CAST(nullif(regexp_extract(path, 'ingestion_timestamp_ms=(-?[0-9]+)', 1), '') AS BIGINT) AS partition_value,
       count(*) AS files, CAST(sum(size) AS BIGINT) AS bytes, min(size) AS min_size, max(size) AS max_size
FROM data_files GROUP BY 1, 2
"""


def compaction_candidates(
    versions: DataFrame, version_files: DataFrame, data_files: DataFrame, threshold: int = 100 * 1024 * 1024
) -> DataFrame:
    """Partitions whose current version holds two or more files below ``threshold``."""
    current = (
        versions.where("published")
        .groupBy("table_name")
        .agg(F.max("version").alias("version"))
    )
    live = version_files.join(current, ["table_name", "version"], "left_semi").select(
        "table_name", canonical_path("path").alias("cpath")
    ).distinct()
    sizes = data_files.select(canonical_path("path").alias("cpath"), "size").groupBy("cpath").agg(F.max("size").alias("size"))
    small = live.join(sizes, "cpath").where(F.col("size") < F.lit(threshold))
    return (
        small.groupBy("table_name", partition_value("cpath").alias("partition_value"))
        .agg(F.count(F.lit(1)).alias("small_files"), F.sum("size").cast("long").alias("small_bytes"))
        .where(F.col("small_files") >= 2)
    )


def table_maintenance_plan(
    versions: DataFrame,
    version_files: DataFrame,
    data_files: DataFrame,
    now: dt.datetime,
    retention: dt.timedelta = DEFAULT_RETENTION,
) -> DataFrame:
    """Planned removals, as (action, target): expired versions, then orphan files."""
    expire = expired_versions(versions, now, retention).select(
        F.lit("expire_version").alias("action"), F.col("path").alias("target")
    )
    sweep = orphan_files(data_files, version_files, versions, now, retention).select(
        F.lit("delete_file").alias("action"), F.col("path").alias("target")
    )
    return expire.unionByName(sweep).distinct()
