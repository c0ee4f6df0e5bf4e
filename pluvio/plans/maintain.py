"""Maintenance of the library's own tables: compaction, version expiry, orphan sweep.

The observation table is append-only: its live files are the data files
directly under its partition folders, and it keeps no old versions. The
statistics of a pipeline are versioned by folder; a statistics folder is
*published* when a published state version names it. The state table itself
is never maintained.

Expiry and sweeps are planned, not executed: the plan (``action``,
``target``) is written to ``<root>/maintenance/`` for the storage owner to
apply. The library never deletes data it did not create in the same run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.operators.maintenance import DEFAULT_RETENTION, expired_versions, orphan_files
from pluvio.plans.compaction import compact_table
from pluvio.plans.refresh import STATE_FILE, _state_root, _stats_root, state_versions
from pluvio.schemas import DATA_FILES, TABLE_VERSIONS, VERSION_FILES
from pluvio.sources import storage


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root``, hidden and temporary ones included: (path, size, modified_at).

    A recursive listing through the Hadoop FileSystem API on the driver; the
    ``binaryFile`` source would hide exactly the files a sweep looks for.
    """
    fs, p = storage._fs(spark, root)
    rows = []
    if fs.exists(p):
        it = fs.listFiles(p, True)
        while it.hasNext():
            st = it.next()
            rows.append(
                (
                    str(st.getPath().toString()),
                    int(st.getLen()),
                    dt.datetime.fromtimestamp(st.getModificationTime() / 1000, tz=dt.timezone.utc),
                )
            )
    return spark.createDataFrame(rows, DATA_FILES)


def stats_versions(spark: SparkSession, root: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Version listing and version files of a pipeline's statistics."""
    states = [f"{_state_root(root)}/{folder}" for _, folder, ok in state_versions(spark, root) if ok]
    published = set()
    if states:
        # One folder per state version at most.
        rows = spark.read.schema(STATE_FILE).json(states).where(F.col("pipeline_name") == name)
        published = {r[0] for r in rows.select("stats_folder").distinct().collect()}
    table_name = f"{name}.stats"
    versions, numbers = [], []
    base = _stats_root(root, name)
    # A crash and a rerun leave two folders with one watermark, so each folder is a version of its own.
    for number, (_, folder, _) in enumerate(storage.numbered_dirs(spark, base, "wm")):
        path = f"{base}/{folder}"
        fs, p = storage._fs(spark, path)
        mtime = dt.datetime.fromtimestamp(fs.getFileStatus(p).getModificationTime() / 1000, tz=dt.timezone.utc)
        versions.append((table_name, number, mtime, path, folder in published))
        numbers.append((folder, number))
    version_df = spark.createDataFrame(versions, TABLE_VERSIONS)
    files = list_files(spark, base).select("path")
    folder = F.regexp_extract("path", r"/(wm=-?\d+[^/]*)/[^/]+$", 1)
    vf = files.withColumn("folder", folder).join(spark.createDataFrame(numbers, "folder string, version bigint"), "folder")
    vf = vf.withColumn("table_name", F.lit(table_name))
    return version_df, vf.select(*VERSION_FILES.fieldNames())


def maintain(
    spark: SparkSession,
    root: str,
    observations: str,
    name: str,
    now: dt.datetime | None = None,
    retention: dt.timedelta = DEFAULT_RETENTION,
) -> DataFrame:
    """Compact the observation table, then plan expiry and sweeps (observations first).

    Writes the plan, one row (action, target) per removal, and returns it as
    stored; nothing is deleted.
    """
    now = now or dt.datetime.now(dt.timezone.utc)
    compact_table(spark, observations)
    obs_files = list_files(spark, observations)
    # Only names below the table's root tell a hidden file; the root itself may lie anywhere.
    fs, root_path = storage._fs(spark, observations)
    below = F.substring("path", len(str(fs.makeQualified(root_path).toString()).rstrip("/")) + 1, 1 << 30)
    live = obs_files.where(~below.rlike(r"/[_.]"))
    obs_versions = spark.createDataFrame([("observations", 1, now, observations, True)], TABLE_VERSIONS)
    obs_refs = live.select(F.lit("observations").alias("table_name"), F.lit(1).cast("long").alias("version"), "path")
    obs_plan = orphan_files(obs_files, obs_refs, obs_versions, now, retention).select(
        F.lit("delete_file").alias("action"), F.col("path").alias("target")
    )
    versions, version_files = stats_versions(spark, root, name)
    stats_files = list_files(spark, _stats_root(root, name))
    expire = expired_versions(versions, now, retention).select(
        F.lit("expire_version").alias("action"), F.col("path").alias("target")
    )
    sweep = orphan_files(stats_files, version_files, versions, now, retention).select(
        F.lit("delete_file").alias("action"), F.col("path").alias("target")
    )
    plan = f"{root.rstrip('/')}/maintenance/plan-{storage.unique_suffix()}"
    obs_plan.unionByName(expire).unionByName(sweep).coalesce(1).write.parquet(plan)
    return spark.read.parquet(plan)
