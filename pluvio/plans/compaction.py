"""Small-file compaction of a stamp-partitioned Parquet table.

1. List the table's data files as a DataFrame (the ``binaryFile`` source,
   without reading contents) and pick the partitions that have several files,
   at least one of them far below the target size. Others are left alone.
2. Rewrite these partitions into a staging folder inside the table, each into
   as many files of the target size as it needs, and fewer than it had.
3. Check that every rewritten partition holds exactly the rows it had (one
   aggregation over the old and the new copy), then mark the folder as ready.
4. Swap partition folders: the old folder is renamed into a hidden
   ``_retired-<tag>/`` folder (ignored by readers, left for the orphan sweep)
   and the staged folder is renamed into its place.

Rows keep their stamp partition, NULL stamps included. The swap is a pair of
folder renames per partition; run compaction while no refresh reads the
table (the single-writer rule of the layout). After a crash between the two
renames, ``finish_swaps`` completes them from the folder marked as ready. Every
compaction and every whole run begins with that.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.schemas import OBSERVATIONS, STAMP
from pluvio.session import open_writers
from pluvio.sources import storage

TARGET_BYTES = 128 * 1024 * 1024
# Bytes of Parquet files that one task rewrites, unless a single new file is larger.
TASK_BYTES = 16 * 1024 * 1024
READY = "_checked"
# Spark's folder name for the partition of NULL stamps.
NULL_STAMP = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class CompactionResult:
    partitions: int
    files_before: int
    files_after: int
    retired_dir: str | None


def partition_files(spark: SparkSession, table: str) -> DataFrame:
    """Data files of a table: (partition folder, path, size)."""
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(table)
        .select("path", "length")
    )
    return listing.select(
        F.regexp_extract("path", r"^(.*)/[^/]+$", 1).alias("folder"), "path", F.col("length").alias("size")
    )


def tasks_of_files(partitions: Sequence[tuple[int, int]], tasks: int) -> list[list[int]]:
    """The task that writes each new file of each partition, given as (bytes, number of new files).

    Small partitions share a task as long as it stays below ``TASK_BYTES`` and there are at
    least about ``tasks`` tasks. Files of one partition never do, or they would become one file.
    """
    most = min(TASK_BYTES, sum(size for size, _ in partitions) / tasks)
    task, taken, found = 0, 0.0, []
    for size, files in partitions:
        own = []
        for _ in range(files):
            if taken and (own or taken + size / files > most):
                task, taken = task + 1, 0.0
            own.append(task)
            taken += size / files
        found.append(own)
    return found


def to_new_files(placed: DataFrame, columns: Sequence[str], tasks: int) -> DataFrame:
    """Rows in the task of their new file, by their place in the old ones, so that a task that runs again gives the same.

    ``placed`` has a row's ``place`` and the ``tasks`` of its partition's files. Only a task's number is shuffled with a row.
    """
    task = F.get("tasks", F.pmod("place", F.size("tasks")).cast("int")).alias("_task")
    return placed.select(*columns, task).repartitionById(tasks, "_task").select(*columns)


def finish_swaps(spark: SparkSession, table: str) -> None:
    """Put checked partitions in place that an interrupted compaction left in its staging folder."""
    root = table.rstrip("/")
    for staging in storage.glob_names(spark, f"{root}/_staging-*"):
        if not storage.exists(spark, f"{root}/{staging}/{READY}"):
            continue
        retired = staging.replace("_staging", "_retired")
        for name in storage.glob_names(spark, f"{root}/{staging}/{STAMP}=*"):
            if storage.exists(spark, f"{root}/{name}") and not storage.rename(spark, f"{root}/{name}", f"{root}/{retired}/{name}"):
                raise RuntimeError(f"could not retire {name}")
            if not storage.rename(spark, f"{root}/{staging}/{name}", f"{root}/{name}"):
                raise RuntimeError(f"could not move {name} into place")


def compact_table(spark: SparkSession, table: str, target_bytes: int = TARGET_BYTES) -> CompactionResult:
    """Rewrite every partition that has several files and small ones among them; rows unchanged."""
    finish_swaps(spark, table)
    size = F.sum("size")
    per_folder = partition_files(spark, table).groupBy("folder").agg(
        F.count("*").alias("files"),
        size.alias("bytes"),
        F.count_if(F.col("size") < target_bytes / 2).alias("small"),
        F.greatest(F.lit(1), F.least(F.count("*") - 1, F.floor(size / target_bytes))).cast("int").alias("wanted"),
    )
    # One row per partition folder that needs work: metadata, not data.
    targets = per_folder.where("files > 1 AND small > 0").collect()
    if not targets:
        return CompactionResult(0, 0, 0, None)
    tag = storage.unique_suffix()
    staging = f"{table.rstrip('/')}/_staging-{tag}"
    rows = spark.read.schema(OBSERVATIONS).option("basePath", table).parquet(*[t["folder"] for t in targets])
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    tasks = tasks_of_files([(t["bytes"], t["wanted"]) for t in targets], int(spark.conf.get("spark.sql.shuffle.partitions")))
    wanted = spark.createDataFrame([(_stamp_of(t["folder"]), own) for t, own in zip(targets, tasks)], "stamp bigint, tasks array<int>")
    placed = rows.withColumn("place", place).join(F.broadcast(wanted), F.col(STAMP).eqNullSafe(F.col("stamp")))
    with open_writers(spark):
        to_new_files(placed, OBSERVATIONS.fieldNames(), tasks[-1][-1] + 1).write.partitionBy(STAMP).parquet(staging)
    # Row counts per stamp before and after, in one job over both copies.
    before = rows.select(STAMP, F.lit(1).alias("side"))
    after = spark.read.schema(OBSERVATIONS).parquet(staging).select(STAMP, F.lit(-1).alias("side"))
    unequal = before.unionByName(after).groupBy(STAMP).agg(F.sum("side").alias("d")).where(F.col("d") != 0)
    if not unequal.isEmpty():
        raise RuntimeError(f"compaction check failed; staged files left in {staging}, table unchanged")
    files_after = partition_files(spark, staging).count()
    storage.write_text(spark, f"{staging}/{READY}", "")
    finish_swaps(spark, table)
    return CompactionResult(len(targets), sum(t["files"] for t in targets), files_after, staging.replace("_staging", "_retired"))


def _stamp_of(folder: str) -> int | None:
    value = folder.rstrip("/").rsplit("=", 1)[-1]
    return None if value == NULL_STAMP else int(value)
