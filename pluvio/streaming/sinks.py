"""Exactly-once sinks for ``foreachBatch``.

Spark re-runs the last micro-batch after a restart if its commit was not
recorded, with the same epoch id and the same input. The sinks here make
that replay harmless:

* ``EpochLog`` writes each epoch of each stream to its own folder and skips
  an epoch that already has a complete folder; readers only see complete
  folders and take one folder per epoch.
* ``commit_partitions`` lands rows under stamp partitions of a table by
  writing to a staging folder and renaming each partition folder into place;
  an existing target means the work was already committed.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.sources import storage

# So many epochs become one folded part, and so many parts one of the next level.
PARTS_PER_FOLD = 32


def stream_key(checkpoint: str) -> str:
    """What tells a stream from others with the same output: its checkpoint folder, where epochs count from zero."""
    return hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:16]


def newest_values(keys: list[str], values: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Folds an upsert log: for each key, the values logged in the highest epoch."""

    def fold(logged: DataFrame) -> DataFrame:
        newest = logged.groupBy(*keys).agg(F.max_by(F.struct(*values), "epoch").alias("v"), F.max("epoch").alias("epoch"))
        return newest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values], "epoch")

    return fold


def smallest_values(keys: list[str], values: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Folds an upsert log whose values never grow: the smallest ones of each key are the newest."""
    return lambda logged: logged.groupBy(*keys).agg(*[F.min(c).alias(c) for c in values], F.max("epoch").alias("epoch"))


def summed_values(keys: list[str], values: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Folds a log of partial counts: their sums for each key."""
    return lambda logged: logged.groupBy(*keys).agg(*[F.sum(c).cast("long").alias(c) for c in values], F.max("epoch").alias("epoch"))


class _Part(NamedTuple):
    """A folder of a log: one epoch (level 0), or the fold of a block of parts of the level below."""

    level: int
    number: int
    name: str


class EpochLog:
    """A log of micro-batch outputs, one complete folder per stream and epoch.

    A stream started with a new checkpoint folder reads its source from the
    beginning, so its log replaces that of the stream before it. Readers use
    the newest stream's log unless they ask for all of them.

    With ``fold``, which combines rows of several epochs, the log stays quick to
    read: every 32 epochs are folded into one part, every 32 of these into one of the
    next level, and so on. A read opens fewer than 64 parts of each level,
    and a row is written again once per level. A fold that stops half way is
    never read, and the parts it was made from stay.
    """

    def __init__(self, root: str, checkpoint: str = "", fold: Callable[[DataFrame], DataFrame] | None = None):
        self.root = root.rstrip("/")
        self.key = stream_key(checkpoint)
        self.fold = fold

    def folder(self, spark: SparkSession) -> str:
        """This stream's folder, made on first use and numbered after the streams before it."""
        own = storage.glob_names(spark, f"{self.root}/stream=*-{self.key}")
        if not own:
            streams = storage.numbered_dirs(spark, self.root, "stream")
            own = [f"stream={streams[-1][0] + 1 if streams else 0}-{self.key}"]
            storage.mkdirs(spark, f"{self.root}/{own[0]}")
        return f"{self.root}/{own[0]}"

    def write(self, df: DataFrame, epoch_id: int) -> bool:
        """Write one epoch's rows unless that epoch is already complete."""
        spark = df.sparkSession
        folder = self.folder(spark)
        tried = storage.glob_names(spark, f"{folder}/epoch={epoch_id}-*")
        if any(storage.is_complete(spark, f"{folder}/{name}") for name in tried):
            return False
        df.write.mode("errorifexists").parquet(f"{folder}/epoch={epoch_id}-{storage.unique_suffix()}")
        if self.fold:
            self._fold_blocks(spark, folder, df.schema, epoch_id)
        return True

    def _fold_blocks(self, spark: SparkSession, folder: str, schema, epoch_id: int) -> None:
        """Fold all blocks that ended before this epoch's, level by level."""
        level, current, present = 1, epoch_id // PARTS_PER_FOLD, self._parts(spark, folder)
        while current:
            blocks = defaultdict(list)
            for part in present:
                if part.level == level - 1 and part.number // PARTS_PER_FOLD < current:
                    blocks[part.number // PARTS_PER_FOLD].append(part)
            for block, parts in blocks.items():
                rows = self.fold(self._rows(spark, schema, [(folder, part) for part in parts]))
                rows.hint("rebalance").write.parquet(f"{folder}/level{level}={block}-{storage.unique_suffix()}")
            if blocks:
                present = self._parts(spark, folder)
            level, current = level + 1, current // PARTS_PER_FOLD

    @staticmethod
    def _parts(spark: SparkSession, folder: str) -> list[_Part]:
        """The complete parts that hold each epoch once, folded ones first."""
        names = [(re.match(r"(?:epoch|level(\d+))=(\d+)-[0-9a-f]+$", name), name) for name in storage.list_names(spark, folder)]
        found = sorted((_Part(int(m[1] or 0), int(m[2]), name) for m, name in names if m), reverse=True)
        chosen: dict[tuple[int, int], _Part] = {}
        top = found[0].level if found else 0
        for part in found:
            # A crash may have left several folders of one part, complete or not.
            above = [(part.level + up, part.number // PARTS_PER_FOLD**up) for up in range(top - part.level + 1)]
            if not any(key in chosen for key in above) and storage.is_complete(spark, f"{folder}/{part.name}"):
                chosen[part.level, part.number] = part
        return list(chosen.values())

    @staticmethod
    def _rows(spark: SparkSession, schema, parts: list[tuple[str, _Part]]) -> DataFrame:
        epochs = [f"{folder}/{part.name}" for folder, part in parts if part.level == 0]
        folded = [f"{folder}/{part.name}" for folder, part in parts if part.level > 0]
        rows = spark.createDataFrame([], schema).withColumn("epoch", F.lit(0).cast("long"))
        if epochs:
            epoch = F.regexp_extract(F.col("_metadata.file_path"), r"/epoch=(\d+)-[0-9a-f]+/", 1).cast("long")
            rows = spark.read.schema(schema).parquet(*epochs).withColumn("epoch", epoch)
        if folded:
            older = spark.read.schema(rows.schema).parquet(*folded)
            rows = rows.unionByName(older) if epochs else older
        return rows

    def read(self, spark: SparkSession, schema, all_streams: bool = False) -> DataFrame:
        """All logged rows with their ``epoch`` (empty if nothing was logged); folded ones have their last epoch."""
        streams = [f"{self.root}/{name}" for _, name, _ in storage.numbered_dirs(spark, self.root, "stream")]
        read = streams if all_streams else streams[-1:]
        return self._rows(spark, schema, [(folder, part) for folder in read for part in self._parts(spark, folder)])

    def folded(self, spark: SparkSession, schema) -> DataFrame:
        """The whole log folded into one row per key."""
        return self.fold(self.read(spark, schema)).drop("epoch")


def partition_stamps(spark: SparkSession, table: str, column: str) -> list[int]:
    """Stamps of a partitioned table from its folder names (metadata only)."""
    return [n for n, _ in storage.numbered_names(spark, table, column)]


def commit_partitions(spark: SparkSession, rows: DataFrame, table: str, column: str) -> list[int]:
    """Land ``rows`` under ``<table>/<column>=<value>/``, one partition per value.

    Rows are written to a staging folder inside the table (hidden from
    readers), then each partition folder is renamed into place. A partition
    that already exists was committed before and is left alone. Returns the
    values committed now.
    """
    staging = f"{table.rstrip('/')}/_staging-{storage.unique_suffix()}"
    rows.write.partitionBy(column).parquet(staging)
    committed = []
    for value, folder in storage.numbered_names(spark, staging, column):
        if storage.rename(spark, f"{staging}/{folder}", f"{table.rstrip('/')}/{folder}"):
            committed.append(value)
    return committed
