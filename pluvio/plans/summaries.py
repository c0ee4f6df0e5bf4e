"""Stored summaries of each ingestion batch, so that audits need not read the observations again.

``BatchSummaries`` keeps three small tables beside a stamp-partitioned
observation table::

    <root>/buckets=<n>/counts/write=<tag>/bucket=<b>/   rows and missing readings per batch and station
    <root>/buckets=<n>/sums/write=<tag>/                one checksum per batch and bucket of stations
    <root>/buckets=<n>/batches/write=<tag>/             totals and a sketch of the stations per batch
    <root>/buckets=<n>/index/v=<k>-<tag>/               which write holds each batch, and the files it was read from

``update`` reads only batches whose files are new or have changed. The index is
written last and names everything that is in force, so an update that stops
half way changes nothing. One process at a time may write.

The checksum of a bucket is the sum of ``total * h(station) + missing * g(station)``
over its stations. It adds up over batches and can be computed from stored
statistics as well. Two buckets with equal sums therefore hold equal counts,
unless differences between 64-bit hashes happen to cancel out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.columns import is_missing, ratio
from pluvio.operators.audit import mismatches, pair_stats
from pluvio.schemas import STAMP
from pluvio.sources import storage
from pluvio.sources.tables import read_observations

BUCKETS = 256
# An update that finds the batches spread over this many writes brings them together in one.
WRITES_BEFORE_MERGE = 32
SKETCH_ENTRIES_LOG2 = 14

COUNTS = f"{STAMP} bigint, station string, total bigint, missing bigint, write string, bucket int"
SUMS = f"{STAMP} bigint, bucket int, checksum decimal(38,0), write string"
BATCHES = f"{STAMP} bigint, rows bigint, missing bigint, stations binary, write string"
INDEX = f"{STAMP} bigint, digest bigint, write string"


def batch_files(spark: SparkSession, table: str) -> DataFrame:
    """One row per batch of a stamp-partitioned table, with a digest of its files' names, sizes and times.

    Only the listing is used; no file is opened.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(table)
    partition = F.regexp_extract("path", f"/{STAMP}=([^/]+)/[^/]+$", 1)
    outside = F.raise_error(F.concat(F.lit("not in a partition folder of a batch: "), "path")).cast("bigint")
    stamp = F.when(partition == "", outside).otherwise(partition.try_cast("bigint"))
    file = F.xxhash64("path", "length", "modificationTime")
    return listing.groupBy(stamp.alias(STAMP)).agg(F.xxhash64(F.count("*"), F.bit_xor(file)).alias("digest"))


def _checksum(total: str, missing: str) -> Column:
    """The share of one station in its bucket's checksum, exact in 38 digits."""

    def product(count: str, seed: str) -> Column:
        return F.xxhash64(F.lit(seed), "station").cast("decimal(19,0)") * F.col(count).cast("decimal(18,0)")

    return (product(total, "total") + product(missing, "missing")).cast("decimal(38,0)")


def stations_over(batches: DataFrame, *period: Column | str) -> DataFrame:
    """Rows, missing readings and about how many different stations some batches have together.

    ``batches`` comes from ``BatchSummaries.batches``, filtered to any range. With
    ``period`` there is one row per value of it. Counts of up to 16384 stations are
    exact, larger ones have a standard error near 0.8 %. NULL stations do not count.
    """
    merged = F.theta_sketch_estimate(F.theta_union_agg("stations", SKETCH_ENTRIES_LOG2))
    return batches.groupBy(*period).agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("rows").alias("rows"),
        F.sum("missing").alias("missing"),
        F.coalesce(merged, F.lit(0)).cast("long").alias("stations"),
    )


@dataclass(frozen=True)
class BatchSummaries:
    """The summaries under ``root``; use the same number of buckets each time."""

    spark: SparkSession
    root: str
    buckets: int = BUCKETS

    def _path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/buckets={self.buckets}/{name}"

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("station"), F.lit(self.buckets)).cast("int")

    def index(self) -> DataFrame:
        """The batches in force, from the newest complete index."""
        complete = [name for _, name, ok in storage.numbered_dirs(self.spark, self._path("index"), "v") if ok]
        if not complete:
            return self.spark.createDataFrame([], INDEX)
        return self.spark.read.schema(INDEX).parquet(f"{self._path('index')}/{complete[-1]}")

    def _in_force(self, name: str, schema: str, index: DataFrame | None = None) -> DataFrame:
        if not storage.exists(self.spark, self._path(name)):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(self._path(name))
        index = self.index() if index is None else index
        return rows.join(index, (rows["write"] == index["write"]) & rows[STAMP].eqNullSafe(index[STAMP]), "left_semi")

    def batches(self) -> DataFrame:
        """One row per batch: stamp, rows, missing and a sketch of its stations."""
        return self._in_force("batches", BATCHES).drop("write")

    def update(self, table: str) -> int:
        """Bring the summaries up to date with the observation table; returns how many batches were read."""
        known, files = self.index(), batch_files(self.spark, table)
        same = files[STAMP].eqNullSafe(known[STAMP]) & (files.digest == known.digest)
        current = files.join(known, same, "left").select(files[STAMP], files.digest, "write").checkpoint()
        new = current.where("write IS NULL")
        extent = new.agg(F.count("*").alias("n"), F.min(STAMP).alias("low"), F.max(STAMP).alias("high")).first()
        if extent.n == 0 and current.count() == known.count():
            return 0

        tag = f"w{storage.unique_suffix()}"
        merge = known.select("write").distinct().count() >= WRITES_BEFORE_MERGE
        if extent.n or merge:
            self._write(self._counted(table, new, extent.low, extent.high), current if merge else None, tag)
        write = F.lit(tag) if merge else F.coalesce("write", F.lit(tag))
        versions = storage.numbered_dirs(self.spark, self._path("index"), "v")
        number = versions[-1][0] + 1 if versions else 0
        current.withColumn("write", write).coalesce(1).write.parquet(f"{self._path('index')}/v={number}-{storage.unique_suffix()}")
        return extent.n

    def _counted(self, table: str, new: DataFrame, low: int | None, high: int | None) -> DataFrame:
        obs = read_observations(self.spark, table)
        # The range lets Spark skip the partitions outside it; the join leaves out those between.
        obs = obs.where(F.col(STAMP).isNull() | F.col(STAMP).between(F.lit(low), F.lit(high)))
        obs = obs.join(new, obs[STAMP].eqNullSafe(new[STAMP]), "left_semi")
        counts = obs.groupBy(STAMP, "station").agg(F.count(F.lit(1)).alias("total"), F.count_if(is_missing("value")).alias("missing"))
        return counts.withColumn("bucket", self._bucket())

    def _write(self, counts: DataFrame, merged: DataFrame | None, tag: str) -> None:
        if merged is not None:
            counts = counts.unionByName(self._in_force("counts", COUNTS, merged).drop("write"))
        path = f"{self._path('counts')}/write={tag}"
        counts.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
        stored = self.spark.read.schema(COUNTS.replace("write string, ", "")).parquet(path)
        sums = stored.groupBy(STAMP, "bucket").agg(F.sum(_checksum("total", "missing")).alias("checksum"))
        sums.hint("rebalance").write.parquet(f"{self._path('sums')}/write={tag}")
        # Sketches skip empty strings, but a station may have an empty name.
        sketch = F.theta_sketch_agg(F.concat(F.lit("="), "station"), SKETCH_ENTRIES_LOG2)
        batches = stored.groupBy(STAMP).agg(F.sum("total").alias("rows"), F.sum("missing").alias("missing"), sketch.alias("stations"))
        batches.hint("rebalance").write.parquet(f"{self._path('batches')}/write={tag}")

    def differing_buckets(self, stats: DataFrame, tolerance: float = 1e-9) -> list[int]:
        """Buckets in which stored statistics may differ from the observations: at most ``buckets`` numbers."""
        counted = self._in_force("sums", SUMS).groupBy("bucket").agg(F.sum("checksum").alias("counted"))
        # What a checksum can't show: repeated stations, empty counts and ratios that don't fit them.
        own_ratio = ratio("missing_observations", "total_observations")
        sound = (F.col("total_observations") > 0) & (F.col("missing_observations") >= 0) & (F.abs(F.col("missing_pct") - own_ratio) <= tolerance)
        per_station = stats.groupBy("station").agg(
            F.max("total_observations").alias("total"),
            F.max("missing_observations").alias("missing"),
            (F.bool_and(F.coalesce(sound, F.lit(False))) & (F.count("*") == 1)).alias("sound"),
        )
        stored = per_station.groupBy(self._bucket().alias("bucket")).agg(
            F.sum(F.when(F.col("sound"), _checksum("total", "missing"))).alias("stored"), F.bool_and("sound").alias("sound")
        )
        both = counted.join(stored, "bucket", "full_outer")
        differ = both.where(~F.col("counted").eqNullSafe(F.col("stored")) | ~F.col("sound"))
        return sorted(r.bucket for r in differ.select("bucket").collect())

    def reconcile(self, stats: DataFrame, tolerance: float = 1e-9) -> DataFrame:
        """Every mismatch between stored statistics and the observations, as ``audit.reconcile_stats_full`` reports them.

        Counts are read only for the buckets whose checksums differ, and
        observations not at all. Call ``update`` first.
        """
        differing = self.differing_buckets(stats, tolerance)
        counts = self._in_force("counts", COUNTS).where(F.col("bucket").isin(differing))
        totals = counts.groupBy("station").agg(F.sum("total").alias("total_observations"), F.sum("missing").alias("missing_observations"))
        recomputed = totals.withColumn("missing_pct", ratio("missing_observations", "total_observations"))
        return mismatches(pair_stats(recomputed, stats.where(self._bucket().isin(differing))), tolerance)
