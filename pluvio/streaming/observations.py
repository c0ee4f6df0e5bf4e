"""Structured Streaming jobs over the observation table.

The observation table grows by whole batches, so it is read with the file
stream source; every job keeps its progress and state in a checkpoint folder
and survives restarts:

* ``station_stats``: running per-station counts in the state store, logged
  per micro-batch as upserts (update mode); the current profile is the
  newest logged row per station.
* ``windowed_missing``: hourly missing counts on observation time with a
  lateness allowance; rows whose hour window ended at or before the
  event-time watermark are dropped. Spark's own watermark only bounds state
  (update mode still aggregates late rows), so the drop rule is applied
  explicitly per ingestion batch.
* ``first_arrivals``: the first arrival of each (station, datatype, date),
  the smallest stamp per key kept in the state store.
"""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pluvio.functions.columns import MISSING_SENTINEL, MS_PER_HOUR, floor_to, is_missing, ratio
from pluvio.schemas import OBSERVATIONS, STAMP
from pluvio.session import STATE_ON_DISK, settings
from pluvio.sources import storage
from pluvio.streaming.sinks import EpochLog, newest_values, smallest_values, summed_values

STATS_LOG_SCHEMA = "station string, total_observations bigint, missing_observations bigint"
WINDOW_LOG_SCHEMA = "station string, window_start timestamp, total bigint, missing bigint"
ARRIVAL_LOG_SCHEMA = "station string, datatype string, date bigint, first_stamp bigint"

NEWEST_STATS = newest_values(["station"], ["total_observations", "missing_observations"])
WINDOW_SUMS = summed_values(["station", "window_start"], ["total", "missing"])
FIRST_ARRIVALS = smallest_values(["station", "datatype", "date"], ["first_stamp"])


def read_observation_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(OBSERVATIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _start(
    df: DataFrame, checkpoint: str, mode: str, sink, available_now: bool, state_partitions: int | None = None
) -> StreamingQuery:
    """Start a foreachBatch query.

    A new stateful query keeps its state on disk, so that the number of keys is
    not bounded by the memory of the executors. ``state_partitions`` sets how many
    state-store partitions it gets; by default the session's shuffle partition count.
    Spark fixes both in the checkpoint on the first start and keeps them on restarts.
    """
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    wanted = dict(STATE_ON_DISK)
    if state_partitions:
        wanted["spark.sql.shuffle.partitions"] = str(state_partitions)
    with settings(df.sparkSession, wanted):
        return writer.start()


def start_station_stats(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    output: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    sentinel: int = MISSING_SENTINEL,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep per-station counts current as observation files arrive."""
    stream = read_observation_stream(spark, source, files_per_batch)
    counts = stream.groupBy("station").agg(
        F.count(F.lit(1)).alias("total_observations"),
        F.count_if(is_missing("value", sentinel)).alias("missing_observations"),
    )
    log = EpochLog(output, checkpoint, NEWEST_STATS)
    return _start(counts, checkpoint, "update", lambda df, epoch: log.write(df, epoch), available_now, state_partitions)


def read_station_stats(spark: SparkSession, output: str) -> DataFrame:
    """The current per-station profile from the stream's upsert log."""
    latest = EpochLog(output, fold=NEWEST_STATS).folded(spark, STATS_LOG_SCHEMA)
    return latest.withColumn("missing_pct", ratio("missing_observations", "total_observations"))


class _Seen(NamedTuple):
    """The last stamp taken, and the largest observation time before it and up to it."""

    stamp: int | None = None
    before: int | None = None
    upto: int | None = None

    def then(self, stamp: int, latest: int) -> _Seen:
        """After rows of ``stamp``, which may continue the last one."""
        before = self.before if stamp == self.stamp else self.upto
        return _Seen(stamp, before, latest if self.upto is None else max(self.upto, latest))


def _seen_before(spark: SparkSession, marks: str, epoch_id: int) -> _Seen:
    """What the epochs before ``epoch_id`` have seen.

    Usually the previous epoch left a mark, found without listing the folder.
    Epochs without data leave none, so older ones are tried after a listing.
    """
    text = storage.read_text(spark, f"{marks}/epoch={epoch_id - 1}")
    if not text:
        older = [e for e, _, _ in storage.numbered_dirs(spark, marks, "epoch", files=True) if e < epoch_id]
        text = storage.read_text(spark, f"{marks}/epoch={max(older)}") if older else None
    return _Seen(*json.loads(text)) if text else _Seen()


def start_windowed_missing(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    output: str,
    lateness_ms: int = 6 * MS_PER_HOUR,
    window_ms: int = MS_PER_HOUR,
    files_per_batch: int | None = None,
    available_now: bool = True,
    sentinel: int = MISSING_SENTINEL,
) -> StreamingQuery:
    """Hourly missing counts per station on observation time, with a lateness allowance.

    Ingestion batches (stamps) are taken in stamp order. Before each batch the
    event-time watermark is the largest observation time of all earlier
    batches minus ``lateness_ms``; a row whose hour window ends at or before
    it is dropped. The watermark is applied per stamp, so the result does not
    depend on how files are grouped into micro-batches, even where one stamp's
    files arrive in several. Per-batch partial
    counts go to an exactly-once log, and the largest time seen up to each
    epoch to a marker file; the final counts are the sums over the log.
    """
    stream = read_observation_stream(spark, source, files_per_batch)
    counts = EpochLog(f"{output}/counts", checkpoint, WINDOW_SUMS)

    def process(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        rows = batch.where(F.col("date").isNotNull() & F.col(STAMP).isNotNull()).select(
            "station", "date", "value", STAMP
        )
        # One row per stamp of this micro-batch: bounded by the batches it holds.
        per_stamp = rows.groupBy(STAMP).agg(F.max("date").alias("m")).orderBy(STAMP).collect()
        if not per_stamp:
            return
        marks = f"{counts.folder(session)}/marks"
        seen = _seen_before(session, marks, epoch_id)
        cutoffs = []
        for r in per_stamp:
            seen = seen.then(r[STAMP], r["m"])
            cutoffs.append((r[STAMP], None if seen.before is None else seen.before - lateness_ms))
        watermarks = session.createDataFrame(cutoffs, f"{STAMP} bigint, wm bigint")
        start = floor_to("date", window_ms)
        accepted = rows.join(F.broadcast(watermarks), STAMP).where(
            F.col("wm").isNull() | (start + F.lit(window_ms) > F.col("wm"))
        )
        partial = accepted.groupBy("station", F.timestamp_millis(start).alias("window_start")).agg(
            F.count(F.lit(1)).alias("total"), F.count_if(is_missing("value", sentinel)).alias("missing")
        )
        counts.write(partial, epoch_id)
        storage.write_text(session, f"{marks}/epoch={epoch_id}", json.dumps(seen))

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_windowed_missing(spark: SparkSession, output: str) -> DataFrame:
    return EpochLog(f"{output}/counts", fold=WINDOW_SUMS).folded(spark, WINDOW_LOG_SCHEMA)


def start_first_arrivals(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    output: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """First arrival (smallest stamp) of every (station, datatype, date) key.

    The smallest stamp per key is kept in the state store (NULL keys match
    each other), so later copies of a key never change it and the result
    does not depend on how batches are grouped into micro-batches. Keys
    touched by a micro-batch go to an exactly-once upsert log.
    """
    stream = read_observation_stream(spark, source, files_per_batch)
    firsts = (
        stream.where(F.col("date").isNotNull() & F.col(STAMP).isNotNull())
        .groupBy("station", "datatype", "date")
        .agg(F.min(STAMP).alias("first_stamp"))
    )
    log = EpochLog(output, checkpoint, FIRST_ARRIVALS)
    return _start(firsts, checkpoint, "update", lambda df, epoch: log.write(df, epoch), available_now, state_partitions)


def read_first_arrivals(spark: SparkSession, output: str) -> DataFrame:
    """One row per key with the smallest stamp it arrived with."""
    return EpochLog(output, fold=FIRST_ARRIVALS).folded(spark, ARRIVAL_LOG_SCHEMA)
