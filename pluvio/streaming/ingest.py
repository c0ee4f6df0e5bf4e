"""Streaming ingestion: landed raw records and archived API pages to the observation table.

* ``start_raw_normalize`` normalises each micro-batch of raw records and
  appends it under its own stamp. The stamp of an epoch is chosen once and
  remembered in a small marker file, and the partition is committed by a
  folder rename, so a replayed epoch neither repeats nor loses rows.
* ``start_page_ingest`` lands archived page responses as they arrive and
  appends every fetch run once it is closed: its pages so far meet a stop rule
  of the paging, or one of them has failed three times. Runs may be fetched side
  by side. A run of which nothing has arrived for a day is closed as it is, and
  so are all others when the stream is finalised. A ledger records each closed
  run with its stamp, if it has records; closed runs are never parsed again.
  Each run is committed by a partition rename, so restarts never append one twice.
"""

from __future__ import annotations

import datetime as dt
import json
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pluvio.schemas import API_PAGES, OBSERVATION_COLUMNS, RAW_RECORDS, STAMP
from pluvio.sources import storage
from pluvio.session import shared_dir
from pluvio.sources.pages import MAX_ATTEMPTS, ingest_records, normalize_records, parse_pages, requests_from_metadata
from pluvio.sources.tables import read_observations
from pluvio.streaming.sinks import EpochLog, commit_partitions, partition_stamps, stream_key


def _now_ms() -> int:
    return int(time.time() * 1000)


def _next_stamp(spark: SparkSession, table: str) -> int:
    existing = partition_stamps(spark, table, STAMP)
    return max(_now_ms(), (max(existing) + 1) if existing else 0)


def _epoch_stamp(spark: SparkSession, table: str, checkpoint: str, epoch_id: int) -> int:
    """The stamp of a stream's epoch: chosen on its first attempt, reused on replays.

    Epochs count from zero in every checkpoint folder, so the folder is part of the key.
    """
    marker = f"{table.rstrip('/')}/_epochs/{stream_key(checkpoint)}/epoch={epoch_id}"
    found = storage.read_text(spark, marker)
    if found:
        return int(found)
    stamp = _next_stamp(spark, table)
    storage.write_text(spark, marker, str(stamp))
    return int(storage.read_text(spark, marker))


def start_raw_normalize(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    table: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Normalise raw records continuously into the observation table, one stamp per micro-batch."""
    reader = spark.readStream.schema(RAW_RECORDS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source)

    def land(batch: DataFrame, epoch_id: int) -> None:
        if batch.isEmpty():
            return
        stamp = _epoch_stamp(batch.sparkSession, table, checkpoint, epoch_id)
        rows = normalize_records(batch, stamp).select("run_id", "page_offset", *OBSERVATION_COLUMNS)
        commit_partitions(batch.sparkSession, rows, table, STAMP)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(land)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_landed_records(spark: SparkSession, table: str) -> DataFrame:
    schema = "run_id bigint, page_offset bigint, station string, datatype string, date bigint, attributes array<string>, value bigint, ingestion_timestamp_ms bigint"
    return spark.read.schema(schema).parquet(table)


LEDGER = "run_id bigint, ingestion_timestamp_ms bigint"
STALLED_AFTER = dt.timedelta(days=1)


def _ledger_root(table: str) -> str:
    return f"{table.rstrip('/')}/_runs"


def closed_runs(spark: SparkSession, table: str) -> DataFrame:
    """run_id and stamp of every closed run; the stamp is null for runs that failed or had no records."""
    root = _ledger_root(table)
    if not storage.list_names(spark, root):
        return spark.createDataFrame([], LEDGER)
    return spark.read.schema(LEDGER).json(root)


def run_outcomes(requests: DataFrame) -> DataFrame:
    """run_id, closed (no later attempt can change what the run requests) and with_records (it brings rows and has not failed)."""
    waits = (F.col("attempts_archived") == 0) | (F.col("failed_http") & (F.col("attempts_archived") < MAX_ATTEMPTS))
    failed = F.col("failed_http") | F.col("failed_json")
    return requests.groupBy("run_id").agg(
        (~F.bool_or(waits)).alias("closed"), ((F.sum("records") > 0) & ~F.bool_or(failed)).alias("with_records")
    )


def _append_runs(spark: SparkSession, archive: DataFrame, table: str, entries: list[tuple[int, int]], requests: DataFrame | None = None) -> None:
    """Append the runs of one ledger file, each under its stamp; partitions that exist are left alone."""
    stamps = spark.createDataFrame(entries, "run_id bigint, stamp bigint")
    pages = archive.join(stamps.select("run_id"), "run_id", "left_semi")
    rows = ingest_records(pages, requests).join(stamps, "run_id")
    commit_partitions(spark, normalize_records(rows, F.col("stamp")).select(*OBSERVATION_COLUMNS), table, STAMP)


def append_closed_runs(
    spark: SparkSession, archive: DataFrame, table: str, final: bool = False, stalled_after: dt.timedelta = STALLED_AFTER
) -> list[int]:
    """Append every run of the landed archive that has closed since the last call; all open ones too if ``final``.

    The ledger entry of a call is written before its rows. If a call was cut
    short in between, the next one appends the missing runs first, under the
    same stamps. Returns the run ids appended now.
    """
    shared_dir(spark)
    root = _ledger_root(table)
    files = storage.numbered_names(spark, root, "call")
    if files:
        last = spark.read.schema(LEDGER).json(f"{root}/{files[-1][1]}").where(F.col(STAMP).isNotNull()).collect()
        missing = [tuple(r) for r in last if not storage.exists(spark, f"{table.rstrip('/')}/{STAMP}={r[STAMP]}")]
        if missing:
            _append_runs(spark, archive, table, missing)
    waiting = archive.join(closed_runs(spark, table).select("run_id"), "run_id", "left_anti")
    # The request plan is small; checkpointed, it is computed once for the outcomes and the write.
    requests = requests_from_metadata(parse_pages(waiting)).checkpoint()
    newest = archive.agg(F.max("fetched_at")).first()[0]
    seen = waiting.groupBy("run_id").agg(F.max("fetched_at").alias("seen_at"))
    ends = F.lit(True) if final else F.col("closed") | (F.col("seen_at") < F.lit(newest) - F.lit(stalled_after))
    # One row for each run that closes now.
    closing = run_outcomes(requests).join(seen, "run_id").where(ends).select("run_id", "with_records").orderBy("run_id").collect()
    if not closing:
        return []
    first = _next_stamp(spark, table)
    entries = {r.run_id: first + i if r.with_records else None for i, r in enumerate(closing)}
    text = "".join(json.dumps({"run_id": run, STAMP: stamp}) + "\n" for run, stamp in entries.items())
    storage.write_text(spark, f"{root}/call={files[-1][0] + 1 if files else 0}", text)
    appended = [(run, stamp) for run, stamp in entries.items() if stamp is not None]
    if appended:
        _append_runs(spark, waiting, table, appended, requests)
    return [run for run, _ in appended]


def landed_pages(spark: SparkSession, landing: str) -> DataFrame:
    """Every response landed so far, once, also if a stream with a new checkpoint landed it again."""
    return EpochLog(landing).read(spark, API_PAGES, all_streams=True).drop("epoch").dropDuplicates(["run_id", "page_offset", "attempt"])


def start_page_ingest(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    landing: str,
    table: str,
    files_per_batch: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Land archived page responses as a stream and append each closed run once."""
    reader = spark.readStream.schema(API_PAGES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source)
    log = EpochLog(landing, checkpoint)

    def land(batch: DataFrame, epoch_id: int) -> None:
        log.write(batch, epoch_id)
        append_closed_runs(batch.sparkSession, landed_pages(batch.sparkSession, landing), table)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(land)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def finish_page_ingest(spark: SparkSession, landing: str, table: str) -> list[int]:
    """After the source is exhausted, append the runs that are still open."""
    return append_closed_runs(spark, landed_pages(spark, landing), table, final=True)


def read_ingested_runs(spark: SparkSession, table: str) -> DataFrame:
    """The appended observations with the run each stamp belongs to."""
    stamps = closed_runs(spark, table).where(F.col(STAMP).isNotNull())
    return read_observations(spark, table).join(stamps, STAMP).select("run_id", *OBSERVATION_COLUMNS)
