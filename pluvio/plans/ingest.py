"""Ingestion jobs: archived API pages to the stamp-partitioned observation table."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.operators import records
from pluvio.schemas import OBSERVATION_COLUMNS, STAMP
from pluvio.session import shared_dir
from pluvio.sources.pages import ingest_records, kept_pages, normalize_records, parse_pages, requests_from_metadata
from pluvio.sources.tables import BatchRejected, append_batch, highest_stamp


def now_ms() -> int:
    return int(time.time() * 1000)


def ingest_archive(spark: SparkSession, pages: DataFrame, table: str, clock_ms: int | None = None) -> DataFrame:
    """Replay archived fetch runs and append each non-empty successful run as one batch.

    The paging, retry and stop rules pick the records; they are normalised
    and every run gets its own stamp above the table's current highest. The
    runs to stamp and their record counts come from the page metadata alone
    (one small row per page), so the page bodies are parsed and flattened
    only once, by the append itself. A failed run writes nothing; if no run
    has records the append is refused (``BatchRejected``). Returns the
    appended rows with their run id, as stored.
    """
    # The request plan is small (a few numbers per page) and both the lowest run
    # id and the final write read it; checkpointing it parses each body for the
    # plan once and runs the paging replay once for the whole ingest.
    shared_dir(spark)
    requests = requests_from_metadata(parse_pages(pages)).checkpoint()
    per_run = kept_pages(requests).groupBy("run_id").agg(F.sum("records").alias("records"))
    lowest = per_run.agg(F.min("run_id")).first()[0]
    if lowest is None:
        raise BatchRejected("no fetch run produced records; nothing to append")
    top = highest_stamp(spark, table)
    first = max(clock_ms if clock_ms is not None else now_ms(), top + 1 if top is not None else 0)
    # A run's stamp follows from its id, so no list of runs is needed to assign or to find it.
    shift = first - lowest
    batch = normalize_records(ingest_records(pages, requests), F.col("run_id") + F.lit(shift)).select(*OBSERVATION_COLUMNS)
    stored = append_batch(spark, batch.hint("rebalance", STAMP), table, batch_ms=first, known_nonempty=True)
    own = stored.where(F.col(STAMP) >= F.lit(first))
    return own.select((F.col(STAMP) - F.lit(shift)).alias("run_id"), *OBSERVATION_COLUMNS)


def append_raw_batch(spark: SparkSession, raw: DataFrame, table: str, batch_ms: int) -> DataFrame:
    """Normalise raw records with one stamp and append them (checks included)."""
    batch = normalize_records(raw, batch_ms).select(*OBSERVATION_COLUMNS)
    return append_batch(spark, batch, table, batch_ms=batch_ms)


def quarantine_and_normalize(
    spark: SparkSession, raw: DataFrame, quarantine_path: str, batch_ms: int
) -> tuple[DataFrame, DataFrame]:
    """Write invalid raw records to a quarantine table; normalise the rest.

    Returns the quarantine table as written and the normalised accepted
    records (stamped with ``batch_ms``), ready for ``append_batch``.
    """
    records.quarantined(raw).write.mode("errorifexists").parquet(quarantine_path)
    good = normalize_records(records.accepted(raw), batch_ms)
    return spark.read.parquet(quarantine_path), good
