"""The persisted, crash-safe incremental refresh of per-station statistics.

Storage layout under a root folder (one writer at a time)::

    <root>/stats/<pipeline>/wm=<watermark>-<tag>/   statistics as of a watermark
    <root>/state/v=<n>/                               the state table, version n (JSON lines)

Only *complete* folders (holding ``_SUCCESS``) are ever read. A refresh:

1. reads the newest complete state version and the pipeline's watermark
   ``low``, and fixes ``high``, the largest stamp present when it starts;
2. folds ``low < stamp <= high`` into the statistics stored at ``low`` and
   writes them to a *new* folder ``wm=<high>-<tag>``;
3. publishes the state with the pipeline's row set to ``high`` and to the
   new folder's name as version ``n + 1``. This is the commit point.

A crash before step 3 leaves the old state in force, so the rerun folds the
same range from the same statistics again: nothing is counted twice and no
batch is skipped. Statistics are only ever read from the folder that the
state names, never from a leftover of a crashed run. Nothing is overwritten or deleted: folders of crashed runs
stay unreferenced, for the orphan sweep. Each refresh reads the statistics
from storage, so lineage never grows across refreshes.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.operators.incremental import (
    DEFAULT_PIPELINE,
    fold_unique,
    highest_stamp_above,
    since,
    station_deltas,
    upsert_add,
)
from pluvio.functions.columns import is_missing
from pluvio.schemas import RUN_STATE, STAMP, STATION_STATS
from pluvio.sources import storage

STATE_FILE = T.StructType([*RUN_STATE.fields, T.StructField("stats_folder", T.StringType())])


@dataclass(frozen=True)
class RefreshResult:
    low: int
    high: int
    stats_folder: str | None
    state_version: int


def _stats_root(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/stats/{name}"


def _state_root(root: str) -> str:
    return f"{root.rstrip('/')}/state"


def state_versions(spark: SparkSession, root: str) -> list[tuple[int, str, bool]]:
    return storage.numbered_dirs(spark, _state_root(root), "v")


class StateRow(NamedTuple):
    """One pipeline's watermark, and the statistics folder that was published with it."""

    pipeline_name: str | None
    last_ingestion_timestamp_ms: int | None
    stats_folder: str | None = None


def read_state_rows(spark: SparkSession, root: str) -> list[StateRow]:
    """Rows of the newest complete state version (one per pipeline, a handful)."""
    complete = [folder for _, folder, ok in state_versions(spark, root) if ok]
    if not complete:
        return []
    return [StateRow(*r) for r in spark.read.schema(STATE_FILE).json(f"{_state_root(root)}/{complete[-1]}").collect()]


def published(rows: list[StateRow], name: str) -> StateRow:
    """The row with the highest watermark under exactly ``name``; watermark 0 if there is none."""
    found = [r for r in rows if r.pipeline_name == name and r.last_ingestion_timestamp_ms is not None]
    return max(found, key=lambda r: r.last_ingestion_timestamp_ms, default=StateRow(name, 0))


def read_stats(spark: SparkSession, root: str, row: StateRow) -> DataFrame:
    """The statistics published with ``row``; other folders, however complete, are never read."""
    if row.stats_folder is None:
        if row.last_ingestion_timestamp_ms == 0:
            return spark.createDataFrame([], STATION_STATS)
        raise FileNotFoundError(f"no statistics were published with {row}")
    return spark.read.schema(STATION_STATS).parquet(f"{_stats_root(root, row.pipeline_name)}/{row.stats_folder}")


def write_stats(spark: SparkSession, stats: DataFrame, root: str, name: str, wm: int) -> str:
    """Write statistics as of ``wm`` into a new folder and return its name."""
    folder = f"wm={wm}-{storage.unique_suffix()}"
    stats.select(*STATION_STATS.fieldNames()).write.mode("errorifexists").parquet(f"{_stats_root(root, name)}/{folder}")
    return folder


def publish_state(spark: SparkSession, rows: list[StateRow], root: str) -> int:
    """Write the state rows as the next state version (the commit point); returns its number.

    The state table holds one row per pipeline, so it is written as one small
    JSON-lines file through the file system API, followed by its ``_SUCCESS``
    marker; a version without the marker is never read.
    """
    existing = state_versions(spark, root)
    n = (existing[-1][0] + 1) if existing else 0
    folder = f"{_state_root(root)}/v={n}"
    body = "".join(json.dumps(row._asdict()) + "\n" for row in rows)
    if not storage.write_text(spark, f"{folder}/part-00000.json", body):
        raise RuntimeError(f"state version {n} already exists")
    storage.write_text(spark, f"{folder}/_SUCCESS", "")
    return n


def replace_row(rows: list[StateRow], new: StateRow) -> list[StateRow]:
    """All rows of other pipelines (NULL names included) plus the new one."""
    return [r for r in rows if r.pipeline_name != new.pipeline_name] + [new]


def initialise(
    spark: SparkSession,
    root: str,
    stats: DataFrame | None = None,
    state: DataFrame | None = None,
    name: str = DEFAULT_PIPELINE,
) -> None:
    """Create the layout, optionally seeded with existing statistics and state.

    The seeded statistics are published with the pipeline's watermark in the
    seeded state (0 without state). Idempotent for an existing layout.
    """
    if state_versions(spark, root):
        return
    rows = [StateRow(*r) for r in state.select(*RUN_STATE.fieldNames()).collect()] if state is not None else []
    if stats is not None:
        low = published(rows, name).last_ingestion_timestamp_ms
        rows = replace_row(rows, StateRow(name, low, write_stats(spark, stats.hint("rebalance"), root, name, low)))
    publish_state(spark, rows, root)


def fold(spark: SparkSession, root: str, obs: DataFrame, name: str = DEFAULT_PIPELINE, high: int | None = None) -> StateRow:
    """Steps 1 and 2: fold the new range into new statistics, without publishing.

    ``high`` defaults to the largest stamp present now. Returns the state row
    to publish, which is the present one when nothing is new.
    """
    current = published(read_state_rows(spark, root), name)
    low = current.last_ingestion_timestamp_ms
    if high is None:
        high = highest_stamp_above(obs, low)
    if high is None or high <= low:
        return current
    deltas = station_deltas(since(obs, low, high))
    return StateRow(name, high, write_stats(spark, upsert_add(read_stats(spark, root, current), deltas), root, name, high))


def refresh(spark: SparkSession, root: str, obs: DataFrame, name: str = DEFAULT_PIPELINE, high: int | None = None) -> RefreshResult:
    """One incremental refresh: fold the new batches, then publish the state.

    With nothing new the statistics are unchanged and a state version is still
    published, holding the old watermark (or 0).
    """
    rows = read_state_rows(spark, root)
    low = published(rows, name).last_ingestion_timestamp_ms
    new = fold(spark, root, obs, name, high)
    version = publish_state(spark, replace_row(rows, new), root)
    return RefreshResult(low, new.last_ingestion_timestamp_ms, new.stats_folder, version)


def current_stats(spark: SparkSession, root: str, name: str = DEFAULT_PIPELINE) -> DataFrame:
    """The published statistics of pipeline ``name``."""
    return read_stats(spark, root, published(read_state_rows(spark, root), name))


def replay_batches(spark: SparkSession, root: str, obs: DataFrame, name: str = DEFAULT_PIPELINE) -> list[RefreshResult]:
    """Rebuild statistics from empty state, one refresh per batch in stamp order.

    The observations are reduced once to per-(stamp, station) counts, written
    as a stamp-partitioned table beside the layout; each refresh then folds
    exactly the next stamp's partition into the statistics of the previous
    one, writes them and publishes the state, until no stamp is above the
    watermark. Every refresh reads its inputs back from storage, so lineage
    stays flat and each step reads one batch, not the whole history.
    """
    initialise(spark, root, name=name)
    rows = read_state_rows(spark, root)
    current = published(rows, name)
    low = current.last_ingestion_timestamp_ms
    # Per-batch deltas, written once as a stamp-partitioned table: each
    # refresh below reads only its own batch's partition.
    deltas_table = f"{root.rstrip('/')}/_batch_deltas-{storage.unique_suffix()}"
    (
        obs.where(F.col(STAMP) > F.lit(low))
        .groupBy(STAMP, "station")
        .agg(
            F.count(F.lit(1)).alias("total_delta"),
            F.count_if(is_missing("value")).alias("missing_delta"),
        )
        .write.partitionBy(STAMP)
        .parquet(deltas_table)
    )
    per_batch = spark.read.schema(
        f"station string, total_delta bigint, missing_delta bigint, {STAMP} bigint"
    ).parquet(deltas_table)
    # The batch list from the partition folder names: one value per batch.
    stamps = [n for n, _, _ in storage.numbered_dirs(spark, deltas_table, STAMP)]
    results = []
    # Statistics built here from empty hold one row per station, so the
    # cheaper unique-key fold applies; adopted statistics may repeat stations.
    fold = fold_unique if current.stats_folder is None else upsert_add
    for stamp in stamps:
        deltas = per_batch.where(F.col(STAMP) == F.lit(stamp)).select("station", "total_delta", "missing_delta")
        folder = write_stats(spark, fold(read_stats(spark, root, current), deltas), root, name, stamp)
        current = StateRow(name, stamp, folder)
        rows = replace_row(rows, current)
        results.append(RefreshResult(low, stamp, folder, publish_state(spark, rows, root)))
        low = stamp
    return results
