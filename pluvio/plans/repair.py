"""Repairs of the stored statistics: replace drifted stations, take back a faulty batch.

Both write the statistics as a new version and publish it together with the
watermark, like a refresh. A crash before that leaves the old version in force.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.operators.audit import repaired_stats
from pluvio.operators.incremental import DEFAULT_PIPELINE, highest_stamp_above, since
from pluvio.operators.quality import station_missing_stats
from pluvio.plans.refresh import StateRow, current_stats, publish_state, published, read_state_rows, replace_row, write_stats
from pluvio.schemas import STAMP
from pluvio.sources import storage
from pluvio.sources.tables import read_observations


def _publish(spark: SparkSession, root: str, name: str, stats: DataFrame, watermark: int) -> None:
    folder = write_stats(spark, stats, root, name, watermark)
    publish_state(spark, replace_row(read_state_rows(spark, root), StateRow(name, watermark, folder)), root)


def repair_stations(spark: SparkSession, root: str, obs: DataFrame, name: str = DEFAULT_PIPELINE) -> DataFrame:
    """Rewrite the stations that differ from a full recompute; returns the published statistics.

    The recompute counts all batches, so the watermark moves to the highest
    stamp. Otherwise the next refresh would count the newest ones twice.
    """
    low = published(read_state_rows(spark, root), name).last_ingestion_timestamp_ms
    high = highest_stamp_above(obs, low)
    _publish(spark, root, name, repaired_stats(obs, current_stats(spark, root, name)), low if high is None else high)
    return current_stats(spark, root, name)


def retract_batch(
    spark: SparkSession, root: str, table: str, stamp: int | None = None, name: str = DEFAULT_PIPELINE
) -> DataFrame:
    """Take one batch out of the observation table at ``table`` and out of the statistics.

    ``stamp`` defaults to the newest batch that the statistics include.
    Stations of the batch are counted again over their remaining rows. The
    batch's partition is then set aside in a hidden folder of the table, where
    readers don't see it. Run again after a crash, both steps give the same.
    """
    watermark = published(read_state_rows(spark, root), name).last_ingestion_timestamp_ms
    obs = read_observations(spark, table)
    included = since(obs, 0, watermark)
    if stamp is None:
        stamp = included.agg(F.max(STAMP)).first()[0]
    batch = obs.where(F.col(STAMP) == F.lit(stamp))
    if stamp is None or batch.isEmpty():
        return current_stats(spark, root, name)
    touched = batch.select(F.col("station").alias("touched")).distinct()
    same = F.col("station").eqNullSafe(F.col("touched"))
    stored = current_stats(spark, root, name).join(touched, same, "left_anti")
    recounted = station_missing_stats(included.where(F.col(STAMP) != stamp)).join(touched, same, "left_semi")
    _publish(spark, root, name, stored.unionByName(recounted), watermark)
    partition = f"{STAMP}={stamp}"
    aside = f"{table.rstrip('/')}/_retracted-{storage.unique_suffix()}/{partition}"
    if not storage.rename(spark, f"{table.rstrip('/')}/{partition}", aside):
        raise RuntimeError(f"could not set {partition} aside")
    return current_stats(spark, root, name)
