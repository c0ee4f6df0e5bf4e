"""Repairs of stored statistics, on the tables with odd rows."""

import uuid

import pytest

from helpers import data_dir, rows
from pluvio.operators import audit, quality
from pluvio.plans import refresh, repair
from pluvio.schemas import OBSERVATIONS, STATION_STATS, STAMP
from pluvio.session import shared_dir
from pluvio.sources.tables import read_observations, read_table


@pytest.fixture
def layout(spark):
    root = f"{shared_dir(spark)}/repair-{uuid.uuid4().hex[:8]}"
    odd = data_dir("odd")
    refresh.initialise(spark, root, read_table(spark, odd, "station_stats"), read_table(spark, odd, "run_state"))
    return root


def test_repair_leaves_nothing_to_reconcile(spark, layout):
    obs = read_table(spark, data_dir("odd"), "precip_obs")
    stored = refresh.current_stats(spark, layout)
    wrong = {r.station for r in audit.reconcile_stats_full(obs, stored).collect()}
    right = [tuple(r) for r in stored.collect() if r.station not in wrong]
    recount = [tuple(r) for r in quality.station_missing_stats(obs).collect() if r.station in wrong]
    assert wrong
    first = rows(repair.repair_stations(spark, layout, obs).collect())
    assert first == rows(right + recount)
    assert audit.reconcile_stats_full(obs, refresh.current_stats(spark, layout)).count() == 0
    refresh.refresh(spark, layout, obs)
    assert rows(refresh.current_stats(spark, layout).collect()) == first
    assert rows(repair.repair_stations(spark, layout, obs).collect()) == first


def test_retracted_batch_leaves_table_and_statistics(spark):
    root = f"{shared_dir(spark)}/retract-{uuid.uuid4().hex[:8]}"
    stored = [("A", 3, 1, 1 / 3), (None, 1, 1, 1.0), ("B", 7, 7, 1.0), ("B", 7, 7, 1.0), ("C", 1, 0, 0.0)]
    obs = [("A", "Q", 1, None, 5, 1), ("A", "Q", 2, None, 5, 2), ("A", "Q", 3, None, 99999, 2), (None, "Q", 1, None, 99999, 2), ("C", "Q", 1, None, 0, 1)]
    table = f"{root}/observations"
    spark.createDataFrame(obs, OBSERVATIONS).write.partitionBy(STAMP).parquet(table)
    state = spark.createDataFrame([(refresh.DEFAULT_PIPELINE, 2)], refresh.RUN_STATE)
    refresh.initialise(spark, root, spark.createDataFrame(stored, STATION_STATS), state)
    want = rows([("A", 1, 0, 0.0), *stored[2:]])
    assert rows(repair.retract_batch(spark, root, table).collect()) == want
    assert rows(read_observations(spark, table).collect()) == rows([obs[0], obs[4]])
    assert rows(repair.retract_batch(spark, root, table, stamp=2).collect()) == want
