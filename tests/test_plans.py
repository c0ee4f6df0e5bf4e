"""Physical-plan checks: pruning, pushdown and no Python on the hot paths."""

import re
import uuid

import pytest

from helpers import data_dir
from pluvio.operators import dedup, incremental, quality, rainfall
from pluvio.plans import jobs
from pluvio.schemas import OBSERVATIONS
from pluvio.session import shared_dir
from pluvio.sources.tables import read_observations, read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def partitioned(spark):
    table = f"{shared_dir(spark)}/plans-{uuid.uuid4().hex[:8]}"
    read_table(spark, data_dir("sf0.001"), "precip_obs").write.partitionBy("ingestion_timestamp_ms").parquet(table)
    return read_observations(spark, table)


def test_incremental_scan_prunes_partitions(spark, partitioned):
    text = plan(incremental.station_deltas(incremental.since(partitioned, 1772000000000, 1774000000000)))
    assert "PartitionFilters: [isnotnull(ingestion_timestamp_ms" in text
    assert "(ingestion_timestamp_ms#" in text and "> 1772000000000" in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text


def test_profile_reads_only_needed_columns(spark):
    text = plan(quality.station_missing_stats(read_table(spark, data_dir("sf0.001"), "precip_obs")))
    assert "ReadSchema: struct<station:string,value:bigint>" in text
    assert "HashAggregate" in text and "SortAggregate" not in text


@pytest.mark.parametrize(
    "build",
    [
        lambda obs: quality.daily_completeness(obs),
        lambda obs: dedup.dedup_values(obs),
        lambda obs: quality.hourly_precip_totals(obs),
    ],
)
def test_fixed_width_hash_aggregation(spark, build):
    text = plan(build(read_table(spark, data_dir("sf0.001"), "precip_obs")))
    assert "HashAggregate" in text
    assert "SortAggregate" not in text and "ObjectHashAggregate" not in text
    assert "PythonUDF" not in text


def test_reconciliation_filters_reach_the_scan(spark):
    text = plan(jobs.hourly_precip_totals(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(datatype), EqualTo(datatype,QPCP)" in text


def test_copies_of_a_reading_meet_before_they_are_combined(spark):
    obs = read_table(spark, data_dir("sf0.001"), "precip_obs")
    for build in (
        dedup.duplicate_observations,
        dedup.dedup_observations,
        dedup.dedup_values,
        lambda obs: rainfall.daily_revisions(obs, 0),
        rainfall.storm_events,
        rainfall.fill_missing_readings,
        rainfall.fill_error,
    ):
        text = plan(build(obs))
        # What stands below the last exchange runs in the tasks that read the table.
        assert "REPARTITION_BY_NUM" in text and "Aggregate" not in text.rsplit("Exchange", 1)[1]


def combining_tasks(build, spark, monkeypatch, keys="[^)]*"):
    """How many tasks ``build`` gives 95 readings to by ``keys``, at ten rows a task."""
    monkeypatch.setattr(dedup, "ROWS_PER_TASK", 10)
    obs = spark.createDataFrame([("A", "QPCP", i, None, i, 1) for i in range(95)], OBSERVATIONS)
    (tasks,) = set(re.findall(rf"hashpartitioning\({keys}, (\d+)\), REPARTITION_BY_NUM", plan(build(obs))))
    return int(tasks)


def test_more_tasks_measure_the_error_of_estimates_on_a_larger_table(spark, monkeypatch):
    assert combining_tasks(rainfall.fill_error, spark, monkeypatch) == 10


def test_more_tasks_fill_missing_readings_of_a_larger_table(spark, monkeypatch):
    assert combining_tasks(rainfall.fill_missing_readings, spark, monkeypatch) == 10


def test_more_tasks_find_storms_in_a_larger_table(spark, monkeypatch):
    assert combining_tasks(rainfall.storm_events, spark, monkeypatch) == 10


@pytest.mark.parametrize("build", [rainfall.storm_events, rainfall.peak_rainfall])
def test_more_tasks_order_the_days_of_a_larger_table(spark, monkeypatch, build):
    assert combining_tasks(build, spark, monkeypatch, r"station#\d+, bucket#\d+L") == 10
