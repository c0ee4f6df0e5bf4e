"""Maintenance of versioned tables: what readers see, what goes and what stays."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from helpers import rows
from pluvio.plans import compaction, versioned
from pluvio.plans.versioned import VersionedTable
from pluvio.schemas import OBSERVATIONS, STAMP, STATION_STATS
from pluvio.session import settings
from pluvio.sources import storage

NOW = dt.datetime.now(dt.timezone.utc)
DAY = dt.timedelta(days=1)


@pytest.fixture
def database(spark, tmp_path):
    name = f"pluvio_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}'")
    return name


@pytest.fixture
def table(spark, database):
    """Three stamps, one of them null, in small files; two later versions replace one stamp each."""
    obs = [(f"S{i % 5}", "QPCP", i, ["a", None], i, (7, 8, None)[i % 3]) for i in range(60)]
    made = VersionedTable(spark, database, "obs", OBSERVATIONS, STAMP)
    df = spark.createDataFrame(obs + obs[:4], OBSERVATIONS)
    made.publish(made.stage(df.repartition(4)), NOW - 30 * DAY)
    made.publish(made.stage(df.where(f"{STAMP} = 7").repartition(3)), NOW - 20 * DAY)
    made.publish(made.stage(df.where(f"{STAMP} = 8").repartition(3)), NOW - 2 * DAY)
    return made, rows(df.collect())


def test_readers_see_all_rows_between_any_two_steps(spark, table, monkeypatch):
    made, expected = table
    seen, run = [], spark.sql

    def checked(statement, *args, **kwargs):
        seen.append(rows(made.read().collect()) == expected)
        return run(statement, *args, **kwargs)

    started = made.read()
    monkeypatch.setattr(spark, "sql", checked)
    assert made.compact() == 3 and made.compact() == 0
    assert len(seen) == 3 and all(seen)
    # A query that was planned before still finds its files.
    assert rows(started.collect()) == rows(made.read().collect()) == expected
    assert made.read().select("_metadata.file_path").distinct().count() == 3


def test_maintenance_removes_only_what_no_version_needs(spark, table):
    made, expected = table
    made.stage(made.read())  # A write that was never published.
    later = NOW + 6 * DAY
    listed = made.maintain(later).collect()
    assert {r.action for r in listed} == {"expire_version"} and len(listed) == 3
    assert made.versions().count() == 4
    # Every file is older than a week now, and so is every version but the current one.
    removed = made.maintain(NOW + 8 * DAY, remove=True)
    assert removed.where("action = 'delete_file'").count() > 10
    assert [r.version for r in made.versions().collect()] == [4]
    assert rows(made.read().collect()) == rows(made.read_version(4).collect()) == expected
    assert made.maintain(NOW + 8 * DAY, remove=True).count() == 0 and made.version == 4


def test_retained_versions_stay_readable(table):
    made, expected = table
    made.maintain(NOW + 4 * DAY, retention=7 * DAY, remove=True)
    left = sorted(r.version for r in made.versions().collect())
    assert left == [3, 4]
    assert all(rows(made.read_version(v).collect()) == expected for v in left)


def test_interrupted_removals_are_finished_by_the_next_call(table, monkeypatch):
    made, expected = table
    monkeypatch.setattr(versioned, "REMOVALS_AT_ONCE", 2)
    remove, calls = made._remove, []

    def stops(targets):
        calls.append(targets)
        if len(calls) == 3:
            raise ConnectionError("made-up outage")
        remove(targets)

    monkeypatch.setattr(made, "_remove", stops)
    with pytest.raises(ConnectionError):
        made.maintain(NOW + 8 * DAY, remove=True)
    assert rows(made.read().collect()) == expected
    assert made.maintain(NOW + 8 * DAY, remove=True).count() == 0
    assert rows(made.read().collect()) == expected


def test_files_made_by_others_are_never_removed(spark, table):
    made, _ = table
    foreign = f"{made.root}/write=abc123/part-0.parquet"
    storage.write_text(spark, foreign, "not ours")
    assert foreign.rsplit("/", 1)[0] in str([r.target for r in made.maintain(NOW + 8 * DAY, remove=True).collect()])
    assert storage.exists(spark, foreign)


def test_table_without_partitions(spark, database):
    stats = spark.createDataFrame([("A", 4, 1, 0.25), ("A", 4, 1, 0.25), (None, 2, 0, 0.0)], STATION_STATS)
    made = VersionedTable(spark, database, "stats", STATION_STATS)
    assert made.read().count() == 0 and made.compact() == 0
    made.publish(made.stage(stats.repartition(3)), NOW - 30 * DAY)
    assert made.compact() == 1
    made.maintain(NOW + 8 * DAY, remove=True)
    assert rows(made.read().collect()) == rows(stats.collect())


def test_staged_files_hold_at_most_the_wanted_rows(spark, database):
    rows = spark.range(0, 40, numPartitions=1).select("id", (F.col("id") % 2).alias("part"))
    table = VersionedTable(spark, database, "numbers", rows.schema, "part")
    table.publish(table.stage(rows, 5))
    assert len(table.read().inputFiles()) == 8
    assert table.compact() == 2
    assert len(table.read().inputFiles()) == 2 and table.read().distinct().count() == 40


def test_more_tasks_compact_a_larger_table(spark, table, monkeypatch):
    made, expected = table
    monkeypatch.setattr(compaction, "TASK_BYTES", 1)
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert made.compact() == 3
    files = [path.rsplit("/", 1)[1] for path in made.read().inputFiles()]
    assert len({name.split("-")[1] for name in files}) == 3
    assert rows(made.read().collect()) == expected
