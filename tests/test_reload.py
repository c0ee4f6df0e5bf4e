import datetime as dt
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from helpers import data_dir, rows
from pluvio.operators.quality import station_missing_stats
from pluvio.plans import refresh, reload, repair
from pluvio.schemas import API_PAGES
from pluvio.sources.tables import read_table
from reference_paging import replay
from test_paging import _body, _page

COLUMNS = ["run_id", "station", "datatype", "date", "attributes", "value"]
DAY_MS = 86_400_000


def _day(text):
    try:
        return (dt.datetime.strptime(text, "%Y-%m-%d") - dt.datetime(1970, 1, 1)).days
    except (TypeError, ValueError):
        return None


def load_one_after_another(archive):
    """The table after each run in turn removed its range and added its records."""
    requests, _, records = replay(archive)
    table = []
    pages = {}
    for p in archive:
        pages.setdefault(p["run_id"], []).append(p)
    # A missing time sorts first.
    fetched = {r: min(((p["fetched_at"] is not None, p["fetched_at"]) for p in of_run if p["fetched_at"]), default=(False,)) for r, of_run in pages.items()}
    for run in sorted(pages, key=lambda r: (fetched[r], r)):
        new = [r for r in records if r[0] == run]
        if not new:
            continue
        one = pages[run][0]
        made = [q for q in requests if q[0] == run]
        start, end = _day(one["start_date"]), _day(one["end_date"])
        if min(p["page_offset"] for p in pages[run]) == 1 and made[-1][5] == len(new) and None not in (start, end):
            table = [r for r in table if not (r[0] == one["dataset_id"] and r[1][3] is not None and start <= r[1][3] // DAY_MS <= end)]
        table += [(one["dataset_id"], r) for r in new]
    return [r for _, r in table], len(records)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reload_equals_loading_one_after_another(spark, scale, tmp_path):
    # Every fourth run asks for all days from the start of the archive, so that ranges overlap.
    pages = pq.read_table(f"{data_dir(scale)}/api_pages.parquet").to_pylist()
    pages = [{**p, "start_date": "2010-01-01"} if p["run_id"] % 4 == 1 else p for p in pages]
    expected, before = load_one_after_another(pages)
    start = F.when(F.col("run_id") % 4 == 1, "2010-01-01").otherwise(F.col("start_date"))
    archive = read_table(spark, data_dir(scale), "api_pages").withColumn("start_date", start)
    got = reload.reload_archive(spark, archive, str(tmp_path / "obs"))
    assert 0 < len(expected) < before
    assert rows(got.select(*COLUMNS).collect()) == rows(expected)

    fetched = archive.groupBy("run_id").agg(F.min("fetched_at").alias("at"))
    stamps = got.select("run_id", "ingestion_timestamp_ms").distinct().join(fetched, "run_id").orderBy("at", "run_id").collect()
    order = [r["ingestion_timestamp_ms"] for r in stamps]
    assert order == sorted(set(order)) and len({r["run_id"] for r in stamps}) == len(order)

    refresh.initialise(spark, str(tmp_path))
    refresh.refresh(spark, str(tmp_path), got)
    assert rows(refresh.current_stats(spark, str(tmp_path)).collect()) == rows(station_missing_stats(got).collect())


def test_only_complete_runs_of_the_dataset_replace(spark, tmp_path):
    def run(run_id, body, **changes):
        return Row(**{**_page(run_id, 1, body, run_id=run_id).asDict(), **changes})

    archive = [
        run(1, _body(2, 2)),
        run(2, _body(2, 2), dataset_id="OTHER"),
        run(3, _body(5, 2)),  # incomplete: adds
        run(4, _body(1, 1), end_date="soon"),  # no range: adds
        run(5, _body(1, 1), start_date="2010-01-03", end_date="2010-01-01"),  # a range without days: adds
    ]
    kept = reload.reload_archive(spark, spark.createDataFrame(archive, API_PAGES), str(tmp_path / "a"))
    assert sorted(r["run_id"] for r in kept.collect()) == [1, 1, 2, 2, 3, 3, 4, 5]
    archive.append(run(6, _body(1, 1)))
    left = reload.reload_archive(spark, spark.createDataFrame(archive, API_PAGES), str(tmp_path / "b"))
    assert sorted(r["run_id"] for r in left.collect()) == [2, 2, 6]


def test_nothing_to_load(spark, tmp_path):
    pages = spark.createDataFrame([_page(1, 1, "{}")], API_PAGES)
    assert reload.reload_archive(spark, pages, str(tmp_path / "obs")).count() == 0


@pytest.fixture
def database(spark, tmp_path):
    name = f"pluvio_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/{name}'")
    return name


def _overlapping(spark):
    start = F.when(F.col("run_id") % 4 == 1, "2010-01-01").otherwise(F.col("start_date"))
    return read_table(spark, data_dir("sf0.01"), "api_pages").withColumn("start_date", start)


# The runs with long ranges come last, then first, so that stored rows replace later arrivals.
@pytest.mark.parametrize("second", ["run_id % 4 = 1", "run_id % 4 <> 1"])
def test_two_loads_equal_one_load_of_both_archives(spark, database, tmp_path, second):
    archive = _overlapping(spark)
    once = rows(reload.reload_archive(spark, archive, str(tmp_path / "obs")).select(*COLUMNS).collect())
    table = reload.ReloadedTable(spark, database)
    assert table.load(archive.where(f"NOT ({second})")) == 0
    refresh.initialise(spark, str(tmp_path))
    refresh.refresh(spark, str(tmp_path), table.read())
    rewritten = table.load(archive.where(second))
    assert rewritten > 0 or "<>" in second
    assert rows(table.read().select(*COLUMNS).collect()) == once

    # Runs that are loaded already change nothing.
    assert table.load(archive) == 0 and table.observations.version == 2
    repaired = repair.repair_stations(spark, str(tmp_path), table.read())
    assert rows(repaired.collect()) == rows(station_missing_stats(table.read()).collect())


def test_a_batch_without_remaining_rows_leaves_the_table(spark, database):
    table = reload.ReloadedTable(spark, database)
    pages = [Row(**{**_page(run, 1, _body(2, 2), run_id=run).asDict()}) for run in (1, 2, 3)]
    for number, page in enumerate(pages):
        assert table.load(spark.createDataFrame([page], API_PAGES)) == min(number, 1)
        assert [r.run_id for r in table.read().collect()] == [number + 1] * 2
        assert len(table.observations.folders) == 1
    assert table.observations.read_version(1).count() == 2
    assert table.load(spark.createDataFrame([_page(9, 1, "{}")], API_PAGES)) == 0


def test_a_load_that_failed_half_way_is_finished_by_loading_again(spark, database, monkeypatch):
    table = reload.ReloadedTable(spark, database)
    pages = [spark.createDataFrame([_page(run, 1, _body(2, 2), run_id=run)], API_PAGES) for run in (1, 2)]
    table.load(pages[0])

    def stops(*_):
        raise ConnectionError("made-up outage")

    with monkeypatch.context() as broken:
        broken.setattr(table.runs, "publish", stops)
        with pytest.raises(ConnectionError):
            table.load(pages[1])
    table.load(pages[1])
    assert [r.run_id for r in table.read().collect()] == [2, 2]
    assert len(table.observations.folders) == 1
