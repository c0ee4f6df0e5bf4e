import datetime as dt
import json
import os
import uuid

import pytest

from helpers import rows
from pluvio.schemas import API_PAGES, OBSERVATIONS, RAW_RECORDS
from pluvio.session import shared_dir
from pluvio.sources.pages import parse_pages
from pluvio.streaming import ingest as stream_ingest
from pluvio.streaming import observations as stream_obs
from pluvio.streaming import sinks
from pluvio.streaming.sinks import EpochLog

H = 3_600_000
BASE = 1262304000000


def _folder(spark, name):
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:8]}"


def _land(spark, rows_, schema, source, index):
    """Write one file into a stream's source folder, newer than the previous ones."""
    tmp = f"{source}-tmp-{index}"
    spark.createDataFrame(rows_, schema).coalesce(1).write.parquet(tmp)
    local = tmp.removeprefix("file:")
    name = next(n for n in os.listdir(local) if n.endswith(".parquet"))
    os.makedirs(source.removeprefix("file:"), exist_ok=True)
    target = os.path.join(source.removeprefix("file:"), f"f-{index:04d}.parquet")
    os.link(os.path.join(local, name), target)
    os.utime(target, (1_000_000 + index, 1_000_000 + index))


def _obs(station, date, value, stamp):
    return (station, "QPCP", date, None, value, stamp)


def test_windowed_missing_drops_rows_behind_the_watermark(spark):
    root = _folder(spark, "win")
    source, ckpt, out = f"{root}/src", f"{root}/ckpt", f"{root}/out"
    batches = [
        [_obs("A", BASE + 10 * H, 0, 1)],
        [_obs("A", BASE + 20 * H, 99999, 2)],
        [_obs("A", BASE + 9 * H + H // 2, 0, 3), _obs("A", BASE + 13 * H + H // 2, 0, 3), _obs("A", BASE + 14 * H + H // 2, 99999, 3)],
    ]
    for i, b in enumerate(batches):
        _land(spark, b, OBSERVATIONS, source, i)
        # One run per arriving batch, restarting from the checkpoint each time.
        stream_obs.start_windowed_missing(spark, source, ckpt, out).awaitTermination()
    got = {(r.window_start.hour, r.total, r.missing) for r in stream_obs.read_windowed_missing(spark, out).collect()}
    assert got == {(10, 1, 0), (20, 1, 1), (14, 1, 1)}


def test_windowed_missing_is_independent_of_micro_batch_grouping(spark):
    root = _folder(spark, "win2")
    source, ckpt, out = f"{root}/src", f"{root}/ckpt", f"{root}/out"
    batches = [
        [_obs("A", BASE + 10 * H, 0, 1)],
        [_obs("A", BASE + 20 * H, 99999, 2)],
        [_obs("A", BASE + 9 * H + H // 2, 0, 3), _obs("A", BASE + 14 * H + H // 2, 99999, 3)],
    ]
    for i, b in enumerate(batches):
        _land(spark, b, OBSERVATIONS, source, i)
    stream_obs.start_windowed_missing(spark, source, ckpt, out).awaitTermination()
    got = {(r.window_start.hour, r.total, r.missing) for r in stream_obs.read_windowed_missing(spark, out).collect()}
    assert got == {(10, 1, 0), (20, 1, 1), (14, 1, 1)}


def test_windowed_missing_with_one_stamp_in_two_micro_batches(spark):
    root = _folder(spark, "win3")
    source, ckpt, out = f"{root}/src", f"{root}/ckpt", f"{root}/out"
    # The second part of stamp 2 is old, but only times of earlier stamps may make it late.
    for i, row in enumerate([_obs("A", BASE + 10 * H, 0, 1), _obs("A", BASE + 20 * H, 0, 2), _obs("A", BASE + 9 * H, 0, 2)]):
        _land(spark, [row], OBSERVATIONS, source, i)
    stream_obs.start_windowed_missing(spark, source, ckpt, out, files_per_batch=1).awaitTermination()
    assert sorted(r.window_start.hour for r in stream_obs.read_windowed_missing(spark, out).collect()) == [9, 10, 20]


def test_new_checkpoint_on_an_existing_output_loses_nothing(spark):
    root = _folder(spark, "again")
    source, out = f"{root}/src", f"{root}/out"
    _land(spark, [_obs("A", BASE, 99999, 1)], OBSERVATIONS, source, 0)
    stream_obs.start_station_stats(spark, source, f"{root}/first", out).awaitTermination()
    stream_obs.start_windowed_missing(spark, source, f"{root}/first-w", f"{out}-w").awaitTermination()
    _land(spark, [_obs("A", BASE, 0, 2), _obs("B", BASE, 0, 2)], OBSERVATIONS, source, 1)
    stream_obs.start_station_stats(spark, source, f"{root}/second", out).awaitTermination()
    stream_obs.start_windowed_missing(spark, source, f"{root}/second-w", f"{out}-w").awaitTermination()
    assert rows(stream_obs.read_station_stats(spark, out).collect()) == rows([("A", 2, 1, 0.5), ("B", 1, 0, 0.0)])
    assert sorted((r.station, r.total) for r in stream_obs.read_windowed_missing(spark, f"{out}-w").collect()) == [("A", 2), ("B", 1)]


def test_station_stats_resume_without_recounting(spark):
    root = _folder(spark, "stats")
    source, ckpt, out = f"{root}/src", f"{root}/ckpt", f"{root}/out"
    _land(spark, [_obs("A", BASE, 99999, 1), _obs(None, BASE, 0, 1)], OBSERVATIONS, source, 0)
    stream_obs.start_station_stats(spark, source, ckpt, out).awaitTermination()
    stream_obs.start_station_stats(spark, source, ckpt, out).awaitTermination()
    _land(spark, [_obs("A", BASE, 0, 2), _obs(None, BASE, 0, 2)], OBSERVATIONS, source, 1)
    stream_obs.start_station_stats(spark, source, ckpt, out).awaitTermination()
    got = rows(stream_obs.read_station_stats(spark, out).collect())
    assert got == rows([("A", 2, 1, 0.5), (None, 2, 0, 0.0)])


def test_first_arrivals_keep_smallest_stamp(spark):
    root = _folder(spark, "dedup")
    source, ckpt, out = f"{root}/src", f"{root}/ckpt", f"{root}/out"
    _land(spark, [_obs("A", BASE, 0, 5), _obs(None, BASE, 0, 5)], OBSERVATIONS, source, 0)
    _land(spark, [_obs("A", BASE, 1, 3), _obs(None, BASE, 1, 9), _obs("B", BASE, 1, 9)], OBSERVATIONS, source, 1)
    stream_obs.start_first_arrivals(spark, source, ckpt, out, files_per_batch=1).awaitTermination()
    got = rows(stream_obs.read_first_arrivals(spark, out).collect())
    assert got == rows([("A", "QPCP", BASE, 3), (None, "QPCP", BASE, 5), ("B", "QPCP", BASE, 9)])


def test_epoch_log_skips_a_replayed_epoch(spark):
    log = EpochLog(_folder(spark, "log"))
    df = spark.createDataFrame([("A", 1)], "k string, n bigint")
    assert log.write(df, 0)
    assert not log.write(df, 0)
    assert log.read(spark, "k string, n bigint").count() == 1


@pytest.mark.parametrize("fold", [sinks.newest_values(["k"], ["v"]), sinks.summed_values(["k"], ["v"])])
def test_folded_logs_keep_all_rows_and_stay_small(spark, monkeypatch, fold):
    monkeypatch.setattr(sinks, "PARTS_PER_FOLD", 3)
    log, plain = (EpochLog(_folder(spark, "log"), "stream", f) for f in (fold, None))
    numbers = [n for n in range(31) if n not in (4, 12, 13, 14)]  # Epochs without data leave no folder.
    for n in numbers:
        batch = spark.createDataFrame([(n % 4, n), (9, 1)], "k bigint, v bigint").coalesce(1)
        plain.write(batch, n)
        if n == 21:
            # Folding fails once, after the epoch itself was written.
            with monkeypatch.context() as broken, pytest.raises(ConnectionError):
                broken.setattr(log, "_rows", lambda *_: (_ for _ in ()).throw(ConnectionError("made-up outage")))
                log.write(batch, n)
        assert log.write(batch, n) == (n != 21)
    expected = rows(fold(plain.read(spark, "k bigint, v bigint")).drop("epoch").collect())
    assert rows(log.folded(spark, "k bigint, v bigint").collect()) == expected
    parts = log._parts(spark, log.folder(spark))
    assert len(parts) <= 8 and max(p.level for p in parts) == 3


def test_raw_normalize_one_stamp_per_micro_batch(spark):
    root = _folder(spark, "raw")
    source, ckpt, table = f"{root}/src", f"{root}/ckpt", f"{root}/obs"
    rec = (1, 1, "A", "QPCP", "2010-01-01T00:15:00", ",,HT", 0)
    _land(spark, [rec, rec], RAW_RECORDS, source, 0)
    _land(spark, [rec], RAW_RECORDS, source, 1)
    stream_ingest.start_raw_normalize(spark, source, ckpt, table, files_per_batch=1).awaitTermination()
    stream_ingest.start_raw_normalize(spark, source, ckpt, table, files_per_batch=1).awaitTermination()
    landed = stream_ingest.read_landed_records(spark, table)
    assert landed.count() == 3
    stamps = sorted(r[0] for r in landed.groupBy("ingestion_timestamp_ms").count().select("count").collect())
    assert stamps == [1, 2]


def _response(run_id, offset, minute, count=4, status=200, attempt=1):
    """A made-up archived response with two records, of a run whose pages hold two records each."""
    record = {"station": f"R{run_id}", "datatype": "QPCP", "date": "2010-01-01T00:15:00", "attributes": "", "value": offset}
    body = json.dumps({"metadata": {"resultset": {"count": count}}, "results": [record, record]}) if status == 200 else None
    at = dt.datetime(2026, 1, 1, 0, minute)
    return (None, run_id, "PRECIP_15", "2010-01-01", "2010-01-02", offset, 2, attempt, status, at, body)


def test_runs_fetched_side_by_side_are_each_appended_once(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "observations")
    arrivals = [
        [_response(1, 1, 0), _response(2, 1, 1), _response(3, 1, 1, status=500)],
        [_response(2, 3, 2), _response(3, 1, 3, status=500, attempt=2)],
        [_response(1, 3, 4), _response(3, 1, 5, status=500, attempt=3), _response(4, 1, 6, count=9)],
    ]
    archive, appended = spark.createDataFrame([], API_PAGES), []
    for new in arrivals:
        archive = archive.unionByName(spark.createDataFrame(new, API_PAGES)).checkpoint()
        appended.append(stream_ingest.append_closed_runs(spark, archive, table))
    assert appended == [[], [2], [1]]
    parsed = []
    monkeypatch.setattr(stream_ingest, "parse_pages", lambda pages: parsed.append({r.run_id for r in pages.collect()}) or parse_pages(pages))
    assert stream_ingest.append_closed_runs(spark, archive, table, final=True) == [4]
    # Run 3 failed three times, and the others were appended before.
    assert parsed == [{4}]
    got = stream_ingest.read_ingested_runs(spark, table).groupBy("run_id").count().collect()
    assert {r.run_id: r["count"] for r in got} == {1: 4, 2: 4, 4: 2}


def test_an_append_that_was_cut_short_is_finished_by_the_next(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "observations")
    archive = spark.createDataFrame([_response(1, 1, 0, count=2)], API_PAGES)
    with monkeypatch.context() as patch:
        patch.setattr(stream_ingest, "commit_partitions", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            stream_ingest.append_closed_runs(spark, archive, table)
    for _ in range(2):
        stream_ingest.append_closed_runs(spark, archive, table)
        assert stream_ingest.read_ingested_runs(spark, table).count() == 2


def test_new_streams_keep_their_state_on_disk_in_any_session(spark):
    root, key = _folder(spark, "state"), "spark.sql.streaming.stateStore.providerClass"
    _land(spark, [_obs("A", BASE, 0, 1)], OBSERVATIONS, f"{root}/src", 0)
    session = spark.newSession()
    heap = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    session.conf.set(key, heap)
    stream_obs.start_first_arrivals(session, f"{root}/src", f"{root}/ckpt", f"{root}/out").awaitTermination()
    with open(f"{root}/ckpt/offsets/0".removeprefix("file:")) as log:
        assert "RocksDBStateStoreProvider" in log.read()
    assert session.conf.get(key) == heap


def test_stamps_of_a_table_are_listed_without_looking_into_its_partitions(spark, monkeypatch):
    table = _folder(spark, "stamps")
    for name in ("ingestion_timestamp_ms=20", "ingestion_timestamp_ms=3", "ingestion_timestamp_ms=__HIVE_DEFAULT_PARTITION__", "_runs"):
        os.makedirs(f"{table.removeprefix('file:')}/{name}")
    monkeypatch.setattr(sinks.storage, "is_complete", None)
    assert sinks.partition_stamps(spark, table, "ingestion_timestamp_ms") == [3, 20]
