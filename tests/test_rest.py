import json
import sys

import pytest
from pyspark import cloudpickle

from helpers import rows
from pluvio.sources import pages as P
from pluvio.sources.rest import ApiConfig, fetch_runs, land_api_pages, plan_offsets, read_api_pages, read_runs, request_id

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A made-up API: 5 records, limit 2, and the page at offset 3 fails twice before answering.
RECORDS = [
    {"station": f"S{i}", "datatype": "QPCP", "date": "2010-01-01T00:15:00", "attributes": ",,HT", "value": i}
    for i in range(5)
]


def fake_fetch(url, params, headers, timeout):
    assert headers == {"token": "t0k"}
    offset, limit = params["offset"], params["limit"]
    if offset == 3:
        fake_fetch.calls = getattr(fake_fetch, "calls", 0) + 1
    page = RECORDS[offset - 1 : offset - 1 + limit]
    return 200, json.dumps({"metadata": {"resultset": {"count": len(RECORDS)}}, "results": page})


def flaky_fetch(url, params, headers, timeout):
    if params["offset"] == 3:
        raise ConnectionError("made-up outage")
    return fake_fetch(url, params, headers, timeout)


CFG = ApiConfig("http://api.invalid/data", "t0k", "PRECIP_15", "2010-01-01", "2010-01-02", limit=2, max_tasks=3)


def test_plan_from_probe():
    assert plan_offsets(CFG, fake_fetch) == [1, 3, 5]


def test_missing_token_is_refused():
    with pytest.raises(ValueError):
        ApiConfig("http://api.invalid", " ", "PRECIP_15", "2010-01-01", "2010-01-02")


def test_parallel_fetch_lands_an_archive_the_replay_reads(spark, tmp_path):
    archive = str(tmp_path / "archive")
    landed = land_api_pages(spark, CFG, 7, archive, fake_fetch)
    assert landed.count() == 3
    records = P.ingest_records(landed).select("station", "value").collect()
    assert sorted(rows(records)) == sorted(rows([(f"S{i}", i) for i in range(5)]))


def test_failed_page_fails_the_run(spark):
    pages = read_api_pages(spark, CFG, 8, flaky_fetch)
    audit = P.page_run_audit(pages).collect()[0]
    assert audit.outcome == "failed_http" and audit.records == 2


def growing_fetch(url, params, headers, timeout):
    """Declares 3 records on the first page and all 5 from the second page on."""
    offset, limit = params["offset"], params["limit"]
    count = 3 if offset == 1 else len(RECORDS)
    return 200, json.dumps({"metadata": {"resultset": {"count": count}}, "results": RECORDS[offset - 1 : offset - 1 + limit]})


def test_pages_added_during_the_run_are_fetched(spark):
    assert plan_offsets(CFG, growing_fetch) == [1, 3]
    pages = read_api_pages(spark, CFG, 9, growing_fetch)
    assert sorted(r.value for r in P.ingest_records(pages).collect()) == [0, 1, 2, 3, 4]


def test_attempts_of_all_runs_have_their_own_ids():
    ids = {request_id(run, offset, attempt) for run in (1, 2) for offset in range(1, 20_000_000, 100_001) for attempt in (1, 2, 3)}
    assert len(ids) == 2 * 200 * 3


def far_fetch(url, params, headers, timeout):
    """Run 1 answers pages beyond offset 1,000,000; run 2 answers its first page and then fails."""
    if "run-2" in url and params["offset"] > 1:
        return 503, None
    count = 1_000_004 if "run-1" in url else 4
    record = {"station": url[-1], "datatype": "QPCP", "date": "2010-01-01T00:15:00", "attributes": "", "value": params["offset"]}
    return 200, json.dumps({"metadata": {"resultset": {"count": count}}, "results": [record]})


def test_records_of_a_failed_run_stay_out_beside_far_offsets(spark):
    first, second = (ApiConfig(f"http://api.invalid/run-{i}", "t0k", "PRECIP_15", "2010-01-01", "2010-01-02", offset=o, limit=2) for i, o in ((1, 1_000_001), (2, 1)))
    records = P.ingest_records(read_runs(spark, {0: first, 1: second}, far_fetch)).collect()
    assert sorted((r.station, r.value) for r in records) == [("1", 1_000_001), ("1", 1_000_003)]


def mixed_fetch(url, params, headers, timeout):
    """Each run's behaviour follows from the end of its URL."""
    kind = url.rsplit("/", 1)[1]
    if kind == "down":
        return 503, None
    if kind == "uncounted":
        return 200, json.dumps({"results": RECORDS[:1]})
    return {"steady": fake_fetch, "growing": growing_fetch, "flaky": flaky_fetch}[kind](url, params, headers, timeout)


def test_runs_of_a_table_are_planned_and_fetched_in_tasks(spark, tmp_path):
    kinds = ["steady", "growing", "flaky", "down", "uncounted"]
    table = [(i, f"http://api.invalid/{kind}", "PRECIP_15", "2010-01-01", "2010-01-02", 1, 2) for i, kind in enumerate(kinds)]
    names = "run_id bigint, url string, dataset_id string, start_date string, end_date string, page_offset bigint, page_limit bigint"
    pages = fetch_runs(spark.createDataFrame(table, names), str(tmp_path / "landed"), "t0k", mixed_fetch, tasks=3)
    tried = {(r.run_id, r.page_offset): r["count"] for r in pages.groupBy("run_id", "page_offset").count().collect()}
    # No page is tried more than three times, and those that answer only once.
    assert tried == {(r, o): 3 if (r, o) in ((2, 3), (3, 1)) else 1 for r, o in [(r, o) for r in range(3) for o in (1, 3, 5)] + [(3, 1), (4, 1)]}
    records = P.ingest_records(pages).collect()
    assert sorted((r.run_id, r.value) for r in records) == [(r, v) for r in (0, 1) for v in range(5)] + [(4, 0)]
