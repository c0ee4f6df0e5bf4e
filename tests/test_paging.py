import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from helpers import data_dir, rows
from pluvio.plans import ingest
from pluvio.schemas import API_PAGES
from pluvio.sources import pages as P
from pluvio.sources.tables import BatchRejected, read_table
from reference_paging import DECLARED, replay

SCALES = ["sf0.01", "odd"]


def _archive(scale):
    return pq.read_table(f"{data_dir(scale)}/api_pages.parquet").to_pylist()


@pytest.mark.parametrize("scale", SCALES)
def test_request_plan_matches_client_replay(spark, scale):
    expected, _, _ = replay(_archive(scale))
    got = P.page_request_plan(read_table(spark, data_dir(scale), "api_pages"))
    assert rows(got.collect()) == rows(expected)


@pytest.mark.parametrize("scale", SCALES)
def test_ingested_records_match_client_replay(spark, scale, tmp_path):
    _, _, expected = replay(_archive(scale))
    got = ingest.ingest_archive(spark, read_table(spark, data_dir(scale), "api_pages"), str(tmp_path / "obs"))
    cols = ["run_id", "station", "datatype", "date", "attributes", "value"]
    assert rows(got.select(*cols).collect()) == rows(expected)
    stamps = got.groupBy("run_id").agg(F.count_distinct("ingestion_timestamp_ms")).collect()
    assert all(r[1] == 1 for r in stamps)
    per_run = got.select("run_id", "ingestion_timestamp_ms").distinct().collect()
    assert len({r[1] for r in per_run}) == len(per_run)


@pytest.mark.parametrize("scale", SCALES)
def test_run_audit_outcomes(spark, scale):
    requests, outcomes, _ = replay(_archive(scale))
    audit = {r["run_id"]: r for r in P.page_run_audit(read_table(spark, data_dir(scale), "api_pages")).collect()}
    assert {k: v["outcome"] for k, v in audit.items()} == outcomes
    for run_id, r in audit.items():
        mine = [q for q in requests if q[0] == run_id]
        assert r["requests"] == len(mine)
        assert r["attempts"] == sum(q[2] for q in mine)
        assert r["records"] == sum(q[4] for q in mine)
        assert r["first_count"] == mine[0][5]
        assert r["last_count"] == mine[-1][5]
        declared = [c for c in DECLARED.get(run_id, []) if c is not None]
        assert r["counts_disagree"] == any(c != r["first_count"] for c in declared)
        assert r["short"] == (r["records"] != r["last_count"])


def _page(request_id, offset, body, status=200, attempt=1, run_id=1, limit=2):
    return Row(
        request_id=request_id, run_id=run_id, dataset_id="PRECIP_15", start_date="2010-01-01",
        end_date="2010-01-02", page_offset=offset, page_limit=limit, attempt=attempt,
        http_status=status, fetched_at=None, body=body,
    )


def _body(count, n, first=0):
    recs = ",".join(
        f'{{"station":"S{first + i}","datatype":"QPCP","date":"2010-01-01T00:15:00","attributes":",,HT","value":{i}}}'
        for i in range(n)
    )
    meta = "" if count is None else f'"metadata":{{"resultset":{{"count":{count}}}}},'
    return "{" + meta + f'"results":[{recs}]' + "}"


CASES = {
    "count 5": ([_page(1, 1, _body(5, 2)), _page(2, 3, _body(5, 2)), _page(3, 5, _body(5, 1))], [1, 3, 5], 5),
    "count 4": ([_page(1, 1, _body(4, 2)), _page(2, 3, _body(4, 2)), _page(3, 5, _body(4, 2))], [1, 3], 4),
    "start at 3": ([_page(1, 3, _body(5, 2)), _page(2, 5, _body(5, 1))], [3, 5], 3),
    "no count first": ([_page(1, 1, _body(None, 2)), _page(2, 3, _body(5, 2))], [1], 2),
    "count dropped later": ([_page(1, 1, _body(5, 2)), _page(2, 3, _body(None, 2)), _page(3, 5, _body(None, 1))], [1, 3, 5], 5),
    "empty second page": ([_page(1, 1, _body(6, 2)), _page(2, 3, _body(6, 0)), _page(3, 5, _body(6, 2))], [1, 3], 2),
    "retry then success": (
        [_page(1, 1, None, 503, 1), _page(2, 1, None, 429, 2), _page(3, 1, _body(2, 2), 200, 3)], [1], 2
    ),
    "numeric text count": ([_page(1, 1, _body('"4"', 2)), _page(2, 3, _body('"4"', 2))], [1, 3], 4),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_paging_cases(spark, case):
    archive, offsets, n_rows = CASES[case]
    pages = spark.createDataFrame(archive, API_PAGES)
    plan = P.page_request_plan(pages).orderBy("page_offset").collect()
    assert [r["page_offset"] for r in plan] == offsets
    assert P.ingest_records(pages).count() == n_rows
    expected, _, kept = replay([r.asDict() for r in archive])
    assert rows(plan) == rows(expected)
    assert len(kept) == n_rows


def test_three_http_errors_fail_the_run(spark, tmp_path):
    pages = spark.createDataFrame([_page(i, 1, None, 503, i) for i in (1, 2, 3)] + [_page(4, 1, _body(2, 2), 200, 4)], API_PAGES)
    audit = P.page_run_audit(pages).collect()[0]
    assert audit["outcome"] == "failed_http" and audit["attempts"] == 3
    with pytest.raises(BatchRejected):
        ingest.ingest_archive(spark, pages, str(tmp_path / "obs"))


def test_invalid_json_fails_and_empty_object_appends_nothing(spark, tmp_path):
    # Made-up truncated response body.
    bad = spark.createDataFrame([_page(1, 1, '{"results": [{"station": "A"')], API_PAGES)
    assert P.page_run_audit(bad).collect()[0]["outcome"] == "failed_json"
    empty = spark.createDataFrame([_page(1, 1, "{}")], API_PAGES)
    assert P.page_run_audit(empty).collect()[0]["outcome"] == "empty"
    with pytest.raises(BatchRejected):
        ingest.ingest_archive(spark, empty, str(tmp_path / "obs"))


def test_flatten_keeps_text_and_positions(spark):
    body = '{"metadata":{"resultset":{"count":"7"}},"results":[{"station":" a ","value":null,"units":"HI"},{"date":"x"}]}'
    out = P.flatten_pages(spark.createDataFrame([_page(9, 1, body)], API_PAGES)).orderBy("position").collect()
    assert [(r.position, r.resultset_count, r.station, r.value, r.date) for r in out] == [
        (0, 7, " a ", None, None),
        (1, 7, None, None, "x"),
    ]
    fields = P.unknown_fields(spark.createDataFrame([_page(9, 1, body)], API_PAGES)).collect()
    assert [(r.field, r.records, r.runs) for r in fields] == [("units", 1, 1)]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("block", [1, 2, 3])
def test_small_blocks_give_the_same_requests(spark, scale, block):
    expected, _, _ = replay(_archive(scale))
    meta = P.parse_pages(read_table(spark, data_dir(scale), "api_pages"))
    got = P.requests_from_metadata(meta, block=block).select(
        "run_id", "page_offset", "attempts_used", "answered", "records", "count_in_force"
    )
    assert rows(got.collect()) == rows(expected)


@pytest.mark.parametrize("case", sorted(CASES))
def test_paging_cases_across_blocks(spark, case):
    archive, offsets, _ = CASES[case]
    meta = P.parse_pages(spark.createDataFrame(archive, API_PAGES))
    plan = P.requests_from_metadata(meta, block=1).orderBy("page_offset").collect()
    assert [r["page_offset"] for r in plan] == offsets


def test_a_body_with_a_repeated_key_is_read(spark):
    body = '{"metadata": {"resultset": {"count": 1}}, "extra": 1, "extra": 2, "results": [{"station": "A", "value": 1, "value": 2}]}'
    pages = spark.createDataFrame([_page(1, 1, body)], API_PAGES)
    assert [(r.station, r.value) for r in P.ingest_records(pages).collect()] == [("A", 2)]
