"""A parallel, paginated REST source that lands every HTTP attempt as an archive row.

The client pages a dataset and date range by ``offset`` (from 1) and
``limit``, sends the token as a header, and tries each page up to three
times. Instead of a serial loop on one machine, the driver makes one probe
request to learn the declared count, plans the page offsets, and Spark tasks
fetch groups of pages in parallel, each task its own group. Each attempt
becomes one row with the same columns as the ``api_pages`` archive, so the
paging, retry and stop rules are then applied by ``pluvio.sources.pages``
over the landed archive, exactly as for replayed runs.

``fetch_runs`` does the same for any number of runs, given as a DataFrame: tasks
also fetch the first pages, and Spark plans the others from what these declare.

Land the archive once (write it) before replaying it: a Spark action can
re-run a task, and every evaluation of the source fetches again.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from pluvio.schemas import API_PAGES
from pluvio.sources.pages import parse_pages

# fetch(url, params, headers, timeout) -> (http_status, body); raising counts as a failed attempt.
Fetch = Callable[[str, dict, dict, float], tuple[int, str | None]]

MAX_ATTEMPTS = 3


@dataclass(frozen=True)
class ApiConfig:
    url: str
    token: str
    dataset_id: str
    start_date: str
    end_date: str
    offset: int = 1
    limit: int = 1000
    timeout: float = 30.0
    max_tasks: int = 8

    def __post_init__(self):
        # The token becomes the value of an HTTP header, which can be neither empty nor hold white space.
        if not re.fullmatch(r"\S+", self.token):
            raise ValueError("the API token must be one word")


def http_fetch(url: str, params: dict, headers: dict, timeout: float) -> tuple[int, str | None]:
    """Plain HTTP GET with the standard library."""
    import urllib.error
    import urllib.parse
    import urllib.request

    request = urllib.request.Request(f"{url}?{urllib.parse.urlencode(params)}", headers=headers)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, None


def _params(cfg: ApiConfig, offset: int) -> dict:
    return {
        "datasetid": cfg.dataset_id,
        "startdate": cfg.start_date,
        "enddate": cfg.end_date,
        "limit": cfg.limit,
        "offset": offset,
    }


def _attempts(cfg: ApiConfig, fetch: Fetch, offset: int) -> Iterator[tuple[int, int, str | None, dt.datetime]]:
    """(attempt, status, body, fetched_at) for one page until a 200 or three attempts."""
    for attempt in range(1, MAX_ATTEMPTS + 1):
        try:
            status, body = fetch(cfg.url, _params(cfg, offset), {"token": cfg.token}, cfg.timeout)
        except Exception:
            status, body = 0, None
        yield attempt, status, body if status == 200 else None, dt.datetime.now(dt.timezone.utc)
        if status == 200:
            return


def _page_rows(cfg: ApiConfig, fetch: Fetch, run_id: int, offset: int, last: bool) -> Iterator[tuple]:
    """Archive rows of one page and, after the last one planned, of pages that it newly declares."""
    wanted = True
    while wanted:
        body = None
        for attempt, status, body, at in _attempts(cfg, fetch, offset):
            yield (
                request_id(run_id, offset, attempt), run_id, cfg.dataset_id, cfg.start_date, cfg.end_date,
                offset, cfg.limit, attempt, status, at, body,
            )
        # Rows may have been added since the first page was read.
        offset += cfg.limit
        wanted = last and offset <= (_declared_count(body) or 0)


def request_id(run_id: int, offset: int, attempt: int) -> int:
    """An id for one attempt that stays the same when a task runs again."""
    digest = hashlib.blake2b(f"{run_id}:{offset}:{attempt}".encode(), digest_size=8).digest()
    return int.from_bytes(digest, "big", signed=True)


def _declared_count(body: str | None) -> int | None:
    """The number of rows that a page declares for the whole run, if it is a number or the text of one."""
    try:
        found = json.loads(body or "null")
        for key in ("metadata", "resultset", "count"):
            found = found.get(key) if isinstance(found, dict) else None
        return None if isinstance(found, bool) else int(found)
    except (TypeError, ValueError, OverflowError):
        return None


def plan_offsets(cfg: ApiConfig, fetch: Fetch) -> list[int]:
    """Page offsets to request, from one probe of the first page.

    Without a declared count only the first page is requested; otherwise the
    offsets step by the limit until they pass the count.
    """
    body = None
    for _, status, page, _ in _attempts(cfg, fetch, cfg.offset):
        if status == 200:
            body = page
    count = _declared_count(body)
    if count is None:
        return [cfg.offset]
    return list(range(cfg.offset, count + 1, cfg.limit)) or [cfg.offset]


class _PageGroup(InputPartition):
    def __init__(self, index: int, pages: list[tuple[int, int]]):
        super().__init__(index)
        self.pages = pages


class _PageReader(DataSourceReader):
    def __init__(self, runs: dict, fetch: Fetch, planned: list[tuple[int, int]], max_tasks: int):
        self.runs, self.fetch, self.planned, self.max_tasks = runs, fetch, planned, max_tasks

    def partitions(self):
        n = max(1, min(self.max_tasks, len(self.planned)))
        groups = [self.planned[i::n] for i in range(n)]
        return [_PageGroup(i, g) for i, g in enumerate(groups) if g]

    def read(self, partition):
        last = dict(self.planned)  # offsets are planned in order, so the last one of a run stays
        for run_id, offset in partition.pages:
            yield from _page_rows(self.runs[run_id], self.fetch, run_id, offset, offset == last[run_id])


def read_runs(spark: SparkSession, runs: dict[int, ApiConfig], fetch: Fetch | None = None) -> DataFrame:
    """Page attempts of several fetch runs, fetched in parallel (lazy; fetches on evaluation).

    ``runs`` maps a run id to its request parameters. Each run's offsets are
    planned from one probe request; the pages of all runs are then spread
    over at most ``max(cfg.max_tasks)`` tasks. ``fetch`` defaults to plain
    HTTP; other transports and tests pass their own.
    """
    fetch = fetch or http_fetch
    planned = [(run_id, offset) for run_id, cfg in sorted(runs.items()) for offset in plan_offsets(cfg, fetch)]
    max_tasks = max(cfg.max_tasks for cfg in runs.values())

    class _ApiPages(DataSource):
        @classmethod
        def name(cls):
            return "pluvio_api_pages"

        def schema(self):
            return API_PAGES

        def reader(self, schema):
            return _PageReader(runs, fetch, planned, max_tasks)

    spark.dataSource.register(_ApiPages)
    return spark.read.format("pluvio_api_pages").load()


def _fetch_pages(wanted: DataFrame, token: str, fetch: Fetch, timeout: float) -> DataFrame:
    """Attempts at each page of ``wanted``: the columns of a run, and whether its page is the last one planned."""
    names = API_PAGES.fieldNames()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.timestamp("us", "UTC"), pa.string()]
        for batch in batches:
            for page in batch.to_pylist():
                run = (page["dataset_id"], page["start_date"], page["end_date"], page["page_offset"], page["page_limit"])
                cfg = ApiConfig(page["url"], token, *run, timeout=timeout)
                # One attempt at a time, so that a task holds one body.
                for row in _page_rows(cfg, fetch, page["run_id"], page["page_offset"], page["last"]):
                    yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names=names)

    # In the order of a run's pages, as an API keeps near pages at hand.
    return wanted.sortWithinPartitions("run_id", "page_offset").mapInArrow(read, API_PAGES)


def fetch_runs(runs: DataFrame, folder: str, token: str, fetch: Fetch | None = None, timeout: float = 30.0, tasks: int = 8) -> DataFrame:
    """Fetch many runs into a new folder, with at most ``tasks`` requests at a time; returns the archive.

    ``runs`` has one row per run: run_id, url, dataset_id, start_date, end_date,
    page_offset (of the first page) and page_limit. First pages are stored before the
    others are planned, so no page is tried more than three times unless its task is lost.
    A run whose first page fails or declares no count has no further pages.
    """
    spark, fetch = runs.sparkSession, fetch or http_fetch
    columns = ["run_id", "url", "dataset_id", "start_date", "end_date", "page_offset", "page_limit"]
    firsts = runs.select(*columns, F.lit(False).alias("last")).repartition(tasks, "run_id")
    _fetch_pages(firsts, token, fetch, timeout).write.parquet(f"{folder}/pages=first")

    landed = parse_pages(spark.read.schema(API_PAGES).parquet(f"{folder}/pages=first"))
    declared = landed.where("http_status = 200").groupBy("run_id").agg(F.max("declared_count").alias("count"))
    second = F.col("page_offset") + F.col("page_limit")
    more = runs.select(*columns).join(declared, "run_id").where(F.col("count") >= second)
    planned = more.withColumn("page_offset", F.explode(F.sequence(second, "count", "page_limit")))
    planned = planned.withColumn("last", F.col("page_offset") + F.col("page_limit") > F.col("count"))
    others = planned.select(*columns, "last").repartition(tasks, "run_id", "page_offset")
    _fetch_pages(others, token, fetch, timeout).write.parquet(f"{folder}/pages=other")
    return spark.read.schema(API_PAGES).parquet(f"{folder}/pages=first", f"{folder}/pages=other")


def read_api_pages(spark: SparkSession, cfg: ApiConfig, run_id: int, fetch: Fetch | None = None) -> DataFrame:
    """Page attempts of one fetch run (see ``read_runs``)."""
    return read_runs(spark, {run_id: cfg}, fetch)


def land_api_pages(spark: SparkSession, cfg: ApiConfig, run_id: int, archive: str, fetch: Fetch | None = None) -> DataFrame:
    """Fetch one run and append its attempts to the archive table; returns this run's rows."""
    read_api_pages(spark, cfg, run_id, fetch).write.mode("append").parquet(archive)
    landed = spark.read.schema(API_PAGES).parquet(archive)
    return landed.where(landed.run_id == run_id)


# Tasks run the page reader; pickling this module by value means executors
# need no copy of the package to run it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
