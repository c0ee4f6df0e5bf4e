"""API page responses: parsing, flattening and the paging rules.

The API is paged by ``offset`` (from 1 by default) and ``limit``; each page
is a JSON object ``{"metadata": {"resultset": {"count": N}}, "results": [...]}``.
Responses are landed as an archive, one row per HTTP attempt
(``api_pages``), and everything after that is DataFrame work:

* ``parse_pages`` reads each body once into a VARIANT and keeps what paging
  needs (is it an object, the declared count, the number of records);
* ``page_requests`` replays the client's paging, retry and stop rules per
  fetch run over that page metadata, in blocks of pages so that no single
  run has to be ordered in one task;
* ``flatten_pages`` explodes the records of answered pages into rows.

Paging rules (per run): offsets start at the run's smallest archived offset
and step by the run's limit; the first request is always made. A request's
answer is its first status-200 attempt among attempts 1 to 3; no answer, or
an answer that is not a JSON object, fails the run. An offset with nothing
archived is an empty page. The count in force is the most recent declared
count (a number or numeric text). Paging stops when no count is in force,
when a page has no records, or when the next offset exceeds the count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.columns import iso_to_millis, split_attributes

MAX_ATTEMPTS = 3
RECORD_FIELDS = ["station", "datatype", "date", "attributes", "value"]


def _body_variant(body: Column) -> Column:
    return F.try_parse_json(body)


def _with_variant(pages: DataFrame) -> DataFrame:
    """Add ``v`` (the parsed body) and ``is_object``; the body is parsed once per row.

    ``v`` is a column of its own so later expressions reuse it; Spark does not
    collapse a projection into one that would repeat an expensive expression.
    """
    # A repeated key is valid JSON, and its last value counts. Spark reads this setting when the query runs.
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = pages.withColumn("v", _body_variant(F.col("body")))
    return parsed.withColumn(
        "is_object", F.coalesce(F.col("body").rlike(r"^\s*\{") & F.col("v").isNotNull(), F.lit(False))
    )


def _declared_count(v: Column) -> Column:
    """A number or a numeric string; a boolean, which would read as 0 or 1, is none."""
    path = "$.metadata.resultset.count"
    return F.when(~F.try_variant_get(v, path, "string").isin("true", "false"), F.try_variant_get(v, path, "bigint"))


def _results(v: Column) -> Column:
    return F.try_variant_get(v, "$.results", "array<variant>")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Page metadata per archived attempt: object check, declared count, record count."""
    parsed = _with_variant(pages)
    return parsed.select(
        "request_id",
        "run_id",
        "page_offset",
        "page_limit",
        "attempt",
        "http_status",
        "is_object",
        _declared_count(F.col("v")).alias("declared_count"),
        F.coalesce(F.size(_results(F.col("v"))), F.lit(0)).cast("long").alias("n_records"),
    )


def flatten_pages(pages: DataFrame) -> DataFrame:
    """One row per result record of every status-200 page whose body is a JSON object.

    ``position`` is the record's index from 0, ``resultset_count`` the page's
    declared count. Record fields are read as declared (text for station,
    datatype, date and attributes, an integer for value); missing and JSON
    null fields are NULL and unknown fields are ignored.
    """
    ok = _with_variant(pages.where(F.col("http_status") == 200)).where("is_object")
    # Page-level values are computed before the explode: expressions next to
    # a generator are evaluated per generated row, which would re-parse the
    # body for every record.
    parsed = ok.select(
        "request_id",
        "run_id",
        "page_offset",
        _declared_count(F.col("v")).alias("resultset_count"),
        _results(F.col("v")).alias("results"),
    )
    exploded = parsed.select(
        "request_id",
        "run_id",
        "page_offset",
        "resultset_count",
        F.posexplode("results").alias("position", "rec"),
    )
    return exploded.select(
        "request_id",
        "run_id",
        "page_offset",
        F.col("position").cast("int").alias("position"),
        "resultset_count",
        *[F.try_variant_get("rec", f"$.{f}", "string").alias(f) for f in RECORD_FIELDS[:4]],
        F.try_variant_get("rec", "$.value", "bigint").alias("value"),
    )


def unknown_fields(pages: DataFrame) -> DataFrame:
    """Record field names the observation schema does not declare, with how widespread they are."""
    ok = _with_variant(pages.where(F.col("http_status") == 200)).where("is_object")
    recs = ok.select("run_id", F.explode(_results(F.col("v"))).alias("rec"))
    keys = recs.select("run_id", F.explode(F.map_keys(F.try_variant_get("rec", "$", "map<string,variant>"))).alias("field"))
    extra = keys.where(~F.col("field").isin(*RECORD_FIELDS))
    per_run = extra.groupBy("field", "run_id").agg(F.count(F.lit(1)).alias("n"))
    return per_run.groupBy("field").agg(F.sum("n").cast("long").alias("records"), F.count("run_id").alias("runs"))


def page_requests(pages: DataFrame) -> DataFrame:
    """The page requests the client makes for every archived run.

    Columns: run_id, page_offset, attempts_used, answered, records,
    count_in_force, plus ``declared_count``, ``attempts_archived`` (of the
    three that count), ``failed_http``, ``failed_json`` and ``k`` (the request's
    index) for the ingest and the audit.

    Works on page metadata only (a few numbers per archived attempt). The
    first offset with nothing archived is an empty page that ends the run;
    it is emitted from the run's last contiguous grid row.
    """
    return requests_from_metadata(parse_pages(pages))


# Pages per block of a run's request grid: the unit the ordered windows work on.
PAGES_PER_BLOCK = 1024


def requests_from_metadata(meta: DataFrame, block: int = PAGES_PER_BLOCK) -> DataFrame:
    """``page_requests`` over already parsed page metadata (see ``parse_pages``).

    A run's requests form a grid ``offset = start + k * limit``. The ordered
    scans (count in force, contiguous prefix) run per (run, block of
    ``block`` grid pages), so even a run holding a large share of all pages
    is spread over many tasks; what a block needs from the blocks before it
    (pages seen, last declared count) comes from a per-run window over the
    block summaries, one row per block. The run's first stop and last
    contiguous page are plain aggregations.
    """
    tried = F.col("attempt").between(1, MAX_ATTEMPTS)
    answer = F.min(
        F.when(
            tried & (F.col("http_status") == 200),
            F.struct("attempt", "is_object", "declared_count", "n_records"),
        )
    )
    per_offset = meta.groupBy("run_id", "page_offset").agg(
        answer.alias("ans"),
        F.count_if(tried).alias("tried"),
        F.min("page_limit").alias("lim"),
    )
    runs = per_offset.groupBy("run_id").agg(F.min("page_offset").alias("start"), F.min("lim").alias("lim"))
    with_run = per_offset.drop("lim").join(runs, "run_id")
    on_grid = (F.pmod(F.col("page_offset") - F.col("start"), F.col("lim")) == 0) & (F.col("lim") > 0)
    k = ((F.col("page_offset") - F.col("start")) / F.col("lim")).cast("long")
    grid = with_run.where(on_grid).withColumn("k", k).withColumn("block", F.floor(F.col("k") / F.lit(block)).cast("long"))
    archived = F.col("tried") > 0
    answered = F.col("ans").isNotNull()
    obj = answered & F.col("ans.is_object")
    steps = grid.select(
        "run_id",
        "page_offset",
        "k",
        "block",
        "start",
        "lim",
        answered.alias("answered"),
        F.when(answered, F.col("ans.attempt"))
        .when(archived, F.lit(MAX_ATTEMPTS))
        .otherwise(F.lit(0))
        .cast("int")
        .alias("attempts_used"),
        F.col("tried").alias("attempts_archived"),
        (archived & ~answered).alias("failed_http"),
        (answered & ~F.col("ans.is_object")).alias("failed_json"),
        F.when(obj, F.col("ans.declared_count")).alias("declared_count"),
        F.when(obj, F.col("ans.n_records")).otherwise(F.lit(0)).cast("long").alias("records"),
    )
    in_block = Window.partitionBy("run_id", "block").orderBy("k")
    steps = steps.withColumns(
        {
            "declared_so_far": F.last("declared_count", ignorenulls=True).over(
                in_block.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "rank_in_block": F.row_number().over(in_block),
        }
    )
    blocks = steps.groupBy("run_id", "block").agg(
        F.count(F.lit(1)).alias("pages"),
        F.max_by("declared_count", F.when(F.col("declared_count").isNotNull(), F.col("k"))).alias("last_declared"),
    )
    earlier = Window.partitionBy("run_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "run_id",
        "block",
        F.coalesce(F.sum("pages").over(earlier), F.lit(0)).alias("pages_before"),
        F.last("last_declared", ignorenulls=True).over(earlier).alias("declared_before"),
    )
    steps = steps.join(blocks, ["run_id", "block"]).withColumns(
        {
            "count_in_force": F.coalesce(F.col("declared_so_far"), F.col("declared_before")),
            "contiguous": (F.col("pages_before") + F.col("rank_in_block") - 1) == F.col("k"),
        }
    )
    stop = (
        F.col("failed_http")
        | F.col("failed_json")
        | F.col("count_in_force").isNull()
        | (F.col("records") == 0)
        | (F.col("start") + (F.col("k") + 1) * F.col("lim") > F.col("count_in_force"))
    )
    per_run = steps.groupBy("run_id").agg(
        F.min(F.when(stop & F.col("contiguous"), F.col("k"))).alias("first_stop"),
        F.max(F.when(F.col("contiguous"), F.col("k"))).alias("last_contiguous"),
    )
    steps = steps.join(per_run, "run_id")
    columns = [
        "run_id",
        "page_offset",
        "attempts_used",
        "answered",
        "records",
        "count_in_force",
        "declared_count",
        "attempts_archived",
        "failed_http",
        "failed_json",
        "k",
    ]
    made = steps.where(
        F.col("contiguous") & (F.col("first_stop").isNull() | (F.col("k") <= F.col("first_stop")))
    ).select(*columns)
    # A run whose archived pages never stop it requests the next offset,
    # which nothing answers: an empty page that ends the run.
    unanswered_next = steps.where(F.col("first_stop").isNull() & (F.col("k") == F.col("last_contiguous"))).select(
        "run_id",
        (F.col("page_offset") + F.col("lim")).alias("page_offset"),
        F.lit(0).cast("int").alias("attempts_used"),
        F.lit(False).alias("answered"),
        F.lit(0).cast("long").alias("records"),
        "count_in_force",
        F.lit(None).cast("long").alias("declared_count"),
        F.lit(0).cast("long").alias("attempts_archived"),
        F.lit(False).alias("failed_http"),
        F.lit(False).alias("failed_json"),
        (F.col("k") + 1).alias("k"),
    )
    return made.unionByName(unanswered_next)


def page_request_plan(pages: DataFrame) -> DataFrame:
    """Requests made per run, with attempts used and the count in force."""
    return page_requests(pages).select(
        "run_id", "page_offset", "attempts_used", "answered", "records", "count_in_force"
    )


def page_run_audit(pages: DataFrame) -> DataFrame:
    """One row per run: requests, attempts, outcome, records and count disagreements."""
    req = page_requests(pages)
    first_count = F.min_by("count_in_force", "k")
    last_count = F.max_by("count_in_force", "k")
    per_run = req.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("attempts_used").cast("long").alias("attempts"),
        F.max(F.col("failed_http").cast("int")).alias("any_http"),
        F.max(F.col("failed_json").cast("int")).alias("any_json"),
        F.sum("records").cast("long").alias("records"),
        first_count.alias("first_count"),
        last_count.alias("last_count"),
        F.collect_set("declared_count").alias("declared"),
    )
    outcome = (
        F.when(F.col("any_http") == 1, F.lit("failed_http"))
        .when(F.col("any_json") == 1, F.lit("failed_json"))
        .when(F.col("records") == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    disagree = F.exists("declared", lambda c: ~c.eqNullSafe(F.col("first_count")))
    return per_run.select(
        "run_id",
        "requests",
        "attempts",
        outcome.alias("outcome"),
        "records",
        "first_count",
        "last_count",
        disagree.alias("counts_disagree"),
        (~F.col("records").eqNullSafe(F.col("last_count"))).alias("short"),
    )


def successful_runs(requests: DataFrame) -> DataFrame:
    """Run ids whose requests all succeeded (no HTTP failure, no non-object answer)."""
    return (
        requests.groupBy("run_id")
        .agg(F.max((F.col("failed_http") | F.col("failed_json")).cast("int")).alias("failed"))
        .where(F.col("failed") == 0)
        .select("run_id")
    )


def kept_pages(requests: DataFrame) -> DataFrame:
    """Answered requests with records, of runs that did not fail: (run_id, page_offset, attempt, records)."""
    ok_runs = successful_runs(requests)
    return (
        requests.where(F.col("answered") & (F.col("records") > 0))
        .join(ok_runs, "run_id", "left_semi")
        .select("run_id", "page_offset", F.col("attempts_used").alias("attempt"), "records")
    )


def ingest_records(pages: DataFrame, requests: DataFrame | None = None) -> DataFrame:
    """Records the paging replay keeps: answered pages of runs that did not fail.

    Output: run_id, page_offset and the five raw record fields (text date and
    attributes), repeats kept. The kept requests are one row per page, so
    selecting their records is a semi join keyed by run, offset and attempt,
    which Spark broadcasts once it has measured the small side.
    """
    req = requests if requests is not None else page_requests(pages)
    key = ["run_id", "page_offset", "attempt"]
    keep = kept_pages(req).select(*key)
    # Pages are chosen first, so that the records of rejected ones are never parsed.
    return flatten_pages(pages.join(keep, key, "left_semi")).select("run_id", "page_offset", *RECORD_FIELDS)


def normalize_records(raw: DataFrame, batch_ms: int | Column | None = None) -> DataFrame:
    """Normalise raw API records; other columns pass through.

    ``attributes`` is split on every comma, ``date`` parsed as ISO 8601 to
    UTC epoch ms, and, when ``batch_ms`` is given, every row is stamped with
    it. Columns that are absent are skipped.
    """
    out = raw
    updates = {}
    if "attributes" in raw.columns:
        updates["attributes"] = split_attributes("attributes")
    if "date" in raw.columns:
        updates["date"] = iso_to_millis("date")
    if batch_ms is not None:
        updates["ingestion_timestamp_ms"] = batch_ms if isinstance(batch_ms, Column) else F.lit(int(batch_ms)).cast("long")
    if updates:
        out = out.withColumns(updates)
    return out
