"""Main text of web pages, by the container paths that the pages of a host agree on.

1. Each page names its main container: the innermost element with all text
   outside menus, adverts, comments and the like. It is written as a path
   of tags and classes in which digits are generalised.
2. The pages of a host vote on these paths in Spark.
3. Each page is read again, and the text comes from the elements on the host's
   winning paths. A page without most of its text there keeps its own main container.

One unusual page, say with a very long comment, is thus corrected by its host.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.llm.arrow import map_batches
from pluvio.llm.html_blocks import path_key, read_page
from pluvio.session import new_work_dir

# A host may use several page layouts. A path counts with at least this share of the votes.
LEAST_SHARE = 0.1
HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/:?#]+)"


def host_of(url: Column) -> Column:
    """The host of a URL in lower case; empty if it has none."""
    return F.lower(F.coalesce(F.regexp_extract(url, HOST, 1), F.lit("")))


def vote_paths(pages: DataFrame) -> DataFrame:
    """host and paths: the container paths that win the votes of the host's pages, most votes first."""

    def compute(batch: pa.RecordBatch) -> dict:
        read = (read_page(source or "") for source in batch.column(1).to_pylist())
        return {"host": batch.column(0), "path": [page.path(page.main_container()) for page in read]}

    named = map_batches(pages.select(host_of(F.col("url")).alias("host"), "html"), compute, "host string, path string")
    votes = named.where("path != ''").groupBy("host", "path").count()
    total = votes.groupBy("host").agg(F.sum("count").alias("total"))
    winners = votes.join(total, "host").where(F.col("count") >= LEAST_SHARE * F.col("total"))
    # At most 1 / LEAST_SHARE paths pass, so the list of a host is short.
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("count")).alias("votes"), "path")))
    return winners.groupBy("host").agg(F.transform(ranked, lambda w: w["path"]).alias("paths"))


def extract_text(source: str, paths: list[str]) -> str:
    """Main text of one page: from its own main container if that lies on one of ``paths``, which the host's pages agree on.

    Otherwise the first of them with most of the text outside asides decides, if there is one.
    """
    page = read_page(source)
    own, keys = page.main_container(), [path_key(path) for path in paths]
    if page.containers[own].key not in keys:
        for key in keys:
            chosen = {n for n, node in enumerate(page.containers) if node.key == key}
            if 2 * sum(page.containers[n].chars for n in chosen) > page.containers[0].chars:
                return page.text(chosen)
    return page.text({own})


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page.

    A block is the text between block elements, with character references
    decoded and white space made one space; blocks are joined by an empty line.
    Null or textless pages have an empty text. Repeated rows stay, an empty
    table gives an empty result, and other columns are ignored.
    """
    # Written as a table, so that Spark knows its size and broadcasts it only if it is small.
    folder = new_work_dir(pages.sparkSession, "host-paths") + "/paths"
    vote_paths(pages).write.parquet(folder)
    paths = pages.sparkSession.read.parquet(folder)

    def compute(batch: pa.RecordBatch) -> dict:
        texts = [extract_text(s or "", p or []) for s, p in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
        return {"page_id": batch.column(0), "url": batch.column(1), "text": texts, "n_chars": [len(t) for t in texts]}

    rows = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host")).join(paths, "host", "left")
    return map_batches(rows.select("page_id", "url", "html", "paths"), compute, "page_id bigint, url string, text string, n_chars bigint")
