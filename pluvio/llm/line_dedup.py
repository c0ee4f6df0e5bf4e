"""Removal of passages that already occur in an earlier document.

Documents are sequences of lines. Suffixes of these sequences that begin with
the same lines are neighbours in their suffix array, and a group of suffixes
with a common beginning is one of its longest-common-prefix intervals. The
array is built by prefix doubling in Spark:

1. Lines that occur once can't be part of a repeated run, so only the others
   stay. They are ranked by a distributed sort.
2. A rank for the first 2h lines of a suffix comes from sorting the pairs (rank
   of its first h lines, rank of the next h lines). Each round doubles h, and
   pairs that occur once drop out.
3. Runs with at least ``MIN_WORDS`` words are looked up as intervals: the ranks
   of a run's first and last 2^k lines, which overlap, identify the whole run.
   A maximal repeated run is the union of the shortest such runs in it.
4. The first copy of a run stays, and the lines of all later ones are deleted.
   A copy that overlaps the first one stays with it. Where a first copy holds
   lines of a run that an even earlier text has, those lines are kept there.

A rank never says more than "equal beginning", so rounds stop at the longest
run looked up, and not at the longest text that was copied.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.llm.arrow import arrow_schema, map_batches, texts_utf8
from pluvio.session import computed_once

MIN_WORDS = 50
LINES = "doc_id bigint, text_key bigint, line int, line_hash bigint, n_bytes int, n_words int"
DOC = ["doc_id", "text_key"]


def document_lines(docs: DataFrame) -> DataFrame:
    """Every line with a word: its document, its number among such lines, and what identifies its text."""

    def compute(batch: pa.RecordBatch) -> dict:
        from xxhash import xxh3_64_intdigest

        columns = [[] for _ in range(6)]
        for doc, key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts_utf8(batch.column(2))):
            number = 0
            for line in text.split(b"\n"):
                if words := len(line.split()):
                    row = (doc, key, number, xxh3_64_intdigest(line) - (1 << 63), len(line), words)
                    for column, value in zip(columns, row):
                        column.append(value)
                    number += 1
        return dict(zip(("doc_id", "text_key", "line", "line_hash", "n_bytes", "n_words"), columns))

    return map_batches(docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text"), compute, LINES)


def sorted_ranks(keys: DataFrame, *columns: str) -> DataFrame:
    """Distinct ``keys`` with a number ``rank`` that follows the order of ``columns``, by a distributed sort."""
    return computed_once(keys.repartitionByRange(*columns).sortWithinPartitions(*columns).withColumn("rank", F.monotonically_increasing_id()))


def runs_to_look_up(repeated: DataFrame, min_words: int) -> DataFrame:
    """From each repeated line, the shortest run of such lines with ``min_words`` words that begins or ends there."""
    order = Window.partitionBy(*DOC).orderBy("line")
    rows = repeated.withColumn("island", F.col("line") - F.row_number().over(order))
    island = Window.partitionBy(*DOC, "island")
    # Words up to and with this line. They grow with every line, so a line is found by them.
    rows = rows.withColumn("upto", F.sum("n_words").over(island.orderBy("line"))).withColumn("before", F.col("upto") - F.col("n_words"))
    ahead = island.orderBy("before").rangeBetween(min_words, Window.unboundedFollowing)
    behind = island.orderBy("upto").rangeBetween(Window.unboundedPreceding, -min_words)
    rows = rows.withColumns(
        {
            "last": F.coalesce(F.min("line").over(ahead) - 1, F.when(F.max("upto").over(island) - F.col("before") >= min_words, F.max("line").over(island))),
            "first": F.coalesce(F.max("line").over(behind) + 1, F.when(F.col("upto") >= min_words, F.min("line").over(island))),
        }
    )
    forward = rows.where("last is not null").select(*DOC, F.col("line").alias("start"), (F.col("last") - F.col("line") + 1).alias("n_lines"))
    backward = rows.where("first is not null").select(*DOC, F.col("first").alias("start"), (F.col("line") - F.col("first") + 1).alias("n_lines"))
    return forward.union(backward).distinct()


def later_copies(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Runs (doc_id, text_key, start, n_lines) that occurred before, in order of doc_id and line."""
    lines = computed_once(document_lines(docs))
    identity = ["line_hash", "n_bytes"]
    known = lines.groupBy(*identity).count().where("count > 1").select(*identity)
    # Rows that repeat both doc_id and text are one document, so each of its lines counts once.
    repeated = computed_once(lines.join(sorted_ranks(known, *identity), identity).select(*DOC, "line", "n_words", "rank").distinct())
    runs = computed_once(runs_to_look_up(repeated, min_words))
    longest = runs.agg(F.max("n_lines")).first()[0] or 0

    suffixes, h, named = repeated.select(*DOC, "line", "rank"), 1, []
    while h <= longest:
        begins = suffixes.select(*DOC, F.col("line").alias("start"), F.col("rank").alias("head"))
        ends = suffixes.select(*DOC, F.col("line").alias("tail_at"), F.col("rank").alias("tail"))
        own = runs.where(F.col("n_lines").between(h, 2 * h - 1)).withColumn("tail_at", F.col("start") + F.col("n_lines") - h)
        named.append(own.join(begins, [*DOC, "start"]).join(ends, [*DOC, "tail_at"]).select(*DOC, "start", "n_lines", "head", "tail"))
        if 2 * h > longest:
            break
        next_lines = Window.partitionBy(*DOC).orderBy("line").rangeBetween(h, h)
        pairs = suffixes.withColumn("next", F.max("rank").over(next_lines)).where("next is not null")
        pairs = pairs.withColumnRenamed("rank", "own")
        ranks = sorted_ranks(pairs.groupBy("own", "next").count().where("count > 1").select("own", "next"), "own", "next")
        suffixes = computed_once(pairs.join(ranks, ["own", "next"]).select(*DOC, "line", "rank"))
        h *= 2
    if not named:
        return runs
    found = named[0]
    for part in named[1:]:
        found = found.union(part)
    interval = ["n_lines", "head", "tail"]
    place = F.struct(*DOC, "start")
    first = found.groupBy(*interval).agg(F.min(place).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    # A copy that overlaps the first one, as in a text that repeats one line, would take lines from it.
    same_text = F.struct(*DOC).eqNullSafe(F.struct(*[F.col(f"first.{c}") for c in DOC]))
    overlaps = same_text & (F.col("start") < F.col("first.start") + F.col("n_lines"))
    return found.join(first, interval).where(~overlaps).select(*DOC, "start", "n_lines")


def drop_lines(text: str, runs: list[tuple[int, int]]) -> tuple[str, int, int]:
    """The text without the lines of ``runs`` (first line, lines), and how many lines and words went."""
    gone = {n for start, size in runs for n in range(start, start + size)}
    kept, lines, words, number = [], 0, 0, 0
    for line in text.split("\n"):
        size = len(line.encode().split())
        if size and number in gone:
            lines, words = lines + 1, words + size
        else:
            kept.append(line)
        number += size > 0
    return "\n".join(kept), lines, words


def dedup_lines(docs: DataFrame, min_words: int = MIN_WORDS, keep: Sequence[str] = ()) -> DataFrame:
    """doc_id, text, removed_lines and removed_words of every document, and the columns in ``keep``.

    Of each run of equal lines with at least ``min_words`` words, the copy with
    the smallest doc_id stays, and within one text the first. Lines without a
    word are passed over and stay. A null text stays null. Rows that repeat both
    doc_id and text are one document and get the same result each. An empty
    table gives an empty result.
    """
    runs = later_copies(docs, min_words).groupBy(*DOC).agg(F.collect_set(F.struct("start", "n_lines")).alias("runs"))
    runs = runs.select(F.struct(*DOC).alias("run_of"), "runs")
    # Kept columns travel in a struct, so that their names can't clash with those used here.
    passed = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in keep]).alias("passed")
    rows = docs.select("doc_id", "text", F.struct("doc_id", F.xxhash64("text")).alias("doc"), passed)
    rows = rows.join(runs, F.col("doc").eqNullSafe(F.col("run_of")), "left").select("doc_id", "text", "runs.start", "runs.n_lines", "passed.*")
    schema = T._parse_datatype_string("doc_id bigint, text string, removed_lines bigint, removed_words bigint")
    fields = T.StructType([*schema.fields, *[docs.schema[c] for c in keep]])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = arrow_schema(fields)
        for batch in batches:
            texts, starts, sizes = (batch.column(i).to_pylist() for i in (1, 2, 3))
            out = [drop_lines(t, list(zip(s, n))) if s else (t, 0, 0) for t, s, n in zip(texts, starts, sizes)]
            found = [pa.array([o[i] for o in out], kind) for i, kind in enumerate((pa.string(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *found, *batch.columns[5:]], schema=target)

    return rows.mapInArrow(run, fields)
