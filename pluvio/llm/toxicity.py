"""Toxicity of texts from their nearest labelled examples.

1. The terms are all words of a bounded sample of labelled documents.
2. Every whole text is a TF-IDF vector. Document frequencies come from all
   documents, and words that no example has count in its length. A term weighs
   more, the more its examples differ in toxicity from the others; none is left out.
3. The labelled examples form an inverted index. The postings of a term are cut
   into blocks of examples with the highest weight of each block, so that blocks
   without a near example are ruled out unread. The nearest examples by cosine
   are exact all the same.
4. The examples vote with their squared cosine against the share of toxic texts
   among all labelled documents. How much that share weighs is fitted to the
   examples, each scored by the others. The nearest ones are the evidence.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.llm.arrow import arrow_schema, map_batches
from pluvio.llm.labels import bounded_sample, held_out
from pluvio.session import shared_dir

WORD = re.compile(r"[^\W\d_]+")
# Labelled documents of each class from which terms and examples are taken.
EXAMPLES_PER_CLASS = 2_500
# Weight of a term that says nothing about toxicity, against one whose examples are off by a standard deviation.
PLAIN_WEIGHT = 0.3
NEIGHBOURS, EVIDENCE = 15, 3
BLOCK_EXAMPLES = 256
FREQUENT_TERMS = 512
TEXTS_AT_ONCE = 250
# Cosines nearer to each other than this count as equal.
ROUNDING = 1e-5
# Weights to choose from for the votes that stand for texts without evidence; the first of equally good ones is taken.
PRIOR_VOTES = (0.3, 0.1, 0.03, 1.0)


class TermCounter:
    """Counts the terms in whole texts."""

    def __init__(self, terms: Iterable[str]):
        self._number = {t: i for i, t in enumerate(terms)}

    def __call__(self, text: str) -> tuple[dict[int, int], float]:
        """Counts by term number, and the squared length that the other words add at weight one."""
        counts, others = {}, 0.0
        for word, n in Counter(WORD.findall(text.lower())).items():
            term = self._number.get(word)
            if term is None:
                others += (1 + math.log(n)) ** 2
            else:
                counts[term] = n
        return counts, others


def example_terms(examples: DataFrame) -> tuple[list[str], np.ndarray]:
    """All words of ``examples`` (text, toxic), and how much each tells about toxicity, in standard deviations."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One row per term and task, not per document.
        toxic, every = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = set(WORD.findall((text or "").lower()))
                every.update(words)
                if label:
                    toxic.update(words)
        yield pa.RecordBatch.from_pydict(
            {"term": pa.array([*every], pa.string()), "toxic": pa.array([toxic[t] for t in every], pa.int64()), "every": pa.array([*every.values()], pa.int64())}
        )

    sizes = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    share = sizes.get(1, 0) / max(1, sum(sizes.values()))
    counted = examples.select("text", "toxic").mapInArrow(count, "term string, toxic bigint, every bigint")
    # Bounded by the number of examples.
    found = counted.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("every").alias("every")).orderBy("term").toArrow()
    toxic, every = (found[c].to_numpy().astype(np.float64) for c in ("toxic", "every"))
    return found["term"].to_pylist(), np.abs(toxic - every * share) / np.sqrt(every * share * (1 - share) + 0.5)


class TermCounts(NamedTuple):
    """Terms of several texts end to end: how many each text has, the terms, how often they occur, and what other words add."""

    sizes: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    others: np.ndarray

    @classmethod
    def of(cls, terms: pa.ListArray, counts: pa.ListArray, others: pa.Array) -> TermCounts:
        sizes = terms.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        return cls(sizes, terms.flatten().to_numpy(), counts.flatten().to_numpy(), others.to_numpy(zero_copy_only=False))


class ExampleIndex:
    """Labelled examples by weighted terms, in blocks with the highest weight of each term.

    The postings of the most frequent terms, which nearly every text needs, are
    kept as a full table, so that a block is scored for many texts by one matrix product.
    """

    def __init__(self, weights: np.ndarray, other_weight: float, docs: np.ndarray, toxic: np.ndarray, found: TermCounts):
        self.term_weights, self.other_weight, self.n_terms = weights, other_weight, len(weights)
        rows, values = np.repeat(np.arange(len(docs)), found.sizes), self._unit(found)
        # Examples with the same strongest term lie together, so that blocks differ.
        strongest = np.zeros(len(docs), np.int64)
        order = np.argsort(values, kind="stable")
        strongest[rows[order]] = found.terms[order]
        order = np.lexsort((docs, strongest))
        self.docs, self.toxic = docs[order], toxic[order].astype(np.float64)
        self.blocks = max(1, -(-len(docs) // BLOCK_EXAMPLES))
        self.places = np.argsort(order)
        rows = self.places[rows]
        # Frequent terms as a table, all others as lists of postings.
        frequent = np.argsort(-np.bincount(found.terms, minlength=self.n_terms), kind="stable")[:FREQUENT_TERMS]
        self.column = np.full(self.n_terms, -1)
        self.column[frequent] = np.arange(len(frequent))
        often = self.column[found.terms] >= 0
        self.table = np.zeros((len(frequent), self.blocks * BLOCK_EXAMPLES), np.float32)
        self.table[self.column[found.terms[often]], rows[often]] = values[often]
        self.highest = self.table.reshape(len(frequent), self.blocks, BLOCK_EXAMPLES).max(2)
        rare = np.flatnonzero(~often)
        rare = rare[np.argsort(found.terms[rare], kind="stable")]
        self.posted, self.posted_weights = rows[rare], values[rare]
        self.starts = np.append(0, np.cumsum(np.bincount(found.terms[rare], minlength=self.n_terms)))

    def _unit(self, found: TermCounts) -> np.ndarray:
        """Weights of the terms, scaled so that each whole text, with its other words, has length one."""
        values = (1 + np.log(found.counts)) * self.term_weights[found.terms]
        rows = np.repeat(np.arange(len(found.sizes)), found.sizes)
        squares = np.bincount(rows, values**2, len(found.sizes)) + found.others * self.other_weight**2
        return (values / np.sqrt(squares)[rows]).astype(np.float32)

    def cosines(self, found: TermCounts, most: int = NEIGHBOURS) -> np.ndarray:
        """Cosines of each text with all examples that may be among its ``most`` nearest; 0 for those ruled out."""
        n, values = len(found.sizes), self._unit(found)
        rows = np.repeat(np.arange(n), found.sizes)
        often = self.column[found.terms] >= 0
        queries = np.zeros((n, len(self.table)), np.float32)
        queries[rows[often], self.column[found.terms[often]]] = values[often]
        starts = self.starts[found.terms[~often]]
        sizes = self.starts[found.terms[~often] + 1] - starts
        at = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        cells = np.repeat(rows[~often], sizes) * self.table.shape[1] + self.posted[at]
        scores = np.bincount(cells, self.posted_weights[at] * np.repeat(values[~often], sizes), n * self.table.shape[1])
        scores = scores.astype(np.float32).reshape(n, self.blocks, BLOCK_EXAMPLES)
        # No example of a block is nearer than this: its best score by rare terms, and the most that frequent ones can add.
        bounds = scores.max(2) + queries @ self.highest
        first, least, read = bounds.argmax(1), np.zeros(n, np.float32), np.zeros((n, self.blocks), bool)
        for turn in range(2):
            for block in range(self.blocks):
                wanted = np.flatnonzero((first == block) if turn == 0 else (bounds[:, block] > least - ROUNDING) & ~read[:, block])
                scores[wanted, block] += queries[wanted] @ self.table[:, block * BLOCK_EXAMPLES : (block + 1) * BLOCK_EXAMPLES]
                read[wanted, block] = True
                if turn == 0:
                    least[wanted] = np.partition(scores[wanted, block], -most, 1)[:, -most]
        scores[~read] = 0
        return scores.reshape(n, -1)

    def votes(self, found: TermCounts, left_out: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Votes of the nearest examples for toxic and for clean, and the places of those examples, nearest first (-1: none).

        ``left_out`` is the place of one example for each text that has no vote on it.
        """
        scores = np.rint(self.cosines(found, NEIGHBOURS + 1) / ROUNDING)
        if left_out is not None:
            scores[np.arange(len(scores)), left_out] = 0
        near = np.argpartition(scores, -2 * NEIGHBOURS, 1)[:, -2 * NEIGHBOURS :]
        near = np.take_along_axis(near, np.lexsort((near, -np.take_along_axis(scores, near, 1)), 1)[:, :NEIGHBOURS], 1)
        weight = np.minimum(np.take_along_axis(scores, near, 1) * ROUNDING, 1.0) ** 2
        near = np.where(weight > 0, near, -1)
        toxic = np.append(self.toxic, 0)[near]
        return (weight * toxic).sum(1), (weight * (1 - toxic)).sum(1), near


def toxic_share(toxic: np.ndarray, clean: np.ndarray, prior: float, prior_votes: float) -> np.ndarray:
    """Probability of being toxic by votes, of which ``prior_votes`` go by the share of toxic texts among all labelled ones."""
    return np.clip((toxic + prior_votes * prior) / (toxic + clean + prior_votes), 0, 1)


def fit_prior_votes(index: ExampleIndex, found: TermCounts, prior: float) -> float:
    """The weight of the prior under which the examples' own labels are likeliest, each judged by the others only."""
    votes = []
    ends = np.append(0, np.cumsum(found.sizes))
    for at in range(0, len(found.sizes), TEXTS_AT_ONCE):
        upto = min(at + TEXTS_AT_ONCE, len(found.sizes))
        part = slice(ends[at], ends[upto])
        texts = TermCounts(found.sizes[at:upto], found.terms[part], found.counts[part], found.others[at:upto])
        votes.append(index.votes(texts, index.places[at:upto])[:2])
    toxic, clean = np.concatenate(votes, 1)
    label = index.toxic[index.places]
    # The sample may hold more toxic texts than the labelled documents do.
    weight = np.where(label == 1, prior / max(label.mean(), 1e-9), (1 - prior) / max(1 - label.mean(), 1e-9))

    def surprise(prior_votes: float) -> float:
        share = np.clip(toxic_share(toxic, clean, prior, prior_votes), 1e-6, 1 - 1e-6)
        return round(float(-(weight * np.where(label == 1, np.log(share), np.log(1 - share))).sum()), 6)

    return min(PRIOR_VOTES, key=surprise)


def _term_counts(docs: DataFrame, terms: list[str]) -> DataFrame:
    """doc_id, held_out, the numbers and counts of the terms in each whole text, and what its other words add."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def compute_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = TermCounter(shared.value)
        for batch in batches:
            found = [count(t or "") for t in batch.column(2).to_pylist()]
            columns = [batch.column(0), batch.column(1), [[*f] for f, _ in found], [[*f.values()] for f, _ in found], [o for _, o in found]]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, target)], schema=target)

    schema = T._parse_datatype_string("doc_id bigint, held_out boolean, terms array<int>, counts array<int>, others double")
    target = arrow_schema(schema)
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text").mapInArrow(compute_all, schema)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score, predicted and evidence (doc_ids of the nearest examples) of every document.

    ``labels`` marks some documents with ``toxic`` 1 or 0. Held-out documents
    are never examples. A text without a word of any example, a null text among
    them, gets the share of toxic texts among the labelled; without any labels
    all scores are 0. Repeated rows stay; an empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = bounded_sample(known, "toxic", EXAMPLES_PER_CLASS)
    classes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    # A few thousand doc_ids by construction, whatever the number of labels.
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").checkpoint()
    terms, telling = example_terms(examples)

    counted = _term_counts(docs, terms).checkpoint()
    frequency = np.zeros(len(terms))
    for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[r["term"]] = r["count"]
    n_docs = counted.count()
    weights = (np.log((n_docs + 1) / (frequency + 1)) + 1) * (PLAIN_WEIGHT + telling)
    # A word that no example has is rare: it counts like one of a single document.
    other_weight = (math.log((n_docs + 1) / 2) + 1) * PLAIN_WEIGHT

    prior = classes.get(1, 0) / max(1, sum(classes.values()))
    rows = counted.join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "terms", "counts", "others").toArrow().combine_chunks()
    scorer = None
    if rows.num_rows:
        docs_at, toxic_at, *found = (rows[c].combine_chunks() for c in rows.column_names)
        # Rows that repeat a doc_id are one example; the order must not depend on the tasks that sent them.
        chosen_rows = pa.array(np.unique(docs_at.to_numpy(), return_index=True)[1])
        found = TermCounts.of(*(c.take(chosen_rows) for c in found))
        index = ExampleIndex(weights, other_weight, docs_at.take(chosen_rows).to_numpy(), toxic_at.take(chosen_rows).to_numpy(), found)
        scorer = index, fit_prior_votes(index, found, prior)
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    def compute(batch: pa.RecordBatch) -> dict:
        scores, evidence = [], []
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(at, TEXTS_AT_ONCE)
            if shared.value is None:
                scores += [prior] * part.num_rows
                evidence += [[]] * part.num_rows
                continue
            index, prior_votes = shared.value
            toxic, clean, near = index.votes(TermCounts.of(*part.columns[2:]))
            scores += toxic_share(toxic, clean, prior, prior_votes).tolist()
            evidence += [index.docs[places[places >= 0]].tolist() for places in near[:, :EVIDENCE]]
        return {
            "doc_id": batch.column(0),
            "held_out": batch.column(1),
            "score": scores,
            "predicted": [int(s >= 0.5) for s in scores],
            "evidence": evidence,
        }

    return map_batches(counted, compute, "doc_id bigint, held_out boolean, score double, predicted int, evidence array<bigint>")
