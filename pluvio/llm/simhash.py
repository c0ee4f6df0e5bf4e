"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint has 64 bits, and documents are linked when theirs differ in at
most three. All such pairs are found exactly:

1. Each fingerprint is split into two halves. Two fingerprints at most three
   bits apart differ by at most one bit in one of the halves.
2. The halves go down a vantage-point tree each. A node has a vantage point and
   sends a half to its near side or its far side by the Hamming distance to that
   point. By the triangle inequality, halves one bit apart have distances that
   differ by at most one. So only a half exactly on the boundary belongs to both
   sides, and no other branch needs to be searched.
3. A leaf is a shard of a few thousand fingerprints. Inside it, groups grow from
   one fingerprint to the next, each compared only with those not yet in a
   group. A shard returns one link per fingerprint, never all pairs.
4. Links of all shards are joined into connected groups.

Vantage points are derived from the position in the tree, so nothing is fitted
or broadcast, and the depth follows the number of distinct fingerprints.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.arrow import map_batches, only, texts_utf8
from pluvio.llm.components import connected_components
from pluvio.session import computed_once

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
SHARD_FINGERPRINTS = 3_000
HALF_BITS = 32
# Share of random halves within the median distance of a vantage point.
SIDE_SHARE = 0.57


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text over its word shingles; 0 if it has no words.

    ASCII capitals are lower-cased. A text shorter than one shingle is hashed
    whole. A bit is set if it is set in more than half of the shingle hashes.
    """
    from xxhash import xxh64_intdigest

    parts = text.lower().split()
    if not parts:
        return 0
    shingles = map(b" ".join, zip(*(parts[i:] for i in range(words)))) if len(parts) >= words else [b" ".join(parts)]
    hashes = np.fromiter((xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and simhash (the 64 bits as a signed long) of each document."""

    def compute(batch: pa.RecordBatch) -> dict:
        found = np.array([fingerprint(t, words) for t in texts_utf8(batch.column(1))], np.uint64)
        return {"doc_id": batch.column(0), "simhash": found.view(np.int64)}

    return map_batches(only(docs, "doc_id", "text"), compute, "doc_id bigint, simhash bigint")


def _vantage_points(paths: np.ndarray) -> np.ndarray:
    """A pseudo-random 32-bit point for each tree position."""
    x = paths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((x ^ (x >> np.uint64(32))) & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def tree_shards(simhash: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, shard) for every shard that a fingerprint belongs to, in the trees of both halves."""
    bits = simhash.view(np.uint64)
    half = np.concatenate([bits & np.uint64(0xFFFFFFFF), bits >> np.uint64(32)]).astype(np.uint32)
    row = np.tile(np.arange(len(simhash)), 2)
    path = np.repeat(np.array([2, 3], np.int64), len(simhash))
    for _ in range(levels):
        distance = np.bitwise_count(half ^ _vantage_points(path))
        near, far = distance <= HALF_BITS // 2, distance >= HALF_BITS // 2
        half = np.concatenate([half[near], half[far]])
        row = np.concatenate([row[near], row[far]])
        path = np.concatenate([path[near] * 2, path[far] * 2 + 1])
    return row, path


def group_shard(simhash: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """For each distinct fingerprint, the first one of its group within the shard."""
    bits = simhash.view(np.uint64)
    first = np.arange(len(bits))
    left, left_bits = np.arange(len(bits)), bits
    while len(left):
        seed, to_visit = left[0], [left[0]]
        left, left_bits = left[1:], left_bits[1:]
        while to_visit and len(left):
            near = np.bitwise_count(left_bits ^ bits[to_visit.pop()]) <= max_bits
            if near.any():
                found = left[near]
                first[found] = seed
                to_visit.extend(found)
                left, left_bits = left[~near], left_bits[~near]
    return simhash[first]


def near_links(distinct: DataFrame, count: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints of ``distinct`` at most ``MAX_BITS`` apart, directly or by way of others."""
    levels = max(0, math.ceil(math.log(max(1, count) / SHARD_FINGERPRINTS) / -math.log(SIDE_SHARE)))

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            row, shard = tree_shards(values, levels)
            yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(values[row])], names=["shard", "simhash"])

    def link(part: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(part["simhash"].to_numpy())
        first = group_shard(values)
        return pd.DataFrame({"a": values, "b": first})[values != first]

    return distinct.mapInArrow(spread, "shard bigint, simhash bigint").groupBy("shard").applyInPandas(link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    ``component_id`` is the smallest doc_id that can be reached over links
    between fingerprints at most three bits apart, the document's own included.
    Null and wordless texts have fingerprint zero and are linked like others.
    Repeated rows stay; an empty table gives an empty result.
    """
    marked = computed_once(fingerprints(docs, words))
    firsts = computed_once(marked.groupBy("simhash").agg(F.min("doc_id").alias("first_doc")))
    links = near_links(firsts.select("simhash"), firsts.count())
    roots = connected_components(links)
    joined = firsts.join(roots.withColumnRenamed("node", "simhash"), "simhash")
    smallest = joined.groupBy("root").agg(F.min("first_doc").alias("smallest"))
    linked = joined.join(smallest, "root").select("simhash", "smallest")
    classes = firsts.join(linked, "simhash", "left").select("simhash", F.coalesce("smallest", "first_doc").alias("component_id"))
    return marked.join(classes, "simhash").select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id, with all its columns.

    Of rows that repeat both doc_id and text one stays. Documents without a
    doc_id stay. An empty table gives an empty result.
    """
    # Few rows repeat, if any, so only those are compared as a whole.
    key = F.struct("doc_id", F.xxhash64("text").alias("text_key"))
    again = docs.where("doc_id IS NOT NULL").groupBy(key.alias("repeated_key")).count().where("count > 1").select("repeated_key")
    if not again.isEmpty():
        same = key == again["repeated_key"]
        several = docs.join(again, same, "left_semi").dropDuplicates(["doc_id", "text"])
        docs = docs.join(again, same, "left_anti").unionByName(several)
    others = near_duplicates(docs, words).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)
