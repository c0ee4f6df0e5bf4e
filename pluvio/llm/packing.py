"""Packing of tokenized documents into training sequences of a fixed length.

A document is its token ids and one separator. Only documents longer than a
sequence are cut. Pieces are then placed by the sum-of-squares rule: a piece
goes where the squared numbers of open sequences with equal free space add up
to least. That keeps the free spaces varied, so later pieces fit exactly.

Documents are dealt by hash into groups of about ``DOCS_PER_GROUP``, and each
group is packed in one task. A group leaves only a few sequences part empty,
so the number of groups hardly shows in the result. Token ids never travel:
only the length and place of each piece are shuffled.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.arrow import map_batches, only, texts_utf8
from pluvio.llm.tokens import word_encoder

SEQUENCE_TOKENS = 2048
SEPARATOR = 0
DOCS_PER_GROUP = 16_384

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PACKED = PIECES + ", sequence_id bigint, offset bigint"


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """The pieces of each document, in order, with a checksum of their ids and, on request, the ids themselves.

    A null or empty text is one piece with only the separator.
    """

    def compute(batch: pa.RecordBatch) -> dict:
        keys = batch.column(0).to_pylist()
        tokens = word_encoder(tokenizer)(texts_utf8(batch.column(1)))
        out: dict = {n: [] for n in ("doc_id", "piece", "start", "length", "ids_crc32", "ids")}
        for key, ids in zip(keys, tokens):
            ids += SEPARATOR.to_bytes(4, "little")
            for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[at : at + 4 * capacity]
                for name, value in zip(out, (key, piece, at // 4, len(part) // 4, zlib.crc32(part))):
                    out[name].append(value)
                if with_ids:
                    out["ids"].append(np.frombuffer(part, "<u4").astype(np.int32))
        return out

    return map_batches(only(docs, "doc_id", "text"), compute, PIECES + ", ids array<int>" * with_ids)


def place_pieces(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece by the sum-of-squares rule, longest pieces first."""
    sequence, offset = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    # open_by[g]: how many open sequences have g tokens free; a full or a new one counts as none.
    open_by = np.zeros(capacity + 1, np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        # Change of the sum of squares for a sequence with size, size + 1, ... tokens free.
        change = 2 * (open_by[: capacity + 1 - size] - open_by[size:]) + 2
        change[0] -= 1
        change[open_by[size:] == 0] = np.iinfo(np.int64).max
        change[-1] = 2 * open_by[capacity - size] + 1 if size < capacity else 0
        free = size + int(np.argmin(change))
        if free == capacity:
            number, opened = opened, opened + 1
        else:
            number = waiting[free].pop()
            open_by[free] -= 1
        sequence[i], offset[i] = number, capacity - free
        if free > size:
            waiting[free - size].append(number)
            open_by[free - size] += 1
    return sequence, offset


def pack_pieces(pieces: DataFrame, groups: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the sequence that holds each one and its offset there."""

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["doc_id", "piece", "start", "ids_crc32"], kind="stable")
        number, offset = place_pieces(part["length"].to_numpy(), capacity)
        return part.drop(columns="part").assign(sequence_id=number * groups + part["part"].iloc[0], offset=offset)

    part = F.pmod(F.xxhash64("doc_id"), F.lit(groups))
    return pieces.withColumn("part", part).groupBy("part").applyInPandas(pack, PACKED)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where each piece of each document goes: one row per piece, no piece left out.

    Null texts count as empty, repeated rows are packed as often as they occur,
    an empty table gives an empty result, and other columns are ignored.
    """
    groups = max(1, -(-docs.count() // DOCS_PER_GROUP))
    return pack_pieces(token_pieces(docs, tokenizer or default_tokenizer(), capacity), groups, capacity)


def packed_sequences(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The training sequences themselves: ``sequence_id`` and ``ids``, the tokens of its pieces end to end."""
    tokenizer = tokenizer or default_tokenizer()
    pieces = token_pieces(docs, tokenizer, capacity, with_ids=True)
    places = pack_documents(docs, tokenizer, capacity)
    parts = pieces.join(places, ["doc_id", "piece", "start", "length", "ids_crc32"])
    joined = F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda p: p["ids"]))
    return parts.groupBy("sequence_id").agg(joined.alias("ids"))
