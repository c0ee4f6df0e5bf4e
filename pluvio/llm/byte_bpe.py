"""Byte-level BPE: texts to token ids and offsets, and ids back to text.

The vocabulary is a rank file: each line holds a token's bytes in base 64 and
its rank, which is both its id and its merge priority. It is loaded into the
``tokenizers`` library, which writes each byte as one printable character.

A token may hold part of a character. Byte offsets are therefore exact, while
character offsets name the characters that a token touches. Decoding joins the
bytes of all ids before it reads them as UTF-8, so split characters come back
whole.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pluvio.llm.arrow import map_batches, only, texts_utf8
from pluvio.llm.tokens import TEXTS_AT_ONCE, ChunkEncoder, id_bytes

# The split pattern published with the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A piece always begins at a space before a visible character, and at punctuation after a letter.
PIECE_START = re.compile(r"(?= \S)|(?=[!#$%&*,.:;?|])(?<=[A-Za-zÀ-ÖØ-öø-ÿ])")

DIGESTS = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
TOKENS = "doc_id bigint, ids array<int>, byte_ends array<int>, char_starts array<int>, char_ends array<int>"


def default_ranks() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself if visible, else one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class ByteBpe:
    """A rank file as an encoder and a decoder."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        ranks = read_ranks(path)
        table = byte_characters()
        shown = {token: "".join(table[b] for b in token) for token in ranks}
        # Any two tokens that join into a token may merge, at that token's rank.
        merges = [
            (shown[token[:cut]], shown[token[cut:]])
            for token in sorted(ranks, key=ranks.get)
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        model = {"type": "BPE", "vocab": {shown[t]: r for t, r in ranks.items()}, "merges": merges, "ignore_merges": True}
        steps = [
            {"type": "Split", "pattern": {"Regex": SPLIT}, "behavior": "Isolated", "invert": False},
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": False},
        ]
        self.tokenizer = Tokenizer.from_str(
            json.dumps({"version": "1.0", "added_tokens": [], "pre_tokenizer": {"type": "Sequence", "pretokenizers": steps}, "model": model})
        )
        self.token_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.token_bytes[rank] = token
        self._chunks = ChunkEncoder(lambda parts: id_bytes(self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)))

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        encoded = (ids for some in batched(texts, TEXTS_AT_ONCE) for ids in self._chunks([PIECE_START.split(t) for t in some]))
        return [np.frombuffer(ids, "<u4") for ids in encoded]

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes that the ids stand for; unfinished characters stay as they are."""
        return b"".join(map(self.token_bytes.__getitem__, ids))

    def spans(self, text: str, ids: np.ndarray) -> dict[str, np.ndarray]:
        """End of each token in bytes, and the first and last + 1 of the characters that it touches."""
        ends = np.cumsum([len(self.token_bytes[i]) for i in ids], dtype=np.int64)
        raw = np.frombuffer(text.encode(), np.uint8)
        character = np.cumsum((raw & 0xC0) != 0x80) - 1
        starts = np.append(0, ends)[: len(ends)]
        return {"byte_ends": ends, "char_starts": character[starts], "char_ends": character[ends - 1] + 1}


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """The encoder of a rank file, kept by the worker for its next tasks."""
    return ByteBpe(path)


def encode_documents(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Token ids of each whole text with their offsets. A null text has none."""
    path = ranks or default_ranks()

    def compute(batch: pa.RecordBatch) -> dict:
        bpe, texts = byte_bpe(path), [t or "" for t in batch.column(1).to_pylist()]
        ids = bpe.encode(texts)
        spans = [bpe.spans(t, i) for t, i in zip(texts, ids)]
        return {"doc_id": batch.column(0), "ids": [i.astype(np.int32) for i in ids]} | {
            name: [s[name].astype(np.int32) for s in spans] for name in ("byte_ends", "char_starts", "char_ends")
        }

    return map_batches(only(docs, "doc_id", "text"), compute, TOKENS)


def decode_documents(tokens: DataFrame, ranks: str | None = None) -> DataFrame:
    """Texts of token id lists (``doc_id``, ``ids``); bytes that are no UTF-8 become U+FFFD."""
    path = ranks or default_ranks()

    def compute(batch: pa.RecordBatch) -> dict:
        decode = byte_bpe(path).decode
        return {"doc_id": batch.column(0), "text": [decode(i or ()).decode("utf-8", "replace") for i in batch.column(1).to_pylist()]}

    return map_batches(only(tokens, "doc_id", "ids"), compute, "doc_id bigint, text string")


def round_trip(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Per document: number of tokens, and SHA-256 of its ids and of the bytes decoded from them.

    Ids are hashed as little-endian unsigned 32-bit integers. A null text
    counts as empty. Repeated rows stay, an empty table gives an empty result,
    and other columns are ignored.
    """
    path = ranks or default_ranks()

    def compute(batch: pa.RecordBatch) -> dict:
        bpe = byte_bpe(path)
        ids = bpe.encode([t.decode() for t in texts_utf8(batch.column(1))])
        return {
            "doc_id": batch.column(0),
            "n_tokens": [len(i) for i in ids],
            "ids_sha256": [hashlib.sha256(i.tobytes()).hexdigest() for i in ids],
            "decoded_sha256": [hashlib.sha256(bpe.decode(i.tolist())).hexdigest() for i in ids],
        }

    return map_batches(only(docs, "doc_id", "text"), compute, DIGESTS)
