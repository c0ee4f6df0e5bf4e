"""Token ids of many texts, computed once for each distinct chunk of text.

A tokenizer that first cuts a text into pieces gives the same ids when the
text is cut at the same places beforehand. Words repeat, so a worker keeps the
ids of the chunks it has met and calls the tokenizer only for new ones.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Chunks whose ids a worker keeps; beyond that it starts afresh.
KEPT_CHUNKS = 400_000
# Texts cut into chunks at a time, so that a task never holds the words of a whole batch.
TEXTS_AT_ONCE = 200
# The same for texts whose words Arrow holds, and pieces of words whose ids a worker keeps. Both take a tenth of the memory there.
WORD_TEXTS_AT_ONCE = 2_000
KEPT_PIECES = 2_000_000
PIECES_AT_ONCE = 2_000
# Lower-case Latin-1 letters and then ASCII marks, if any: always pieces of their own for the word tokenizer.
WORD_AND_MARKS = r"^(?P<word>[a-z\x{df}-\x{f6}\x{f8}-\x{ff}]*)(?P<marks>[!-&(-/:-@\[-^`{-~]*)$"
END_OF_PIECE = "</w>"
BEYOND_LATIN = re.compile(r"[^\x00-\xff]")


class ChunkEncoder:
    """Little-endian unsigned 32-bit ids of texts given as lists of chunks."""

    def __init__(self, encode: Callable[[list], Iterable[bytes]]):
        self._encode = encode
        self._ids: dict[Hashable, bytes] = {}

    def __call__(self, texts: Sequence[Sequence[Hashable]]) -> list[bytes]:
        known = self._ids
        if len(known) > KEPT_CHUNKS:
            known.clear()
        self.learn(set().union(*texts))
        return [b"".join(map(known.__getitem__, chunks)) for chunks in texts]

    def learn(self, chunks: set) -> None:
        """Add the ids of the chunks that are new."""
        new = list(chunks.difference(self._ids))
        self._ids.update(zip(new, self._encode(new)))


def load_tokenizer(path: str, **changed):
    """A tokenizer file in which the strings of special tokens are ordinary text; ``changed`` replaces parts of it."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as f:
        tokenizer = Tokenizer.from_str(json.dumps(json.load(f) | changed))
    tokenizer.encode_special_tokens = True
    return tokenizer


def id_bytes(encodings: Iterable) -> list[bytes]:
    return [np.array(e.ids, "<u4").tobytes() for e in encodings]


class WordEncoder:
    """Ids of UTF-8 texts under a lower-casing tokenizer that drops white space.

    Arrow finds the distinct words of many texts, and later puts their ids in the order of
    the texts. Only pieces of words that are new to the worker go to the tokenizer.
    """

    def __init__(self, path: str):
        self._whole = load_tokenizer(path)
        # Composing characters and lower-casing change nothing in lower-case Latin-1 words, and take half the time.
        self._plain = load_tokenizer(path, normalizer=None)
        vocabulary = self._plain.get_vocab()
        self._ends_piece = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_piece[[i for token, i in vocabulary.items() if token.endswith(END_OF_PIECE)]] = True
        self._forget()

    def _forget(self) -> None:
        self._pieces, self._ids = pa.array([""], pa.large_string()), pa.array([b""], pa.large_binary())

    def _learn(self, pieces: pa.Array) -> None:
        """Add the ids of new pieces."""
        is_plain = pc.match_substring_regex(pieces, WORD_AND_MARKS)
        plain, other = pieces.filter(is_plain), pieces.filter(pc.invert(is_plain))
        whole = id_bytes(self._whole.encode_batch_fast(other.to_pylist(), add_special_tokens=False))
        self._pieces = pa.concat_arrays([self._pieces, plain, other])
        self._ids = pa.concat_arrays([self._ids, *map(self._encode_plain, batched(plain.to_pylist(), PIECES_AT_ONCE)), pa.array(whole, pa.large_binary())])

    def _encode_plain(self, pieces: Sequence[str]) -> pa.Array:
        """Ids of pieces, all from one text. The last token of each piece is marked as such."""
        ids = np.array(self._plain.encode_batch_fast([" ".join(pieces)], add_special_tokens=False)[0].ids, "<u4")
        ends = np.append(0, 4 * np.flatnonzero(self._ends_piece[ids]) + 4)
        if len(ends) != len(pieces) + 1:
            raise ValueError("the tokenizer doesn't mark the end of each piece")
        return pa.Array.from_buffers(pa.large_binary(), len(pieces), [None, pa.py_buffer(ends), pa.py_buffer(ids)])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Ids of distinct words. A word and the marks after it are two pieces, and most words are known by themselves."""
        word, marks = pc.extract_regex(words, WORD_AND_MARKS).flatten()
        pieces = pa.concat_arrays([pc.coalesce(word, words), marks.fill_null("")]).dictionary_encode()
        if len(self._pieces) > KEPT_PIECES:
            self._forget()
        new = pieces.dictionary.filter(pc.invert(pc.is_in(pieces.dictionary, self._pieces)))
        if len(new):
            self._learn(new)
        ids = self._ids.take(pc.index_in(pieces.dictionary, self._pieces)).take(pieces.indices)
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], pa.scalar(b"", pa.large_binary()))

    def _encode(self, texts: Sequence[bytes]) -> Iterator[bytes]:
        words = pc.ascii_split_whitespace(pa.array([_lowered(t) for t in texts], pa.large_string()))
        each = words.flatten().dictionary_encode()
        _, starts, ids = self._encode_words(each.dictionary).take(each.indices).buffers()
        ends = np.frombuffer(starts, np.int64)[words.offsets.to_numpy()].tolist()
        return (ids[a:b].to_pybytes() for a, b in pairwise(ends))

    def __call__(self, texts: Iterable[bytes]) -> list[bytes]:
        return [ids for some in batched(texts, WORD_TEXTS_AT_ONCE) for ids in self._encode(some)]


def _lowered(text: bytes) -> bytes:
    """Lower case where that is the same before and after composing characters: in Latin-1 texts."""
    if text.isascii():
        return text.lower()
    decoded = text.decode()
    return text if BEYOND_LATIN.search(decoded) else decoded.lower().encode()


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, kept by the worker for its next tasks."""
    return WordEncoder(path)
