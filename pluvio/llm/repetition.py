"""Quality rules on text that repeats itself.

Each text is read as a sequence of words. A suffix array of that sequence,
with the length of the prefix that neighbouring suffixes share, gives every
maximal repeated passage. The rules limit the share of the words that such
passages cover together and the length of the longest one.

The suffix arrays of many texts are built at once: suffixes are sorted by
their first 1, 2, 4, ... words, and only those still tied go into the next
round. A text is never compared with another one here.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pluvio.llm.arrow import filter_batches, map_batches, only, texts_utf8

WHITE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
CONTINUATION = bytes(range(0x80, 0xC0))
# Words per sort, so that the arrays of one task stay small. A longer text is sorted on its own.
BLOCK_WORDS = 400_000

SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "longest_repeat bigint, repeat_share double, base_failed boolean, kept boolean"
)


@dataclass(frozen=True)
class Limits:
    """Thresholds of the rules."""

    min_words: int = 20
    #: Shortest passage, in words, that counts as repeated.
    window: int = 8
    #: Percentage of the words that repeated passages may cover.
    max_repeat_percent: int = 30
    #: Longest repeated passage, in words, and as a percentage of the words of a long text. The larger limit holds.
    max_longest: int = 60
    max_longest_percent: int = 5


def repeated_lengths(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Longest passage starting at each word that also starts elsewhere in the same text.

    ``words`` holds word numbers of several texts end to end; ``ends`` gives,
    for each word, the position after the last word of its text.
    """
    n = len(words)
    longest = np.zeros(n, np.int64)
    if not n:
        return longest
    # Suffixes of different texts never tie: the text's end is part of the first key.
    order = np.lexsort((words, ends))
    start = np.ones(n, bool)
    start[1:] = (words[order][1:] != words[order][:-1]) | (ends[order][1:] != ends[order][:-1])
    first = np.flatnonzero(start)
    rank = np.empty(n, np.int64)
    rank[order] = first[np.cumsum(start) - 1]
    levels = [rank]
    size = np.diff(np.append(first, n))
    tied = order[np.repeat(size > 1, size)]
    h = 1
    while len(tied):
        after = tied + h
        inside = after < ends[tied]
        # A suffix that ends here sorts before those that go on.
        second = np.where(inside, rank[np.minimum(after, n - 1)], -1)
        place = np.lexsort((second, rank[tied]))
        tied, second = tied[place], second[place]
        old = rank[tied]
        group = np.ones(len(tied), bool)
        group[1:] = old[1:] != old[:-1]
        split = group.copy()
        split[1:] |= second[1:] != second[:-1]
        group_at = np.flatnonzero(group)[np.cumsum(group) - 1]
        split_at = np.flatnonzero(split)
        part = np.cumsum(split) - 1
        rank = rank.copy()
        rank[tied] = old + split_at[part] - group_at
        levels.append(rank)
        size = np.diff(np.append(split_at, len(tied)))
        tied = tied[np.repeat(size > 1, size)]
        h *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    a, b = suffixes[:-1], suffixes[1:]
    pairs = np.flatnonzero(levels[0][a] == levels[0][b])
    a, b = a[pairs], b[pairs]
    shared = np.zeros(len(pairs), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        x, y = a + shared, b + shared
        inside = (x < ends[a]) & (y < ends[b])
        same = inside & (levels[k][np.minimum(x, n - 1)] == levels[k][np.minimum(y, n - 1)])
        shared += same.astype(np.int64) << k
    np.maximum.at(longest, a, shared)
    np.maximum.at(longest, b, shared)
    return longest


def covered_words(longest: np.ndarray, window: int) -> np.ndarray:
    """True for each word inside a repeated passage of at least ``window`` words."""
    n = len(longest)
    from_here = np.flatnonzero(longest >= window)
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, from_here, 1)
    np.add.at(edge, from_here + longest[from_here], -1)
    return np.cumsum(edge[:-1]) > 0


def _repeats(numbers: list[np.ndarray], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Covered words and longest repeated passage of each text."""
    lengths = np.array([len(x) for x in numbers], np.int64)
    covered, longest = np.zeros(len(numbers), np.int64), np.zeros(len(numbers), np.int64)
    at = 0
    while at < len(numbers):
        upto = max(at + 1, int(np.searchsorted(np.cumsum(lengths[at:]), BLOCK_WORDS, "right")) + at)
        own = lengths[at:upto]
        if own.sum():
            stops = np.cumsum(own)
            run = repeated_lengths(np.concatenate(numbers[at:upto]), np.repeat(stops, own))
            text = np.repeat(np.arange(at, upto), own)
            covered += np.bincount(text, covered_words(run, window), len(numbers)).astype(np.int64)
            np.maximum.at(longest, text, run)
        at = upto
    return covered, longest


def measure_texts(texts: list[bytes], limits: Limits = Limits()) -> dict[str, np.ndarray]:
    """The columns of the rules for each UTF-8 text."""
    seen: dict[bytes, int] = {}
    number = seen.setdefault
    numbers, chars, symbols, lines = [], [], [], []
    for text in texts:
        numbers.append(np.fromiter((number(w, len(seen)) for w in text.split()), np.int64))
        chars.append(len(text.translate(None, WHITE + CONTINUATION)))
        symbols.append(len(text) - len(text.translate(None, SYMBOLS)))
        full = [line for line in text.split(b"\n") if line.strip()]
        lines.append(len(full) - len(set(full)))
    n_words = np.array([len(x) for x in numbers], np.int64)
    repeated, longest = _repeats(numbers, limits.window)
    failed = (n_words < limits.min_words) | (100 * repeated > limits.max_repeat_percent * n_words)
    return {
        "n_words": n_words,
        "word_chars": np.array(chars, np.int64),
        "n_symbols": np.array(symbols, np.int64),
        "n_dup_lines": np.array(lines, np.int64),
        "n_repeat_words": repeated,
        "longest_repeat": longest,
        "repeat_share": repeated / np.maximum(n_words, 1),
        "base_failed": failed,
        "kept": ~failed & (100 * longest <= np.maximum(100 * limits.max_longest, limits.max_longest_percent * n_words)),
    }


def repetition_rules(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """One row per document with its counts and the verdict ``kept``.

    Words are runs of anything but ASCII white space. A null text has no words
    and fails, as does any text under ``min_words``. Repeated ids stay separate
    rows, and an empty table gives an empty result. Other columns are ignored.
    """

    def compute(batch: pa.RecordBatch) -> dict:
        return measure_texts(texts_utf8(batch.column(1)), limits) | {"doc_id": batch.column(0)}

    return map_batches(only(docs, "doc_id", "text"), compute, SCHEMA)


def keep_unrepetitive(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The documents that pass the rules, with all their columns."""
    at = docs.columns.index("text")
    return filter_batches(docs, lambda batch: measure_texts(texts_utf8(batch.column(at)), limits)["kept"])
