"""Passages that repeat the same words over and over, and texts without the repeats.

A run is a stretch of consecutive words with period q (words q apart are
equal) and at least four periods long, which no neighbouring word extends.

1. Inside a run, each word after the first period occurred at most q words
   before. Only stretches of such words, long enough for q, go on. They are
   found for a block of texts at once and leave out most ordinary prose.
2. Each of these stretches becomes a suffix automaton. Its link tree has all
   suffixes of the words read so far on one path to the root, and a node
   remembers where its strings ended last.
3. Each word in turn accesses its path as in a link-cut tree: the path takes the
   colour of the new end and meets segments of older colours. If a segment's
   longest string ends d words further on than before and is at least d words
   long, the words around it are a square with period d.
4. Squares with the same beginning and period are one run. It ends at the last one.

The automaton is complete before the first access, so the tree no longer
changes. Its coloured segments are kept in stacks on heavy paths rather than in
splay trees: they are the same segments, found in logarithmic time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pluvio.llm.arrow import map_batches, only, texts_utf8

MIN_WORDS, MIN_PERIODS = 6, 4
# Words searched at once, so that the arrays of a task stay small. A longer text is searched on its own.
BLOCK_WORDS = 200_000

RUNS = "doc_id bigint, start bigint, length bigint, period bigint"
REPORT = (
    "doc_id bigint, n_runs bigint, start bigint, length bigint, period bigint, exponent_milli bigint, "
    "runs_sha256 string, collapsed_sha256 string"
)


class SuffixAutomaton:
    """``length`` and ``link`` of the states of a word sequence, and the state ``ends[i]`` of its first i + 1 words."""

    def __init__(self, words: list[int]):
        self.length, self.link, self.ends = length, link, ends = [0], [-1], []
        following: list[dict[int, int]] = [{}]
        last = 0
        for word in words:
            state, at = len(length), last
            length.append(length[last] + 1)
            following.append({})
            while at >= 0 and word not in following[at]:
                following[at][word] = state
                at = link[at]
            if at < 0:
                link.append(0)
            else:
                target = following[at][word]
                if length[target] == length[at] + 1:
                    link.append(target)
                else:
                    copy = state + 1
                    link += [copy, link[target]]
                    length.append(length[at] + 1)
                    following.append(following[target].copy())
                    link[target] = copy
                    while at >= 0 and following[at].get(word) == target:
                        following[at][word] = copy
                        at = link[at]
            last = state
            ends.append(state)


class LastEnds:
    """Where the strings of each state ended last, for whole paths of the link tree at a time."""

    def __init__(self, automaton: SuffixAutomaton):
        self.length, self.link = automaton.length, automaton.link
        n = len(self.link)
        size, heavy, self.head = [1] * n, [0] * n, [*range(n)]
        # A link leads to a shorter state, so this order meets all children before their parent.
        order = np.argsort(np.array(self.length), kind="stable")[:0:-1].tolist()
        for state in order:
            parent = self.link[state]
            size[parent] += size[state]
            if size[state] > size[heavy[parent]] or not heavy[parent]:
                heavy[parent] = state
        for state in reversed(order):
            if heavy[self.link[state]] == state:
                self.head[state] = self.head[self.link[state]]
        # Segments of each heavy path, the one next to the root on top: its longest string and where that ended.
        self.segments: dict[int, list[tuple[int, int]]] = {}

    def access(self, state: int, end: int) -> list[tuple[int, int]]:
        """Move all suffixes of ``state`` to ``end``. Gives the segments met: their longest suffix and its earlier end."""
        met = []
        while state > 0:
            head, length = self.head[state], self.length[state]
            segments = self.segments.setdefault(head, [])
            reached = 0
            while segments and segments[-1][0] <= length:
                met.append(segments.pop())
                reached = met[-1][0]
            if segments and reached < length:
                met.append((length, segments[-1][1]))
            segments.append((length, end))
            state = self.link[head]
        return met


def find_runs(words: list[int]) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) in a sequence of word numbers, by start and then period."""
    automaton = SuffixAutomaton(words)
    last, ends = LastEnds(automaton), {}
    for at, state in enumerate(automaton.ends):
        squares: dict[int, int] = {}
        for longest, before in last.access(state, at):
            period = at - before
            if longest >= (MIN_PERIODS - 1) * period and longest + period >= MIN_WORDS:
                # A segment may go on over several heavy paths; its longest string counts.
                squares[period] = max(longest, squares.get(period, 0))
        for period, longest in squares.items():
            ends[at + 1 - longest - period, period] = at + 1
    return sorted((start, end - start, period) for (start, period), end in ends.items())


def _stretches(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First position and size of each stretch of consecutive numbers in ``at``."""
    first = np.flatnonzero(np.diff(at, prepend=-2) != 1)
    return at[first], np.diff(np.append(first, len(at)))


def repeating_stretches(words: np.ndarray, texts: np.ndarray) -> list[tuple[int, int, int]]:
    """Stretches (text, start, end) that hold every run, from word and text numbers of several texts laid end to end."""
    order = np.lexsort((words, texts))
    same = (words[order][1:] == words[order][:-1]) & (texts[order][1:] == texts[order][:-1])
    back = np.zeros(len(words), np.int64)
    back[order[1:][same]] = np.diff(order)[same]
    found, period, at = [], 1, np.flatnonzero(back)
    while len(at):
        # Runs with a period from here to below twice as much: so many words in a row are that near to their last occurrence.
        widest, least = 2 * period - 1, max(MIN_WORDS, MIN_PERIODS * period) - period
        first, size = _stretches(at[back[at] <= widest])
        long = size >= least
        text = texts[first[long]]
        start = np.maximum(first[long] - widest, np.searchsorted(texts, text))
        found += zip(text.tolist(), start.tolist(), (first + size)[long].tolist())
        size = _stretches(at)[1]
        at = at[np.repeat(size >= least, size)]
        period *= 2
    merged: list[tuple[int, int, int]] = []
    for text, start, end in sorted(found):
        if merged and merged[-1][0] == text and start <= merged[-1][2]:
            start, end = merged[-1][1], max(merged.pop()[2], end)
        merged.append((text, start, end))
    return merged


def runs_of_texts(numbers: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as word numbers."""
    runs: list[list[tuple[int, int, int]]] = [[] for _ in numbers]
    sizes = [len(x) for x in numbers]
    if not sum(sizes):
        return runs
    words, starts = np.concatenate(numbers), np.cumsum([0, *sizes])
    for text, start, end in repeating_stretches(words, np.repeat(np.arange(len(sizes)), sizes)):
        shift = start - int(starts[text])
        runs[text] += [(shift + at, size, period) for at, size, period in find_runs(words[start:end].tolist())]
    return runs


def kept_words(n_words: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """False for each word that a run repeats: all of it but the first period."""
    kept = np.ones(n_words, bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return kept


def split_and_search(texts: list[bytes]) -> Iterator[tuple[list[bytes], list[tuple[int, int, int]]]]:
    """The words and runs of each UTF-8 text, searched in blocks of about ``BLOCK_WORDS`` words."""
    block: list[list[bytes]] = []
    size = 0
    for at, text in enumerate(texts, 1):
        block.append(text.split())
        size += len(block[-1])
        if size >= BLOCK_WORDS or at == len(texts):
            seen: dict[bytes, int] = {}
            numbers = [np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words)) for words in block]
            yield from zip(block, runs_of_texts(numbers))
            block, size = [], 0


def periodic_runs(docs: DataFrame) -> DataFrame:
    """doc_id, start, length and period, in words, of every run of every document.

    Words are separated by ASCII white space. A null or empty text has no runs,
    repeated rows are searched each, other columns are ignored, and an empty
    table gives an empty result.
    """

    def compute(batch: pa.RecordBatch) -> dict:
        found = zip(batch.column(0).to_pylist(), split_and_search(texts_utf8(batch.column(1))))
        rows = [(doc, *run) for doc, (_, runs) in found for run in runs]
        return dict(zip(("doc_id", "start", "length", "period"), zip(*rows) if rows else [()] * 4))

    return map_batches(only(docs, "doc_id", "text"), compute, RUNS)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id and text of every document, with each run cut to its first period.

    A text that loses words has single spaces between the others; all others stay
    as they are, null among them. Rows are handled as in ``periodic_runs``.
    """

    def compute(batch: pa.RecordBatch) -> dict:
        texts = batch.column(1).to_pylist()
        found = split_and_search(texts_utf8(batch.column(1)))
        return {"doc_id": batch.column(0), "text": [_collapsed(words, runs).decode() if runs else text for text, (words, runs) in zip(texts, found)]}

    return map_batches(only(docs, "doc_id", "text"), compute, "doc_id bigint, text string")


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    return b" ".join([words[i] for i in np.flatnonzero(kept_words(len(words), runs))] if runs else words)


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: how many runs it has, the longest one, and digests of all runs and of the text without repeats.

    ``exponent_milli`` is the length of the longest run in thousandths of its
    period. A text without runs has nulls there. Of runs with equal length the
    first counts, then the one with the shorter period. Rows are handled as in
    ``periodic_runs``.
    """

    def compute(batch: pa.RecordBatch) -> dict:
        out: dict = {name.split()[0]: [] for name in REPORT.split(", ")}
        for doc, (words, runs) in zip(batch.column(0).to_pylist(), split_and_search(texts_utf8(batch.column(1)))):
            start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
            listed = "".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()
            exponent = 1000 * length // period if runs else None
            digests = (hashlib.sha256(t).hexdigest() for t in (listed, _collapsed(words, runs)))
            for column, value in zip(out.values(), (doc, len(runs), start, length, period, exponent, *digests)):
                column.append(value)
        return out

    return map_batches(only(docs, "doc_id", "text"), compute, REPORT)
