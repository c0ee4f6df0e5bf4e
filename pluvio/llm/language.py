"""Language identification with a small convolutional network over bytes.

A text is cut into windows of fixed length. Filters of several widths slide
over the bytes of a window, each filter keeps its highest response, and a
softmax layer turns these into language probabilities. A text's language has
the highest mean over its windows, weighted by their bytes.

The first layer takes one-hot bytes, so a filter is a table of one weight for
each byte and position, and sliding it is a table lookup. Training runs in
numpy on windows from a bounded sample of labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.arrow import map_batches, texts_utf8
from pluvio.llm.labels import bounded_sample, held_out

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 16
DOCS_PER_LANGUAGE = 800
WINDOWS_PER_DOC = 4
EPOCHS = 6
BATCH = 128
UNKNOWN = "und"
# Letters, and some numbers such as fractions.
LIKE_LETTER = re.compile(r"[^\W\d_]")

# Bytes as symbols: letters in lower case, all other ASCII as one symbol, and each byte of longer characters.
_SYMBOLS = np.zeros(256, np.uint8)
_SYMBOLS[ord("a") : ord("z") + 1] = _SYMBOLS[ord("A") : ord("Z") + 1] = np.arange(1, 27)
_SYMBOLS[128:] = np.arange(27, 155)
N_SYMBOLS = 155


def windows(text: bytes) -> np.ndarray:
    """All windows of a text, one per row; the last one is filled up with blanks."""
    raw = np.frombuffer(text, np.uint8)
    full = np.zeros(max(1, -(-len(raw) // WINDOW)) * WINDOW, np.uint8)
    full[: len(raw)] = _SYMBOLS[raw]
    return full.reshape(-1, WINDOW)


@dataclass
class Network:
    """``filters[w]`` has the shape (width, symbols, filters)."""

    languages: list[str]
    filters: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def features(self, x: np.ndarray, places: bool = False):
        """Highest response of each filter in each window, and on request where it was."""
        best, at = [], []
        for table in self.filters:
            n = x.shape[1] - len(table) + 1
            response = table[0][x[:, :n]]
            for k in range(1, len(table)):
                response += table[k][x[:, k : k + n]]
            if places:
                at.append(response.argmax(1))
            best.append(response.max(1))
        top = np.maximum(np.concatenate(best, 1) + self.bias, 0)
        return (top, at) if places else top

    def probabilities(self, top: np.ndarray) -> np.ndarray:
        z = top @ self.weights + self.offsets
        z = np.exp(z - z.max(1, keepdims=True))
        return z / z.sum(1, keepdims=True)

    def pooled(self) -> PairTables:
        return PairTables(self)


class PairTables:
    """The network for use only: one lookup for two neighbouring symbols instead of two."""

    def __init__(self, network: Network):
        self.network = network
        self.steps = []
        for table in network.filters:
            pairs = [(table[k][:, None] + table[k + 1][None]).reshape(-1, table.shape[2]) for k in range(0, len(table) - 1, 2)]
            self.steps.append((pairs, table[-1] if len(table) % 2 else None, len(table)))

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        two = x[:, :-1].astype(np.int32) * N_SYMBOLS + x[:, 1:]
        best = []
        for pairs, single, width in self.steps:
            n = x.shape[1] - width + 1
            response = pairs[0].take(two[:, :n], 0)
            for k, table in enumerate(pairs[1:], 1):
                response += table.take(two[:, 2 * k : 2 * k + n], 0)
            if single is not None:
                response += single.take(x[:, width - 1 : width - 1 + n], 0)
            best.append(response.max(1))
        return self.network.probabilities(np.maximum(np.concatenate(best, 1) + self.network.bias, 0))


def train(x: np.ndarray, labels: list[str], seed: int = 0) -> Network:
    """Fit a network to labelled windows by mini-batches with Adam steps."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    y = np.searchsorted(languages, labels)
    # Each language weighs the same, however many windows it has.
    weight = (len(y) / len(languages) / np.bincount(y))[y]
    width = FILTERS * len(WIDTHS)
    net = Network(
        languages,
        [rng.normal(0, 0.3, (w, N_SYMBOLS, FILTERS)).astype(np.float32) for w in WIDTHS],
        np.zeros(width, np.float32),
        rng.normal(0, 0.2, (width, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    parameters = [*net.filters, net.bias, net.weights, net.offsets]
    mean, square = ([np.zeros_like(p) for p in parameters] for _ in range(2))
    step = 0
    for epoch in range(EPOCHS):
        order = rng.permutation(len(x))
        for start in range(0, len(order), BATCH):
            rows = order[start : start + BATCH]
            part = x[rows].copy()
            # Half of the windows are cut short, as short texts are.
            keep = np.where(rng.random(len(rows)) < 0.5, rng.integers(8, WINDOW, len(rows)), WINDOW)
            part[np.arange(WINDOW) >= keep[:, None]] = 0
            top, at = net.features(part, places=True)
            error = net.probabilities(top)
            error[np.arange(len(rows)), y[rows]] -= 1
            error *= (weight[rows] / len(rows))[:, None]
            back = (error @ net.weights.T) * (top > 0)
            grads = []
            for i, table in enumerate(net.filters):
                grad = np.zeros_like(table)
                own = back[:, i * FILTERS : (i + 1) * FILTERS]
                for k in range(len(table)):
                    symbols = part[np.arange(len(rows))[:, None], at[i] + k]
                    np.add.at(grad[k], (symbols, np.arange(FILTERS)[None]), own)
                grads.append(grad)
            grads += [back.sum(0), top.T @ error, error.sum(0)]
            step += 1
            rate = 0.01 * (0.5 if epoch >= EPOCHS // 2 else 1) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for p, g, m, v in zip(parameters, grads, mean, square):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= (rate * m / (np.sqrt(v) + 1e-8)).astype(np.float32)
    return net


def fit(docs: DataFrame) -> Network | None:
    """Learn from about ``DOCS_PER_LANGUAGE`` labelled documents of each language; None without any."""
    known = docs.where(F.col("lang").isNotNull() & ~held_out(F.col("doc_id")) & F.col("text").isNotNull())
    sample = bounded_sample(known.select("doc_id", "lang", "text"), "lang", DOCS_PER_LANGUAGE)

    def cut(batch: pa.RecordBatch) -> dict:
        names, parts = [], []
        for lang, text in zip(batch.column(1).to_pylist(), texts_utf8(batch.column(2))):
            found = windows(text)
            for i in np.unique(np.linspace(0, len(found) - 1, WINDOWS_PER_DOC).astype(int)):
                if found[i].any():
                    names.append(lang)
                    parts.append(found[i].tobytes())
        return {"lang": names, "window": parts}

    rows = map_batches(sample, cut, "lang string, window binary").collect()
    if not rows:
        return None
    rows.sort()
    return train(np.frombuffer(b"".join(r["window"] for r in rows), np.uint8).reshape(-1, WINDOW), [r["lang"] for r in rows])


def has_letter(text: str) -> bool:
    found = LIKE_LETTER.search(text)
    return bool(found) and (found[0].isalpha() or any(map(str.isalpha, text)))


def predict(tables: PairTables | None, texts: list[bytes], rows_at_once: int = 512) -> tuple[list[str], list[float]]:
    """Language and its mean probability for each UTF-8 text; ``und`` and 0 for texts without a letter."""
    named, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
    readable = [i for i, t in enumerate(texts) if has_letter(t.decode())] if tables else []
    if not readable:
        return named, scores
    parts = [windows(texts[i]) for i in readable]
    ends = np.cumsum([len(p) for p in parts])
    x = np.concatenate(parts)
    p = np.concatenate([tables.probabilities(x[i : i + rows_at_once]) for i in range(0, len(x), rows_at_once)])
    letters = (x > 0).sum(1)[:, None] + 1e-6
    starts = np.append(0, ends[:-1])
    mean = np.add.reduceat(p * letters, starts) / np.add.reduceat(letters, starts)
    for i, best, score in zip(readable, mean.argmax(1), mean.max(1)):
        named[i], scores[i] = tables.network.languages[best], float(min(score, 1.0))
    return named, scores


def keep_identified(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """The documents whose language is clear, with all their columns; a missing ``lang`` is filled in.

    Null texts and texts without a letter go. If no document is labelled, nothing
    can be learned, and all texts with a letter stay as they are. Repeated rows
    stay; an empty table gives an empty result.
    """
    shared = _shared_network(docs)
    text, lang = docs.columns.index("text"), docs.columns.index("lang")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if shared.value is None:
                yield batch.filter(pa.array([has_letter(t.decode()) for t in texts_utf8(batch.column(text))], pa.bool_()))
                continue
            named, scores = predict(shared.value, texts_utf8(batch.column(text)))
            clear = [name != UNKNOWN and score >= least_score for name, score in zip(named, scores)]
            filled = pc.coalesce(batch.column(lang), pa.array(named, pa.string()))
            columns = [filled if i == lang else c for i, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names).filter(pa.array(clear, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def _shared_network(docs: DataFrame):
    """A network fitted to the labelled documents, for use in tasks."""
    network = fit(docs)
    return docs.sparkSession.sparkContext.broadcast(network.pooled() if network else None)


def identify_languages(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every document.

    Held-out documents are those that no model learns from. A null text, a text
    without a letter, and every text when nothing is labelled get ``und`` with
    score 0. Repeated rows stay; an empty table gives an empty result.
    """
    shared = _shared_network(docs)

    def compute(batch: pa.RecordBatch) -> dict:
        named, scores = predict(shared.value, texts_utf8(batch.column(2)))
        return {"doc_id": batch.column(0), "held_out": batch.column(1), "lang_pred": named, "score": scores}

    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return map_batches(rows, compute, "doc_id bigint, held_out boolean, lang_pred string, score double")
