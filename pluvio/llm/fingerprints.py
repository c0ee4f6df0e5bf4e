"""Locality-sensitive digests of whole texts.

Byte triplets of a text are hashed into buckets and counted. The digest keeps,
for each bucket, the quarter of all buckets that its count falls into, and the
length of the text on a logarithmic scale. An edit changes few counts, so the
digests of similar texts differ in few buckets. A digest has the same size for
any text and can be compared without the text.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pluvio.llm.arrow import arrow_schema, texts_utf8

BUCKETS = 512
# A triplet spans several syllables; neighbouring bytes mostly tell the language.
TRIPLET = (0, 7, 16)
# Two unrelated texts differ by 1.25 quarters a bucket on average. From there on they count as unlike.
UNRELATED = 1.25
# The length is kept in steps of about 15 percent; ten steps apart weigh as much as all buckets.
LENGTH_STEP, LENGTH_RANGE = 0.15, 10
DIGEST_BYTES = 1 + BUCKETS // 4

_HASHES = np.random.default_rng(20_240_229).integers(0, BUCKETS, (3, 256))


def digest(text: bytes) -> bytes:
    """The digest of one UTF-8 text. Equal texts have equal digests; the empty text's is all zero."""
    if not text:
        return bytes(DIGEST_BYTES)
    raw = np.frombuffer(text + bytes(TRIPLET[-1]), np.uint8)
    buckets = np.zeros(len(text), np.int64)
    for table, shift in zip(_HASHES, TRIPLET):
        buckets ^= table[raw[shift : shift + len(text)]]
    counts = np.bincount(buckets, minlength=BUCKETS)
    limits = np.partition(counts, [BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4])[[BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4]]
    quarters = np.searchsorted(limits, counts, "left").astype(np.uint8).reshape(-1, 4)
    size = min(255, 1 + round(np.log(len(text)) / LENGTH_STEP))
    return bytes([size]) + (quarters << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """How alike two digests are: 1 for equal ones, 0 for a difference at or beyond that of unrelated texts."""
    x, y = (np.frombuffer(d, np.uint8) for d in (a, b))
    quarters = [(d[1:, None] >> np.array([0, 2, 4, 6], np.uint8)) & 3 for d in (x, y)]
    difference = np.abs(quarters[0].astype(int) - quarters[1]).mean() / UNRELATED
    difference += abs(int(x[0]) - int(y[0])) / LENGTH_RANGE
    return float(1 - min(difference, 1))


def compare_texts(df: DataFrame, columns: dict[str, str], pairs: dict[str, tuple[str, str]], keep: Sequence[str] = ()) -> DataFrame:
    """Digests of text columns, and the likeness of pairs of them, for each row.

    ``columns`` names the digest column of each text column; ``pairs`` names a
    likeness column for each pair of text columns. Columns in ``keep`` pass
    through. A null text counts as empty. Every row is kept, repeated or not;
    an empty table gives an empty result.
    """
    texts = list(dict.fromkeys([*columns, *(c for pair in pairs.values() for c in pair)]))
    read = list(dict.fromkeys([*keep, *texts]))
    fields = [df.schema[c] for c in keep]
    fields += [T.StructField(name, T.StringType()) for name in columns.values()]
    fields += [T.StructField(name, T.DoubleType()) for name in pairs]
    schema = T.StructType(fields)

    def run(batches):
        target = arrow_schema(schema)
        for batch in batches:
            found = {c: [digest(t) for t in texts_utf8(batch.column(read.index(c)))] for c in texts}
            out = [batch.column(read.index(c)) for c in keep]
            out += [pa.array([d.hex() for d in found[c]]) for c in columns]
            out += [pa.array([likeness(x, y) for x, y in zip(found[a], found[b])], pa.float64()) for a, b in pairs.values()]
            yield pa.RecordBatch.from_arrays(out, schema=target)

    return df.select(*[f"`{c}`" for c in read]).mapInArrow(run, schema)
