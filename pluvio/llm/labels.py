"""Which labelled documents a model may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT_EVERY = 5


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents, by a checksum of doc_id, that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_EVERY == 0, F.lit(False))


def bounded_sample(rows: DataFrame, by: str, most: int) -> DataFrame:
    """About ``most`` rows for each value of ``by``, or all where there are fewer, chosen by a hash of doc_id.

    The values of ``by`` are few: they are the classes of a model.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(by).count().collect()}
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    wanted = F.lit(False)
    for value, count in counts.items():
        wanted = wanted | ((F.col(by) == F.lit(value)) & (part < int(1_000_000 * min(1.0, most / count))))
    return rows.where(wanted)
