"""Consistent placement of rows on shards by a permutation-filled lookup table.

Every shard ranks the slots of a prime-sized table in its own pseudo-random
order. The shards take turns, each claiming its best slot that is still free,
until the table is full. A row's key hashes to one slot, so placement is a
single lookup. All shards own the same number of slots (within one), and
adding or removing a shard moves little more than that shard's own share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_SLOTS = 65_537
# The table is sent to every executor, so its size is limited by construction.
MAX_SLOTS = 1_000_003
SLOT, SHARD = "slot", "shard"


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def fill_table(shards: Sequence[str], slots: int = DEFAULT_SLOTS) -> list[int]:
    """Owner (index into ``shards``) of each slot.

    ``slots`` must be prime, so that every step size visits all slots, and at
    least the number of shards. About 100 slots per shard keep shares within
    one percent of each other.
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shard names must be distinct and not empty")
    if not _is_prime(slots) or not len(shards) <= slots <= MAX_SLOTS:
        raise ValueError(f"slots must be a prime from the number of shards to {MAX_SLOTS}")
    following, step = [], []
    for name in shards:
        digest = hashlib.blake2b(name.encode(), digest_size=16).digest()
        following.append(int.from_bytes(digest[:8], "little") % slots)
        step.append(int.from_bytes(digest[8:], "little") % (slots - 1) + 1)
    owner = [-1] * slots
    free = slots
    while free:
        for i in range(len(shards)):
            at = following[i]
            while owner[at] >= 0:
                at = (at + step[i]) % slots
            owner[at] = i
            following[i] = (at + step[i]) % slots
            free -= 1
            if not free:
                break
    return owner


def lookup_table(spark: SparkSession, shards: Sequence[str], slots: int = DEFAULT_SLOTS) -> DataFrame:
    """The filled table as rows (slot, shard)."""
    names = F.array(*[F.lit(s) for s in shards])
    owners = F.split(F.lit(",".join(map(str, fill_table(shards, slots)))), ",")
    return (
        spark.range(1)
        .select(F.posexplode(owners).alias(SLOT, "owner"))
        .select(SLOT, F.element_at(names, F.col("owner").cast("int") + 1).alias(SHARD))
    )


def assign_shards(df: DataFrame, keys: Sequence[str], shards: Sequence[str], slots: int = DEFAULT_SLOTS) -> DataFrame:
    """``df`` with the columns ``slot`` and ``shard`` (replaced where it has them).

    Rows with equal ``keys`` share a shard; a null key is a value like any
    other. The result has one row for each input row, in any order, and needs
    no shuffle: only the lookup table is broadcast.
    """
    spark = df.sparkSession
    rows = df.drop(SLOT, SHARD).withColumn(SLOT, F.pmod(F.xxhash64(*[F.col(f"`{k}`") for k in keys]), F.lit(slots)).cast("int"))
    return rows.join(F.broadcast(lookup_table(spark, shards, slots)), SLOT).select(*[f"`{c}`" for c in df.columns if c not in (SLOT, SHARD)], SLOT, SHARD)
