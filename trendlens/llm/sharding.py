"""Place documents in shards through a lookup table that changes little when shards do.

The table has a prime number of slots. Every shard has its own order of preference over
all slots, and the shards take turns claiming their next free one. Each gets almost the
same number of slots, and adding or removing a shard moves few others. The table has a
fixed size, so it is broadcast and a document's place is one lookup.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A prime over 100 times the usual number of shards keeps their shares within one percent.
SLOTS = 65_537


def fill_table(shards: list[str], slots: int = SLOTS) -> np.ndarray:
    """The index of the shard that owns each of ``slots`` slots (a prime number)."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct names, at least one and at most one per slot")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the number of slots must be prime, so that every order of preference visits all slots")
    offsets = [xxhash.xxh3_64_intdigest(s, seed=1) % slots for s in shards]
    steps = [xxhash.xxh3_64_intdigest(s, seed=2) % (slots - 1) + 1 for s in shards]
    table, filled = np.full(slots, -1, np.int32), 0
    while filled < slots:
        for i, step in enumerate(steps):
            while table[offsets[i]] >= 0:
                offsets[i] = (offsets[i] + step) % slots
            table[offsets[i]] = i
            filled += 1
            if filled == slots:
                break
    return table


def assign_shards(docs: DataFrame, shards: list[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """Add the columns slot and shard to every row of ``docs``.

    Rows with the same key, null included, go to the same shard. Input columns named slot
    or shard are replaced. No row is shuffled.
    """
    table = fill_table(shards, slots)
    spark = docs.sparkSession
    owners = spark.createDataFrame([(i, shards[s]) for i, s in enumerate(table.tolist())], "slot int, shard string")
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(slots)).cast("int")
    return docs.drop("slot", "shard").withColumn("slot", slot).join(F.broadcast(owners), "slot")
