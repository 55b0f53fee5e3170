"""Intermediate results in the shared folder, and fixed-size sets of hashes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.session import brief_shuffles, new_run_dir

# A hash set for broadcasting has this many bits (4 MB), whatever the size of the data.
BITS = 1 << 25


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet into a new folder of the shared folder and read it back."""
    path = new_run_dir(df.sparkSession, label)
    with brief_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_bits(hashes: DataFrame, column: str) -> np.ndarray:
    """A bit for the lowest bits of every value in ``column``; at most ``BITS`` / 64 rows are fetched.

    A set bit may stand for other values too, so use it only to leave out what is surely absent.
    """
    slot = F.col(column).bitwiseAND(F.lit(BITS - 1))
    words = hashes.select(slot.alias("slot")).select(
        F.shiftright("slot", 6).alias("word"), F.expr("shiftleft(1L, cast(slot & 63 AS INT))").alias("bit"))
    with brief_shuffles(hashes.sparkSession):
        found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(BITS // 64, np.int64)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy()
    return bits.view(np.uint64)


def in_bits(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` (unsigned) have their bit set."""
    slot = hashes & np.uint64(BITS - 1)
    return (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) > 0
