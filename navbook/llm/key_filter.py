"""A filter of fixed size that keeps rows with unwanted keys out of a shuffle.

It has one bit for each value of a key's last FILTER_BITS bits, 16 MB in all. Every wanted
key passes. So do some others, the more the more keys are wanted: what follows must still
compare keys, but has few rows to compare.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 27


def key_filter(wanted: DataFrame, key: str):
    """The bits of the wanted keys (64-bit integers), broadcast to all tasks."""
    slot = F.col(key).bitwiseAND((1 << FILTER_BITS) - 1)
    marked = (
        wanted.where(F.col(key).isNotNull())
        .select((slot / 64).cast("int").alias("at"), (slot % 64).cast("int").alias("bit"))
        .groupBy("at").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toArrow()
    )
    bits = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    bits[np.asarray(marked["at"])] = np.asarray(marked["bits"]).view(np.uint64)
    return wanted.sparkSession.sparkContext.broadcast(bits)


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the keys, as unsigned integers, may be wanted."""
    slots = keys & np.uint64((1 << FILTER_BITS) - 1)
    return (bits[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) == 1
