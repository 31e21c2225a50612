"""A filter of fixed size that lets only wanted rows into a shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hashes are told apart by this many leading bits, so a filter has 1 MiB however many it holds.
BITS = 23


def leading_bits(hashes: DataFrame) -> np.ndarray:
    """Which values the leading bits of the hashes (column ``hash``) take, as packed bits."""
    value = F.shiftrightunsigned("hash", 64 - BITS) + 1  # bitmaps count from 1
    parts = (hashes.groupBy(F.bitmap_bucket_number(value).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(value)).alias("bits")).collect())
    marks = np.zeros(1 << (BITS - 3), np.uint8)
    for part, bits in parts:
        marks[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)
    return marks


def is_marked(hashes: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Whether each unsigned hash may be among the wanted ones."""
    bit = (hashes >> np.uint64(64 - BITS)).astype(np.int64)
    return (marks[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)


def may_match(hash: Column, wanted: DataFrame) -> Column:
    """True for every hash in ``wanted`` (column ``hash``) and for few others, to use before an exact join."""
    marks = wanted.sparkSession.sparkContext.broadcast(leading_bits(wanted))

    @F.arrow_udf("boolean")
    def test(hashes: pa.Array) -> pa.Array:
        return pa.array(is_marked(hashes.to_numpy(zero_copy_only=False).view(np.uint64), marks.value))

    return test(hash)
