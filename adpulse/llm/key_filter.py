"""A bit table that tells most rows without a partner from the others before a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The table has at least BITS_PER_KEY bits for each key, so that at most one row in eight without a partner passes, but
#: never more than MOST_BITS (8 MB). From 8 million keys on, it lets more such rows through; it never holds back others.
LEAST_BITS, MOST_BITS = 1 << 20, 1 << 26
BITS_PER_KEY = 8


def key_bits(keys: DataFrame, column: str) -> np.ndarray:
    """The bits that the keys of a column set, 64 in each number, put together by Spark."""
    place = f"cast(pmod({column}, {MOST_BITS}) as int)"
    found = (keys.groupBy(F.expr(f"cast({place} div 64 as int)").alias("at"))
             .agg(F.expr(f"bit_or(shiftleft(1L, {place} % 64))").alias("value")).toArrow())
    bits = np.zeros(MOST_BITS // 64, np.int64)
    bits[found["at"].to_numpy()] = found["value"].to_numpy()
    size, needed = LEAST_BITS, BITS_PER_KEY * int(np.bitwise_count(bits.view(np.uint64)).sum())
    while size < min(needed, MOST_BITS):
        size *= 2
    return np.bitwise_or.reduce(bits.reshape(-1, size // 64), axis=0)


def may_match(bits: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A test of 64-bit keys: False only for keys that set no bit."""
    def test(keys: np.ndarray) -> np.ndarray:
        place = keys.view(np.int64) & (64 * len(bits) - 1)
        return (bits[place >> 6] >> (place & 63) & 1).astype(bool)
    return test


def only_matching(rows: DataFrame, column: str, bits: np.ndarray) -> DataFrame:
    """The rows whose key may be among those that the bits stand for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        test = may_match(bits)
        for batch in batches:
            yield batch.filter(pa.array(test(batch[column].to_numpy())))
    return rows.mapInArrow(run, rows.schema)
