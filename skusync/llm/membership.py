"""A filter that tells which keys are surely not in a table, so that rows without a match are never shuffled."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skusync.llm.rolling import mix

#: Bits for each key, and at most for all of them: 32 MB.
KEY_BITS = 16
MOST_BITS = 1 << 28


class KeyFilter:
    """One bit for each of many 64-bit keys. Its size is bounded: with very many keys it lets more rows pass."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    @classmethod
    def of(cls, rows: DataFrame, key: Column) -> KeyFilter:
        """The keys of a stored table. Tasks fold them into words of bits, and only those reach the driver."""
        size = min(MOST_BITS, 1 << max(16, (KEY_BITS * rows.count()).bit_length()))

        def fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                place = np.unique(places(np.array(batch.column("key")), size))
                word, first = np.unique(place >> 6, return_index=True)
                bits = np.bitwise_or.reduceat(np.int64(1) << (place & 63), first) if len(place) else place
                yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(bits)], ["word", "bits"])

        words = (rows.select(key.alias("key")).where("key IS NOT NULL").mapInArrow(fold, "word bigint, bits bigint")
                 .groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow())
        bits = np.zeros(size >> 6, np.int64)
        bits[words.column("word").to_numpy()] = words.column("bits").to_numpy()
        return cls(bits)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """False for keys that are surely not among those of the table."""
        place = places(keys, len(self.bits) << 6)
        return (self.bits[place >> 6] >> (place & 63) & 1).astype(bool)

    def test(self, key: Column) -> Column:
        """``may_hold`` for a column. Only the key goes through Python, not the rest of the row."""

        @F.pandas_udf("boolean")
        def may_hold(keys: pd.Series) -> pd.Series:
            return pd.Series(self.may_hold(keys.to_numpy(np.int64)))

        return may_hold(key)


def places(keys: np.ndarray, size: int) -> np.ndarray:
    return (mix(keys.astype(np.int64).view(np.uint64)) & np.uint64(size - 1)).view(np.int64)
