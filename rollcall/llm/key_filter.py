"""A bounded-size Bloom filter that drops non-matching rows before a join."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITS_PER_KEY = 128
# Caps the filter at 32 MB. More keys raise the false positive rate, but the join stays exact.
_MAX_ADDRESS_BITS = 28
_PROBE_SHIFTS = (0, 18, 36)


class KeyFilter:
    """A broadcast Bloom filter over the 64-bit hashes in a DataFrame's ``key`` column."""

    def __init__(self, keys: DataFrame) -> None:
        address_bits = min(
            ((keys.count() + 1) * _BITS_PER_KEY).bit_length(), _MAX_ADDRESS_BITS
        )
        self._mask = 2**address_bits - 1
        probes = (
            F.shiftrightunsigned("key", n).bitwiseAND(self._mask) for n in _PROBE_SHIFTS
        )
        nonzero_words = (
            keys.select(F.explode(F.array(*probes)).alias("bit"))
            .groupBy(F.shiftright("bit", 6).alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
            .toArrow()
        )
        bitset = np.zeros(2**address_bits // 64, "<i8")
        bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        self._bytes = keys.sparkSession.sparkContext.broadcast(bitset.view(np.uint8))

    def __call__(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose ``key`` may be in the filter."""

        def filter_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.take(self.passing(batch["key"].to_numpy().view(np.uint64)))

        return rows.mapInArrow(filter_batches, rows.schema)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        indices = np.flatnonzero(self._is_set(hashes))
        for shift in _PROBE_SHIFTS[1:]:
            indices = indices[self._is_set(hashes[indices] >> shift)]
        return indices

    def _is_set(self, hashes: np.ndarray) -> np.ndarray:
        bits = (hashes & self._mask).view(np.int64)
        return (self._bytes.value[bits >> 3] >> (bits.astype(np.uint8) & 7) & 1).view(
            bool
        )
