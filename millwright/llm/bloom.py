"""Bit-sliced Bloom filters for testing a key's membership in several sets with one lookup."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_PROBES = 3
SLOTS_PER_KEY = 10
# A filter of this size uses negligible memory and gives small key sets almost no false positives.
MIN_SLOTS = 2**19
# Upper bound on total filter size. Beyond it, more keys only raise the false positive rate.
MAX_FILTER_BYTES = 32 * 2**20


@dataclass(frozen=True)
class BitSlicedBloom:
    """Bloom filters that share their hash functions. Each slot has one bit per set."""

    slots: np.ndarray
    sets: int

    @classmethod
    def build(
        cls, keys_df: DataFrame, num_sets: int, max_bytes: int = MAX_FILTER_BYTES
    ) -> "BitSlicedBloom":
        """Build filters from rows with a 64-bit hash ``key`` and a ``set_no``.

        The input is scanned twice. Bits are aggregated on the executors, and only the filters'
        64-bit words are collected to the driver.
        """
        slot_bytes = max(1, -(-num_sets // 8))
        max_set_size = (
            keys_df.groupBy("set_no").count().agg(F.max("count")).first()[0] or 1
        )
        target_log2 = (max(MIN_SLOTS, SLOTS_PER_KEY * max_set_size) - 1).bit_length()
        num_slots = 2 ** max(
            3, min(target_log2, (max_bytes // slot_bytes).bit_length() - 1)
        )
        start = F.col("key").bitwiseAND(2**32 - 1)
        stride = F.shiftrightunsigned("key", 32)
        slots = [
            (start + probe * stride).bitwiseAND(num_slots - 1)
            for probe in range(NUM_PROBES)
        ]
        bit_positions = F.array(
            *(slot * slot_bytes * 8 + F.col("set_no") for slot in slots)
        )
        nonzero_words = (
            keys_df.select(F.explode(bit_positions).alias("bit"))
            .groupBy(F.shiftright("bit", 6).alias("place"))
            .agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")).alias("word"))
            .toArrow()
        )
        words = np.zeros(num_slots * slot_bytes // 8, "<i8")
        words[nonzero_words["place"].to_numpy()] = nonzero_words["word"].to_numpy()
        return cls(words.view(np.uint8).reshape(num_slots, slot_bytes), num_sets)

    def masks(self, keys: np.ndarray) -> np.ndarray:
        """Return, for each unsigned key, a row of bytes masking the sets that may contain it."""
        slot = (keys & 2**32 - 1).view(np.int64)
        stride = (keys >> 32).view(np.int64)
        masks = self.slots.take(slot & len(self.slots) - 1, axis=0)
        for _ in range(1, NUM_PROBES):
            slot += stride
            masks &= self.slots.take(slot & len(self.slots) - 1, axis=0)
        return masks

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each set's filter."""
        bit_counts = [
            np.count_nonzero(self.slots[:, n // 8] & 1 << n % 8)
            for n in range(self.sets)
        ]
        return (np.array(bit_counts) / len(self.slots)) ** NUM_PROBES
