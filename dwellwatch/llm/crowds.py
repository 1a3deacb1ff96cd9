"""A fixed-size bitmap that lets every task detect hot keys, which are too frequent for a single task.

Keys are identified by their hash bucket (the `mark` column). Collisions cause false positives, so any
handling of hot keys must also be correct for ordinary keys.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from dwellwatch.functions.sql import aggregate

_HASH_BUCKETS = 2**26


def to_hash_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 32).astype(np.int32) & (_HASH_BUCKETS - 1)


@dataclass(frozen=True)
class Crowds:
    """Sparse hot-key bitmap: the indices (`cells`) and values (`bits`) of its nonzero 64-bit words. At most 16 MB."""

    cells: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, hot_keys: DataFrame) -> "Crowds":
        """Build the bitmap from the hash bucket (`mark`) of each hot key."""
        bitmap = aggregate(
            hot_keys, ["mark div 64"], "bit_or(shiftleft(1L, mark % 64))"
        ).toArrow()
        return cls(*(column.to_numpy() for column in bitmap.columns))

    def tester(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a vectorised predicate that flags the hashes of hot keys. Create it once per task."""
        bitmap = np.zeros(_HASH_BUCKETS // 64, "<i8")
        bitmap[self.cells] = self.bits

        def is_hot_key(hashes: np.ndarray) -> np.ndarray:
            buckets = to_hash_buckets(hashes)
            return bitmap.view(np.uint8)[buckets >> 3] >> (buckets & 7) & 1 > 0

        return is_hot_key
