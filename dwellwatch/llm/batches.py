"""Helpers for running NumPy code over text in Spark tasks, in chunks of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 4 * 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8_000_000
_FILTER_BITS = 22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def limit_batch_bytes(spark: SparkSession, max_bytes: int = _BATCH_BYTES) -> None:
    """Cap Arrow batches at `max_bytes` (about two chunks by default) unless the session already sets a limit.

    A batch of 10,000 texts takes tens of megabytes, and the executor and its Python worker each hold several copies.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, max_bytes)


def iter_chunk_slices(
    sizes: pa.Array, target_size: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Return slices of consecutive rows whose sizes sum to about `target_size`. Oversized rows are never split."""
    chunk_ids = np.cumsum(sizes.fill_null(0).to_numpy()) // target_size
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(sizes)]
    return map(slice, boundaries, boundaries[1:])


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Encode texts as UTF-8, treating nulls as empty. `bytes.split()` then splits on ASCII whitespace only."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield a partition's rows in size-bounded chunks, each paired with its `text` column as bytes."""
    for batch in filter(len, batches):
        for chunk_slice in iter_chunk_slices(pc.binary_length(batch["text"])):
            yield batch[chunk_slice], encode_utf8(batch["text"][chunk_slice])


def make_text_udf(
    func: Callable[[list[bytes]], Sequence | pa.Array], return_type: str
) -> Callable[[str], Column]:
    """Create an Arrow UDF of SQL type `return_type`. `func` must return one value for each text in a chunk."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def evaluate(texts: pa.Array) -> pa.Array:
        slices = iter_chunk_slices(pc.binary_length(texts))
        return pa.concat_arrays(
            [
                pa.array(func(encode_utf8(texts[chunk_slice])), arrow_type)
                for chunk_slice in slices
            ]
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in every filter on its result.
    return F.arrow_udf(evaluate, spark_type).asNondeterministic()


def hash_words(words: Iterable[bytes | str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


def combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of values."""
    mixed = (
        left * _HASH_MULTIPLIER + np.asarray(right).astype(np.uint64, copy=False)
    ) * _HASH_MULTIPLIER
    return (mixed ^ (mixed >> 32)) * _HASH_MULTIPLIER


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than `np.unique` for integers."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


class HashIndex:
    """Sorted index of distinct signed hashes. A bitmap on the low bits rejects most misses before the binary search."""

    def __init__(self, hashes: np.ndarray):
        self.keys = distinct(hashes)
        self._mask = 2 ** min(len(self.keys).bit_length() + 6, _FILTER_BITS) - 1
        self._occupied = np.zeros(self._mask + 1, bool)
        self._occupied[self.keys & self._mask] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up `hashes` and return the indices of the matches in the input and in `keys`."""
        candidate_indices = np.flatnonzero(self._occupied[hashes & self._mask])
        key_indices = np.searchsorted(self.keys[:-1], hashes[candidate_indices])
        is_match = self.keys[key_indices] == hashes[candidate_indices]
        return candidate_indices[is_match], key_indices[is_match]
