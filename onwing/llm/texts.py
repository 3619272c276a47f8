"""Vectorised helpers for processing Arrow text batches as flat NumPy arrays of bytes, words and hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from onwing import cluster

# Process texts in slices of this many bytes to bound intermediate arrays. A longer text gets its own slice.
SLICE_BYTES = 1 << 19
# Each task holds several off-heap copies of an Arrow batch, so Spark's 64 MB default causes executor memory pressure.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

# SplitMix64 constants.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_FACTORS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and set a small Arrow batch size unless one is already configured."""
    cluster.ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, _BATCH_BYTES)


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to bounded slices of texts, with nulls replaced by empty strings."""
    prepare_workers(spark)
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                func(text_slice).cast(arrow_type)
                for text_slice in iter_slices(batch, slice_bytes)
            )
            # Arrow's memory pool retains freed memory, so release it for NumPy to reuse.
            pa.default_memory_pool().release_unused()

    # The UDF is deterministic. Marking it nondeterministic only stops the optimiser from re-evaluating it per reference.
    return arrow_udf(apply_to_slices, data_type).asNondeterministic()


def iter_slices(
    texts: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split a text column into consecutive slices of about ``slice_bytes``, replacing nulls with empty strings."""
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        end_offsets = np.cumsum(
            pc.binary_length(chunk).fill_null(0).to_numpy(), dtype=np.int64
        )
        start = 0
        while start < len(chunk):
            stop = max(
                start + 1,
                int(
                    np.searchsorted(
                        end_offsets,
                        (end_offsets[start - 1] if start else 0) + slice_bytes,
                        "right",
                    )
                ),
            )
            yield chunk[start:stop].fill_null("")
            start = stop


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their offsets, which run from 0 to the total length."""
    _, offsets_buffer, data = texts.buffers()
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    offsets = np.frombuffer(offsets_buffer, np.int64 if is_large else np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets.astype(np.int64) - offsets[0],
    )


def bytes_to_arrow(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and ``offsets`` without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def byte_class(byte_values: Iterable[int]) -> bytes:
    """Build a translation table that maps the given byte values to 1 and all others to 0."""
    byte_values = set(byte_values)
    return bytes(value in byte_values for value in range(256))


def translate_bytes(
    data: np.ndarray, table: bytes, dtype: type = np.uint8
) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), dtype)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each (start, count) pair."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each segment of ``values``. ``offsets`` must cover the whole array, and empty segments reduce to 0."""
    non_empty = np.diff(offsets) > 0
    reduced = ufunc.reduceat(values, offsets[:-1][non_empty])
    result = np.zeros((len(non_empty), *values.shape[1:]), reduced.dtype)
    result[non_empty] = reduced
    return result


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_FACTORS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_FACTORS[1]
    return values ^ (values >> np.uint64(31))


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the runs of true values in ``mask``. Runs never cross a text boundary."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return starts, np.flatnonzero(mask & ~continues_run[1:]) + 1 - starts


def hash_runs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte range of ``data``, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = (
        mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _GOLDEN_RATIO_64
    )
    long_runs = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_runs] - 1) // 8
    block_offsets = 8 * concat_ranges(1, n_extra_blocks)
    remaining = np.repeat(lengths[long_runs], n_extra_blocks) - block_offsets
    blocks = (
        uint64_view[np.repeat(starts[long_runs], n_extra_blocks) + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    hashes[long_runs] += reduce_segments(
        np.add,
        mix64(mix64(blocks) + block_offsets.astype(np.uint64)),
        counts_to_offsets(n_extra_blocks),
    )
    return mix64(hashes)


@dataclass(frozen=True)
class HashedWords:
    """The flattened words of a batch of texts, each stored as a 64-bit hash of its ASCII-lowercased bytes."""

    hashes: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes) -> HashedWords:
        """Split texts into words and hash them. A word is a run of bytes in the :func:`byte_class` ``word_bytes``."""
        data, offsets = flatten_bytes(pc.ascii_lower(texts))
        starts, lengths = find_runs(translate_bytes(data, word_bytes, bool), offsets)
        return cls(
            hash_runs(data, starts, lengths), lengths, np.searchsorted(starts, offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.hashes))

    def grams(self, n_words: int) -> np.ndarray:
        """Hash the n-gram of ``n_words`` words starting at each word. N-grams are truncated at the end of a text."""
        remaining = self.remaining()
        factors = mix64(
            np.arange(n_words, dtype=np.uint64) + _GOLDEN_RATIO_64
        ) | np.uint64(1)
        total = self.hashes * factors[0]
        for shift in range(1, n_words):
            np.add(
                total[:-shift],
                self.hashes[shift:] * factors[shift],
                out=total[:-shift],
                where=remaining[:-shift] > shift,
            )
        return mix64(total)
