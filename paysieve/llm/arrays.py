"""NumPy helpers for the work inside one task.

Many short lists are held as one flat array plus `offsets`: list `i` is `values[offsets[i] : offsets[i + 1]]`.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the finaliser of SplitMix64."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def extend_hashes(hashes: np.ndarray, column: np.ndarray) -> np.ndarray:
    """The hashes of rows that have one more integer column."""
    return mix64(hashes + column.astype(np.uint64, copy=False) * ODD_MULTIPLIER)


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """One 64-bit hash for each row of some integer columns. A row without columns would have the hash 1."""
    return reduce(extend_hashes, columns, np.uint64(1))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the list that it is in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """`range(start, start + length)` for each pair, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each list; 0 for an empty one."""
    filled = np.flatnonzero(np.diff(offsets))
    partial = np.add.reduceat(values, offsets[filled], axis=0)
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), partial.dtype)
    totals[filled] = partial
    return totals


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Marks each row that differs from the one before it."""
    marks = np.zeros(len(columns[0]), bool)
    marks[:1] = True
    for column in columns:
        marks[1:] |= column[1:] != column[:-1]
    return marks


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal rows."""
    return np.append(np.flatnonzero(run_starts(*columns)), len(columns[0]))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """A stable `argsort` of non-negative integers.

    NumPy sorts values several times faster than it sorts indexes, so each index rides in its key's lowest bits.
    """
    if not len(keys):
        return np.zeros(0, np.int64)
    packed = (keys - keys.min()).astype(np.uint64, copy=False)
    index_bits = len(keys).bit_length()
    lost_bits = max(0, int(packed.max()).bit_length() + index_bits - 64)
    packed >>= lost_bits
    packed <<= index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= (1 << index_bits) - 1
    order = packed.view(np.int64)
    if lost_bits:
        nearly_sorted = keys[order]
        if (nearly_sorted[1:] < nearly_sorted[:-1]).any():
            return order[np.argsort(nearly_sorted, kind="stable")]
    return order


def duplicate_mask(keys: np.ndarray, *, first_included: bool) -> np.ndarray:
    """Marks the occurrences of keys that occur more than once."""
    order = stable_argsort(keys)
    again = np.flatnonzero(~run_starts(keys[order]))
    marks = np.zeros(len(keys), bool)
    marks[order[again]] = True
    if first_included:
        marks[order[again - 1]] = True
    return marks


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Marks the positions below `size` that lie in any of the half-open spans."""
    changes = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(changes[:size]) > 0


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that weigh at most `limit`, or else hold a single item."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def batch_by_weight(
    items: Iterable, weigh: Callable[..., int], enough: int
) -> Iterator[list]:
    """Consecutive items in lists, each closed as soon as it weighs `enough`."""
    waiting, weight = [], 0
    for item in items:
        waiting.append(item)
        weight += weigh(item)
        if weight >= enough:
            yield waiting
            waiting, weight = [], 0
    if waiting:
        yield waiting


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The raw bytes of each list."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Non-negative integers in the smallest unsigned type that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)


def compress(columns: Sequence[np.ndarray]) -> bytes:
    """Equally long unsigned columns, compressed byte plane by byte plane so that small values cost little."""
    stream = zstandard.ZstdCompressor(1).compressobj(
        sum(column.nbytes for column in columns)
    )
    parts = [bytes([len(columns), *(column.itemsize for column in columns)])]
    for column in columns:
        for plane in column.view(np.uint8).reshape(-1, column.itemsize).T:
            parts += [
                stream.compress(plane.copy()),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*parts, stream.flush()])


def decompress(block: bytes) -> list[np.ndarray]:
    widths = block[1 : 1 + block[0]]
    planes = iter(
        np.frombuffer(zstandard.decompress(block[1 + block[0] :]), np.uint8).reshape(
            sum(widths), -1
        )
    )
    return [
        np.stack([next(planes) for _ in range(width)], axis=1).view(f"u{width}")[:, 0]
        for width in widths
    ]
