"""A read-only lookup table of sorted 64-bit hashes, range-partitioned into files that workers memory-map.

Each file holds a header of three 64-bit integers (entry count, distinct value row count, bytes per code), the sorted
hashes, the distinct value rows as doubles, and a dictionary code per hash that points to its row.
"""

from dataclasses import dataclass
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from paysieve.llm import arrays

# Well below the Linux per-process limit on memory mappings, even with several tables open.
_MAX_MAPPED_FILES = 8192


@dataclass(frozen=True)
class ShardedHashTable:
    """Metadata for a table in folder `name`, with `width` values per hash and a file per shard not in `empty`."""

    name: str
    shards: int
    empty: list[int]
    width: int


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Assign each hash to one of `num_buckets` equal-width hash ranges."""
    return ((hashes >> 32) * num_buckets >> 32).view(np.int64)


def write_shard(
    folder: str, shard: int, hashes: np.ndarray, codes: np.ndarray, values: np.ndarray
) -> None:
    """Write sorted `hashes` with the rows `values[codes]`. The write is atomic, so task retries are safe."""
    fs, path = FileSystem.from_uri(f"{folder}/{shard}")
    temp_path = f"{path}.{uuid4().hex}.draft"
    codes = arrays.downcast_unsigned(codes)
    with fs.open_output_stream(temp_path) as file:
        for section in (
            np.array([len(hashes), len(values), codes.itemsize]),
            hashes,
            values.astype(float).ravel(),
            codes,
        ):
            file.write(section)
    fs.move(temp_path, path)


class HashTableReader:
    """Looks up hashes in a local or mounted `folder`. Workers on the same machine share the mapped pages."""

    def __init__(self, folder: str, table: ShardedHashTable):
        self._folder = folder
        self._table = table
        self._empty = set(table.empty)
        self._mapped: dict[int, tuple[np.ndarray, ...]] = {}

    def _shard(self, shard: int) -> tuple[np.ndarray, ...]:
        if shard not in self._mapped:
            if len(self._mapped) >= _MAX_MAPPED_FILES:
                self._mapped.popitem()
            with pa.memory_map(f"{self._folder}/{shard}") as file:
                buffer = file.read_buffer()
            num_entries, num_rows, code_bytes = header = np.frombuffer(
                buffer, np.int64, 3
            )
            hashes = np.frombuffer(buffer, np.uint64, num_entries, header.nbytes)
            values = np.frombuffer(
                buffer,
                float,
                num_rows * self._table.width,
                header.nbytes + hashes.nbytes,
            )
            codes = np.frombuffer(
                buffer,
                f"u{code_bytes}",
                num_entries,
                header.nbytes + hashes.nbytes + values.nbytes,
            )
            self._mapped[shard] = hashes, codes, values.reshape(num_rows, -1)
        return self._mapped[shard]

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return a row of values for each hash in `keys`, or zeros if the hash is not in the table."""
        order = arrays.stable_argsort(keys)
        sorted_keys = keys[order]
        is_run_start = arrays.run_starts(sorted_keys)
        unique_keys = sorted_keys[is_run_start]
        shards = hash_to_bucket(unique_keys, self._table.shards)
        rows = np.zeros((len(unique_keys), self._table.width))
        for start, end in pairwise(arrays.run_offsets(shards).tolist()):
            if (shard := int(shards[start])) not in self._empty:
                hashes, codes, values = self._shard(shard)
                idx = np.minimum(
                    hashes.searchsorted(unique_keys[start:end]), len(hashes) - 1
                )
                rows[start:end] = (
                    values.take(codes[idx], axis=0)
                    * (hashes[idx] == unique_keys[start:end])[:, None]
                )
        inverse_indices = np.empty_like(order)
        inverse_indices[order] = np.cumsum(is_run_start) - 1
        return rows.take(inverse_indices, axis=0)
