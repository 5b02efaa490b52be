"""Vectorized word splitting, line splitting and character classification on batches of UTF-8 text.

Words and n-grams are represented by 64-bit hashes that are stable across batches.
"""

import string
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from paysieve.llm import arrays

# Small enough for the arrays derived from a chunk to fit in the CPU cache.
CHUNK_BYTES = 1 << 20

_WHITESPACE = string.whitespace.encode()
# Lookup tables for word bytes: everything except ASCII whitespace, or everything except non-alphanumeric ASCII.
NOT_WHITESPACE = bytes(byte not in _WHITESPACE for byte in range(256))
ALPHANUMERIC = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))

# Non-ASCII characters are grouped into script ranges by their UTF-8 lead byte. Continuation bytes have no class.
CHARACTER_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": _WHITESPACE,
    "stop": b".,;:",
    "emphasis": b"!?",
    "symbol": b"#*$%&|<>",
    "other_punctuation": b"\"'()+-/=@[\\]^_`{}~",
    "control": bytes([*range(0x09), *range(0x0E, 0x20), 0x7F]),
    "latin": bytes(range(0xC0, 0xCE)),
    "other_alphabet": bytes(range(0xCE, 0xE2)),
    "typographic": bytes([0xE2]),
    "east_asian": bytes(range(0xE3, 0xF0)),
    "supplementary": bytes(range(0xF0, 0x100)),
}
CLASS_INDEX = {name: index for index, name in enumerate(CHARACTER_CLASSES)}
_CLASS_OF_BYTE = bytes(
    next(
        (
            CLASS_INDEX[name]
            for name, members in CHARACTER_CLASSES.items()
            if byte in members
        ),
        len(CLASS_INDEX),
    )
    for byte in range(256)
)

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_SPAN_BYTES = 32


def chunk_slices(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices that each cover about `chunk_bytes` bytes, without splitting a text."""
    return arrays.slice_by_weight(
        pc.binary_length(column).fill_null(0).to_numpy() + 1, chunk_bytes
    )


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded at the end."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


class TextBatch:
    """A batch of newline-terminated texts in a single buffer. Nulls are treated as empty strings."""

    def __init__(self, column: pa.Array):
        encoded = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
        self.data = b"\n".join([*encoded, b""])
        self.offsets = arrays.lengths_to_offsets(
            np.fromiter(map(len, encoded), np.int64) + 1
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (
            self.data[start : end - 1] for start, end in pairwise(self.offsets.tolist())
        )

    def words(
        self, word_bytes: bytes = NOT_WHITESPACE, *, lower: bool = False
    ) -> "Units":
        """Split the texts into maximal runs of `word_bytes`. If `lower` is set, lowercase ASCII letters."""
        bounds = np.flatnonzero(
            np.diff(np.frombuffer(self.data.translate(word_bytes), bool), prepend=False)
        )
        return Units(
            self.data.lower() if lower else self.data,
            bounds[::2].copy(),
            bounds[1::2].copy(),
            self.offsets,
        )

    def lines(self) -> "Units":
        """Split the texts on newlines. Every text has at least one line."""
        bounds = np.append(
            -1, np.flatnonzero(np.frombuffer(self.data, np.uint8) == ord("\n"))
        )
        return Units(self.data, bounds[:-1] + 1, bounds[1:], self.offsets)

    def class_counts(self, offsets: np.ndarray) -> np.ndarray:
        """Count characters per class in the texts or lines at these byte offsets, excluding the terminating newlines."""
        width = len(CLASS_INDEX) + 1
        num_spans = len(offsets) - 1
        bin_indices = np.repeat(np.arange(num_spans) * width, np.diff(offsets))
        bin_indices += np.frombuffer(self.data.translate(_CLASS_OF_BYTE), np.uint8)
        counts = np.bincount(bin_indices, minlength=num_spans * width).reshape(
            num_spans, width
        )[:, :-1]
        counts[:, CLASS_INDEX["space"]] -= 1
        return counts


class Units:
    """The words or lines of a text batch, stored as byte spans. `offsets` delimits the units of each text."""

    def __init__(
        self,
        data: bytes,
        starts: np.ndarray,
        ends: np.ndarray,
        text_offsets: np.ndarray,
    ):
        self.data = data
        self.starts = starts
        self.ends = ends
        self.offsets = np.searchsorted(starts, text_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def spelled(self, indices: np.ndarray) -> list[bytes]:
        spans = zip(
            self.starts[indices].tolist(), self.ends[indices].tolist(), strict=True
        )
        return [self.data[start:end] for start, end in spans]

    @cached_property
    def owners(self) -> np.ndarray:
        return arrays.parent_indices(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        blocks = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        hashes = (
            blocks[self.starts] & _LOW_BYTES[np.minimum(lengths, 8)]
        ) * arrays.ODD_MULTIPLIER
        hashes += lengths.view(np.uint64)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_SPAN_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            next_block = (
                blocks[self.starts[pending] + offset]
                & _LOW_BYTES[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = arrays.mix64(hashes[pending]) + next_block
            pending = pending[remaining_bytes > 8]
        hashes[pending] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.spelled(pending)), np.uint64
        )
        return arrays.mix64(hashes)

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        base = int(arrays.ODD_MULTIPLIER)
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(
            self.hashes * np.cumprod(np.full(len(self), base, np.uint64)),
            out=prefix_sums[1:],
        )
        return prefix_sums, np.cumprod(
            np.full(len(self) + 1, pow(base, -1, 1 << 64), np.uint64)
        )

    def sequence_hashes(
        self, starts: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Return the rolling hash of each sequence of `lengths` units beginning at the unit indices `starts`."""
        prefix_sums, inverse_powers = self._polynomial
        return arrays.mix64(
            (prefix_sums[starts + lengths] - prefix_sums[starts])
            * inverse_powers[starts]
        )

    def windows(self, size: int) -> np.ndarray:
        """Return the start index of every sliding window of `size` units that fits within a single text."""
        return arrays.concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - size + 1, 0)
        )

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return shingle start indices, lengths and per-text offsets. A text with 1 to `size` units is one shingle."""
        shingle_counts = np.where(
            self.counts > 0, np.maximum(self.counts - size + 1, 1), 0
        )
        lengths = np.repeat(np.minimum(self.counts, size), shingle_counts)
        return (
            arrays.concat_ranges(self.offsets[:-1], shingle_counts),
            lengths,
            arrays.lengths_to_offsets(shingle_counts),
        )

    def seen_before(self) -> np.ndarray:
        """Return a mask of the units that duplicate an earlier unit in the same text."""
        return arrays.duplicate_mask(
            self.hashes + self.owners.view(np.uint64) * arrays.ODD_MULTIPLIER,
            first_included=False,
        )

    def in_repeated_windows(self, size: int) -> np.ndarray:
        """Return a mask of the units covered by a window of `size` units that occurs more than once in the same text."""
        starts = self.windows(size)
        keys = (
            self.sequence_hashes(starts, size)
            + self.owners[starts].view(np.uint64) * arrays.ODD_MULTIPLIER
        )
        repeated_starts = starts[arrays.duplicate_mask(keys, first_included=True)]
        return arrays.span_mask(repeated_starts, repeated_starts + size, len(self))


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[TextBatch, pa.RecordBatch]]:
    """Yield the `text` column in chunks of bounded size, each paired with its source rows."""
    for batch in batches:
        for row_slice in chunk_slices(batch["text"], chunk_bytes):
            yield TextBatch(batch["text"][row_slice]), batch[row_slice]
