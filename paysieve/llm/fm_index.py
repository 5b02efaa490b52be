"""A compressed FM-index over one shard of word sequences (Ferragina and Manzini, 2000).

Queries are vectorized across a batch, with one NumPy operation per step.
"""

import numpy as np

from paysieve.llm import arrays

SEPARATOR = 0


class WaveletTree:
    """A weight-balanced wavelet tree, whose size in bits is close to the entropy of the sequence.

    Symbols must range from 0 to a maximum of at least 1, with no gaps. All nodes share one bit vector.
    """

    def __init__(self, symbols: np.ndarray):
        cum_counts = arrays.lengths_to_offsets(np.bincount(symbols))
        self._depths = np.zeros(len(cum_counts) - 1, np.uint8)
        # Per level: each node's pivot (the smallest symbol on its right), and each child's node index and offset.
        self._levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        low = np.array([0])
        high = np.array([len(cum_counts) - 1])
        bits, num_bits, num_ones = [], 0, 0
        while len(low):
            pivots = np.clip(
                np.searchsorted(cum_counts, (cum_counts[low] + cum_counts[high]) // 2),
                low + 1,
                high - 1,
            )
            is_right = symbols >= np.repeat(
                pivots.astype(symbols.dtype), cum_counts[high] - cum_counts[low]
            )
            zeros_before = (
                num_bits
                - num_ones
                + arrays.lengths_to_offsets(cum_counts[pivots] - cum_counts[low])[:-1]
            )
            ones_before = (
                num_ones
                + arrays.lengths_to_offsets(cum_counts[high] - cum_counts[pivots])[:-1]
            )
            bits.append(is_right)
            num_bits = num_bits + len(is_right)
            num_ones = num_ones + np.count_nonzero(is_right)

            low = np.concatenate([low, pivots])
            high = np.concatenate([pivots, high])
            sizes = cum_counts[high] - cum_counts[low]
            is_internal = high - low > 1
            starts = np.where(
                is_internal,
                num_bits + arrays.lengths_to_offsets(sizes * is_internal)[:-1],
                cum_counts[low],
            )
            self._levels.append(
                (
                    pivots,
                    np.cumsum(is_internal) - 1,
                    starts - np.concatenate([zeros_before, ones_before]),
                )
            )
            self._depths[low[~is_internal]] = len(self._levels)
            symbols = np.concatenate(
                [symbols.compress(~is_right), symbols.compress(is_right)]
            )[np.repeat(is_internal, sizes)]
            low, high = low[is_internal], high[is_internal]
        bits.append(np.zeros(64 - num_bits % 64, bool))
        self._words = np.packbits(np.concatenate(bits), bitorder="little").view("<u8")
        self._ones_through = np.cumsum(np.bitwise_count(self._words), dtype=np.int64)

    @property
    def bits(self) -> int:
        return 64 * len(self._words)

    def _ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        return self._ones_through[word_idx] - np.bitwise_count(
            self._words[word_idx] >> (positions & 63).view(np.uint64)
        )

    def sorted_positions(
        self, symbols: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the LF mapping of each column of `positions`: the count of smaller symbols plus its symbol's rank."""
        # Sort by descending depth so that the active symbols at each level form a prefix.
        order = np.argsort(~self._depths[symbols], kind="stable")
        symbols = symbols[order]
        positions = positions.take(order, axis=1)
        active_counts = (
            len(symbols) - np.cumsum(np.bincount(self._depths[symbols]))[:-1]
        )
        nodes = np.zeros(len(symbols), np.int64)
        for (pivots, child_nodes, child_offsets), num_active in zip(
            self._levels, active_counts, strict=False
        ):
            nodes = nodes[:num_active]
            active_positions = positions[:, :num_active]
            is_right = symbols[:num_active] >= pivots[nodes]
            children = nodes + is_right * len(pivots)
            ones_before = self._ones_before(active_positions)
            active_positions -= ones_before
            active_positions += (
                is_right * (ones_before - active_positions) + child_offsets[children]
            )
            nodes = child_nodes[children]
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return positions.take(inverse_order, axis=1)


def _sort_suffixes(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and longest common prefix (LCP) array up to `depth` symbols, using prefix doubling."""
    size, padding = len(symbols), 2 * depth
    ranks, suffix_array, span = (
        {1: np.append(symbols, np.zeros(padding, symbols.dtype))},
        arrays.stable_argsort(symbols),
        1,
    )
    while span < depth:
        rank_pairs = (
            ranks[span][:size].astype(np.int64) * (size + 1)
            + ranks[span][span : span + size]
        )
        suffix_array, span = arrays.stable_argsort(rank_pairs), 2 * span
        ranks[span] = np.zeros(size + padding, np.int32)
        ranks[span][suffix_array] = np.cumsum(
            arrays.run_starts(rank_pairs[suffix_array]), dtype=np.int32
        )
    lcp = np.zeros(size - 1, np.int64)
    for span in sorted((span for span in ranks if span <= depth), reverse=True):
        lcp += span * (
            ranks[span][suffix_array[:-1] + lcp] == ranks[span][suffix_array[1:] + lcp]
        )
    return suffix_array, np.minimum(lcp, depth)


def _nearest_smaller(values: np.ndarray, direction: int) -> np.ndarray:
    """Locate the nearest smaller value in `direction` for each interior position. Both ends must be the smallest."""
    nearest = np.arange(len(values)) + direction
    pending = np.arange(1, len(values) - 1)
    while len(pending):
        pending = pending.compress(values[nearest[pending]] >= values[pending])
        nearest[pending] = nearest[nearest[pending]]
    return nearest


class FMIndex:
    """An index for finding sequences of up to `depth` symbols and the smallest owner id that contains each one.

    `symbols` holds sequences that each end with `SEPARATOR`, over an alphabet numbered from 1 with no gaps.
    `owners` gives a small non-negative id for each position.
    """

    def __init__(self, symbols: np.ndarray, owners: np.ndarray, depth: int):
        self._size, self._depth = len(symbols), depth
        suffix_array, lcp = _sort_suffixes(symbols, depth)
        self.tree = WaveletTree(symbols[suffix_array - 1])
        self._shared = np.concatenate([[-1], lcp, [-1]]).astype(
            np.min_scalar_type(-depth - 1)
        )
        self._enclosing = np.stack(
            [_nearest_smaller(self._shared, -1), _nearest_smaller(self._shared, 1)]
        )
        # Sparse table for range minimum queries: row k holds the smallest owner in each window of 2 ** k suffixes.
        self._smallest = np.tile(
            arrays.downcast_unsigned(owners)[suffix_array], (self._size.bit_length(), 1)
        )
        for level in range(1, len(self._smallest)):
            half = 1 << (level - 1)
            prev_row = self._smallest[level - 1]
            np.minimum(
                prev_row[:-half], prev_row[half:], out=self._smallest[level, :-half]
            )

    def _smallest_owners(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the smallest owner in each suffix array interval. The result is arbitrary for an empty interval."""
        level = np.frexp(np.maximum(high - low, 1))[1].astype(np.int64) - 1
        flat_indices = np.stack([low, high - (1 << level)]) + level * self._size
        return self._smallest.take(flat_indices, mode="clip").min(axis=0)

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, owner_limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length (up to `depth`) and smallest owner of the longest match starting at each query position.

        Only owners below the query's entry in `owner_limits` count. Pass `SEPARATOR` for a symbol that is not in the
        index. Uses backward search: extend the match one symbol to the left or, if that fails, trim it on the right
        until its suffix array interval widens (Ohlebusch, Gog and Kügel, 2010).
        """
        lengths = np.zeros(len(symbols), np.int64)
        match_owners = np.zeros(len(symbols), np.int64)
        positions, starts = offsets[1:] - 1, offsets[:-1]
        match_len = np.zeros(len(positions), np.int64)
        intervals = np.stack([match_len, match_len + self._size])
        while len(active := np.flatnonzero(positions >= starts)):
            positions = positions[active]
            starts = starts[active]
            owner_limits = owner_limits[active]
            match_len = match_len[active]
            intervals = intervals.take(active, axis=1)
            query_symbols = symbols[positions]
            candidates = self.tree.sorted_positions(query_symbols, intervals)
            owners = self._smallest_owners(*candidates)
            can_extend = (
                (candidates[0] < candidates[1])
                & (owners < owner_limits)
                & (query_symbols != SEPARATOR)
            )
            is_mismatch = ~can_extend & (match_len > 0)
            intervals = np.where(can_extend, candidates, intervals)
            match_len = match_len + can_extend
            lengths[positions], match_owners[positions] = match_len, owners
            positions -= ~is_mismatch

            to_trim = np.flatnonzero(is_mismatch | (match_len == self._depth))
            low, high = intervals.take(to_trim, axis=1)
            boundary = np.where(self._shared[low] >= self._shared[high], low, high)
            match_len[to_trim] = np.where(
                is_mismatch[to_trim], self._shared[boundary], self._depth - 1
            )
            should_widen = self._shared[boundary] == match_len[to_trim]
            intervals[:, to_trim[should_widen]] = self._enclosing.take(
                boundary[should_widen], axis=1
            )
        return lengths, match_owners
