"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) for the buckets within a single task.

Multikey quicksort orders suffixes by their leading bytes. It is slow on long common prefixes, so
groups still tied at `SHALLOW_DEPTH` are sorted with blind tries, which test one bit per branch and
compare a suffix with only one leaf. Both phases are vectorized across groups, so each NumPy call
processes many groups at once.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from closeline.llm.arrays import lengths_to_offsets

SHALLOW_DEPTH = 16
KEY_BYTES = 8
SCAN_BYTES = 128

_LEADING_ZEROS = np.array([8 - value.bit_length() for value in range(256)])


def compute_suffix_ranks(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, depths: np.ndarray
) -> np.ndarray:
    """Return the suffix array rank of each suffix of `data`. Tied suffixes share the minimum rank.

    `starts` holds the suffix offsets grouped by bucket, and `sizes` the bucket sizes. Bucket order is preserved.
    Suffixes in bucket `i` are compared on their first `depths[i]` bytes, which must lie within `data`.
    """
    data = np.concatenate([data, np.zeros(SCAN_BYTES, np.uint8)])
    ranks = _multikey_quicksort(data, starts, sizes, np.minimum(depths, SHALLOW_DEPTH))
    suffix_depths = np.repeat(depths, sizes)
    unresolved = np.flatnonzero(is_tied(ranks) & (suffix_depths > SHALLOW_DEPTH))
    if len(unresolved):
        ranks[unresolved] += BlindTries(
            data, starts[unresolved], suffix_depths[unresolved], ranks[unresolved]
        ).ranks()
    return ranks


def is_tied(ranks: np.ndarray) -> np.ndarray:
    return np.bincount(ranks)[ranks] > 1


def _multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, depths: np.ndarray
) -> np.ndarray:
    """Rank suffixes by three-way partitioning on 8-byte keys. Only the equal partition advances to the next key."""
    keys_by_offset = np.ndarray(
        len(data) - KEY_BYTES + 1, ">u8", data, strides=(1,)
    ).astype(np.uint64)
    rng = np.random.default_rng(0)
    ranks = np.zeros(len(starts), np.int64)
    suffixes = np.arange(len(starts))
    base_ranks = lengths_to_offsets(sizes)[:-1]
    n_compared = np.zeros(len(sizes), np.int64)
    while True:
        group_done = (sizes < 2) | (n_compared >= depths)
        suffix_done = np.repeat(group_done, sizes)
        ranks[suffixes[suffix_done]] = np.repeat(
            base_ranks[group_done], sizes[group_done]
        )
        suffixes = suffixes[~suffix_done]
        active = np.flatnonzero(~group_done)
        if len(suffixes) == 0:
            return ranks
        base_ranks = base_ranks[active]
        sizes = sizes[active]
        n_compared = n_compared[active]
        depths = depths[active]

        group = np.repeat(np.arange(len(sizes)), sizes)
        keys = keys_by_offset[starts[suffixes] + n_compared[group]]
        if (excess_bytes := np.maximum(n_compared + KEY_BYTES - depths, 0)).any():
            keys >>= (8 * excess_bytes).astype(np.uint64)[group]
        pivot = keys[
            lengths_to_offsets(sizes)[:-1] + (rng.random() * sizes).astype(np.int64)
        ][group]
        partition = (keys >= pivot).view(np.uint8) + (keys > pivot).view(np.uint8)

        suffixes = suffixes[np.argsort(partition, kind="stable")]
        n_less, n_equal, n_greater = (
            np.bincount(3 * group + partition, minlength=3 * len(sizes))
            .reshape(-1, 3)
            .T
        )
        base_ranks = np.concatenate(
            [base_ranks, base_ranks + n_less, base_ranks + n_less + n_equal]
        )
        sizes = np.concatenate([n_less, n_equal, n_greater])
        n_compared = np.concatenate([n_compared, n_compared + KEY_BYTES, n_compared])
        depths = np.tile(depths, 3)


class BlindTries:
    """One binary Patricia trie per group. Each node stores only the position of the bit it tests, not the text.

    Inserting suffix `i` creates leaf `~i` and node `i`, whose child edges are `edges[2 * i]` and
    `edges[2 * i + 1]`. Root edges are stored after the child edges.
    """

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        depths: np.ndarray,
        groups: np.ndarray,
    ):
        self.data = data
        self.starts = starts
        self.depths = depths
        suffixes = np.arange(len(starts))
        self.leaf_of = suffixes.copy()
        self.tested_bit = np.zeros(len(starts), np.int64)
        root_edges = 2 * len(starts) + groups
        self.edges = np.zeros(root_edges.max() + 1, np.int64)
        self.edges[root_edges] = ~suffixes
        is_first = self.edges[root_edges] == ~suffixes
        self.roots = root_edges[is_first]
        self._insert(suffixes[~is_first], root_edges[~is_first])

    def ranks(self) -> np.ndarray:
        """Return each suffix's rank within its group: the number of suffixes in leaves to the left of its own."""
        n_suffixes = len(self.starts)
        levels, frontier = [], self.edges[self.roots]
        while len(nodes := frontier[frontier >= 0]):
            left = self.edges[2 * nodes]
            right = self.edges[2 * nodes + 1]
            levels.append((nodes, left, right))
            frontier = np.concatenate([left, right])
        # Both arrays index internal nodes from the front and leaves, by their negative IDs, from the back.
        subtree_sizes = np.zeros(2 * n_suffixes, np.int64)
        base_ranks = np.zeros(2 * n_suffixes, np.int64)
        subtree_sizes[n_suffixes:] = np.bincount(self.leaf_of, minlength=n_suffixes)[
            ::-1
        ]
        for nodes, left, right in reversed(levels):
            subtree_sizes[nodes] = subtree_sizes[left] + subtree_sizes[right]
        for nodes, left, right in levels:
            base_ranks[left] = base_ranks[nodes]
            base_ranks[right] = base_ranks[nodes] + subtree_sizes[left]
        return base_ranks[~self.leaf_of]

    def _insert(self, suffixes: np.ndarray, edge: np.ndarray) -> None:
        lcp = np.full(len(suffixes), SHALLOW_DEPTH)
        while len(suffixes):
            # A blind descent reaches a leaf that shares the longest common prefix (LCP) with the suffix.
            nearest = ~self.edges[
                self._descend(suffixes, edge, 8 * self.depths[suffixes])
            ]
            lcp = self._common_prefix(suffixes, nearest, lcp)
            differs = lcp < self.depths[suffixes]
            self.leaf_of[suffixes[~differs]] = nearest[~differs]
            suffixes = suffixes[differs]
            nearest = nearest[differs]
            edge = edge[differs]
            lcp = lcp[differs]

            diff_bits = (
                self.data[self.starts[suffixes] + lcp]
                ^ self.data[self.starts[nearest] + lcp]
            )
            bit = 8 * lcp + _LEADING_ZEROS[diff_bits]
            edge = self._descend(suffixes, edge, bit)
            # Only one suffix can split an edge per pass; the others resume from that edge in the next pass.
            _, first = np.unique(edge, return_index=True)
            self._split(edge[first], suffixes[first], bit[first])
            suffixes = np.delete(suffixes, first)
            edge = np.delete(edge, first)
            lcp = np.delete(lcp, first)

    def _split(self, edge: np.ndarray, suffixes: np.ndarray, bit: np.ndarray) -> None:
        side = self._bit(suffixes, bit)
        self.tested_bit[suffixes] = bit
        self.edges[2 * suffixes + side] = ~suffixes
        self.edges[2 * suffixes + 1 - side] = self.edges[edge]
        self.edges[edge] = suffixes

    def _descend(
        self, suffixes: np.ndarray, edge: np.ndarray, stop_bit: np.ndarray
    ) -> np.ndarray:
        """Return the first edge on each suffix's path that leads to a leaf or a node testing `stop_bit` or later."""
        edge = edge.copy()
        active = np.arange(len(suffixes))
        while len(active):
            node = self.edges[edge[active]]
            can_descend = (node >= 0) & (self.tested_bit[node] < stop_bit[active])
            active = active[can_descend]
            node = node[can_descend]
            edge[active] = 2 * node + self._bit(suffixes[active], self.tested_bit[node])
        return edge

    def _bit(self, suffixes: np.ndarray, position: np.ndarray) -> np.ndarray:
        return (
            self.data[self.starts[suffixes] + (position >> 3)] >> (7 - (position & 7))
        ) & 1

    def _common_prefix(
        self, suffixes: np.ndarray, others: np.ndarray, known_lcp: np.ndarray
    ) -> np.ndarray:
        """Return each pair's common prefix length in bytes, scanning from `known_lcp`. Ties return at least their depth."""
        windows = sliding_window_view(self.data, SCAN_BYTES)
        lcp = known_lcp.copy()
        active = np.arange(len(suffixes))
        while len(active):
            suffix = suffixes[active]
            other = others[active]
            offset = lcp[active]
            mismatches = (
                windows[self.starts[suffix] + offset]
                != windows[self.starts[other] + offset]
            )
            first_mismatch = mismatches.argmax(axis=1)
            has_mismatch = mismatches[np.arange(len(active)), first_mismatch]
            lcp[active] = offset + np.where(has_mismatch, first_mismatch, SCAN_BYTES)
            active = active[~has_mismatch & (lcp[active] < self.depths[suffix])]
        return lcp
