"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) of one bucket of text.

Suffixes are bucketed by their first two bytes and partitioned by multikey quicksort to a shallow
depth. Groups that still share a prefix are sorted with blind tries, which compare each suffix in
full only once. Every step is vectorised across all groups.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm import arrays

SHALLOW_DEPTH = 18
# Larger groups continue with quicksort past the shallow depth, until they split or are all equal.
MAX_TRIE_LEAVES = 32
# Number of bytes that quicksort compares per step.
DIGIT_BYTES = 8

_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])


class _SuffixGroups(NamedTuple):
    """Suffixes stored by group. Each group shares `depth` bytes and starts at output index `first`."""

    suffixes: np.ndarray
    first: np.ndarray
    size: np.ndarray
    depth: np.ndarray

    def members(self, group_mask: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.repeat(group_mask, self.size))

    def only(
        self, group_mask: np.ndarray, member_indices: np.ndarray | None = None
    ) -> Self:
        group_ids = np.flatnonzero(group_mask)
        suffixes = self.suffixes[
            self.members(group_mask) if member_indices is None else member_indices
        ]
        return _SuffixGroups(
            suffixes, self.first[group_ids], self.size[group_ids], self.depth[group_ids]
        )


def sort_suffixes(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes that start at the given offsets by their first `depth` bytes.

    Each suffix must have at least `depth` bytes, and `depth` must be at least 8. Returns the suffix
    array and the bounds of its runs of suffixes that are equal up to that depth.
    """
    suffix_array = np.empty_like(suffixes)
    is_run_start = np.zeros(len(suffixes) + 1, bool)
    is_run_start[-1] = True
    deep_groups = []
    for groups in _multikey_quicksort(data, _bucket_suffixes(data, suffixes), depth):
        is_sorted = (groups.size == 1) | (groups.depth >= depth)
        sorted_groups = groups.only(is_sorted)
        suffix_array[arrays.concat_ranges(sorted_groups.first, sorted_groups.size)] = (
            sorted_groups.suffixes
        )
        is_run_start[sorted_groups.first] = True
        if not is_sorted.all():
            deep_groups.append(groups.only(~is_sorted))
    if deep_groups:
        groups = _SuffixGroups(*map(np.concatenate, zip(*deep_groups)))
        ranks, tie_offsets = _BlindTries(data, groups, depth).ranks()
        run_starts = np.repeat(groups.first, groups.size) + ranks
        suffix_array[run_starts + tie_offsets] = groups.suffixes
        is_run_start[run_starts] = True
    return suffix_array, np.flatnonzero(is_run_start)


def _bucket_suffixes(data: np.ndarray, suffixes: np.ndarray) -> _SuffixGroups:
    bucket_keys = data[suffixes].astype(np.uint16) << 8 | data[suffixes + 1]
    order = np.argsort(bucket_keys, kind="stable")
    bounds = arrays.run_offsets(bucket_keys[order])
    return _SuffixGroups(
        suffixes[order], bounds[:-1], np.diff(bounds), np.full(len(bounds) - 1, 2)
    )


def _multikey_quicksort(
    data: np.ndarray, groups: _SuffixGroups, depth: int
) -> Iterator[_SuffixGroups]:
    """Apply three-way partitioning, yielding groups once they are sorted or ready for a trie."""
    uint64_view = arrays.sliding_uint64_view(data, ">")

    def read_digits(groups: _SuffixGroups) -> np.ndarray:
        # The last digit overlaps bytes already known to be equal, to avoid reading past `depth`.
        offsets = np.repeat(np.minimum(groups.depth, depth - DIGIT_BYTES), groups.size)
        return uint64_view[groups.suffixes + offsets].astype(np.uint64)

    digits = read_digits(groups)
    while len(digits):
        suffixes, first, size, group_depth = groups
        starts = arrays.lengths_to_offsets(size)[:-1]
        a = digits[starts]
        b = digits[starts + size // 2]
        c = digits[starts + size - 1]
        pivots = np.repeat(
            np.maximum(np.minimum(a, b), np.minimum(np.maximum(a, b), c)), size
        )
        below, above = digits < pivots, digits > pivots
        n_below, n_above = (
            np.add.reduceat(mask, starts, dtype=int) for mask in (below, above)
        )
        below, equal, above = map(np.flatnonzero, (below, below == above, above))
        n_equal = size - n_below - n_above
        partitions = (
            _SuffixGroups(suffixes[below], first, n_below, group_depth),
            _SuffixGroups(
                suffixes[equal], first + n_below, n_equal, group_depth + DIGIT_BYTES
            ),
            _SuffixGroups(
                suffixes[above], first + size - n_above, n_above, group_depth
            ),
        )
        digits = np.concatenate(
            [digits[below], read_digits(partitions[1]), digits[above]]
        )
        groups = _SuffixGroups(*map(np.concatenate, zip(*partitions)))

        depth_limit = np.where(
            groups.size > MAX_TRIE_LEAVES, depth, min(depth, SHALLOW_DEPTH)
        )
        is_active = (groups.size > 1) & (groups.depth < depth_limit)
        yield groups.only(~is_active & (groups.size > 0))
        member_indices = groups.members(is_active)
        groups, digits = groups.only(is_active, member_indices), digits[member_indices]


class _BlindTries:
    """One binary trie per group, whose nodes store only the first bit at which their leaves differ.

    With n suffixes, node i is the leaf of suffix i and node n + i is the branch node created by its
    insertion. That node's children are `links[2 * i]` and `links[2 * i + 1]`; the roots come last.
    """

    def __init__(self, data: np.ndarray, groups: _SuffixGroups, depth: int):
        num_suffixes = len(groups.suffixes)
        group_starts = arrays.lengths_to_offsets(groups.size)[:-1]
        self._data = data
        self._suffixes = groups.suffixes
        self._bits = 8 * depth
        self._prefixes = sliding_window_view(data, depth)
        self._roots = 2 * num_suffixes + np.repeat(
            np.arange(len(group_starts)), groups.size
        )
        self._links = np.concatenate(
            [np.zeros(2 * num_suffixes, np.int64), group_starts]
        )
        self._parting_bit = np.full(2 * num_suffixes, self._bits, np.int32)
        self._weight = np.ones(2 * num_suffixes, np.int32)
        self._equal_before = np.zeros(num_suffixes, np.int32)
        for offset in range(1, groups.size.max()):
            self._insert(group_starts[groups.size > offset] + offset)

    def ranks(self) -> tuple[np.ndarray, np.ndarray]:
        """For each suffix, count the smaller suffixes and the preceding equal ones in its group."""
        leaves = np.arange(len(self._suffixes))
        ranks = np.zeros(len(leaves), np.int64)
        for active, _, links in self._descend(leaves, self._roots.copy(), self._bits):
            ranks[active] += (links & 1) * self._weight[self._links[links & ~1]]
        return ranks, self._equal_before

    def _bit(self, leaves: np.ndarray, bit_offsets: np.ndarray) -> np.ndarray:
        return (
            self._data[self._suffixes[leaves] + (bit_offsets >> 3)]
            >> (7 - (bit_offsets & 7))
        ) & 1

    def _descend(
        self, leaves: np.ndarray, links: np.ndarray, bit_limit: np.ndarray | int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Advance `links` in place past all nodes that branch before `bit_limit`.

        Each step yields the active indices into `leaves`, the nodes visited and the links followed.
        """
        active = np.arange(len(leaves))
        bit_limit = np.broadcast_to(bit_limit, len(leaves))
        while len(active):
            nodes = self._links[links[active]]
            advancing = np.flatnonzero(self._parting_bit[nodes] < bit_limit[active])
            active = active[advancing]
            branch_nodes = nodes[advancing]
            direction = self._bit(leaves[active], self._parting_bit[branch_nodes])
            links[active] = child_links = (
                2 * (branch_nodes - len(self._suffixes)) + direction
            )
            yield active, branch_nodes, child_links

    def _insert(self, leaves: np.ndarray) -> None:
        """Insert the given suffixes, at most one per trie."""
        # The leaf that a blind descent reaches shares the longest prefix with the new suffix.
        links = self._roots[leaves]
        for _ in self._descend(leaves, links, self._bits):
            pass
        closest_suffixes = self._suffixes[self._links[links]]
        prefix_xor = (
            self._prefixes[self._suffixes[leaves]] ^ self._prefixes[closest_suffixes]
        )
        mismatch_offsets = (prefix_xor != 0).argmax(axis=1)
        mismatch_xor = prefix_xor[np.arange(len(leaves)), mismatch_offsets]
        branch_bits = np.where(
            mismatch_xor,
            8 * mismatch_offsets + _LEADING_ZEROS[mismatch_xor],
            self._bits,
        )

        links = self._roots[leaves]
        for _, branch_nodes, _ in self._descend(leaves, links, branch_bits):
            self._weight[branch_nodes] += 1
        is_duplicate = mismatch_xor == 0
        existing_leaves = self._links[links[is_duplicate]]
        self._equal_before[leaves[is_duplicate]] = self._weight[existing_leaves]
        self._weight[existing_leaves] += 1

        leaves = leaves[~is_duplicate]
        links = links[~is_duplicate]
        branch_bits = branch_bits[~is_duplicate]
        branch_nodes = leaves + len(self._suffixes)
        siblings = self._links[links]
        direction = self._bit(leaves, branch_bits)
        self._parting_bit[branch_nodes] = branch_bits
        self._weight[branch_nodes] = self._weight[siblings] + 1
        self._links[2 * leaves + direction] = leaves
        self._links[2 * leaves + 1 - direction] = siblings
        self._links[links] = branch_nodes
