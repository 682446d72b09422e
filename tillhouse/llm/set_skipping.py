"""Jaccard similarity join within one tile, using set relations (Wang, Qin, Lin, Zhang, Chang, 2017).

All sets use the same token order, rarest first. Similar sets must share a token in their
*prefixes*, and the number of tokens after their first common token in each set bounds the overlap.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from tillhouse.llm import arrays


def compute_prefix_lengths(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the prefix length each set needs to guarantee a shared token with any similar set."""
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    return np.minimum(sizes, sizes - min_overlap + 1)


def required_overlap(
    size: int, other_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the minimum overlap for sets of these sizes to meet the Jaccard threshold."""
    numerator = threshold.numerator
    denominator = threshold.numerator + threshold.denominator
    return -(-(size + other_sizes) * numerator // denominator)


class Prefixes:
    """The trailing tokens of each set's prefix. Earlier tokens are unique to their set."""

    def __init__(
        self,
        tokens: np.ndarray,
        bounds: np.ndarray,
        sizes: np.ndarray,
        threshold: Fraction,
    ):
        self.tokens = np.unique(tokens, return_inverse=True)[1]
        self.bounds = bounds
        self.sizes = sizes
        self.threshold = threshold
        self.members = arrays.parent_indices(bounds)
        token_counts = np.diff(bounds)
        self.positions = arrays.concat_ranges(
            compute_prefix_lengths(sizes, threshold) - token_counts, token_counts
        )


class SkippingIndex:
    """Inverted index of prefix tokens, split into blocks by set size and sorted by position.

    The length filter skips whole blocks. Once an entry fails the position filter, the rest of its
    block must fail too and is skipped without being read.
    """

    def __init__(self, prefixes: Prefixes, is_indexed: np.ndarray):
        self._prefixes = prefixes
        self._span = int(prefixes.sizes.max()) + 1
        entries = np.flatnonzero(is_indexed[prefixes.members])
        set_ids = prefixes.members[entries]
        positions = prefixes.positions[entries]
        block_keys = prefixes.tokens[entries] * self._span + prefixes.sizes[set_ids]
        order = np.lexsort((positions, block_keys))
        self._members = set_ids[order]
        self._block_bounds = arrays.run_offsets(block_keys[order])
        self._block_keys = block_keys[order[self._block_bounds[:-1]]]
        self._entry_keys = (
            arrays.parent_indices(self._block_bounds) * self._span + positions[order]
        )

    def probe(self, set_id: int, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sets that pass the filters and the first of `entries` that matches each."""
        prefixes, stride = self._prefixes, self._span
        size = prefixes.sizes[set_id]
        threshold = prefixes.threshold
        min_size = -(-size * threshold.numerator // threshold.denominator)
        overlap_denominator = threshold.numerator + threshold.denominator
        max_sizes = (
            size - prefixes.positions[entries]
        ) * overlap_denominator // threshold.numerator - size
        base_keys = prefixes.tokens[entries] * stride
        low = np.searchsorted(self._block_keys, base_keys + min_size)
        high = np.searchsorted(
            self._block_keys, base_keys + np.minimum(max_sizes, stride - 1), "right"
        )
        block_counts = np.maximum(high - low, 0)
        blocks = arrays.concat_ranges(low, block_counts)

        sizes = self._block_keys[blocks] % stride
        max_positions = sizes - required_overlap(size, sizes, threshold)
        starts = self._block_bounds[blocks]
        match_counts = (
            np.searchsorted(self._entry_keys, blocks * stride + max_positions, "right")
            - starts
        )
        matched_sets = self._members[arrays.concat_ranges(starts, match_counts)]
        first_entry = np.full(len(prefixes.sizes), len(prefixes.tokens))
        np.minimum.at(
            first_entry,
            matched_sets,
            np.repeat(np.repeat(entries, block_counts), match_counts),
        )
        candidates = np.flatnonzero(first_entry < len(prefixes.tokens))
        return candidates, first_entry[candidates]


class OverlapCache:
    """Incrementally computed overlaps between successive probe sets and their candidates.

    If a set is close to the previous one, the cached overlaps are updated from the posting lists of
    the few added and removed tokens. Only uncached candidates need a full comparison.
    """

    def __init__(self, tokens: np.ndarray, bounds: np.ndarray):
        unique_tokens, self._tokens = np.unique(tokens, return_inverse=True)
        self._bounds = bounds
        self._sizes = np.diff(bounds)
        self._holders = arrays.parent_indices(bounds)[np.argsort(self._tokens)]
        self._holder_counts = np.bincount(self._tokens)
        self._holder_starts = arrays.lengths_to_offsets(self._holder_counts)
        self._current = self._tokens[:0]
        self._in_current = np.zeros(len(unique_tokens), bool)
        self._overlap = np.zeros(len(self._sizes), np.int64)
        self._known = np.zeros(len(self._sizes), bool)
        self.full_comparisons = 0

    def _holdings(self, tokens: np.ndarray) -> np.ndarray:
        posting_indices = arrays.concat_ranges(
            self._holder_starts[tokens], self._holder_counts[tokens]
        )
        return np.bincount(self._holders[posting_indices], minlength=len(self._sizes))

    def overlaps(self, set_id: int, candidates: np.ndarray) -> np.ndarray:
        """Return the number of tokens the set shares with each candidate."""
        tokens = self._tokens[self._bounds[set_id] : self._bounds[set_id + 1]]
        added = tokens[~self._in_current[tokens]]
        self._in_current[self._current] = False
        self._in_current[tokens] = True
        removed = self._current[~self._in_current[self._current]]
        self._current = tokens
        if 2 * (len(added) + len(removed)) <= len(tokens):
            self._overlap += self._holdings(added) - self._holdings(removed)
        else:
            self._known[:] = False

        uncached = candidates[~self._known[candidates]]
        sizes = self._sizes[uncached]
        is_shared = self._in_current[
            self._tokens[arrays.concat_ranges(self._bounds[uncached], sizes)]
        ]
        self._overlap[uncached] = arrays.segment_sums(
            is_shared, arrays.lengths_to_offsets(sizes)
        )
        self._known[uncached] = True
        self.full_comparisons += len(uncached)
        return self._overlap[candidates]


def find_similar_sets(
    overlap_cache: OverlapCache,
    prefixes: Prefixes,
    is_owned: np.ndarray,
    is_probe: np.ndarray,
    is_indexed: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe set that has matches, along with the indexed sets similar to it.

    Each pair is emitted once, and only if its first common token is flagged in `is_owned`.
    """
    index = SkippingIndex(prefixes, is_indexed)
    # Sets with the same last prefix token tend to be similar; probe them in a row for cache reuse.
    order = np.lexsort((prefixes.sizes, prefixes.tokens[prefixes.bounds[1:] - 1]))
    is_pending = is_probe.copy()
    for set_id in order[is_probe[order]].tolist():
        start, end = prefixes.bounds[set_id : set_id + 2]
        entries = np.arange(start, start + np.flatnonzero(is_owned[start:end])[-1] + 1)
        candidates, first_entry = index.probe(set_id, entries)
        candidates = candidates[is_owned[first_entry] & ~is_pending[candidates]]
        is_pending[set_id] = False
        if len(candidates):
            size = prefixes.sizes[set_id]
            candidate_sizes = prefixes.sizes[candidates]
            min_overlap = required_overlap(size, candidate_sizes, prefixes.threshold)
            matches = candidates[
                overlap_cache.overlaps(set_id, candidates) >= min_overlap
            ]
            if len(matches):
                yield set_id, matches
