"""Vectorised tree ensemble scoring using bitmasks instead of tree traversal.

Each leaf is one bit. At every split on a feature, that feature's value eliminates the leaves in the
branch not taken, and a lookup table returns the resulting mask for all trees at once. ANDing the
masks of all features leaves exactly one bit per tree (based on QuickScorer, Lucchese et al., 2015).
Each mask depends on a single feature, so rescoring with one input changed reuses all other masks.
"""

import functools
import itertools
import operator
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from pedalcast.functions.arrays import take_unchecked

TREES_PER_TABLE = 128


class Split(NamedTuple):
    """A split node. Values at or below the threshold go left."""

    feature: int
    threshold: float
    missing_left: bool


# Maps node ID to a split or a leaf value. A missing node is treated as a leaf with value 0.
Tree = Mapping[int, Split | float]


class LeafMasks:
    """Bitmask lookup tables for a batch of trees. Each tree occupies one or more whole words."""

    def __init__(self, trees: Sequence[Tree]):
        layouts = [_build_leaf_layout(tree) for tree in trees]
        max_leaves = max(len(leaves) for leaves, _ in layouts)
        word_bits = next((width for width in (16, 32) if max_leaves <= width), 64)
        self.word_type = np.dtype(f"<u{word_bits // 8}")
        self.words_per_tree = -(-max_leaves // word_bits)
        self.n_words = len(trees) * self.words_per_tree
        # A word with no bits set indexes the extra trailing slot, whose value is 0.
        self.values = np.zeros((self.n_words, word_bits + 1))
        self.first_value = np.arange(self.n_words) * (word_bits + 1)
        self.all_leaves = np.hstack(
            [self._words(2 ** len(leaves) - 1) for leaves, _ in layouts]
        )
        splits_by_feature = defaultdict(list)
        for first_word, (leaves, splits) in zip(
            itertools.count(0, self.words_per_tree), layouts
        ):
            word, bit = np.divmod(np.arange(len(leaves)), word_bits)
            self.values[first_word + word, bit] = leaves
            for split, left, right in splits:
                splits_by_feature[split.feature].append(
                    (first_word, split, left, right)
                )
        self.tables = {
            feature: self._table(splits)
            for feature, splits in splits_by_feature.items()
        }

    def masks(self, values: np.ndarray) -> dict[int, np.ndarray]:
        """Return each row's mask of reachable leaves for every feature the trees use."""
        return {
            feature: take_unchecked(table, thresholds.searchsorted(values[:, feature]))
            for feature, (thresholds, table) in self.tables.items()
        }

    def combine(self, masks: Iterable[np.ndarray], n_rows: int) -> np.ndarray:
        """AND the masks together to get the leaves reachable under all of them."""
        return functools.reduce(
            operator.iand, masks, np.tile(self.all_leaves, (n_rows, 1))
        )

    def word_values(
        self, leaf_mask: np.ndarray, word_indices: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return the leaf value for the single set bit in each word, or 0 if no bit is set."""
        return take_unchecked(
            self.values.ravel(),
            self.first_value[word_indices] + np.bitwise_count(leaf_mask - 1),
        )

    def tree_values(self, values: np.ndarray) -> np.ndarray:
        """Return each row's leaf value in each tree."""
        by_word = self.word_values(
            self.combine(self.masks(values).values(), len(values))
        )
        return sum(
            by_word[:, k :: self.words_per_tree] for k in range(self.words_per_tree)
        )

    def swapped_scores(
        self, original: np.ndarray, donor: np.ndarray, swaps: Sequence[Sequence[int]]
    ) -> np.ndarray:
        """Return each row's score over these trees for each feature swap. Most leaf assignments
        are unaffected by a swap, so only those that change are looked up."""
        original_masks = self.masks(original)
        donor_masks = self.masks(donor)
        base_mask = self.combine(original_masks.values(), len(original))
        base_values = self.word_values(base_mask)
        scores = np.tile(base_values.sum(axis=1), (len(swaps), 1))
        active_swaps = {
            index: original_masks.keys() & swap for index, swap in enumerate(swaps)
        }
        active_swaps = [(index, swap) for index, swap in active_swaps.items() if swap]
        for index, swap, fixed_mask in _iter_leave_one_out_masks(
            active_swaps, original_masks, self.all_leaves
        ):
            swapped_mask = functools.reduce(
                operator.and_, [donor_masks[k] for k in swap], fixed_mask
            ).ravel()
            changed = np.flatnonzero(swapped_mask != base_mask.ravel())
            row_indices = changed // self.n_words
            deltas = self.word_values(
                take_unchecked(swapped_mask, changed),
                changed - row_indices * self.n_words,
            )
            deltas -= take_unchecked(base_values.ravel(), changed)
            scores[index] += np.bincount(row_indices, deltas, len(original))
        return scores

    def _table(
        self, splits: list[tuple[int, Split, int, int]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build one feature's thresholds and mask table. The table has one row per threshold
        interval and a final row for NaN, which sorts after infinity."""
        thresholds = np.unique(
            [*[split.threshold for _, split, _, _ in splits], np.inf]
        )
        table = self.combine((), len(thresholds) + 1)
        for first_word, split, left, right in splits:
            left_mask = ~self._words(right)
            right_mask = ~self._words(left)
            words = table[:, first_word : first_word + self.words_per_tree]
            right_start = thresholds.searchsorted(split.threshold) + 1
            words[:right_start] &= left_mask
            words[right_start:-1] &= right_mask
            words[-1] &= left_mask if split.missing_left else right_mask
        return thresholds, table

    def _words(self, leaf_bits: int) -> np.ndarray:
        n_bytes = self.words_per_tree * self.word_type.itemsize
        return np.frombuffer(leaf_bits.to_bytes(n_bytes, "little"), self.word_type)


class TreeScorer:
    """Computes log-scale scores for an ensemble. Rows are feature arrays, with NaN for missing."""

    def __init__(self, trees: Iterable[Tree]):
        self.parts = [
            LeafMasks(batch) for batch in itertools.batched(trees, TREES_PER_TABLE)
        ]

    def scores(self, values: np.ndarray) -> np.ndarray:
        """Return each row's score summed over all trees."""
        partial_scores = (part.tree_values(values).sum(axis=1) for part in self.parts)
        return sum(partial_scores, np.zeros(len(values)))

    def staged_scores(self, values: np.ndarray) -> np.ndarray:
        """Return each row's cumulative score after each tree."""
        by_tree = [part.tree_values(values) for part in self.parts]
        return np.hstack([np.empty((len(values), 0)), *by_tree]).cumsum(axis=1)

    def swapped_scores(
        self, original: np.ndarray, donor: np.ndarray, swaps: Sequence[Sequence[int]]
    ) -> np.ndarray:
        """Return each row's score for each swap, a set of features replaced with donor values."""
        partial_scores = (
            part.swapped_scores(original, donor, swaps).T for part in self.parts
        )
        return sum(partial_scores, np.zeros((len(original), len(swaps))))

    def scores_along(
        self, values: np.ndarray, curves: Sequence[tuple[Sequence[int], np.ndarray]]
    ) -> list[np.ndarray]:
        """Return each row's score at every grid point of each curve. A curve consists of the
        feature indices to override and one feature row per grid point.

        Only trees with a threshold between consecutive points are re-evaluated.
        """
        curve_deltas = [np.zeros((len(points), len(values))) for _, points in curves]
        for part in self.parts:
            row_masks = part.masks(values)
            for (overridden, points), deltas in zip(curves, curve_deltas, strict=True):
                fixed_mask = part.combine(
                    [row_masks[k] for k in row_masks if k not in overridden],
                    len(values),
                )
                point_masks = [
                    mask for k, mask in part.masks(points).items() if k in overridden
                ]
                point_masks = part.combine(point_masks, len(points))
                for leaf_values, reachable, masks in zip(
                    part.values, fixed_mask.T.copy(), point_masks.T
                ):
                    previous = 0.0
                    for point in [0, *np.flatnonzero(masks[1:] != masks[:-1]) + 1]:
                        current = take_unchecked(
                            leaf_values,
                            np.bitwise_count((reachable & masks[point]) - 1),
                        )
                        deltas[point] += current - previous
                        previous = current
        return [deltas.cumsum(axis=0) for deltas in curve_deltas]


def _iter_leave_one_out_masks(
    swaps: Sequence[tuple[int, set[int]]],
    masks: Mapping[int, np.ndarray],
    fixed_mask: np.ndarray,
) -> Iterator[tuple[int, set[int], np.ndarray]]:
    """Yield each indexed swap with the AND of ``fixed_mask`` and the masks of unswapped features.
    Recursively bisecting the swaps lets them share most of the computation."""
    swap_masks = {feature: masks[feature] for _, swap in swaps for feature in swap}
    fixed_mask = functools.reduce(
        operator.and_, [masks[k] for k in masks if k not in swap_masks], fixed_mask
    )
    if mid := len(swaps) // 2:
        yield from _iter_leave_one_out_masks(swaps[:mid], swap_masks, fixed_mask)
        yield from _iter_leave_one_out_masks(swaps[mid:], swap_masks, fixed_mask)
    elif swaps:
        yield *swaps[0], fixed_mask


def _build_leaf_layout(tree: Tree) -> tuple[list[float], list[tuple[Split, int, int]]]:
    """Return the reachable leaf values, and each split with its left and right leaf bitmasks."""
    leaves, splits = [], []

    def visit_subtree(node_id: int) -> int:
        node = tree.get(node_id, 0.0)
        if not isinstance(node, Split):
            leaves.append(node)
            return 1 << (len(leaves) - 1)
        left = visit_subtree(2 * node_id)
        right = visit_subtree(2 * node_id + 1)
        splits.append((node, left, right))
        return left | right

    visit_subtree(1)
    return leaves, splits
