"""Shingle sets, bottom-k sketches and pairwise Jaccard comparison within a bounded-size tile."""

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pedalcast.llm.words import TokenizedTexts, iter_text_chunks

_POSTING_LIST_BATCH_SIZE = 2_048


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch settings for near-duplicate detection.

    Two texts are near-duplicates if their sets of ASCII-lowercased ``shingle_words``-word shingles
    have a Jaccard similarity of at least ``percent`` percent. A sketch keeps a set's
    ``sketch_size`` smallest hashes. ``miss_chance`` bounds the false negative rate at the threshold.
    """

    shingle_words: int = 5
    percent: int = 75
    sketch_size: int = 64
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.sketch_size) < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"sizes must be positive and percent from 1 to 100, got {self}"
            )
        if not self.least_estimate:
            raise ValueError(f"the sketch is too small for the threshold: {self}")

    @cached_property
    def least_estimate(self) -> float:
        """The minimum Jaccard estimate for a candidate pair, derived from a binomial quantile."""
        k, p = self.sketch_size, self.percent / 100
        pmf = (math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k + 1))
        return sum(cdf <= self.miss_chance for cdf in itertools.accumulate(pmf)) / k

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's sorted, distinct shingle hashes. A short text forms one shingle."""
        for chunk in iter_text_chunks(texts):
            words = TokenizedTexts.of(pc.ascii_lower(chunk))
            widths = np.minimum(words.counts, self.shingle_words)
            counts = words.counts - widths + (widths > 0)
            starts = words.leading(counts)
            hashes = words.span_hashes(starts, starts + widths.repeat(counts)).view(
                np.int64
            )
            for start, end in itertools.pairwise([0, *counts.cumsum().tolist()]):
                shingles = np.sort(hashes[start:end])
                yield np.concatenate(
                    [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
                )

    def spanning_links(self, sets: Sequence[np.ndarray]) -> Iterator[tuple[int, int]]:
        """Yield edges from each near-duplicate set to the lowest index in its connected component.

        Candidate pairs are selected by their sketches and verified against the full sets.
        """
        is_candidate = self._estimates(sets) >= self.least_estimate
        (indices,) = is_candidate.any(axis=1).nonzero()
        if not len(indices):
            return
        sizes = np.array([len(sets[index]) for index in indices])
        intersections = _pairwise_intersection_sizes([sets[index] for index in indices])
        adjacency = 100 * intersections >= self.percent * (
            sizes + sizes[:, None] - intersections
        )
        adjacency &= is_candidate[np.ix_(indices, indices)]
        unvisited = adjacency.any(axis=1)
        while unvisited.any():
            root = frontier = unvisited.argmax(keepdims=True)
            while len(frontier):
                unvisited[frontier] = False
                (frontier,) = (adjacency[frontier].any(axis=0) & unvisited).nonzero()
                yield from itertools.product(
                    indices[frontier].tolist(), indices[root].tolist()
                )

    def _estimates(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Estimate pairwise Jaccard similarities from bottom-k sketches.

        Two sketches cover their sets' union only up to the smaller of their maximum hashes.
        A sketch that contains its entire set imposes no cutoff.
        """
        k = self.sketch_size
        sketches = [hashes[:k] for hashes in sets]
        cutoffs = np.array(
            [hashes[k - 1] if len(hashes) > k else 2**63 - 1 for hashes in sets]
        )
        n_within_cutoff = np.array(
            [sketch.searchsorted(cutoffs, "right") for sketch in sketches], np.int32
        )
        intersections = _pairwise_intersection_sizes(sketches)
        return intersections / (n_within_cutoff + n_within_cutoff.T - intersections)


def _pairwise_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes using an inverted index. The diagonal is zero."""
    values = np.concatenate(sets)
    order = values.argsort()
    values = values[order]
    set_ids = np.arange(len(sets)).repeat(list(map(len, sets)))[order]
    is_list_start = np.concatenate([[True], values[1:] != values[:-1], [True]])
    is_shared = ~(is_list_start[:-1] & is_list_start[1:])
    set_ids = set_ids[is_shared]
    list_ids = is_list_start[:-1][is_shared].cumsum() - 1
    n_lists = list_ids.max(initial=-1) + 1
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, n_lists, _POSTING_LIST_BATCH_SIZE):
        batch = slice(*list_ids.searchsorted([start, start + _POSTING_LIST_BATCH_SIZE]))
        incidence = np.zeros(
            (len(sets), min(_POSTING_LIST_BATCH_SIZE, n_lists - start)), np.float32
        )
        incidence[set_ids[batch], list_ids[batch] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    np.fill_diagonal(intersections, 0)
    return intersections
