"""Inverted-index similarity join on signature coordinates for the documents in one tile.

Posting lists are merged as in Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String
Searches" (2008): only a document's shortest lists are scanned to generate candidates, and the long lists are probed
for those candidates only.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa

from tagtrail.llm.batches import lengths_to_offsets, concat_ranges
from tagtrail.llm.shingles import ShingleSets, compute_shingle_sets


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and false negative rate for near-duplicate detection.

    Two documents are near-duplicates if the Jaccard similarity of their `shingle_words`-word shingle sets is at least
    `percent`. A pair exactly at the threshold is missed with probability below `miss_rate`, and a more similar pair far
    less often.
    """

    shingle_words: int = 5
    percent: int = 75
    coordinates: int = 128
    miss_rate: float = 2e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self.min_collisions < 1
        ):
            raise ValueError(
                "Shingles need words, and the similarity must be one that the coordinates can detect."
            )

    @property
    def min_collisions(self) -> int:
        """The minimum number of matching signature coordinates for a pair's shingle sets to be compared."""
        n, p = self.coordinates, self.percent / 100
        binomial_cdf = accumulate(
            comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(probability <= self.miss_rate for probability in binomial_cdf)


def link_documents(tile: pa.RecordBatch, config: SimilarityConfig) -> pa.RecordBatch:
    """Return verified edges forming a spanning forest of a tile's near-duplicates: at most n - 1 for n documents.

    The tile has `text`, which contains words, `component`, which is equal for documents already known to be connected,
    and `side`, which is equal for documents that are compared elsewhere. The edges connect `component` values.
    """
    shingle_sets = compute_shingle_sets(tile["text"], config.shingle_words)
    component = tile["component"].to_numpy().copy()
    side = tile["side"].to_numpy()
    comparator = _ShingleSetComparator(shingle_sets, config.percent)
    edges = []
    for doc, candidates in _find_candidates(
        shingle_sets.signatures(config.coordinates),
        config.min_collisions,
        component,
        side,
    ):
        # Verify the best candidate first: in a near-duplicate cluster it usually connects a document to all the others.
        for candidate_batch in np.split(candidates, [1]):
            for match in comparator.similar(
                doc, candidate_batch[component[candidate_batch] != component[doc]]
            ):
                if component[match] != component[doc]:
                    edges.append((component[doc], component[match]))
                    component[component == component[doc]] = component[match]
    edge_array = np.array(edges, np.int64).reshape(-1, 2)
    return pa.record_batch({"node": edge_array[:, 0], "root": edge_array[:, 1]})


def _find_candidates(
    signatures: np.ndarray, threshold: int, component: np.ndarray, side: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each document with the earlier documents that have at least `threshold` collisions with it, best first.

    Documents in the same component are skipped, taking into account the caller's updates to `component` between yields.
    """
    n_coordinates = signatures.shape[1]
    order = np.argsort(signatures, axis=None, kind="stable")
    tokens = signatures.ravel()[order]
    postings = order // n_coordinates
    list_start = np.empty_like(signatures)
    n_preceding = np.empty_like(signatures)
    list_start.flat[order] = starts = np.searchsorted(tokens, tokens)
    n_preceding.flat[order] = np.arange(len(order)) - starts
    for doc in np.flatnonzero(np.count_nonzero(n_preceding, axis=1) >= threshold):
        # Prefix filter: a document absent from every prefix list cannot reach the threshold on the suffix alone.
        prefix, suffix = np.split(
            np.argsort(n_preceding[doc]), [n_coordinates - threshold + 1]
        )
        prefix_collisions = np.bincount(
            postings[concat_ranges(list_start[doc, prefix], n_preceding[doc, prefix])]
        )
        candidates = np.flatnonzero(prefix_collisions)
        candidates = candidates[
            (component[candidates] != component[doc]) & (side[candidates] != side[doc])
        ]
        total_collisions = prefix_collisions[candidates] + (
            signatures[np.ix_(candidates, suffix)] == signatures[doc, suffix]
        ).sum(axis=1)
        ranking = np.argsort(-total_collisions, kind="stable")
        yield doc, candidates[ranking[total_collisions[ranking] >= threshold]]


class _ShingleSetComparator:
    """Compares one document with many candidates by the Jaccard similarity of their full shingle sets."""

    def __init__(self, shingle_sets: ShingleSets, percent: int) -> None:
        unique_hashes, self._shingles = np.unique(
            shingle_sets.hashes, return_inverse=True
        )
        self._marked = np.zeros(len(unique_hashes), bool)
        self._bounds = shingle_sets.bounds
        self._sizes = shingle_sets.sizes
        self._percent = percent

    def similar(self, doc: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose Jaccard similarity to `doc` meets the threshold."""
        if not len(candidates):
            return candidates
        doc_shingles = self._shingles[self._bounds[doc] : self._bounds[doc + 1]]
        sizes = self._sizes[candidates]
        self._marked[doc_shingles] = True
        is_shared = self._marked[
            self._shingles[concat_ranges(self._bounds[candidates], sizes)]
        ]
        self._marked[doc_shingles] = False
        intersection_sizes = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return candidates[
            100 * intersection_sizes
            >= self._percent * (len(doc_shingles) + sizes - intersection_sizes)
        ]
