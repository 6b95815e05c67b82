"""Compute word shingles and MinHash signatures for a batch of texts."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tagtrail.llm.batches import lengths_to_offsets, unflatten_values, concat_ranges

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class ShingleSets:
    """Distinct 64-bit shingle hashes per text. The set for text `i` is `hashes[bounds[i]:bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The size of each set."""
        return np.diff(self.bounds)

    def fingerprints(self) -> pa.Array:
        """Return a 16-byte fingerprint per text. Identical shingle sets have identical fingerprints."""
        prefix_sums = np.zeros((len(self.hashes) + 1, 2), np.uint64)
        prefix_sums[1:, 0], prefix_sums[1:, 1] = np.cumsum(self.hashes), np.cumsum(
            _mix_hashes(self.hashes)
        )
        return unflatten_values(
            np.diff(prefix_sums[self.bounds], axis=0).ravel(),
            2 * np.arange(len(self.bounds)),
        )

    def signatures(self, num_perm: int) -> np.ndarray:
        """Return a MinHash signature of `num_perm` tokens for each non-empty set.

        Each token packs a permutation index and a value into one integer: the set's minimum hash under that
        permutation, with the lowest bits replaced by the index.
        """
        starts = self.bounds[:-1][self.sizes > 0]
        perm_indices = np.arange(num_perm, dtype=np.uint64)
        min_hashes = np.empty((num_perm, len(starts)), np.uint64)
        permuted = np.empty_like(self.hashes)
        for row, multiplier in zip(
            min_hashes, _mix_hashes((perm_indices + 1) * _GOLDEN) | 1, strict=True
        ):
            np.minimum.reduceat(
                np.multiply(self.hashes, multiplier, out=permuted), starts, out=row
            )
        index_bits = (num_perm - 1).bit_length()
        return np.ascontiguousarray(
            min_hashes.T >> index_bits << index_bits | perm_indices
        ).view(np.int64)


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Hash every n-gram of `shingle_size` words. Texts are split on ASCII whitespace, and only A-Z are lowercased.

    A text with fewer words produces a single shingle containing all of them. A null or blank text produces none.
    """
    word_hashes, word_counts = _hash_words(texts)
    # Zero-pad each text so that a short one still produces one complete shingle.
    padded_offsets = lengths_to_offsets(word_counts + shingle_size)
    padded = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = word_hashes
    window_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(shingle_size):
        window_hashes *= _GOLDEN
        window_hashes += padded[shift : shift + len(window_hashes)]
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    hashes = _mix_hashes(
        window_hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]
    )
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = np.ones(len(hashes), bool)
    is_first_occurrence[1:] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets[:-1][shingle_counts > 0]] = True
    return ShingleSets(
        hashes[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and the word count of each text."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    dict_encoded = words.flatten().cast(pa.large_binary()).dictionary_encode()
    distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    codes = dict_encoded.indices.to_numpy()
    # Drop the empty strings produced by leading or trailing whitespace.
    is_word = (pc.binary_length(dict_encoded.dictionary).to_numpy() > 0)[codes]
    return hashes[codes[is_word]], np.diff(
        lengths_to_offsets(is_word)[words.offsets.to_numpy()]
    )


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _MIX_1
    values = (values ^ values >> 27) * _MIX_2
    return values ^ values >> 31
