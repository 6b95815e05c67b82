"""Exact top-k search by inner product over a bit-sliced index.

This follows Rinfret, O'Neil and O'Neil, "Bit-Sliced Index Arithmetic" (2001). Each bit of each quantised component is
a bitmap over a shard's rows. A query's scores are the sum of those bitmaps, shifted by the bits of its own components,
and are computed with AND, OR and XOR for 64 rows per machine word. The top rows are then selected by scanning the sum
from its most significant slice to its least, and ties at the cutoff are broken by id.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tagtrail.llm import vector_shards
from tagtrail.llm.vector_shards import (
    QUERIES_PER_BLOCK,
    ROWS_PER_SHARD,
    Arrays,
    Hits,
    compute_num_partitions,
    filter_valid_vectors,
)

# Queries are scored in vectorised chunks, sized so that one bitmap per query totals about this many words.
_WORDS_PER_CHUNK = 1024


@dataclass(frozen=True)
class BitSlicedIndex:
    """A materialised table of index shards and the scale used to quantise its vectors."""

    shards: DataFrame
    scale: float


def build_bit_sliced_index(
    vectors: DataFrame, scale: float = 256, rows_per_shard: int = ROWS_PER_SHARD
) -> BitSlicedIndex:
    """Index vectors (`vec_id`, `embedding`), quantising each component `x` to the integer `floor(scale * x)`.

    Rows with a null id, and vectors that are null, empty or contain a null or non-finite component, are dropped. Rows
    are deduplicated by id, keeping the smallest vector. Other columns are ignored. A quantised component that does not
    fit in 63 bits raises an error.
    """

    def build_shard(ids: np.ndarray, matrix: np.ndarray) -> Arrays:
        quantised = _quantise(matrix, scale)
        min_values = quantised.min(axis=0)
        offsets = (quantised - min_values).T
        bit_depth = max(1, int(offsets.max()).bit_length())
        slices = np.stack(
            [_pack_bitmaps(offsets >> bit & 1) for bit in range(bit_depth)], axis=1
        )
        return {"ids": ids, "least": min_values, "slices": slices.view(np.int64)}

    shard_schema = "ids array<bigint>, least array<bigint>, slices array<bigint>"
    valid_df = filter_valid_vectors(vectors, allow_zero=True)
    return BitSlicedIndex(
        vector_shards.build_shards(
            valid_df,
            compute_num_partitions(vectors, rows_per_shard),
            build_shard,
            shard_schema,
        ),
        scale,
    )


def find_top_inner_products(
    index: BitSlicedIndex,
    queries: DataFrame,
    k: int = 5,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return up to `k` highest integer inner products per query: `query_id`, `rank`, `vec_id`, `score`.

    Queries (`vec_id`, `embedding`) are validated and quantised like the indexed vectors. Every vector of the same
    dimension is a candidate, except the one with the query's own id. Ties go to the smaller id. A query with no
    candidates produces no rows. Raises an error if one of a query's top scores in a shard does not fit in 64 bits.
    """
    valid_df = filter_valid_vectors(queries, allow_zero=True)
    n_blocks = compute_num_partitions(queries, queries_per_block)
    search_fn = partial(_search_shard, scale=index.scale, k=k)
    return vector_shards.search_shards(
        index.shards, valid_df, n_blocks, search_fn, "bigint", k
    )


def _quantise(matrix: np.ndarray, scale: float) -> np.ndarray:
    values = np.floor(scale * matrix)
    if np.abs(values).max() >= 2.0**62:
        raise OverflowError("A vector is too large for 64-bit scores at this scale.")
    return values.astype(np.int64)


def _pack_bitmaps(bits: np.ndarray) -> np.ndarray:
    """Pack each row of zeros and ones into 64-bit words."""
    padded = np.zeros((len(bits), -(-bits.shape[1] // 64) * 64), np.uint8)
    padded[:, : bits.shape[1]] = bits
    return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)


def _search_shard(
    shard: Arrays, query_ids: np.ndarray, matrix: np.ndarray, scale: float, k: int
) -> Hits:
    ids = shard["ids"]
    weights = _quantise(matrix, scale)
    n_words = -(-len(ids) // 64)
    slices = shard["slices"].view(np.uint64).reshape(-1, n_words)
    bit_depth = len(slices) // weights.shape[1]
    # A negative weight adds the complemented slices, which encode the maximum representable value minus the original.
    addends = np.concatenate([slices, ~slices, np.zeros((1, n_words), np.uint64)])
    # With an outlier in the shard, intermediate terms can overflow 64 bits even when the final score does not.
    score_bounds = np.abs(weights) @ (np.abs(shard["least"]) + 2.0**bit_depth)
    score_dtype = np.int64 if score_bounds.max() < 2.0**61 else object
    cast_weights = weights.astype(score_dtype)
    base_scores = cast_weights @ shard["least"].astype(score_dtype) + np.minimum(
        cast_weights, 0
    ).sum(axis=1) * ((1 << bit_depth) - 1)
    hits = []
    chunk_size = max(1, _WORDS_PER_CHUNK // n_words)
    for start in range(0, len(weights), chunk_size):
        sum_slices = _sum_bit_slices(
            addends, weights[start : start + chunk_size], bit_depth
        )
        query_idx, row_idx = _select_top_k_rows(
            sum_slices,
            _pack_bitmaps(ids != query_ids[start : start + chunk_size, None]),
            k,
        )
        score_bits = (
            sum_slices[:, query_idx, row_idx // 64] >> (row_idx % 64).astype(np.uint64)
            & 1
        ).astype(score_dtype)
        scores = base_scores[start + query_idx] + (
            score_bits << np.arange(len(sum_slices), dtype=score_dtype)[:, None]
        ).sum(axis=0)
        hits.append((start + query_idx, ids[row_idx], scores.astype(np.int64)))
    return tuple(map(np.concatenate, zip(*hits, strict=True)))


def _sum_bit_slices(
    addends: np.ndarray, weights: np.ndarray, bit_depth: int
) -> np.ndarray:
    """Return the slices of each query's weighted sum, least significant first, indexed by slice, query and word."""
    n_queries, n_dims = weights.shape
    abs_weights = np.abs(weights)
    weight_bits = max(1, int(abs_weights.max()).bit_length())
    addend_offsets = (np.arange(n_dims) + n_dims * (weights < 0)) * bit_depth
    sum_slices, carries = [], []
    while len(sum_slices) < bit_depth + weight_bits - 1 or carries:
        # Slice s of a component contributes to this bit position if bit (bit_pos - s) of its weight is set.
        bit_pos = len(sum_slices)
        slice_idx = np.arange(
            max(0, bit_pos - weight_bits + 1), min(bit_depth, bit_pos + 1)
        )
        is_set = abs_weights[:, :, None] >> (bit_pos - slice_idx) & 1
        addend_idx = np.where(
            is_set, addend_offsets[:, :, None] + slice_idx, len(addends) - 1
        ).reshape(n_queries, -1)
        addend_idx = np.sort(addend_idx, axis=1)[:, : is_set.sum(axis=(1, 2)).max()]
        sum_slice, carries = _carry_save_add(
            np.concatenate([addends[addend_idx.T], *carries])
        )
        sum_slices.append(sum_slice)
    return np.stack(sum_slices)


def _carry_save_add(bitmaps: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add bitmaps of equal significance with carry-save adders. Return the sum slice and the carries to the next bit."""
    carries = []
    while len(bitmaps) > 2:
        third = len(bitmaps) // 3
        a = bitmaps[:third]
        b = bitmaps[third : 2 * third]
        c = bitmaps[2 * third : 3 * third]
        carry = a & b
        a ^= b
        carry |= np.bitwise_and(a, c, out=b)
        c ^= a
        carries.append(carry)
        bitmaps = bitmaps[2 * third :]
    if len(bitmaps) == 2:
        carries.append(bitmaps[:1] & bitmaps[1:])
    return np.bitwise_xor.reduce(bitmaps, axis=0), carries


def _select_top_k_rows(
    sum_slices: np.ndarray, candidate_mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of each query's `k` largest candidate sums. Rows must be sorted by id."""
    selected = np.zeros_like(candidate_mask)
    tied = candidate_mask
    for sum_slice in sum_slices[::-1]:
        tentative = selected | (tied & sum_slice)
        within_k = np.bitwise_count(tentative).sum(axis=1, keepdims=True) <= k
        selected = np.where(within_k, tentative, selected)
        tied = tied & np.where(within_k, ~sum_slice, sum_slice)
    # Rows above the cutoff come first; rows tied at the cutoff fill the remaining top-k slots.
    query_idx, bit_idx = np.nonzero(
        np.unpackbits(
            np.hstack([selected, tied]).view(np.uint8), axis=1, bitorder="little"
        )
    )
    is_top_k = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
    return query_idx[is_top_k], bit_idx[is_top_k] % (64 * candidate_mask.shape[1])
