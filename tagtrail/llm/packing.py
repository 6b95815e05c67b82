"""Packs documents into training sequences using bulk-synchronous best-fit bin packing.

Each superstep range-sorts the pending pieces together with the gaps (remaining capacity) of the open sequences, by
descending size. Conceptually, a scan in that order pushes each gap onto a stack and each piece pops the top one, which
is the smallest gap that fits it. Pieces competing for a gap are ordered by rank. The stack is never materialized: its
height at each row is derived from the row's position, and a piece's gap is the preceding row with the same height.
Each gap is then reduced by the pieces assigned to it, and the process repeats until all pieces are placed.

Only the counts per length (at most twice the capacity in number) and per range are collected to the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    lag,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from tagtrail.llm.batches import (
    WordCache,
    chunks,
    unflatten_values,
    flatten_values,
    map_batches,
    concat_ranges,
    worker_cache,
)
from tagtrail.llm.tables import Workspace, lookup, with_row_position
from tagtrail.llm.tokenizing import (
    ID_TYPE,
    TextEncoder,
    find_finest_split_strategy,
    set_num_threads,
)
from tagtrail.operators.relational import union_all

SEQUENCE_TOKENS = 2048

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize documents (`doc_id`, `text`), append `eos_id`, and split them into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and `ids` (little-endian
    uint32). Only a document's last piece can be shorter than `capacity`. A null or empty text gives one piece
    containing only `eos_id`. Rows with null or duplicate ids are kept. Other columns are ignored.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer_json = tokenizer.to_str()
    split_strategy = find_finest_split_strategy(tokenizer)
    cache_key = xxhash.xxh3_128_hexdigest(tokenizer_json.encode())

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        set_num_threads(1)
        encoder = None
        for chunk in chunks(batches, "text", WordCache.CHUNK_BYTES):
            encoder = encoder or TextEncoder(
                Tokenizer.from_str(tokenizer_json),
                split_strategy,
                cache=worker_cache(cache_key),
            )
            ids, doc_offsets = flatten_values(encoder.encode(chunk["text"]), ID_TYPE)
            ids = np.insert(ids, doc_offsets[1:], eos_id)
            doc_offsets = doc_offsets + np.arange(len(doc_offsets))
            piece_counts = -(-np.diff(doc_offsets) // capacity)
            row_index = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece_index = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            piece_offsets = np.append(
                doc_offsets[row_index] + piece_index * capacity, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row_index),
                    "piece": piece_index.astype(np.int32),
                    "start": piece_index * capacity,
                    "length": np.diff(piece_offsets),
                    "ids": unflatten_values(ids, piece_offsets).cast(pa.binary()),
                }
            )

    return map_batches(
        docs.select(col("doc_id").cast("bigint"), "text"),
        tokenize_partition,
        _PIECE_SCHEMA,
    )


def pack_best_fit(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece (`doc_id`, `piece`, `length`) a `sequence_id` and an `offset` there, contiguous from 0.

    Every row, including duplicates, is placed exactly once and keeps its other columns. Existing `sequence_id` and
    `offset` columns are replaced. Ties in length are broken by a hash of `doc_id` and `piece`, so the result does not
    depend on input partitioning. Empty input gives an empty result. Raises `ValueError` if a length is not between 1
    and `capacity`.
    """
    spark = pieces.sparkSession
    workspace = Workspace(pieces.sparkSession)
    sort_workspace = Workspace(pieces.sparkSession)
    rows = pieces.drop("sequence_id", "offset").select(struct("*").alias("row"))
    keyed_rows = workspace.save(rows.withColumn("key", monotonically_increasing_id()))
    state = keyed_rows.select(
        lit(False).alias("is_gap"),
        "key",
        col("row.length").cast("bigint").alias("size"),
        xxhash64("row.doc_id", "row.piece").alias("rank"),
    )
    placements = [
        spark.createDataFrame(
            [], "key bigint, sequence_id bigint, offset bigint"
        ).limit(0)
    ]
    n_sequences = 0
    while True:
        piece_counts, gap_counts = _count_by_size(state, capacity)
        if not piece_counts.any():
            return keyed_rows.join(union_all(placements), "key").select(
                "row.*", "sequence_id", "offset"
            )
        n_new = _min_additional_sequences(piece_counts, gap_counts)
        new_gaps = spark.range(n_sequences, n_sequences + n_new).select(
            lit(True), "id", lit(capacity), -col("id")
        )
        n_sequences, gap_counts[capacity] = (
            n_sequences + n_new,
            gap_counts[capacity] + n_new,
        )
        step_result = workspace.save(
            _update_gaps(
                _match_pieces_to_gaps(
                    state.union(new_gaps), piece_counts, gap_counts, sort_workspace
                ),
                capacity,
            )
        )
        sort_workspace.keep_only()
        placements.append(
            step_result.filter(col("offset").isNotNull()).select(
                "key", "sequence_id", "offset"
            )
        )
        state = step_result.filter(col("offset").isNull()).select(*state.columns)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces, which must include `ids`, into one row per sequence: `ids`, `n_tokens` and `pieces`."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        sorted_pieces.alias("parts"), F.sum("length").alias("n_tokens")
    )
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        "n_tokens",
        transform("parts", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _count_by_size(state: DataFrame, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return histograms of the pending pieces and of the gaps, both indexed by size."""
    size = when(col("size").between(1, capacity), col("size")).otherwise(0)
    counts = np.zeros((2, capacity + 1), np.int64)
    for is_gap, n_tokens, count in state.groupBy("is_gap", size).count().collect():
        counts[int(is_gap), n_tokens] = count
    if counts[0, 0]:
        raise ValueError(f"{counts[0, 0]} pieces have no length from 1 to {capacity}.")
    return counts[0], counts[1]


def _suffix_sums(values: np.ndarray) -> np.ndarray:
    """Return, for each index, the sum of the values from that index onwards."""
    return np.cumsum(values[::-1])[::-1]


def _min_additional_sequences(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the number of additional sequences, so that none is opened unnecessarily.

    For each size, the pieces at least that long need both enough tokens and enough slots in the gaps that fit them.
    """
    capacity = len(piece_counts) - 1
    sizes = np.arange(len(piece_counts))
    token_deficit = _suffix_sums((piece_counts - gap_counts) * sizes).max()
    pieces_at_least = _suffix_sums(piece_counts)
    gaps_at_least = _suffix_sums(gap_counts)
    slot_bounds = (
        -(
            (gaps_at_least[size::size].sum() - pieces_at_least[size])
            // (capacity // size)
        )
        for size in sizes[piece_counts > 0]
    )
    return int(max(0, -(-token_deficit // capacity), *slot_bounds))


def _match_pieces_to_gaps(
    state: DataFrame,
    piece_counts: np.ndarray,
    gap_counts: np.ndarray,
    workspace: Workspace,
) -> DataFrame:
    """Assign each piece the `sequence_id` and `room` of its best-fit gap, or nulls if no gap is available.

    A gap that can hold several of the largest piece that fits it is split into that many slots, so that short pieces
    do not need one superstep each. Gaps too small for any piece are dropped.
    """
    sizes = np.arange(len(piece_counts))
    largest_fit = np.maximum.accumulate(np.where(piece_counts > 0, sizes, 0))
    usable_sizes = sizes[largest_fit > 0]
    slot_sizes = largest_fit[usable_sizes]
    slot_counts = np.zeros_like(gap_counts)
    np.add.at(
        slot_counts, slot_sizes + usable_sizes % slot_sizes, gap_counts[usable_sizes]
    )
    np.add.at(
        slot_counts,
        slot_sizes,
        gap_counts[usable_sizes] * (usable_sizes // slot_sizes - 1),
    )

    is_gap = col("is_gap")
    size = col("size")
    position = col("position")
    slot_size = lookup(largest_fit, size)
    slots_and_pieces = (
        state.filter(size >= int(usable_sizes[0]))
        .withColumn("slot", explode(sequence(lit(1), floor(size / slot_size))))
        .withColumns(
            {
                "room": when(is_gap, size),
                "size": slot_size
                + when(col("slot") == 1, size % slot_size).otherwise(0),
            }
        )
    )
    ordered = with_row_position(
        slots_and_pieces, [size.desc(), is_gap.desc(), "rank", "key", "slot"], workspace
    )
    n_longer_pieces = lookup(_suffix_sums(piece_counts) - piece_counts, size)
    n_fitting_slots = lookup(_suffix_sums(slot_counts), size)
    height = when(is_gap, position + 1 - 2 * n_longer_pieces).otherwise(
        2 * n_fitting_slots - position
    )
    # Slots and pieces alternate within each stack height, with at most one slot and one piece per size.
    height_window = Window.partitionBy("height").orderBy("position")
    matched = ordered.withColumn("height", height).withColumns(
        {
            "sequence_id": when(is_gap, col("key")).otherwise(
                lag("key").over(height_window)
            ),
            "room": coalesce("room", lag("room").over(height_window)),
        }
    )
    return matched.filter(col("slot") == 1)


def _update_gaps(matched: DataFrame, capacity: int) -> DataFrame:
    """Compute the `offset` of each matched piece and reduce each gap by the tokens assigned to it."""
    is_gap = col("is_gap")
    size = col("size")
    room = col("room")
    unmatched_key = when(col("sequence_id").isNull(), col("key"))
    sequence_window = Window.partitionBy("sequence_id", unmatched_key).orderBy(
        "is_gap", "position"
    )
    used_tokens = F.sum(when(is_gap, 0).otherwise(size)).over(
        sequence_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    remaining_tokens = room - col("taken")
    updated = matched.withColumn("taken", used_tokens).select(
        "is_gap",
        "key",
        when(is_gap, remaining_tokens).otherwise(size).alias("size"),
        "rank",
        "sequence_id",
        when(~is_gap, capacity - remaining_tokens - size).alias("offset"),
    )
    return updated.filter(size > 0)
