"""Tests for sequence packing, checked against direct tokenization and sequential best-fit decreasing."""

import bisect
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tagtrail.llm.packing import assemble_sequences, tokenize_into_pieces, pack_best_fit
from tagtrail.llm.queries import PACKING_TOKENIZER, packed_documents
from tagtrail.llm.tokenizing import (
    TextEncoder,
    find_finest_split_strategy,
    tokenizer_file,
)
from tests.llm.support import documents, run_duckdb_query, prose, table
from tests.support import collect_records, collect_sorted_tuples


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER))


def compute_expected_pieces(tokenizer, docs, capacity) -> list[tuple]:
    pieces = []
    for doc_id, text in docs:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            pieces.append(
                (doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )
    return pieces


def count_best_fit_bins(lengths, capacity) -> int:
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect.bisect_left(remaining_capacities, length)
        bisect.insort(
            remaining_capacities,
            (
                remaining_capacities.pop(bin_index)
                if bin_index < len(remaining_capacities)
                else capacity
            )
            - length,
        )
    return len(remaining_capacities)


def count_valid_sequences(packed_df, capacity) -> int:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def create_pieces_df(spark, lengths):
    return table(
        spark,
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
        "doc_id long, piece int, length long",
    )


def test_query_packs_all_pieces_within_tolerance_of_sequential_best_fit(
    spark, data_dir, tokenizer
):
    docs = [
        (row["doc_id"], row["text"])
        for row in run_duckdb_query(data_dir, "FROM documents ORDER BY doc_id")
    ]
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in compute_expected_pieces(tokenizer, docs, 2048)
    ]
    packed_df = packed_documents(spark, data_dir)
    assert (
        collect_sorted_tuples(
            packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )
    assert count_valid_sequences(packed_df, 2048) <= 1.005 * count_best_fit_bins(
        [piece[3] for piece in expected], 2048
    )


def test_assigns_piece_to_best_fitting_sequence(spark):
    packed_df = pack_best_fit(create_pieces_df(spark, [6, 7, 8, 3]), capacity=10)
    sequence_id_by_length = dict(
        collect_sorted_tuples(packed_df, "length", "sequence_id")
    )
    assert (
        sequence_id_by_length[3] == sequence_id_by_length[7]
        and count_valid_sequences(packed_df, 10) == 3
    )


def test_packs_skewed_lengths_independently_of_partitioning(spark):
    lengths = [30] * 900 + [100] * 50 + [1] * 3000
    packed_df = pack_best_fit(create_pieces_df(spark, lengths), capacity=100)
    assert count_valid_sequences(packed_df, 100) == 350
    assert collect_sorted_tuples(packed_df) == collect_sorted_tuples(
        pack_best_fit(create_pieces_df(spark, lengths).repartition(5), capacity=100)
    )


def test_edge_case_documents_round_trip_through_packing(spark, tokenizer):
    texts = [
        None,
        "",
        "a b c d e f g",
        "a b c d e f g h",
        "twice",
        "twice",
        "no id",
        "word " * 3000,
    ]
    doc_ids = [0, 1, 2, 3, 4, 4, None, 5]
    docs = documents(spark, texts, doc_ids).withColumn("length", lit(-1))
    pieces_df = tokenize_into_pieces(docs, tokenizer_file(PACKING_TOKENIZER), 8)
    packed_df = pack_best_fit(
        pieces_df.withColumns({"offset": lit("mine"), "key": lit("mine")}), 8
    )
    actual_pieces = []
    for sequence in collect_records(assemble_sequences(packed_df)):
        assert len(sequence["ids"]) == 4 * sequence["n_tokens"] <= 32
        for piece in sequence["pieces"]:
            token_bytes = sequence["ids"][4 * piece["offset"] :][: 4 * piece["length"]]
            actual_pieces.append(
                (
                    piece["doc_id"],
                    piece["piece"],
                    8 * piece["piece"],
                    piece["length"],
                    token_bytes,
                )
            )
    assert sorted(actual_pieces, key=repr) == sorted(
        compute_expected_pieces(tokenizer, zip(doc_ids, texts, strict=True), 8),
        key=repr,
    )


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    rng = random.Random(3)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    fragments = [
        *"ab  \n\t'sΣİ1.é語🙂\u00a0\u0301\u3000\x1c\0",
        " ",
        " ",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(2000)]
    texts.append(" ".join(prose(rng, 30_000)))
    split_strategy = find_finest_split_strategy(tokenizer)
    assert split_strategy.at_spaces and split_strategy.at_marks
    encoded = TextEncoder(tokenizer, split_strategy).encode(pa.array(texts)).to_pylist()
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [
        np.frombuffer(token_bytes, "<u4").tolist() for token_bytes in encoded
    ] == expected


@pytest.mark.parametrize("length", [None, 0, 11])
def test_raises_on_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        pack_best_fit(create_pieces_df(spark, [5, length]), capacity=10)


def test_handles_empty_input(spark):
    assert pack_best_fit(
        tokenize_into_pieces(documents(spark, []), tokenizer_file(PACKING_TOKENIZER))
    ).isEmpty()
