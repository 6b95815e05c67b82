"""Test the rebuilt tokenizer for parity with the sentencepiece library and for lossless round trips."""

import json
import math
import random
import struct
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, size
from sentencepiece import SentencePieceProcessor

from tagtrail.llm.piece_coding import decode_pieces, encode_pieces, load_codec
from tagtrail.llm.piece_model import BPE, PieceModel
from tagtrail.llm.queries import PIECE_MODEL, piece_encodings
from tagtrail.llm.tokenizing import tokenizer_file
from tests.llm.support import index_by_key, documents, run_duckdb_query, prose, table
from tests.support import collect_records, collect_sorted_tuples

# The last occurrence of a protobuf field takes precedence, so appending these bytes overrides the model's settings.
TRIMMING = b"\x1a\x02\x20\x01"
WITHOUT_PREFIX = b"\x1a\x02\x18\x00"

TEXTS = [
    "",
    " ",
    "  ",
    "a ",
    " a",
    "a  b   c",
    "a" + " " * 40 + "b",
    "\n\ta \r\n b",
    "<s></s> <unk> <0x41>",
    "\0 x",
]
TEXTS += ["雑貨 😀🦩 ﬁ e\u0301", "12345.678", "aaaaaaaaaaa ....... ======", "x" * 3000]


def convert_to_unigram(proto: bytes) -> bytes:
    """Serialize a model's pieces as a unigram model with byte fallback and scores that decrease with rank."""
    entries = []
    for rank, piece in enumerate(PieceModel.parse(proto).pieces, 2):
        text, score = piece.text.encode(), -math.log(rank)
        entries.append(
            struct.pack(
                f"<BB{len(text)}sBfBB",
                0x0A,
                len(text),
                text,
                0x15,
                score,
                0x18,
                piece.kind,
            )
        )
    return (
        b"".join(bytes([0x0A, len(entry)]) + entry for entry in entries)
        + b"\x12\x03\x98\x02\x01"
    )


@pytest.fixture(scope="module")
def proto() -> bytes:
    return Path(tokenizer_file(PIECE_MODEL)).read_bytes()


@pytest.fixture(scope="module")
def codec():
    return load_codec(tokenizer_file(PIECE_MODEL))


def test_parsed_model_matches_sentencepiece(proto):
    model = PieceModel.parse(proto)
    reference = SentencePieceProcessor(model_proto=proto)
    assert (
        model.algorithm,
        model.byte_fallback,
        model.adds_prefix,
        model.trims_spaces,
    ) == (BPE, True, True, False)
    expected = [
        (reference.id_to_piece(i), reference.get_score(i))
        for i in range(reference.vocab_size())
    ]
    assert [(piece.text, piece.score) for piece in model.pieces] == expected
    with pytest.raises(ValueError, match="damaged"):
        PieceModel.parse(proto[:-3])


def test_edge_case_texts_match_reference_ids_and_round_trip(spark, codec, proto):
    rng = random.Random(4)
    random_texts = [
        "".join(rng.choices("ab  \n.é語🙂", k=rng.randint(1, 30))) for _ in range(300)
    ]
    texts = [*TEXTS, *random_texts, " ".join(prose(rng, 200_000))]
    encoded_df = encode_pieces(documents(spark, texts), codec, keep=["doc_id"])
    rows = index_by_key(decode_pieces(encoded_df, codec))
    expected = SentencePieceProcessor(model_proto=proto).encode(texts)
    assert [rows[i]["token_ids"] for i in range(len(texts))] == expected
    assert [rows[i]["text"] for i in range(len(texts))] == texts


@pytest.mark.parametrize("kind", ["unigram", "trimming", "no prefix"])
def test_model_variants_match_sentencepiece(spark, proto, tmp_path, kind):
    variant_proto = {
        "unigram": convert_to_unigram(proto),
        "trimming": proto + TRIMMING,
        "no prefix": proto + WITHOUT_PREFIX,
    }[kind]
    (tmp_path / "changed.model").write_bytes(variant_proto)
    codec = load_codec(str(tmp_path / "changed.model"))
    reference = SentencePieceProcessor(model_proto=variant_proto)
    texts = [*TEXTS[:12], "a▁ b ▁c", " ".join(prose(random.Random(5), 20))]
    rows = index_by_key(
        decode_pieces(encode_pieces(documents(spark, texts), codec), codec)
    )
    expected = [(ids, reference.decode(ids)) for ids in reference.encode(texts)]
    assert [
        (rows[i]["token_ids"], rows[i]["text"]) for i in range(len(texts))
    ] == expected


def test_literal_whitespace_marker_merges_with_adjacent_spaces(spark, codec, proto):
    (row,) = collect_records(encode_pieces(documents(spark, ["a▁ 語 ▁語"]), codec))
    assert row["token_ids"] == SentencePieceProcessor(model_proto=proto).encode(
        row["text"]
    )


def test_verification_detects_faulty_backend_and_lossy_round_trip(spark, codec):
    faulty_definition = json.loads(codec.definition)
    faulty_definition["model"]["merges"] = [
        pair
        for pair in faulty_definition["model"]["merges"]
        if "".join(pair) != "▁world"
    ]
    docs_df = documents(spark, ["hello there", "hello world", "a▁b"]).coalesce(1)
    verified_df = encode_pieces(
        docs_df, replace(codec, definition=json.dumps(faulty_definition)), verify=True
    )
    assert collect_sorted_tuples(verified_df, "doc_id", "parity", "round_trip") == [
        (0, True, True),
        (1, False, True),
        (2, True, False),
    ]


def test_verification_detects_wrong_split_between_correctly_encoded_words(spark, codec):
    faulty_codec = replace(codec, cutting=codec.cutting._replace(at_marks=True))
    verified_df = encode_pieces(
        documents(spark, ["hello there", "hello, there", "", None]),
        faulty_codec,
        verify=True,
    )
    assert collect_sorted_tuples(verified_df, "doc_id", "parity") == [
        (0, True),
        (1, False),
        (2, True),
        (3, True),
    ]


def test_query_encodes_every_document(spark, data_dir, proto):
    encoded = index_by_key(piece_encodings(spark, data_dir))
    docs = run_duckdb_query(data_dir, "FROM documents")
    expected = SentencePieceProcessor(model_proto=proto).encode(
        [doc["text"] for doc in docs]
    )
    assert [encoded[doc["doc_id"]]["token_ids"] for doc in docs] == expected
    assert all(row["parity"] and row["round_trip"] for row in encoded.values())


def test_handles_nulls_duplicate_rows_and_column_name_collisions(spark, codec):
    docs_df = documents(spark, [None, "a", "a"], [None, 1, 1]).withColumn(
        "token_ids", lit("mine")
    )
    encoded_df = encode_pieces(docs_df, codec, verify=True).select(
        "doc_id", size("token_ids"), "round_trip"
    )
    assert collect_sorted_tuples(encoded_df) == [
        (None, 0, True),
        (1, 1, True),
        (1, 1, True),
    ]


def test_decode_skips_control_null_and_out_of_range_ids(spark, codec, proto):
    (token_id,) = SentencePieceProcessor(model_proto=proto).encode("a")
    ids_df = table(
        spark,
        [(None,), ([],), ([1, token_id, None, -5, 10**6, token_id, 2],), ([0],)],
        "token_ids array<int>",
    )
    assert [row["text"] for row in collect_records(decode_pieces(ids_df, codec))] == [
        "",
        "",
        "a a",
        " ⁇ ",
    ]


def test_handles_empty_input(spark, codec):
    assert decode_pieces(encode_pieces(documents(spark, []), codec), codec).isEmpty()
