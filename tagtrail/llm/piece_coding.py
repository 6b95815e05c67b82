"""SentencePiece encoding and decoding for DataFrames, backed by the `tokenizers` library.

The model file is read once on the driver and serialised with the tasks, so executors do not need a local copy.
"""

from array import array
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tagtrail.llm.batches import (
    WordCache,
    add_computed_columns,
    lengths_to_offsets,
    flatten_values,
)
from tagtrail.llm.piece_model import CONTROL, SPACE_MARKER, PieceModel
from tagtrail.llm.tokenizing import (
    ID_TYPE,
    PROBE_TEXTS,
    WORDS_PER_CALL,
    SplitStrategy,
    TextEncoder,
    split_flat_values,
    set_num_threads,
)


@dataclass(frozen=True)
class PieceCodec:
    """A converted model in serialisable form: the original protobuf, the tokenizer JSON and per-id decoding flags."""

    proto: bytes
    definition: str
    cutting: SplitStrategy
    drops_first_space: bool
    starts_word: np.ndarray
    is_control: np.ndarray


def load_codec(model_path: str) -> PieceCodec:
    """Load and convert a SentencePiece model, validating it against the original on edge-case texts."""
    proto = Path(model_path).read_bytes()
    model = PieceModel.parse(proto)
    tokenizer = model.tokenizer()
    starts_word = np.array(
        [piece.text.startswith(SPACE_MARKER) for piece in model.pieces]
    )
    word_strategy = SplitStrategy(
        at_spaces=True, drops_spaces=True, starts_word=starts_word
    )
    strategy = word_strategy if model.encodes_words_alone else SplitStrategy()
    probe_ids = _to_list_array(
        TextEncoder(tokenizer, strategy).encode(pa.array(PROBE_TEXTS))
    ).to_pylist()
    if probe_ids != SentencePieceProcessor(model_proto=proto).encode(
        list(PROBE_TEXTS), num_threads=1
    ):
        raise ValueError(f"The rebuilt tokenizer does not encode like {model_path}.")
    return PieceCodec(
        proto,
        tokenizer.to_str(),
        strategy,
        model.adds_prefix or model.trims_spaces,
        starts_word,
        np.array([piece.kind == CONTROL for piece in model.pieces]),
    )


def encode_pieces(
    docs: DataFrame,
    codec: PieceCodec,
    verify: bool = False,
    num_threads: int = 2,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Encode the full `text` into a `token_ids` column without BOS or EOS tokens, using `num_threads` threads per task.

    With `verify`, also add `parity` (the ids match the sentencepiece library's for the full text) and `round_trip`
    (the ids decode back to the text). `round_trip` is expected to be false when normalisation changes the text.

    Null text is treated as empty and produces no ids. Returns one row per input row, including duplicates, without
    a shuffle. Columns in `keep` (default: all) are passed through unless an added column has the same name.
    """

    def make_encode_fn() -> Callable[[pa.Array], list]:
        set_num_threads(num_threads)
        tokenizer = Tokenizer.from_str(codec.definition)
        if verify:
            return _VerifyingEncoder(codec, tokenizer).encode
        encoder = TextEncoder(tokenizer, codec.cutting)
        return lambda texts: [_to_list_array(encoder.encode(texts))]

    verify_ddl = ", parity boolean, round_trip boolean" if verify else ""
    return add_computed_columns(
        docs,
        "text",
        f"token_ids array<int>{verify_ddl}",
        make_encode_fn,
        keep,
        WordCache.CHUNK_BYTES,
    )


def decode_pieces(
    df: DataFrame,
    codec: PieceCodec,
    num_threads: int = 2,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Decode `token_ids` into a `text` column. Other columns are handled as in `encode_pieces`.

    A null or empty array decodes to an empty string. Control tokens, null ids and out-of-range ids are skipped.
    """

    def make_decode_fn() -> Callable[[pa.Array], list]:
        set_num_threads(num_threads)
        decoder = _Decoder(codec, Tokenizer.from_str(codec.definition))
        return lambda ids: [decoder.decode(ids)]

    return add_computed_columns(df, "token_ids", "text string", make_decode_fn, keep)


def _to_list_array(encoded: pa.Array) -> pa.ListArray:
    ids, offsets = flatten_values(encoded, "<i4")
    return pa.ListArray.from_arrays(offsets, ids)


class _Decoder:
    """Decodes lists of token ids, caching the result for each distinct word."""

    def __init__(self, codec: PieceCodec, tokenizer: Tokenizer) -> None:
        self._codec = codec
        self._tokenizer = tokenizer
        self._cache = WordCache()

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        codec = self._codec
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_decodable = (
            (ids >= 0)
            & (ids < len(codec.is_control))
            & ~codec.is_control.take(ids, mode="clip")
        )
        offsets = lengths_to_offsets(is_decodable)[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        ids = ids[is_decodable].astype(ID_TYPE)
        starts_word = codec.starts_word[ids]
        texts = self._cache.translate(
            split_flat_values(ids, offsets, starts_word), self._decode_new
        )
        has_prefix = (
            np.append(starts_word, False)[offsets[:-1]] & codec.drops_first_space
        )
        return pc.if_else(
            has_prefix, pc.binary_replace_slice(texts, 0, 1, b""), texts
        ).cast(pa.string())

    def _decode_new(self, words: list[bytes]) -> list[bytes]:
        batches = (
            [array("I", word) for word in batch]
            for batch in batched(words, WORDS_PER_CALL)
        )
        return [
            text.encode()
            for ids in batches
            for text in self._tokenizer.decode_batch(ids)
        ]


class _VerifyingEncoder:
    """Encodes texts, then checks parity with the original model on the unsplit text and round-trip decoding."""

    def __init__(self, codec: PieceCodec, tokenizer: Tokenizer) -> None:
        self._original = SentencePieceProcessor(model_proto=codec.proto)
        self._encoder = TextEncoder(tokenizer, codec.cutting)
        self._decoder = _Decoder(codec, tokenizer)

    def encode(self, texts: pa.Array) -> list:
        encoded = self._encoder.encode(texts)
        texts = texts.fill_null("")
        expected = pa.array(
            map(self._original_ids, texts.cast(pa.binary()).to_pylist()), encoded.type
        )
        ids = _to_list_array(encoded)
        return [
            ids,
            pc.equal(encoded, expected),
            pc.equal(self._decoder.decode(ids), texts),
        ]

    def _original_ids(self, text: bytes) -> bytes:
        return array(
            "I", self._original.encode(text.decode(errors="replace"))
        ).tobytes()
