"""Parse a SentencePiece model file and convert it to a `tokenizers` pipeline."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

from tokenizers import Regex, Tokenizer, decoders, models, normalizers

# The metaspace marker, which represents a space inside pieces.
SPACE_MARKER = "▁"

# Enum values and field numbers from the public schema, sentencepiece_model.proto.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE = 3
_WHITESPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5

# Protobuf wire types, and the byte sizes of the fixed-width types.
_VARINT, _LENGTH_DELIMITED = 0, 2
_FIXED_BYTES = {1: 8, 5: 4}


@dataclass(frozen=True)
class Piece:
    """A vocabulary entry. Its index in the vocabulary is its token id."""

    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and the encoding and decoding settings of a SentencePiece model."""

    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    adds_prefix: bool
    trims_spaces: bool

    @classmethod
    def parse(cls, proto: bytes) -> "PieceModel":
        """Parse a serialised model. Raises `ValueError` if `tokenizers` cannot reproduce its behaviour."""
        model_fields = list(_fields(proto))
        entries = (
            dict(_fields(value))
            for field_number, value in model_fields
            if field_number == _PIECES
        )
        pieces = [
            Piece(
                entry[_TEXT].decode(),
                *struct.unpack("<f", entry.get(_SCORE, bytes(4))),
                entry.get(_TYPE, NORMAL),
            )
            for entry in entries
        ]
        trainer_spec, normalizer_spec = (
            dict(
                _fields(
                    b"".join(
                        value
                        for field_number, value in model_fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER_SPEC, _NORMALIZER_SPEC)
        )
        algorithm = trainer_spec.get(_MODEL_TYPE, UNIGRAM)
        piece_types = {piece.kind for piece in pieces}
        if algorithm not in (UNIGRAM, BPE) or UNKNOWN not in piece_types:
            raise ValueError("This is not a unigram or BPE SentencePiece model.")
        if trainer_spec.get(_WHITESPACE_AS_SUFFIX) or not normalizer_spec.get(
            _ESCAPE_WHITESPACES, True
        ):
            raise ValueError("Only models that mark the start of a word are supported.")
        if algorithm == BPE and piece_types & {USER_DEFINED, UNUSED}:
            raise ValueError(
                "BPE models with user-defined or unused pieces are not supported."
            )
        return cls(
            pieces,
            algorithm,
            bool(trainer_spec.get(_BYTE_FALLBACK)),
            trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            normalizer_spec.get(_CHARACTER_MAP, b""),
            bool(normalizer_spec.get(_ADD_DUMMY_PREFIX, True)),
            bool(normalizer_spec.get(_REMOVE_EXTRA_WHITESPACES, True)),
        )

    @property
    def encodes_words_alone(self) -> bool:
        """Whether words can be encoded independently: no piece spans two words, and each word gets its own marker."""
        spans_words = any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
        )
        return (
            self.adds_prefix
            and not spans_words
            and (self.trims_spaces or not self.character_map)
        )

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer with the same token ids. Its decoder is meant for single words and keeps a leading space."""
        # Tokens prefixed with a space can never match input text, because normalisation replaces spaces with markers.
        tokens = [
            f" {piece.text}" if piece.kind in (UNKNOWN, CONTROL, UNUSED) else piece.text
            for piece in self.pieces
        ]
        unk_id = next(
            token_id
            for token_id, piece in enumerate(self.pieces)
            if piece.kind == UNKNOWN
        )
        tokenizer = Tokenizer(
            self._bpe(tokens, unk_id)
            if self.algorithm == BPE
            else self._unigram(tokens, unk_id)
        )
        tokenizer.normalizer = self._normalizer()
        replacements = [
            decoders.Replace(tokens[unk_id], self.unknown_surface),
            decoders.Replace(SPACE_MARKER, " "),
        ]
        tokenizer.decoder = decoders.Sequence(
            [decoders.ByteFallback(), decoders.Fuse(), *replacements]
        )
        return tokenizer

    def _normalizer(self) -> normalizers.Normalizer:
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.trims_spaces:
            steps += [
                normalizers.Replace(Regex(" {2,}"), " "),
                normalizers.Replace(Regex(r"\A | \z"), ""),
            ]
        if self.adds_prefix:
            steps.append(normalizers.Prepend(SPACE_MARKER))
        return normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE_MARKER)])

    def _unigram(self, tokens: list[str], unk_id: int) -> models.Model:
        # A byte token must score lower than its literal text encoded character by character, and a user-defined
        # piece must always take priority.
        min_score = min(piece.score for piece in self.pieces)
        score_overrides = {BYTE: (len("<0x00>") + 1) * min_score, USER_DEFINED: 0.0}
        scores = [score_overrides.get(piece.kind, piece.score) for piece in self.pieces]
        return models.Unigram(
            list(zip(tokens, scores, strict=True)), unk_id, self.byte_fallback
        )

    def _bpe(self, tokens: list[str], unk_id: int) -> models.Model:
        """Build a BPE model, ranking each merge by the score of the piece it produces.

        SentencePiece breaks ties by merging leftmost first, which extends the left piece, so ties rank the longer
        left piece first.
        """
        scores = {
            piece.text: piece.score for piece in self.pieces if piece.kind == NORMAL
        }
        splits = ((text[:i], text[i:]) for text in scores for i in range(1, len(text)))
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        merges.sort(key=lambda pair: (-scores["".join(pair)], -len(pair[0])))
        vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
        return models.BPE(
            vocabulary,
            merges,
            unk_token=tokens[unk_id],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield `(field_number, value)` for each field of a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == _VARINT:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag & 7 == _LENGTH_DELIMITED
                else (_FIXED_BYTES.get(tag & 7), pos)
            )
            if size is None or pos + size > len(message):
                raise ValueError("The model file is damaged.")
            value, pos = message[pos : pos + size], pos + size
        yield tag >> 3, value


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[start : start + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, start + i + 1
    raise ValueError("The model file is damaged.")
