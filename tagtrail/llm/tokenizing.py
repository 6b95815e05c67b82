"""Encode batches of text with the `tokenizers` library, caching the token ids of each distinct word."""

import os
from array import array
from collections.abc import Callable, Iterable
from itertools import batched, pairwise, product
from pathlib import Path
from string import ascii_letters, punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tagtrail.llm.batches import WordCache, unflatten_values, flatten_values

# Token ids are packed into binary values as little-endian uint32.
ID_TYPE = "<u4"

# Edge-case texts used to check that two encoding methods agree before substituting one for the other.
PROBE_TEXTS = (
    "It's one of the 12 345 best  e-mails , isn't it ? Yes.\nNew York\n\n and\tso on ",
    " Ünïcode: ΟΔΟΣ ΟΔΟΣ straße 日本 語 🙂 🙂 ( a ) 's . . .",
    "x",
    "Well, e.g.'s it?! No...",
    "",
)

# Limits the memory used by the library's result objects, which are far larger than the ids they hold.
WORDS_PER_CALL = 8192
_WORDS_PER_LINE = 64

_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,!?"))
# Excludes whitespace and the bytes of the metaspace marker, which SentencePiece treats as a space.
_IS_VISIBLE = ~np.isin(np.arange(256), [*range(0x21), *"▁".encode()])


class SplitStrategy(NamedTuple):
    """Describes where text can be split into words without changing a tokenizer's output ids.

    Splits can occur at single spaces (dropping the space or keeping it with the next word) and between a letter and
    a punctuation mark. If the vocabulary marks word-start or word-end tokens, many words can be encoded as one line,
    which is much cheaper, and the ids split by word afterwards. Some tokenizers also treat newlines as spaces.
    """

    at_spaces: bool = False
    drops_spaces: bool = False
    at_marks: bool = False
    breaks_are_spaces: bool = False
    starts_word: np.ndarray | None = None
    ends_word: np.ndarray | None = None


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def set_num_threads(num_threads: int) -> None:
    """Set the number of batch encoding threads in this worker. The thread pool size is fixed after first use."""
    os.environ["TOKENIZERS_PARALLELISM"] = str(num_threads > 1).lower()
    os.environ["RAYON_NUM_THREADS"] = str(num_threads)


def split_flat_values(
    values: np.ndarray, offsets: np.ndarray, is_start: np.ndarray
) -> pa.ListArray:
    """Split each row of a flattened array into a list of binary values, starting a new one wherever `is_start` is set."""
    is_boundary = np.append(is_start, True)
    is_boundary[offsets] = True
    split_offsets = np.flatnonzero(is_boundary)
    return pa.ListArray.from_arrays(
        np.searchsorted(split_offsets, offsets), unflatten_values(values, split_offsets)
    )


class TextEncoder:
    """Encodes texts as packed token ids. `on_new_words` is called with each batch of uncached words, their texts and ids.

    A `cache` can be reused from another encoder with the same tokenizer and split strategy (`cutting`).
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        cutting: SplitStrategy,
        on_new_words: Callable[..., None] | None = None,
        cache: WordCache | None = None,
    ) -> None:
        self._tokenizer = tokenizer
        self._cutting = cutting
        self._inspect = on_new_words
        self._cache = cache or WordCache()

    def words(self, texts: pa.Array) -> pa.ListArray:
        """Split texts into words. A space is a boundary only between two visible characters. Null text has no words."""
        texts = texts.cast(pa.binary())
        if self._cutting.breaks_are_spaces:
            texts = pc.replace_substring(texts, b"\n", b" ")
        if self._cutting.drops_spaces:
            texts = pc.binary_join_element_wise(b"", texts, b" ")
        data, offsets = flatten_values(texts.fill_null(b""))
        is_start = np.zeros(len(data), bool)
        if self._cutting.at_spaces:
            space_indices = np.flatnonzero(data[:-1] == ord(" "))
            is_start[space_indices] = (
                _IS_VISIBLE[data[space_indices - 1]]
                & _IS_VISIBLE[data[space_indices + 1]]
            )
            is_start[offsets[offsets > 0] - 1] = False
        if self._cutting.at_marks:
            punctuation_indices = np.flatnonzero(_IS_PUNCTUATION.take(data))
            is_start[punctuation_indices] = _IS_LETTER[data[punctuation_indices - 1]]
        return split_flat_values(data, offsets, is_start)

    def spelled(self, words: Iterable[bytes]) -> list[str]:
        """Decode words into tokenizer input strings, removing the leading space if the strategy drops spaces."""
        prefix = b" " if self._cutting.drops_spaces else b""
        return [word.removeprefix(prefix).decode(errors="replace") for word in words]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, without adding special tokens."""
        return self._cache.translate(self.words(texts), self._encode_new)

    def _encode_new(self, words: list[bytes]) -> list[bytes]:
        encoded = []
        for batch in batched(words, WORDS_PER_CALL):
            texts = self.spelled(batch)
            ids_by_text = self._encode_in_lines(texts)
            remaining_texts = [text for text in texts if text not in ids_by_text]
            ids_by_text.update(
                zip(
                    remaining_texts, map(bytes, self._ids(remaining_texts)), strict=True
                )
            )
            ids = [ids_by_text[text] for text in texts]
            if self._inspect:
                self._inspect(batch, texts, ids)
            encoded += ids
        return encoded

    def _encode_in_lines(self, texts: list[str]) -> dict[str, bytes]:
        """Encode alphabetic words in bulk by joining them into lines and splitting the ids at word-boundary tokens.

        Each such word has at least one boundary token. A line with more boundary tokens than words is ambiguous, so
        its words are omitted from the result.
        """
        uses_end_marker = self._cutting.ends_word is not None
        ids_by_text = {}
        if (
            is_boundary := (
                self._cutting.ends_word
                if uses_end_marker
                else self._cutting.starts_word
            )
        ) is None:
            return ids_by_text
        alpha_words = (
            text
            for text in texts
            if (text if uses_end_marker else text.rstrip(punctuation)).isalpha()
        )
        lines = list(batched(alpha_words, _WORDS_PER_LINE))
        for line, ids in zip(
            lines, self._ids([" ".join(line) for line in lines]), strict=True
        ):
            byte_offsets, data = (
                ids.itemsize * (np.flatnonzero(is_boundary.take(ids)) + uses_end_marker)
            ).tolist(), bytes(ids)
            if len(byte_offsets) == len(line):
                spans = pairwise(
                    [0, *byte_offsets]
                    if uses_end_marker
                    else [*byte_offsets, len(data)]
                )
                ids_by_text.update(
                    zip(line, [data[start:end] for start, end in spans], strict=True)
                )
        return ids_by_text

    def _ids(self, texts: list[str]) -> list[array]:
        return [
            array("I", encoding.ids)
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


def find_finest_split_strategy(tokenizer: Tokenizer) -> SplitStrategy:
    """Return the finest split strategy that preserves special tokens and the pre-tokenization of `PROBE_TEXTS`."""
    if tokenizer.pre_tokenizer is None:
        return SplitStrategy()

    def pre_tokenize(text: str) -> list[str]:
        normalised = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
        ]

    def preserves_tokenization(strategy: SplitStrategy) -> bool:
        encoder = TextEncoder(tokenizer, strategy)
        special_tokens = pa.array(
            [token.content for token in tokenizer.get_added_tokens_decoder().values()],
            pa.string(),
        )
        probe_splits = (
            sum(map(pre_tokenize, encoder.spelled(words)), [])
            for words in encoder.words(pa.array(PROBE_TEXTS)).to_pylist()
        )
        preserves_special = (
            encoder.spelled(encoder.words(special_tokens).flatten().to_pylist())
            == special_tokens.to_pylist()
        )
        return preserves_special and list(probe_splits) == list(
            map(pre_tokenize, PROBE_TEXTS)
        )

    ends_word = None
    if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
        vocabulary = tokenizer.get_vocab()
        ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
    drop_spaces = SplitStrategy(at_spaces=True, drops_spaces=True, ends_word=ends_word)
    keep_spaces = SplitStrategy(at_spaces=True)
    options = product((True, False), (True, False), (drop_spaces, keep_spaces))
    finest_first = (
        base._replace(at_marks=at_punctuation, breaks_are_spaces=newline_as_space)
        for at_punctuation, newline_as_space, base in options
    )
    return next(filter(preserves_tokenization, finest_first), SplitStrategy())
