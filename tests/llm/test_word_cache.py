"""Test that the word cache avoids recomputation without changing results. All texts are synthetic."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tagtrail.llm.batches import WordCache
from tagtrail.llm.packing import tokenize_into_pieces
from tagtrail.llm.tokenizing import (
    TextEncoder,
    find_finest_split_strategy,
    tokenizer_file,
)
from tests.llm.support import documents
from tests.support import collect_sorted_tuples

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def encode_to_bytes(tokenizer, text, *extra_ids) -> bytes:
    return np.array(
        [*tokenizer.encode(text, add_special_tokens=False).ids, *extra_ids], "<u4"
    ).tobytes()


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def encoders(request):
    tokenizer = Tokenizer.from_file(tokenizer_file(request.param))
    return tokenizer, TextEncoder(tokenizer, find_finest_split_strategy(tokenizer))


def test_cache_eviction_retains_frequent_words(monkeypatch):
    monkeypatch.setattr(WordCache, "CAPACITY_BYTES", 400)
    cache, miss_counts = WordCache(), Counter()

    def to_uppercase(words):
        miss_counts.update(words)
        return [word.upper() for word in words]

    for batch_id in [*range(30), 0]:
        words = [*(b"rare%d-%d" % (batch_id, i) for i in range(10)), b"common"]
        assert cache.translate(pa.array([words, []]), to_uppercase).to_pylist() == [
            b"".join(words).upper(),
            b"",
        ]
    assert (miss_counts[b"common"], miss_counts[b"rare0-0"]) == (1, 2)


@settings(max_examples=300, deadline=None, database=None)
@given(
    parts=st.lists(
        st.sampled_from(
            [
                "\n",
                "\n",
                "\r",
                " ",
                ".",
                "'s",
                "It",
                "ΟΔΟΣ",
                "\u0301",
                "7",
                "<|endoftext|>",
            ]
        )
    )
)
def test_encoder_matches_tokenizer_with_arbitrary_line_breaks(encoders, parts):
    (tokenizer, encoder), text = encoders, "".join(parts)
    assert encoder.encode(pa.array([text])).to_pylist() == [
        encode_to_bytes(tokenizer, text)
    ]


def test_worker_caches_are_isolated_per_tokenizer(spark):
    text = "The same words.\nAgain and again"
    for path in map(tokenizer_file, TOKENIZER_FILES * 2):
        expected = encode_to_bytes(Tokenizer.from_file(path), text, 0)
        assert (
            collect_sorted_tuples(
                tokenize_into_pieces(
                    documents(spark, [text] * 16).repartition(8), path
                ),
                "ids",
            )
            == [(expected,)] * 16
        )
