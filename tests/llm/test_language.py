"""Tests for language identification on held-out texts. The toy languages defined here are synthetic."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tagtrail.llm.language import fit_language_model, identify_languages
from tagtrail.llm.queries import document_languages
from tests.llm.support import index_by_key, documents, run_duckdb_query, prose, table
from tests.support import collect_sorted_tuples

SOFT = "la le li lo mu na ne ri sa va"
HARD = "krz tsch pf gru zwi brk ott ukh"
# The "hard" language is written in both Latin and Cyrillic script.
AMBIGUOUS_CYRILLIC_TEXT = "крз тш пф гру зви брк отт ух"


def text(rng, syllables, num_words=60):
    return " ".join(prose(rng, num_words, syllables))


def create_labelled_df(spark, rows):
    return table(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "doc_id bigint, text string, lang string",
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    language_specs = [
        (SOFT, "soft"),
        (HARD, "hard"),
        (HARD, "hard"),
        (AMBIGUOUS_CYRILLIC_TEXT, "hard"),
    ]
    rows = [(text(rng, syllables), lang) for syllables, lang in language_specs * 40]
    docs = create_labelled_df(
        spark, [*rows, (None, "void"), ("123", "void"), (text(rng, "xi xo qy"), None)]
    )
    return fit_language_model(
        docs.union(docs).withColumn("features", lit(0)), examples_per_language=100
    )


def test_fits_multiple_unit_norm_centroids_per_language(model):
    assert (
        set(model.languages) == {"hard", "soft"} and model.languages.count("hard") > 1
    )
    assert np.linalg.norm(model.centroids, axis=0) == pytest.approx(1, abs=1e-4)


def test_predicts_nearest_language_or_rejects_text(spark, model):
    rng = random.Random(2)
    expected_by_text = {
        text(rng, SOFT): ("soft", False),
        text(rng, SOFT, 2).upper(): ("soft", False),
        # The key and email address are fake test values.
        text(rng, SOFT, 3)
        + " XQJ7WDYFBCXQHJWDYFBC qjxwdy@example.com": ("soft", False),
        text(rng, HARD): ("hard", False),
        text(rng, AMBIGUOUS_CYRILLIC_TEXT): ("hard", False),
        # A long text is classified by its dominant language, not by its prefix.
        text(rng, HARD, 20) + " " + text(rng, SOFT, 200_000): ("soft", False),
        None: ("und", True),
        "": ("und", True),
        "12 + 3 = ½ 😀 _": ("und", True),
    }
    unknown_language_texts = [
        text(rng, "αβ γα δε ζω θη"),
        "語",
        "xq7jy",
        text(rng, "xi xo qy jq wy dj"),
    ]
    rows_by_id = index_by_key(
        identify_languages(
            documents(spark, [*expected_by_text, *unknown_language_texts]),
            model,
            keep=["doc_id"],
        )
    )
    predictions = [
        (rows_by_id[doc_id]["lang_pred"], rows_by_id[doc_id]["rejected"])
        for doc_id in sorted(rows_by_id)
    ]
    assert predictions[: len(expected_by_text)] == list(expected_by_text.values())
    assert all(
        lang in model.languages and rejected
        for lang, rejected in predictions[len(expected_by_text) :]
    )
    assert all(0 <= row["score"] <= 1 for row in rows_by_id.values())


def test_held_out_documents_have_high_accuracy_and_low_rejection_rate(spark, data_dir):
    predictions = index_by_key(document_languages(spark, data_dir))
    docs = run_duckdb_query(data_dir, "FROM documents")
    assert len(predictions) == len(docs)
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0]
    assert {doc["doc_id"] for doc in held_out} == {
        doc_id for doc_id, row in predictions.items() if row["held_out"]
    }
    assert (
        np.mean(
            [predictions[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out]
        )
        > 0.98
    )
    assert np.mean([predictions[doc["doc_id"]]["rejected"] for doc in held_out]) < 0.01


def test_breaks_ties_alphabetically_by_language(spark):
    docs = create_labelled_df(spark, [("same words", "b"), ("same words", "a")])
    assert (
        collect_sorted_tuples(
            identify_languages(docs, fit_language_model(docs)), "lang_pred", "rejected"
        )
        == [("a", False)] * 2
    )


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark, model):
    docs = documents(spark, ["lale muna"] * 3, [1, 1, None])
    predictions = identify_languages(
        docs.withColumns({"score": lit("mine"), "lang": lit("hard")}), model
    )
    assert predictions.columns == [
        "doc_id",
        "text",
        "lang",
        "lang_pred",
        "score",
        "rejected",
    ]
    assert collect_sorted_tuples(predictions, "doc_id", "lang_pred") == [
        (doc_id, "soft") for doc_id in (None, 1, 1)
    ]


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    empty_df = create_labelled_df(spark, [])
    model = fit_language_model(empty_df)
    assert identify_languages(empty_df, model).isEmpty()
    predictions = identify_languages(documents(spark, ["words", "1"]), model)
    assert collect_sorted_tuples(
        predictions, "doc_id", "lang_pred", "score", "rejected"
    ) == [(0, "und", 0, False), (1, "und", 0, True)]
