"""Test the clause grammar and supervised training of the toxicity model. All abusive sentences are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

from tagtrail.llm.clause_grammar import (
    ALPHABET,
    END,
    INSULT,
    NEGATION,
    GrammarWeights,
    compose_grammar,
    negation,
    build_offence_transducer,
)
from tagtrail.llm.queries import toxicity_scores
from tagtrail.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tests.llm.support import index_by_key, documents, run_duckdb_query, prose, table
from tests.support import collect_sorted_tuples

TOXICITY_CASES = {
    None: ([], 0),
    "": ([], 0),
    "What a fine day.": ([], 0),
    "You are an IDIOT!": (["insult + target"], 1),
    "Stupid moron": (["repeated insult"], 1),
    "You are not an idiot.": (["negated insult"], 0),
    "You aren't stupid.": (["negated insult"], 0),
    "No, you idiot.": (["insult + target"], 1),
    "It is not. Idiot.": (["insult"], 1),
    "Not that it matters much to you idiot": (["insult + target"], 1),
    "Sam said that you are an idiot.": (["reported insult"], 0),
    'The note read "Go away. I will kill you" in red.': (["reported threat"], 0),
    'An open " mark\nyou moron': (["insult + target"], 1),
    "I will kill you.": (["threat + target"], 1),
    "I would never hurt you.": (["negated threat"], 0),
    "Kill the process. Then you restart it.": (["threat"], 0),
    "Du bist ein Dummkopf. Tu n'es pas un imbécile.": (
        ["insult + target", "negated insult"],
        1,
    ),
    "All is well. " * 200_000 + "I will strangle you": (["threat + target"], 1),
}


def labels(spark, rows):
    return table(spark, rows, "doc_id bigint, toxic int")


def test_classifies_clauses_by_pattern(spark):
    rows = index_by_key(
        score_toxicity(documents(spark, TOXICITY_CASES), ToxicityModel(), ["doc_id"])
    )
    actual = [
        ([clause["pattern"] for clause in rows[i]["clauses"]], rows[i]["predicted"])
        for i in range(len(TOXICITY_CASES))
    ]
    assert actual == list(TOXICITY_CASES.values())
    assert all(
        0 < row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows.values()
    )


def test_composition_matches_running_transducers_sequentially():
    def run_transducer(transducer, symbols):
        state = transducer.start
        outputs = []
        total_weight = 0.0
        for symbol in symbols:
            state, output, weight = transducer.arc(state, symbol)
            outputs = [*outputs, output]
            total_weight = total_weight + weight
        return outputs, total_weight

    first = negation(2)
    second = build_offence_transducer(INSULT, 1.0, GrammarWeights())
    symbols = random.Random(0).choices([*ALPHABET, INSULT, NEGATION, END], k=500)
    assert run_transducer(first.compose(second), symbols) == run_transducer(
        second, run_transducer(first, symbols)[0]
    )
    assert len(compose_grammar().table()) < 1000


def test_learns_corpus_specific_insults_from_labels(spark):
    rng = random.Random(6)
    insults = [
        "gronk",
        *(f"zorb{suffix}" for suffix in ("ak", "el", "ish", "on", "us")),
    ]

    def make_text(*extra_words):
        words = [*prose(rng, 40), "punch", *extra_words]
        return " ".join(rng.sample(words, len(words)))

    duplicated_text = make_text("gronk", "zorbel") + " my quiet harbour town"
    toxic_texts = [
        *(make_text(*rng.choices(insults, k=3)) for _ in range(60)),
        *[duplicated_text] * 40,
    ]
    texts = [*toxic_texts, *(make_text() for _ in range(500)), None, ""]
    label_rows = [(i, int(i < len(toxic_texts))) for i in range(len(texts))] + [
        (0, 0),
        (None, 1),
        (9999, 1),
        (200, None),
    ]
    model = fit_toxicity_model(
        documents(spark, texts).withColumn("toxic", lit(1)), labels(spark, label_rows)
    )

    unseen_texts = [
        make_text("gronk", "gronk"),
        make_text("zorbette", "Zorbak!"),
        make_text("harbour", "quiet", "town"),
        "I punch you",
    ]
    scored_df = score_toxicity(documents(spark, unseen_texts), model)
    assert collect_sorted_tuples(scored_df, "doc_id", "predicted") == [
        (0, 1),
        (1, 1),
        (2, 0),
        (3, 0),
    ]


def test_held_out_f1_score_exceeds_threshold(spark, data_dir):
    scores = index_by_key(toxicity_scores(spark, data_dir))
    label_rows = run_duckdb_query(data_dir, "FROM labels")
    assert len(scores) == len(
        run_duckdb_query(data_dir, "SELECT doc_id FROM documents")
    )
    pairs = [
        (row["toxic"], scores[row["doc_id"]]["predicted"])
        for row in label_rows
        if scores[row["doc_id"]]["held_out"]
    ]
    true_positives, false_negatives, false_positives = (
        pairs.count(pair) for pair in ((1, 1), (1, 0), (0, 1))
    )
    assert (
        2 * true_positives / (2 * true_positives + false_negatives + false_positives)
        > 0.85
    )


@pytest.mark.parametrize("known", [[], [(0, 1)]], ids=["no labels", "one label"])
def test_fit_returns_default_model_with_too_few_labels(spark, known):
    assert (
        fit_toxicity_model(documents(spark, ["some words"]), labels(spark, known))
        == ToxicityModel()
    )


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    docs_df = documents(spark, ["you idiot"] * 3, [1, 1, None]).withColumns(
        {"score": lit("mine"), "a.b": lit(2)}
    )
    scored_df = score_toxicity(docs_df, ToxicityModel())
    assert scored_df.columns.count("score") == 1
    assert collect_sorted_tuples(scored_df, "doc_id", "`a.b`", "predicted") == [
        (doc_id, 2, 1) for doc_id in (None, 1, 1)
    ]


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert score_toxicity(
        docs_df, fit_toxicity_model(docs_df, labels(spark, [(0, 1), (1, 0)]))
    ).isEmpty()
