"""Document toxicity scoring based on clauses matched by a weighted finite-state grammar.

Training on labelled documents learns the corpus-specific insult words and stems, and calibrates the mapping from a
document's matched clauses to a probability.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    explode,
    length,
    lit,
    size,
    split,
    struct,
    substring,
    when,
    xxhash64,
)

from tagtrail.llm.batches import WordCache, add_computed_columns, chunks, map_batches
from tagtrail.llm.clause_grammar import (
    ALPHABET,
    INSULT,
    THREAT,
    GrammarWeights,
    compose_grammar,
    match_clauses,
)
from tagtrail.llm.lexicon import (
    STEM_LENGTHS,
    STEM_WILDCARD,
    WORD_PATTERN,
    Lexicon,
    normalize_text,
    split_tokens,
)
from tagtrail.llm.tables import Workspace
from tagtrail.operators.relational import top_n_per_key, union_all

# Minimum ratio of a term's frequency in toxic text to its frequency in clean text for it to count as an insult.
_INSULT_LIFT = 20

# A lexicon word is harmless in this corpus if at least this many clean documents use it and its lift is below the limit.
_MIN_HARMLESS_USES = 3
_HARMLESS_LIFT = 3

# Scale of the length feature. Below roughly this many words, length has little effect on chance matches.
_SHORT_TEXT_WORDS = 500

_CALIBRATION_STEPS = 100

# L2 penalty pulling each coefficient towards its initial value. The length coefficient is penalised most, so that
# length only discounts a match when the evidence is strong.
_REGULARIZATION_STRENGTHS = np.array([0.2, 0.2, 0.2, 10.0])

_RESULT_SCHEMA = (
    "clauses array<struct<number int, pattern string, weight double>>, weight double, n_symbols bigint, "
    "score double, predicted int"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, grammar weights and logistic regression coefficients for scoring documents.

    The coefficients are the intercept, followed by those for the log-scaled total clause weight, clause count and
    text length. The defaults are usable without training.
    """

    lexicon: Lexicon = field(default_factory=Lexicon)
    weights: GrammarWeights = GrammarWeights()
    coefficients: tuple[float, ...] = (-4.0, 8.0, 0.0, 0.0)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Score each document by running the grammar over its full `text`. Does not shuffle.

    Adds the matched `clauses`, their total `weight`, `n_symbols` (the number of word and punctuation tokens), a
    `score` from 0 to 1, and `predicted`, which is 1 if the score is at least 0.5. A null or empty text has no clauses
    and scores like any short text without matches. Returns one row per input row, including duplicates, with the
    columns in `keep` (default: all). Added columns overwrite input columns of the same name.
    """
    table = compose_grammar(model.weights).table()
    insult_symbol = ALPHABET.index(INSULT)
    threat_symbol = ALPHABET.index(THREAT)

    def score_batch(texts: pa.Array, cache: WordCache) -> list:
        sequences = cache.translate(split_tokens(texts), model.lexicon.read).to_pylist()
        clauses = [
            (
                list(match_clauses(table, seq))
                if insult_symbol in seq or threat_symbol in seq
                else []
            )
            for seq in sequences
        ]
        weights = [
            sum((weight for _, _, weight in matches), 0.0) for matches in clauses
        ]
        lengths = [len(seq) for seq in sequences]
        scores = _sigmoid(
            _build_features(weights, [len(matches) for matches in clauses], lengths)
            @ model.coefficients
        )
        return [clauses, weights, lengths, scores, (scores >= 0.5).astype(np.int32)]

    def make_scorer():
        cache = WordCache()
        return lambda texts: score_batch(texts, cache)

    return add_computed_columns(
        docs, "text", _RESULT_SCHEMA, make_scorer, keep, WordCache.CHUNK_BYTES
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_label: int = 5000,
    initial_model: ToxicityModel = ToxicityModel(),
) -> ToxicityModel:
    """Fit a model to documents (`doc_id`, `text`) and their labels (`doc_id`, `toxic` as 0 or 1).

    Samples at most `examples_per_label` documents per class by id hash, and weights them to match the class
    distribution of all labelled documents. Null labels and labels without a document are ignored. Ids are
    deduplicated, and an id with conflicting labels is treated as toxic. Returns `initial_model` unchanged if either
    class has no words.
    """
    workspace = Workspace(docs.sparkSession)
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    doc_labels = workspace.save(
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    examples = workspace.save(_sample_examples(docs, doc_labels, examples_per_label))
    word_counts = workspace.save(_count_words(examples))
    totals = word_counts.agg(
        F.sum("uses").alias("toxic"), F.sum("clean").alias("clean")
    ).first()
    model = initial_model
    if totals.toxic and totals.clean:
        model = replace(
            initial_model,
            lexicon=_learn_lexicon(
                word_counts, totals.toxic / totals.clean, initial_model.lexicon
            ),
        )
        label_counts = dict(
            doc_labels.filter(col("toxic").isin(0, 1))
            .groupBy("toxic")
            .count()
            .collect()
        )
        model = _calibrate(
            model,
            examples,
            [max(1, label_counts[label] / examples_per_label) for label in (0, 1)],
        )
    workspace.keep_only()
    return model


def _sample_examples(
    docs: DataFrame, doc_labels: DataFrame, examples_per_label: int
) -> DataFrame:
    order = [xxhash64("doc_id"), "doc_id"]
    sampled = union_all(
        doc_labels.filter(col("toxic") == label)
        .orderBy(*order)
        .limit(examples_per_label)
        for label in (0, 1)
    )
    examples = docs.select(col("doc_id").cast("bigint"), "text").join(
        broadcast(sampled), "doc_id"
    )
    deduplicated = top_n_per_key(
        examples.filter(col("text").isNotNull()), ["doc_id"], [xxhash64("text")]
    )
    return deduplicated.repartition(docs.sparkSession.sparkContext.defaultParallelism)


def _count_words(examples: DataFrame) -> DataFrame:
    """Count each word's clean documents (`clean`), toxic documents (`uses`) and distinct toxic contexts (`toxic`).

    A context is the pair of words around the word's first occurrence in a document. Distinct contexts are used as
    evidence because otherwise every rare word in a heavily duplicated toxic document would be learned as an insult.
    """

    def extract_word_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            row_indices, words, contexts = [], [], []
            for row_index, example in enumerate(chunk.to_pylist()):
                tokens = [
                    "",
                    *WORD_PATTERN.findall(normalize_text(example["text"])),
                    "",
                ]
                first_positions = {tokens[i]: i for i in range(len(tokens) - 2, 0, -1)}
                row_indices += [row_index] * len(first_positions)
                words += first_positions
                contexts += [
                    f"{tokens[i - 1]} {tokens[i + 1]}" if example["toxic"] else None
                    for i in first_positions.values()
                ]
            doc_ids = chunk["doc_id"].take(pa.array(row_indices, pa.int32()))
            columns = [
                doc_ids,
                pa.array(words, pa.string()),
                pa.array(contexts, pa.string()),
            ]
            yield pa.record_batch(columns, names=["doc_id", "word", "context"])

    texts = examples.withColumn("text", col("text").cast("binary"))
    toxic_doc_id = when(col("context").isNotNull(), col("doc_id"))
    return (
        map_batches(
            texts, extract_word_contexts, "doc_id bigint, word string, context string"
        )
        .groupBy("word")
        .agg(
            count_distinct("context").alias("toxic"),
            F.count("context").alias("uses"),
            count_if(col("context").isNull()).alias("clean"),
            F.min(toxic_doc_id).alias("first_doc"),
            F.max(toxic_doc_id).alias("last_doc"),
        )
    )


def _word_and_stems() -> Column:
    """Return an array column containing `word` and its wildcard stems."""
    stems = [
        when(length("word") > n, concat(substring("word", 1, n), lit(STEM_WILDCARD)))
        for n in STEM_LENGTHS
    ]
    return array_compact(array("word", *stems))


def _learn_lexicon(
    word_counts: DataFrame, prior_odds: float, lexicon: Lexicon
) -> Lexicon:
    """Extend the lexicon with terms that are significantly overrepresented in toxic documents.

    `prior_odds` is the baseline odds of a word occurrence being toxic. A term must occur in at least two toxic
    documents. A stem's counts exclude its most toxic next letter, so that a single longer stem or word cannot make
    it significant.
    """
    toxic, clean = col("toxic"), col("clean")
    doc_id_bounds = F.min("first_doc").alias("first_doc"), F.max("last_doc").alias(
        "last_doc"
    )
    counts_by_next_letter = (
        word_counts.withColumn("term", explode(_word_and_stems()))
        .groupBy("term", substring("word", length("term"), 1))
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"), *doc_id_bounds)
    )
    excluded_counts = when(
        col("term").endswith(STEM_WILDCARD), F.max(struct(toxic, clean))
    )
    counts = [
        (F.sum(name) - coalesce(excluded_counts[name], lit(0))).alias(name)
        for name in ("toxic", "clean")
    ]
    terms = (
        counts_by_next_letter.groupBy("term")
        .agg(*counts, *doc_id_bounds)
        .filter(col("first_doc") < col("last_doc"))
    )

    def log_ratio(count: Column, expected_share: float) -> Column:
        return when(
            count > 0, count * F.log(count / ((toxic + clean) * expected_share))
        ).otherwise(0.0)

    # By the Chernoff bound, at most about one word in the vocabulary is expected to exceed this threshold by chance.
    is_significant = log_ratio(toxic, prior_odds / (1 + prior_odds)) + log_ratio(
        clean, 1 / (1 + prior_odds)
    ) > log(1 + word_counts.count())
    insults = [
        row.term
        for row in terms.filter(
            is_significant & (toxic >= _INSULT_LIFT * prior_odds * clean)
        ).collect()
    ]
    is_offensive = arrays_overlap(
        _word_and_stems(), split(lit(" ".join([*insults, *lexicon.offences()])), " ")
    )
    harmless = word_counts.filter(
        (clean >= _MIN_HARMLESS_USES)
        & (col("uses") < _HARMLESS_LIFT * prior_odds * clean)
        & is_offensive
    )
    return lexicon.revised(insults, [row.word for row in harmless.collect()])


def _build_features(
    weights: Sequence[float], n_clauses: Sequence[int], n_symbols: Sequence[int]
) -> np.ndarray:
    raw_features = np.column_stack(
        [weights, n_clauses, np.divide(n_symbols, _SHORT_TEXT_WORDS)]
    )
    return np.column_stack([np.ones(len(raw_features)), np.log1p(raw_features)])


def _calibrate(
    model: ToxicityModel, examples: DataFrame, class_weights: Sequence[float]
) -> ToxicityModel:
    """Fit the coefficients by logistic regression with damped Newton steps, regularised towards their initial values.

    An example with label `i` has sample weight `class_weights[i]`, the number of labelled documents it represents.
    """
    scored = score_toxicity(examples, model, ["doc_id", "toxic"]).withColumn(
        "clauses", size("clauses")
    )
    rows = scored.toArrow().sort_by("doc_id")
    features = _build_features(
        *(rows[name].to_numpy() for name in ("weight", "clauses", "n_symbols"))
    )
    labels = rows["toxic"].to_numpy()
    sample_weights = np.take(class_weights, labels)
    coefficients = np.array(model.coefficients)
    for _ in range(_CALIBRATION_STEPS):
        scores = _sigmoid(features @ coefficients)
        gradient = features.T @ (
            sample_weights * (scores - labels)
        ) + _REGULARIZATION_STRENGTHS * (coefficients - model.coefficients)
        hessian = (
            features.T * sample_weights * scores * (1 - scores)
        ) @ features + np.diag(_REGULARIZATION_STRENGTHS)
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, 2 * np.abs(step).max())
    return replace(model, coefficients=tuple(coefficients.tolist()))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
