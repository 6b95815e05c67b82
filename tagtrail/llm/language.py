"""Language identification with a nearest-centroid classifier over TF-IDF vectors of character n-grams.

Each language has several centroids, fitted by spherical k-means, to cover different scripts, registers and text
lengths. A text that is far from every centroid is rejected as not belonging to any trained language.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, min_by, pmod, size, xxhash64

from tagtrail.llm.batches import add_computed_columns, lengths_to_offsets
from tagtrail.llm.tables import Workspace, broadcast_if_small
from tagtrail.operators.relational import top_n_per_key

UNDETERMINED = "und"

# Limits the model size, since every task holds a copy and each centroid takes 256 KB.
MAX_CENTROIDS = 1024

_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
_K_MEANS_ITERATIONS = 8
_CHUNK_BYTES = 1 << 17

# Matches ASCII words containing a digit or an at sign (keys, addresses, numbers), which carry no language signal.
_IDENTIFIER_CHAR_RE = re.compile("[0-9@]")
_IDENTIFIER_RE = re.compile(r"(?<!\S)(?=\S*[0-9@])[!-~]++(?!\S)")

# A prime near 2**32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(2654435761)


@dataclass(frozen=True)
class LanguageModel:
    """L2-normalized centroids, one per column, with the language and spread of each.

    A text with `n` distinct n-grams has an expected cosine similarity of `sqrt(n / (n + spread))` to the nearest
    centroid of its language, because a short text contains only a few of the language's n-grams.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    spreads: np.ndarray


def fit_language_model(
    docs: DataFrame, examples_per_language: int = 1000, centroids_per_language: int = 4
) -> LanguageModel:
    """Fit a model on documents (`doc_id`, `text`, `lang`), sampling up to `examples_per_language` by id hash.

    Rows with a null in any of these columns, or without letters, are ignored. Ids are deduplicated per language.
    """
    workspace = Workspace(docs.sparkSession)
    key_columns = ["doc_id", "lang"]
    labelled = docs.select(*key_columns, "text").dropna(subset=key_columns)
    # Sample one example per hash bucket, so that no single task has to rank a whole language.
    buckets = labelled.groupBy(
        "lang", pmod(F.hash("doc_id"), lit(examples_per_language))
    )
    sample_keys = workspace.save(
        buckets.agg(min_by("doc_id", xxhash64("doc_id")).alias("doc_id")).select(
            *key_columns
        )
    )
    if (
        sample_keys.select("lang").distinct().count() * centroids_per_language
        > MAX_CENTROIDS
    ):
        raise ValueError(
            f"There are too many languages for a model of {MAX_CENTROIDS} centroids."
        )
    sample = top_n_per_key(
        labelled.join(broadcast_if_small(sample_keys), key_columns, "left_semi"),
        key_columns,
        [xxhash64("text")],
    )
    ngram_counts = add_computed_columns(
        sample,
        "text",
        "features array<int>, counts array<int>",
        _make_ngram_counter,
        key_columns,
        _CHUNK_BYTES,
    )
    examples = workspace.save(ngram_counts.filter(size("features") > 0))

    feature_counts = (
        examples.select(explode("features").alias("feature"))
        .groupBy("feature")
        .count()
        .toArrow()
    )
    doc_frequency = np.zeros(_NUM_FEATURES)
    doc_frequency[feature_counts["feature"].to_numpy()] = feature_counts[
        "count"
    ].to_numpy()
    idf = (1 + np.log((1 + examples.count()) / (1 + doc_frequency))).astype(np.float32)

    def fit_language(language_examples: pa.Table) -> pa.Table:
        return _fit_centroids(
            language_examples.sort_by("doc_id"), idf, centroids_per_language
        )

    clusters = examples.groupBy("lang").applyInArrow(
        fit_language, "lang string, centroid array<float>, spread double"
    )
    clusters = clusters.toArrow().sort_by("lang")
    workspace.keep_only()
    centroids = (
        clusters["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
        .T.copy()
    )
    return LanguageModel(
        idf,
        centroids,
        tuple(clusters["lang"].to_pylist()),
        clusters["spread"].to_numpy(),
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_similarity_ratio: float = 0.25,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Classify each full `text` by its nearest centroid, adding `lang_pred`, `score` (cosine) and `rejected`.

    A text is rejected if its score is below `min_similarity_ratio` times the expected score for its length and
    language. Null texts and texts without letters are labelled `und` with score 0 and rejected. Ties are broken by
    language name. An empty model labels every text `und` but rejects only those without letters.

    Returns one row per input row, including duplicates, with the columns in `keep` (all by default). Added columns
    replace existing ones of the same name. Does not shuffle.
    """
    labels = pa.array([*model.languages, UNDETERMINED])

    def classify(features: np.ndarray, counts: np.ndarray, offsets: np.ndarray) -> list:
        sizes = np.diff(offsets)
        if not model.languages:
            return [[UNDETERMINED] * len(sizes), np.zeros(len(sizes)), sizes == 0]
        similarities = _cosine_similarities(
            list(_iter_tfidf_vectors(features, counts, offsets, model.idf)),
            model.centroids,
        )
        nearest = similarities.argmax(axis=1)
        score = similarities.max(axis=1).clip(0, 1).astype(np.float64)
        expected_score = np.sqrt(sizes / (sizes + model.spreads[nearest]))
        language = labels.take(np.where(sizes > 0, nearest, len(model.languages)))
        return [
            language,
            score,
            (sizes == 0) | (score < min_similarity_ratio * expected_score),
        ]

    def make_classifier():
        letter_table = _build_letter_table()
        return lambda texts: classify(*_count_ngrams(texts, letter_table))

    return add_computed_columns(
        docs,
        "text",
        "lang_pred string, score double, rejected boolean",
        make_classifier,
        keep,
        _CHUNK_BYTES,
    )


def _build_letter_table() -> np.ndarray:
    """Build a lookup table that maps each letter's code point to itself and all others to 0."""
    code_points = np.arange(0x110000, dtype=np.uint32)
    return code_points * np.strings.isalpha(code_points.view("U1"))


def _make_ngram_counter():
    letter_table = _build_letter_table()

    def count_batch(texts: pa.Array) -> list:
        *columns, offsets = _count_ngrams(texts, letter_table)
        return [
            pa.ListArray.from_arrays(offsets, column.astype(np.int32))
            for column in columns
        ]

    return count_batch


def _strip_identifiers(text: str) -> str:
    """Remove keys and addresses, which would dominate a short text, unless that would leave no letters."""
    stripped = (
        _IDENTIFIER_RE.sub("", text) if _IDENTIFIER_CHAR_RE.search(text) else text
    )
    return stripped if any(map(str.isalpha, stripped)) else text


def _count_ngrams(
    texts: pa.Array, letter_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct hashed n-grams of each text, their counts, and each text's offsets into both arrays.

    N-grams are taken from lowercased runs of letters, padded with a boundary marker at both ends.
    """
    raw_texts = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    padded = [
        f" {_strip_identifiers(text.decode(errors='replace')).lower()} "
        for text in raw_texts
    ]
    code_points = letter_table.take(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    )
    text_keys = np.arange(len(padded) + 1, dtype=np.uint32) << _FEATURE_BITS
    text_key_by_char = np.repeat(text_keys[:-1], [len(text) for text in padded])
    is_letter = code_points > 0
    within_word_masks = (is_letter, is_letter[:-1] | is_letter[1:], is_letter[1:-1])
    keys = []
    hashes = np.ones(len(code_points), np.uint32)
    for shift in range(_MAX_NGRAM_LENGTH):
        hashes = hashes[: len(code_points) - shift]
        hashes = ((hashes ^ hashes >> 15) + code_points[shift:]) * _HASH_MULTIPLIER
        keys.append(
            (hashes >> (32 - _FEATURE_BITS) | text_key_by_char[: len(hashes)])[
                within_word_masks[shift]
            ]
        )
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return (
        unique_keys & (_NUM_FEATURES - 1),
        counts,
        np.searchsorted(unique_keys, text_keys),
    )


def _iter_tfidf_vectors(
    features: np.ndarray, counts: np.ndarray, offsets: np.ndarray, idf: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    weights = (1 + np.log(counts.astype(np.float32))) * idf.take(features)
    for start, end in pairwise(offsets.tolist()):
        text_weights = weights[start:end]
        yield features[start:end], text_weights / np.sqrt(text_weights @ text_weights)


def _cosine_similarities(
    vectors: list[tuple[np.ndarray, np.ndarray]], centroids: np.ndarray
) -> np.ndarray:
    return np.stack(
        [weights @ centroids.take(features, axis=0) for features, weights in vectors]
    )


def _fit_centroids(examples: pa.Table, idf: np.ndarray, k: int) -> pa.Table:
    """Run spherical k-means on one language's sample, initializing clusters by quantile of similarity to the mean."""
    features, counts = (
        examples[name].combine_chunks() for name in ("features", "counts")
    )
    sizes = features.value_lengths().to_numpy()
    vectors = list(
        _iter_tfidf_vectors(
            features.flatten().to_numpy(),
            counts.flatten().to_numpy(),
            lengths_to_offsets(sizes),
            idf,
        )
    )

    def compute_centroids(assignments: np.ndarray) -> np.ndarray:
        sums = np.zeros((k, _NUM_FEATURES), np.float32)
        for cluster, (indices, weights) in zip(assignments, vectors, strict=True):
            sums[cluster, indices] += weights
        sums = sums[np.unique(assignments)]
        return (sums / np.linalg.norm(sums, axis=1, keepdims=True)).T.copy()

    similarity_to_mean = _cosine_similarities(
        vectors, compute_centroids(np.zeros(len(vectors), int))
    )[:, 0]
    assignments = (
        similarity_to_mean.argsort(kind="stable").argsort() * k // len(vectors)
    )
    for _ in range(_K_MEANS_ITERATIONS):
        centroids = compute_centroids(assignments)
        assignments = _cosine_similarities(vectors, centroids).argmax(axis=1)
    # Estimate the spread from the mean of all examples, since a small cluster's centroid overfits its members.
    spread = max(1.0, float(np.median(sizes * (1 / similarity_to_mean**2 - 1))))
    n_centroids = centroids.shape[1]
    return pa.table(
        {
            "lang": examples["lang"].take([0] * n_centroids),
            "centroid": pa.array(list(centroids.T), pa.list_(pa.float32())),
            "spread": [spread] * n_centroids,
        }
    )
