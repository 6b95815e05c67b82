"""Tests for near-duplicate clustering, checked against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tagtrail.llm.batches import rebatch_by_key
from tagtrail.llm.collisions import SimilarityConfig, link_documents
from tagtrail.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tagtrail.llm.queries import near_duplicate_groups
from tagtrail.llm.shingles import compute_shingle_sets
from tagtrail.llm.sql import NEAR_DUPLICATE_GROUPS
from tests.llm.support import documents, run_duckdb_query, prose
from tests.support import assert_same_rows, session_conf, collect_sorted_tuples

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\n",
    "a",
    " A\r\n",
    "a b",
    "a\u00a0b",
    "É",
    "é",
    "a b c d e",
    "a b c d",
    "x " * 9,
]


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return (
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def brute_force_clusters(texts: list[str | None]) -> list[tuple]:
    shingle_sets, component_ids = list(map(shingles, texts)), list(range(len(texts)))
    for (left_id, left_set), (right_id, right_set) in combinations(
        enumerate(shingle_sets), 2
    ):
        intersection_size = len(left_set & right_set)
        if left_set and 100 * intersection_size >= 75 * (
            len(left_set) + len(right_set) - intersection_size
        ):
            min_label, max_label = sorted(
                (component_ids[left_id], component_ids[right_id])
            )
            component_ids = [
                min_label if label == max_label else label for label in component_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(component_ids)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    edited_words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited_words[index] = f"edit{rng.randrange(10**9)}"
    return edited_words


@pytest.fixture(scope="module")
def corpus() -> list[str | None]:
    rng = random.Random(1)
    base_words, shared_prefix, chain_words, long_doc = (
        prose(rng, count) for count in (120, 60, 400, 60_000)
    )
    boundary_words = [f"w{i}" for i in range(105)]
    word_lists = [
        *(apply_random_edits(rng, base_words, rng.randint(0, 6)) for _ in range(120)),
        *(shared_prefix + prose(rng, rng.randint(3, 25)) for _ in range(60)),
        *(chain_words[start : start + 100] for start in range(0, 300, 12)),
        *(prose(rng, rng.randint(1, 80)) for _ in range(40)),
        # Sharing 75 of 100 shingles meets the Jaccard threshold; 75 of 101 does not.
        *(boundary_words[:79], boundary_words[:104]),
        *(
            [word.upper() + "!" for word in boundary_words[:count]]
            for count in (79, 105)
        ),
        *(long_doc, apply_random_edits(rng, long_doc, 50), long_doc[:20_000]),
    ]
    texts = [*map(" ".join, word_lists), *EDGE_CASE_TEXTS]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "block_bytes", [1 << 22, 20_000], ids=["whole families", "cut families"]
)
def test_clusters_match_brute_force(spark, corpus, block_bytes):
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        clusters_df = find_near_duplicates(
            documents(spark, corpus), block_bytes=block_bytes
        )
        assert collect_sorted_tuples(
            clusters_df.drop("n_rows")
        ) == brute_force_clusters(corpus)


def test_query_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        near_duplicate_groups(spark, data_dir),
        run_duckdb_query(data_dir, NEAR_DUPLICATE_GROUPS),
    )


def test_handles_duplicate_ids_null_ids_and_column_collisions(spark):
    texts = ["one two", "one two", "One  two", "three", "three", "four", "five", None]
    docs = documents(spark, texts, [5, 5, 7, None, None, 9, 9, -1])
    deduplicated_df = drop_near_duplicates(
        docs.withColumns({"kept": lit("mine"), "row": lit(0)})
    )
    assert deduplicated_df.columns == ["doc_id", "text", "kept", "row"]
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "mine") for doc_id in (None, None, -1, 5, 9)
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_linking_near_duplicates_returns_spanning_tree_instead_of_all_pairs():
    rng = random.Random(2)
    base_words = prose(rng, 300)
    texts = [" ".join(apply_random_edits(rng, base_words, 1)) for _ in range(500)]
    batch = pa.record_batch(
        {"text": texts, "component": range(500), "side": range(500)}
    )
    assert link_documents(batch, SimilarityConfig()).num_rows == 499


def test_minhash_collisions_estimate_jaccard_similarity_and_exceed_threshold():
    word_lists = [[f"{pair_id}-{i}" for i in range(104)] for pair_id in range(400)]
    texts = pa.array(
        [" ".join(words[:count]) for words in word_lists for count in (79, 104)]
    )
    signatures = compute_shingle_sets(texts, 5).signatures(128)
    collisions = (signatures[0::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(
        96, abs=1
    ) and collisions.std() == pytest.approx(4.9, abs=0.6)
    assert collisions.min() > SimilarityConfig().min_collisions > 64


def test_rebatching_splits_at_key_boundaries():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 2], [2], [3], [3, 4, 5])
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1, 1, 1],
        [2, 2],
        [3, 3, 4],
        [5],
    ]
