"""Test secret scanning against a plain regex reference implementation. All credentials are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, size

from tagtrail.llm.queries import secret_report
from tagtrail.llm.secret_scan import MASK, RULES, SecretRule, find_secrets, search_index
from tagtrail.llm.trigrams import (
    AND,
    MATCH_ALL,
    build_index,
    find_candidates,
    build_trigram_query,
    trigrams_of,
)
from tests.llm.support import index_by_key, documents, run_duckdb_query
from tests.support import collect_sorted_tuples

ACCESS_KEY = "AKIA" + "MADEUP0123456789"
HEX = "0123456789abcdef01234567"

EXPECTED_SPANS = {
    None: [],
    "": [],
    "the token of a secret password": [],
    "token=short": [],
    '😀 PassWd\' : "hunter22"': [("assign", 2, 21)],
    "token: token: abcdefgh": [],
    "ſecret=abcdefgh to\u212aen=abcdefgh": [],
    f"apikey={HEX}": [("assign", 0, 31), ("hex", 7, 31)],
    f"{ACCESS_KEY[:-1]} x{ACCESS_KEY} {HEX[1:]} {HEX.upper()}": [("access", 21, 41)],
    f"{ACCESS_KEY.lower()} ghp_{'X' * 36}": [("github_token", 21, 61)],
    "see ftp://ann:made-up@example.com": [("url_password", 7, 22)],
    "filler " * 400_000 + "API_KEY = abcdef": [("assign", 2_800_000, 2_800_016)],
}


def find_reference_spans(text: str) -> list[tuple[int, int, str, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_rule = [
        [
            match
            for match in re.finditer(assignment_pattern, text, re.IGNORECASE | re.ASCII)
            if len(match[2]) >= 6
        ],
        [match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 20],
        [match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 24],
    ]
    kinds = ("assign", "access", "hex")
    return sorted(
        (match.start(), i, kinds[i], match.end())
        for i, matches in enumerate(matches_by_rule)
        for match in matches
    )


def matches_query(text: str, query) -> bool:
    if isinstance(query, int):
        return query.to_bytes(3) in text.encode().lower()
    return (all if query[0] == AND else any)(
        matches_query(text, subquery) for subquery in query[1]
    )


def get_secret_spans(row) -> list[tuple]:
    return [tuple(span.values()) for span in row["secrets"]]


def test_finds_expected_spans(spark):
    rows = index_by_key(find_secrets(documents(spark, EXPECTED_SPANS), keep=["doc_id"]))
    assert [get_secret_spans(rows[i]) for i in range(len(EXPECTED_SPANS))] == list(
        EXPECTED_SPANS.values()
    )


def test_report_matches_full_scan(spark, data_dir):
    report = index_by_key(secret_report(spark, data_dir))
    docs = run_duckdb_query(data_dir, "FROM documents")
    assert len(report) == len(docs) and any(row["n_hex"] for row in report.values())
    for doc in docs:
        spans, row = find_reference_spans(doc["text"] or ""), report[doc["doc_id"]]
        formatted_spans = [f"{kind}:{start}:{end}" for start, _, kind, end in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(spans)
        assert set(formatted_spans) <= set(row["spans"].split(","))


def test_queries_contain_only_required_trigrams():
    assert {
        code.to_bytes(3) for code in trigrams_of(build_trigram_query("AKIA[A-Z0-9]+"))
    } == {b"aki", b"kia"}
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert (
        build_trigram_query("abc|x")
        == build_trigram_query("(abc)*")
        == build_trigram_query("[^a]bc")
        == MATCH_ALL
    )
    assert not matches_query("abce", build_trigram_query("ab[cd]e.*fgh"))


REGEX_STRATEGY = st.recursive(
    st.sampled_from(
        [
            "a",
            "B",
            "ab",
            "abc",
            "é",
            "[ab]",
            "[a-c]",
            "[^a]",
            ".",
            r"\b",
            "(?i:ab)",
            "(?=a)",
        ]
    ),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.lists(inner, min_size=2, max_size=3).map(
            lambda options: f"({'|'.join(options)})"
        ),
        st.tuples(inner, st.sampled_from(["?", "*", "+", "{2}", "{4}", "{2,3}?"])).map(
            lambda p: f"({p[0]}){p[1]}"
        ),
    ),
    max_leaves=6,
)


@settings(max_examples=400, deadline=None, database=None)
@given(
    REGEX_STRATEGY, st.lists(st.text("abcABé ", max_size=12), min_size=20, max_size=20)
)
def test_trigram_query_has_no_false_negatives(pattern, texts):
    query = build_trigram_query(pattern)
    assert all(
        matches_query(text, query)
        for text in texts
        if re.search(pattern, text, re.ASCII)
    )


def test_posting_lists_prune_candidates(spark):
    index = build_index(
        documents(spark, ["aki", "kia", "KIA AKI", "ak", "ia", None]).coalesce(1)
    )
    (segment,) = index.toArrow().to_struct_array()
    assert find_candidates(segment, build_trigram_query("AKIA.+")).tolist() == [2]


@pytest.mark.parametrize(
    "trigrams",
    [None, trigrams_of(build_trigram_query("unrelated"))],
    ids=["whole", "partial"],
)
def test_persisted_index_supports_new_rules(spark, tmp_path, trigrams):
    build_index(documents(spark, ["pin 1234", "spin", "no"]), trigrams).write.parquet(
        str(tmp_path / "index")
    )
    rows = index_by_key(
        search_index(
            spark.read.parquet(str(tmp_path / "index")), [SecretRule("pin", r"pin \d+")]
        )
    )
    assert [get_secret_spans(rows[i]) for i in range(3)] == [[("pin", 0, 8)], [], []]


def test_masking_redacts_only_secrets(spark):
    texts = [
        f'é token = "{HEX}" and {ACCESS_KEY}.',
        "x://ann:made-up@host",
        "clean",
        None,
    ]
    masked_df = find_secrets(documents(spark, texts), mask=MASK).select(
        "doc_id", col("masked_text").alias("text")
    )
    expected = [
        f'é token = "{MASK}" and {MASK}.',
        f"x://ann:{MASK}@host",
        "clean",
        None,
    ]
    assert collect_sorted_tuples(masked_df) == list(enumerate(expected))
    assert find_secrets(masked_df).filter("size(secrets) > 0").isEmpty()


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    docs_df = documents(spark, [HEX] * 3, [1, 1, None]).withColumns(
        {"Secrets": lit(7), "documents": lit("kept")}
    )
    result_df = find_secrets(docs_df)
    assert result_df.columns == ["doc_id", "text", "documents", "secrets"]
    assert collect_sorted_tuples(
        result_df.select("doc_id", "documents", size("secrets"))
    ) == [(doc_id, "kept", 1) for doc_id in (None, 1, 1)]


def test_handles_empty_input(spark):
    assert find_secrets(documents(spark, []), mask=MASK).isEmpty()
