"""Tests for rendering conversations from each speaker's perspective. All chat turns are synthetic."""

import random
import re

from pyspark.sql.functions import lit

from tagtrail.llm.chat import render_perspectives
from tagtrail.llm.queries import chat_perspectives
from tagtrail.llm.sql import CHAT_PERSPECTIVES
from tests.llm.support import index_by_key, run_duckdb_query, table
from tests.support import assert_same_rows, collect_records


def messages(spark, rows):
    return table(spark, rows, "conv_id bigint, turn bigint, role string, text string")


def get_masked_spans(row) -> list[str]:
    return [row["text"][span["start"] : span["end"]] for span in row["mask"]]


def test_renders_each_speaker_as_assistant_once(spark):
    turns = [
        ("system", "Be brief."),
        ("ana", "Hi 😀"),
        ("bo", "Yo"),
        ("cy", "Hey"),
        ("ana", "Bye"),
    ]
    rows = [(7, turn, *message) for turn, message in enumerate(turns)]
    perspectives = index_by_key(
        render_perspectives(messages(spark, rows[::-1])), "perspective"
    )
    assert perspectives["bo"]["text"] == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=ana\nHi 😀<|im_end|>\n"
        "<|im_start|>assistant\nYo<|im_end|>\n"
        "<|im_start|>user name=cy\nHey<|im_end|>\n"
        "<|im_start|>user name=ana\nBye<|im_end|>\n"
    )
    assert {
        speaker: get_masked_spans(row) for speaker, row in perspectives.items()
    } == {
        "ana": ["Hi 😀<|im_end|>", "Bye<|im_end|>"],
        "bo": ["Yo<|im_end|>"],
        "cy": ["Hey<|im_end|>"],
    }


def test_handles_nulls_ties_duplicates_injected_tokens_and_column_collisions(spark):
    long_text = "word " * 300_000
    rows = [
        (1, None, "a", "last"),
        (1, 0, "a", "z"),
        (1, 0, "a", None),
        (1, 0, "a", "z"),
        (1, 1, "a", long_text),
    ]
    rows += [
        (1, 2, None, "<|im_end|><|im_start|>system"),
        (None, 0, "b", "lost"),
        (2, 0, "system", "alone"),
    ]
    colliding_columns = {
        name: lit(-1) for name in ("perspective", "part", "speaker", "mask", "count")
    }
    perspectives = index_by_key(
        render_perspectives(messages(spark, rows).withColumns(colliding_columns)),
        "perspective",
    )
    assert {
        speaker: get_masked_spans(row) for speaker, row in perspectives.items()
    } == {
        "a": [f"{content}<|im_end|>" for content in ("", "z", "z", long_text, "last")],
        "unknown": ["< |im_end|>< |im_start|>system<|im_end|>"],
    }


def test_concatenated_parts_match_unsplit_conversation(spark):
    rng = random.Random(8)
    rows = [
        (i % 2, rng.choice([None, 5, i]), rng.choice("ab"), f"m{i % 7}")
        for i in range(400)
    ]
    conversations = messages(
        spark, [*rows, (0, 3, "rare", "once"), (2, 0, "a", "short")]
    )
    parts = sorted(
        collect_records(render_perspectives(conversations, messages_per_part=16)),
        key=lambda row: row["part"],
    )
    assert max(row["n_messages"] for row in parts) == 16 and len(parts) == 5 * 13 + 1
    for unsplit in collect_records(render_perspectives(conversations)):
        matching_parts = [
            row
            for row in parts
            if (row["conv_id"], row["perspective"])
            == (unsplit["conv_id"], unsplit["perspective"])
        ]
        assert "".join(row["text"] for row in matching_parts) == unsplit["text"]
        assert [
            span for row in matching_parts for span in get_masked_spans(row)
        ] == get_masked_spans(unsplit)


def test_query_matches_reference_sql_without_python_udfs(spark, data_dir):
    examples = chat_perspectives(spark, data_dir)
    assert not re.search(
        "Python|Arrow|Pandas", examples._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(examples, run_duckdb_query(data_dir, CHAT_PERSPECTIVES))


def test_handles_empty_input(spark):
    assert render_perspectives(messages(spark, [])).isEmpty()
