"""Test the corpus pipeline on documents with injected defects. All insults and credentials are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tagtrail.llm.secret_scan import MASK
from tests.llm.support import index_by_key, prose, table
from tests.support import collect_sorted_tuples

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CLEAN_DOC_IDS = set(range(40))
FOREIGN, EMPTY, NULL, TOXIC, COPY, NEAR_COPY, LEAKY, LONG, UNDECLARED = range(100, 109)


@pytest.fixture
def folder(spark, tmp_path):
    table(spark, [], "doc_id bigint, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    return str(tmp_path)


def test_each_stage_affects_only_its_target_documents(spark, folder):
    rng = random.Random(0)
    texts = {
        doc_id: " ".join(prose(rng, 80))
        for doc_id in (*CLEAN_DOC_IDS, TOXIC, LEAKY, UNDECLARED)
    }
    texts |= {
        FOREIGN: "αβγ δεζ " * 30,
        EMPTY: "",
        NULL: None,
        LONG: " ".join(prose(rng, 20_000)),
    }
    texts |= {COPY: texts[0].upper(), NEAR_COPY: texts[1] + " more"}
    texts |= {
        TOXIC: texts[TOXIC] + ". You idiot.",
        LEAKY: texts[LEAKY] + " password=made-up-one",
    }
    rows = [
        (doc_id, text, "xx", "web", len(text or ""))
        for doc_id, text in texts.items()
        if doc_id != UNDECLARED
    ]
    docs_df = table(
        spark,
        [*rows, rows[2], (UNDECLARED, texts[UNDECLARED], None, None, None)],
        DOCUMENTS_SCHEMA,
    )
    docs_df = docs_df.withColumns(
        {name: lit("mine") for name in ("rejected", "score", "kept")}
    )

    remaining_ids, stage_outputs = set(texts), {}
    removed_by_stage = {
        "language_id": {FOREIGN, EMPTY, NULL},
        "toxicity": {TOXIC},
        "near_dedup": {COPY, NEAR_COPY},
    }
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        docs_df = stage_outputs[name] = spark.read.parquet(f"{folder}/{name}")
        remaining_ids -= removed_by_stage.get(name, set())
        assert {
            doc_id for (doc_id,) in collect_sorted_tuples(docs_df, "doc_id")
        } == remaining_ids
        assert (
            name == "packing"
            or docs_df.dtypes == table(spark, [], DOCUMENTS_SCHEMA).dtypes
        )

    scanned_rows = index_by_key(stage_outputs["secret_scan"])
    masked_row = scanned_rows.pop(LEAKY)
    assert masked_row["text"].endswith(f"password={MASK}") and masked_row[
        "n_chars"
    ] == len(masked_row["text"])
    assert all(row["text"] == texts[doc_id] for doc_id, row in scanned_rows.items())


def test_empty_corpus_yields_empty_plan_and_rerun_skips_completed_stages(
    spark, folder, monkeypatch
):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    corpus_pipeline.run(spark, folder, f"{folder}/output")
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    plan_df = corpus_pipeline.run(spark, folder, f"{folder}/output")
    assert plan_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert plan_df.isEmpty()
