"""Queries that apply each corpus operator to a full table in a data directory. All take `(spark, data_dir)`.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic), `conversations` (conv_id,
turn, role, text), `embeddings` (vec_id, embedding) and `pages` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tagtrail.llm.bit_slices import build_bit_sliced_index, find_top_inner_products
from tagtrail.llm.chat import render_perspectives
from tagtrail.llm.html_extraction import extract_main_text
from tagtrail.llm.language import fit_language_model, identify_languages
from tagtrail.llm.near_duplicates import find_near_duplicates
from tagtrail.llm.packing import tokenize_into_pieces, pack_best_fit
from tagtrail.llm.piece_coding import encode_pieces, load_codec
from tagtrail.llm.secret_scan import BASE_RULES, find_secrets
from tagtrail.llm.tables import is_held_out, read_table
from tagtrail.llm.tokenizing import tokenizer_file
from tagtrail.llm.toxicity import fit_toxicity_model, score_toxicity
from tagtrail.llm.vantage_trees import (
    build_vantage_trees,
    find_nearest_neighbours,
    tune_relaxation,
)

PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# Rows whose id is divisible by this value are used as query vectors in the vector searches.
QUERY_STRIDE = 50


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in each document as `kind:start:end`, with counts and a digest of the three base kinds."""
    secrets_df = find_secrets(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return secrets_df.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag whether deduplication keeps it."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).drop("n_rows")


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with a SentencePiece model, with parity and round-trip checks."""
    codec = load_codec(tokenizer_file(PIECE_MODEL, tokenizer_dir))
    encoded_df = encode_pieces(
        read_table(spark, data_dir, "documents"), codec, verify=True, keep=["doc_id"]
    )
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity with a model fitted on the training split's labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return score_toxicity(docs, model, ["doc_id"]).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        "predicted",
        size("clauses").alias("n_clauses"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation from every participant's perspective, with loss mask spans as `start:end`."""
    examples_df = render_perspectives(read_table(spark, data_dir, "conversations"))
    spans = transform("mask", lambda span: concat_ws(":", span.start, span.end))
    n_trained_chars = aggregate(
        "mask", lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )
    return examples_df.withColumn("n_trained_chars", n_trained_chars).withColumn(
        "mask", array_join(spans, ",")
    )


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top five quantised inner products for each query vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_top_inner_products(
        build_bit_sliced_index(vectors),
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0),
    )


def cosine_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours per query vector, pruning as aggressively as measured recall allows."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = build_vantage_trees(vectors)
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return find_nearest_neighbours(
        index, queries, relaxation=tune_relaxation(index, queries)
    )


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each document piece to a training sequence, replacing its token ids with a checksum."""
    pieces_df = tokenize_into_pieces(
        docs, tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)
    )
    return pack_best_fit(pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.withColumn("n_chars", length("text").cast("bigint"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out())), keep=["doc_id"]
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )
