"""Pipeline from raw documents to packed training sequences, built on the operators in `tagtrail.llm`.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory, and processes the full output of the
previous stage. Every stage except the last returns the `documents` schema and drops any extra columns. Empty input
produces empty output, and nulls in columns other than `doc_id` and `text` pass through.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tagtrail.llm.language import fit_language_model, identify_languages
from tagtrail.llm.near_duplicates import drop_near_duplicates
from tagtrail.llm.queries import packing_plan
from tagtrail.llm.secret_scan import MASK, find_secrets
from tagtrail.llm.tables import is_held_out, read_table
from tagtrail.llm.toxicity import fit_toxicity_model, score_toxicity
from tagtrail.session import build_session, new_work_folder_path
from tagtrail.sources.files import Folder

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages declared in the corpus, or that contain no letters."""
    model = fit_language_model(docs.filter(~is_held_out()))
    return (
        identify_languages(docs, model, keep=DOCUMENT_COLUMNS)
        .filter(~col("rejected"))
        .select(*DOCUMENT_COLUMNS)
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model fitted on the `labels` table. Empty documents are kept."""
    model = fit_toxicity_model(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    return (
        score_toxicity(docs, model, DOCUMENT_COLUMNS)
        .filter(col("predicted") == 0)
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, with the lowest ID. Documents with no words or no ID are all kept."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask all secrets and recompute `n_chars` for the modified documents. No rows are dropped."""
    scanned_df = find_secrets(
        docs, keep=[name for name in DOCUMENT_COLUMNS if name != "text"], mask=MASK
    )
    n_chars = when(size("secrets") > 0, length("masked_text")).otherwise(col("n_chars"))
    return scanned_df.withColumns(
        {"text": col("masked_text"), "n_chars": n_chars}
    ).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return the position of each of its segments in a 2048-token sequence."""
    return packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_dedup", keep_one_per_group),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the output of the last stage.

    Each stage's output is written as Parquet to `output_dir/<stage name>`. `output_dir` defaults to a new directory
    under the shared work directory. Stages already completed there by a previous run are skipped.
    """
    output_folder = Folder(spark, output_dir or new_work_folder_path(spark))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not output_folder.exists(name):
            temp_name = output_folder.reserve("_draft")
            stage(spark, docs, sf_dir).write.parquet(output_folder.path_of(temp_name))
            output_folder.publish(temp_name, name)
        docs = spark.read.parquet(output_folder.path_of(name))
    return docs


if __name__ == "__main__":
    options = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    options.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    options.add_argument("output_dir", help="the folder for the result of each stage")
    arguments = options.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir, arguments.output_dir)
