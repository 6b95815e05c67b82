"""Helpers for building small test corpora. All generated text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tests.support import Record, collect_records


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text`, with sequential IDs from 0 unless `ids` is given."""
    rows = list(enumerate(texts) if ids is None else zip(ids, texts, strict=True))
    return table(spark, rows, "doc_id bigint, text string")


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame coalesced to two partitions."""
    return spark.createDataFrame(rows, schema).coalesce(2)


def prose(
    rng: random.Random,
    num_words: int,
    syllables: str = "ba de ki lo mu na pe ri so tu va we",
) -> list[str]:
    """Generate random words from the given space-separated syllables."""
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]


def run_duckdb_query(data_dir: str, sql: str) -> list[Record]:
    """Run a DuckDB SQL query against the corpus tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_name in (
            "documents",
            "labels",
            "conversations",
            "embeddings",
            "pages",
        ):
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return collect_records(connection.sql(sql).to_arrow_table())


def index_by_key(rows: DataFrame | list[Record], key: str = "doc_id") -> dict:
    """Return the rows as a dict indexed by the `key` column, which must be unique."""
    records = rows if isinstance(rows, list) else collect_records(rows)
    records_by_key = {row[key]: row for row in records}
    assert len(records_by_key) == len(records)
    return records_by_key
