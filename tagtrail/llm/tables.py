"""DataFrame utilities shared by the corpus operators."""

import json
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from tagtrail.session import new_work_folder_path
from tagtrail.sources.files import Folder

MAX_BROADCAST_ROWS = 1_000_000

_SMALL_BYTES_PER_CORE = 8 << 20

# `monotonically_increasing_id` stores the row index within a partition in the low bits and the partition id above them.
_ROW_BITS = 33


class Workspace:
    """Stores a run's intermediate tables as Parquet in shared storage, so they survive executor loss."""

    def __init__(self, spark: SparkSession) -> None:
        self._folder = Folder(spark, new_work_folder_path(spark))
        self._tables: dict[str, DataFrame] = {}

    def save(self, df: DataFrame) -> DataFrame:
        """Materialise `df` as Parquet and return a DataFrame that reads it back."""
        name = self._folder.reserve("table")
        df.write.parquet(self._folder.path_of(name))
        self._tables[name] = df.sparkSession.read.schema(df.schema).parquet(
            self._folder.path_of(name)
        )
        return self._tables[name]

    def keep_only(self, *retained_dfs: DataFrame) -> None:
        """Delete every table saved in this workspace except `retained_dfs`."""
        for name, table in list(self._tables.items()):
            if not any(table is df for df in retained_dfs):
                self._folder.discard(name)
                del self._tables[name]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`. A small table with fewer files than cores is repartitioned across all cores."""
    folder = Folder(spark, data_dir)
    num_cores = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(folder.path_of(f"{name}.parquet"))
    is_small = folder.size(f"{name}.parquet") <= num_cores * _SMALL_BYTES_PER_CORE
    return (
        df.repartition(num_cores)
        if is_small and len(df.inputFiles()) < num_cores
        else df
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` has few rows; otherwise joins shuffle. Expects a narrow, numeric, materialised table."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def lookup(values: Iterable[int], index: Column) -> Column:
    """Return the integer at `index` in `values`. The list is embedded in the query plan as a single literal."""
    return from_json(
        lit(json.dumps([int(value) for value in values])), "array<bigint>"
    )[index.cast("int")]


def with_row_position(
    df: DataFrame, order_by: Sequence[Column | str], workspace: Workspace
) -> DataFrame:
    """Add `position`, a zero-based global row number in `order_by` order, without shuffling to a single partition.

    The rows are range-partitioned, sorted and materialised, which pins the partition boundaries. Only the
    per-partition row counts are collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    materialised_df = workspace.save(
        sorted_df.withColumn("position", monotonically_increasing_id())
    )
    partition_id = shiftright("position", _ROW_BITS)
    row_counts = dict(materialised_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=0,
    )
    return materialised_df.withColumn(
        "position",
        lookup(offsets, partition_id)
        + col("position").bitwiseAND((1 << _ROW_BITS) - 1),
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set excluded from training. A null `doc_id` is held out."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0, lit(True)
    )
