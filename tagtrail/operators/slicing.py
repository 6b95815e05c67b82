"""Sample-based hot key detection and range slicing. Slice boundaries affect performance only, never results."""

import math
from collections.abc import Sequence
from typing import Any

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, percentile_approx

# Below this row count, sorting a key in one task is faster than splitting it across several.
MIN_HOT_ROWS_SETTING = "spark.tagtrail.minHotRows"
_DEFAULT_MIN_HOT_ROWS = 50_000

# No key or slice should fill more than a quarter of a shuffle partition.
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_HOT_KEY = 200

# Limits the error of each approximate boundary to 1/N of a slice.
_QUANTILE_ACCURACY = 20


def _get_target_slice_count(df: DataFrame) -> int:
    return (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        * _SLICES_PER_PARTITION
    )


def find_hot_keys_and_boundaries(
    df: DataFrame, key: Column, value: Column, max_slices: float = math.inf
) -> tuple[list[Any], list[float]]:
    """Return the keys that would skew a shuffle (at most four per partition) and slice boundaries for their rows.

    Both are computed from the same sample, so the input is scanned once.
    """
    min_hot_rows = int(
        df.sparkSession.conf.get(MIN_HOT_ROWS_SETTING, str(_DEFAULT_MIN_HOT_ROWS))
    )
    fraction = _SAMPLES_PER_HOT_KEY / max(min_hot_rows, _SAMPLES_PER_HOT_KEY)
    num_slices = _get_target_slice_count(df)
    sample_df = (
        df.select(key.alias("key"), value.alias("value"))
        .sample(fraction, seed=0)
        .dropna()
        .persist()
    )
    try:
        # The rollup adds the grand total under a null key.
        key_counts = dict(
            sample_df.rollup("key").count().orderBy(desc("count")).take(num_slices + 1)
        )
        min_count = max(key_counts.pop(None, 0) / num_slices, min_hot_rows * fraction)
        hot_keys = [
            key_value for key_value, count in key_counts.items() if count >= min_count
        ]
        return hot_keys, (
            compute_slice_boundaries(
                sample_df.filter(col("key").isin(*hot_keys)), col("value"), max_slices
            )
            if hot_keys
            else []
        )
    finally:
        sample_df.unpersist()


def compute_slice_boundaries(
    df: DataFrame, value: Column, max_slices: float = math.inf
) -> list[float]:
    """Return sorted quantiles that split `value` into even slices: four per partition, capped at `max_slices`."""
    num_slices = min(_get_target_slice_count(df), max_slices)
    probabilities = [i / num_slices for i in range(1, num_slices)]
    boundaries = df.agg(
        percentile_approx(
            value.cast("double"), probabilities, num_slices * _QUANTILE_ACCURACY
        )
    ).first()[0]
    return sorted(set(boundaries or []))


def with_slice_id(
    df: DataFrame, output_col: str, value: Column, boundaries: Sequence[float]
) -> DataFrame:
    """Add the ID of the slice that contains `value`. IDs are monotonically non-decreasing in `value`."""
    if not boundaries:
        return df.withColumn(output_col, lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol="_value",
        outputCol="_bucket",
    )
    bucketed_df = bucketizer.transform(df.withColumn("_value", value.cast("double")))
    return bucketed_df.withColumn(output_col, col("_bucket").cast("int")).drop(
        "_value", "_bucket"
    )
