"""Small relational helpers that are robust to key skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, least, row_number, unix_micros

from tagtrail.functions.logic import all_of


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)


def with_pushdown_barrier(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column behind a predicate pushdown barrier, so downstream filters do not recompute it.

    Catalyst pushes a filter below a projection by inlining the projected expression, once per reference.
    It does not do so for the output of a generator.
    """
    return df.withColumn(output_col, explode(array(expr)))


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first `n` rows per key, ranked by `order_by`.

    Spark applies this limit in every map task before the shuffle (a partial WindowGroupLimit), so a hot key
    shuffles at most `n` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(col("_rank") <= n).drop("_rank")


def join_aggregated(
    df: DataFrame, aggregated_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a DataFrame aggregated by the join keys, while still allowing hot keys to be split across tasks.

    Adaptive query execution splits a skewed join, or converts it to a broadcast join, only if that preserves any
    partitioning Spark planned to reuse: the aggregate's before the join, or the join's after it. To prevent that
    reuse, a join key is replaced before and after the join with an equivalent expression that is opaque to Spark.
    """
    first_key = keys[0]
    joined_df = df.join(
        with_pushdown_barrier(aggregated_df, first_key, col(first_key)), list(keys), how
    )
    return joined_df.withColumn(first_key, least(first_key, first_key))


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Rows with a null key are dropped.

    A window would process a whole group in one task, whereas an aggregate and a join can both split it.
    """
    # Catalyst would infer this filter on only one side of the join, so the two could not share the work on `df`.
    non_null_df = df.filter(all_of(col(key).isNotNull() for key in keys))
    return join_aggregated(
        non_null_df, non_null_df.groupBy(*keys).agg(*aggregates), keys
    )


def get_time_bounds(df: DataFrame, time_col: str) -> tuple[int, int] | None:
    """Return the minimum and maximum of a timestamp column in epoch microseconds, or None if there are no rows.

    When pushed down to a scan as literals, the bounds enable statistics-based file and page skipping.
    """
    min_micros, max_micros = df.agg(
        F.min(unix_micros(time_col)), F.max(unix_micros(time_col))
    ).first()
    return None if min_micros is None else (min_micros, max_micros)
