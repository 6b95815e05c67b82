"""Skew-resistant window operations that never process a hot key in a single task.

A tag stuck beside an antenna can produce a third of all reads, so a plain window partitioned by tag is badly skewed.
These operations detect hot keys from a sample and split their rows into evenly sized time slices, which tasks process
independently. State that crosses slice boundaries is computed from a few rows per slice and passed to each slice.
Other keys are not split and cost the same as a plain window. Results never depend on which keys are detected as hot.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    asc,
    coalesce,
    col,
    count,
    desc,
    explode,
    lag,
    last,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    unix_micros,
    when,
)

from tagtrail.functions.times import micros, micros_between, period_index
from tagtrail.operators.relational import (
    top_n_per_key,
    union_all,
    with_pushdown_barrier,
)
from tagtrail.operators.slicing import find_hot_keys_and_boundaries, with_slice_id
from tagtrail.session import checkpoint

SortOrder = Callable[[str], Column]


def _slice_hot_keys(
    df: DataFrame, key: str, time_col: str, shuffled: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Add `_slice`, which varies only within hot keys, and return (all rows, hot key rows).

    If `shuffled`, both DataFrames reuse one shuffle by key and slice instead of scanning the input separately.
    """
    hot_keys, boundaries = find_hot_keys_and_boundaries(
        df, col(key), unix_micros(time_col)
    )
    is_hot = col(key).isin(*hot_keys) if hot_keys else lit(False)
    sliced_df = with_slice_id(
        df, "_slice", when(is_hot, unix_micros(time_col)).otherwise(0), boundaries
    )
    if not (hot_keys and shuffled):
        return sliced_df, sliced_df.filter(is_hot)
    sliced_df = sliced_df.repartition(key, "_slice")
    return sliced_df, with_pushdown_barrier(sliced_df, "_hot", is_hot).filter(
        "_hot"
    ).drop("_hot")


def with_previous(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    columns: Sequence[str],
    names: Sequence[str] = ("previous",),
) -> DataFrame:
    """Add a struct with `columns` from the key's previous row, or null for its first row.

    `order_by` is a timestamp column followed by any tiebreakers needed to make the order unique per key. One struct
    is added for each entry in `names`: the first holds lag 1, the second lag 2, and so on.
    """
    return _with_lags(df, key, order_by, struct(*columns), names, asc, desc)


def with_next(
    df: DataFrame, key: str, order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add the struct `next` with `columns` from the key's next row. This is the lead equivalent of `with_previous`."""
    return _with_lags(df, key, order_by, struct(*columns), ["next"], desc, asc)


def _with_lags(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value: Column,
    names: Sequence[str],
    sort_order: SortOrder,
    reverse_order: SortOrder,
) -> DataFrame:
    offsets = range(1, len(names) + 1)
    sliced_df, hot_df = _slice_hot_keys(df, key, order_by[0])
    # Replicate the last rows of each slice to the following slices that need them as lag values.
    tail_df = top_n_per_key(
        hot_df, [key, "_slice"], [reverse_order(name) for name in order_by], len(names)
    )
    key_window = Window.partitionBy(key).orderBy(*map(sort_order, order_by))
    next_slices = array_compact(
        array(*(lead("_slice", offset).over(key_window) for offset in offsets))
    )
    targets_df = tail_df.withColumn(
        "_borrowers", array_except(next_slices, array("_slice"))
    )
    boundary_df = targets_df.withColumn("_slice", explode("_borrowers")).drop(
        "_borrowers"
    )
    slice_window = Window.partitionBy(key, "_slice").orderBy(*map(sort_order, order_by))
    return (
        _union_boundary_rows(sliced_df, boundary_df)
        .withColumns(
            {
                name: lag(value, offset).over(slice_window)
                for name, offset in zip(names, offsets, strict=True)
            }
        )
        .filter(~col("_lent"))
        .drop("_slice", "_lent")
    )


def _union_boundary_rows(sliced_df: DataFrame, boundary_df: DataFrame) -> DataFrame:
    """Append rows carrying state from other slices, flagged `_lent`. They share the shuffle, so no join is needed."""
    data_df = sliced_df.withColumn("_lent", lit(False))
    return data_df.unionByName(
        boundary_df.withColumn("_lent", lit(True)), allowMissingColumns=True
    )


def with_running_sum(
    df: DataFrame,
    output_col: str,
    value_col: str,
    keys: Sequence[str],
    order_by: Sequence[Column],
) -> DataFrame:
    """Add the running sum of `value_col` per key, including the current row. `order_by` must be unique per key.

    The slices are range partitions, so any ordering is supported. Checkpointing keeps their boundaries stable.
    """
    sliced_df = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(desc("_lent"), *order_by)
    return (
        _union_boundary_rows(
            sliced_df,
            _aggregate_preceding_slices(sliced_df, keys, F.sum, value_col, asc),
        )
        .withColumn(
            output_col,
            F.sum(value_col).over(
                slice_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .filter(~col("_lent"))
        .drop("_slice", "_lent")
    )


def join_as_of(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    time_col: str,
    before: str | None = None,
    after: str | None = None,
) -> DataFrame:
    """As-of join each left row to the key's latest right row at or before it, the earliest at or after it, or both.

    Both inputs must contain `key` and `time_col`. `before` and `after` name the output structs, which hold the right
    row's non-key columns, or null if there is no match. The inputs are unioned and scanned in order, not range joined.
    """
    directions = {
        name: spec
        for name, spec in ((before, (F.max, asc)), (after, (F.min, desc)))
        if name
    }
    payload = struct(
        time_col,
        *(column for column in right_df.columns if column not in (key, time_col))
    )
    combined_df = left_df.unionByName(
        right_df.select(key, time_col, payload.alias("_mark")), allowMissingColumns=True
    )
    sliced_df, hot_df = _slice_hot_keys(combined_df, key, time_col)
    carryover_dfs = (
        _aggregate_preceding_slices(hot_df, [key], agg_func, "_mark", sort_order)
        for agg_func, sort_order in directions.values()
    )
    # A carried-over right row keeps its timestamp, so it sorts before or after every row of the target slice.
    boundary_df = (
        union_all(carryover_dfs)
        .dropna(subset="_mark")
        .withColumn(time_col, col("_mark")[time_col])
    )
    is_left_row = col("_mark").isNull()
    slice_window = Window.partitionBy(key, "_slice").rowsBetween(
        Window.unboundedPreceding, 0
    )
    match_exprs = {
        name: last("_mark", ignorenulls=True).over(
            slice_window.orderBy(sort_order(time_col), is_left_row)
        )
        for name, (_, sort_order) in directions.items()
    }
    return (
        _union_boundary_rows(sliced_df, boundary_df)
        .withColumns(match_exprs)
        .filter(is_left_row)
        .select(*left_df.columns, *directions)
    )


def _aggregate_preceding_slices(
    sliced_df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[str], Column],
    value_col: str,
    sort_order: SortOrder,
) -> DataFrame:
    """Return one row per slice with the sum, minimum or maximum of `value_col` over the key's preceding slices."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(sort_order("_slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    per_slice_df = sliced_df.groupBy(*keys, "_slice").agg(
        agg_func(value_col).alias(value_col)
    )
    return per_slice_df.withColumn(
        value_col, agg_func(value_col).over(preceding_window)
    )


def collapse_runs(
    df: DataFrame, key: str, time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive rows with equal `columns` into one row. (`key`, `time_col`) must be unique.

    The result has the key, `run_no` (1-based), `started_at`, `next_started_at` and `row_count`, plus the structs
    `state`, `previous` and `next` with the `columns` of this run and the adjacent runs (null if there is none).
    """
    sliced_df, hot_df = _slice_hot_keys(
        df.select(key, time_col, struct(*columns).alias("state")),
        key,
        time_col,
        shuffled=True,
    )
    offsets_df = _compute_slice_offsets(
        _get_run_segments(hot_df, key, time_col).filter(col("piece_no") == 1),
        key,
        time_col,
    )
    # Use a null-safe join. With plain equality, Catalyst would filter nulls on one side only, preventing shuffle reuse.
    offsets_df = offsets_df.withColumnsRenamed(
        {key: "_border_key", "_slice": "_border_slice"}
    )
    join_condition = col(key).eqNullSafe(col("_border_key")) & col("_slice").eqNullSafe(
        col("_border_slice")
    )
    next_run = coalesce("next_piece", "next_beyond")
    return (
        _get_run_segments(sliced_df, key, time_col)
        .join(offsets_df, join_condition, "left")
        .filter((col("piece_no") > 1) | ~col("state").eqNullSafe(col("state_before")))
        .select(
            key,
            (coalesce("runs_before", lit(0)) + col("piece_no")).alias("run_no"),
            col(time_col).alias("started_at"),
            next_run[time_col].alias("next_started_at"),
            (coalesce(next_run["row_no"], col("slice_rows") + 1) - col("row_no")).alias(
                "row_count"
            ),
            "state",
            coalesce("previous", "state_before").alias("previous"),
            next_run["state"].alias("next"),
        )
    )


def _get_run_segments(sliced_df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Return the first row of each segment (the part of a run within one slice), numbered by `piece_no`."""
    slice_window = Window.partitionBy(key, "_slice").orderBy(time_col)
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        sliced_df.withColumns(
            {
                "row_no": row_number().over(slice_window).cast("bigint"),
                "slice_rows": count("*").over(full_window),
                "previous": lag("state").over(slice_window),
            }
        )
        .filter(~col("state").eqNullSafe(col("previous")))
        .withColumns(
            {
                "piece_no": row_number().over(slice_window),
                "slice_pieces": count("*").over(full_window),
                "last_state": last("state").over(full_window),
                "next_piece": lead(struct(time_col, "state", "row_no")).over(
                    slice_window
                ),
            }
        )
    )


def _compute_slice_offsets(
    first_segments_df: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Compute the offsets and boundary state needed to merge runs across slices, from each slice's first segment.

    `state_before` is the previous slice's final state, and `runs_before` is the offset from segment to run numbers.
    `next_beyond` is the first run that starts after the slice, with its row number relative to the start of this
    slice. If there is no such run, only the row number is set, to one past the key's last row.
    """
    asc_window = Window.partitionBy(key).orderBy("_slice")
    desc_window = Window.partitionBy(key).orderBy(desc("_slice"))
    continues_run = col("state").eqNullSafe(col("state_before"))
    rows_before = col("rows_before")
    next_run = col("beyond")
    first_new_run = when(continues_run, col("next_piece")).otherwise(
        struct(time_col, "state", "row_no")
    )
    first_new_run = first_new_run.withField(
        "row_no", first_new_run["row_no"] + rows_before
    )
    return (
        first_segments_df.withColumn("state_before", lag("last_state").over(asc_window))
        .withColumns(
            {
                "runs_through": F.sum(
                    col("slice_pieces") - continues_run.cast("int")
                ).over(asc_window),
                "rows_before": F.sum("slice_rows").over(asc_window) - col("slice_rows"),
            }
        )
        .withColumns(
            {
                "beyond": last(first_new_run, ignorenulls=True).over(
                    desc_window.rowsBetween(Window.unboundedPreceding, -1)
                ),
                "key_rows": F.max(rows_before + col("slice_rows")).over(desc_window),
            }
        )
        .select(
            key,
            "_slice",
            "state_before",
            (col("runs_through") - col("slice_pieces")).alias("runs_before"),
            struct(
                next_run[time_col].alias(time_col),
                next_run["state"].alias("state"),
                (coalesce(next_run["row_no"], col("key_rows") + 1) - rows_before).alias(
                    "row_no"
                ),
            ).alias("next_beyond"),
        )
    )


def aggregate_bursts(
    df: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Aggregate per key and tumbling window of length `gap` into `burst_no`, `first_at`, `last_at` and `row_count`.

    Rows in the same window are less than `gap` apart, so they always belong to the same session. The number of
    bursts per key is bounded by the number of windows, regardless of its row count.
    """
    return df.groupBy(*keys, period_index(time_col, gap).alias("burst_no")).agg(
        F.min(time_col).alias("first_at"),
        F.max(time_col).alias("last_at"),
        count("*").alias("row_count"),
    )


def with_session_start(
    intervals_df: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Add `session_start` to intervals (`first_at`, `last_at`) such as bursts. Inactivity over `gap` ends a session.

    Intervals may overlap, so existing sessions can be merged with new bursts.
    """
    key_window = Window.partitionBy(*keys).orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = coalesce(
        micros_between(max_previous_end, "first_at") > micros(gap), lit(True)
    )
    starts_df = intervals_df.withColumn(
        "session_start", when(is_new_session, col("first_at"))
    )
    return starts_df.withColumn(
        "session_start", F.max("session_start").over(key_window)
    )
