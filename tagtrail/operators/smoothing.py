"""Smooth noisy positions with moving averages over a trailing time window of each tag's reads.

A self-join of the reads would be quadratic for a frequently read tag. Instead, each window sum is computed as a
difference of running totals, so the cost is linear in the number of reads. The work is partitioned by tag and
100-second slice, and hot slices are further split into salt buckets (the `lane` column).
"""

import math
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from tagtrail.feeds import ITEM, TAG
from tagtrail.functions.logic import any_of
from tagtrail.functions.movement import COORDINATE_LIMIT, or_zero
from tagtrail.functions.times import (
    floor_div,
    micros,
    period_index,
    period_start,
    shift_timestamp,
)
from tagtrail.operators.history import filter_to_time_spans
from tagtrail.operators.messages import BATCH_PERIOD
from tagtrail.operators.slicing import find_hot_keys_and_boundaries, with_slice_id

AgeWeights = Mapping[timedelta, float]

# Read weights by age. Each key is the inclusive upper bound of an age band.
DEFAULT_AGE_WEIGHTS: AgeWeights = {
    timedelta(seconds=2): 0.50,
    timedelta(seconds=4): 0.25,
    timedelta(seconds=6): 0.18,
    timedelta(seconds=10): 0.07,
}

# Slice length in trailing windows. About 1/N of the reads are also replicated to the next slice.
_WINDOWS_PER_SLICE = 10

# Each bucket's sums are replicated to all others, so keep the count small. A tag has at most one read per microsecond.
_MAX_SALT_BUCKETS = 64

_COORDINATE_COLUMNS = {
    "fromx": "from_x",
    "fromy": "from_y",
    "tox": "to_x",
    "toy": "to_y",
}


def rolling_positions(
    events: DataFrame, age_weights: AgeWeights = DEFAULT_AGE_WEIGHTS
) -> DataFrame:
    """Compute each event's simple (`_ma`) and weighted (`_wma`) moving average position, including the event itself."""
    reads_df = events.select(
        *ITEM.key, or_zero("to_x").alias("x"), or_zero("to_y").alias("y")
    )
    totals_df = _with_window_totals(
        with_trailing_sums(reads_df, ["x", "y"], sorted(age_weights)),
        ["x", "y"],
        age_weights,
    )
    return totals_df.select(
        *ITEM.key,
        col("reads_plain").alias("trail_reads"),
        *_moving_averages(["x", "y"]),
    )


def smooth_history(
    events: DataFrame,
    period: timedelta = BATCH_PERIOD,
    age_weights: AgeWeights = DEFAULT_AGE_WEIGHTS,
) -> DataFrame:
    """Compute one smoothed position per tag and event-time period, from the trailing windows of that period's reads."""
    sums_df = with_trailing_sums(
        _select_coordinates(events), list(_COORDINATE_COLUMNS), sorted(age_weights)
    )
    # When periods divide slices evenly, as by default, also grouping by slice avoids a second shuffle.
    is_aligned = not (max(age_weights) * _WINDOWS_PER_SLICE) % period
    keys = [TAG, "slice"] if is_aligned else [TAG]
    return _aggregate_per_batch(
        sums_df.withColumn("batch_id", period_index(ITEM.time, period)),
        keys,
        period,
        age_weights,
    )


def smooth_batches(
    history_df: DataFrame,
    first_batch: int,
    last_batch: int,
    period: timedelta = BATCH_PERIOD,
    age_weights: AgeWeights = DEFAULT_AGE_WEIGHTS,
) -> DataFrame:
    """Compute one smoothed position per tag and ingest batch, from the trailing windows of that batch's new reads.

    Each batch sees only the rows stored in or before it, so backfilling many batches at once gives the same result as
    processing them one by one. Rows with a null `batch_id` are treated as preceding all batches.
    """
    lookbacks = sorted(age_weights)
    new_reads_df = history_df.filter(col("batch_id").between(first_batch, last_batch))
    affected_slices_df = new_reads_df.select(
        TAG, _slice(ITEM.time, lookbacks).alias("slice"), "batch_id"
    ).distinct()
    context_df = filter_to_time_spans(
        history_df, new_reads_df, ITEM.time, before=lookbacks[-1]
    )
    visible_df = (
        _slice_with_overlap(
            _select_coordinates(context_df, col("batch_id").alias("stored_in")),
            lookbacks,
        )
        .join(affected_slices_df, [TAG, "slice"])
        .filter(col("stored_in").isNull() | (col("stored_in") <= col("batch_id")))
    )
    sums_df = _sum_trailing_windows(
        visible_df,
        [TAG, "slice", "batch_id"],
        list(_COORDINATE_COLUMNS),
        lookbacks,
        context_df,
    )
    return _aggregate_per_batch(
        sums_df.filter(col("stored_in") == col("batch_id")), [TAG], period, age_weights
    )


def with_trailing_sums(
    reads_df: DataFrame, value_cols: Sequence[str], lookbacks: Sequence[timedelta]
) -> DataFrame:
    """Add the trailing count `reads_i` and sums `<value>_i` for the i-th of `lookbacks`, which must be ascending."""
    return _sum_trailing_windows(
        _slice_with_overlap(reads_df, lookbacks),
        [TAG, "slice"],
        value_cols,
        lookbacks,
        reads_df,
    )


def _select_coordinates(events: DataFrame, *extra_cols: Column) -> DataFrame:
    return events.select(
        *ITEM.key,
        *(
            or_zero(source_col).alias(alias)
            for alias, source_col in _COORDINATE_COLUMNS.items()
        ),
        *extra_cols,
    )


def _slice(time_col: Column | str, lookbacks: Sequence[timedelta]) -> Column:
    return period_index(time_col, lookbacks[-1] * _WINDOWS_PER_SLICE)


def _slice_with_overlap(
    reads_df: DataFrame, lookbacks: Sequence[timedelta]
) -> DataFrame:
    """Assign each read to its slice, and replicate it to the next (flagged `lent`) if a window there can include it."""
    first_slice = _slice(ITEM.time, lookbacks)
    last_slice = _slice(shift_timestamp(ITEM.time, lookbacks[-1]), lookbacks)
    return reads_df.withColumn(
        "slice", explode(sequence(first_slice, last_slice))
    ).withColumn("lent", col("slice") != first_slice)


def _sum_trailing_windows(
    sliced_df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    lookbacks: Sequence[timedelta],
    source_df: DataFrame,
) -> DataFrame:
    """Compute trailing sums within each slice, then drop replicated rows. `source_df` is sampled to find hot slices.

    A NaN or a huge value would corrupt every later running total, even for windows that do not contain it. These
    outliers are excluded from the totals, collected per slice, and added back only to the windows that contain them.
    """
    is_outlier = any_of(F.abs(col_name) > COORDINATE_LIMIT for col_name in value_cols)
    reads_df = sliced_df.withColumns(
        {"at": unix_micros(ITEM.time), "reads": lit(1), "faulty": is_outlier}
    )
    step_micros = math.gcd(*map(micros, lookbacks))
    step_offset = pmod(unix_micros(ITEM.time), lit(step_micros))
    hot_keys, boundaries = find_hot_keys_and_boundaries(
        source_df,
        xxhash64(TAG, _slice(ITEM.time, lookbacks)),
        step_offset,
        _MAX_SALT_BUCKETS,
    )
    if boundaries:
        is_hot = xxhash64(TAG, "slice").isin(*hot_keys)
        reads_df = with_slice_id(
            reads_df, "lane", when(is_hot, step_offset).otherwise(0), boundaries
        )
        replicated_df = _replicate_bucket_sums(
            reads_df.filter(is_hot), keys, value_cols, step_micros, len(boundaries) + 1
        )
        reads_df = reads_df.unionByName(replicated_df, allowMissingColumns=True)
        keys = [*keys, "lane"]

    time_window = Window.partitionBy(*keys).orderBy("at")
    full_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_exprs = {
        "faults": collect_list(when(col("faulty"), struct("at", *value_cols))).over(
            full_window
        )
    }
    corrected_sums = {}
    for col_name in ("reads", *value_cols):
        clean_value = (
            col(col_name)
            if col_name == "reads"
            else when(col("faulty"), 0).otherwise(col(col_name))
        )
        window_exprs |= {
            f"{col_name}_{i}": total
            for i, total in enumerate(
                _sums_from_running_totals(clean_value, lookbacks, time_window)
            )
        }
    for col_name in value_cols:
        for i, lookback in enumerate(lookbacks):
            merge_sql = f"total + if(fault.at BETWEEN at - {micros(lookback)}L AND at, fault.{col_name}, 0)"
            sum_col = f"{col_name}_{i}"
            corrected_sql = (
                f"aggregate(faults, {col_name}_{i}, (total, fault) -> {merge_sql})"
            )
            corrected_sums[sum_col] = expr(
                f"if(size(faults) > 0, {corrected_sql}, {sum_col})"
            )
    sums_df = (
        reads_df.withColumns(window_exprs)
        .filter(~col("lent"))
        .withColumns(corrected_sums)
    )
    return sums_df.drop("lent", "lane", "at", "reads", "faulty", "faults")


def _replicate_bucket_sums(
    hot_df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    step_micros: int,
    num_buckets: int,
) -> DataFrame:
    """Pre-aggregate each salt bucket per time step, and replicate the sums to the other buckets as synthetic reads.

    A bucket is a range of the timestamp modulo `step_micros`, which divides every lookback. A window therefore starts
    and ends in its own bucket, and contains either all or none of another bucket's reads for a given step.
    """
    outlier_key = when(col("faulty"), col("at"))
    grouped = hot_df.groupBy(
        *keys, "lane", "faulty", floor_div(col("at"), step_micros), outlier_key
    )
    partial_sums_df = grouped.agg(
        F.min("at").alias("at"),
        *(F.sum(col_name).alias(col_name) for col_name in ("reads", *value_cols)),
    )
    target_bucket = explode(
        array_remove(sequence(lit(0), lit(num_buckets - 1)), col("lane"))
    )
    return partial_sums_df.select(
        *keys,
        "faulty",
        "at",
        "reads",
        *value_cols,
        target_bucket.alias("lane"),
        lit(True).alias("lent"),
    )


def _sums_from_running_totals(
    value: Column, lookbacks: Sequence[timedelta], window: WindowSpec
) -> list[Column]:
    """Sum over each lookback in linear time. Spark updates running totals incrementally but recomputes sliding frames."""
    total = F.sum(value)
    running_total = total.over(window.rangeBetween(Window.unboundedPreceding, 0))
    expired_totals = (
        total.over(
            window.rangeBetween(Window.unboundedPreceding, -micros(lookback) - 1)
        )
        for lookback in lookbacks
    )
    return [
        running_total - coalesce(expired_total, lit(0))
        for expired_total in expired_totals
    ]


def _with_window_totals(
    sums_df: DataFrame, value_cols: Sequence[str], age_weights: AgeWeights
) -> DataFrame:
    """Add each window's unweighted and weighted totals for the value columns and the read count."""
    weights = [age_weights[age] for age in sorted(age_weights)]
    # Each trailing sum includes all newer age bands, so weight it by the difference between its band and the next.
    weight_deltas = [
        weight - next_weight
        for weight, next_weight in zip(weights, [*weights[1:], 0.0], strict=True)
    ]
    totals = {}
    for col_name in ("reads", *value_cols):
        totals[f"{col_name}_plain"] = col(f"{col_name}_{len(weight_deltas) - 1}")
        totals[f"{col_name}_weighted"] = sum(
            col(f"{col_name}_{i}") * delta for i, delta in enumerate(weight_deltas)
        )
    return sums_df.withColumns(totals)


def _moving_averages(value_cols: Sequence[str]) -> list[Column]:
    return [
        (col(f"{col_name}_{total_suffix}") / col(f"reads_{total_suffix}")).alias(
            f"{col_name}_{avg_suffix}"
        )
        for total_suffix, avg_suffix in (("plain", "ma"), ("weighted", "wma"))
        for col_name in value_cols
    ]


def _aggregate_per_batch(
    sums_df: DataFrame, keys: Sequence[str], period: timedelta, age_weights: AgeWeights
) -> DataFrame:
    """Average over all trailing windows per tag and batch. A read counts once for every window that contains it."""
    value_cols = list(_COORDINATE_COLUMNS)
    total_cols = [
        f"{col_name}_{suffix}"
        for col_name in ("reads", *value_cols)
        for suffix in ("plain", "weighted")
    ]
    return (
        _with_window_totals(sums_df, value_cols, age_weights)
        .groupBy(*keys, "batch_id")
        .agg(*(F.sum(total_col).alias(total_col) for total_col in total_cols))
        .select(
            TAG,
            *_moving_averages(value_cols),
            period_start(col("batch_id") + 1, period).alias("calc_time"),
        )
    )
