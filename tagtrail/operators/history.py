"""Deduplication of history tables on tag and time under at-least-once message delivery."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_micros, when

from tagtrail.feeds import TAG, Feed
from tagtrail.functions.movement import or_zero
from tagtrail.functions.times import (
    HOUR,
    SECOND,
    Span,
    micros,
    period_index,
    truncate_to_period,
    time_range_filter,
)
from tagtrail.operators.relational import top_n_per_key, join_aggregated
from tagtrail.session import checkpoint

ARRIVAL_ORDER = ("received_at", "msg_id")


def deduplicate_events(events: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate events on tag and time, keeping the first to arrive."""
    return top_n_per_key(events, feed.key, ARRIVAL_ORDER)


def get_hourly_time_spans(
    df: DataFrame,
    time: str,
    before: timedelta = timedelta(0),
    after: timedelta = timedelta(0),
) -> list[Span]:
    """Return the time range that `df` covers in each hour, padded by `before` and `after`.

    Using one range per hour keeps a single late row from widening a scan by whole days.
    """
    time_us = unix_micros(time)
    hourly_bounds = (
        df.dropna(subset=time)
        .groupBy(period_index(time, HOUR))
        .agg(F.min(time_us), F.max(time_us))
        .collect()
    )
    return [
        (min_us - micros(before), max_us + micros(after))
        for _, min_us, max_us in sorted(hourly_bounds)
    ]


def filter_to_time_spans(
    history: DataFrame, batch: DataFrame, time: str, **margins: timedelta
) -> DataFrame:
    """Filter `history` to the hourly time spans of `batch`, to avoid a full scan of a large table."""
    return history.filter(
        time_range_filter(time, get_hourly_time_spans(batch, time, **margins))
    )


def find_missing_rows(stored: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """Return the rows of `batch` whose key is not in `stored`.

    An anti join cannot broadcast its left side and would shuffle the stored table. The preceding semi join can
    broadcast the batch when Spark finds it small enough, and reduces the table to keys that are in the batch.
    """
    return batch.join(
        stored.select(*key).join(batch.select(*key), key, "left_semi"), key, "left_anti"
    )


def filter_new_events(
    batch: DataFrame, history: DataFrame, key: list[str], time: str
) -> DataFrame:
    """Return the events of `batch` that are not in `history`, scanning only the batch's time spans."""
    return find_missing_rows(filter_to_time_spans(history, batch, time), batch, key)


def find_duplicate_deliveries(
    events: DataFrame, history: DataFrame, feed: Feed
) -> DataFrame:
    """Return the events that duplicate a history row or an earlier message on tag and time.

    `kept_msg_id` identifies the retained message, and is null if the history row was retained. `conflicting` is
    true if any non-key value differs from the retained record.
    """
    messages = checkpoint(
        events.select(*feed.key, *ARRIVAL_ORDER, _non_key_values(feed).alias("values"))
    )
    stored = (
        filter_to_time_spans(history, messages, feed.time)
        .join(messages.select(*feed.key).distinct(), feed.key, "left_semi")
        .select(*feed.key, _non_key_values(feed).alias("values"))
    )
    # History rows take precedence because their arrival time is null and nulls sort first.
    retained = deduplicate_events(
        messages.unionByName(stored, allowMissingColumns=True), feed
    ).select(
        *feed.key,
        col("msg_id").alias("kept_msg_id"),
        col("values").alias("kept_values")
    )
    return (
        join_aggregated(messages, retained, feed.key)
        .filter(~col("msg_id").eqNullSafe(col("kept_msg_id")))
        .select(
            lit(feed.name).alias("feed"),
            "msg_id",
            TAG,
            col(feed.time).alias("event_time"),
            "kept_msg_id",
            (col("values") != col("kept_values")).alias("conflicting"),
        )
    )


def _non_key_values(feed: Feed) -> Column:
    """Return a struct of an event's non-key columns, with null numbers replaced by 0."""
    string_columns = [
        field.column for field in feed.fields_of("string") if field.column != TAG
    ]
    return struct(
        *string_columns,
        *(
            or_zero(field.column).alias(field.column)
            for field in feed.fields_of("double")
        )
    )


def classify_backfill(lines: DataFrame, history: DataFrame, feed: Feed) -> DataFrame:
    """Add `status` to the lines of legacy CSV exports: 'bad', 'stored', 'repeat' or 'added'.

    The exports truncated timestamps to seconds, so a line is 'stored' if the history has its tag at any time within
    that second. Among the remaining lines with the same tag and time, the first is 'added' and the rest are 'repeat'.
    """
    position = struct("file_id", "line_no")
    valid_lines = lines.filter("readable")
    first_positions = valid_lines.groupBy(*feed.key).agg(F.min(position).alias("first"))
    stored_keys = (
        filter_to_time_spans(history, valid_lines, feed.time, after=SECOND)
        .select(
            TAG,
            truncate_to_period(feed.time, SECOND).alias(feed.time),
            lit(True).alias("stored"),
        )
        .distinct()
    )
    status = (
        when(col("stored"), "stored")
        .when(position > col("first"), "repeat")
        .otherwise("added")
    )
    joined = join_aggregated(
        valid_lines, first_positions.join(stored_keys, feed.key, "left"), feed.key
    )
    invalid_lines = lines.filter(~col("readable")).withColumn("status", lit("bad"))
    return joined.select(*lines.columns, status.alias("status")).unionByName(
        invalid_lines
    )
