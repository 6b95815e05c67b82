"""Parsing and validation of raw JSON messages into typed events, with rejection reasons and ingest metrics."""

import uuid
from datetime import timedelta
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    from_json,
    get,
    lag,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    struct,
    when,
)

from tagtrail.feeds import TAG, Feed
from tagtrail.functions.logic import any_of
from tagtrail.functions.movement import or_zero
from tagtrail.functions.text import is_non_empty, parse_decimal
from tagtrail.functions.times import (
    is_valid_timestamp,
    micros,
    micros_between,
    parse_iso_time,
    period_index,
)
from tagtrail.operators.relational import with_pushdown_barrier
from tagtrail.operators.timeline import aggregate_bursts
from tagtrail.schemas import DELIVERY, QUARANTINE

BATCH_PERIOD = timedelta(seconds=25)
MAX_TEXT_LENGTH = 128

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Sentinel string, randomly generated per process so that it cannot collide with message content.
_NUMBER_MARKER = f"m{uuid.uuid4().hex}"

# Captures the text since the previous match and the next numeric JSON value, skipping over string literals.
_UNQUOTED_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])'


def parse_and_validate_messages(
    messages: DataFrame, feed: Feed, batch_period: timedelta = BATCH_PERIOD
) -> DataFrame:
    """Parse and validate each message once, without a shuffle. Supports batch and streaming DataFrames.

    Adds `batch_id` (the arrival period), the feed's columns, and `reason`: null for a valid message, otherwise the
    first that applies of 'malformed', 'no_epc', 'bad_time' and 'too_long'. Missing numbers default to 0.
    """
    parsed = _with_json_fields(messages, feed)
    return (
        with_pushdown_barrier(parsed, "_event", _event(feed))
        .select(*parsed.columns, "_event.*")
        .withColumn(feed.time, when(is_valid_timestamp(feed.time), col(feed.time)))
        .withColumns(
            {
                "reason": _rejection_reason(feed),
                "batch_id": period_index("received_at", batch_period),
            }
        )
        .withColumns(
            {field.column: or_zero(field.column) for field in feed.fields_of("double")}
        )
        .select(*messages.columns, "batch_id", "reason", *feed.columns)
    )


def _with_json_fields(messages: DataFrame, feed: Feed) -> DataFrame:
    """Add `_members`, a struct of the feed's JSON fields as strings; null unless the body is exactly one JSON object.

    `from_json` ignores anything after the first value. To detect trailing content, the body is wrapped in an
    envelope array where exactly one sentinel element must follow it. The envelope key and the sentinel both use the
    marker, so a body cannot close the envelope and inject its own.
    """
    fields_ddl = ", ".join(f"{field.json_member}: string" for field in feed.fields)
    schema = f"{_NUMBER_MARKER} array<struct<{fields_ddl}>>, corrupt string"
    wrapped = concat(
        lit(f'{{"{_NUMBER_MARKER}":['),
        _quote_json_numbers(feed),
        lit(f',{{"epc":"{_NUMBER_MARKER}"}}]}}'),
    )
    elements = col("_envelope")[_NUMBER_MARKER]
    is_well_formed = (
        col("_envelope.corrupt").isNull()
        & (size(elements) == 2)
        & (get(elements, 1)["epc"] == _NUMBER_MARKER)
    )
    return with_pushdown_barrier(
        messages, "_envelope", from_json(wrapped, schema, _STRICT_JSON_OPTIONS)
    ).select(
        *messages.columns, when(is_well_formed, get(elements, 0)).alias("_members")
    )


@cache
def _quote_json_numbers(feed: Feed) -> Column:
    """Return the body, with its numbers quoted and marked if the parser might reformat one in a string field."""
    string_fields_pattern = "|".join(
        field.json_member for field in feed.fields_of("string")
    )
    body = col("body")
    # A Unicode escape in a field name would keep the pattern from matching it.
    needs_quoting = body.contains(r"\u00") | body.rlike(
        rf'"(?:{string_fields_pattern})"\s*+:\s*+(?:[\[{{]|-0|-?\d++[.eE])'
    )
    return when(
        needs_quoting,
        regexp_replace(
            body, _UNQUOTED_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"'
        ),
    ).otherwise(body)


def _restore_json_numbers(member: Column) -> Column:
    """Strip the markers from quoted numbers, and also the quotes from those nested in an array or object."""
    for marker in (f'"{_NUMBER_MARKER}', f'{_NUMBER_MARKER}"', _NUMBER_MARKER):
        member = replace(member, lit(marker))
    return member


@cache
def _event(feed: Feed) -> Column:
    parsers = {
        "string": _restore_json_numbers,
        "double": lambda text: parse_decimal(replace(text, lit(_NUMBER_MARKER))),
        "timestamp": parse_iso_time,
    }
    raw_fields = col("_members")
    return struct(
        *(
            parsers[field.kind](raw_fields[field.json_member]).alias(field.column)
            for field in feed.fields
        )
    )


@cache
def _rejection_reason(feed: Feed) -> Column:
    raw_fields = col("_members")
    has_invalid_number = any_of(
        raw_fields[field.json_member].isNotNull()
        & ~coalesce(F.abs(field.column) < float("inf"), lit(False))
        for field in feed.fields_of("double")
    )
    return (
        when(raw_fields.isNull() | has_invalid_number, "malformed")
        .when(~is_non_empty(TAG), "no_epc")
        .when(col(feed.time).isNull(), "bad_time")
        .when(
            any_of(
                length(field.column) > MAX_TEXT_LENGTH
                for field in feed.fields_of("string")
            ),
            "too_long",
        )
    )


def select_valid_events(validated: DataFrame, feed: Feed) -> DataFrame:
    """Return the events from valid messages, with their delivery metadata columns."""
    return validated.filter(col("reason").isNull()).select(*feed.columns, *DELIVERY)


def select_rejected_messages(validated: DataFrame, feed: Feed) -> DataFrame:
    """Return the rejected messages as rows of the quarantine table."""
    return (
        validated.filter(col("reason").isNotNull())
        .withColumn("feed", lit(feed.name))
        .select(*QUARANTINE)
    )


def parse_events(messages: DataFrame, feed: Feed) -> DataFrame:
    """Parse raw messages into events, dropping rejected messages."""
    return select_valid_events(parse_and_validate_messages(messages, feed), feed)


def compute_batch_statistics(
    validated: DataFrame, feed: Feed, late_threshold: timedelta
) -> DataFrame:
    """Compute metrics per ingest batch: message counts, distinct tags, late and early events, and maximum delay."""
    is_valid = col("reason").isNull()
    delay_us = when(is_valid, micros_between(feed.time, "received_at"))
    return validated.groupBy(lit(feed.name).alias("feed"), "batch_id").agg(
        count("*").alias("messages"),
        count_if(is_valid).alias("valid"),
        count_distinct(when(is_valid, col(TAG))).alias("tags"),
        count_if(delay_us > micros(late_threshold)).alias("late"),
        count_if(delay_us < 0).alias("early"),
        F.max(delay_us).alias("max_delay_us"),
    )


def find_feed_outages(messages: DataFrame, gap_threshold: timedelta) -> DataFrame:
    """Find, per `feed`, the gaps between consecutive arrivals that exceed `gap_threshold`."""
    # Each window partition has at most one row per `gap_threshold` period, regardless of message volume.
    previous_arrival = lag("last_at").over(
        Window.partitionBy("feed").orderBy("burst_no")
    )
    gap_us = micros_between("silent_from", "silent_until")
    return (
        aggregate_bursts(messages, ["feed"], "received_at", gap_threshold)
        .select(
            "feed",
            previous_arrival.alias("silent_from"),
            col("first_at").alias("silent_until"),
        )
        .withColumn("pause_us", gap_us)
        .filter(col("pause_us") > micros(gap_threshold))
    )
