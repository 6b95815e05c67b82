"""Tests that sliced operations match a sequential pass over each key's sorted rows, regardless of slice boundaries."""

import random
from datetime import timedelta
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, lit, when

from tagtrail.operators import slicing, timeline
from tests.support import at, create_df, session_conf, collect_sorted_tuples

SCHEMA = {"key": "string", "time": "timestamp", "value": "string"}


def make_timelines():
    """Return sorted (time, value) rows per key, with long runs, rapid value changes, gaps and pre-epoch timestamps."""
    rng = random.Random(2)
    timelines = {}
    for key, count, start in (
        ("hot", 400, 0),
        ("old", 60, -at(40).timestamp()),
        ("cold", 5, 0),
        ("lone", 1, 0),
    ):
        seconds = accumulate(rng.choice([1, 1, 1, 2, 30]) for _ in range(count))
        runs = (
            [rng.choice(["a", "b", None])] * rng.choice([1, 1, 25])
            for _ in range(count)
        )
        values = [value for run in runs for value in run]
        timelines[key] = [
            (at(start + second), value)
            for second, value in zip(seconds, values, strict=False)
        ]
    return timelines


TIMELINES = make_timelines()


@pytest.fixture(
    params=["1", "8", "120"], ids=["few slices", "many slices", "a slice per row"]
)
def rows(request, spark):
    shuffled = [
        {"key": key, "time": time, "value": value}
        for key, events in TIMELINES.items()
        for time, value in events
    ]
    random.Random(0).shuffle(shuffled)
    with session_conf(
        spark,
        {
            "spark.sql.shuffle.partitions": request.param,
            slicing.MIN_HOT_ROWS_SETTING: "10",
        },
    ):
        yield create_df(spark, shuffled, SCHEMA)


def test_detects_only_heavily_skewed_keys_as_hot(spark):
    keys_df = spark.range(900_000).select(
        when(col("id") < 300_000, -1).otherwise(col("id")).alias("key")
    )
    assert slicing.find_hot_keys_and_boundaries(
        keys_df, keys_df["key"], keys_df["key"]
    ) == ([-1], [-1])
    assert slicing.find_hot_keys_and_boundaries(
        keys_df.filter("key >= 0"), keys_df["key"], keys_df["key"]
    ) == ([], [])


def test_with_previous_adds_preceding_rows(rows):
    result_df = timeline.with_previous(
        rows, "key", ["time"], ["time"], names=["one", "two"]
    )
    assert collect_sorted_tuples(
        result_df.selectExpr("key", "time", "one.time AS one", "two.time AS two")
    ) == sorted(
        (key, time, *(events[i - lag][0] if i >= lag else None for lag in (1, 2)))
        for key, events in TIMELINES.items()
        for i, (time, _) in enumerate(events)
    )


def test_with_next_adds_following_row(rows):
    result_df = timeline.with_next(rows, "key", ["time"], ["time", "value"])
    assert collect_sorted_tuples(
        result_df.selectExpr("key", "time", "next.time AS later", "next.value")
    ) == sorted(
        (key, time, *next_event)
        for key, events in TIMELINES.items()
        for (time, _), next_event in zip(
            events, [*events[1:], (None, None)], strict=True
        )
    )


def test_collapse_runs_groups_consecutive_equal_values(rows):
    expected = []
    for key, events in sorted(TIMELINES.items()):
        runs = [list(run) for _, run in groupby(events, key=lambda row: row[1])]
        start_times = [run[0][0] for run in runs] + [None]
        states = [{"value": run[0][1]} for run in runs] + [None]
        for i, run in enumerate(runs):
            adjacent_states = states[i - 1], states[i + 1]
            expected.append(
                (
                    key,
                    i + 1,
                    start_times[i],
                    start_times[i + 1],
                    len(run),
                    states[i],
                    *adjacent_states,
                )
            )
    assert (
        collect_sorted_tuples(timeline.collapse_runs(rows, "key", "time", ["value"]))
        == expected
    )


def test_with_running_sum_accumulates_per_key(rows):
    ones_df = rows.withColumn("one", lit(1))
    result_df = timeline.with_running_sum(
        ones_df, "total", "one", ["key"], [asc("time")]
    )
    assert collect_sorted_tuples(result_df, "key", "time", "total") == sorted(
        (key, time, total)
        for key, events in TIMELINES.items()
        for total, (time, _) in enumerate(events, start=1)
    )


def test_as_of_join_includes_exact_timestamp_matches(rows):
    expected = []
    for key, events in sorted(TIMELINES.items()):
        right_times = [time for time, value in events if value == "a"]
        for time, _ in events:
            before = [ts for ts in right_times if ts <= time]
            after = [ts for ts in right_times if ts >= time]
            expected.append(
                (key, time, max(before, default=None), min(after, default=None))
            )
    result_df = timeline.join_as_of(
        rows, rows.filter("value = 'a'"), "key", "time", before="earlier", after="later"
    )
    assert (
        collect_sorted_tuples(
            result_df.selectExpr(
                "key", "time", "earlier.time AS earlier", "later.time AS later"
            )
        )
        == expected
    )


def test_session_continues_when_inactivity_equals_gap(spark):
    gap = timedelta(seconds=30)
    reads_df = create_df(
        spark,
        [{"key": "k", "time": at(second)} for second in (29, 59, 89, 119.000001, 120)],
        SCHEMA,
    )
    sessions_df = timeline.with_session_start(
        timeline.aggregate_bursts(reads_df, ["key"], "time", gap), ["key"], gap
    )
    assert collect_sorted_tuples(
        sessions_df.groupBy("session_start").agg(F.sum("row_count").alias("reads"))
    ) == [
        (at(29), 3),
        (at(119.000001), 2),
    ]
