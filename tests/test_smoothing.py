"""Example-based tests for position smoothing."""

import math
import random

import pyarrow.parquet as pq
import pytest

from tagtrail.feeds import ITEM
from tagtrail.operators.slicing import MIN_HOT_ROWS_SETTING
from tagtrail.operators.smoothing import (
    rolling_positions,
    smooth_batches,
    smooth_history,
)
from tagtrail.plans import locations
from tagtrail.schemas import DELIVERY
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    read,
    collect_records,
    session_conf,
    collect_sorted_tuples,
)

POSITIONS_BY_SECOND = {-1: 100.0, 0: 10.0, 4: 20.0, 6: 30.0, 8: 40.0, 10: 50.0}


def history(spark, positions, batches=None):
    reads = [
        read("a", second, to_x=x, batch_id=(batches or {}).get(second))
        for second, x in positions.items()
    ]
    return create_df(spark, reads, ITEM.schema | DELIVERY)


def test_age_band_upper_bounds_are_inclusive(spark):
    last_row = collect_sorted_tuples(
        rolling_positions(history(spark, POSITIONS_BY_SECOND)),
        "obsv_time",
        "trail_reads",
        "x_ma",
        "x_wma",
        "y_ma",
    )[-1]
    assert last_row == (at(10), 5, 30.0, pytest.approx(5680 / 150), 0.0)


def test_read_is_counted_once_per_containing_window_in_batch(spark):
    smoothed_df = smooth_batches(
        history(spark, POSITIONS_BY_SECOND, batches={8: 1, 10: 1}),
        first_batch=1,
        last_batch=1,
    )
    assert collect_sorted_tuples(smoothed_df, "tox_ma", "tox_wma") == [
        (35.0, pytest.approx(10450 / 289))
    ]


def test_batch_excludes_reads_from_later_batches(spark):
    smoothed_df = smooth_batches(
        history(spark, {1: 10.0, 2: 20.0, 3: 60.0}, batches={2: 1, 1: 2, 3: 3}), 1, 3
    )
    assert [
        mean for _, mean in collect_sorted_tuples(smoothed_df, "calc_time", "tox_ma")
    ] == [20.0, 10.0, 30.0]


def test_trailing_windows_extend_into_previous_period_and_slice(spark):
    smoothed_df = smooth_history(history(spark, {89.999999: 7.0, 90: 10.0, 100: 30.0}))
    assert collect_sorted_tuples(smoothed_df, "calc_time", "tox_ma") == [
        (at(100), 8.0),
        (at(125), 20.0),
    ]


def test_smoothed_files_are_sorted_by_tag(spark, data_dir):
    files = locations.smooth_history(spark, data_dir).inputFiles()
    tags_by_file = [pq.read_table(name)["epc_nbr"].to_pylist() for name in files]
    assert tags_by_file and all(tags == sorted(tags) for tags in tags_by_file)


@pytest.mark.parametrize("fault", [math.nan, -math.inf, 1e300])
def test_invalid_coordinate_affects_only_windows_containing_it(spark, fault):
    means = dict(
        collect_sorted_tuples(
            rolling_positions(history(spark, {1: fault, 11: 1.0, 12: 2.0})),
            "obsv_time",
            "x_wma",
        )
    )
    assert not abs(means[at(11)]) < 1e6
    assert means[at(12)] == pytest.approx(1.5)


def test_hot_key_splitting_does_not_change_moving_averages(spark):
    rng = random.Random(0)
    positions = {
        round(rng.uniform(80, 130), 1): rng.uniform(0, 50) for _ in range(300)
    } | {85.05: math.inf}
    expected = collect_records(rolling_positions(history(spark, positions)))
    with session_conf(spark, {MIN_HOT_ROWS_SETTING: "1"}):
        assert_same_rows(rolling_positions(history(spark, positions)), expected)
