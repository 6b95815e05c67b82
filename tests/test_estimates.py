"""Test that sketches and samples stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import mean

import pytest

from tagtrail import schemas
from tagtrail.feeds import ITEM
from tagtrail.operators.reader_health import (
    build_daily_tag_sketches,
    estimate_distinct_tags,
)
from tagtrail.operators.stock import draw_audit_sample
from tagtrail.plans import reader_health, stock
from tests.support import (
    at,
    run_duckdb_query,
    create_df,
    read,
    collect_records,
    collect_sorted_tuples,
)

FACILITY_EXPR = "coalesce(nullif(to_fac, ''), 'ABSENT') AS facility"


def test_approx_distinct_tag_counts_are_within_five_percent(spark, data_dir):
    exact_counts = run_duckdb_query(
        data_dir,
        f"""
        SELECT {FACILITY_EXPR}, obsv_time::DATE AS read_date, count(*) AS read_count, count(DISTINCT epc_nbr) AS tags
        FROM item_event_hist GROUP BY CUBE (facility, read_date)
        """,
    )
    expected = {
        tuple(row.values())[:3]: pytest.approx(row["tags"], rel=0.05, abs=2)
        for row in collect_records(exact_counts)
    }
    assert {
        row[:3]: row[3]
        for row in collect_sorted_tuples(
            reader_health.approx_tags_seen(spark, data_dir)
        )
    } == expected


def test_rollups_count_each_tag_once_including_empty_string(spark):
    events_df = create_df(
        spark, [read("", -1), read("", 0), read("a", 0, to_fac=None)], ITEM.schema
    )
    counts = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(
            estimate_distinct_tags(build_daily_tag_sketches(events_df))
        )
    }
    assert counts[None, None] == (3, 2)
    assert counts["S", None] == (2, 1)
    assert counts["ABSENT", at(0).date()] == counts["S", at(-1).date()] == (1, 1)


def test_gap_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    gap_expr = "(epoch_us(obsv_time) - epoch_us(lag(obsv_time) OVER (PARTITION BY epc_nbr ORDER BY obsv_time))) / 1e6"
    gaps = defaultdict(list)
    sorted_gaps_sql = f"SELECT {FACILITY_EXPR}, {gap_expr} AS gap FROM item_event_hist QUALIFY gap > 0 ORDER BY gap"
    for row in collect_records(run_duckdb_query(data_dir, sorted_gaps_sql)):
        gaps[row["facility"]].append(row["gap"])

    rows = collect_sorted_tuples(reader_health.approx_read_gaps(spark, data_dir))

    assert {row[0]: row[1] for row in rows} == {
        facility: len(values) for facility, values in gaps.items()
    }
    for facility, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert (
                bisect_left(gaps[facility], estimate) <= (quantile + 0.005) * count + 1
            )
            assert (
                bisect_right(gaps[facility], estimate) >= (quantile - 0.005) * count - 1
            )


def test_audit_sample_is_stratified_by_zone_and_unbiased(spark, data_dir):
    strata = defaultdict(list)
    for row in collect_records(
        run_duckdb_query(data_dir, "SELECT * FROM epc_master ORDER BY epc_nbr")
    ):
        strata[row["facility"], row["zone_name"]].append(row["epc_nbr"])

    sampled_rows = collect_sorted_tuples(
        stock.audit_sample(spark, data_dir),
        "facility",
        "zone_name",
        "epc_nbr",
        "zone_tags",
        "weight",
    )

    assert Counter(row[:2] for row in set(sampled_rows)) == {
        zone: min(5, len(tags)) for zone, tags in strata.items()
    }
    assert sum(row[4] for row in sampled_rows) == pytest.approx(
        sum(map(len, strata.values()))
    )
    assert (
        0.4
        < mean((strata[row[:2]].index(row[2]) + 0.5) / row[3] for row in sampled_rows)
        < 0.6
    )


def test_audit_sample_depends_on_seed_not_row_order(spark):
    tags = [
        {"epc_nbr": f"t{i}", "facility": "S", "zone_name": "", "upc_nbr": "p"}
        for i in range(200)
    ]

    def sample(rows, seed):
        return collect_sorted_tuples(
            draw_audit_sample(
                create_df(spark, rows, schemas.TAG_MASTER), per_zone=5, seed=seed
            )
        )

    assert sample(tags, seed=1) == sample(tags[::-1], seed=1) != sample(tags, seed=2)
