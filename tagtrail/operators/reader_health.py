"""Reader and label health metrics: lost events, cloned tags, heavy hitters and read rates."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    try_divide,
    when,
    xxhash64,
)

from tagtrail.feeds import ITEM, TAG
from tagtrail.functions.logic import all_of
from tagtrail.functions.text import is_known, or_absent
from tagtrail.functions.times import micros, micros_between, seconds_between, utc_date
from tagtrail.operators.relational import with_group_aggregates
from tagtrail.operators.timeline import with_previous

TIME_COLUMN = ITEM.time

DAILY_SKETCH_SCHEMA = {
    "facility": "string",
    "read_date": "date",
    "read_count": "bigint",
    "tag_sketch": "binary",
}

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def count_lost_event_gaps(events: DataFrame) -> DataFrame:
    """Count, per reader job, the events whose origin differs from the destination of the tag's previous event."""
    location_column_pairs = {
        "from_fac": "to_fac",
        "from_floor": "to_floor",
        "from_zone": "to_zone",
    }
    reads = events.select(
        *ITEM.key, "job_id", *location_column_pairs, *location_column_pairs.values()
    )
    previous = col("previous")
    is_continuous = all_of(
        col(from_col).eqNullSafe(previous[to_col])
        for from_col, to_col in location_column_pairs.items()
    )
    return (
        with_previous(reads, TAG, [TIME_COLUMN], list(location_column_pairs.values()))
        .groupBy("job_id")
        .agg(
            count("*").alias("event_count"),
            count(previous).alias("linked"),
            count_if(previous.isNotNull() & ~is_continuous).alias("gaps"),
        )
        .withColumn("gap_rate", try_divide("gaps", "linked"))
    )


def find_suspected_clones(events: DataFrame, min_travel_time: timedelta) -> DataFrame:
    """Find the tags read at different facilities within `min_travel_time`, which suggests a cloned label."""
    reads = events.filter(is_known("to_fac")).select(*ITEM.key, "to_fac")
    gap_us = micros_between(f"previous.{TIME_COLUMN}", TIME_COLUMN)
    is_jump = (col("previous.to_fac") != col("to_fac")) & (
        gap_us <= micros(min_travel_time)
    )
    return (
        with_previous(reads, TAG, [TIME_COLUMN], [TIME_COLUMN, "to_fac"])
        .groupBy(TAG)
        .agg(
            count_if(is_jump).alias("jumps"),
            F.min(when(is_jump, col(TIME_COLUMN))).alias("first_jump_at"),
            F.min(when(is_jump, gap_us)).alias("min_gap_us"),
            count_distinct("to_fac").alias("facilities"),
        )
        .filter(col("jumps") > 0)
    )


def estimate_read_gap_percentiles(events: DataFrame) -> DataFrame:
    """Estimate, per facility, percentiles of the seconds between consecutive reads of the same tag."""
    percentiles = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}
    reads = events.select(*ITEM.key, or_absent("to_fac").alias("facility"))
    gap_seconds = seconds_between(f"previous.{TIME_COLUMN}", TIME_COLUMN)
    estimates = percentile_approx(
        gap_seconds, list(percentiles.values()), _PERCENTILE_ACCURACY
    )
    return (
        with_previous(reads, TAG, [TIME_COLUMN], [TIME_COLUMN])
        .filter(col("previous").isNotNull())
        .groupBy("facility")
        .agg(
            count("*").alias("gaps"),
            *(estimates[i].alias(name) for i, name in enumerate(percentiles)),
        )
    )


def find_heavy_hitter_tags(events: DataFrame, share_denominator: int) -> DataFrame:
    """Find the tags that account for at least 1 / `share_denominator` of a facility's reads. The counts are exact."""
    counts = events.groupBy(or_absent("to_fac").alias("facility"), TAG).agg(
        count("*").alias("read_count")
    )
    counts_with_totals = with_group_aggregates(
        counts, ["facility"], F.sum("read_count").alias("facility_reads")
    )
    return counts_with_totals.filter(
        col("read_count") * share_denominator >= col("facility_reads")
    )


def build_daily_tag_sketches(events: DataFrame) -> DataFrame:
    """Compute the read count and a HyperLogLog sketch of the tags for each facility and UTC day."""
    # HLL sketches ignore empty strings, so hash the tag to count them too.
    sketch = hll_sketch_agg(xxhash64(TAG), _HLL_LG_CONFIG_K)
    return events.groupBy(
        or_absent("to_fac").alias("facility"), utc_date(TIME_COLUMN).alias("read_date")
    ).agg(count("*").alias("read_count"), sketch.alias("tag_sketch"))


def estimate_distinct_tags(sketches: DataFrame) -> DataFrame:
    """Estimate distinct tags per facility and day, per facility, per day and overall by merging daily sketches."""
    return sketches.cube("facility", "read_date").agg(
        F.sum("read_count").alias("read_count"),
        hll_sketch_estimate(hll_union_agg("tag_sketch")).alias("tags"),
    )
