"""Zone movement analytics: visits, dwell times, flows, routes and occupancy."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_distinct,
    desc,
    lit,
    row_number,
    stack,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tagtrail.feeds import ITEM, TAG
from tagtrail.functions.movement import has_known_location
from tagtrail.functions.text import or_absent
from tagtrail.functions.times import seconds_between
from tagtrail.operators.relational import join_aggregated
from tagtrail.operators.slicing import compute_slice_boundaries, with_slice_id
from tagtrail.operators.timeline import collapse_runs, with_previous, with_running_sum
from tagtrail.session import checkpoint

ZONE_KEY = ("facility", "zone_name")
VISIT_COLUMNS = (TAG, "visit_no", *ZONE_KEY, "entered_at", "left_at", "read_count")


def zone_visits(events: DataFrame) -> DataFrame:
    """Collapse each tag's consecutive reads in the same zone into visits, ignoring reads with no known location.

    A visit ends when the tag's next visit starts. The result has VISIT_COLUMNS plus `prev_facility`, `prev_zone`,
    `next_facility` and `next_zone`. These and `left_at` are null when the corresponding adjacent visit does not exist.
    """
    return collapse_runs(
        events.filter(has_known_location()), TAG, ITEM.time, ["to_fac", "to_zone"]
    ).selectExpr(
        TAG,
        "run_no AS visit_no",
        "state.to_fac AS facility",
        "state.to_zone AS zone_name",
        "started_at AS entered_at",
        "next_started_at AS left_at",
        "row_count AS read_count",
        "previous.to_fac AS prev_facility",
        "previous.to_zone AS prev_zone",
        "next.to_fac AS next_facility",
        "next.to_zone AS next_zone",
    )


def compute_dwell_times(visits: DataFrame) -> DataFrame:
    """Compute per-zone dwell time statistics for completed visits, including the exact median and 90th percentile.

    Dwell times are ranked with a range-partitioned running sum, so a skewed zone is never sorted in a single task.
    """
    completed_visits = visits.filter(col("left_at").isNotNull())
    dwell_times = checkpoint(
        completed_visits.select(
            *ZONE_KEY, TAG, seconds_between("entered_at", "left_at").alias("dwell")
        )
    )
    zone_stats = dwell_times.groupBy(*ZONE_KEY).agg(
        count("*").alias("visits"),
        count_distinct(TAG).alias("tags"),
        avg("dwell").alias("mean_s"),
    )
    ranked = with_running_sum(
        dwell_times.groupBy(*ZONE_KEY, "dwell").count(),
        "rank",
        "count",
        ZONE_KEY,
        [asc("dwell")],
    )
    percentiles = {"median_s": 50, "p90_s": 90, "max_s": 100}
    return (
        join_aggregated(ranked, zone_stats, ZONE_KEY)
        .groupBy(*zone_stats.columns)
        .agg(
            *(
                F.min(
                    when(col("rank") * 100 >= col("visits") * percent, col("dwell"))
                ).alias(name)
                for name, percent in percentiles.items()
            )
        )
    )


def count_zone_flows(events: DataFrame) -> DataFrame:
    """Count moves per origin-destination zone pair, with each pair's `share` of the origin's outbound moves."""
    origin_cols = ["from_fac", "from_zone"]
    destination_cols = ["to_fac", "to_zone"]
    flows = (
        events.select(
            TAG,
            *(or_absent(name).alias(name) for name in origin_cols + destination_cols),
        )
        .filter(
            (col("from_fac") != col("to_fac")) | (col("from_zone") != col("to_zone"))
        )
        .groupBy(*origin_cols, *destination_cols)
        .agg(count("*").alias("moves"), count_distinct(TAG).alias("tags"))
    )
    # The window runs after aggregation, so each partition has one row per destination rather than per event.
    return flows.withColumn(
        "share", col("moves") / F.sum("moves").over(Window.partitionBy(*origin_cols))
    )


def rank_common_routes(visits: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` three-zone routes per facility, ranked by distinct tag count."""
    facility = col("facility")
    route_cols = ["zone_1", "zone_2", "zone_3"]
    rank = row_number().over(
        Window.partitionBy(facility).orderBy(desc("tags"), *route_cols)
    )
    return (
        visits.filter(
            (col("prev_facility") == facility) & (col("next_facility") == facility)
        )
        .withColumnsRenamed(
            dict(zip(["prev_zone", "zone_name", "next_zone"], route_cols, strict=True))
        )
        .groupBy(facility, *route_cols)
        .agg(count("*").alias("trips"), count_distinct(TAG).alias("tags"))
        .select(facility, rank.alias("route_rank"), *route_cols, "trips", "tags")
        .filter(col("route_rank") <= top_n)
    )


def compute_peak_occupancy(sightings: DataFrame) -> DataFrame:
    """Compute each zone's peak tag count, the earliest timestamp of that peak, and its final tag count.

    Each move is a delta of +1 for the destination zone and -1 for the origin. A running sum within each time slice
    gives a local peak, which is then offset by the net change of all earlier slices to get the absolute occupancy.
    """
    time_col = "last_obsv_time"
    zone = struct(*ZONE_KEY)
    # On timestamp ties the item event sorts last and supersedes the crossing, whose +1 and -1 deltas cancel out.
    tag_locations = sightings.select(
        TAG, time_col, *ZONE_KEY, (col("source") == ITEM.name).alias("prevails")
    )
    moves = with_previous(tag_locations, TAG, [time_col, "prevails"], ZONE_KEY).filter(
        ~zone.eqNullSafe(col("previous"))
    )
    deltas = (
        moves.select(
            time_col,
            stack(lit(2), zone, lit(1), "previous", lit(-1)).alias("zone", "step"),
        )
        .filter(col("zone").isNotNull())
        .select(time_col, "zone.*", "step")
        .groupBy(*ZONE_KEY, time_col)
        .agg(F.sum("step").alias("step"))
        .filter(col("step") != 0)
    )
    epoch_micros = unix_micros(time_col)
    slice_stats = (
        with_slice_id(
            deltas,
            "slice",
            epoch_micros,
            compute_slice_boundaries(sightings, epoch_micros),
        )
        .withColumn(
            "level",
            F.sum("step").over(
                Window.partitionBy(*ZONE_KEY, "slice").orderBy(time_col)
            ),
        )
        .groupBy(*ZONE_KEY, "slice")
        .agg(
            F.sum("step").alias("net"),
            F.max(struct("level", (-epoch_micros).alias("earliness"))).alias("peak"),
        )
    )
    start_occupancy = F.sum("net").over(
        Window.partitionBy(*ZONE_KEY).orderBy("slice")
    ) - col("net")
    return (
        slice_stats.withColumn("level", start_occupancy + col("peak.level"))
        .groupBy(*ZONE_KEY)
        .agg(
            F.max(struct("level", "peak.earliness")).alias("peak"),
            F.sum("net").alias("final_tags"),
        )
        .select(
            *ZONE_KEY,
            col("peak.level").alias("peak_tags"),
            timestamp_micros(-col("peak.earliness")).alias("peak_at"),
            "final_tags",
        )
    )
