"""Door crossing metrics: throughput, loads, arrivals, transfers and unpaid exits."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    substring_index,
    to_json,
    when,
)

from tagtrail.feeds import ITEM, TAG, THRESHOLD
from tagtrail.functions.text import is_non_empty, is_known, or_absent
from tagtrail.functions.times import (
    HOUR,
    MICROSECOND,
    micros_between,
    period_index,
    seconds_between,
    shift_timestamp,
    truncate_to_period,
)
from tagtrail.operators.product_codes import assign_product_codes
from tagtrail.operators.relational import join_aggregated
from tagtrail.operators.timeline import (
    aggregate_bursts,
    join_as_of,
    with_next,
    with_previous,
    with_session_start,
)
from tagtrail.places import (
    CHECKOUT,
    EXIT_SUFFIX,
    INSIDE,
    OUTSIDE,
    SHIPPING_MARKER,
    STOCKROOM,
)
from tagtrail.session import checkpoint

TIME_COLUMN = THRESHOLD.time
DIRECTION_KEY = ("threshold", "to_zone")
LOAD_KEY = (*DIRECTION_KEY, "load_start")

LOAD_GAP = timedelta(seconds=30)
CHECKOUT_GRACE = timedelta(minutes=30)


def compute_door_throughput(crossings: DataFrame) -> DataFrame:
    """Count each door's crossings per hour, with the running `balance` of inbound minus outbound."""
    door = or_absent("threshold").alias("threshold")
    hour = truncate_to_period(TIME_COLUMN, HOUR).alias("hour_start")
    hourly = crossings.groupBy(door, hour).agg(
        count("*").alias("crossings"),
        count_distinct(TAG).alias("tags"),
        count_if(col("to_zone") == INSIDE).alias("inbound"),
        count_if(col("to_zone") == OUTSIDE).alias("outbound"),
        avg("confidence").alias("mean_confidence"),
    )
    # Each window partition has one row per hour, regardless of the door's traffic.
    balance = F.sum(col("inbound") - col("outbound")).over(
        Window.partitionBy("threshold").orderBy("hour_start")
    )
    return hourly.select(
        *hourly.columns[:-1], balance.alias("balance"), "mean_confidence"
    )


def with_loads(crossings: DataFrame, gap: timedelta = LOAD_GAP) -> DataFrame:
    """Sessionize crossings into loads, adding `load_start` and `load_end`.

    A load is a run of crossings through one door in one direction with no pause longer than `gap`. Crossings with a
    missing door or direction are dropped.
    """
    valid_crossings = crossings.filter(
        is_non_empty("threshold") & is_non_empty("to_zone")
    )
    loads = with_session_start(
        aggregate_bursts(valid_crossings, DIRECTION_KEY, TIME_COLUMN, gap),
        DIRECTION_KEY,
        gap,
    ).select(
        *DIRECTION_KEY,
        "burst_no",
        col("session_start").alias("load_start"),
        F.max("last_at")
        .over(Window.partitionBy(*DIRECTION_KEY, "session_start"))
        .alias("load_end"),
    )
    bucketed = valid_crossings.withColumn("burst_no", period_index(TIME_COLUMN, gap))
    return join_aggregated(bucketed, loads, [*DIRECTION_KEY, "burst_no"]).drop(
        "burst_no"
    )


def door_loads(
    crossings: DataFrame, item_file: DataFrame, gap: timedelta = LOAD_GAP
) -> DataFrame:
    """Count each load's tags by product. A tag read several times in one load counts once."""
    tags = assign_product_codes(
        with_loads(crossings, gap).select(*LOAD_KEY, "load_end", TAG).distinct(),
        item_file,
    )
    product_counts = tags.groupBy(*LOAD_KEY, "load_end", "upc_nbr").agg(
        count("*").alias("qty")
    )
    # Each window partition has one row per product, not per crossing.
    return product_counts.withColumn(
        "load_qty", F.sum("qty").over(Window.partitionBy(*LOAD_KEY))
    )


def dock_to_stock_times(crossings: DataFrame, events: DataFrame) -> DataFrame:
    """For each inbound crossing, find the tag's first stockroom read before its next inbound crossing.

    The timeline contains only arrivals and stockroom reads, so checking the next row is sufficient.
    """
    arrivals = crossings.filter(col("to_zone") == INSIDE).select(
        TAG, col(TIME_COLUMN).alias("at"), lit(False).alias("stocked"), "threshold"
    )
    stockroom_reads = events.filter(col("to_zone") == STOCKROOM).select(
        TAG, col(ITEM.time).alias("at"), lit(True).alias("stocked"), "to_fac"
    )
    timeline = arrivals.unionByName(stockroom_reads, allowMissingColumns=True)
    next_stockroom_read = when(col("next.stocked"), col("next"))
    return (
        with_next(timeline, TAG, ["at", "stocked"], ["at", "stocked", "to_fac"])
        .filter(~col("stocked"))
        .select(
            TAG,
            col("at").alias("arrived_at"),
            "threshold",
            next_stockroom_read["at"].alias("stocked_at"),
            next_stockroom_read["to_fac"].alias("facility"),
            micros_between("at", next_stockroom_read["at"]).alias("wait_us"),
        )
    )


def summarize_site_transfers(crossings: DataFrame) -> DataFrame:
    """Aggregate transfer counts and transit times per pair of doors.

    A transfer is an outbound crossing directly followed by the same tag's inbound crossing at a different door.
    """
    valid_crossings = crossings.filter(
        col("to_zone").isin(INSIDE, OUTSIDE) & is_non_empty("threshold")
    )
    previous = col("previous")
    transit_seconds = seconds_between(previous[TIME_COLUMN], TIME_COLUMN)
    return (
        with_previous(
            valid_crossings.select(TAG, TIME_COLUMN, *DIRECTION_KEY),
            TAG,
            [TIME_COLUMN],
            [TIME_COLUMN, *DIRECTION_KEY],
        )
        .filter((previous["to_zone"] == OUTSIDE) & (col("to_zone") == INSIDE))
        .filter(previous["threshold"] != col("threshold"))
        .groupBy(
            previous["threshold"].alias("from_door"), col("threshold").alias("to_door")
        )
        .agg(
            count("*").alias("transfers"),
            F.min(transit_seconds).alias("min_s"),
            avg(transit_seconds).alias("mean_s"),
            F.max(transit_seconds).alias("max_s"),
        )
    )


def confirm_arrivals(
    arrivals: DataFrame, reads: DataFrame, max_delay: timedelta
) -> DataFrame:
    """Match each arrival (`arrived_at`) to the tag's first item event (`obsv_time`) at most `max_delay` later, if any."""
    read_times = reads.select(TAG, col(ITEM.time).alias("arrived_at"))
    read_at = col("next_read.arrived_at")
    confirmed_at = when(read_at <= shift_timestamp("arrived_at", max_delay), read_at)
    return join_as_of(
        arrivals.select(TAG, "arrived_at"),
        read_times,
        TAG,
        "arrived_at",
        after="next_read",
    ).select(
        TAG,
        "arrived_at",
        confirmed_at.isNotNull().alias("confirmed"),
        confirmed_at.alias("confirmed_at"),
    )


def filter_store_exits(crossings: DataFrame) -> DataFrame:
    """Return the outbound crossings at a store's customer exit."""
    exits = crossings.filter(
        (col("to_zone") == OUTSIDE) & col("threshold").endswith(EXIT_SUFFIX)
    )
    return exits.select(TAG, TIME_COLUMN, "threshold", "confidence")


def _with_paid_flag(
    exits: DataFrame, events: DataFrame, grace_period: timedelta
) -> DataFrame:
    checkouts = events.filter(col("to_zone") == CHECKOUT).select(
        TAG, col(ITEM.time).alias(TIME_COLUMN)
    )
    is_paid = (
        col(f"checkout.{TIME_COLUMN}") >= shift_timestamp(TIME_COLUMN, -grace_period)
    ).eqNullSafe(True)
    return (
        join_as_of(exits, checkouts, TAG, TIME_COLUMN, before="checkout")
        .withColumn("paid", is_paid)
        .drop("checkout")
    )


def filter_unpaid_exits(
    exits: DataFrame, events: DataFrame, grace_period: timedelta = CHECKOUT_GRACE
) -> DataFrame:
    """Return the exits whose tag has no checkout read in the preceding `grace_period`."""
    return (
        _with_paid_flag(exits, events, grace_period).filter(~col("paid")).drop("paid")
    )


def flag_sold_tags(
    events: DataFrame,
    crossings: DataFrame,
    start: datetime,
    end: datetime,
    grace_period: timedelta = CHECKOUT_GRACE,
) -> DataFrame:
    """Return every tag in either history with a `sold` flag, true if it has a paid exit in [`start`, `end`)."""
    exits = filter_store_exits(crossings).filter(
        (col(TIME_COLUMN) >= lit(start)) & (col(TIME_COLUMN) < lit(end))
    )
    all_tags = (
        events.select(TAG).union(crossings.select(TAG)).withColumn("paid", lit(False))
    )
    flagged_exits = _with_paid_flag(
        exits.select(TAG, TIME_COLUMN), events, grace_period
    ).drop(TIME_COLUMN)
    return (
        all_tags.unionByName(flagged_exits)
        .groupBy(TAG)
        .agg(bool_or("paid").alias("sold"))
    )


def reconcile_shipments(
    crossings: DataFrame, events: DataFrame, as_of: datetime, max_transit: timedelta
) -> DataFrame:
    """Classify each tag in each outbound load by its sightings within `max_transit` of shipping.

    The status is 'received' if another site has a read or an inbound crossing for it; the first such sighting sets
    `destination` and `arrived_at`. Otherwise it is 'not_left' if the origin site read it again, 'in_transit' if
    `max_transit` has not elapsed by `as_of`, and 'lost' if it has. A shipped tag is looked up once per site that has
    seen it, never per read.
    """
    door_site = substring_index("threshold", "/", 1)
    outbound = crossings.filter(
        (col("to_zone") == OUTSIDE) & col("threshold").contains(SHIPPING_MARKER)
    )
    shipment_key = ["threshold", "load_start", TAG, "shipped_at"]
    shipped = checkpoint(
        with_loads(outbound)
        .groupBy(*shipment_key[:-1])
        .agg(F.max(TIME_COLUMN).alias("shipped_at"))
    )

    # For each tag and site, item events and inbound crossings get separate as-of join keys.
    inbound = crossings.filter(col("to_zone") == INSIDE).select(
        TAG, TIME_COLUMN, door_site, lit(False)
    )
    sightings = inbound.union(events.select(*ITEM.key, "to_fac", lit(True))).toDF(
        TAG, TIME_COLUMN, "site", "is_read"
    )
    timeline_key = to_json(struct(TAG, "site", "is_read")).alias("timeline")
    lookups = join_aggregated(
        shipped, sightings.drop(TIME_COLUMN).distinct(), [TAG], "left"
    )
    lookups = checkpoint(
        lookups.select(
            "*",
            timeline_key,
            shift_timestamp("shipped_at", MICROSECOND).alias(TIME_COLUMN),
        )
    )
    joined = join_as_of(
        lookups,
        sightings.select(timeline_key, TIME_COLUMN),
        "timeline",
        TIME_COLUMN,
        after="next",
    )

    is_on_time = col(f"next.{TIME_COLUMN}") <= shift_timestamp(
        "shipped_at", max_transit
    )
    is_other_site = col("site") != door_site
    receipt = F.min(
        when(
            is_on_time & is_other_site & is_known("site"),
            struct(f"next.{TIME_COLUMN}", "site"),
        )
    )
    status = (
        when(receipt.isNotNull(), "received")
        .when(bool_or(is_on_time & ~is_other_site & col("is_read")), "not_left")
        .when(shift_timestamp("shipped_at", max_transit) > lit(as_of), "in_transit")
        .otherwise("lost")
    )
    agg_exprs = (
        status.alias("status"),
        receipt["site"].alias("destination"),
        receipt[TIME_COLUMN].alias("arrived_at"),
    )
    return joined.groupBy(*shipment_key).agg(*agg_exprs)
