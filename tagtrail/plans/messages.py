"""Jobs that parse, validate, monitor and route feed messages."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sqrt

from tagtrail.feeds import FEEDS, ITEM, THRESHOLD, Feed
from tagtrail.functions.movement import squared_distance
from tagtrail.operators import history
from tagtrail.operators.messages import (
    compute_batch_statistics,
    parse_and_validate_messages,
    parse_events,
    select_rejected_messages,
    find_feed_outages,
)
from tagtrail.operators.relational import union_all
from tagtrail.operators.subscriptions import Subscription, filter_events, route_events
from tagtrail.plans._common import with_feed_name, create_installation
from tagtrail.session import run_concurrently
from tagtrail.settings import Periods
from tagtrail.sources.dataset import Dataset


def parse_item_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid item messages into typed events."""
    return parse_events(Dataset(spark, data_dir).messages(ITEM), ITEM).select(
        "msg_id", "received_at", *ITEM.columns
    )


def parse_threshold_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid threshold messages into typed door crossings."""
    crossings = parse_events(Dataset(spark, data_dir).messages(THRESHOLD), THRESHOLD)
    return crossings.select("msg_id", "received_at", *THRESHOLD.columns)


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append invalid messages from both feeds to the quarantine table, each with its rejection reason."""
    data = Dataset(spark, data_dir)
    quarantine = create_installation(data).table("quarantine")
    quarantine.append(
        union_all(
            select_rejected_messages(
                parse_and_validate_messages(data.messages(feed), feed), feed
            )
            for feed in FEEDS
        )
    )
    return quarantine.read().select("feed", "msg_id", "reason", "body")


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages with a duplicate (tag, timestamp) key and distinguish harmless redeliveries from conflicts."""
    data = Dataset(spark, data_dir)

    def find_duplicates(feed: Feed) -> DataFrame:
        return history.find_duplicate_deliveries(
            parse_events(data.messages(feed), feed), data.history(feed), feed
        )

    return union_all(
        run_concurrently(spark, [partial(find_duplicates, feed) for feed in FEEDS])
    )


def batch_row_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    late_after: timedelta = Periods.history_retention
) -> DataFrame:
    """Compute per-batch ingestion metrics for both feeds: volume, distinct tags and lateness."""
    data = Dataset(spark, data_dir)
    return union_all(
        compute_batch_statistics(
            parse_and_validate_messages(data.messages(feed), feed), feed, late_after
        )
        for feed in FEEDS
    )


def feed_outages(
    spark: SparkSession, data_dir: str, *, longer_than: timedelta = Periods.batch
) -> DataFrame:
    """Find gaps in each feed's message arrivals that exceed `longer_than` (one batch interval by default)."""
    data = Dataset(spark, data_dir)
    return find_feed_outages(
        union_all(with_feed_name(feed, data.messages(feed)) for feed in FEEDS),
        longer_than,
    )


def route_item_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each item event to every subscription whose filters it matches."""
    data = Dataset(spark, data_dir)
    routed = route_events(data.history(ITEM), ITEM, data.table("queue_filters"))
    return routed.select("filter_id", *ITEM.key, "from_zone", "to_zone", "to_fac")


def route_threshold_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each crossing to every subscription whose door and job filters it matches."""
    data = Dataset(spark, data_dir)
    return route_events(data.history(THRESHOLD), THRESHOLD, data.table("queue_filters"))


def zone_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item events in which a tag changed zone."""
    return filter_events(
        Dataset(spark, data_dir).history(ITEM),
        ITEM,
        Subscription(zone_transitions_only=True),
    )


def long_moves(
    spark: SparkSession, data_dir: str, *, min_distance: float = 3.0
) -> DataFrame:
    """Return the item events in which a tag moved at least `min_distance` meters."""
    moves = filter_events(
        Dataset(spark, data_dir).history(ITEM),
        ITEM,
        Subscription(min_distance=min_distance),
    )
    return moves.select(
        *ITEM.key, "from_zone", "to_zone", sqrt(squared_distance()).alias("distance_m")
    )
