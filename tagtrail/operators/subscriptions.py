"""Filter and route feed events according to consumer subscriptions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, when

from tagtrail.feeds import ITEM, THRESHOLD, Feed
from tagtrail.functions.logic import all_of
from tagtrail.functions.movement import changed_zone, moved_at_least
from tagtrail.functions.text import is_non_empty

# Per feed, maps each exact-match subscription field to the event column it is compared with.
_EQUALITY_FILTER_COLUMNS = {
    ITEM: {
        "job_id": "job_id",
        "epc": "epc_nbr",
        "from_zone": "from_zone",
        "to_zone": "to_zone",
        "from_facility": "from_fac",
        "to_facility": "to_fac",
    },
    THRESHOLD: {"threshold": "threshold", "job_id": "job_id"},
}


@dataclass(frozen=True)
class Subscription:
    """Event filters, combined with AND. Empty strings mean unset, and filters for the other feed are ignored."""

    job_id: str = ""
    epc: str = ""
    from_zone: str = ""
    to_zone: str = ""
    from_facility: str = ""
    to_facility: str = ""
    threshold: str = ""
    min_distance: float = 0
    zone_transitions_only: bool = False

    def condition(self, feed: Feed) -> Column:
        """Combine the active filters into one predicate on literals, which Spark can push down to a scan."""
        filter_values = {
            event_col: getattr(self, field)
            for field, event_col in _EQUALITY_FILTER_COLUMNS[feed].items()
        }
        conditions = [
            col(event_col) == value
            for event_col, value in filter_values.items()
            if value
        ]
        if feed is ITEM and self.zone_transitions_only:
            conditions.append(changed_zone())
        if feed is ITEM and self.min_distance > 0:
            conditions.append(moved_at_least(lit(self.min_distance)))
        return all_of(conditions)


def filter_events(
    events: DataFrame, feed: Feed, subscription: Subscription
) -> DataFrame:
    """Return the events that match a subscription."""
    return events.filter(subscription.condition(feed))


def route_events(
    events: DataFrame, feed: Feed, subscriptions_df: DataFrame
) -> DataFrame:
    """Return one row per event and matching subscription, with the subscription's `filter_id`.

    Unset filters are wildcards, which would require a nested-loop join. Instead, subscriptions are grouped by a
    bitmask of the columns they constrain (`_shape`). Each event gets one join key per distinct bitmask, so the cost
    scales with the number of bitmasks (at most 64) and the join is an equi-join for any number of subscriptions.
    """
    field_to_column = _EQUALITY_FILTER_COLUMNS[feed]
    field_bits = {
        field: 1 << position for position, field in enumerate(field_to_column)
    }
    filters_df = subscriptions_df.filter(col("feed") == feed.name).select(
        "filter_id",
        coalesce("min_distance", lit(0)).alias("min_distance"),
        coalesce("zone_transitions_only", lit(False)).alias("zone_transitions_only"),
        sum(
            is_non_empty(field).cast("int") * bit for field, bit in field_bits.items()
        ).alias("_shape"),
        *(coalesce(field, lit("")).alias(f"_{field}") for field in field_to_column),
    )
    bitmasks = sorted(
        row["_shape"] for row in filters_df.select("_shape").distinct().collect()
    )
    keyed_events_df = events.withColumn(
        "_shape", explode(lit(bitmasks).cast("array<int>"))
    ).withColumns(
        {
            f"_{field}": when(
                col("_shape").bitwiseAND(field_bits[field]) > 0, col(event_col)
            ).otherwise("")
            for field, event_col in field_to_column.items()
        }
    )
    matched_df = keyed_events_df.join(
        filters_df, ["_shape", *(f"_{field}" for field in field_to_column)]
    )
    if feed is ITEM:
        min_distance = col("min_distance")
        matched_df = matched_df.filter(
            (~col("zone_transitions_only") | changed_zone())
            & ((min_distance <= 0) | moved_at_least(min_distance))
        )
    return matched_df.select("filter_id", *events.columns)
