"""Normalize both reader feeds into sightings, each recording one tag at one location and time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from tagtrail.feeds import ITEM, TAG, THRESHOLD, Feed
from tagtrail.functions.movement import or_zero
from tagtrail.functions.text import ABSENT, or_absent
from tagtrail.operators.relational import top_n_per_key
from tagtrail.schemas import DELIVERY


def item_sightings(events: DataFrame) -> DataFrame:
    """Convert item events to sightings at the tag's destination."""
    return events.select(
        TAG,
        col(ITEM.time).alias("last_obsv_time"),
        or_absent("tag_id").alias("tag_id"),
        or_absent("to_zone").alias("zone_name"),
        or_absent("to_floor").alias("floor"),
        or_absent("to_fac").alias("facility"),
        or_zero("to_x").alias("x_coord"),
        or_zero("to_y").alias("y_coord"),
        lit(ITEM.name).alias("source"),
        *_delivery_columns(events),
    )


def threshold_sightings(crossings: DataFrame) -> DataFrame:
    """Convert crossings to sightings. Doors have no floor plan position, so use door, job name and side instead."""
    return crossings.select(
        TAG,
        col(THRESHOLD.time).alias("last_obsv_time"),
        lit(ABSENT).alias("tag_id"),
        or_absent("threshold").alias("zone_name"),
        or_absent("job_name").alias("floor"),
        or_absent("to_zone").alias("facility"),
        lit(0.0).alias("x_coord"),
        lit(0.0).alias("y_coord"),
        lit(THRESHOLD.name).alias("source"),
        *_delivery_columns(crossings),
    )


def _delivery_columns(events: DataFrame) -> list[str]:
    return [col_name for col_name in events.columns if col_name in DELIVERY]


def union_sightings(item_events: DataFrame, crossings: DataFrame) -> DataFrame:
    """Union the sightings of both feeds without deduplicating on tag and time."""
    return item_sightings(item_events).unionByName(
        threshold_sightings(crossings), allowMissingColumns=True
    )


def merge_sightings(item_events: DataFrame, crossings: DataFrame) -> DataFrame:
    """Return one sighting per tag and time, preferring the more precise item event when both feeds have one."""
    item_sightings_df = item_sightings(item_events)
    join_keys = [TAG, "last_obsv_time"]
    return item_sightings_df.unionByName(
        threshold_sightings(crossings).join(
            item_sightings_df.select(*join_keys), join_keys, "left_anti"
        )
    )


def newest_first() -> list[Column]:
    """Return the sort order for sightings: time descending, with item events before crossings on ties."""
    return [desc("last_obsv_time"), desc(col("source") == ITEM.name)]


def get_last_known_locations(item_events: DataFrame, crossings: DataFrame) -> DataFrame:
    """Return the latest sighting per tag. Ranking the union of both histories avoids a separate merge."""
    return top_n_per_key(union_sightings(item_events, crossings), [TAG], newest_first())


def get_latest_events(history_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest event per tag from one feed's history."""
    return top_n_per_key(history_df, [TAG], [desc(feed.time)])


def summarize_tag_reads(item_events: DataFrame, crossings: DataFrame) -> DataFrame:
    """Compute `read_count`, `first_seen` and `last_seen` per tag across both histories.

    A tag's encoded fields are the same in every read, so tag reports start from this summary to decode each tag once.
    """
    reads_df = item_events.select(*ITEM.key).union(crossings.select(*THRESHOLD.key))
    return reads_df.groupBy(TAG).agg(
        count("*").alias("read_count"),
        F.min(ITEM.time).alias("first_seen"),
        F.max(ITEM.time).alias("last_seen"),
    )
