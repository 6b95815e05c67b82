"""The tag master table: one row per observed tag, with its last known location."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bitwise_not, col, struct, unix_micros, when

from tagtrail.feeds import ITEM, TAG, THRESHOLD
from tagtrail.functions.text import or_absent
from tagtrail.operators.relational import top_n_per_key
from tagtrail.schemas import CELL, DELIVERY, with_missing_columns

# Lineage of a master row. Storing it makes tie-breaking deterministic, whichever batches the tied rows arrive in.
LINEAGE_SCHEMA = {"source": "string", **DELIVERY}


@cache
def _precedence() -> Column:
    """Build the sort key that ranks the candidates for a tag's master row; the highest value takes precedence.

    The latest observation ranks highest. Ties are broken by source: rows of unknown origin (the master's initial
    rows), then item events, then crossings. Remaining ties prefer stored history, then the earliest message.
    """
    source = col("source")
    return struct(
        "last_obsv_time",
        when(source == THRESHOLD.name, 0)
        .when(source == ITEM.name, 1)
        .otherwise(2)
        .alias("source_rank"),
        col("received_at").isNull().alias("stored"),
        bitwise_not(unix_micros("received_at")).alias("earliness"),
        bitwise_not("msg_id").alias("id_rank"),
    )


def select_top_sightings(sightings: DataFrame, *group_columns: str) -> DataFrame:
    """Return the highest-precedence sighting for each combination of tag and `group_columns`."""
    return top_n_per_key(
        with_missing_columns(sightings, LINEAGE_SCHEMA),
        [TAG, *group_columns],
        [_precedence().desc()],
    )


def compute_master_updates(master: DataFrame, sightings: DataFrame) -> DataFrame:
    """Return the sighting to upsert into the master for each tag, if any.

    `left_cell` is the product and location of the replaced row. Applying the updates is idempotent and
    commutative: sightings may arrive in any order, any number of times.
    """
    existing = with_missing_columns(master, LINEAGE_SCHEMA).select(
        TAG, _precedence().alias("_held"), struct(*CELL).alias("left_cell")
    )
    return (
        select_top_sightings(sightings)
        .withColumn("_offered", _precedence())
        .join(existing, TAG, "left")
        .filter(col("_held").isNull() | (col("_offered") > col("_held")))
        .drop("_offered", "_held")
        .withColumn("last_updt_time", col("last_obsv_time"))
    )


def classify_master_changes(
    master: DataFrame, latest_sightings: DataFrame
) -> DataFrame:
    """Classify each tag's latest sighting against the master as 'insert', 'stale', 'move' or 'seen'."""

    def select_prefixed(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            TAG,
            col("facility").alias(f"{prefix}_facility"),
            col("zone_name").alias(f"{prefix}_zone"),
            col("last_obsv_time").alias(f"{prefix}_time"),
            array(*map(or_absent, ("facility", "floor", "zone_name"))).alias(
                f"{prefix}_place"
            ),
        )

    action = (
        when(col("old_place").isNull(), "insert")
        .when(col("old_time") >= col("new_time"), "stale")
        .when(col("old_place") != col("new_place"), "move")
        .otherwise("seen")
    )
    joined = select_prefixed(latest_sightings, "new").join(
        select_prefixed(master, "old"), TAG, "left"
    )
    return joined.select(
        TAG,
        action.alias("action"),
        "old_facility",
        "old_zone",
        "old_time",
        "new_facility",
        "new_zone",
        "new_time",
    )
