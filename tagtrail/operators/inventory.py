"""Inventory counts: tags per product and location."""

from datetime import datetime
from enum import StrEnum

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    explode,
    grouping_id,
    lag,
    lead,
    lit,
    stack,
    when,
)

from tagtrail.feeds import TAG
from tagtrail.functions.text import or_absent
from tagtrail.functions.times import DAY, period_index
from tagtrail.operators.product_codes import assign_product_codes
from tagtrail.operators.relational import top_n_per_key
from tagtrail.operators.sightings import newest_first
from tagtrail.schemas import CELL

LOCATION_COLUMNS = ("facility", "floor", "zone_name")

# Extra columns stored per cell: its quantity before the last count, and the actual number of tags in that count.
COUNT_HISTORY_SCHEMA = {"old_qty": "bigint", "tags": "bigint"}


class Vacated(StrEnum):
    """How to handle a stored cell that no longer contains any tags."""

    KEEP = "keep"  # Keep the last count until retention removes the cell; totals overcount in the meantime.
    ZERO = "zero"
    DROP = "drop"


def _fill_missing_locations(tags: DataFrame) -> DataFrame:
    return tags.withColumns({name: or_absent(name) for name in LOCATION_COLUMNS})


def count_tags_per_cell(tags: DataFrame) -> DataFrame:
    """Count tags per cell (product code and location)."""
    return _fill_missing_locations(tags).groupBy(*CELL).agg(count("*").alias("qty"))


def apply_count_deltas(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Incrementally update the stored cell counts with the output of `compute_master_updates`.

    `stored` must hold the counts from before the updates. The result matches a full `count_tags_per_cell` recount.
    """
    decrements = updates.filter(col("left_cell").isNotNull()).select(
        "left_cell.*", lit(-1).alias("tags")
    )
    deltas = _fill_missing_locations(
        updates.select(*CELL, lit(1).alias("tags")).unionByName(decrements)
    )
    counts = (
        stored.select(*CELL, "tags")
        .unionByName(deltas)
        .groupBy(*CELL)
        .agg(F.sum("tags").alias("qty"))
    )
    return counts.filter(col("qty") > 0)


def upsert_inventory(
    stored: DataFrame,
    counts: DataFrame,
    as_of: datetime,
    empty_cell_policy: Vacated = Vacated.KEEP,
) -> DataFrame:
    """Return the inventory after upserting the counts taken at `as_of`, with the `COUNT_HISTORY_SCHEMA` columns."""
    previous = stored.select(
        *CELL, col("qty").alias("old_qty"), col("last_updt_time").alias("old_time")
    )
    cells = counts.join(
        previous,
        list(CELL),
        "left" if Vacated(empty_cell_policy) is Vacated.DROP else "full",
    )
    is_updated = col("qty").isNotNull()
    fallback_qty = col("old_qty")
    if Vacated(empty_cell_policy) is Vacated.ZERO:
        # A cell that was already empty keeps its timestamp, so that retention eventually removes it.
        is_updated = is_updated | ~fallback_qty.eqNullSafe(0)
        fallback_qty = lit(0)
    return cells.select(
        *CELL,
        coalesce("qty", fallback_qty).alias("qty"),
        "old_qty",
        coalesce("qty", lit(0)).alias("tags"),
        when(is_updated, lit(as_of)).otherwise(col("old_time")).alias("last_updt_time"),
    )


def rollup_inventory(master: DataFrame) -> DataFrame:
    """Count tags and distinct products per zone (`depth` 3), floor (2), facility (1) and overall (0)."""
    depth = len(LOCATION_COLUMNS) - bit_count(grouping_id())
    return (
        count_tags_per_cell(master)
        .rollup(*LOCATION_COLUMNS)
        .agg(
            depth.alias("depth"),
            F.sum("qty").alias("qty"),
            count_distinct("upc_nbr").alias("products"),
        )
        .select("depth", *LOCATION_COLUMNS, "qty", "products")
    )


def compute_daily_stock(sightings: DataFrame, item_file: DataFrame) -> DataFrame:
    """Compute stock per product and facility at the end of every UTC day that has a sighting.

    A tag produces a delta only on days when it changes facility. The deltas are summed per product and facility,
    and only the running totals are forward-filled over the calendar, which avoids a cross join of tags and days.
    """
    dated = sightings.withColumn("day", period_index("last_obsv_time", DAY).cast("int"))
    # Safe to collect: one value per calendar day, regardless of the number of sightings.
    calendar = sorted(row["day"] for row in dated.select("day").distinct().collect())
    moves = (
        top_n_per_key(dated, [TAG, "day"], newest_first())
        .select(
            TAG,
            "day",
            "facility",
            lag("facility").over(Window.partitionBy(TAG).orderBy("day")).alias("left"),
        )
        .filter(~col("facility").eqNullSafe(col("left")))
    )
    deltas = (
        assign_product_codes(moves, item_file)
        .select(
            "upc_nbr",
            "day",
            stack(lit(2), "facility", lit(1), "left", lit(-1)).alias(
                "facility", "step"
            ),
        )
        .filter(col("facility").isNotNull())
        .groupBy("upc_nbr", "facility", "day")
        .agg(F.sum("step").alias("step"))
    )
    day_window = Window.partitionBy("upc_nbr", "facility").orderBy("day")
    days = lit(calendar).cast("array<int>")
    start_index = array_position(days, col("day"))
    stock_levels = deltas.withColumns(
        {
            "qty": F.sum("step").over(day_window),
            "start": start_index,
            "end": lead(start_index, 1, len(calendar) + 1).over(day_window),
        }
    )
    return (
        stock_levels.filter(col("qty") > 0)
        .withColumn("day", explode(F.slice(days, "start", col("end") - col("start"))))
        .select(
            date_from_unix_date("day").alias("stock_date"), "upc_nbr", "facility", "qty"
        )
    )
