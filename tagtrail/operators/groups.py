"""Grouping by connected components: re-encoded labels, tags that travel together and read hotspots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    floor,
    length,
    struct,
)

from tagtrail.feeds import TAG, THRESHOLD
from tagtrail.functions.movement import is_located
from tagtrail.functions.text import is_known
from tagtrail.operators.components import connected_components
from tagtrail.operators.doors import LOAD_KEY, with_loads
from tagtrail.operators.relational import join_aggregated, with_group_aggregates
from tagtrail.operators.timeline import with_previous
from tagtrail.session import checkpoint

FLOOR_KEY = ("facility", "floor")

# Adjacency is symmetric, so four of a grid cell's eight neighbours are enough to produce every edge.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def _group_connected_tags(
    memberships: DataFrame, link_columns: Sequence[str]
) -> DataFrame:
    """Map each tag to `group_epc`, the minimum tag in its connected component. The minimum tag itself has no row.

    Tags with equal `link_columns` are linked to the minimum among them rather than pairwise, which gives the same
    components with a linear number of edges.
    """
    tags_with_hub = with_group_aggregates(
        memberships, link_columns, F.min(TAG).alias("hub")
    )
    return connected_components(
        tags_with_hub.filter(col(TAG) != col("hub")).select(TAG, "hub")
    ).toDF(TAG, "group_epc")


def group_tags_by_chip(events: DataFrame) -> DataFrame:
    """Group the tag numbers that share a chip, directly or transitively."""
    tag_chip_pairs = checkpoint(
        events.filter(is_known("tag_id")).select(TAG, "tag_id").distinct()
    )
    joined = join_aggregated(
        tag_chip_pairs, _group_connected_tags(tag_chip_pairs, ["tag_id"]), [TAG], "left"
    )
    grouped = joined.withColumn("group_epc", coalesce("group_epc", TAG))
    sizes = grouped.groupBy("group_epc").agg(
        count_distinct(TAG).alias("group_tags"),
        count_distinct("tag_id").alias("group_chips"),
    )
    return join_aggregated(
        grouped.select(TAG, "group_epc").distinct(), sizes, ["group_epc"]
    ).select(TAG, *sizes.columns)


def find_travel_groups(crossings: DataFrame) -> DataFrame:
    """Group the tags that moved from one door to another in the same two loads. Single-tag groups are excluded."""
    load_crossings = checkpoint(with_loads(crossings).select(*THRESHOLD.key, *LOAD_KEY))
    legs = checkpoint(
        with_previous(load_crossings, TAG, [THRESHOLD.time], LOAD_KEY)
        .filter(col("previous.threshold") != col("threshold"))
        .select(TAG, "previous", *LOAD_KEY)
    )
    non_root_tags = _group_connected_tags(legs, ["previous", *LOAD_KEY])
    sizes = non_root_tags.groupBy("group_epc").agg((count("*") + 1).alias("group_tags"))
    root_tags = sizes.select(col("group_epc").alias(TAG), *sizes.columns)
    return root_tags.unionByName(join_aggregated(non_root_tags, sizes, ["group_epc"]))


def find_read_hotspots(events: DataFrame, density_factor: int = 2) -> DataFrame:
    """Find connected one-metre grid cells whose distinct tag count is at least `density_factor` times the floor's mean.

    Each hotspot is identified by its minimum (x, y) cell and includes its cell count and the sum of their tag counts.
    """
    x, y = col("square_x"), col("square_y")
    grid_cells = (
        events.filter(is_located())
        .groupBy(
            col("to_fac").alias("facility"),
            col("to_floor").alias("floor"),
            floor("to_x").alias("square_x"),
            floor("to_y").alias("square_y"),
        )
        .agg(count_distinct(TAG).alias("weight"))
    )
    dense_cells = checkpoint(
        with_group_aggregates(
            grid_cells,
            FLOOR_KEY,
            count("weight").alias("occupied"),
            F.sum("weight").alias("total"),
        )
        .filter(col("weight") * col("occupied") >= col("total") * density_factor)
        .select(*grid_cells.columns, _grid_cell_id(x, y).alias("node"))
    )
    neighbour_id = explode(
        array(*(_grid_cell_id(x + dx, y + dy) for dx, dy in _NEIGHBOUR_OFFSETS))
    )
    edges = dense_cells.select(
        col("node").alias("origin"), neighbour_id.alias("node")
    ).join(dense_cells, "node", "left_semi")
    return (
        dense_cells.join(connected_components(edges), "node", "left")
        .groupBy(*FLOOR_KEY, coalesce("root", "node"))
        .agg(
            F.min(struct(x, y)).alias("least"),
            count("*").alias("squares"),
            F.sum("weight").alias("weight"),
        )
        .select(*FLOOR_KEY, "least.*", "squares", "weight")
    )


def _grid_cell_id(x: Column, y: Column) -> Column:
    """Build a unique grid cell ID. The length prefix prevents collisions when a facility contains the separator."""
    return concat_ws(":", x, y, length("facility"), *FLOOR_KEY)
