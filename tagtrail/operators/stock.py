"""Stock reports that join the tag master to the catalogue and department tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnan,
    least,
    lit,
    when,
    xxhash64,
)

from tagtrail.feeds import TAG
from tagtrail.functions.movement import or_zero
from tagtrail.functions.times import DAY, floor_div, micros, micros_between
from tagtrail.operators.relational import top_n_per_key
from tagtrail.places import OUTSIDE, STOCKROOM


def compute_stock_valuation(
    master_df: DataFrame, catalog_df: DataFrame, departments_df: DataFrame
) -> DataFrame:
    """Value the tagged stock per facility and department. Products not in the catalogue get a null department."""
    units = col("units")
    return (
        master_df.groupBy("facility", "upc_nbr")
        .agg(count("*").alias("units"))
        .join(catalog_df, "upc_nbr", "left")
        .groupBy("facility", "dept_nbr")
        .agg(
            F.sum(units).alias("qty"),
            F.sum(when(col("retail_price").isNull(), units).otherwise(0)).alias(
                "unpriced"
            ),
            F.sum(units * or_zero("retail_price")).alias("retail_value"),
            F.sum(units * or_zero("item_cost")).alias("cost_value"),
        )
        .join(departments_df.select("dept_nbr", "dept_desc"), "dept_nbr", "left")
        .select(
            "facility",
            "dept_nbr",
            "dept_desc",
            "qty",
            "unpriced",
            "retail_value",
            "cost_value",
        )
    )


def compute_book_stock_variance(
    master_df: DataFrame, catalog_df: DataFrame
) -> DataFrame:
    """Reconcile on-site tag counts with book stock per product, and compute days of supply."""
    counts_df = master_df.filter(col("facility") != OUTSIDE).groupBy("upc_nbr").count()
    counted_qty = coalesce("count", lit(0))
    sales_rate = col("avg_rate_of_sale")
    return counts_df.join(
        catalog_df.withColumn("listed", lit(True)), "upc_nbr", "full"
    ).select(
        "upc_nbr",
        col("listed").isNotNull().alias("listed"),
        counted_qty.alias("counted"),
        "on_hand",
        (counted_qty - col("on_hand")).alias("surplus"),
        when((sales_rate > 0) & ~isnan(sales_rate), counted_qty / sales_rate).alias(
            "days_of_supply"
        ),
    )


def _get_home_zones(catalog_df: DataFrame, departments_df: DataFrame) -> DataFrame:
    """Return products with their department's zone as `home_zone`, excluding departments without a zone."""
    zones_df = departments_df.select(
        "dept_nbr", col("zone_name").alias("home_zone")
    ).dropna()
    return catalog_df.join(zones_df, "dept_nbr").select(
        "upc_nbr", "dept_nbr", "shelf_qty", "home_zone"
    )


def plan_shelf_replenishment(
    master_df: DataFrame, catalog_df: DataFrame, departments_df: DataFrame
) -> DataFrame:
    """Compute the quantity to pick from the stockroom to refill the shelves, per facility and product."""
    zone, units = col("zone_name"), col("count")
    return (
        master_df.groupBy("facility", "upc_nbr", "zone_name")
        .count()
        .join(
            _get_home_zones(catalog_df, departments_df).filter(
                col("shelf_qty").isNotNull()
            ),
            "upc_nbr",
        )
        .groupBy("facility", "upc_nbr", "shelf_qty")
        .agg(
            F.sum(when(zone == col("home_zone"), units).otherwise(0)).alias("on_shelf"),
            F.sum(when(zone == STOCKROOM, units).otherwise(0)).alias("in_stockroom"),
        )
        .withColumn(
            "pick_qty", least(col("shelf_qty") - col("on_shelf"), "in_stockroom")
        )
        .filter(col("pick_qty") > 0)
    )


def find_misplaced_tags(
    master_df: DataFrame, catalog_df: DataFrame, departments_df: DataFrame
) -> DataFrame:
    """Return tags located in another department's selling zone."""
    return (
        master_df.join(departments_df.select("zone_name"), "zone_name", "left_semi")
        .join(_get_home_zones(catalog_df, departments_df), "upc_nbr")
        .filter(col("zone_name") != col("home_zone"))
        .select(
            TAG,
            "upc_nbr",
            "facility",
            "floor",
            "zone_name",
            "x_coord",
            "y_coord",
            "dept_nbr",
            "home_zone",
        )
    )


def find_missing_tags(
    master_df: DataFrame, catalog_df: DataFrame, as_of: datetime, unseen_for: timedelta
) -> DataFrame:
    """Return tags that are still recorded as on site but have not been seen for longer than `unseen_for`."""
    days_unseen = floor_div(
        micros_between("last_obsv_time", lit(as_of)), micros(DAY)
    ).alias("days_unseen")
    return (
        master_df.filter(
            (col("facility") != OUTSIDE)
            & (col("last_obsv_time") < lit(as_of - unseen_for))
        )
        .join(catalog_df, "upc_nbr", "left")
        .select(
            TAG,
            "upc_nbr",
            "facility",
            "zone_name",
            "last_obsv_time",
            days_unseen,
            "item_cost",
        )
    )


def draw_audit_sample(master_df: DataFrame, per_zone: int, seed: int) -> DataFrame:
    """Draw a stratified sample of up to `per_zone` tags per zone, each weighted by the number of tags it represents.

    Tags are ranked by a seeded hash, so the sample depends on neither row order nor partitioning.
    """
    strata_cols = ["facility", "zone_name"]
    zone_counts_df = master_df.groupBy(*strata_cols).agg(count("*").alias("zone_tags"))
    sample_df = top_n_per_key(
        master_df, strata_cols, [xxhash64(lit(seed), TAG), TAG], per_zone
    )
    weight = col("zone_tags") / least("zone_tags", lit(per_zone))
    return sample_df.join(zone_counts_df, strata_cols).select(
        TAG, *strata_cols, "upc_nbr", "zone_tags", weight.alias("weight")
    )
