"""Jobs that compute inventory counts and apply retention policies."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tagtrail import maintenance, schemas
from tagtrail.feeds import FEEDS, TAG
from tagtrail.operators.inventory import (
    Vacated,
    count_tags_per_cell,
    compute_daily_stock,
    rollup_inventory,
)
from tagtrail.operators.product_codes import CodeMode, assign_product_codes
from tagtrail.operators.relational import union_all
from tagtrail.operators.sightings import union_sightings, get_last_known_locations
from tagtrail.plans._common import AS_OF, with_feed_name, create_installation
from tagtrail.settings import Periods
from tagtrail.sources.dataset import Dataset


def inventory_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count units per product and location directly from the history tables."""
    data = Dataset(spark, data_dir)
    return count_tags_per_cell(
        assign_product_codes(
            get_last_known_locations(*data.histories()), data.item_file()
        )
    )


def inventory_by_code_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inventory under each of two product code modes: SGTIN only and custom prefixes only."""
    data = Dataset(spark, data_dir)
    tag_locations = get_last_known_locations(*data.histories())
    item_file = data.item_file()
    return union_all(
        count_tags_per_cell(
            assign_product_codes(tag_locations, item_file, mode)
        ).select(lit(mode.value).alias("code_mode"), "*")
        for mode in (CodeMode.SGTIN, CodeMode.CUSTOM)
    )


def refresh_inventory(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Run one full refresh cycle (tag master, inventory and retention) and return the inventory."""
    installation = create_installation(Dataset(spark, data_dir))
    maintenance.refresh(installation, as_of)
    return installation.table("inventory").read().select(*schemas.INVENTORY)


def reconcile_inventory(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    vacated: Vacated = Vacated.ZERO
) -> DataFrame:
    """Upsert counts from the stored tag master into the inventory and return it. Empty cells are zeroed by default."""
    installation = create_installation(Dataset(spark, data_dir), vacated=vacated)
    maintenance.recount_inventory(installation, as_of)
    return (
        installation.table("inventory")
        .read()
        .select(*schemas.CELL, "qty", "old_qty", "last_updt_time")
    )


def recode_tag_master(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Refresh the product code of every stored tag and update the inventory counts to match."""
    installation = create_installation(Dataset(spark, data_dir), vacated=Vacated.ZERO)
    recoded_counts = count_tags_per_cell(
        maintenance.refresh_product_codes(installation)
    ).withColumnRenamed("qty", "recoded")
    maintenance.recount_inventory(installation, as_of)
    cells = (
        installation.table("inventory")
        .read()
        .join(recoded_counts, list(schemas.CELL), "left")
        .fillna({"recoded": 0})
    )
    return cells.select(*schemas.CELL, "qty", "recoded", "last_updt_time")


def refresh_sales_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    period: timedelta = timedelta(days=14)
) -> DataFrame:
    """Update the catalog's daily sales rates from tags that passed a checkout and left the store."""
    installation = create_installation(Dataset(spark, data_dir))
    old_rates = (
        installation.table("catalog")
        .read()
        .select("upc_nbr", col("avg_rate_of_sale").alias("old_rate"))
    )
    sales = maintenance.refresh_sales_rates(installation, as_of, period)
    products = (
        installation.table("catalog")
        .read()
        .join(old_rates, "upc_nbr")
        .join(sales, "upc_nbr", "left")
        .fillna({"sold": 0})
    )
    return products.select("upc_nbr", "sold", "old_rate", "avg_rate_of_sale")


def expire_history(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    limit: timedelta = Periods.history_retention
) -> DataFrame:
    """Delete events older than `limit` from both history tables and return the retained events."""
    installation = create_installation(Dataset(spark, data_dir))
    maintenance.expire_history(installation, as_of, limit)
    retained_dfs = (
        with_feed_name(
            feed,
            installation.history(feed)
            .read()
            .withColumnRenamed(feed.time, "event_time"),
        )
        for feed in FEEDS
    )
    return union_all(
        df.select("feed", TAG, "event_time", "from_zone", "to_zone", "job_id")
        for df in retained_dfs
    )


def expire_inventory(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    limit: timedelta = Periods.inventory_retention
) -> DataFrame:
    """Delete inventory cells that were not updated within `limit` and return the retained cells."""
    installation = create_installation(Dataset(spark, data_dir))
    maintenance.expire_inventory(installation, as_of, limit)
    return installation.table("inventory").read().select(*schemas.INVENTORY)


def inventory_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up inventory by zone, floor, facility and grand total, with the product count at each level."""
    return rollup_inventory(Dataset(spark, data_dir).table("epc_master"))


def daily_stock_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct end-of-day stock levels per product and facility."""
    data = Dataset(spark, data_dir)
    return compute_daily_stock(union_sightings(*data.histories()), data.item_file())
