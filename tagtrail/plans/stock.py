"""Jobs that compare tagged stock with the product catalog."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tagtrail.operators import stock
from tagtrail.plans import locations
from tagtrail.plans._common import AS_OF
from tagtrail.sources.dataset import Dataset


def stock_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retail and cost value of tagged stock per facility and department."""
    data = Dataset(spark, data_dir)
    return stock.compute_stock_valuation(
        data.table("epc_master"), data.table("item_catalog"), data.table("dept")
    )


def book_stock_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tag counts with book stock per product: shrinkage, surplus, unlisted codes and days of supply."""
    data = Dataset(spark, data_dir)
    return stock.compute_book_stock_variance(
        data.table("epc_master"), data.table("item_catalog")
    )


def shelf_replenishment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate pick lists for products that are understocked on the shelf and available in the stockroom."""
    data = Dataset(spark, data_dir)
    return stock.plan_shelf_replenishment(
        data.table("epc_master"), data.table("item_catalog"), data.table("dept")
    )


def misplaced_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items located in another department's zone, with their actual and expected locations."""
    data = Dataset(spark, data_dir)
    return stock.find_misplaced_tags(
        data.table("epc_master"), data.table("item_catalog"), data.table("dept")
    )


def missing_tags(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    unseen_for: timedelta = timedelta(days=7)
) -> DataFrame:
    """Find tags that are still in stock in the refreshed tag master but have not been read within `unseen_for`."""
    tag_master = locations.refresh_tag_master(spark, data_dir)
    return stock.find_missing_tags(
        tag_master, Dataset(spark, data_dir).table("item_catalog"), as_of, unseen_for
    )


def audit_sample(
    spark: SparkSession, data_dir: str, *, per_zone: int = 5, seed: int = 1
) -> DataFrame:
    """Draw a reproducible random sample of tags, stratified by zone, for a manual stock audit."""
    return stock.draw_audit_sample(
        Dataset(spark, data_dir).table("epc_master"), per_zone, seed
    )
