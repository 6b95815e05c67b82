"""Jobs for barcode validation and label commissioning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, length

from tagtrail.operators import labels
from tagtrail.operators.sightings import summarize_tag_reads
from tagtrail.operators.tags import build_tag_registry
from tagtrail.sources.dataset import Dataset


def audit_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every catalog barcode and count the errors by type."""
    return labels.audit_barcodes(Dataset(spark, data_dir).table("item_catalog"))


def commission_from_upc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode a tag for each label request with a 12-digit UPC and join the product description for printing."""
    data = Dataset(spark, data_dir)
    encoded_tags = _commission_by_barcode_length(data, labels.UPC_LENGTH)
    descriptions = data.table("item_catalog").select(
        col("upc_nbr").alias("barcode"), "item_desc"
    )
    return encoded_tags.join(descriptions, "barcode", "left").select(
        *encoded_tags.columns, "item_desc"
    )


def commission_from_gtin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode a tag for each label request with a 14-digit GTIN."""
    return _commission_by_barcode_length(Dataset(spark, data_dir), labels.GTIN_LENGTH)


def _commission_by_barcode_length(data: Dataset, barcode_length: int) -> DataFrame:
    return labels.commission_tags(
        data.table("label_requests").filter(length("barcode") == barcode_length)
    )


def rejected_label_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count label requests that cannot be encoded, grouped by print order and first validation error."""
    validated = labels.validate_label_requests(
        Dataset(spark, data_dir).table("label_requests")
    )
    rejected = validated.filter(col("problem").isNotNull())
    return rejected.groupBy("order_no", "problem").agg(count("*").alias("requests"))


def allocate_serials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign unused serial numbers to label requests that have none."""
    return labels.allocate_serials(Dataset(spark, data_dir).table("label_requests"))


def label_read_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per print order, how many labels were read at least once and how many are duplicated in another order."""
    data = Dataset(spark, data_dir)
    printed_labels = labels.commission_tags(data.table("label_requests"))
    return labels.label_read_rates(
        printed_labels, build_tag_registry(summarize_tag_reads(*data.histories()))
    )
