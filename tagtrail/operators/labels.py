"""Tag commissioning: barcode validation, label encoding and serial number allocation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    least,
    left,
    length,
    lit,
    sequence,
    substr,
    substring,
    when,
)

from tagtrail.functions.barcodes import check_digit, barcode_format_error, gtin14
from tagtrail.functions.sgtin import (
    MAX_COMPANY_DIGITS,
    MIN_COMPANY_DIGITS,
    SERIAL_LIMIT,
    as_hex,
    as_uri,
)
from tagtrail.operators.relational import (
    join_aggregated,
    with_pushdown_barrier,
    with_group_aggregates,
)
from tagtrail.operators.timeline import with_running_sum

UPC_LENGTH = 12
GTIN_LENGTH = 14

# The GS1 filter value of an item sold at a point of sale.
RETAIL_FILTER = 1

LABEL_COLUMNS = ("order_no", "barcode", "prefix_len", "serial_no")

_SERIALS_PER_BLOCK = 10_000


def with_barcode_status(df: DataFrame, barcode_col: str) -> DataFrame:
    """Add `status` ('valid' or the first error), the expected `check_digit`, and `gtin14` for valid barcodes."""
    format_error = col("_fault")
    padded = gtin14(col(barcode_col))
    format_checked = with_pushdown_barrier(
        df, "_fault", barcode_format_error(col(barcode_col))
    ).withColumn(
        "_body",
        when(
            format_error.isNull(),
            substring(padded, 1, GTIN_LENGTH - 1).try_cast("bigint"),
        ),
    )
    check_digit_matches = col(barcode_col).endswith(col("check_digit").cast("string"))
    return with_pushdown_barrier(
        format_checked, "check_digit", check_digit("_body")
    ).select(
        *df.columns,
        coalesce(
            format_error,
            when(check_digit_matches, "valid").otherwise("wrong_check_digit"),
        ).alias("status"),
        "check_digit",
        when(check_digit_matches, padded).alias("gtin14"),
    )


def audit_barcodes(catalog: DataFrame) -> DataFrame:
    """Validate every barcode in a catalogue; `status_count` is the number of rows with the same status."""
    validated = with_barcode_status(catalog.select("upc_nbr"), "upc_nbr")
    return with_group_aggregates(
        validated, ["status"], count("*").alias("status_count")
    ).select(*validated.columns, "status_count")


def validate_label_requests(requests: DataFrame) -> DataFrame:
    """Add `problem` (null if the label can be encoded) and `product` (null unless the barcode is a valid UPC or GTIN).

    `product` is the 12 digits of a GTIN-14 between its packaging indicator and its check digit.
    """
    has_valid_length = length("barcode").isin(UPC_LENGTH, GTIN_LENGTH)
    prefix_len = col("prefix_len")
    serial_no = col("serial_no")
    problem = (
        when(col("status") != "valid", concat(lit("barcode_"), "status"))
        .when(~has_valid_length, "barcode_not_upc_or_gtin")
        .when(
            prefix_len.isNull()
            | ~prefix_len.between(MIN_COMPANY_DIGITS, MAX_COMPANY_DIGITS),
            "prefix_length",
        )
        .when(serial_no.isNull(), "serial_missing")
        .when(~serial_no.between(0, SERIAL_LIMIT - 1), "serial_out_of_range")
    )
    product = when(has_valid_length, substring("gtin14", 2, 12))
    return with_barcode_status(requests, "barcode").select(
        *requests.columns, problem.alias("problem"), product.alias("product")
    )


def commission_tags(requests: DataFrame) -> DataFrame:
    """Encode each distinct valid request as a tag, adding `epc_uri` and `epc_hex`. Invalid requests are dropped."""
    prefix_len = col("prefix_len")
    sgtin_fields = {
        "filter_value": lit(RETAIL_FILTER),
        "partition_value": MAX_COMPANY_DIGITS - prefix_len,
        "company_prefix": left("product", prefix_len).try_cast("bigint"),
        "item_reference": concat(lit("0"), substr("product", prefix_len + 1)).try_cast(
            "bigint"
        ),
    }
    tags = (
        validate_label_requests(requests.select(*LABEL_COLUMNS).distinct())
        .filter(col("problem").isNull())
        .withColumns(sgtin_fields)
    )
    return with_pushdown_barrier(tags, "epc_hex", as_hex()).select(
        *LABEL_COLUMNS, as_uri().alias("epc_uri"), "epc_hex"
    )


def allocate_serials(requests: DataFrame) -> DataFrame:
    """Assign serial numbers to the requests that lack one, continuing from each product's highest serial.

    Serials are assigned by request time, then order number. `fits` is true if the serial is small enough to encode.
    """
    serial_no = col("serial_no")
    eligible = validate_label_requests(requests).filter(col("product").isNotNull())
    max_serials = (
        eligible.filter(serial_no.between(0, SERIAL_LIMIT - 1))
        .groupBy("product")
        .agg(F.max(serial_no).alias("top"))
    )
    # Identical requests are interchangeable, so count them and allocate a single range of serials.
    pending_counts = (
        eligible.filter(serial_no.isNull())
        .groupBy("product", "requested_at", "order_no")
        .count()
    )
    sort_order = [asc_nulls_last("requested_at"), asc("order_no")]
    cumulative_counts = with_running_sum(
        pending_counts, "through", "count", ["product"], sort_order
    )
    last_serial = coalesce("top", lit(0)) + col("through")
    ranges = join_aggregated(
        cumulative_counts, max_serials, ["product"], "left"
    ).withColumn("last", last_serial)
    # Split ranges into blocks and repartition before exploding, so that a very large range does not skew one task.
    block_starts = sequence(
        col("last") - col("count") + 1, "last", lit(_SERIALS_PER_BLOCK)
    )
    blocks = ranges.withColumn("first", explode(block_starts)).repartition(
        requests.sparkSession.sparkContext.defaultParallelism, "product", "first"
    )
    serials = sequence("first", least(col("first") + (_SERIALS_PER_BLOCK - 1), "last"))
    return blocks.select(
        "product", explode(serials).alias("serial_no"), "order_no"
    ).withColumn("fits", serial_no < SERIAL_LIMIT)


def label_read_rates(labels: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute each print order's read rate and its counts of distinct, read and reused labels.

    A label is reused if another order also printed it.
    """
    printed = labels.select("order_no", "epc_hex").distinct()
    label_stats = (
        printed.groupBy("epc_hex")
        .agg(count("*").alias("orders"))
        .join(
            registry.select("epc_hex", lit(True).alias("was_read")), "epc_hex", "left"
        )
    )
    return (
        join_aggregated(printed, label_stats, ["epc_hex"])
        .groupBy("order_no")
        .agg(
            count("*").alias("label_count"),
            count("was_read").alias("seen"),
            count_if(col("orders") > 1).alias("reused"),
        )
        .withColumn("read_rate", col("seen") / col("label_count"))
    )
