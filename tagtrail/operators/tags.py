"""SGTIN tag decoding and tag population reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, replace, substring, when

from tagtrail.feeds import TAG
from tagtrail.functions import sgtin
from tagtrail.functions.barcodes import check_digit
from tagtrail.operators.relational import with_pushdown_barrier

ENCODING_COLUMNS = ("partition_value", "company_prefix", "item_reference")


def with_tag_fields(df: DataFrame) -> DataFrame:
    """Add `tag_form` ('hex' or 'uri') and the decoded fields. All are null if the tag is not a valid SGTIN."""
    is_hex = col("_class") == "valid_hex"
    is_uri = col("_class") == "valid_uri"
    classified_df = with_pushdown_barrier(df, "_class", sgtin.tag_class(TAG))
    halves_df = classified_df.withColumn("_halves", when(is_hex, sgtin.hex_halves(TAG)))
    fields = when(is_hex, sgtin.fields_from_halves("_halves")).when(
        is_uri, sgtin.fields_from_uri(TAG)
    )
    tag_form = when(is_hex, "hex").when(is_uri, "uri")
    return with_pushdown_barrier(halves_df, "_fields", fields).select(
        *df.columns, tag_form.alias("tag_form"), "_fields.*"
    )


def decode_tags(df: DataFrame) -> DataFrame:
    """Filter to rows with a valid SGTIN tag, and add `tag_form` and the decoded fields."""
    return with_tag_fields(df).filter(col("tag_form").isNotNull())


def filter_sgtin_tags(df: DataFrame) -> DataFrame:
    """Filter to rows with a valid SGTIN tag, without decoding it."""
    return df.filter(sgtin.tag_class(TAG).startswith("valid_"))


def with_hex_fields(df: DataFrame) -> DataFrame:
    """Add `header` and the decoded fields of a hex tag, or nulls if invalid. Spaces inserted by readers are ignored."""
    halves = when(
        sgtin.hex_class("_digits") == "valid_hex", sgtin.hex_halves("_digits")
    )
    halves_df = with_pushdown_barrier(
        df.withColumn("_digits", replace(TAG, lit(" "))), "_halves", halves
    )
    is_valid = col("_halves").isNotNull()
    decoded_df = halves_df.withColumn(
        "_fields", when(is_valid, sgtin.fields_from_halves("_halves"))
    )
    return decoded_df.select(
        *df.columns, when(is_valid, sgtin.HEADER).alias("header"), "_fields.*"
    )


def with_sgtin_code(decoded_df: DataFrame, output_col: str) -> DataFrame:
    """Add the product code derived from the decoded fields: the stem followed by its check digit."""
    stem_df = with_pushdown_barrier(decoded_df, "_stem", sgtin.code_stem())
    # Only the first 13 digits of an overlong stem contribute to the check digit.
    body_df = stem_df.withColumn(
        "_body", substring("_stem", 1, sgtin.PRODUCT_DIGITS).cast("bigint")
    )
    product_code = concat("_stem", check_digit("_body").cast("string"))
    return with_pushdown_barrier(body_df, output_col, product_code).drop(
        "_stem", "_body"
    )


def audit_tags(reads_df: DataFrame) -> DataFrame:
    """Count reads and distinct tags per validation class: valid hex, valid URI, or a specific failure reason."""
    read_counts_df = reads_df.groupBy(TAG).agg(count("*").alias("read_count"))
    return read_counts_df.groupBy(sgtin.tag_class(TAG).alias("tag_class")).agg(
        F.sum("read_count").alias("read_count"), count("*").alias("tags")
    )


def aggregate_physical_tags(tag_summary_df: DataFrame) -> DataFrame:
    """Aggregate all representations of each SGTIN (hex in any case, or a URI) into one row with its decoded fields."""
    return (
        decode_tags(tag_summary_df)
        .groupBy(*sgtin.FIELDS)
        .agg(
            count("*").alias("spellings"),
            F.sum("read_count").alias("read_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def build_tag_registry(tag_summary_df: DataFrame) -> DataFrame:
    """Return one row per physical tag with its canonical hex and URI forms."""
    canonical_forms = sgtin.as_hex().alias("epc_hex"), sgtin.as_uri().alias("epc_uri")
    return aggregate_physical_tags(tag_summary_df).select(
        *canonical_forms, "spellings", "read_count", "first_seen", "last_seen"
    )


def count_by_product_class(tag_summary_df: DataFrame) -> DataFrame:
    """Count physical tags and reads per product class, identified by the tag URI with serial number 0."""
    return (
        aggregate_physical_tags(tag_summary_df)
        .groupBy("filter_value", *ENCODING_COLUMNS)
        .agg(count("*").alias("tags"), F.sum("read_count").alias("read_count"))
        .withColumn("serial_no", lit(0))
        .select(sgtin.as_uri().alias("class_uri"), "tags", "read_count")
    )


def find_product_code_collisions(tag_summary_df: DataFrame) -> DataFrame:
    """Return the company and item encodings that map to the same product code as another encoding."""
    encodings_df = (
        aggregate_physical_tags(tag_summary_df)
        .groupBy(*ENCODING_COLUMNS)
        .agg(count("*").alias("tags"))
    )
    # A code's digits can be split into company and item in only a few ways, so these window partitions are tiny.
    encoding_count = count("*").over(Window.partitionBy("upc_nbr"))
    return (
        with_sgtin_code(encodings_df, "upc_nbr")
        .select("upc_nbr", *ENCODING_COLUMNS, "tags", encoding_count.alias("encodings"))
        .filter(col("encodings") > 1)
    )
