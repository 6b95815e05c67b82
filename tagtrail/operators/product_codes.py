"""Mapping tags to product codes."""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, coalesce, col, lit, substring, when

from tagtrail.feeds import TAG
from tagtrail.operators.relational import join_aggregated
from tagtrail.operators.tags import decode_tags, with_sgtin_code, with_tag_fields

# A custom-encoded tag starts with its product code, which has one of these lengths.
PREFIX_LENGTHS = (4, 7, 9, 11)


class CodeMode(StrEnum):
    """How a site encodes its tags."""

    SGTIN = "sgtin"  # Decode SGTINs and drop other tags.
    CUSTOM = "custom"  # Look up every tag by prefix.
    AUTO = "auto"  # Decode SGTINs and look up other tags by prefix.


def lookup_custom_codes(
    df: DataFrame, item_file: DataFrame, prefix_lengths: Sequence[int] = PREFIX_LENGTHS
) -> DataFrame:
    """Add `upc_nbr` and `line_no` from the first item file line whose code is a prefix of the tag.

    Without a match, `line_no` is null and the code falls back to the tag's longest prefix. Prefix matching uses one
    equi-join per code length, which Spark runs as a broadcast join for a small item file and a shuffle join otherwise.
    """
    code_lookup = (
        item_file.filter(F.length("upc").isin(*prefix_lengths))
        .groupBy("upc")
        .agg(F.min("line_no").alias("line_no"))
        .selectExpr("upc AS _prefix", "struct(line_no, upc) AS _match")
    )
    joined = df
    match_columns = {length: f"_match_{length}" for length in prefix_lengths}
    for length, match_column in match_columns.items():
        # A tag shorter than `length` joins on its full value, which can only repeat the match for its own length.
        prefixed = joined.withColumn("_prefix", substring(TAG, 1, length))
        joined = join_aggregated(
            prefixed,
            code_lookup.withColumnRenamed("_match", match_column),
            ["_prefix"],
            "left",
        )
    first_match = array_min(array(*match_columns.values()))
    code = coalesce(first_match["upc"], substring(TAG, 1, max(prefix_lengths)))
    return joined.withColumns(
        {"upc_nbr": code, "line_no": first_match["line_no"]}
    ).drop("_prefix", *match_columns.values())


def assign_product_codes(
    df: DataFrame,
    item_file: DataFrame,
    mode: CodeMode = CodeMode.AUTO,
    prefix_lengths: Sequence[int] = PREFIX_LENGTHS,
) -> DataFrame:
    """Add `upc_nbr` and the `method` used to resolve it: 'sgtin', 'listed' (in the item file) or 'fallback'."""
    if CodeMode(mode) is CodeMode.SGTIN:
        decoded = with_sgtin_code(decode_tags(df), "upc_nbr")
        return decoded.select(*df.columns, "upc_nbr", lit("sgtin").alias("method"))
    if CodeMode(mode) is CodeMode.AUTO:
        decoded = with_sgtin_code(with_tag_fields(df), "_decoded").select(
            *df.columns, "_decoded"
        )
    else:
        decoded = df.withColumn("_decoded", lit(None).cast("string"))
    method = (
        when(col("_decoded").isNotNull(), "sgtin")
        .when(col("line_no").isNotNull(), "listed")
        .otherwise("fallback")
    )
    return lookup_custom_codes(decoded, item_file, prefix_lengths).select(
        *df.columns,
        coalesce("_decoded", "upc_nbr").alias("upc_nbr"),
        method.alias("method"),
    )
