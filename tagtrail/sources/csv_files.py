"""CSV event formats: the current quoted export and the legacy unquoted files from older deployments."""

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    get,
    lit,
    nullif,
    posexplode,
    size,
    split,
    struct,
    when,
)

from tagtrail.feeds import TAG, Feed
from tagtrail.functions.logic import all_of
from tagtrail.functions.text import parse_decimal, split_lines
from tagtrail.functions.times import parse_us_time
from tagtrail.operators.relational import with_pushdown_barrier
from tagtrail.schemas import to_ddl
from tagtrail.sources.exports import BATCH_SCHEMA, Export

# RFC 4180 quoting, no whitespace trimming, and ISO-8601 timestamps in UTC.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def with_csv_headers(events_df: DataFrame, feed: Feed) -> DataFrame:
    """Rename a feed's columns to their CSV header names."""
    return events_df.withColumnsRenamed(
        {field.column: field.csv_header for field in feed.fields}
    )


class CsvExport(Export):
    """CSV export with a header row in each file. Empty strings read back as null; all other values round-trip."""

    def _writer(self, events_df: DataFrame) -> DataFrameWriter:
        renamed_df = with_csv_headers(
            events_df.select(*self.feed.columns, *BATCH_SCHEMA), self.feed
        )
        return renamed_df.write.format("csv").options(**_CSV_OPTIONS)

    def _load(self, path: str) -> DataFrame:
        schema = {
            field.csv_header: field.kind for field in self.feed.fields
        } | BATCH_SCHEMA
        df = self._spark.read.schema(to_ddl(schema)).options(**_CSV_OPTIONS).csv(path)
        return df.select(*schema).toDF(*self.feed.columns, *BATCH_SCHEMA)


def parse_legacy_csv(files_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse unquoted exports (`file_id`, `file_text`) into one row per non-empty line after the header.

    Returns `file_id`, `line_no`, `line`, `readable` and the feed's columns. The feed's columns are null for malformed
    lines: those with the wrong field count, a missing tag, or an unparseable number or timestamp.
    """
    lines_df = (
        files_df.select(
            "file_id",
            posexplode(split_lines(F.col("file_text"))).alias("index", "line"),
        )
        .filter((F.col("index") > 0) & (F.col("line") != ""))
        .select("file_id", (F.col("index") + 1).cast("bigint").alias("line_no"), "line")
        .withColumn("fields", split("line", ","))
    )
    raw_cols = {
        field: nullif(get("fields", i), lit("")) for i, field in enumerate(feed.fields)
    }
    parsers = {
        "string": lambda col: col,
        "double": parse_decimal,
        "timestamp": parse_us_time,
    }
    parsed_event = struct(
        *(
            parsers[field.kind](col).alias(field.column)
            for field, col in raw_cols.items()
        )
    )
    event = F.col("event")
    is_valid = (
        (size("fields") == len(feed.fields))
        & event[TAG].isNotNull()
        & event[feed.time].isNotNull()
        & all_of(
            raw_cols[field].isNull() | event[field.column].isNotNull()
            for field in feed.fields_of("double")
        )
    )
    return (
        with_pushdown_barrier(lines_df, "event", parsed_event)
        .withColumn("readable", is_valid)
        .withColumn("event", when(F.col("readable"), event))
        .select("file_id", "line_no", "line", "readable", "event.*")
    )
