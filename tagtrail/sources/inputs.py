"""Readers for the service's inputs: the message feeds and the item file."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    shiftleft,
    split,
    struct,
    xxhash64,
)

from tagtrail.functions.text import split_lines
from tagtrail.schemas import MESSAGE, TEXT_LINE, Schema, to_ddl, empty
from tagtrail.session import checkpoint
from tagtrail.sources.files import Folder

# A message ID packs a Kafka offset with its partition, or a micro-batch ID with a spooled line's position in the batch.
_KAFKA_PARTITION_BITS = 16
_SPOOL_LINE_BITS = 36

# Identifies the file split that a spooled message came from. Used by `with_spool_message_ids` to assign its ID.
_SPLIT_COLUMN = "_split"

# Default micro-batch size limits, which source options can override. They throttle a backlog without dropping rows.
_FILE_TRIGGER_OPTIONS = {"maxBytesPerTrigger": str(64 << 30)}
_KAFKA_TRIGGER_OPTIONS = {"maxOffsetsPerTrigger": str(200_000_000)}


@dataclass(frozen=True)
class Source:
    """An input source: a Spark `format`, a `path` for file formats, and Spark reader options."""

    path: str = ""
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)


def stream_files(spark: SparkSession, source: Source, schema: Schema) -> DataFrame:
    """Read a directory of incoming files, or a single file, as a stream."""
    folder, _, name = source.path.rstrip("/").rpartition("/")
    # The file stream source only accepts directories and globs, so a single file is passed as a glob that matches it.
    path = (
        f"{folder}/{{{name}}}"
        if folder and Folder(spark, folder).is_file(name)
        else source.path
    )
    has_limit = any(option.lower().endswith("pertrigger") for option in source.options)
    options = {**({} if has_limit else _FILE_TRIGGER_OPTIONS), **source.options}
    return (
        spark.readStream.format(source.format)
        .schema(to_ddl(schema))
        .options(**options)
        .load(path)
    )


def stream_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Read a feed as a stream of `msg_id`, `received_at` and `body`.

    The format is 'kafka', 'text' (spool files with one body per line), or any file format with those three columns.
    A source must deliver messages in arrival order, as these do. Spooled messages use their file's modification time
    as the arrival time, and get their `msg_id` from `with_spool_message_ids`.
    """
    if source.format == "kafka":
        options = {**_KAFKA_TRIGGER_OPTIONS, **source.options}
        return kafka_records_to_messages(
            spark.readStream.format("kafka").options(**options).load()
        )
    if source.format == "text":
        spool_source = Source(source.path, "text", {"lineSep": "\n", **source.options})
        return _spool_lines_to_messages(
            stream_files(spark, spool_source, {"value": "string"})
        )
    return stream_files(spark, source, MESSAGE)


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. The topic should use `LogAppendTime` timestamps."""
    return records.select(
        (shiftleft("offset", _KAFKA_PARTITION_BITS) + col("partition")).alias("msg_id"),
        col("timestamp").alias("received_at"),
        col("value").cast("string").alias("body"),
    )


def _spool_lines_to_messages(lines: DataFrame) -> DataFrame:
    arrival_time = col("_metadata.file_modification_time")
    messages = lines.select(
        lit(None).cast("bigint").alias("msg_id"),
        arrival_time.alias("received_at"),
        regexp_replace("value", r"\r\z", "").alias("body"),
        struct(arrival_time, "_metadata.file_path", "_metadata.file_block_start").alias(
            _SPLIT_COLUMN
        ),
    )
    return messages.filter(col("body") != "")


def with_spool_message_ids(messages: DataFrame, batch_id: int) -> DataFrame:
    """Assign IDs to a micro-batch's spooled messages, ordered by arrival time, file name and line.

    Other messages keep their ID. IDs are unique within the stream and stable on replay, however the files are split.
    """
    if _SPLIT_COLUMN not in messages.columns:
        return messages
    # A task reads each split contiguously and in order, so these IDs are consecutive within a split.
    indexed = messages.withColumn("_line", monotonically_increasing_id())
    splits = (
        indexed.groupBy(_SPLIT_COLUMN)
        .agg(F.max("_line").alias("_last"), count("*").alias("_lines"))
        .dropna()
    )
    # The unpartitioned window is safe: there is one row per split, and the trigger size bounds the number of splits.
    running_total = F.sum("_lines").over(Window.orderBy(_SPLIT_COLUMN))
    offsets = splits.select(
        _SPLIT_COLUMN,
        ((batch_id << _SPOOL_LINE_BITS) + running_total - col("_last")).alias("_shift"),
    )
    joined = indexed.join(broadcast(checkpoint(offsets)), _SPLIT_COLUMN, "left")
    return joined.withColumn(
        "msg_id", coalesce("msg_id", col("_line") + col("_shift"))
    ).drop("_line", "_shift")


def read_item_file(spark: SparkSession, source: Source | None) -> DataFrame:
    """Load the custom product codes as `line_no`, `description` and `upc`. The result is empty if `source` is None.

    The 'text' format reads the manually maintained file directly. A list too large for one file can be supplied in
    any other format as numbered lines (`line_no`, `line`).
    """
    if source is None:
        return parse_item_lines(empty(spark, TEXT_LINE))
    reader = spark.read.options(**source.options)
    if source.format != "text":
        return parse_item_lines(
            reader.format(source.format).schema(to_ddl(TEXT_LINE)).load(source.path)
        )
    lines = reader.text(source.path, wholetext=True).select(
        posexplode(split_lines(col("value"))).alias("index", "line")
    )
    return parse_item_lines(
        lines.withColumn("line_no", (col("index") + 1).cast("bigint"))
    )


def parse_item_lines(lines: DataFrame) -> DataFrame:
    """Parse numbered `description,code` lines. Quotes are treated as literals, and lines without a comma are dropped."""
    fields = split("line", ",", 3)
    return lines.filter(col("line").contains(",")).select(
        "line_no", get(fields, 0).alias("description"), get(fields, 1).alias("upc")
    )


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of previous exports in parallel as `file_id` and `file_text`, one row per file."""
    files = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
    return files.select(
        xxhash64("_metadata.file_path").alias("file_id"),
        col("value").alias("file_text"),
    )
