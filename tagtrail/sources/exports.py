"""CSV and XML event exports for downstream consumers."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tagtrail.feeds import Feed
from tagtrail.schemas import empty, with_missing_columns
from tagtrail.sources.files import Folder
from tagtrail.sources.tables import BatchToken

BATCH_SCHEMA = {"batch_id": "bigint"}

# Files with multiline values are not splittable across tasks, so cap their size.
_RECORDS_PER_FILE = 500_000


class Export(ABC):
    """A feed's file export, partitioned as `delivery=<micro-batch>/batch_id=<ingest batch>/part-*`.

    Each delivery is written to a hidden directory and then renamed, so consumers see only complete deliveries
    without needing a manifest.
    """

    def __init__(self, spark: SparkSession, path: str, feed: Feed) -> None:
        self.feed = feed
        self._spark = spark
        self._folder = Folder(spark, path)

    def append(self, events_df: DataFrame, batch_token: BatchToken) -> None:
        """Write events as one delivery partition. Idempotent: does nothing if `batch_token` was already written."""
        delivery_dir = f"delivery={batch_token.stream_id}-{batch_token.batch_no:09d}"
        if self._folder.exists(delivery_dir):
            return
        temp_dir = self._folder.reserve("_draft")
        try:
            writer = self._writer(with_missing_columns(events_df, BATCH_SCHEMA)).option(
                "maxRecordsPerFile", _RECORDS_PER_FILE
            )
            writer.partitionBy(*BATCH_SCHEMA).save(self._folder.path_of(temp_dir))
            self._folder.publish(temp_dir, delivery_dir)
        finally:
            self._folder.discard(temp_dir)

    def read(self) -> DataFrame:
        """Read all exported events with their `batch_id`."""
        schema = self.feed.schema | BATCH_SCHEMA
        if not self._folder.exists():
            return empty(self._spark, schema)
        return self._load(self._folder.path).select(*schema)

    @abstractmethod
    def _writer(self, events_df: DataFrame) -> DataFrameWriter:
        """Return a format-specific writer for the events and their `batch_id`."""

    @abstractmethod
    def _load(self, path: str) -> DataFrame:
        """Read events and their `batch_id` from files in this format."""
