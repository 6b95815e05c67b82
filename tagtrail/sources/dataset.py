"""Dataset directories, which contain one Parquet file or directory per table, named `<table>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tagtrail import schemas
from tagtrail.feeds import ITEM, THRESHOLD, Feed
from tagtrail.sources.files import Folder
from tagtrail.sources.inputs import Source, read_item_file, stream_files

TABLE_SCHEMAS = {
    "item_messages": schemas.MESSAGE,
    "threshold_messages": schemas.MESSAGE,
    "item_event_hist": ITEM.schema,
    "threshold_hist": THRESHOLD.schema,
    "epc_master": schemas.TAG_MASTER,
    "upc_inv_loc": schemas.INVENTORY,
    "item_catalog": schemas.CATALOG,
    "dept": schemas.DEPARTMENT,
    "item_file": schemas.TEXT_LINE,
    "label_requests": schemas.LABEL_REQUEST,
    "export_files": schemas.EXPORT_FILE,
    "crossing_audits": schemas.CROSSING_AUDIT,
    "queue_filters": schemas.SUBSCRIPTION,
}

MESSAGE_TABLES = {ITEM: "item_messages", THRESHOLD: "threshold_messages"}
HISTORY_TABLES = {ITEM: "item_event_hist", THRESHOLD: "threshold_hist"}

# Maps the deployment tables that also exist in a dataset to their dataset table names.
STORED_TABLES = {
    "item_history": "item_event_hist",
    "threshold_history": "threshold_hist",
    "tag_master": "epc_master",
    "inventory": "upc_inv_loc",
    "catalog": "item_catalog",
    "departments": "dept",
}


@dataclass(frozen=True)
class Dataset:
    """Read-only access to the tables in a dataset directory."""

    spark: SparkSession
    folder: str

    def source(self, name: str) -> Source:
        """Return the `Source` for a table's Parquet path."""
        return Source(f"{self.folder.rstrip('/')}/{name}.parquet")

    def has(self, name: str) -> bool:
        """Return whether the table exists in the dataset."""
        return Folder(self.spark, self.source(name).path).exists()

    def table(self, name: str) -> DataFrame:
        """Read a table."""
        return self.spark.read.schema(schemas.to_ddl(TABLE_SCHEMAS[name])).parquet(
            self.source(name).path
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream."""
        return stream_files(self.spark, self.source(name), TABLE_SCHEMAS[name])

    def messages(self, feed: Feed) -> DataFrame:
        """Read a feed's raw messages."""
        return self.table(MESSAGE_TABLES[feed])

    def history(self, feed: Feed) -> DataFrame:
        """Read a feed's event history."""
        return self.table(HISTORY_TABLES[feed])

    def histories(self) -> tuple[DataFrame, DataFrame]:
        """Read the item event and threshold crossing histories."""
        return self.history(ITEM), self.history(THRESHOLD)

    def item_file(self) -> DataFrame:
        """Read the list of custom product codes."""
        return read_item_file(self.spark, self.source("item_file"))

    def export_files(self, feed: Feed, file_format: str) -> DataFrame:
        """Read a feed's previously exported files in the given format."""
        return self.table("export_files").filter(
            (col("feed") == feed.name) & (col("file_format") == file_format)
        )
