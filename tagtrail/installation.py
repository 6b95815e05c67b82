"""Access to the tables and exports configured for an installation."""

import threading
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tagtrail import schemas
from tagtrail.feeds import FEEDS, ITEM, TAG, THRESHOLD, Feed
from tagtrail.functions.times import DAY
from tagtrail.operators.inventory import COUNT_HISTORY_SCHEMA
from tagtrail.operators.master import LINEAGE_SCHEMA
from tagtrail.settings import Settings
from tagtrail.sources.csv_files import CsvExport
from tagtrail.sources.database import DatabaseTable
from tagtrail.sources.files import Journal
from tagtrail.sources.inputs import read_item_file
from tagtrail.sources.parquet_table import ParquetTable
from tagtrail.sources.tables import Table, TableSpec
from tagtrail.sources.xml_files import XmlExport


def _event_table_spec(feed: Feed, staging: bool = False) -> TableSpec:
    return TableSpec(
        feed.schema | schemas.DELIVERY, tuple(feed.key), feed.time, staging
    )


# One entry for each field of `TableNames`.
TABLE_SPECS = {
    "item_history": _event_table_spec(ITEM),
    "item_staging": _event_table_spec(ITEM, staging=True),
    "threshold_history": _event_table_spec(THRESHOLD),
    "threshold_staging": _event_table_spec(THRESHOLD, staging=True),
    "smoothed_history": TableSpec(
        schemas.SMOOTHED, (TAG, "calc_time"), "calc_time", period=DAY, order=(TAG,)
    ),
    "tag_master": TableSpec(schemas.TAG_MASTER | LINEAGE_SCHEMA, (TAG,)),
    "inventory": TableSpec(
        schemas.INVENTORY | COUNT_HISTORY_SCHEMA, tuple(schemas.CELL), "last_updt_time"
    ),
    "catalog": TableSpec(schemas.CATALOG, ("upc_nbr",)),
    "departments": TableSpec(schemas.DEPARTMENT, ("dept_nbr",)),
    "quarantine": TableSpec(schemas.QUARANTINE, ("feed", "received_at", "msg_id")),
    "rejected_lines": TableSpec(schemas.REJECTED_LINE, ("feed", "file_id", "line_no")),
    "batch_log": TableSpec(schemas.BATCH_LOG, ("feed", "batch_id", "first_msg_id")),
    "refresh_queue": TableSpec(
        schemas.SIGHTING | LINEAGE_SCHEMA,
        ("source", "received_at", "msg_id"),
        "received_at",
    ),
    "refresh_log": TableSpec(schemas.REFRESH_LOG, ("refresh_time",)),
}


class Installation:
    """Provides an installation's tables (Parquet or database) and exports. Opening them performs no writes."""

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        self.spark = spark
        self.settings = settings
        self._tables: dict[str, Table] = {}
        self._journals: dict[str, Journal] = {}
        self._opening = threading.Lock()

    def table(self, logical_name: str) -> Table:
        """Return a table by its logical name, which is its field name in `TableNames`."""
        with self._opening:
            if logical_name not in self._tables:
                self._tables[logical_name] = self._open(logical_name)
            return self._tables[logical_name]

    def _open(self, logical_name: str) -> Table:
        settings = self.settings
        table_name = getattr(settings.tables, logical_name)
        adopt = settings.adopt.get(logical_name)
        if settings.database is not None:
            return DatabaseTable(
                self.spark,
                settings.database,
                table_name,
                TABLE_SPECS[logical_name],
                adopt,
            )
        periods = {f"{feed.name}_history": settings.periods.partition for feed in FEEDS}
        periods["refresh_queue"] = settings.periods.refresh
        spec = replace(
            TABLE_SPECS[logical_name],
            period=periods.get(logical_name, TABLE_SPECS[logical_name].period),
        )
        return ParquetTable(
            self.spark, f"{settings.home}/tables/{table_name}", spec, adopt
        )

    def close(self) -> None:
        """Reclaim storage for data that this run wrote and later superseded. The tables remain usable."""
        for table in list(self._tables.values()):
            table.close()

    def create_tables(self, logical_names: Iterable[str]) -> None:
        """Create the given tables if they do not exist."""
        for logical_name in logical_names:
            self.table(logical_name).create()

    def history(self, feed: Feed) -> Table:
        """Return a feed's history table."""
        return self.table(f"{feed.name}_history")

    def staging(self, feed: Feed) -> Table:
        """Return a feed's staging table, which holds its latest non-empty batch."""
        return self.table(f"{feed.name}_staging")

    def csv_export(self, feed: Feed) -> CsvExport:
        """Return a feed's CSV export."""
        export_dir = (
            self.settings.feeds[feed].csv_folder
            or f"{self.settings.home}/csv/{feed.name}"
        )
        return CsvExport(self.spark, export_dir, feed)

    def xml_export(self, feed: Feed) -> XmlExport:
        """Return a feed's XML export."""
        export_dir = (
            self.settings.feeds[feed].xml_folder
            or f"{self.settings.home}/xml/{feed.name}"
        )
        return XmlExport(self.spark, export_dir, feed)

    def checkpoint_folder(self, name: str) -> str:
        """Return the checkpoint location for the named stream or job."""
        return f"{self.settings.home}/checkpoints/{name}"

    def journal(self, name: str) -> Journal:
        """Return the journal that stores a job's progress. Its state is None until first saved."""
        with self._opening:
            if name not in self._journals:
                self._journals[name] = Journal(
                    self.spark, self.checkpoint_folder(name), None
                )
            return self._journals[name]

    def item_file(self) -> DataFrame:
        """Reload the custom product codes on every call, so edits take effect without a restart."""
        return read_item_file(self.spark, self.settings.item_file)
