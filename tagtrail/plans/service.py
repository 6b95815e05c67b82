"""Jobs that ingest the feeds into an installation."""

from dataclasses import replace
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession

from tagtrail import maintenance, schemas
from tagtrail.feeds import FEEDS, ITEM, THRESHOLD, Feed
from tagtrail.functions.times import from_epoch_micros
from tagtrail.installation import Installation
from tagtrail.operators.relational import get_time_bounds, union_all
from tagtrail.plans._common import build_feed_settings, create_installation
from tagtrail.session import new_work_folder_path
from tagtrail.settings import Sinks, load_settings
from tagtrail.sources.dataset import Dataset
from tagtrail.streaming.ingest import catch_up, sink_report
from tagtrail.streaming.runner import await_all
from tagtrail.streaming.service import TrackingService
from tagtrail.streaming.tag_master import start_tag_master

SETTINGS_FILE = files(__package__) / "tracking_service.toml"


def run_tracking_service(
    spark: SparkSession,
    data_dir: str,
    *,
    settings_file: str | Traversable = SETTINGS_FILE,
) -> DataFrame:
    """Run the full service from a settings file until all available messages are processed and return the inventory."""
    installation = Installation(
        spark,
        load_settings(
            settings_file, {"data": data_dir, "home": new_work_folder_path(spark)}
        ),
    )
    TrackingService(installation).run_once()
    return installation.table("inventory").read().select(*schemas.INVENTORY)


def run_service_on_timers(
    spark: SparkSession, data_dir: str, *, idle_refreshes: int = 5
) -> DataFrame:
    """Run the service through `idle_refreshes` idle refresh cycles after the last message and return the refresh log."""
    data = Dataset(spark, data_dir)
    settings = load_settings(
        SETTINGS_FILE, {"data": data_dir, "home": new_work_folder_path(spark)}
    )
    sinks = replace(settings.sinks, refresh_log=True)
    installation = Installation(
        spark, replace(settings, refresh_while_idle=True, sinks=sinks)
    )
    if arrival_bounds := get_time_bounds(
        union_all(map(data.messages, FEEDS)), "received_at"
    ):
        now = (
            from_epoch_micros(max(arrival_bounds))
            + (1 + idle_refreshes) * settings.periods.refresh
        )
        TrackingService(installation, clock=lambda: now).run_once()
    return installation.table("refresh_log").read()


def ingest_item_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the item feed into its existing history table and return the table with batch IDs for new rows."""
    return _ingest_history(Dataset(spark, data_dir), ITEM)


def ingest_threshold_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the threshold feed into its existing history table and return the table with batch IDs for new rows."""
    return _ingest_history(Dataset(spark, data_dir), THRESHOLD)


def _ingest_history(data: Dataset, feed: Feed) -> DataFrame:
    installation = create_installation(
        data, feeds=build_feed_settings(data, [feed]), sinks=Sinks.only("history")
    )
    catch_up(installation)
    return installation.history(feed).read().select(*feed.columns, "batch_id")


def ingest_to_all_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both feeds to the history, CSV and XML sinks and return row counts per sink and batch."""
    installation = create_installation(
        Dataset(spark, data_dir), sinks=Sinks.only("history", "csv", "xml", "batch_log")
    )
    catch_up(installation)
    return sink_report(installation)


def ingest_smoothed_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the item feed with smoothing enabled and return each tag's mean positions per batch."""
    data = Dataset(spark, data_dir)
    installation = create_installation(
        data,
        feeds=build_feed_settings(data, [ITEM]),
        sinks=Sinks.only("history", "smoothing"),
    )
    catch_up(installation)
    return installation.table("smoothed_history").read()


def stream_tag_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the tag master from the history tables, apply streaming updates from both feeds and return it."""
    installation = create_installation(Dataset(spark, data_dir))
    maintenance.refresh_master(installation)
    await_all([start_tag_master(installation, live=False)])
    return installation.table("tag_master").read().select(*schemas.TAG_MASTER)


def first_start_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap an empty installation from the item feed only and return the inventory as of the last message."""
    data = Dataset(spark, data_dir)
    installation = create_installation(
        data,
        feeds=build_feed_settings(data, [ITEM]),
        sinks=Sinks.only("history", "batch_log"),
        adopt={},
    )
    installation.create_tables(maintenance.STOCK_TABLES)
    catch_up(installation)
    if arrival_bounds := get_time_bounds(
        installation.table("batch_log").read(), "last_received_at"
    ):
        maintenance.refresh(installation, as_of=from_epoch_micros(max(arrival_bounds)))
    return installation.table("inventory").read().select(*schemas.INVENTORY)
