"""Jobs that determine tag locations."""

from pyspark.sql import DataFrame, SparkSession

from tagtrail import maintenance, schemas
from tagtrail.feeds import ITEM, THRESHOLD
from tagtrail.operators import sightings, smoothing
from tagtrail.operators.master import classify_master_changes
from tagtrail.plans._common import create_installation
from tagtrail.sources.dataset import Dataset


def merge_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge item events and crossings into a single location timeline per tag."""
    return sightings.merge_sightings(*Dataset(spark, data_dir).histories())


def latest_item_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest item event for each tag."""
    return sightings.get_latest_events(Dataset(spark, data_dir).history(ITEM), ITEM)


def latest_threshold_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest crossing for each tag."""
    return sightings.get_latest_events(
        Dataset(spark, data_dir).history(THRESHOLD), THRESHOLD
    )


def last_known_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's last known location across both feeds."""
    return sightings.get_last_known_locations(*Dataset(spark, data_dir).histories())


def refresh_tag_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each tag's last known location and product code into the tag master and return the updated table."""
    installation = create_installation(Dataset(spark, data_dir))
    maintenance.refresh_master(installation)
    return installation.table("tag_master").read().select(*schemas.TAG_MASTER)


def tag_master_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify tags as new, moved, seen again or stale by comparing their last known locations to the tag master."""
    return classify_master_changes(
        Dataset(spark, data_dir).table("epc_master"),
        last_known_location(spark, data_dir),
    )


def smooth_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the smoothed position history from all stored events and return it."""
    installation = create_installation(Dataset(spark, data_dir))
    maintenance.rebuild_smoothed_history(installation)
    return installation.table("smoothed_history").read()


def rolling_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a smoothed position for each item event over a trailing 10-second window of the same tag's reads."""
    return smoothing.rolling_positions(Dataset(spark, data_dir).history(ITEM))
