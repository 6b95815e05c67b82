"""Jobs that analyze item movement through zones and doors."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tagtrail.feeds import ITEM, THRESHOLD
from tagtrail.operators import doors, groups, zones
from tagtrail.operators.sightings import union_sightings
from tagtrail.plans._common import AS_OF
from tagtrail.sources.dataset import Dataset


def zone_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each tag's raw reads into zone visits with entry and exit times."""
    return zones.zone_visits(Dataset(spark, data_dir).history(ITEM)).select(
        *zones.VISIT_COLUMNS
    )


def zone_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dwell time statistics for each zone."""
    return zones.compute_dwell_times(zone_visits(spark, data_dir))


def zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count moves per origin-destination zone pair, with each pair's share of the origin's outbound moves."""
    return zones.count_zone_flows(Dataset(spark, data_dir).history(ITEM))


def common_routes(spark: SparkSession, data_dir: str, *, top: int = 10) -> DataFrame:
    """Find the most common three-zone routes in each facility."""
    return zones.rank_common_routes(
        zones.zone_visits(Dataset(spark, data_dir).history(ITEM)), top
    )


def zone_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's peak tag count and when it was first reached."""
    return zones.compute_peak_occupancy(
        union_sightings(*Dataset(spark, data_dir).histories())
    )


def read_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas of each floor with an unusually high distinct tag count."""
    return groups.find_read_hotspots(Dataset(spark, data_dir).history(ITEM))


def door_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly inbound and outbound crossings per door, with a running net total."""
    return doors.compute_door_throughput(Dataset(spark, data_dir).history(THRESHOLD))


def door_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group crossings into loads that passed through a door together and list each load's contents by product."""
    data = Dataset(spark, data_dir)
    return doors.door_loads(data.history(THRESHOLD), data.item_file())


def dock_to_stock_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from each inbound door crossing to arrival in the stockroom."""
    data = Dataset(spark, data_dir)
    return doors.dock_to_stock_times(data.history(THRESHOLD), data.history(ITEM))


def site_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and transit time for each lane from a shipping door to a receiving door."""
    return doors.summarize_site_transfers(Dataset(spark, data_dir).history(THRESHOLD))


def reconcile_shipments(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    limit: timedelta = timedelta(hours=48)
) -> DataFrame:
    """Classify the tags in each outbound load as received, never shipped, in transit or lost."""
    data = Dataset(spark, data_dir)
    return doors.reconcile_shipments(
        data.history(THRESHOLD), data.history(ITEM), as_of, limit
    )


def travel_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer groups of items that travel together, such as pallets and truckloads, from co-occurrence in loads."""
    return groups.find_travel_groups(Dataset(spark, data_dir).history(THRESHOLD))
