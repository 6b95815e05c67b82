"""Jobs that monitor reader and label health using event data."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tagtrail.feeds import ITEM
from tagtrail.operators import groups, reader_health
from tagtrail.session import new_work_folder_path
from tagtrail.sources.dataset import Dataset
from tagtrail.sources.parquet_table import ParquetTable
from tagtrail.sources.tables import TableSpec


def lost_event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate message loss per reader job from events whose origin differs from the tag's previous destination."""
    return reader_health.count_lost_event_gaps(Dataset(spark, data_dir).history(ITEM))


def cloned_tag_suspects(
    spark: SparkSession,
    data_dir: str,
    *,
    least_travel: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Find suspected clones: tags read in two facilities within less than the minimum travel time, `least_travel`."""
    return reader_health.find_suspected_clones(
        Dataset(spark, data_dir).history(ITEM), least_travel
    )


def chip_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group EPCs linked by shared chip IDs, so that a re-encoded label counts as a single item."""
    return groups.group_tags_by_chip(Dataset(spark, data_dir).history(ITEM))


def chatty_tags(spark: SparkSession, data_dir: str, *, one_in: int = 200) -> DataFrame:
    """Find heavy-hitter tags that dominate a facility's feed, such as labels left next to an antenna."""
    return reader_health.find_heavy_hitter_tags(
        Dataset(spark, data_dir).history(ITEM), one_in
    )


def approx_read_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the time between a tag's reads per facility, to tune smoothing and retention."""
    return reader_health.estimate_read_gap_percentiles(
        Dataset(spark, data_dir).history(ITEM)
    )


def approx_tags_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist a cardinality sketch per facility and day, then estimate distinct tag counts and totals from them."""
    spec = TableSpec(reader_health.DAILY_SKETCH_SCHEMA, ("facility", "read_date"))
    sketch_table = ParquetTable(spark, new_work_folder_path(spark), spec)
    sketch_table.upsert(
        reader_health.build_daily_tag_sketches(Dataset(spark, data_dir).history(ITEM))
    )
    return reader_health.estimate_distinct_tags(sketch_table.read())
