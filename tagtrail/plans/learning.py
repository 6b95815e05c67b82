"""Jobs that train and apply models using the history tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tagtrail.feeds import ITEM, TAG, THRESHOLD
from tagtrail.models import (
    door_traffic,
    position_clusters,
    smoothing_weights,
    stray_crossings,
    trails,
    zone_map,
)
from tagtrail.operators.inventory import count_tags_per_cell
from tagtrail.operators.product_codes import assign_product_codes
from tagtrail.operators.sightings import get_last_known_locations
from tagtrail.operators.zones import zone_visits
from tagtrail.places import CHECKOUT
from tagtrail.plans._common import AS_OF
from tagtrail.sources.dataset import Dataset

# Default train/test split of the last 14 days: train on the first 11 and hold out the last 3.
TRAIN_FROM = AS_OF - timedelta(days=14)
SPLIT_AT = AS_OF - timedelta(days=3)


def learn_smoothing_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the four recency weights used in position smoothing to the site's item history."""
    return smoothing_weights.learn_smoothing_weights(
        Dataset(spark, data_dir).history(ITEM)
    )


def predict_zone_from_position(
    spark: SparkSession, data_dir: str, *, split_at: datetime = SPLIT_AT
) -> DataFrame:
    """Learn each floor's zone map from historical reads, to impute missing zones and flag suspect ones."""
    predictions = zone_map.predict_zones(
        Dataset(spark, data_dir).history(ITEM), split_at
    )
    return predictions.select(*ITEM.key, "to_zone", "predicted_zone")


def predict_next_zone(
    spark: SparkSession, data_dir: str, *, split_at: datetime = SPLIT_AT
) -> DataFrame:
    """Predict the next zone a tag will enter from historical visit sequences."""
    predictions = trails.predict_next_zones(
        zone_visits(Dataset(spark, data_dir).history(ITEM)), split_at
    )
    return predictions.select(
        TAG, "entered_at", "facility", "zone_name", "next_zone", "predicted_zone"
    )


def checkout_reach_by_zone(
    spark: SparkSession, data_dir: str, *, moves: int = 12
) -> DataFrame:
    """Estimate the probability that items in each zone reach a checkout, based on observed zone transitions."""
    return trails.compute_reach_probabilities(
        zone_visits(Dataset(spark, data_dir).history(ITEM)), CHECKOUT, moves
    )


def cluster_tag_positions(
    spark: SparkSession, data_dir: str, *, clusters: int = 8
) -> DataFrame:
    """Suggest zones for each floor by clustering the latest tag positions."""
    return position_clusters.cluster_positions(
        Dataset(spark, data_dir).history(ITEM), clusters
    )


def forecast_door_traffic(
    spark: SparkSession,
    data_dir: str,
    *,
    train_from: datetime = TRAIN_FROM,
    split_at: datetime = SPLIT_AT,
    horizon: timedelta = timedelta(days=2),
) -> DataFrame:
    """Forecast hourly crossings at each door for staff planning."""
    crossings = Dataset(spark, data_dir).history(THRESHOLD)
    return door_traffic.forecast_door_traffic(crossings, train_from, split_at, horizon)


def score_stray_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each crossing as genuine or a stray read, using its confidence, bounces and surrounding reads."""
    data = Dataset(spark, data_dir)
    return stray_crossings.score_stray_crossings(
        data.history(THRESHOLD), data.history(ITEM), _load_audits(data)
    )


def inventory_without_strays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count units per product and location from the history tables after filtering out stray crossings."""
    data = Dataset(spark, data_dir)
    events, crossings = data.histories()
    tag_locations = get_last_known_locations(
        events,
        stray_crossings.drop_stray_crossings(crossings, events, _load_audits(data)),
    )
    return count_tags_per_cell(assign_product_codes(tag_locations, data.item_file()))


def _load_audits(data: Dataset) -> DataFrame | None:
    return data.table("crossing_audits") if data.has("crossing_audits") else None
