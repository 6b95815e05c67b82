"""Predicting zones from floor positions."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit

from tagtrail.feeds import ITEM
from tagtrail.functions.movement import is_located
from tagtrail.functions.text import is_known
from tagtrail.models.votes import BackoffLevel, predict_by_majority_vote

# Minimum votes by grid cell size in metres. Small cells follow zone boundaries closely but need dense reads;
# larger cells are the fallback where reads are sparse.
MIN_VOTES_BY_GRID_SIZE = {1: 2, 2: 1, 4: 1, 8: 1}

_FLOOR_KEY = ("to_fac", "to_floor")
_BACKOFF_LEVELS = (
    *(
        BackoffLevel((*_FLOOR_KEY, f"x_{size}", f"y_{size}"), min_votes)
        for size, min_votes in MIN_VOTES_BY_GRID_SIZE.items()
    ),
    BackoffLevel(_FLOOR_KEY),
)


def predict_zones(events: DataFrame, split_at: datetime) -> DataFrame:
    """Learn each floor's zone map from the located reads before `split_at`, and add `predicted_zone` to the later ones."""
    grid_cols = {
        f"{axis}_{size}": floor(col(f"to_{axis}") / size)
        for size in MIN_VOTES_BY_GRID_SIZE
        for axis in "xy"
    }
    located = events.filter(is_located()).withColumns(grid_cols)
    is_before_split = col(ITEM.time) < lit(split_at)
    training = located.filter(is_before_split & is_known("to_zone"))
    return predict_by_majority_vote(
        training,
        located.filter(~is_before_split),
        "to_zone",
        _BACKOFF_LEVELS,
        "predicted_zone",
    ).drop(*grid_cols)
