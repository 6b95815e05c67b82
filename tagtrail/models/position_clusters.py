"""K-means clustering of tag positions to propose zones. Each floor has its own model; all are fitted in parallel."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    hypot,
    lit,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    var_pop,
    xxhash64,
)

from tagtrail.feeds import ITEM, TAG
from tagtrail.functions.movement import is_located
from tagtrail.iteration import IterationState
from tagtrail.operators.groups import FLOOR_KEY
from tagtrail.operators.relational import top_n_per_key, join_aggregated
from tagtrail.operators.sightings import get_latest_events
from tagtrail.session import checkpoint

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Floors with more distinct positions than this are downsampled by weighted sampling, for seeding only.
_SEEDING_SAMPLE_SIZE = 999
_NUM_RESTARTS = 4
_MAX_SEEDING_ITERATIONS = 50
# Means are rounded to this many decimals, so that results do not depend on floating-point summation order.
_DECIMALS = 7


def cluster_positions(
    events: DataFrame, clusters: int, tolerance: float = 0.25, seed: int = 0
) -> DataFrame:
    """Assign each tag's latest located position to the nearest cluster centre on its floor.

    A floor gets `clusters` centres, or one per distinct position if it has fewer. They are seeded on a weighted sample
    of its positions, small enough for one task to run several k-means restarts. Lloyd iterations over all positions then
    run on Spark until each centre is within `tolerance` of its cluster's mean. Empty clusters keep their previous centre.
    """
    located = events.where(is_located()).select(
        *ITEM.key, "to_fac", "to_floor", "to_x", "to_y"
    )
    points = checkpoint(
        get_latest_events(located, ITEM)
        .drop(ITEM.time)
        .toDF(TAG, *FLOOR_KEY, "x_coord", "y_coord")
    )
    # The samples are small but expensive to process, so repartition across all cores to prevent coalescing.
    sample_size = max(clusters, _SEEDING_SAMPLE_SIZE)
    num_partitions = events.sparkSession.sparkContext.defaultParallelism
    initial_centres = (
        _priority_sample(points, sample_size + 1, seed)
        .repartition(num_partitions, *FLOOR_KEY)
        .groupBy(*FLOOR_KEY)
        .applyInPandas(
            lambda sample: _seed_centres(sample, sample_size, clusters, seed),
            "facility string, floor string, cluster_no int, centre_x double, centre_y double",
        )
    )
    state = IterationState(events.sparkSession)
    centres = state.advance(initial_centres)
    while True:
        assigned = _assign_nearest_centre(points, centres)
        means = assigned.groupBy(*centres.columns).agg(
            _rounded_mean("x_coord"), _rounded_mean("y_coord")
        )
        centre_shift = hypot(
            col("x_coord") - col("centre_x"), col("y_coord") - col("centre_y")
        )
        if means.where(centre_shift > tolerance).isEmpty():
            return assigned
        updated_coords = (
            coalesce(f"{axis}_coord", f"centre_{axis}").alias(f"centre_{axis}")
            for axis in "xy"
        )
        centres = state.advance(
            centres.join(means, centres.columns, "left").select(
                *FLOOR_KEY, "cluster_no", *updated_coords
            )
        )


def _rounded_mean(col_name: str) -> Column:
    return F.round(avg(col_name), _DECIMALS).alias(col_name)


def _priority_sample(points: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Return each floor's top `sample_size` distinct positions by `priority`: `importance` divided by a uniform variate.

    Importance is half tag count and half squared distance from the floor's mean, to cover both dense regions and
    outliers. See Bachem, Lucic and Krause, "Scalable k-Means Clustering via Lightweight Coresets" (2018).
    """
    axes = ("x_coord", "y_coord")
    tag_count = col("tags")
    # Cast to single precision, so that results do not depend on floating-point summation order.
    means = [avg(axis).cast("float").alias(f"mean_{axis}") for axis in axes]
    variance = sum(var_pop(axis) for axis in axes).cast("float").alias("variance")
    positions = points.groupBy(*FLOOR_KEY, *axes).agg(count("*").alias("tags"))
    scaled_sq_distance = try_divide(
        sum((col(axis) - col(f"mean_{axis}")) ** 2 for axis in axes), col("variance")
    )
    uniform = (shiftrightunsigned(xxhash64(lit(seed), *axes), 11) + 1) / 2**53
    weighted = (
        join_aggregated(
            positions, points.groupBy(*FLOOR_KEY).agg(*means, variance), FLOOR_KEY
        )
        .withColumn(
            "importance", tag_count * (1 + coalesce(scaled_sq_distance, lit(0)))
        )
        .select(
            *FLOOR_KEY,
            *axes,
            tag_count,
            "importance",
            (col("importance") / uniform).alias("priority"),
        )
    )
    return top_n_per_key(weighted, FLOOR_KEY, [desc("priority"), *axes], sample_size)


def _assign_nearest_centre(points: DataFrame, centres: DataFrame) -> DataFrame:
    centres_by_floor = centres.groupBy(*FLOOR_KEY).agg(
        collect_list(struct("cluster_no", "centre_x", "centre_y")).alias("all")
    )

    def with_distance(centre: Column) -> Column:
        dx = col("x_coord") - centre["centre_x"]
        dy = col("y_coord") - centre["centre_y"]
        return struct((dx * dx + dy * dy).alias("distance"), centre.alias("centre"))

    nearest = array_min(transform("all", with_distance))["centre"]
    return (
        join_aggregated(points, centres_by_floor, FLOOR_KEY)
        .withColumn("nearest", nearest)
        .select(*points.columns, "nearest.*")
    )


def _seed_centres(
    sample: pd.DataFrame, sample_size: int, clusters: int, seed: int
) -> pd.DataFrame:
    """Return the centres from the best of several weighted k-means runs on one floor's sample.

    The first row beyond `sample_size` is the priority threshold, which sets the others' inclusion probabilities and weights.
    """
    sample = sample.sort_values(["priority", "x_coord", "y_coord"], ascending=False)
    priority_threshold, sample = (
        sample["priority"].iloc[sample_size:].sum(),
        sample.iloc[:sample_size],
    )
    positions = sample[["x_coord", "y_coord"]].to_numpy()
    weights = (
        sample["tags"] * np.maximum(1, priority_threshold / sample["importance"])
    ).to_numpy(float)
    rng = np.random.default_rng(seed)
    runs = (
        _run_lloyd(
            positions,
            weights,
            _init_kmeans_plus_plus(positions, weights, clusters, rng),
        )
        for _ in range(_NUM_RESTARTS)
    )
    best_centres = min(
        runs,
        key=lambda centres: weights
        @ _squared_distances(positions, centres).min(axis=1),
    )
    x, y = np.array(sorted(map(tuple, best_centres))).T
    key_values = {name: sample[name].iloc[0] for name in FLOOR_KEY}
    return pd.DataFrame(
        {**key_values, "cluster_no": range(len(x)), "centre_x": x, "centre_y": y}
    )


def _init_kmeans_plus_plus(
    positions: np.ndarray,
    weights: np.ndarray,
    num_centres: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Choose initial centres by k-means++. Returns fewer than `num_centres` if there are too few distinct positions."""
    centres, sampling_weights = [], weights
    while len(centres) < num_centres and sampling_weights.sum() > 0:
        centres.append(
            rng.choice(positions, p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(
            positions, np.array(centres)
        ).min(axis=1)
    return np.array(centres)


def _run_lloyd(
    positions: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    for _ in range(_MAX_SEEDING_ITERATIONS):
        labels = _squared_distances(positions, centres).argmin(axis=1)
        non_empty_clusters = np.unique(labels)
        previous_centres = centres.copy()
        member_weights = (labels == non_empty_clusters[:, None]) * weights
        centres[non_empty_clusters] = (
            member_weights @ positions / member_weights.sum(axis=1, keepdims=True)
        )
        if np.array_equal(previous_centres, centres):
            break
    return centres


def _squared_distances(positions: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (positions[:, :1] - centres[:, 0]) ** 2 + (
        positions[:, 1:] - centres[:, 1]
    ) ** 2
