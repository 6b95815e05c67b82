"""Fitting the age weights of position smoothing to a site's reads."""

from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, get, lit, posexplode

from tagtrail.feeds import ITEM
from tagtrail.functions.movement import is_located
from tagtrail.operators.smoothing import (
    DEFAULT_AGE_WEIGHTS,
    AgeWeights,
    with_trailing_sums,
)
from tagtrail.session import checkpoint

# Weights as integer percentages, one per age band.
Percentages = tuple[int, ...]

_GRID_STEP = 10
_REFINING_STEPS = (3, 1)
_REFINING_RADIUS = 2


def learn_smoothing_weights(
    events: DataFrame, bands: AgeWeights = DEFAULT_AGE_WEIGHTS
) -> DataFrame:
    """Fit the weights that best predict a tag's next position from its earlier reads.

    The loss is the mean distance between predicted and observed positions. An exhaustive coarse grid search is followed
    by finer grids around the best point; each grid takes one pass over the data. Returns one row per band with its
    number of `pairs`, the fitted `weight` and `loss`, and `default_loss`, the loss of the weights in `bands`.
    """
    offsets = checkpoint(_aggregate_band_offsets(events, bands))
    default_weights = tuple(bands[age] * 100 for age in sorted(bands))
    losses = _compute_losses(
        offsets,
        [
            default_weights,
            *_filter_valid_weights(
                product(range(0, 101, _GRID_STEP), repeat=len(bands))
            ),
        ],
    )
    best_weights = min(losses, key=losses.get, default=default_weights)
    for step in _REFINING_STEPS if losses else ():
        radius = step * _REFINING_RADIUS
        local_grid = product(
            *(
                range(round(weight) - radius, round(weight) + radius + 1, step)
                for weight in best_weights
            )
        )
        losses = losses | _compute_losses(
            offsets, [best_weights, *_filter_valid_weights(local_grid)]
        )
        best_weights = min(losses, key=losses.get)
    pair_counts = array(
        *(coalesce(F.sum(f"reads_{i}"), lit(0)) for i in range(len(bands)))
    )
    return (
        offsets.agg(pair_counts.alias("pairs"))
        .select(posexplode("pairs").alias("index", "pairs"))
        .select(
            (col("index") + 1).alias("band"),
            "pairs",
            get(lit([weight / 100 for weight in best_weights]), "index").alias(
                "weight"
            ),
            lit(losses.get(best_weights)).cast("double").alias("loss"),
            lit(losses.get(default_weights)).cast("double").alias("default_loss"),
        )
    )


def _filter_valid_weights(candidates: Iterable[Percentages]) -> list[Percentages]:
    return [
        weights for weights in candidates if sum(weights) == 100 and min(weights) >= 1
    ]


def _aggregate_band_offsets(events: DataFrame, bands: AgeWeights) -> DataFrame:
    """For each read and age band, count the tag's earlier reads and sum their offsets from the current position."""
    reads = events.filter(is_located()).select(
        *ITEM.key, col("to_x").alias("x"), col("to_y").alias("y")
    )
    current = {"reads": lit(1), "x": col("x"), "y": col("y")}
    columns = []
    for i in range(len(bands)):
        # The sums are cumulative across bands, and the first includes the current read.
        band_sums = {
            name: col(f"{name}_{i}") - (col(f"{name}_{i - 1}") if i else current[name])
            for name in current
        }
        columns.append(band_sums["reads"].alias(f"reads_{i}"))
        columns.extend(
            (band_sums[axis] - band_sums["reads"] * current[axis]).alias(f"{axis}_{i}")
            for axis in "xy"
        )
    trailing_sums = with_trailing_sums(reads, ["x", "y"], sorted(bands))
    return trailing_sums.filter(col(f"reads_{len(bands) - 1}") > 1).select(*columns)


def _compute_losses(
    offsets: DataFrame, candidates: Sequence[Sequence[float]]
) -> dict[Sequence[float], float]:
    """Compute every candidate's loss in a single aggregation. Returns an empty dict if `offsets` is empty."""

    def weighted_sum_sql(prefix: str, weights: Sequence[float]) -> str:
        return (
            "("
            + " + ".join(
                f"{weight}D * {prefix}_{i}" for i, weight in enumerate(weights)
            )
            + ")"
        )

    def loss_sql(weights: Sequence[float]) -> str:
        total_weight, dx, dy = (
            weighted_sum_sql(prefix, weights) for prefix in ("reads", "x", "y")
        )
        return f"sum(sqrt({dx} * {dx} + {dy} * {dy}) / {total_weight})"

    count, *totals = offsets.selectExpr("count(*)", *map(loss_sql, candidates)).first()
    return {
        weights: total / count
        for weights, total in zip(candidates, totals, strict=True)
        if count
    }
