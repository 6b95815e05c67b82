"""Classifying door crossings as real or as stray reads.

Stray reads tend to have low reader confidence, repeat an earlier crossing of the same door, or occur without other
goods, and ceiling readers may show the tag elsewhere at that time or not moving. No single feature is sufficient,
since some strays have high confidence and goods do return through a door. A logistic regression on the features and
all their pairwise interactions is trained per site, using the crossings that its staff have audited as labels.

A site without audits falls back to an unsupervised mixture model fitted by expectation-maximisation. It has one
component for real crossings and two for strays, because a tag read repeatedly while passing a door (a bounce) has
very different features from one that lingers beside it.
"""

import json
from datetime import timedelta
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    floor,
    from_json,
    hypot,
    least,
    lit,
    lower,
    struct,
    when,
)

from tagtrail.feeds import ITEM, TAG, THRESHOLD
from tagtrail.functions.movement import has_known_location, is_located
from tagtrail.functions.times import DAY, HOUR, micros, micros_between, period_index
from tagtrail.operators.doors import LOAD_GAP
from tagtrail.operators.relational import top_n_per_key, with_group_aggregates
from tagtrail.operators.timeline import join_as_of, with_previous
from tagtrail.schemas import CROSSING_AUDIT, empty
from tagtrail.session import checkpoint

TIME_COLUMN = THRESHOLD.time
MIXTURE_FEATURES = ("certainty", "echo", "movement")
FEATURE_COLUMNS = (*MIXTURE_FEATURES, "recency", "in_view", "alone")
MIXTURE_COMPONENTS = ("real", "bounce", "lingering")

MAX_BOUNCE_GAP = timedelta(minutes=1)
# Two reads up to this many metres apart may reflect position noise rather than movement.
MAX_STATIONARY_DISTANCE = 4.0
# A tag cannot travel from a ceiling reader's range to a door within this time.
MAX_IN_VIEW_GAP = timedelta(seconds=4)

_RECENCY_BUCKETS = (timedelta(minutes=10), HOUR, 6 * HOUR, DAY)
_NUM_CONFIDENCE_BUCKETS = 10
_UNKNOWN_CONFIDENCE_BUCKET = -1
_EM_ITERATIONS = 200
_NEWTON_STEPS = 25


def score_stray_crossings(
    crossings: DataFrame, events: DataFrame, audits: DataFrame | None = None
) -> DataFrame:
    """Return each crossing with its features, its stray probability `stray_score`, and the prediction `stray`.

    The score depends only on the features, even for an audited crossing.
    """
    features = checkpoint(extract_crossing_features(crossings, events))
    audits = empty(crossings.sparkSession, CROSSING_AUDIT) if audits is None else audits
    labelled = features.join(get_latest_verdicts(audits), THRESHOLD.key, "left")
    verdict_counts = (
        count_if(col("verdict") == verdict) for verdict in ("real", "stray")
    )
    # Safe to collect: the features have low cardinality, so there are at most 3,300 patterns (value combinations).
    pattern_rows = sorted(
        labelled.groupBy(*FEATURE_COLUMNS).agg(count("*"), *verdict_counts).collect()
    )
    patterns = pd.DataFrame(
        pattern_rows, columns=[*FEATURE_COLUMNS, "count", "real", "stray"]
    )
    if patterns["real"].any() and patterns["stray"].any():
        probabilities = _fit_logistic_regression(patterns)
    else:
        probabilities = 1 - _fit_mixture(patterns)[:, MIXTURE_COMPONENTS.index("real")]
    pattern_keys = (
        " ".join(map(str, row[: len(FEATURE_COLUMNS)])).lower() for row in pattern_rows
    )
    score_map = from_json(
        lit(json.dumps(dict(zip(pattern_keys, probabilities, strict=True)))),
        "map<string, double>",
    )
    scored = features.withColumn(
        "stray_score", score_map[concat_ws(" ", *FEATURE_COLUMNS)]
    )
    return scored.withColumn("stray", col("stray_score") > 0.5)


def get_latest_verdicts(audits: DataFrame) -> DataFrame:
    """Return each audited crossing's latest valid `verdict`, 'real' or 'stray', after trimming and lowercasing."""
    normalised = audits.withColumn("verdict", lower(btrim("verdict", lit(" \t\r\n"))))
    valid = normalised.where(col("verdict").isin("real", "stray"))
    latest = top_n_per_key(valid, THRESHOLD.key, [desc("audited_at"), desc("audit_id")])
    return latest.select(*THRESHOLD.key, "verdict")


def drop_stray_crossings(
    crossings: DataFrame, events: DataFrame, audits: DataFrame | None = None
) -> DataFrame:
    """Filter out stray crossings, except for tags that no ceiling reader has located."""
    strays = score_stray_crossings(crossings, events, audits).where(
        col("stray") & (col("movement") != "unread")
    )
    return crossings.join(strays.select(*THRESHOLD.key), THRESHOLD.key, "left_anti")


def extract_crossing_features(crossings: DataFrame, events: DataFrame) -> DataFrame:
    """Compute six features for each crossing.

    `certainty` is the reader's confidence in tenths, or -1 if missing. `echo` compares with the tag's previous
    crossing: 'bounce' if at the same door within a minute, 'repeat' if there within a day, otherwise 'none'. `recency`
    buckets the time since that crossing, at any door, from 0 to 4 (most recent). `movement` compares the item events
    before and after: 'stayed', 'moved', 'appeared', 'vanished' or 'unread'. `in_view` is true if either event is within
    `MAX_IN_VIEW_GAP`. `alone` is true if no other tag crossed the same door in the same 30-second window.
    """
    door_reads = crossings.select(
        TAG, TIME_COLUMN, "threshold", "to_zone", "confidence"
    )
    item_reads = events.where(has_known_location()).select(
        TAG,
        col(ITEM.time).alias(TIME_COLUMN),
        "to_fac",
        "to_zone",
        when(is_located(), struct("to_floor", "to_x", "to_y")).alias("spot"),
    )
    previous_gap = micros_between(f"previous.{TIME_COLUMN}", TIME_COLUMN)
    recency = sum(
        when(previous_gap <= micros(upper_bound), 1).otherwise(0)
        for upper_bound in _RECENCY_BUCKETS
    )
    door_window = struct(
        "threshold", period_index(TIME_COLUMN, LOAD_GAP).alias("period")
    )
    with_lag_features = with_previous(
        door_reads, TAG, [TIME_COLUMN], [TIME_COLUMN, "threshold"]
    )
    with_lag_features = checkpoint(
        with_lag_features.withColumns(
            {"echo": _repeat_feature(), "recency": recency, "moment": door_window}
        ).drop("previous")
    )
    with_alone_flag = checkpoint(
        with_group_aggregates(
            with_lag_features, ["moment"], (F.min(TAG) == F.max(TAG)).alias("alone")
        )
    )
    nearest_read_gap = least(
        micros_between(f"before.{TIME_COLUMN}", TIME_COLUMN),
        micros_between(TIME_COLUMN, f"after.{TIME_COLUMN}"),
    )
    in_view = (nearest_read_gap <= micros(MAX_IN_VIEW_GAP)).eqNullSafe(True)
    with_adjacent_reads = join_as_of(
        with_alone_flag.drop("moment"),
        item_reads,
        TAG,
        TIME_COLUMN,
        before="before",
        after="after",
    )
    features = with_adjacent_reads.withColumns(
        {
            "certainty": _confidence_feature(),
            "movement": _movement_feature(),
            "in_view": in_view,
        }
    )
    return features.select(*door_reads.columns, *FEATURE_COLUMNS)


def _confidence_feature() -> Column:
    confidence = col("confidence")
    bucket = least(
        floor(confidence * _NUM_CONFIDENCE_BUCKETS), lit(_NUM_CONFIDENCE_BUCKETS - 1)
    )
    # Ingest stores a missing confidence as 0.
    return (
        when((confidence > 0) & (confidence <= 1), bucket)
        .otherwise(_UNKNOWN_CONFIDENCE_BUCKET)
        .cast("int")
    )


def _repeat_feature() -> Column:
    gap = when(
        col("previous.threshold") == col("threshold"),
        micros_between(f"previous.{TIME_COLUMN}", TIME_COLUMN),
    )
    return (
        when(gap <= micros(MAX_BOUNCE_GAP), "bounce")
        .when(gap <= micros(DAY), "repeat")
        .otherwise("none")
    )


def _movement_feature() -> Column:
    def is_unchanged(field: str) -> Column:
        return col(f"before.{field}") == col(f"after.{field}")

    distance = hypot(
        *(
            col(f"after.spot.{axis}") - col(f"before.spot.{axis}")
            for axis in ("to_x", "to_y")
        )
    )
    is_stationary = is_unchanged("to_fac") & (
        is_unchanged("to_zone")
        | (is_unchanged("spot.to_floor") & (distance <= MAX_STATIONARY_DISTANCE))
    )
    return (
        when(col("before").isNull() & col("after").isNull(), "unread")
        .when(col("before").isNull(), "appeared")
        .when(col("after").isNull(), "vanished")
        .when(is_stationary, "stayed")
        .otherwise("moved")
    )


def _fit_logistic_regression(patterns: pd.DataFrame) -> np.ndarray:
    """Fit a ridge logistic regression to the audited counts, and return each pattern's stray probability."""
    feature_pairs = combinations_with_replacement(FEATURE_COLUMNS, 2)
    interactions = (
        patterns[first].astype(str) + " " + patterns[second].astype(str)
        for first, second in feature_pairs
    )
    design_matrix = np.hstack(
        [pd.get_dummies(interaction).to_numpy(float) for interaction in interactions]
    )
    stray_counts = patterns["stray"].to_numpy(float)
    audited_counts = (patterns["real"] + patterns["stray"]).to_numpy(float)
    weights = np.zeros(design_matrix.shape[1])
    scores = np.full(len(design_matrix), 0.5)
    for _ in range(_NEWTON_STEPS):
        hessian = (
            design_matrix.T * audited_counts * scores * (1 - scores)
        ) @ design_matrix + np.eye(len(weights))
        weights -= (
            np.linalg.solve(
                hessian,
                design_matrix.T @ (audited_counts * scores - stray_counts) + weights,
            )
            / 2
        )
        scores = np.exp(-np.logaddexp(0, -design_matrix @ weights))
    return scores


def _fit_mixture(patterns: pd.DataFrame) -> np.ndarray:
    """Fit the mixture model to the pattern counts, and return each pattern's posterior probability per component."""
    counts = patterns[["count"]].to_numpy(float)
    confidence_bucket = patterns["certainty"].to_numpy(float)
    # Initialising from reader confidence only determines which component corresponds to which class.
    stray_prior = np.where(
        confidence_bucket == _UNKNOWN_CONFIDENCE_BUCKET,
        0.5,
        1 - (confidence_bucket + 0.5) / _NUM_CONFIDENCE_BUCKETS,
    )
    is_bounce = (patterns["echo"] == "bounce").to_numpy()
    responsibilities = np.column_stack(
        [1 - stray_prior, stray_prior * is_bounce, stray_prior * ~is_bounce]
    )
    one_hot_features = [
        pd.get_dummies(patterns[feature]).to_numpy(float)
        for feature in MIXTURE_FEATURES
    ]
    for _ in range(_EM_ITERATIONS):
        expected_counts = counts * responsibilities
        joint = expected_counts.sum(axis=0)
        for one_hot in one_hot_features:
            smoothed_counts = one_hot.T @ expected_counts + 1
            joint = joint * (one_hot @ (smoothed_counts / smoothed_counts.sum(axis=0)))
        responsibilities = joint / joint.sum(axis=1, keepdims=True)
    return responsibilities
