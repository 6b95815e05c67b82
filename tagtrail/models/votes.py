"""A back-off classifier that predicts the most frequent label at the most specific level with enough votes."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from tagtrail.operators.relational import join_aggregated
from tagtrail.session import checkpoint


class BackoffLevel(NamedTuple):
    """The feature columns to join on, and the minimum votes the top label needs for this level to apply."""

    features: tuple[str, ...]
    min_votes: int = 1


def predict_by_majority_vote(
    training: DataFrame,
    df: DataFrame,
    label_col: str,
    levels: Sequence[BackoffLevel],
    prediction_col: str,
) -> DataFrame:
    """Add `prediction_col` to `df` from the first back-off level that has a prediction; ties go to the smallest label.

    The model is a table of counts per level, applied with equi-joins, so it does not need to fit in memory.
    """
    features = list(
        dict.fromkeys(feature for level in levels for feature in level.features)
    )
    counts = checkpoint(
        training.groupBy(*features, label_col).agg(count("*").alias("votes"))
    )
    candidate_cols = [f"_answer_{i}" for i in range(len(levels))]
    with_candidates = df
    for level, candidate_col in zip(levels, candidate_cols, strict=True):
        top_labels = (
            counts.groupBy(*level.features, label_col)
            .agg(F.sum("votes").alias("votes"))
            .filter(col("votes") >= level.min_votes)
            .groupBy(*level.features)
            .agg(
                F.min(struct(-col("votes"), label_col))[label_col].alias(candidate_col)
            )
        )
        if level.features:
            with_candidates = join_aggregated(
                with_candidates, top_labels, level.features, "left"
            )
        else:
            with_candidates = with_candidates.withColumn(
                candidate_col, top_labels.scalar()
            )
    return with_candidates.select(
        *df.columns, coalesce(*candidate_cols).alias(prediction_col)
    )
