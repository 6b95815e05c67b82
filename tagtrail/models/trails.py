"""Markov models of zone-to-zone transitions."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tagtrail.functions.text import or_absent
from tagtrail.models.votes import BackoffLevel, predict_by_majority_vote
from tagtrail.operators.zones import ZONE_KEY
from tagtrail.session import checkpoint

# The previous zone distinguishes jitter at a zone boundary from real movement. Layouts differ by facility, so
# per-facility counts come first, backing off to counts pooled across facilities where data is sparse.
_NEXT_ZONE_BACKOFF_LEVELS = (
    BackoffLevel(("facility", "zone_name", "prev_zone"), min_votes=20),
    BackoffLevel(("zone_name", "prev_zone"), min_votes=3),
    BackoffLevel(("zone_name",)),
    BackoffLevel(()),
)


def predict_next_zones(visits: DataFrame, split_at: datetime) -> DataFrame:
    """Train on visits that ended before `split_at`, and add `predicted_zone` to completed visits starting at or after it."""
    examples = checkpoint(
        visits.filter(col("left_at").isNotNull()).withColumn(
            "prev_zone", or_absent("prev_zone")
        )
    )
    training = examples.filter(col("left_at") < lit(split_at))
    held_out = examples.filter(col("entered_at") >= lit(split_at))
    return predict_by_majority_vote(
        training, held_out, "next_zone", _NEXT_ZONE_BACKOFF_LEVELS, "predicted_zone"
    )


def compute_reach_probabilities(
    visits: DataFrame, goal_zone: str, moves: int
) -> DataFrame:
    """Compute each zone's probability that a random walk over observed transitions reaches `goal_zone` in `moves` steps or fewer.

    Each step multiplies the sparse transition matrix by the current probability vector, using a join and a sum.
    """
    next_zone_key = ["next_facility", "next_zone"]
    is_goal = col("zone_name") == goal_zone
    transitions = checkpoint(
        visits.groupBy(*ZONE_KEY, *next_zone_key)
        .count()
        .withColumn("visits", F.sum("count").over(Window.partitionBy(*ZONE_KEY)))
    )
    zones = transitions.select(*ZONE_KEY, "visits").distinct()
    goals = zones.filter(is_goal).select(*ZONE_KEY, lit(1.0).alias("reach"))
    # Goal zones are absorbing states.
    transition_matrix = checkpoint(
        transitions.filter(~is_goal & col("next_zone").isNotNull())
        .select(
            *ZONE_KEY, *next_zone_key, (col("count") / col("visits")).alias("chance")
        )
        .union(goals.select(*ZONE_KEY, *ZONE_KEY, "reach"))
    )
    probabilities = goals
    for _ in range(moves):
        joined = transition_matrix.join(
            probabilities.toDF(*next_zone_key, "reach"), next_zone_key
        )
        probabilities = joined.groupBy(*ZONE_KEY).agg(
            F.sum(col("chance") * col("reach")).alias("reach")
        )
    return zones.join(probabilities, list(ZONE_KEY), "left").fillna({"reach": 0.0})
