"""Column expressions for the origin (`from_*`) and destination (`to_*`) of an item event."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nanvl

from tagtrail.functions.text import is_non_empty, is_known

# In metres. No floor is this large, so a coordinate beyond the limit indicates a reader fault.
COORDINATE_LIMIT = 1_000_000


def changed_zone() -> Column:
    """Check whether the origin and destination zones differ, using a null-safe comparison."""
    return ~col("from_zone").eqNullSafe(col("to_zone"))


@cache
def or_zero(name: str) -> Column:
    """Replace nulls in a numeric column with 0."""
    return coalesce(name, lit(0.0))


def squared_distance() -> Column:
    """Return the squared distance moved, treating null coordinates as 0."""
    dx = or_zero("to_x") - or_zero("from_x")
    dy = or_zero("to_y") - or_zero("from_y")
    return dx * dx + dy * dy


def moved_at_least(metres: Column) -> Column:
    """Check whether the tag moved at least `metres`. Spark orders NaN above all numbers, so it is excluded explicitly."""
    min_distance = metres.cast("double")
    return nanvl(squared_distance(), lit(-1.0)) >= min_distance * min_distance


def has_known_location() -> Column:
    """Check whether the destination facility and zone are both known."""
    return is_known("to_fac") & is_known("to_zone")


@cache
def is_located() -> Column:
    """Check whether the destination has a facility, floor and valid coordinates. Readers report (0, 0) for unknown."""
    x, y = col("to_x"), col("to_y")
    in_bounds = (F.abs(x) < COORDINATE_LIMIT) & (F.abs(y) < COORDINATE_LIMIT)
    return (
        is_non_empty("to_fac")
        & is_non_empty("to_floor")
        & in_bounds
        & ((x != 0) | (y != 0))
    )
