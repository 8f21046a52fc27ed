"""Scoring expressions over the ``position`` and ``points`` columns of race results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

SCORING_PLACES = 10


def in_scoring_places(top_n: int = SCORING_PLACES) -> Column:
    """Check whether the car finished in the first ``top_n`` places; null if unclassified."""
    return col("position") <= top_n


def wins() -> Column:
    """Return an aggregate expression that counts first-place finishes."""
    return count_if(col("position") == 1)


def sum_points() -> Column:
    """Return an aggregate expression that sums points, treating nulls as zero."""
    return coalesce(F.sum("points"), lit(0.0))
