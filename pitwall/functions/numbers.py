"""Numeric column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, log2, rint, shiftright, signum, size, sort_array


def array_median(values: Column) -> Column:
    """Return the exact median of a short, non-empty array with no nulls."""
    sorted_values = sort_array(values)
    lower = get(sorted_values, shiftright(size(values) - 1, 1))
    upper = get(sorted_values, shiftright(size(values), 1))
    return (lower.cast("double") + upper) / 2


def magnitude_bucket(value: Column, buckets_per_doubling: int = 32) -> Column:
    """Map a number to an order-preserving, log-scale bucket.

    Bucket width grows with magnitude, so the full range of a double needs at most
    ``2048 * buckets_per_doubling`` buckets, regardless of row count.
    """
    number = value.cast("double")
    return signum(number) * rint(log2(F.abs(number) + 1) * buckets_per_doubling)
