"""Grid interpolation to sum a smooth function over a large group without per-row evaluation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, floor, lit

# Number of grid points on each side of a value used to interpolate it.
STENCIL_RADIUS = 6


def spread_on_grid(
    df: DataFrame, keys: Sequence[str], value: Column, spacing: float
) -> DataFrame:
    """Aggregate each group's values into a ``weight`` at each ``point`` of a regular grid.

    Uses Lagrange interpolation weights. For any function that is smooth at the scale of
    ``spacing``, the weighted sum over the points matches the sum over the values to nearly full
    precision. The number of points depends on the range of the values, not on the row count.
    """
    offsets = list(range(1 - STENCIL_RADIUS, STENCIL_RADIUS + 1))
    factors = (
        f"if(_offset = {o}, 1, (_fraction - ({o})) / (_offset - ({o})))"
        for o in offsets
    )
    cell = floor(value / spacing)
    return (
        df.withColumn("_fraction", value / spacing - cell)
        .withColumn("_offset", explode(lit(offsets)))
        .groupBy(*keys, ((cell + col("_offset")) * spacing).alias("point"))
        .agg(F.sum(expr(" * ".join(factors))).alias("weight"))
    )
