"""Exact medians of large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from pitwall.operators.sizing import repartition_by_keys


def median_by_group(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return the ``count``, minimum (``least``) and exact ``median`` of non-null values per group.

    Rows are first counted per distinct value. For a discrete measure such as whole milliseconds,
    a task's input is then bounded by the measure's resolution rather than the row count. It can
    also spill to disk, unlike the buffer of Spark's built-in ``median``. Set ``num_partitions``
    if there are so many groups that the table of value counts grows with the input.
    """
    non_null_df = repartition_by_keys(
        df.filter(col(value_col).isNotNull()), num_partitions, *keys, value_col
    )
    value_counts = repartition_by_keys(
        non_null_df.groupBy(*keys, value_col).count(), num_partitions, *keys
    )
    window = Window.partitionBy(*keys).orderBy(value_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_df = value_counts.withColumns(
        {
            "_through": F.sum("count").over(running_window),
            "_total": F.sum("count").over(full_window),
        }
    )
    running_count = col("_through")
    total = col("_total")
    is_middle_value = (2 * running_count >= total) & (
        2 * (running_count - col("count")) <= total
    )
    return cumulative_df.groupBy(*keys).agg(
        F.sum("count").alias("count"),
        F.min(value_col).alias("least"),
        avg(when(is_middle_value, col(value_col))).alias("median"),
    )
