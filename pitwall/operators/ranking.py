"""Ranking operators that avoid sorting a whole group in one task.

``rank() OVER (PARTITION BY season ...)`` limits parallelism to the number of seasons. A row's rank
is one more than the number of rows with a better score, so it is enough to count the rows per
distinct score, take a running sum of those counts and join it back.

Null scores always rank last. Scores must be deterministic, since they are the join key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    dense_rank,
    desc_nulls_last,
    lit,
    rank,
)

from pitwall.functions.numbers import magnitude_bucket
from pitwall.operators.joins import join_groups
from pitwall.operators.sequences import Ordering, with_preceding_sums
from pitwall.session import materialize


def rank_within_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], descending: bool = True
) -> DataFrame:
    """Add each row's ``rank`` (int) in its group. Ties share a rank and leave a gap."""
    preceding_window = _ranking_window(keys, order_by, descending).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_count = coalesce(F.sum("count").over(preceding_window), lit(0))
    score_counts = df.groupBy(*keys, *order_by).count()
    ranks = score_counts.select(
        *keys, *order_by, (preceding_count + 1).cast("int").alias("rank")
    )
    return join_groups(df, ranks, [*keys, *order_by])


def rank_overall(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add each row's global ``rank`` (bigint), highest first, with gaps after ties.

    With no group key to partition by, the running sum over distinct scores is parallelised by
    bucketing the first score column, which must be numeric.
    """
    bucket = magnitude_bucket(col(order_by[0]))
    ordering = Ordering(
        keys=[], by=order_by, large=lit(True), chunk=bucket, descending=True
    )
    score_counts = with_preceding_sums(
        df.groupBy(*order_by).count(), ordering, {"ahead": col("count")}
    )
    return join_groups(
        df, score_counts.select(*order_by, (col("ahead") + 1).alias("rank")), order_by
    )


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int,
    descending: bool = True,
) -> DataFrame:
    """Return the rows whose ``rank`` in their group is at most ``n``, including ties.

    A plain window is safe for a small literal limit, because Spark's window group limit
    optimisation prunes rows before the shuffle.
    """
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = rank_within_group(df, keys, order_by, descending)
    else:
        ranked = df.withColumn(
            "rank", rank().over(_ranking_window(keys, order_by, descending))
        )
    return ranked.filter(col("rank") <= n)


def get_nth_highest_values(
    df: DataFrame, keys: Sequence[str], value_col: str, n: int
) -> DataFrame:
    """Return each group's Nth-highest distinct value, if any, with ``rank`` equal to N."""
    values = df.select(*keys, value_col).distinct()
    ranked = values.withColumn(
        "rank", dense_rank().over(_ranking_window(keys, [value_col], True))
    )
    return ranked.filter(col("rank") == n)


def get_nth_highest_rows(
    df: DataFrame, keys: Sequence[str], value_col: str, n: int
) -> DataFrame:
    """Return all rows with their group's Nth-highest distinct value, with ``rank`` equal to N.

    The values are materialised first, so Spark knows their size and can avoid shuffling the rows.
    """
    return join_groups(
        df,
        materialize(get_nth_highest_values(df, keys, value_col, n)),
        [*keys, value_col],
        "inner",
    )


def _ranking_window(
    keys: Sequence[str], order_by: Sequence[str], descending: bool
) -> WindowSpec:
    sort_exprs: list[Column] = [
        desc_nulls_last(c) if descending else asc_nulls_last(c) for c in order_by
    ]
    return Window.partitionBy(*keys).orderBy(*sort_exprs)
