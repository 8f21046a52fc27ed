"""Partitioning schemes for stored tables."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

MIN_GROUPS = 4
MAX_GROUPS = 16_384
SIZE_UNIT = 256 * 1024
IDS_PER_RUN = 256


@dataclass(frozen=True)
class Partitioning:
    """A scheme that partitions by ``expression``, a nullable integer SQL expression.

    Files are sorted by the ``sorted_by`` column, so filters on it can skip most of each file using
    Parquet statistics, even when the query has no partition filter.
    """

    name: str
    expression: str
    sorted_by: str | None = None

    @classmethod
    def by_column(cls, column: str) -> Partitioning:
        """Partition by a low-cardinality integer column, such as the season."""
        return cls(column, f"`{column}`")

    @classmethod
    def by_id_groups(
        cls, column: str, groups: int, ids_per_run: int = IDS_PER_RUN
    ) -> Partitioning:
        """Assign ID ranges round-robin to at most ``groups`` partitions, plus one for nulls.

        One partition per ID would create millions of small files. Hashing would spread a week's new
        IDs over all partitions, whereas ranges colocate them, so a delivery rewrites only a few.
        """
        group_expr = f"CAST(pmod(`{column}` div {ids_per_run}, {groups}) AS INT)"
        return cls(f"{column}_group", group_expr, sorted_by=column)

    @property
    def value(self) -> Column:
        """The column expression for a row's partition value."""
        return expr(self.expression)


def estimate_group_count(df: DataFrame, min_groups: int = MIN_GROUPS) -> int:
    """Estimate the number of ID groups from the size of a scan's input files.

    The count grows with the square root of the size, keeping both partition count and partition
    size manageable: 1 GB gives 64 partitions of 16 MB, and 1 TB gives 2,048 of 512 MB.
    """
    return max(
        min_groups, min(MAX_GROUPS, math.isqrt(estimate_size_bytes(df) // SIZE_UNIT))
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a scan, this is the total file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
