"""Shuffle partition sizing that keeps rows per task constant as the input grows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

# A row takes far more memory in a sort or aggregation than its compressed shuffle size suggests.
# AQE uses the compressed size, and can only coalesce the session's shuffle partitions.
TASK_ROWS_SETTING = "spark.pitwall.rowsPerTask"
DEFAULT_TASK_ROWS = 500_000


def estimate_num_partitions(df: DataFrame) -> int:
    """Estimate the partition count for ``df``, which should be cheap to count (e.g. a scan)."""
    spark = df.sparkSession
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    return max(
        math.ceil(df.count() / rows_per_task), spark.sparkContext.defaultParallelism, 2
    )


def repartition_by_keys(
    df: DataFrame, num_partitions: int | None, *keys: str
) -> DataFrame:
    """Repartition by ``keys``. If ``num_partitions`` is None, leave the shuffle to the next step."""
    return df if num_partitions is None else df.repartition(num_partitions, *keys)
