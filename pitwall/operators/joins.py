"""Joins and unions.

Nothing is broadcast without a size check, since even dimension tables grow with the data. Either
Spark picks the join strategy from runtime statistics, splitting skewed keys when it shuffles, or
the rows are counted first.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, count, expr

from pitwall.session import materialize_with

# Maximum number of keys to broadcast, assuming they consist of ids or other short values.
BROADCAST_KEYS_SETTING = "spark.pitwall.maxBroadcastKeys"
DEFAULT_BROADCAST_KEYS = 1_000_000


def star_join(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Inner-join a fact table to ``dimensions``, a mapping of join key to dimension table.

    Rows with null or unmatched keys are dropped, and duplicate dimension keys cause fan-out.
    """
    for key, dimension in dimensions.items():
        fact = fact.join(dimension, key)
    return fact


def join_groups(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join group-level columns to each row on null-safe keys, matching ``groupBy`` semantics.

    Unlike a window over the keys, this does not move a whole group into one task. It also handles
    skew better than a plain join, where Spark would reuse the aggregate's partitioning. Spark can
    only split a skewed key when both sides come directly from a shuffle, which null-safe keys ensure.
    """
    aliases = {key: f"_group_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return rows.join(groups.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def can_broadcast(spark: SparkSession, key_count: int) -> bool:
    """Return whether ``key_count`` is within the broadcast limit."""
    return key_count <= int(
        spark.conf.get(BROADCAST_KEYS_SETTING, str(DEFAULT_BROADCAST_KEYS))
    )


def prefilter_by_keys(rows: DataFrame, filter_keys: DataFrame) -> DataFrame:
    """Filter rows without shuffling them, using a broadcast semi-join on ``filter_keys``' columns.

    This is only an optimisation for a later join on those keys. If there are too many keys to
    broadcast, the rows are returned unfiltered.
    """
    keys, metrics = materialize_with(filter_keys.distinct(), size=count("*"))
    if not can_broadcast(rows.sparkSession, metrics["size"]):
        return rows
    return rows.join(broadcast(keys), keys.columns, "left_semi")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
