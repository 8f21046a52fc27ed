"""Data skew detection: find hot keys with too many rows for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from pitwall.operators.joins import join_groups
from pitwall.session import materialize

HOT_KEY_ROWS_SETTING = "spark.pitwall.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 10_000
# A key outside the top N accounts for less than 1/N of all rows, regardless of the distribution.
MAX_HOT_KEYS = 10_000


def build_hot_key_predicate(
    df: DataFrame, key: str, cost_per_row: int = 1
) -> Column | None:
    """Return a predicate matching rows with hot keys, or None if there are none.

    ``key`` is a bigint SQL expression. Only the key is read, and counts are aggregated map-side, so
    detection is cheap relative to the main job. Use the predicate only to choose how rows are
    processed, never to drop them. ``cost_per_row`` lowers the threshold for superlinear operations.
    """
    key_counts = (
        df.selectExpr(f"{key} AS key").filter("key IS NOT NULL").groupBy("key").count()
    )
    hot_keys = key_counts.filter(
        col("count") * cost_per_row >= _get_hot_key_threshold(df)
    ).orderBy(desc("count"))
    return _build_in_predicate(key, [row.key for row in hot_keys.take(MAX_HOT_KEYS)])


def build_nested_hot_key_predicates(
    df: DataFrame, key: str, subkey: str
) -> tuple[Column | None, ...]:
    """Return predicates for hot keys and for keys with a hot ``subkey`` value, in a single pass."""
    subkey_counts = df.filter(f"{key} IS NOT NULL").groupBy(key, subkey).count()
    key_counts = subkey_counts.groupBy(key).agg(
        F.sum("count").alias("whole"), F.max("count").alias("part")
    )
    threshold = _get_hot_key_threshold(df)
    hot_keys = (
        key_counts.filter(col("whole") >= threshold)
        .orderBy(desc("whole"))
        .take(MAX_HOT_KEYS)
    )
    keys_with_hot_subkey = [row[key] for row in hot_keys if row.part >= threshold]
    return _build_in_predicate(
        key, [row[key] for row in hot_keys]
    ), _build_in_predicate(key, keys_with_hot_subkey)


def build_hot_group_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching rows with hot composite keys, or None if there are none."""
    return build_hot_key_predicate(df, f"xxhash64({', '.join(keys)})")


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups of at most ``max_rows`` rows and larger groups (None if absent).

    Unlike ``build_hot_key_predicate``, this finds every large group, so the size limit is
    guaranteed for the first DataFrame.
    """
    large_groups = (
        df.groupBy(*keys).count().filter(col("count") > max_rows).drop("count")
    )
    if large_groups.isEmpty():
        return df, None
    large_groups = materialize(large_groups)
    return join_groups(df, large_groups, keys, "left_anti"), join_groups(
        df, large_groups, keys, "left_semi"
    )


def _get_hot_key_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )


def _build_in_predicate(key: str, values: Sequence[int]) -> Column | None:
    in_list = ", ".join(f"{value}L" for value in values)
    return expr(f"{key} IN ({in_list})") if in_list else None
