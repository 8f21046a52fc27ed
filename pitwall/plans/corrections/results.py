"""Result corrections, applied as per-result upserts or per-race overwrites, and their audit trail."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    floor,
    lit,
    struct,
    to_date,
    try_divide,
    unix_seconds,
    when,
)

from pitwall.functions.nulls import all_not_null
from pitwall.functions.parsing import as_utc_instant
from pitwall.operators.joins import join_groups, union_by_name
from pitwall.operators.merge import (
    get_latest_per_key,
    merge_into,
    get_effective_changes,
)
from pitwall.operators.sequences import Ordering, with_first_and_previous
from pitwall.operators.skew import build_hot_key_predicate
from pitwall.session import checkpoint
from pitwall.sources.partitioning import Partitioning, estimate_group_count
from pitwall.sources.versioned import VersionedTable

# Versions are ordered by event time (when the officials issued them), not arrival time. Both
# columns are null for an original result, so it sorts before any update.
VERSION_ORDER = ("issued_at", "update_id")

# A week's results span a few thousand ids.
RESULT_IDS_PER_RANGE = 4096
# Large enough that a week's races leave most partitions untouched, even in a small table.
MIN_RACE_GROUPS = 16
UPDATE_IDS_PER_CHUNK = 1 << 16


def as_original_versions(results: DataFrame) -> DataFrame:
    """Deduplicate results and add null version columns to match the update schema."""
    version_column_types = {
        "update_id": "bigint",
        "file_date": "date",
        "issued_at": "timestamp_ntz",
    }
    return results.distinct().withColumns(
        {n: lit(None).cast(t) for n, t in version_column_types.items()}
    )


def init_table_by_result(table: VersionedTable, results: DataFrame) -> None:
    """Initialise a table for ``merge_delivery``, partitioned by result id as race id can change."""
    partitioning = Partitioning.by_id_groups(
        "result_id", estimate_group_count(results), RESULT_IDS_PER_RANGE
    )
    table.replace(as_original_versions(results), partitioning)


def merge_delivery(
    table: VersionedTable, updates: DataFrame, metadata: Mapping[str, Any]
) -> None:
    """Upsert updates by result id. A late-arriving version never overwrites a newer one."""
    merge_into(table, updates, ["result_id"], VERSION_ORDER, metadata)


def init_table_by_race(table: VersionedTable, results: DataFrame) -> None:
    """Initialise a table for ``replace_races``, partitioned by race id."""
    partitioning = Partitioning.by_id_groups(
        "race_id", estimate_group_count(results, MIN_RACE_GROUPS)
    )
    table.replace(as_original_versions(results), partitioning)


def replace_races(
    table: VersionedTable, delivery: DataFrame, metadata: Mapping[str, Any]
) -> None:
    """Overwrite each race in a delivery, deleting any of its results that the delivery omits.

    Races already stored from a later delivery are kept, so deliveries can be applied in any order.
    """
    valid_updates = delivery.filter(all_not_null("race_id"))
    race_versions = valid_updates.select("race_id", "file_date", "update_id")
    races_to_replace = get_effective_changes(
        table, race_versions, ["race_id"], ["file_date", "update_id"]
    )
    latest_results = get_latest_per_key(
        valid_updates, ["race_id", "result_id"], ["update_id"]
    )
    merge_into(
        table,
        checkpoint(latest_results.join(races_to_replace, "race_id", "left_semi")),
        ["race_id"],
        (),
        metadata,
    )


def build_change_log(results: DataFrame, updates: DataFrame) -> DataFrame:
    """Return updates that insert a result or change its previous version's position or points."""
    tracked_cols = ["position", "points"]
    updated_ids = updates.select("result_id").distinct()
    matched_results = join_groups(results, updated_ids, ["result_id"], "left_semi")
    originals = as_original_versions(matched_results.select("result_id", *tracked_cols))
    versions = union_by_name([originals, updates.select(*originals.columns)])

    # A frequently resent result can become a hot key, so chunk its versions by issued_at minute,
    # or by update_id range when issued_at is null.
    issued_at = col("issued_at")
    chunk = struct(
        floor(unix_seconds(as_utc_instant(issued_at)) / 60),
        when(issued_at.isNull(), floor(col("update_id") / UPDATE_IDS_PER_CHUNK)),
    )
    ordering = Ordering(
        ["result_id"],
        VERSION_ORDER,
        build_hot_key_predicate(updates, "result_id"),
        chunk,
    )
    with_previous = with_first_and_previous(versions, ordering, struct(*tracked_cols))
    previous = col("previous")
    has_changed = col("update_id").isNotNull() & ~previous.eqNullSafe(
        struct(*tracked_cols)
    )
    return with_previous.filter(has_changed).select(
        "update_id",
        "result_id",
        "file_date",
        when(previous.isNull(), "insert").otherwise("update").alias("change_type"),
        previous.position.alias("old_position"),
        col("position").alias("new_position"),
        previous.points.alias("old_points"),
        col("points").alias("new_points"),
    )


def compute_delivery_timeliness(updates: DataFrame) -> DataFrame:
    """Compute each delivery's update latency and the number of results outdated on arrival.

    A result is outdated if an earlier delivery contained a newer version than any in this delivery.
    """
    delay_days = datediff("file_date", to_date("issued_at"))
    per_result = updates.groupBy("result_id", "file_date").agg(
        F.max(struct(*VERSION_ORDER)).alias("newest"),
        count("*").alias("updates"),
        count(delay_days).alias("dated"),
        F.sum(delay_days).alias("days"),
        F.max(delay_days).alias("longest"),
    )
    # Each result has one row per delivery here, so the number of delivery dates bounds this window.
    cumulative = Window.partitionBy("result_id").orderBy("file_date")
    flagged_results = per_result.withColumn(
        "outdated", F.max("newest").over(cumulative) > col("newest")
    )
    return flagged_results.groupBy("file_date").agg(
        F.sum("updates").alias("updates"),
        count("*").alias("results"),
        count_if("outdated").alias("outdated_results"),
        (F.sum("updates") - F.sum("dated")).alias("undated_updates"),
        try_divide(F.sum("days"), F.sum("dated")).alias("mean_delay_days"),
        F.max("longest").alias("max_delay_days"),
    )
