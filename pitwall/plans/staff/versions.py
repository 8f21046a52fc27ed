"""Employee record versioning: the current-state table and the SCD Type 2 history."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, lit, struct

from pitwall.functions.nulls import all_not_null
from pitwall.operators.joins import union_by_name
from pitwall.operators.merge import get_latest_per_key, merge_into
from pitwall.plans.staff.feed import EMPLOYEE_COLUMNS, with_parsed_dates
from pitwall.sources.partitioning import Partitioning, estimate_group_count
from pitwall.sources.versioned import VersionedTable

# Versions are ordered by date, then feed id; on the same date, feed rows take precedence over the
# initial staff list. The remaining columns are deterministic tie-breakers for the initial rows.
VERSION_ORDER = ("last_updated", "feed_id", "salary", "department", "name")


def init_current_table(table: VersionedTable, employees: DataFrame) -> None:
    """Initialize a table with the latest version of each employee."""
    versions = _drop_null_ids(employees).withColumn("feed_id", lit(None).cast("bigint"))
    partitioning = Partitioning.by_id_groups("id", estimate_group_count(employees))
    table.replace(get_latest_per_key(versions, ["id"], VERSION_ORDER), partitioning)


def merge_feed(
    table: VersionedTable, feed: DataFrame, notes: Mapping[str, Any]
) -> None:
    """Upsert feed rows by id. Unlike a high-water mark load, this handles late-arriving changes."""
    merge_into(table, _get_feed_versions(feed), ["id"], VERSION_ORDER, notes)


def build_scd2_history(employees: DataFrame, feed: DataFrame) -> DataFrame:
    """Build one row per employee and period of unchanged department and salary."""
    versions = union_by_name([_drop_null_ids(employees), _get_feed_versions(feed)])
    dated_versions = versions.filter(all_not_null("last_updated"))
    latest_per_day = get_latest_per_key(
        dated_versions, ["id", "last_updated"], VERSION_ORDER
    )

    # Window partitions stay small: each id has at most one row per day.
    window = Window.partitionBy("id").orderBy("last_updated")
    tracked_cols = struct("department", "salary")
    valid_to = lead("last_updated").over(window)
    return (
        latest_per_day.withColumn(
            "unchanged", tracked_cols.eqNullSafe(lag(tracked_cols).over(window))
        )
        .filter(~col("unchanged"))
        .select(
            "id",
            col("last_updated").alias("valid_from"),
            valid_to.alias("valid_to"),
            "department",
            "salary",
            valid_to.isNull().alias("is_current"),
        )
    )


def _drop_null_ids(df: DataFrame) -> DataFrame:
    return df.filter(all_not_null("id"))


def _get_feed_versions(feed: DataFrame) -> DataFrame:
    return _drop_null_ids(with_parsed_dates(feed)).select(*EMPLOYEE_COLUMNS, "feed_id")
