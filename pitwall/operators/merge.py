"""Upserts of new and changed rows into a versioned table."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, max_by, struct

from pitwall.operators.joins import join_groups, can_broadcast
from pitwall.session import checkpoint
from pitwall.sources.versioned import VersionedTable


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``version_cols`` with nulls lowest.

    Uses an aggregate, so each task shuffles at most one version of each key.
    """
    payload = struct(*(name for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(
        max_by(payload, struct(*version_cols)).alias("_winner")
    )
    return latest.selectExpr(
        *(f"`{n}`" if n in keys else f"_winner.`{n}`" for n in df.columns)
    )


def merge_into(
    table: VersionedTable,
    changes: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str] = (),
    notes: Mapping[str, Any] | None = None,
) -> list[str]:
    """Upsert by key, rewriting only the affected partitions, and return those partitions.

    Without ``version_cols``, the changes replace all existing rows with matching keys. With them,
    each key keeps its latest version across existing and incoming rows, so merge order does not
    matter. In both cases the merge is idempotent. ``notes`` are committed with it.

    The keys must be ids or other short values, and must fully determine a row's partition.
    """
    if version_cols:
        changes = get_effective_changes(table, changes, keys, version_cols)
    partition_sizes = table.partition_sizes(changes)
    replace_keys(
        table, changes, keys, partition_sizes, sum(partition_sizes.values()), notes
    )
    return list(partition_sizes)


def get_effective_changes(
    table: VersionedTable,
    changes: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    preimage_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each key's latest change if the key is new or the change is newer than the stored row.

    Only the keys, ``version_cols`` and ``preimage_cols`` are read from the table. The existing
    values of ``preimage_cols`` are added as ``displaced_<name>``.
    """
    partition_sizes = table.partition_sizes(changes)
    existing = table.read(partition_sizes)
    version = struct(*version_cols)
    if can_broadcast(table.spark, sum(partition_sizes.values())):
        existing = join_groups(
            existing, broadcast(changes.select(*keys)), keys, "left_semi"
        )
    existing_versions = existing.groupBy(*keys).agg(
        F.max(version).alias("_stored"),
        *(max_by(name, version).alias(f"displaced_{name}") for name in preimage_cols),
    )
    candidates = join_groups(
        get_latest_per_key(changes, keys, version_cols), existing_versions, keys
    )
    is_newer = col("_stored").isNull() | (version > col("_stored"))
    return checkpoint(candidates.filter(is_newer).drop("_stored"))


def replace_keys(
    table: VersionedTable,
    changes: DataFrame,
    keys: Sequence[str],
    partitions: Collection[str],
    change_count: int,
    notes: Mapping[str, Any] | None = None,
) -> None:
    """Upsert ``changes``, which has at most ``change_count`` rows, into the given partitions."""
    if not change_count:
        table.add_notes(notes or {})
        return
    existing = table.read(partitions)
    changed_keys = changes.select(*keys)
    if can_broadcast(table.spark, change_count):
        # Common case: unchanged rows are rewritten without a shuffle.
        unchanged = join_groups(existing, broadcast(changed_keys), keys, "left_anti")
        table.replace_partitions(changes, partitions, notes, carried_over=unchanged)
    else:
        unchanged = join_groups(existing, changed_keys.distinct(), keys, "left_anti")
        table.replace_partitions(unchanged.unionByName(changes), partitions, notes)
