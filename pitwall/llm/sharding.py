"""Assign records to size-balanced shards using a fixed number of virtual slots.

A record's slot never changes, and a small versioned map assigns each slot to a shard.
Rebalancing updates the map, so only records in reassigned slots have to be rewritten.
Records are processed with built-in Spark functions only.
"""

from __future__ import annotations

import json
from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    get,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from pitwall.llm.tables import get_unused_column_name
from pitwall.sources.files import Folder


@dataclass(frozen=True)
class ShardLayout:
    """SQL expressions for a record's shard key, its id within that key, and its size in bytes."""

    key: str = "text"
    record_id: str = "doc_id"
    size: str = "coalesce(octet_length(text), 0) + 1L"


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping from virtual slots to shards.

    Records with the same key share a slot, unless their total size exceeds the mean shard size.
    ``spread_keys`` holds the hashes of these hot keys, whose records are distributed by id instead.
    There are always fewer hot keys than shards.
    """

    version: int
    shards: int
    shard_of_slot: list[int]
    spread_keys: list[int]
    layout: ShardLayout


def plan_shards(
    df: DataFrame, shards: int, slots: int = 4096, layout: ShardLayout = ShardLayout()
) -> SlotMap:
    """Build a slot map by greedily assigning slots, largest first, to the least loaded shard.

    Ties go to the lowest slot and shard. Empty slots (all slots, for an empty table) are assigned
    round-robin so that future records are distributed evenly.
    """
    if not 1 <= shards <= slots:
        raise ValueError(
            f"shards must be between 1 and the {slots} slots, not {shards}"
        )
    hashed_df = _hash_records(df, layout)
    hot_keys = []
    slot_sizes = _compute_slot_sizes(hashed_df, slots, hot_keys)
    target_size = sum(slot_sizes) / shards
    if oversized_slots := [
        slot for slot, size in enumerate(slot_sizes) if size > target_size
    ]:
        key_groups = hashed_df.filter(
            pmod("key", lit(slots)).isin(oversized_slots)
        ).groupBy("key")
        hot_keys_df = key_groups.agg(F.sum("size").alias("size")).filter(
            col("size") > target_size
        )
        hot_keys = sorted(row.key for row in hot_keys_df.collect())
    if hot_keys:
        slot_sizes = _compute_slot_sizes(hashed_df, slots, hot_keys)

    shard_of_slot = [slot % shards for slot in range(slots)]
    loads = [0] * shards
    for slot in sorted(range(slots), key=lambda slot: -slot_sizes[slot]):
        if slot_sizes[slot]:
            shard_of_slot[slot] = loads.index(min(loads))
            loads[shard_of_slot[slot]] += slot_sizes[slot]
    return SlotMap(1, shards, shard_of_slot, hot_keys, layout)


def rebalance(
    df: DataFrame, slot_map: SlotMap, shards: int | None = None, tolerance: float = 0.01
) -> SlotMap:
    """Return the next slot map version, rebalanced for ``df`` and optionally a new shard count.

    Slots move from the most loaded shard to the least loaded, starting with the largest that fits,
    until the gap is at most ``tolerance`` times the mean shard size or no move reduces it.
    """
    slots, shards = len(slot_map.shard_of_slot), (
        slot_map.shards if shards is None else shards
    )
    if not 1 <= shards <= slots:
        raise ValueError(
            f"shards must be between 1 and the {slots} slots, not {shards}"
        )
    slot_sizes = _compute_slot_sizes(
        _hash_records(df, slot_map.layout), slots, slot_map.spread_keys
    )
    shard_of_slot = list(slot_map.shard_of_slot)
    loads = [0] * shards
    slots_by_shard: list[list[tuple[int, int]]] = [[] for _ in range(shards)]

    def assign_slot(slot: int, shard: int) -> None:
        shard_of_slot[slot] = shard
        loads[shard] += slot_sizes[slot]
        if slot_sizes[slot]:
            insort(slots_by_shard[shard], (slot_sizes[slot], slot))

    # Reassign slots from removed shards last, in descending order of size.
    for slot in sorted(
        range(slots), key=lambda i: (shard_of_slot[i] >= shards, -slot_sizes[i])
    ):
        if shard_of_slot[slot] < shards:
            assign_slot(slot, shard_of_slot[slot])
        else:
            assign_slot(
                slot, loads.index(min(loads)) if slot_sizes[slot] else slot % shards
            )

    mean_load = sum(loads) / shards
    while (gap := max(loads) - min(loads)) > tolerance * mean_load:
        source_shard = loads.index(max(loads))
        target_shard = loads.index(min(loads))
        bytes_to_move = min(
            loads[source_shard] - mean_load, mean_load - loads[target_shard]
        )
        candidate_index = max(
            bisect_left(slots_by_shard[source_shard], (bytes_to_move, slots)) - 1, 0
        )
        size, slot = slots_by_shard[source_shard].pop(candidate_index)
        if size >= gap:
            break
        loads[source_shard] -= size
        assign_slot(slot, target_shard)
    return replace(
        slot_map,
        version=slot_map.version + 1,
        shards=shards,
        shard_of_slot=shard_of_slot,
    )


def assign_shards(df: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add each record's ``virtual_slot``, ``shard`` and zero-based ``position`` within the shard.

    Positions are contiguous and ordered by a hash of the id, which randomises each shard's order.
    They are computed in evenly sized buckets, about as many as there are slots, so no task sorts
    an entire shard.

    Null keys and ids are treated as ordinary values. With the default layout, a null or empty text
    counts as one byte. Oversized records are never split and may make their shard the largest.
    Duplicate rows get distinct positions, and empty input gives empty output. Existing columns
    are preserved, except that those named like the added columns are overwritten.
    """
    slots, (key, record_id) = len(slot_map.shard_of_slot), _build_hash_columns(
        slot_map.layout
    )
    slot = _compute_slot(key, record_id, slots, slot_map.spread_keys)
    shard = _lookup_by_slot(slot_map.shard_of_slot, slot).cast("int")
    buckets_per_shard = slots // slot_map.shards
    bucket_col, sort_col = (
        get_unused_column_name(df, name) for name in ("lane", "order")
    )
    assigned_df = df.withColumns(
        {
            "virtual_slot": slot,
            "shard": shard,
            bucket_col: shard * buckets_per_shard
            + pmod(F.hash(record_id), lit(buckets_per_shard)),
            sort_col: record_id,
        }
    )
    bucket_counts = dict(assigned_df.groupBy(bucket_col).count().collect())
    prefix_sums = list(
        accumulate((bucket_counts.get(i, 0) for i in range(slots)), initial=0)
    )
    bucket_offsets = [
        prefix_sums[i] - prefix_sums[i - i % buckets_per_shard] for i in range(slots)
    ]
    index_in_bucket = (
        row_number().over(Window.partitionBy(bucket_col).orderBy(sort_col)) - 1
    )
    return assigned_df.withColumn(
        "position", _lookup_by_slot(bucket_offsets, col(bucket_col)) + index_in_bucket
    ).drop(bucket_col, sort_col)


def write_shards(df: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write records to a new Parquet directory, partitioned by shard and virtual slot."""
    assigned_df = assign_shards(df, slot_map).hint("rebalance", "virtual_slot")
    assigned_df.write.partitionBy("shard", "virtual_slot").parquet(path)


def find_moved_slots(old_map: SlotMap, new_map: SlotMap) -> list[int]:
    """Return the slots whose shard differs between two slot map versions."""
    shard_pairs = zip(old_map.shard_of_slot, new_map.shard_of_slot, strict=True)
    return [slot for slot, (old, new) in enumerate(shard_pairs) if old != new]


def save_slot_map(spark: SparkSession, slot_map: SlotMap, path: str) -> None:
    """Atomically save a slot map version under ``path``, never overwriting an existing version."""
    Folder(spark, path).add_text(
        _get_file_name(slot_map.version), json.dumps(asdict(slot_map))
    )


def load_slot_map(
    spark: SparkSession, path: str, version: int | None = None
) -> SlotMap:
    """Load a saved slot map version, defaulting to the latest."""
    folder = Folder(spark, path)
    saved_files = [name for name in folder.names() if name.startswith("slot-map-")]
    requested_files = saved_files[-1:] if version is None else [_get_file_name(version)]
    if not set(requested_files) & set(saved_files):
        raise FileNotFoundError(f"{path} holds no such slot map")
    fields = json.loads(folder.read_text(requested_files[0]))
    return SlotMap(**fields | {"layout": ShardLayout(**fields["layout"])})


def _get_file_name(version: int) -> str:
    return f"slot-map-{version:010d}.json"


def _lookup_by_slot(values: list[int], index: Column) -> Column:
    """Look up ``index`` in a per-slot array, which is folded into one literal in the query plan."""
    return get(from_json(lit(json.dumps(values)), "array<long>"), index)


def _build_hash_columns(layout: ShardLayout) -> tuple[Column, Column]:
    key = xxhash64(expr(layout.key))
    return key, xxhash64(key, expr(layout.record_id))


def _hash_records(df: DataFrame, layout: ShardLayout) -> DataFrame:
    size = coalesce(expr(layout.size).cast("long"), lit(0))
    return df.select(*_build_hash_columns(layout), size).toDF(
        "key", "record_id", "size"
    )


def _compute_slot(
    key: Column, record_id: Column, slots: int, hot_keys: Sequence[int]
) -> Column:
    routing_hash = when(key.isin(list(hot_keys)), record_id).otherwise(key)
    return pmod(routing_hash, lit(slots)).cast("int")


def _compute_slot_sizes(
    hashed_df: DataFrame, slots: int, hot_keys: Sequence[int]
) -> list[int]:
    slot = _compute_slot(col("key"), col("record_id"), slots, hot_keys)
    size_by_slot = dict(hashed_df.groupBy(slot).agg(F.sum("size")).collect())
    return [size_by_slot.get(slot, 0) for slot in range(slots)]
