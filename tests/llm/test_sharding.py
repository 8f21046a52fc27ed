from __future__ import annotations

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, length

from pitwall.llm import queries
from pitwall.llm.sharding import (
    assign_shards,
    load_slot_map,
    find_moved_slots,
    plan_shards,
    rebalance,
    save_slot_map,
    write_shards,
)
from tests.llm.corpus import documents, kept_clashes, with_conflicting_columns
from tests.support import read_archive_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def records(spark):
    """Return skewed data: a third of the rows share one text and the rest are duplicate pairs."""
    text_expr = "if(id % 3 = 0, repeat('hot ', 50), repeat(string(id div 3), 1 + (id div 3) % 97))"
    return spark.range(0, 9000, 1, 2).selectExpr("id AS doc_id", f"{text_expr} AS text")


def shard_sizes(df, slot_map) -> list[int]:
    sizes_df = (
        assign_shards(df, slot_map).groupBy("shard").agg(F.sum(length("text") + 1))
    )
    return [size for _, size in collect_sorted_tuples(sizes_df)]


def has_contiguous_positions(shard_positions: list[tuple]) -> bool:
    counts = Counter(shard for shard, _ in shard_positions)
    return sorted(shard_positions) == [
        (shard, n) for shard in sorted(counts) for n in range(counts[shard])
    ]


def test_shards_are_balanced_and_only_oversized_groups_are_split(
    spark, records, tmp_path
):
    slot_map = plan_shards(records, 4, slots=32)
    write_shards(records, slot_map, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_tuples(stored_df, "doc_id", "text") == collect_sorted_tuples(
        records
    )
    assert has_contiguous_positions(
        collect_sorted_tuples(stored_df, "shard", "position")
    )
    split_groups_df = (
        stored_df.groupBy("text").agg(count_distinct("shard").alias("n")).where("n > 1")
    )
    assert collect_sorted_tuples(split_groups_df) == [("hot " * 50, 4)]
    sizes = shard_sizes(records, slot_map)
    assert max(sizes) < 1.03 * min(sizes)


@pytest.mark.parametrize("shards", [7, 9])
def test_rebalance_keeps_slot_movement_near_minimum(records, shards):
    before = plan_shards(records, 8)
    after = rebalance(records, before, shards)
    sizes = shard_sizes(records, after)
    assert (
        after.version == 2 and len(sizes) == shards and max(sizes) < 1.02 * min(sizes)
    )
    assert 0 < len(find_moved_slots(before, after)) < 0.15 * 4096
    assert find_moved_slots(after, rebalance(records, after)) == []


def test_retains_all_slot_map_versions(spark, records, tmp_path):
    first = plan_shards(records, 2, slots=16)
    second = rebalance(records, first, 3)
    with pytest.raises(FileNotFoundError):
        load_slot_map(spark, str(tmp_path))
    for slot_map in (first, second):
        save_slot_map(spark, slot_map, str(tmp_path))
    assert (
        load_slot_map(spark, str(tmp_path), 1),
        load_slot_map(spark, str(tmp_path)),
    ) == (first, second)
    with pytest.raises(FileExistsError):
        save_slot_map(spark, second, str(tmp_path))


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "é" * 1_000_000),
        *[(4, "repeated")] * 3,
    ]
    docs = with_conflicting_columns(
        documents(spark, *rows), "shard", "position", "virtual_slot"
    )
    actual = assign_shards(docs, plan_shards(docs, 3)).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert has_contiguous_positions(
        [(row.shard, row.position) for row in actual]
    ) and all(map(kept_clashes, actual))
    assert [row.doc_id for row in actual if row.shard == 0] == [3]


def test_handles_empty_input(spark):
    slot_map = plan_shards(documents(spark), 4)
    assert Counter(slot_map.shard_of_slot) == dict.fromkeys(range(4), 1024)
    assert assign_shards(documents(spark), slot_map).isEmpty()


def test_slot_sharding_query_on_sample_data_uses_no_python_workers(spark, sample_dir):
    sharded_df = queries.slot_sharding(spark, sample_dir)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_archive_rows(sample_dir, "documents")
    }
    rows, sizes = sharded_df.collect(), Counter()
    assert sorted(row[:3] for row in rows) == [
        (doc_id, len(text) + 1, zlib.crc32(text))
        for doc_id, text in sorted(texts.items())
    ]
    for row in rows:
        sizes[row.shard] += row.size
    assert sorted(sizes) == list(range(16)) and max(sizes.values()) < 1.01 * min(
        sizes.values()
    )
    assert has_contiguous_positions([(row.shard, row.slot) for row in rows])
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas", "RDD"))
