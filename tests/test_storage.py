"""Tests for the state of folders, versioned tables and the catalog after writes succeed or fail."""

from __future__ import annotations

import os
from dataclasses import replace
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, raise_error, when

from pitwall.operators.merge import merge_into
from pitwall.sources import catalog
from pitwall.sources.files import Folder
from pitwall.sources.partitioning import Partitioning
from pitwall.sources.versioned import VersionedTable
from pitwall.sources.writers import export_csv, quarantine, write_parquet
from tests.support import list_data_files, create_df, collect_sorted_tuples

SCHEMA = "id bigint, season int"
BY_SEASON = Partitioning.by_column("season")


@pytest.fixture
def table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "a table"))
    table.replace(
        create_df(spark, SCHEMA, (1, 2019), (2, 2020), (3, None)),
        BY_SEASON,
        {"step": 1},
    )
    return table


def inject_failure(df):
    return df.withColumn(
        "id", when(col("id") == 2, raise_error("lost")).otherwise(df.id)
    )


def test_replace_partitions_preserves_files_of_other_partitions(spark, table):
    untouched_files = set(table.read().inputFiles()) - set(
        table.read(["season=2020"]).inputFiles()
    )
    table.replace_partitions(
        create_df(spark, SCHEMA, (4, 2020), (5, 2021)), ["season=2020"]
    )
    assert collect_sorted_tuples(table.read()) == [
        (1, 2019),
        (3, None),
        (4, 2020),
        (5, 2021),
    ]
    assert len(untouched_files) == 2 and untouched_files < set(
        table.read().inputFiles()
    )


def test_replace_partitions_with_empty_input_clears_partition(spark, table):
    null_partition_sizes = table.partition_sizes(create_df(spark, SCHEMA, (9, None)))
    table.replace_partitions(create_df(spark, SCHEMA), null_partition_sizes)
    assert collect_sorted_tuples(table.read()) == [(1, 2019), (2, 2020)]


def test_failed_write_leaves_data_and_metadata_unchanged(spark, table):
    original_rows = collect_sorted_tuples(table.read())
    with pytest.raises(Exception, match="lost"):
        table.replace(inject_failure(table.read()), notes={"step": 2})
    reopened_table = VersionedTable(spark, table.location)
    assert collect_sorted_tuples(
        reopened_table.read()
    ) == original_rows and reopened_table.notes == {"step": 1}


def test_replace_partitions_rejects_unlisted_partition_and_schema_mismatch(
    spark, table
):
    with pytest.raises(ValueError, match="season=2019"):
        table.replace_partitions(create_df(spark, SCHEMA, (4, 2019)), ["season=2020"])
    with pytest.raises(ValueError, match="holds"):
        table.replace_partitions(
            create_df(spark, "id string, season int", ("4", 2022)), []
        )
    assert table.version.number == 1


def test_reader_keeps_snapshot_after_another_writer_commits(spark, table):
    snapshot_df = table.read()
    VersionedTable(spark, table.location).replace(snapshot_df.filter("id = 1"))
    assert (snapshot_df.count(), table.read().count()) == (3, 1)
    (superseded_folder,) = table.superseded_folders()
    assert "table_version=1-" in superseded_folder


def test_merge_rewrites_only_affected_id_buckets(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    initial_df = create_df(spark, SCHEMA, *((i, 2020) for i in range(40)))
    table.replace(initial_df, Partitioning.by_id_groups("id", groups=4, ids_per_run=10))
    updates_df = create_df(spark, SCHEMA, (11, 2021), (12, 2019), (55, 2000))
    assert merge_into(table, updates_df, ["id"], ["season"]) == ["id_group=1"]
    assert collect_sorted_tuples(table.read().filter("season != 2020")) == [
        (11, 2021),
        (55, 2000),
    ]
    assert table.read().count() == 41


def test_add_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "new"))
    folder.add_text("note", "Zoé")
    with pytest.raises(FileExistsError):
        folder.add_text("note", "other")
    assert folder.read_text("note") == "Zoé"


def test_writers_refuse_to_overwrite_input_path(spark, tmp_path):
    path = str(tmp_path / "my folder")
    stored_df = write_parquet(create_df(spark, SCHEMA, (1, 2019)), path)
    with pytest.raises(ValueError, match="read from it"):
        write_parquet(stored_df, path)
    with pytest.raises(ValueError, match="read from it"):
        export_csv(stored_df, str(tmp_path), ["id"])
    assert collect_sorted_tuples(stored_df) == [(1, 2019)]
    assert collect_sorted_tuples(
        write_parquet(create_df(spark, SCHEMA, (2, 2020)), path)
    ) == [(2, 2020)]


def test_write_parquet_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "minutes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "minutes.txt"):
        with pytest.raises(ValueError, match="minutes.txt"):
            write_parquet(spark.range(1), str(path))
    assert (tmp_path / "minutes.txt").read_text() == "keep"


def test_merged_table_can_be_queried_by_name_and_partition(spark, warehouse):
    layer = warehouse.processed
    merged_table = VersionedTable(spark, layer.path("merged"))
    merged_table.replace(
        create_df(spark, SCHEMA, (1, -5), (2, 2020), (3, None)), BY_SEASON
    )
    merged_table.replace_partitions(
        create_df(spark, SCHEMA, (4, 2020)), ["season=2020"]
    )
    VersionedTable(spark, layer.path("empty")).create_if_missing(
        merged_table.read().schema, BY_SEASON
    )
    catalog.attach_layer(spark, layer)
    catalog_df = spark.table(layer.table("merged"))
    assert collect_sorted_tuples(catalog_df) == [(1, -5), (3, None), (4, 2020)]
    assert collect_sorted_tuples(catalog_df.filter("season IS NULL")) == [(3, None)]
    assert spark.table(layer.table("empty")).count() == 0


def test_quarantine_overwrites_only_matching_file_date(spark, tmp_path):
    schema = "id int, file_date string"
    for rows in ([(1, "a"), (2, "b")], [(3, "b")]):
        quarantine(create_df(spark, schema, *rows), str(tmp_path), "odd")
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path)), "id", "reason") == [
        (1, "odd"),
        (3, "odd"),
    ]


def test_write_table_is_atomic_and_supports_self_overwrite(spark, warehouse):
    layer = warehouse.processed
    stored_df = catalog.write_table(
        create_df(spark, SCHEMA, (1, 2019), (2, None)), layer, "t", BY_SEASON
    )
    with pytest.raises(Exception, match="lost"):
        catalog.write_table(inject_failure(stored_df), layer, "t")
    assert collect_sorted_tuples(spark.table(layer.table("t"))) == [
        (1, 2019),
        (2, None),
    ]
    catalog.write_table(stored_df.select("id"), layer, "t")
    assert collect_sorted_tuples(spark.table(layer.table("t"))) == [(1,), (2,)]
    assert catalog.list_table_names(spark, layer) == ["t"]


def test_layer_supports_relative_location(spark, warehouse):
    layer = replace(
        warehouse.processed, location=os.path.relpath(warehouse.processed.location)
    )
    stored_df = catalog.write_table(
        create_df(spark, SCHEMA, (1, 2019)), layer, "t", BY_SEASON
    )
    assert (
        collect_sorted_tuples(stored_df)
        == collect_sorted_tuples(VersionedTable(spark, layer.path("t")).read())
        == [(1, 2019)]
    )


def test_write_table_refuses_to_overwrite_managed_table(spark, warehouse):
    layer = warehouse.processed
    catalog.create_database(spark, layer)
    spark.range(3).write.saveAsTable(layer.table("t"))
    with pytest.raises(ValueError, match="managed table"):
        catalog.write_table(spark.range(1), layer, "t")
    spark.catalog.refreshTable(layer.table("t"))
    assert spark.table(layer.table("t")).count() == 3


def test_describe_table_counts_only_current_data_files(spark, warehouse):
    layer = warehouse.processed
    for _ in range(2):
        catalog.write_table(
            create_df(spark, SCHEMA, (1, 2019), (2, 2020)), layer, "t", BY_SEASON
        )
    files = list(Path(layer.path("t")).glob("table_version=2-*/*/*.parquet"))
    size_bytes = sum(file.stat().st_size for file in files)
    detail = collect_sorted_tuples(catalog.describe_table(spark, layer, "t"))
    assert detail == [("t", "parquet", 2, "id,season", "season", 2, size_bytes)]


def test_reset_database_drops_tables_without_deleting_files(spark, warehouse):
    layer = warehouse.processed
    catalog.write_table(create_df(spark, SCHEMA, (1, 2019)), layer, "leftover")
    Path(layer.path("someone_elses.txt")).write_text("keep")
    original_files = set(Path(layer.location).rglob("*"))
    catalog.reset_database(spark, layer)
    catalog.attach_layer(spark, layer)
    assert catalog.list_table_names(spark, layer) == []
    changed_files = set(Path(layer.location).rglob("*")) ^ original_files
    assert {file.name for file in changed_files} == {"2.json", ".2.json.crc"}
    assert spark.catalog.getDatabase(layer.database).locationUri.endswith("/processed")


def test_drop_supersedes_files_and_allows_recreating_table(spark, table):
    table.drop()
    reopened_table = VersionedTable(spark, table.location)
    assert not reopened_table.exists() and reopened_table.notes == {}
    assert len(reopened_table.superseded_folders()) == 1
    reopened_table.replace(create_df(spark, SCHEMA, (9, 2021)))
    assert collect_sorted_tuples(table.read()) == [(9, 2021)]


def test_superseded_folders_lists_only_replaced_partition(spark, table):
    first_version_folder = table.version.folder
    table.replace_partitions(create_df(spark, SCHEMA, (4, 2020)), ["season=2020"])
    assert table.superseded_folders() == [
        f"{table.location}/{first_version_folder}/season=2020"
    ]


def test_noop_merge_commits_only_metadata(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(
        create_df(spark, SCHEMA, (1, 2020), (2, 2020)),
        Partitioning.by_id_groups("id", 4),
    )
    original_files = list_data_files(tmp_path)
    updates_df = create_df(spark, SCHEMA, (1, 2020), (2, None))
    assert merge_into(table, updates_df, ["id"], ["season"], {"step": 2}) == []
    assert list_data_files(tmp_path) == original_files and table.notes == {"step": 2}


def test_id_bucket_files_are_sorted_by_id(spark, tmp_path):
    df = spark.range(5000).selectExpr("pmod(xxhash64(id), 3000) AS id")
    VersionedTable(spark, str(tmp_path)).replace(df, Partitioning.by_id_groups("id", 4))
    ids_per_file = [
        pq.read_table(file)["id"].to_pylist() for file in list_data_files(tmp_path)
    ]
    assert len(ids_per_file) == 4 and all(ids == sorted(ids) for ids in ids_per_file)


def test_describe_table_counts_empty_data_files(spark, warehouse):
    layer = warehouse.processed
    catalog.write_table(spark.range(0, 10, 1, 2).filter("id >= 5"), layer, "t")
    files = list_data_files(layer.path("t"))
    detail = catalog.describe_table(spark, layer, "t").first()
    assert (detail.row_count, detail.file_count, len(files)) == (5, 2, 2)
    assert detail.size_bytes == sum(file.stat().st_size for file in files)


def test_compaction_writes_few_range_partitioned_files_despite_skew(spark, warehouse):
    layer = warehouse.processed
    skewed_df = spark.range(1000).selectExpr(
        "if(id < 600, 7, nullif(id % 90, 0)) AS race", "id"
    )
    catalog.write_table(skewed_df.repartition(12), layer, "t", notes={"step": 1})
    for _ in range(2):
        compacted_df = catalog.compact_table(spark, layer, "t", ["race"], file_rows=260)
        catalog_df = spark.table(layer.table("t"))
        assert (
            collect_sorted_tuples(compacted_df, "race", "id")
            == collect_sorted_tuples(catalog_df)
            == collect_sorted_tuples(skewed_df)
        )
        sort_key = coalesce("race", lit(-1))
        file_stats_df = compacted_df.groupBy("data_file").agg(
            F.min(sort_key), F.max(sort_key), count("*")
        )
        ranges = sorted(row[1:] for row in file_stats_df.collect())
        assert len(ranges) <= 8 and all(row_count <= 260 for *_, row_count in ranges)
        assert all(previous[1] <= current[0] for previous, current in pairwise(ranges))
    assert VersionedTable(spark, layer.path("t")).notes == {"step": 1}
