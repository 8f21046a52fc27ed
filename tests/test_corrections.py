"""Tests for replayed, out-of-order and interrupted deliveries. Malformed lines are synthetic."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from pitwall.plans.corrections import queries
from pitwall.plans.corrections.standings import CorrectedStandings
from pitwall.sources.archive import Archive
from pitwall.sources.versioned import VersionedTable
from tests.messy_data import FILE_DATES
from tests.support import (
    assert_same_rows,
    records,
    run_sql,
    load_reference_sql,
    collect_sorted_tuples,
)

FILE_DATE = date(2021, 3, 28)


def get_last_rewritten_partitions(table: VersionedTable) -> list[str]:
    version = table.version
    return sorted(
        name for name, folder in version.partitions.items() if folder == version.folder
    )


@pytest.mark.parametrize(
    "merge", [queries.upsert_results, queries.replace_resent_races]
)
def test_merge_is_order_independent_and_idempotent(spark, messy_dir, warehouse, merge):
    for file_date in [*reversed(FILE_DATES), FILE_DATES[1]]:
        merged_df = merge(spark, messy_dir, str(file_date), warehouse)
    assert_same_rows(merged_df.toArrow(), run_sql(load_reference_sql(merge), messy_dir))


@pytest.mark.parametrize(
    "merge",
    [
        queries.upsert_results,
        queries.replace_resent_races,
        queries.refresh_standings_per_delivery,
    ],
)
def test_rerun_is_noop_unless_delivery_has_new_rows(
    spark, archive_of, warehouse, merge
):
    def make_archive(*points: int) -> str:
        columns = "update_id file_date resultid raceid driverid points"
        updates = records(
            columns, *((value, FILE_DATE, 1, 1, 7, value) for value in points)
        )
        return archive_of(races=[{"raceid": 1, "year": 2021}], result_updates=updates)

    data_dir = make_archive(10)
    warehouse_dir = Path(warehouse.processed.location).parent
    rows = collect_sorted_tuples(merge(spark, data_dir, warehouse=warehouse))
    files_before = set(warehouse_dir.rglob("*"))
    assert (
        collect_sorted_tuples(merge(spark, data_dir, warehouse=warehouse)) == rows
        and 10 in rows[0]
    )
    assert set(warehouse_dir.rglob("*")) == files_before
    assert (
        25
        in collect_sorted_tuples(
            merge(spark, make_archive(10, 25), warehouse=warehouse)
        )[0]
    )


def test_resent_race_leaves_other_races_unchanged(spark, archive_of, warehouse):
    data_dir = archive_of(
        results=records(
            "resultid raceid", (1, 1), (2, 1), (3, 2), (4, 1000), (5, None)
        ),
        result_updates=records(
            "update_id file_date resultid raceid",
            (1, FILE_DATE, 2, 1),
            (2, FILE_DATE, 5, None),
        ),
    )
    for _ in range(2):
        results_df = queries.replace_resent_races(spark, data_dir, warehouse=warehouse)
        file_date_by_id = dict(
            collect_sorted_tuples(results_df, "result_id", "file_date")
        )
        assert (
            file_date_by_id == {2: FILE_DATE, 3: None, 4: None, 5: None}
            and results_df.count() == 4
        )
    table = VersionedTable(spark, warehouse.processed.path("results_by_race"))
    assert get_last_rewritten_partitions(table) == ["race_id_group=0"]
    quarantined_df = spark.read.parquet(
        warehouse.processed.path("quarantine/result_updates")
    )
    assert collect_sorted_tuples(quarantined_df, "update_id", "reason") == [
        (2, "missing_race")
    ]


def test_moved_result_recomputes_both_seasons_after_interrupted_run(
    spark, archive_of, warehouse, monkeypatch
):
    data_dir = archive_of(
        races=records("raceid year", (1, 2018), (2, 2019), (3, 2020)),
        results=records(
            "resultid raceid driverid points", (1, 1, 7, 1), (2, 2, 7, 9), (3, 3, 8, 5)
        ),
        result_updates=records(
            "update_id file_date resultid raceid driverid points",
            (1, FILE_DATE, 2, 3, 7, 9),
        ),
    )
    archive = Archive(spark, data_dir)
    standings = CorrectedStandings(spark, warehouse.presentation, archive.races)
    standings.start(archive.results)
    # Corrupt the unaffected season's partition so that any attempt to read it fails.
    for path in Path(warehouse.presentation.path("current_results")).glob(
        "*/*=2018/*.parquet"
    ):
        path.write_text("unreadable")
    monkeypatch.setattr(standings.table, "replace_partitions", None)
    with pytest.raises(TypeError):
        standings.apply(archive.result_updates)

    refreshed_df = queries.refresh_standings_per_delivery(spark, data_dir, warehouse)
    assert collect_sorted_tuples(
        refreshed_df, "race_year", "driver_id", "rank", "previous_rank"
    ) == [
        (2018, 7, 1, 1),
        (2020, 7, 1, None),
        (2020, 8, 2, 1),
    ]
    assert get_last_rewritten_partitions(standings.table) == ["race_year=2020"]


def test_invalid_driver_lines_are_quarantined_once(spark, archive_of, warehouse):
    content = '{"driverId": "1", "driverRef": "new"}\n\n{"driverId": -2}\n{"driverId": 3, "dri'
    data_dir = archive_of(
        drivers=[{"driverid": 1, "driverref": "old", "nationality": "old"}],
        raw_files=[
            {
                "file_id": 9,
                "file_date": FILE_DATE,
                "dataset": "drivers",
                "content": content,
            }
        ],
    )
    for _ in range(2):
        merged_df = queries.upsert_drivers(spark, data_dir, warehouse)
        assert collect_sorted_tuples(
            merged_df, "driver_id", "driver_ref", "nationality"
        ) == [(1, "new", None)]
    quarantined_df = spark.read.parquet(warehouse.processed.path("quarantine/drivers"))
    assert collect_sorted_tuples(quarantined_df, "line_no", "reason", "text") == [
        (3, "bad_id", '{"driverId": -2}'),
        (4, "malformed", '{"driverId": 3, "dri'),
    ]


def test_duplicate_json_key_uses_last_value(spark, archive_of):
    content = '{"driverId": 1, "driverRef": "first", "driverRef": "last"}'
    raw_file = {
        "file_id": 9,
        "file_date": FILE_DATE,
        "dataset": "drivers",
        "content": content,
    }
    merged_df = queries.upsert_drivers(
        spark.newSession(), archive_of(raw_files=[raw_file])
    )
    assert collect_sorted_tuples(merged_df, "driver_id", "driver_ref") == [(1, "last")]
