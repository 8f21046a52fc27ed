"""Tests for staff loads, failure recovery and report ordering. All employee data is synthetic."""

from __future__ import annotations

import csv
from datetime import date
from pathlib import Path

import pytest

from pitwall.plans.staff import feed, queries
from pitwall.sources import writers
from pitwall.sources.files import Folder
from tests.support import list_data_files, records, collect_sorted_tuples

JULY = date(2024, 7, 31)
AUGUST = date(2024, 8, 31)


def test_feed_file_date_is_derived_from_directory_name(spark, warehouse, tmp_path):
    deliveries = {
        JULY: '0,1," Ray, Al ",,100,03/08/2024',
        AUGUST: '1,,"",Aero,,2024-02-30',
    }
    for file_date, line in deliveries.items():
        delivery_dir = tmp_path / "feed" / str(file_date)
        delivery_dir.mkdir(parents=True)
        (delivery_dir / "staff.csv").write_text(
            f",id,name,department,salary,last_updated\n{line}\n"
        )
    assert collect_sorted_tuples(
        feed.ingest_feed(spark, str(tmp_path / "feed"), warehouse.processed)
    ) == [
        (0, JULY, 1, " Ray, Al ", None, 100, date(2024, 8, 3)),
        (1, AUGUST, None, None, "Aero", None, None),
    ]


@pytest.mark.parametrize(
    "load",
    [queries.employee_incremental_load, queries.upsert_employees],
    ids=["mark", "upsert"],
)
def test_feed_load_is_idempotent(spark, messy_dir, warehouse, load):
    first_result = collect_sorted_tuples(load(spark, messy_dir, warehouse=warehouse))
    files_before = list_data_files(warehouse.processed.location)
    assert (
        collect_sorted_tuples(load(spark, messy_dir, warehouse=warehouse))
        == first_result
    )
    assert list_data_files(warehouse.processed.location) == files_before


def test_reports_include_newly_loaded_employee(spark, archive_of):
    new_employee = {
        "feed_id": 1,
        "file_date": AUGUST,
        "id": 2,
        "salary": 9,
        "last_updated": "02/08/2024",
    }
    existing_employee = {"id": 1, "salary": 5, "last_updated": JULY}
    archive_dir = archive_of(
        employees=[existing_employee], employee_feed=[new_employee]
    )
    reports_df = queries.staff_load_to_reports(spark, archive_dir)
    assert collect_sorted_tuples(
        reports_df, "report", "id", "salary", "employee_count"
    ) == [
        ("export", 1, 5, None),
        ("export", 2, 9, None),
        ("headcount", None, None, 2),
        ("max_salary", None, 9, None),
        ("nth_salary", 1, 5, None),
    ]


def test_load_resumes_after_interruptions_between_and_within_deliveries(
    spark, messy_dir, warehouse, monkeypatch
):
    def simulate_write_failure(*_):
        raise OSError("power cut")

    uninterrupted_result = collect_sorted_tuples(
        queries.resume_employee_loads(spark, messy_dir)
    )
    partial_load_df = queries.resume_employee_loads(spark, messy_dir, 1, warehouse)
    assert {row.loaded_from for row in partial_load_df.collect()} == {None, JULY}
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "add_text", simulate_write_failure)
        queries.resume_employee_loads(spark, messy_dir, warehouse=warehouse)
    for _ in range(2):
        resumed_df = queries.resume_employee_loads(
            spark, messy_dir, warehouse=warehouse
        )
        assert collect_sorted_tuples(resumed_df) == uninterrupted_result


def test_missing_watermark_treats_all_feed_rows_as_new_without_duplicates(
    spark, archive_of
):
    undated_archive_dir = archive_of(
        employees=[{"id": 1}],
        employee_feed=records(
            "feed_id file_date id",
            (1, JULY, 1),
            (2, JULY, 2),
            (3, AUGUST, 2),
            (4, AUGUST, 3),
        ),
    )
    loaded_df = queries.resume_employee_loads(spark, undated_archive_dir)
    assert collect_sorted_tuples(loaded_df, "id", "loaded_from") == [
        (1, None),
        (2, JULY),
        (3, AUGUST),
    ]
    assert (
        collect_sorted_tuples(
            queries.employee_feed_triage(spark, undated_archive_dir), "status"
        )
        == [("new",)] * 4
    )


def test_rows_without_an_id_are_quarantined(spark, archive_of, warehouse):
    archive_dir = archive_of(
        employees=[{"name": "old"}],
        employee_feed=[{"feed_id": 1, "file_date": JULY, "name": "new"}],
    )
    assert queries.upsert_employees(spark, archive_dir, warehouse).isEmpty()
    quarantined_df = spark.read.parquet(
        warehouse.processed.path("quarantine/employees")
    )
    assert collect_sorted_tuples(quarantined_df, "name", "reason") == [
        ("new", "missing_id"),
        ("old", "missing_id"),
    ]


@pytest.mark.parametrize(
    "query, column, descending",
    [
        (queries.department_headcount, "employee_count", True),
        (queries.department_max_salary, "max_salary", True),
        (queries.employee_incremental_load, "id", False),
    ],
)
def test_query_results_are_sorted(spark, sample_dir, query, column, descending):
    values = [row[column] for row in query(spark, sample_dir).collect()]
    assert values == sorted(
        values, key=lambda v: (v is not None, v), reverse=descending
    )


def test_export_writes_requested_file_count_sorted_by_id(spark, messy_dir, warehouse):
    for num_files in (3, 1):
        exported_df = queries.employee_csv_export(
            spark, messy_dir, num_files, warehouse
        )
        part_files = sorted(
            Path(warehouse.presentation.path("employees_export")).glob("*.csv")
        )
        ids = []
        for part_file in part_files:
            with part_file.open(encoding="utf-8", newline="") as csv_file:
                header, *rows = csv.reader(csv_file)
            assert header == feed.EMPLOYEE_COLUMNS
            ids += [float(row[0] or "-inf") for row in rows]
        assert (
            len(part_files) == num_files
            and ids == sorted(ids)
            and len(ids) == exported_df.count()
        )


def test_export_file_count_scales_with_row_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(writers, "ROWS_PER_EXPORT_FILE", 100)
    writers.export_csv(spark.range(250), str(tmp_path), ["id"])
    assert len(list(tmp_path.glob("*.csv"))) == 3
