"""Tests for ingestion, from hand-written files to tables and standings. Corrupt files are synthetic."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, date, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import unix_seconds

from pitwall.plans.ingest import layers, loading, queries
from pitwall.sources.catalog import (
    Warehouse,
    attach_table,
    list_table_names,
    write_table,
)
from pitwall.sources.datasets import DATASETS, LAP_TIMES, RACES
from pitwall.sources.readers import read_csv_inferred, read_dated_batch
from pitwall.sources.writers import write_parquet
from tests.small_delivery import FILES, ROW_COUNTS, write_delivery
from tests.support import records, collect_sorted_tuples

AS_OF = datetime(2021, 3, 22, 6, tzinfo=UTC)
TRUNCATED_LAP_FILES = {"lap_times/part_2.csv": "1,2,1,2,1:31.000,91000\n1,2"}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("loaded")
    processed = Warehouse.under(str(root), "loaded").processed
    write_delivery(root / "raw", "2021-03-28", {"races.csv": "not,this,one"})
    report = loading.ingest_delivery(
        spark, write_delivery(root / "raw"), processed, as_of=AS_OF
    )
    assert collect_sorted_tuples(report) == sorted(
        (name, "Success", n) for name, n in ROW_COUNTS.items()
    )
    return processed


@pytest.mark.parametrize("dataset", DATASETS, ids=lambda dataset: dataset.name)
def test_tables_have_normalized_column_names_and_audit_columns(spark, loaded, dataset):
    df = spark.table(loaded.table(dataset.name))
    audit_df = df.select(
        "data_source", "file_date", unix_seconds("ingestion_date")
    ).distinct()
    assert collect_sorted_tuples(audit_df) == [
        ("timing desk", "2021-03-21", AS_OF.timestamp())
    ]
    assert all(name == name.lower() for name in df.columns)
    assert not {"url", "status_id"} & set(df.columns)


@pytest.mark.parametrize(
    "table, columns, expected",
    [
        (
            "circuits",
            "circuit_id, circuit_ref, name, location, country, latitude, altitude",
            [
                (1, "ring", ' The "Ring", North ', "Two\nLines", "\\N", -41.5, -11),
                (2, None, None, "back\\", None, None, None),
            ],
        ),
        (
            "races",
            "race_year, unix_seconds(race_timestamp)",
            [
                (2019, None),
                (2020, datetime(2020, 3, 1, 14, 10, tzinfo=UTC).timestamp()),
            ],
        ),
        (
            "drivers",
            "name.surname, full_name, dob",
            [("Ray", "Zoé  Ray", date(1990, 1, 31)), ("Solo", None, None)],
        ),
        (
            "lap_times",
            "race_id, time",
            [(None, "\\N"), (1, "1:30.000"), (1, "1:30.000")],
        ),
        ("pit_stops", "duration, milliseconds", [(None, 62500), (23.5, 23500)]),
        ("results", "result_id, points", [(1, 12.5), (2, 0.0), (3, 12.5), (4, None)]),
        ("qualifying", "qualify_id, q1, q2", [(1, "1:29.000", ""), (2, "\\N", None)]),
    ],
)
def test_ingested_values_match_expected(spark, loaded, table, columns, expected):
    assert (
        collect_sorted_tuples(spark.sql(f"SELECT {columns} FROM {loaded.table(table)}"))
        == expected
    )


def test_read_race_scans_single_partition(spark, loaded):
    race_df = loading.read_race(spark, loaded, 5000)
    assert collect_sorted_tuples(race_df, "result_id") == [(3,)]
    assert (
        len(race_df.inputFiles())
        == 1
        < len(spark.table(loaded.table("results")).inputFiles())
    )


def test_reload_overwrites_table_only_on_success(spark, warehouse, tmp_path):
    def ingest_lap_times(delivery):
        return loading.ingest_dataset(spark, delivery, warehouse.processed, LAP_TIMES)

    ingest_lap_times(write_delivery(tmp_path / "undated", file_date=None))
    corrupt_delivery = write_delivery(tmp_path, "2021-03-28", TRUNCATED_LAP_FILES)
    with pytest.raises(loading.IngestError, match="lap_times"):
        ingest_lap_times(corrupt_delivery)
    assert (
        collect_sorted_tuples(
            spark.table(warehouse.processed.table("lap_times")), "file_date"
        )
        == [(None,)] * 3
    )
    assert (
        collect_sorted_tuples(
            ingest_lap_times(replace(corrupt_delivery, strict=False)), "file_date"
        )
        == [("2021-03-28",)] * 4
    )


def test_reordered_csv_columns_fail_instead_of_swapping_values(
    spark, warehouse, tmp_path
):
    reordered_files = {
        "races.csv": FILES["races.csv"].replace("year,round", "round,year")
    }
    delivery = write_delivery(tmp_path, changed=reordered_files)
    with pytest.raises(loading.IngestError):
        loading.ingest_dataset(spark, delivery, warehouse.processed, RACES)


def test_resume_skips_completed_tables(spark, warehouse, tmp_path):
    processed = warehouse.processed
    corrupt_delivery = write_delivery(tmp_path, changed=TRUNCATED_LAP_FILES)
    with pytest.raises(loading.IngestError):
        loading.resume_delivery(spark, corrupt_delivery, processed, at_once=1)
    completed_tables = ["circuits", "constructors", "drivers", "races"]
    assert list_table_names(spark, processed) == completed_tables

    # Use a different database name to simulate a new process with an empty catalog.
    restarted = replace(processed, database=f"{processed.database}_restarted")
    expected = sorted(
        (t, 1 if t in completed_tables else 2, "Success", n)
        for t, n in ROW_COUNTS.items()
    )
    assert (
        collect_sorted_tuples(
            loading.resume_delivery(spark, write_delivery(tmp_path), restarted)
        )
        == expected
    )

    files_before = set(Path(processed.location).rglob("*"))
    assert (
        collect_sorted_tuples(
            loading.resume_delivery(spark, write_delivery(tmp_path), restarted)
        )
        == expected
    )
    assert set(Path(processed.location).rglob("*")) == files_before


def test_reregistering_raw_tables_leaves_files_unchanged(spark, warehouse):
    raw_dir = Path(warehouse.raw.location)
    delivery = write_delivery(raw_dir)
    files_before = set(raw_dir.rglob("*"))
    for _ in range(2):
        layers.register_delivery(spark, delivery, warehouse.raw)
    report = layers.profile_raw_tables(spark, warehouse.raw).collect()
    assert {row.table_name: row.row_count for row in report} == ROW_COUNTS
    assert ("lap_times", "csv", 3, 1) in map(tuple, report)
    assert set(raw_dir.rglob("*")) == files_before


def test_full_refresh(spark, warehouse, tmp_path):
    for layer in (warehouse.raw, warehouse.processed, warehouse.presentation):
        write_table(spark.range(1), layer, "leftover")
    write_parquet(spark.range(1), warehouse.presentation.path("drivers_final_rank"))
    delivery = write_delivery(tmp_path)

    read_missing_batch = partial(
        read_dated_batch, spark, replace(delivery, file_date="1999-01-01")
    )
    with pytest.raises(AnalysisException):
        layers.full_refresh(spark, read_missing_batch, warehouse)
    assert list_table_names(spark, warehouse.processed) == ["leftover"]

    expected = [("presentation", "calculated_race_results", 2)]
    expected += sorted(("processed", name, n) for name, n in ROW_COUNTS.items())
    for _ in range(2):
        report = layers.full_refresh(
            spark, partial(read_dated_batch, spark, delivery), warehouse
        )
        assert collect_sorted_tuples(report) == expected
    assert spark.table(warehouse.raw.table("leftover")).count() == 1

    # Use different database names to simulate a new process with an empty catalog.
    restarted = Warehouse.under(
        str(Path(warehouse.raw.location).parent), f"{warehouse.raw.database}_2"
    )
    layers.attach_warehouse(spark, restarted)
    assert list_table_names(spark, restarted.processed) == sorted(ROW_COUNTS)
    assert list_table_names(spark, restarted.presentation) == [
        "calculated_race_results"
    ]
    layers.publish_standings_from_warehouse(spark, restarted)
    layers.attach_warehouse(spark, restarted)
    assert spark.table(restarted.presentation.table("drivers_final_rank")).count() == 3


def test_line_breaks_option_enables_multiline_lap_records(spark, warehouse, tmp_path):
    delivery = write_delivery(
        tmp_path, changed={"lap_times/part_2.csv": '1,2,1,2,"two\nlines",91000\n'}
    )
    multiline_delivery = replace(delivery, line_breaks=True)
    laps_df = loading.ingest_dataset(
        spark, multiline_delivery, warehouse.processed, LAP_TIMES
    )
    assert collect_sorted_tuples(
        laps_df.filter("driver_id = 2"), "time", "milliseconds"
    ) == [("two\nlines", 91000)]


def test_backfill_keeps_latest_record_per_key_and_is_idempotent(
    spark, archive_of, warehouse
):
    first_date = date(2021, 3, 28)
    second_date = date(2021, 4, 4)
    driver_json = '{"driverId": "01", "number": "x", "name": {"surname": "New"}}'
    files = [
        (
            5,
            first_date,
            "drivers",
            "a",
            '{"driverId": 1, "number": 4}\n{"driverId": -2}\nERROR',
        ),
        (
            3,
            second_date,
            "drivers",
            "b",
            f'{{"driverId": 1, "number": 5}}\r\n{driver_json}',
        ),
        (4, second_date, "pit_stops", "c", "[]"),
    ]
    archive_dir = archive_of(
        raw_files=records("file_id file_date dataset file_name content", *files)
    )
    expected_log = [(first_date, "drivers", 1, 2, 1), (second_date, "drivers", 2, 0, 1)]
    expected_log.append((second_date, "pit_stops", 0, 0, 0))
    assert (
        collect_sorted_tuples(
            queries.backfill_raw_deliveries(spark, archive_dir, warehouse=warehouse)
        )
        == expected_log
    )
    processed = warehouse.processed
    files_before = set(Path(processed.location).rglob("*"))
    assert (
        collect_sorted_tuples(
            queries.backfill_raw_deliveries(spark, archive_dir, warehouse=warehouse)
        )
        == expected_log
    )
    assert set(Path(processed.location).rglob("*")) == files_before

    drivers_df = attach_table(spark, processed, "delivered_drivers")
    assert collect_sorted_tuples(drivers_df, "driver_id", "number", "name.surname") == [
        (1, None, "New")
    ]
    quarantined_df = spark.read.parquet(processed.path("quarantine/delivered_drivers"))
    assert collect_sorted_tuples(quarantined_df, "file_name", "text", "reason") == [
        ("a", "ERROR", "malformed"),
        ("a", '{"driverId": -2}', "bad_key"),
    ]


def test_scheduled_run_publishes_only_after_complete_load(spark, warehouse, tmp_path):
    corrupt_delivery = write_delivery(
        tmp_path, changed={"results.json": '{"resultId": 1, "ra'}
    )
    with pytest.raises(loading.IngestError, match="results"):
        layers.publish_standings_from_delivery(spark, corrupt_delivery, warehouse, 2020)
    assert not Path(warehouse.presentation.location).exists()

    for _ in range(2):
        standings_df = layers.publish_standings_from_delivery(
            spark, write_delivery(tmp_path), warehouse, 2020
        )
        assert collect_sorted_tuples(standings_df) == [
            ("driver", None, None, "Red", 0.0, 0, 2),
            ("driver", "Zoé  Ray", None, "Red", 12.5, 1, 1),
            ("team", None, None, "Red", 12.5, 1, 1),
        ]
    published_tables = {
        folder.name for folder in Path(warehouse.presentation.location).iterdir()
    }
    assert published_tables == {
        "race_results_final",
        "drivers_final_rank",
        "constructor_final_rank",
    }


def test_schema_inference_keeps_times_as_strings_and_parses_day_first_dates(
    spark, tmp_path
):
    csv_path = tmp_path / "shifts.csv"
    csv_path.write_text(
        ",pay,start,day\n0,1.5,14:00:00,27/05/2024\n1,2,09:30:00,03/08/2024\n"
    )
    df = read_csv_inferred(spark, str(csv_path), dateFormat="dd/MM/yyyy")
    assert [sql_type for _, sql_type in df.dtypes] == [
        "int",
        "double",
        "string",
        "date",
    ]
    assert collect_sorted_tuples(df, "day") == [
        (date(2024, 5, 27),),
        (date(2024, 8, 3),),
    ]
