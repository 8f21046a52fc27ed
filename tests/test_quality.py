"""Tests for record validation and quarantine. Corrupt files are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from pitwall.plans.quality import queries, validation
from pitwall.plans.quality.validation import ValidatedLoad
from pitwall.sources.datasets import PIT_STOPS
from tests.support import create_df, records, collect_sorted_tuples


def files(spark, dataset: str, *contents: str):
    rows = (
        (i, date(2021, 3, 28), dataset, content)
        for i, content in enumerate(contents, 1)
    )
    return create_df(
        spark, "file_id bigint, file_date date, dataset string, content string", *rows
    )


def test_invalid_result_lines_are_quarantined(spark, tmp_path):
    id_fields = '"resultId": "1", "raceId": 2, "driverId": 3, "constructorId": 4'
    lines = [
        f'{{{id_fields}, "position": "\\\\N", "points": "1.5", "grid": "tbc", "laps": 50}}',
        "",
        "upstream timed out",
        '{"resultId": 1}',
        f'{{{id_fields}, "points": "tbc"}}',
    ]
    validated_df = validation.check_result_lines(
        files(spark, "results", "\r\n".join(lines))
    )
    load = ValidatedLoad.store(validated_df, str(tmp_path))
    accepted = collect_sorted_tuples(
        load.accepted, "result_id", "position", "points", "grid", "laps"
    )
    assert accepted == [(1, None, 1.5, None, 50)]
    assert collect_sorted_tuples(
        load.quarantined, "file_id", "line_no", "text", "reason"
    ) == [
        (1, 3, lines[2], "malformed"),
        (1, 4, lines[3], "bad_id"),
        (1, 5, lines[4], "bad_value"),
    ]


def test_duplicate_json_keys_are_accepted(spark, archive_of):
    line = '{"resultId": 1, "raceId": 1, "driverId": 1, "constructorId": 1, "note": 1, "note": 2}'
    file_date = date(2021, 3, 28)
    columns = "file_id file_date dataset content"
    raw_files = records(
        columns, (1, file_date, "results", line), (2, file_date, "pit_stops", line)
    )
    archive_dir = archive_of(raw_files=raw_files)
    for validate in (queries.validate_result_lines, queries.validate_json_documents):
        assert collect_sorted_tuples(
            validate(spark.newSession(), archive_dir), "status"
        ) == [("ok",)]
    drift_report = collect_sorted_tuples(
        queries.schema_drift_report(spark.newSession(), archive_dir)
    )
    assert any("note" in row for row in drift_report)


def test_invalid_lap_lines_are_quarantined(spark, tmp_path):
    content = "raceId,driverId,lap,position,time,milliseconds\n1,2,3,,\\N,9\n1,2,3\n1,\\N,3,4,x,5\n"
    validated_df = validation.validate_lap_lines(files(spark, "lap_times", content))
    load = ValidatedLoad.store(validated_df, str(tmp_path))
    assert collect_sorted_tuples(
        load.accepted, "lap", "position", "time", "milliseconds"
    ) == [(3, None, None, 9)]
    reasons = collect_sorted_tuples(load.quarantined, "line_no", "reason")
    assert reasons == [(1, "bad_number"), (3, "field_count"), (4, "missing_key")]


def test_truncated_document_is_quarantined_in_full(spark, tmp_path):
    well_formed_json = '[\n{"raceId": 1, "driverId": "2", "lap": 7, "duration": 23.5},\n{"raceId": 1}\n]'
    raw_files_df = files(
        spark, "pit_stops", well_formed_json, well_formed_json[:-5], " \n", "[]"
    )
    load = ValidatedLoad.store(
        validation.check_documents(raw_files_df, PIT_STOPS), str(tmp_path)
    )
    assert collect_sorted_tuples(
        load.accepted, "race_id", "driver_id", "lap", "duration"
    ) == [(1, 2, 7, 23.5)]
    assert collect_sorted_tuples(
        load.quarantined, "file_id", "record_no", "reason", "text"
    ) == [
        (1, 2, "bad_id", '{"raceId":1}'),
        (2, 0, "malformed", well_formed_json[:-5]),
        (3, 0, "empty", " \n"),
        (4, 0, "empty", "[]"),
    ]


def test_every_lap_reading_is_either_counted_or_quarantined(
    spark, archive_of, warehouse
):
    readings = [
        (1, 1, 1, 0),
        (1, 1, 1, 90),
        (1, 1, 1, 90),
        (1, 1, 1, 91),
        (1, None, 1, 5),
    ]
    archive_dir = archive_of(
        lap_times=records("raceid driverid lap milliseconds", *readings)
    )
    deduplicated_df = queries.deduplicate_lap_times(spark, archive_dir, warehouse)
    assert collect_sorted_tuples(
        deduplicated_df, "milliseconds", "copies", "versions"
    ) == [(90, 4, 3)]
    quarantined_df = spark.read.parquet(
        warehouse.processed.path("quarantine/lap_times")
    )
    assert collect_sorted_tuples(quarantined_df, "milliseconds", "reason") == [
        (5, "missing_key")
    ]


@pytest.mark.parametrize(
    "report, entries",
    [
        (queries.orphan_reference_report, 11),
        (queries.duplicate_key_report, 7),
        (queries.results_column_profile, 18),
    ],
)
def test_reports_include_empty_tables(spark, archive_of, report, entries):
    assert (
        collect_sorted_tuples(report(spark, archive_of()), "row_count")
        == [(0,)] * entries
    )
