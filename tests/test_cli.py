"""End-to-end CLI tests, from delivered files to query results."""

from __future__ import annotations

import shlex
from datetime import date

import pytest

from pitwall.cli import main
from pitwall.sources.versioned import VersionedTable
from pitwall.streaming import deployment
from tests.small_delivery import FILES, write_delivery
from tests.support import collect_sorted_tuples


@pytest.fixture
def run(spark, tmp_path):
    write_delivery(tmp_path / "raw")

    def run(command: str):
        options = {
            "DELIVERY": f"--raw {tmp_path}/raw --file-date 2021-03-21",
            "WAREHOUSE": f"--warehouse {tmp_path}/house --name cli --out {tmp_path}/out",
        }
        main(shlex.split(command.format(**options, folder=tmp_path)))
        return (
            spark.read.parquet(f"{tmp_path}/out")
            if (tmp_path / "out").exists()
            else None
        )

    return run


def test_list(capsys):
    main(["list"])
    assert "dominant_teams " in capsys.readouterr().out


def test_ingest_and_resume(run):
    assert collect_sorted_tuples(run("ingest {DELIVERY} {WAREHOUSE} --only races")) == [
        ("races", "Success", 2)
    ]
    resumed_df = run("ingest {DELIVERY} {WAREHOUSE} --resume --only races drivers")
    assert collect_sorted_tuples(resumed_df, "table_name", "attempt") == [
        ("drivers", 2),
        ("races", 1),
    ]


def test_standings_and_rebuild(run):
    standings_df = run("standings {DELIVERY} {WAREHOUSE} --season 2019")
    assert collect_sorted_tuples(standings_df, "standing", "total_points") == [
        ("driver", 12.5),
        ("team", 12.5),
    ]
    assert run("rebuild {DELIVERY} {WAREHOUSE}").count() == 9


def test_standings_race_and_compact_require_only_warehouse_options(run):
    run("ingest {DELIVERY} {WAREHOUSE}")
    teams_df = run("standings {WAREHOUSE}").filter("standing = 'team'")
    assert collect_sorted_tuples(teams_df, "race_year", "total_points") == [
        (2019, 12.5),
        (2020, 12.5),
    ]
    assert collect_sorted_tuples(run("race 5000 {WAREHOUSE}"), "result_id") == [(3,)]
    assert collect_sorted_tuples(run("compact {WAREHOUSE}"), "count") == [(3,)]


def test_archive_and_query_delivery(run, tmp_path):
    run("archive {DELIVERY} --archive {folder}/archive")
    teams_df = run(
        "run dominant_teams --archive {folder}/archive --set min_races=2 {WAREHOUSE}"
    )
    assert collect_sorted_tuples(teams_df) == [("Red", 2, 20, 10.0)]
    assert (tmp_path / "house/presentation/calculated_race_results").exists()


def test_sql_and_dominance_discover_tables_from_previous_session(spark, run):
    run("standings {DELIVERY} {WAREHOUSE} --season 2020")
    # Simulate a new session by using a warehouse name that is not registered in the catalog.
    new_session_args = "{WAREHOUSE} --name later"
    teams_df = run(
        f"dominance team {new_session_args} --era 2019 2019 --era 2019 2020 --min-races 2"
    )
    assert collect_sorted_tuples(teams_df) == [(2019, 2020, "Red", 2, 20, 10.0)]
    assert collect_sorted_tuples(run(f"dominance driver {new_session_args}")) == []

    cross_layer_sql = """SELECT (SELECT count(*) FROM later_raw.lap_times) AS laps,
        (SELECT count(*) FROM later_processed.results) AS results, max(total_points) AS best
        FROM later_presentation.drivers_final_rank"""
    assert collect_sorted_tuples(
        run(f"sql '{cross_layer_sql}' {new_session_args} {{DELIVERY}} --save-as t")
    ) == [(3, 4, 12.5)]
    assert collect_sorted_tuples(
        run("sql 'SELECT laps FROM cli_presentation.t' {WAREHOUSE}")
    ) == [(3,)]


def test_archive_extras_loads_updates_raw_files_and_employees(spark, run, tmp_path):
    # The employee records and the malformed lap line are synthetic.
    header = "id,name,department,salary,last_updated"
    files = {
        "raw/2021-03-28/result_updates.json": '{"update_id": 1, "resultId": 1, "position": 2}',
        "raw/2021-03-28/lap_times/late.csv": "1,1,two,1,1:30.000,90000\n",
        "raw/notes.txt": "not part of any delivery",
        "staff.csv": f",{header}\n0,1,Ada,IT,10,03/08/2024\n",
        "feed/2024-08-31/part.csv": f",{header}\n5,1,Ada,IT,20,2024-08-04\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    archive_args = "--archive {folder}/archive"
    run(f"archive {{DELIVERY}} {archive_args}")
    run(
        f"archive-extras {archive_args} --result-updates {{folder}}/raw --raw-files {{folder}}/raw "
        "--employees {folder}/staff.csv --employee-feed {folder}/feed"
    )

    raw_files = (
        spark.read.parquet(f"{tmp_path}/archive/raw_files.parquet")
        .orderBy("file_id")
        .collect()
    )
    assert [(row.file_name, row.content) for row in raw_files[:-2]] == sorted(
        FILES.items()
    )
    assert [row.dataset for row in raw_files[-2:]] == ["lap_times", "result_updates"]
    laps_df = run(f"run validate_lap_files {archive_args} {{WAREHOUSE}}")
    assert collect_sorted_tuples(laps_df, "status") == [
        ("bad_number",),
        ("missing_key",),
        ("ok",),
        ("ok",),
    ]
    changes_df = run(f"run result_change_log {archive_args} {{WAREHOUSE}}")
    assert collect_sorted_tuples(changes_df, "old_position", "new_position") == [(1, 2)]
    history_df = run(f"run employee_history {archive_args} {{WAREHOUSE}}")
    assert collect_sorted_tuples(history_df, "valid_from", "salary") == [
        (date(2024, 8, 3), 10),
        (date(2024, 8, 4), 20),
    ]


def test_superseded_folders_are_listed(run, capsys):
    for _ in range(2):
        run("ingest {DELIVERY} {WAREHOUSE} --only races")
    run("superseded {folder}/house/processed/races")
    (superseded_path,) = capsys.readouterr().out.splitlines()
    assert "races/table_version=1-" in superseded_path


def test_every_streaming_job_runs_on_delivered_files(spark, run, tmp_path):
    inbox_contents = {
        "lap_times": FILES["lap_times/part_1.csv"],
        "results": FILES["results.json"],
        "pit_stops": '{"raceId":1,"driverId":1,"lap":1,"time":"14:11:00","milliseconds":9}',
        "result_updates": '{"resultId": 1, "raceId": 1, "issued_at": "2021-03-22T06:02:13.620"}',
    }
    for dataset, text in inbox_contents.items():
        (tmp_path / "inbox" / dataset).mkdir(parents=True)
        (tmp_path / "inbox" / dataset / "first").write_text(text)
    run("archive {DELIVERY} --archive {folder}/archive")
    for job in deployment.JOBS:
        run(
            f"stream {job} --inbox {{folder}}/inbox --archive {{folder}}/archive {{WAREHOUSE}}"
        )

    assert spark.table("cli_processed.streamed_lap_times").count() == 2
    assert (
        spark.read.parquet(f"{tmp_path}/house/processed/distinct_results").count() == 4
    )
    table_dirs = (tmp_path / "house/presentation/live").iterdir()
    assert {
        path.name: VersionedTable(spark, str(path)).read().count()
        for path in table_dirs
    } == {
        "driver_standings": 3,
        "latest_results": 1,
        "correction_activity": 1,
        "correction_sessions": 1,
        "lap_stretches": 1,
        "timing_board": 1,
        "pit_lane_traffic": 1,
        "stops_and_laps": 2,
        "pit_laps": 1,
    }
