"""Tests for standings and dominance queries on a dataset small enough to verify by hand."""

from __future__ import annotations

import pytest

from pitwall.plans.standings import queries
from tests.support import records, collect_sorted_tuples, write_archive

A, B, C, D, UNKNOWN = range(1, 6)
RED, BLUE = 1, 2


@pytest.fixture(scope="module")
def season(tmp_path_factory):
    return write_archive(
        tmp_path_factory.mktemp("season"),
        circuits=[{"circuitid": 1}],
        races=records(
            "raceid year circuitid name",
            (1, 2020, 1, "Opener"),
            (2, 2020, 1, "Finale"),
            (3, 2011, 1, "Opener"),
            (4, 2020, UNKNOWN, "Nowhere"),
        ),
        constructors=records("constructorid name", (RED, "Red"), (BLUE, "Blue")),
        drivers=[
            {"driverid": driver_id, "name": {"forename": letter, "surname": letter}}
            for driver_id, letter in enumerate("ABCD", 1)
        ],
        results=records(
            "resultid raceid driverid constructorid position points",
            (1, 1, A, RED, 1, 10),
            (2, 1, B, BLUE, 2, 5),
            (3, 1, C, BLUE, 10, 0.5),
            (4, 1, D, RED, 11, None),
            (5, 2, A, RED, None, 0),
            (6, 2, B, BLUE, 2, 5),
            (7, 2, C, RED, 10, 0.5),
            (8, 3, B, BLUE, 1, 10),
            (9, 4, D, RED, 1, 10),
            (10, 1, UNKNOWN, RED, 3, 4),
        ),
    )


def collect_tuples(df, *columns):
    return [tuple(row[column] for column in columns) for row in df.collect()]


def test_leaderboard_sums_points_across_teams_and_ignores_wins(spark, season):
    leaderboard_df = queries.season_leaderboard(spark, season, 2020)
    assert collect_sorted_tuples(
        leaderboard_df, "driver_name", "total_points", "rank"
    ) == [
        ("A A", 10, 1),
        ("B B", 10, 1),
        ("C C", 1, 3),
        ("D D", None, 4),
    ]


def test_driver_standings_group_by_team_and_break_ties_by_wins(spark, season):
    standings_df = queries.driver_standings(spark, season, 2020)
    assert collect_sorted_tuples(
        standings_df, "driver_name", "team_name", "total_points", "wins", "rank"
    ) == [
        ("A A", "Red", 10, 1, 1),
        ("B B", "Blue", 10, 0, 2),
        ("C C", "Blue", 0.5, 0, 3),
        ("C C", "Red", 0.5, 0, 3),
        ("D D", "Red", None, 0, 5),
    ]


def test_rerun_overwrites_constructor_standings(spark, season, warehouse):
    queries.constructor_standings(spark, season, warehouse=warehouse)
    queries.constructor_standings(spark, season, 2020, warehouse)
    stored_df = spark.read.parquet(
        warehouse.presentation.path("constructor_final_rank")
    )
    assert collect_sorted_tuples(stored_df) == [
        (2020, "Blue", 10.5, 0, 2),
        (2020, "Red", 10.5, 1, 1),
    ]


def test_calculated_race_results_include_races_with_unknown_circuit(
    spark, season, warehouse
):
    for _ in range(2):
        queries.calculated_race_results(spark, season, warehouse)
    stored_df = spark.table(warehouse.presentation.table("calculated_race_results"))
    assert [
        points for (points,) in collect_sorted_tuples(stored_df, "calculated_points")
    ] == [1, 1, 9, 9, 10, 10, 10]


def test_dominant_drivers_are_sorted_by_avg_points_descending(spark, season):
    dominant_df = queries.dominant_drivers(spark, season, min_races=2)
    assert collect_tuples(dominant_df, *dominant_df.columns) == [
        ("B B", 3, 28, 28 / 3),
        ("C C", 2, 2, 1.0),
    ]


def test_boundary_season_counts_in_both_eras(spark, season):
    dominant_df = queries.dominant_teams_by_era(spark, season, min_races=1)
    assert collect_tuples(
        dominant_df, "era_start", "team_name", "total_races", "avg_points"
    ) == [
        (2001, "Blue", 1, 10.0),
        (2011, "Blue", 4, 7.25),
        (2011, "Red", 3, 7.0),
    ]


def test_race_classification_sorts_by_points_nulls_last_with_single_created_date(
    spark, season
):
    rows = queries.race_classification(spark, season, "Opener", [2020]).collect()
    assert [row.points for row in rows] == [10, 5, 0.5, None]
    assert len({row.created_date for row in rows} - {None}) == 1


def test_sql_expression_report_applies_filter_and_derives_columns(spark, season):
    column_exprs = {
        "result_id": "result_id",
        "doubled": "points * 2",
        "big": "doubled > 15",
    }
    report_df = queries.sql_expression_report(
        spark, season, "position BETWEEN 3 AND 10", column_exprs
    )
    assert collect_sorted_tuples(report_df) == [
        (3, 1.0, False),
        (7, 1.0, False),
        (10, 8.0, False),
    ]
