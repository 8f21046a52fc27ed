"""Tests that each query with DuckDB reference SQL returns exactly the same rows as that SQL."""

from __future__ import annotations

import random

import pytest

from pitwall.operators.joins import BROADCAST_KEYS_SETTING
from pitwall.operators.skew import HOT_KEY_ROWS_SETTING
from pitwall.plans.registry import get_entry_points
from pitwall.plans.teammates.duels import LINE_UP_ROWS_SETTING
from pitwall.session import session_settings
from tests.support import assert_same_rows, records, run_sql, load_reference_sql

QUERIES = {
    name: query
    for name, query in get_entry_points().items()
    if load_reference_sql(query)
}

# These settings force small test data through the code paths used for large data.
LARGE_DATA_SETTINGS = {
    HOT_KEY_ROWS_SETTING: "30",
    BROADCAST_KEYS_SETTING: "0",
    LINE_UP_ROWS_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
SIZE_DEPENDENT_QUERIES = (
    "deduplicate_lap_times",
    "driver_rolling_form",
    "driver_team_spells",
    "gap_to_leader",
    "lap_position_changes",
    "race_pace",
    "refresh_standings_per_delivery",
    "replace_resent_races",
    "result_change_log",
    "scoring_streaks",
    "stint_pace",
    "teammate_head_to_head",
    "undercut_outcomes",
    "upsert_results",
)


def assert_query_matches_sql(spark, name: str, data_dir: str) -> None:
    expected = run_sql(load_reference_sql(QUERIES[name]), data_dir)
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_query_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_messy_data(spark, messy_dir, name):
    assert_query_matches_sql(spark, name, messy_dir)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_matches_sql_with_hot_keys_and_broadcast_disabled(spark, messy_dir, name):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        assert_query_matches_sql(spark, name, messy_dir)


@pytest.mark.parametrize(
    "name",
    [
        "gap_to_leader",
        "lap_position_changes",
        "race_pace",
        "stint_pace",
        "undercut_outcomes",
    ],
)
def test_matches_sql_when_race_driver_group_spans_multiple_chunks(
    spark, archive_of, name
):
    rng = random.Random(2)
    laps = [
        (1, driver, lap, rng.randint(1, 9), rng.randint(80_000, 90_000))
        for driver, num_laps in ((1, 12_000), (2, 50))
        for lap in range(-1, num_laps)
        if lap != 11_000
    ]
    laps += [(1, 3, lap, 0, 85_000) for lap in range(0, 12_000, 5)]
    pit_stops = [
        (1, driver, lap) for driver in (1, 3) for lap in range(driver, 12_000, 5)
    ]
    archive_dir = archive_of(
        lap_times=records("raceid driverid lap position milliseconds", *laps),
        pit_stops=records("raceid driverid lap", *pit_stops),
    )
    assert_query_matches_sql(spark, name, archive_dir)
