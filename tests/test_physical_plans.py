"""Tests for the physical plan properties that jobs rely on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from pitwall.operators.joins import join_groups
from pitwall.operators.ranking import get_nth_highest_rows, get_nth_highest_values
from pitwall.operators.skew import HOT_KEY_ROWS_SETTING
from pitwall.plans.registry import get_entry_points
from pitwall.session import session_settings


@pytest.fixture
def plan_of(capsys):
    def plan_of(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return plan_of


@pytest.fixture
def plan(spark, messy_dir, plan_of):
    return lambda name: plan_of(get_entry_points()[name](spark, messy_dir))


@pytest.mark.parametrize(
    "name, pattern",
    [
        ("race_classification", r"PushedFilters: .*EqualTo\(name,Varnhelm Trophy\)"),
        ("read_dated_delivery", r"PushedFilters: .*EqualTo\(file_date,2021-04-04\)"),
        ("sliding_era_dominance", r"PushedFilters: .*LessThanOrEqual\(position,10\)"),
        ("sql_expression_report", r"PushedFilters: .*GreaterThan\(grid,0\)"),
        ("read_season_folders", r"PartitionFilters: .*race_year#\d+ >= 2011"),
        ("department_max_salary", r"ReadSchema: struct<department:string,salary:int>"),
        ("fastest_laps_per_race", r"rank\(.*, 3, Partial"),
    ],
)
def test_pushdown_and_pruning_are_applied(plan, name, pattern):
    assert re.search(pattern, plan(name))


@pytest.mark.parametrize(
    "name",
    [
        "all_time_driver_ranking",
        "dominant_teams_by_era",
        "employee_feed_triage",
        "namesake_drivers",
        "schema_drift_report",
        "sliding_era_dominance",
        "standings_progression",
        "stint_pace",
        "teammate_head_to_head",
        "undercut_outcomes",
    ],
)
def test_no_nested_loop_joins_or_python_udfs(plan, name):
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|InPandas|InArrow", plan(name)
    )


@pytest.mark.parametrize(
    "name",
    ["driver_rolling_form", "scoring_streaks", "gap_to_leader", "result_change_log"],
)
def test_groups_are_chunked_only_when_hot_keys_exist(spark, plan, name):
    chunk_partitioning_pattern = r"hashpartitioning\([^)]*_chunk"
    assert not re.search(chunk_partitioning_pattern, plan(name))
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: "30"}):
        assert re.search(chunk_partitioning_pattern, plan(name))


@pytest.mark.parametrize("name", ["stint_pace", "pit_strategy_outcomes"])
def test_pit_stops_are_not_collected_into_arrays(plan, name):
    assert "collect_" not in plan(name)


def test_nth_highest_limits_values_before_shuffle_and_selects_rows_without_shuffle(
    spark, plan_of
):
    df = spark.range(200_000).selectExpr("id", "id % 7 AS team", "id % 1000 AS pay")
    assert re.search(
        r"dense_rank\(.*, 2, Partial",
        plan_of(get_nth_highest_values(df, ["team"], "pay", 2)),
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert "hashpartitioning" not in plan_of(
            get_nth_highest_rows(df, ["team"], "pay", 2)
        )


def test_laps_are_shuffled_once_unless_race_driver_key_is_hot(spark, plan):
    exchange_pattern = r"\(\d+\) Exchange"
    assert len(re.findall(exchange_pattern, plan("lap_position_changes"))) == 1
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: "30"}):
        hot_key_plan = plan("lap_position_changes")
    # Lap rows are partitioned by lap, then by chunk. Only aggregates are partitioned by race and driver alone.
    last_partition_keys = re.findall(
        r"hashpartitioning\(.*, (\w+)#\w+, \d+\)", hot_key_plan
    )
    assert last_partition_keys == [
        "lap",
        "lap",
        "_chunk",
        "driver_id",
        "_chunk",
        "driver_id",
    ]


def test_join_groups_allows_aqe_skew_join(spark, plan_of):
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id) AS value"
    )
    with session_settings(spark, skew_join_settings):
        joined_df = join_groups(
            skewed_df, skewed_df.groupBy("key").agg(F.min("value")), ["key"]
        )
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in plan_of(joined_df)
