"""Tests that lap jobs scale task count with input size, regardless of session partition count."""

from __future__ import annotations

import re

import pytest

from pitwall.operators.sizing import TASK_ROWS_SETTING
from pitwall.operators.skew import HOT_KEY_ROWS_SETTING
from pitwall.plans.laps import pit_lane, timing, trace
from pitwall.plans.models import lap_anomalies, race_pace
from pitwall.session import session_settings


@pytest.fixture
def laps(spark):
    """Yield laps for six races of ten drivers, sized to require twenty tasks."""
    with session_settings(spark, {TASK_ROWS_SETTING: "60"}):
        yield spark.range(1200, numPartitions=1).selectExpr(
            "id div 200 AS race_id",
            "id div 20 % 10 AS driver_id",
            "int(id % 20 + 1) AS lap",
            "int(id % 7 + 1) AS position",
            "int(90000 + id * 37 % 500) AS milliseconds",
        )


@pytest.fixture
def with_hot_driver(spark, laps):
    """Yield the same laps with a hot key: every lap of the first race belongs to one driver."""
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: "100"}):
        driver_id_expr = "if(race_id = 0, 0, driver_id) AS driver_id"
        yield laps.selectExpr(
            "race_id", driver_id_expr, "lap", "position", "milliseconds"
        )


@pytest.fixture
def sized_shuffles(spark, capsys):
    """Return a helper that extracts the keys of shuffles with the expected partition count."""

    def get_shuffle_keys(df, min_partitions: int = 20) -> set[str]:
        capsys.readouterr()
        df.explain("formatted")
        num_partitions = max(min_partitions, spark.sparkContext.defaultParallelism)
        matches = re.findall(
            rf"hashpartitioning\((.*), {num_partitions}\)", capsys.readouterr().out
        )
        return {re.sub(r"#\w+", "", keys) for keys in matches}

    return get_shuffle_keys


@pytest.mark.parametrize(
    "hot_rows, field", [(999, "race_id, lap"), (100, "race_id, lap, _chunk")]
)
def test_race_trace(spark, laps, sized_shuffles, hot_rows, field):
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: str(hot_rows)}):
        assert sized_shuffles(trace.build_race_trace(laps)) == {
            "race_id, driver_id",
            field,
        }


def test_pace_against_field(laps, sized_shuffles):
    expected = {"race_id, driver_id", "race_id, milliseconds", "race_id"}
    assert sized_shuffles(timing.compare_pace_to_field(laps)) == expected


def test_stints(laps, sized_shuffles):
    stints_df = pit_lane.compute_stints(laps.filter("lap != 9"), laps.filter("lap = 9"))
    assert "race_id, driver_id" in sized_shuffles(stints_df)


def test_stints_with_hot_key(with_hot_driver, sized_shuffles):
    stints_df = pit_lane.compute_stints(
        with_hot_driver, with_hot_driver.filter("lap = 9")
    )
    assert sized_shuffles(stints_df, 21) == {
        "race_id, driver_id, lap",
        "race_id, driver_id, _chunk",
    }


def test_position_changes(laps, sized_shuffles):
    assert sized_shuffles(trace.compute_position_changes(laps)) == {
        "race_id, driver_id"
    }


def test_expected_lap_times_shuffle_once_and_match_hot_key_path(
    spark, laps, sized_shuffles
):
    entry_filter = "driver_id <= 2 * race_id AND (driver_id != 1 OR lap < 3)"
    input_df = laps.filter(entry_filter).selectExpr(
        "*", "if(driver_id < 2, 1L, NULL) AS heat_id", "lap = driver_id AS pit_stop"
    )
    baseline_df = lap_anomalies._with_expected_times(input_df)
    assert input_df.count() == 610 and sized_shuffles(
        baseline_df, min_partitions=11
    ) == {"race_id, heat_id"}
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: "21"}):
        hot_key_df = lap_anomalies._with_expected_times(input_df)
    assert (
        baseline_df.sort(*timing.LAP_KEY).collect()
        == hot_key_df.sort(*timing.LAP_KEY).collect()
    )


def test_position_changes_with_hot_key(with_hot_driver, sized_shuffles):
    changes_df = trace.compute_position_changes(with_hot_driver)
    assert sized_shuffles(changes_df) == {
        "race_id, driver_id, lap",
        "race_id, driver_id, _chunk",
    }


def test_race_pace_training_examples(spark, laps, sized_shuffles, monkeypatch):
    shuffle_keys = set()
    original_materialize_with = race_pace.materialize_with

    def materialize_spy(df, **aggregates):
        shuffle_keys.update(sized_shuffles(df))
        return original_materialize_with(df, **aggregates)

    monkeypatch.setattr(race_pace, "materialize_with", materialize_spy)
    qualifying_exprs = (f"'1:29.000' AS q{number}" for number in (1, 2, 3))
    qualifying_df = laps.filter("lap = 1").selectExpr(
        "race_id", "driver_id", *qualifying_exprs
    )
    races_df = spark.range(6).selectExpr(
        "id AS race_id", "id % 2 AS circuit_id", "2020 AS race_year"
    )
    assert race_pace.predict(laps, qualifying_df, races_df, 2018).count() == 60
    assert "race_id, driver_id" in shuffle_keys


def test_fastest_laps(laps, sized_shuffles):
    assert sized_shuffles(timing.get_fastest_laps(laps, 3)) == {"race_id, driver_id"}


def test_median_laps_with_hot_key(spark, with_hot_driver, sized_shuffles):
    hot_key_df = timing.compare_pace_to_field(with_hot_driver)
    assert {"race_id, driver_id, lap", "race_id, driver_id"} <= sized_shuffles(
        hot_key_df
    )
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: "999"}):
        baseline_df = timing.compare_pace_to_field(with_hot_driver)
    assert sorted(hot_key_df.collect()) == sorted(baseline_df.collect())
