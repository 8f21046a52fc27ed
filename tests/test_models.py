"""Tests that check approximations and models against exact results or held-out data."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict

import numpy as np
import pytest

from pitwall.plans.careers.queries import approx_distinct_drivers
from pitwall.plans.laps.queries import approx_lap_percentiles
from pitwall.plans.models import queries
from tests.support import read_archive_rows, records, run_sql, collect_sorted_tuples


def distinct_results(data_dir: str) -> list[dict]:
    return list(
        {
            row["resultid"]: row for row in read_archive_rows(data_dir, "results")
        }.values()
    )


def get_season_by_race(data_dir: str) -> dict[int, int]:
    return {
        r["raceid"]: r["year"]
        for r in read_archive_rows(data_dir, "races")
        if r["year"] is not None
    }


def in_top_ten(result: dict) -> bool:
    return result["position"] is not None and result["position"] <= 10


def aggregate_by_circuit_and_season(
    data_dir: str, table: str, value_col: str, predicate: str
) -> dict:
    sql = f"""SELECT circuitid, year, list({value_col}) AS found FROM {table} JOIN races USING (raceid)
              WHERE {predicate} AND year IS NOT NULL AND circuitid IS NOT NULL GROUP BY ALL"""
    return {
        (r["circuitid"], r["year"]): r["found"]
        for r in run_sql(sql, data_dir).to_pylist()
    }


@pytest.fixture(params=["sample_dir", "messy_dir", "crowded"])
def sketched_dir(request, archive_of) -> str:
    """Provide each standard archive, plus one whose groups are too large for a sketch to be exact."""
    if request.param != "crowded":
        return request.getfixturevalue(request.param)
    rng = random.Random(5)
    laps = ((i % 3, 80_000 + int(rng.expovariate(1e-4))) for i in range(90_000))
    results = ((i, i % 3, rng.randrange(60_000)) for i in range(90_000))
    return archive_of(
        races=records(
            "raceid circuitid year", (0, 1, 2019), (1, 1, 2019), (2, 1, 2020)
        ),
        lap_times=records("raceid milliseconds", *laps),
        results=records("resultid raceid driverid", *results),
    )


def test_lap_percentile_rank_error_is_within_half_a_percent(spark, sketched_dir):
    groups = aggregate_by_circuit_and_season(
        sketched_dir, "lap_times", "milliseconds", "milliseconds > 0"
    )
    actual = collect_sorted_tuples(approx_lap_percentiles(spark, sketched_dir))
    assert [row[:3] for row in actual] == sorted(
        (*k, len(v)) for k, v in groups.items()
    )
    for circuit, year, n, *estimates in actual:
        lap_times = np.array(groups[circuit, year])
        assert estimates == sorted(estimates)
        for q, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in lap_times
            assert (lap_times < estimate).sum() <= (q + 0.005) * n + 1
            assert (lap_times <= estimate).sum() >= (q - 0.005) * n - 1


def test_approx_distinct_driver_counts_are_within_tolerance(spark, sketched_dir):
    groups = aggregate_by_circuit_and_season(
        sketched_dir, "results", "driverid", "driverid IS NOT NULL"
    )
    cumulative_drivers = defaultdict(set)
    expected = []
    for (circuit, year), drivers in sorted(groups.items()):
        cumulative_drivers[circuit].update(drivers)
        counts = (
            pytest.approx(len(ids), rel=0.05, abs=2)
            for ids in (set(drivers), cumulative_drivers[circuit])
        )
        expected.append((circuit, year, len(drivers), *counts))
    assert (
        collect_sorted_tuples(approx_distinct_drivers(spark, sketched_dir)) == expected
    )


def test_effects_match_closed_form_ridge_solution(spark, data_dir):
    finishes = [
        (("driver", row["driverid"]), ("team", row["constructorid"]), row["position"])
        for row in distinct_results(data_dir)
        if None not in (row["driverid"], row["constructorid"], row["position"])
    ]
    levels = sorted({level for finish in finishes for level in finish[:2]})
    level_index = {level: index for index, level in enumerate(levels)}
    design_matrix = np.zeros((len(finishes), len(levels)))
    for row, (driver, team, _) in enumerate(finishes):
        design_matrix[row, [level_index[driver], level_index[team]]] = 1
    positions = np.array([finish[2] for finish in finishes], dtype=float)
    normal_matrix = design_matrix.T @ design_matrix + 20 * np.eye(len(levels))
    expected = positions.mean() + np.linalg.solve(
        normal_matrix, design_matrix.T @ (positions - positions.mean())
    )

    assert collect_sorted_tuples(queries.driver_and_team_effects(spark, data_dir)) == [
        (*level, count, pytest.approx(value, abs=0.005))
        for level, count, value in zip(
            levels, design_matrix.sum(axis=0), expected, strict=True
        )
    ]


def test_clusters_are_compact_and_converged(spark, sample_dir):
    starts_by_driver = defaultdict(list)
    for row in distinct_results(sample_dir):
        if row["driverid"] is not None and (row["grid"] or 0) > 0:
            features = (row["grid"], row["position"] is not None, in_top_ten(row))
            starts_by_driver[row["driverid"]].append(features)
    expected_features = [
        (d, *np.mean(starts, axis=0))
        for d, starts in sorted(starts_by_driver.items())
        if len(starts) >= 10
    ]
    actual = np.array(collect_sorted_tuples(queries.cluster_drivers(spark, sample_dir)))
    np.testing.assert_allclose(actual[:, :4], expected_features)

    scaled_features = actual[:, 1:4] / actual[:, 1:4].std(axis=0)
    clusters = actual[:, 4].astype(int)
    centroids = np.array(
        [scaled_features[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    nearest_cluster = (
        ((scaled_features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert (nearest_cluster == clusters).mean() >= 0.95
    assert (
        (scaled_features - centroids[clusters]) ** 2
    ).sum() <= 0.45 * scaled_features.size
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])


@pytest.mark.parametrize(
    "grids, clusters", [((3, 3, 3), [0, 0, 0]), ((9, 3, 9), [1, 0, 1])]
)
def test_clustering_handles_fewer_distinct_feature_vectors_than_clusters(
    spark, archive_of, grids, clusters
):
    starts = [(3 * i + d, d, grid) for d, grid in enumerate(grids) for i in range(10)]
    archive_dir = archive_of(results=records("resultid driverid grid", *starts))
    assert [
        row[-1]
        for row in collect_sorted_tuples(queries.cluster_drivers(spark, archive_dir))
    ] == clusters


def test_top_ten_predictions_cover_holdout_set(spark, messy_dir):
    season_by_race = get_season_by_race(messy_dir)
    holdout = [
        row
        for row in distinct_results(messy_dir)
        if season_by_race.get(row["raceid"], 0) >= 2019
    ]
    predictions = collect_sorted_tuples(queries.predict_top_ten(spark, messy_dir))
    assert [row[:2] for row in predictions] == sorted(
        (r["resultid"], in_top_ten(r)) for r in holdout
    )
    assert all(0 <= probability <= 1 for _, _, probability in predictions)


def test_top_ten_predictions_beat_base_rate_without_leakage(
    spark, sample_dir, archive_of
):
    season_by_race = get_season_by_race(sample_dir)
    results = distinct_results(sample_dir)
    base_rate = np.mean(
        [
            in_top_ten(r)
            for r in results
            if season_by_race.get(r["raceid"], 9999) <= 2018
        ]
    )
    predictions = collect_sorted_tuples(queries.predict_top_ten(spark, sample_dir))
    _, labels, probabilities = np.array(predictions).T
    assert np.mean((probabilities - labels) ** 2) <= 0.85 * np.mean(
        (base_rate - labels) ** 2
    )

    races = read_archive_rows(sample_dir, "races")
    date_by_race = {race["raceid"]: race["date"] for race in races if race["date"]}
    cutoff_date = statistics.median_low(
        date for date in date_by_race.values() if date.year == 2020
    )
    dated_results = [
        (row, date_by_race[row["raceid"]])
        for row in results
        if row["raceid"] in date_by_race
    ]
    for row, date in dated_results:
        if date >= cutoff_date:
            row["position"] = 20 if in_top_ten(row) else 1
    perturbed_predictions_df = queries.predict_top_ten(
        spark, archive_of(results=results, races=races)
    )
    ids_through_cutoff = {
        row["resultid"] for row, date in dated_results if date <= cutoff_date
    }
    before, after = (
        {
            result_id: probability
            for result_id, _, probability in rows
            if result_id in ids_through_cutoff
        }
        for rows in (predictions, collect_sorted_tuples(perturbed_predictions_df))
    )
    assert after == pytest.approx(before)


def load_pace_examples(data_dir: str, year_condition: str) -> list[tuple]:
    sql = f"""SELECT raceid, driverid, median(ms::DOUBLE)
              FROM (SELECT raceid, driverid, lap, min(milliseconds) AS ms FROM lap_times
                    WHERE milliseconds > 0 AND lap IS NOT NULL GROUP BY ALL)
              SEMI JOIN qualifying USING (raceid, driverid) JOIN races USING (raceid)
              WHERE year {year_condition} GROUP BY ALL ORDER BY ALL"""
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def test_pace_predictions_cover_holdout_set(spark, data_dir):
    predictions = collect_sorted_tuples(queries.predict_race_pace(spark, data_dir))
    assert [row[:3] for row in predictions] == load_pace_examples(data_dir, ">= 2019")
    assert all(row[3] > 0 for row in predictions)


def test_pace_predictions_beat_mean_baseline_without_leakage(
    spark, sample_dir, archive_of
):
    train_mean = np.mean(
        [example[2] for example in load_pace_examples(sample_dir, "<= 2018")]
    )
    *_, actual, predictions = np.array(
        collect_sorted_tuples(queries.predict_race_pace(spark, sample_dir))
    ).T
    assert (
        np.abs(predictions - actual).mean() <= 0.5 * np.abs(train_mean - actual).mean()
    )

    season_by_race = get_season_by_race(sample_dir)
    tables = {
        name: read_archive_rows(sample_dir, name)
        for name in ("lap_times", "qualifying", "races")
    }
    for lap in tables["lap_times"]:
        if season_by_race.get(lap["raceid"], 0) >= 2019 and lap["milliseconds"]:
            lap["milliseconds"] *= 2
    perturbed_predictions = np.array(
        collect_sorted_tuples(queries.predict_race_pace(spark, archive_of(**tables)))
    )
    np.testing.assert_allclose(perturbed_predictions[:, 3], predictions)


def test_detects_injected_anomalies_and_ignores_explained_slow_laps(spark, archive_of):
    rng = random.Random(3)
    lap_times = {
        (race, driver, lap): 60_000 * race
        + 200 * driver
        - 30 * lap
        + rng.randint(-400, 400)
        for race in (1, 2)
        for driver in range(1, 21)
        for lap in range(1, 41)
    }
    # Most drivers pit on the same lap in race 1; the pit stop in race 2 was not recorded.
    pit_stops = [(1, driver, 15) for driver in range(1, 14)]
    safety_car_laps = [(1, driver, 20) for driver in range(1, 21)]
    neutralised_heat_laps = [(1, driver, 30) for driver in range(1, 8)]
    for lap in [*pit_stops, (2, 4, 15), *safety_car_laps, *neutralised_heat_laps]:
        lap_times[lap] += 22_000
    lap_times[1, 3, 5] += 22_000
    lap_times[2, 3, 5] += 70_000
    lap_times[1, 4, 6] -= 15_000
    lap_times[1, 5, 7] = 0
    readings = [(*lap, time) for lap, time in lap_times.items()]
    readings += [readings[0], (1, 6, 8, lap_times[1, 6, 8] + 100), (None, 1, 1, 5)]

    archive_dir = archive_of(
        races=records("raceid circuitid", (1, 1), (2, 2)),
        lap_times=records("raceid driverid lap milliseconds", *readings),
        pit_stops=records("raceid driverid lap", *pit_stops, (1, 1, 99)),
    )
    anomalies_df = queries.detect_lap_anomalies(spark, archive_dir)
    assert collect_sorted_tuples(
        anomalies_df, "race_id", "driver_id", "lap", "kind", "reason"
    ) == [
        (1, 3, 5, "incident", "time_lost"),
        (1, 4, 6, "timing_fault", "too_fast"),
        (1, 5, 7, "timing_fault", "no_time"),
        (1, 6, 8, "timing_fault", "conflicting_readings"),
        (2, 3, 5, "incident", "time_lost"),
    ]


def test_detects_incidents_across_race_sizes_and_ignores_duplicates(spark, archive_of):
    rng = random.Random(4)
    readings = []
    injected_by_car_count = defaultdict(set)
    car_count_by_race = {
        **dict.fromkeys(range(40), 3),
        **dict.fromkeys(range(40, 50), 20),
        50: 2000,
        51: 1,
    }
    for race, car_count in car_count_by_race.items():
        for driver in range(car_count):
            baseline_ms = rng.randint(88_000, 94_000) * (1.3 if driver == 2 else 1)
            for lap in range(1, 41):
                lap_ms = baseline_ms - 30 * lap + rng.randint(-400, 400)
                if (
                    lap == 20
                    and car_count > 1
                    or lap == 30
                    and car_count >= 20
                    and driver < car_count * 0.35
                ):
                    lap_ms += 22_000
                elif rng.random() < 0.01 or car_count == 1 and lap == 7:
                    lap_ms += 22_000 if driver % 2 else rng.randint(6_000, 60_000)
                    injected_by_car_count[car_count].add((race, driver, lap))
                readings.append((race, driver, lap, int(lap_ms)))

    def detect_anomalies(rows: list[tuple]) -> list[tuple]:
        archive_dir = archive_of(
            club_laps=records("raceid driverid lap milliseconds", *rows)
        )
        return collect_sorted_tuples(
            queries.detect_club_lap_anomalies(spark, archive_dir)
        )

    anomalies = detect_anomalies(readings)
    flagged_laps = {row[:3] for row in anomalies}
    assert (
        all(
            len(injected & flagged_laps) >= 0.95 * len(injected)
            for injected in injected_by_car_count.values()
        )
        and len(injected_by_car_count) == 4
    )
    assert flagged_laps <= set().union(*injected_by_car_count.values())
    assert detect_anomalies(readings + readings[::7] * 4) == anomalies


def test_safety_car_laps_are_identified_per_heat(spark, archive_of):
    rng = random.Random(5)
    lap_times = {
        (1, driver, lap): 90_000
        + rng.randint(-400, 400)
        + 22_000 * (driver // 4 % 20 == lap)
        for driver in range(800)
        for lap in range(20)
    }
    lap_times[1, 9, 15] += 22_000
    archive_dir = archive_of(
        lap_times=records(
            "raceid driverid lap milliseconds", *((*k, v) for k, v in lap_times.items())
        ),
        race_heats=records(
            "raceid driverid heatid", *((1, n, n // 4) for n in range(800))
        ),
    )
    anomalies_df = queries.detect_lap_anomalies(spark, archive_dir)
    assert collect_sorted_tuples(anomalies_df, "driver_id", "lap", "kind") == [
        (9, 15, "incident")
    ]
