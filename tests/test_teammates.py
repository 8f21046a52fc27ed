"""Tests comparing the iterative teammate jobs with brute-force pairwise implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from pitwall.plans.teammates import queries
from pitwall.plans.teammates.duels import (
    compute_contest_outcomes,
    build_contests,
    entries,
)
from pitwall.plans.teammates.network import find_representative_drivers
from pitwall.sources.archive import Archive
from tests.support import (
    read_archive_rows,
    assert_same_rows,
    create_df,
    records,
    run_sql,
    load_reference_sql,
    collect_sorted_tuples,
    write_archive,
)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write a multi-season archive in which one team has large, overlapping lineups."""
    rng = random.Random(5)
    drivers = [None, -70, 2**40, *range(0, 600, 5)]
    results = [
        {
            "raceid": rng.randrange(8),
            "constructorid": rng.choice([0, rng.randrange(1, 40)]),
            "driverid": driver,
            "positionorder": rng.choice(
                [None, -3, *[(driver or 0) % 97 + rng.randrange(9)] * 9]
            ),
        }
        for driver in rng.choices(drivers, k=900)
    ]
    # Add one season with only duplicate rows for a single driver, and one with only ties.
    base_result = {"constructorid": 0, "driverid": 5, "positionorder": 1}
    results += [base_result | {"raceid": 8}] * 40
    results += [
        base_result | {"raceid": 10, "driverid": driver} for driver in range(40)
    ]
    return write_archive(
        tmp_path_factory.mktemp("crowded"),
        races=[{"raceid": race, "year": 2000 + race // 2} for race in range(1, 11)],
        results=[
            row | {"resultid": result_id} for result_id, row in enumerate(results)
        ],
    )


@pytest.fixture(params=["sample_dir", "messy_dir", "crowded_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def get_lineup_positions(
    data_dir: str, need_place: bool
) -> dict[tuple, dict[int, int]]:
    """Return each driver's best finishing position, keyed by race and team."""
    lineups = defaultdict(dict)
    for row in read_archive_rows(data_dir, "results"):
        ids = (row["raceid"], row["constructorid"], row["driverid"])
        position = row["positionorder"] if need_place else 0
        if None not in (*ids, position):
            positions = lineups[ids[:2]]
            positions[ids[2]] = min(position, positions.get(ids[2], position))
    return lineups


def duels(data_dir: str) -> list[tuple[int, int, int, float]]:
    """Return (race, driver, opponent, driver's score) for every ordered pair of teammates."""
    return [
        (
            race,
            a,
            b,
            0.5 if positions[a] == positions[b] else float(positions[a] < positions[b]),
        )
        for (race, _), positions in get_lineup_positions(
            data_dir, need_place=True
        ).items()
        for a, b in permutations(positions, 2)
    ]


def test_teammate_groups_match_connected_components(spark, data_dir):
    teammates = {
        row["driverid"]: set() for row in read_archive_rows(data_dir, "results")
    }
    teammates.pop(None, None)
    for drivers in get_lineup_positions(data_dir, need_place=False).values():
        for a, b in permutations(drivers, 2):
            teammates[a].add(b)

    expected = []
    for driver in sorted(teammates):
        component, frontier = set(), {driver}
        while frontier:
            component |= frontier
            frontier = (
                set().union(*(teammates[member] for member in frontier)) - component
            )
        expected.append(
            (driver, min(component), len(component), len(teammates[driver]))
        )
    assert collect_sorted_tuples(queries.teammate_groups(spark, data_dir)) == expected


def test_dominance_scores_match_reference_pagerank(spark, data_dir):
    defeats = Counter((a, b) for _, a, b, score in duels(data_dir) if score == 0)
    losses = Counter(loser for loser, _ in defeats.elements())
    wins = Counter(winner for _, winner in defeats.elements())
    drivers = sorted(losses | wins)
    scores = dict.fromkeys(drivers, 1 / len(drivers))
    for _ in range(20):
        dangling_mass = sum(scores[driver] for driver in drivers if not losses[driver])
        next_scores = dict.fromkeys(
            drivers, (0.15 + 0.85 * dangling_mass) / len(drivers)
        )
        for (loser, winner), weight in defeats.items():
            next_scores[winner] += 0.85 * scores[loser] * weight / losses[loser]
        scores = next_scores

    expected = [
        (d, wins[d], losses[d], pytest.approx(scores[d], rel=1e-9)) for d in drivers
    ]
    assert (
        collect_sorted_tuples(queries.teammate_dominance_scores(spark, data_dir))
        == expected
    )


def expected_ratings(data_dir: str) -> list:
    year_by_race = {
        race["raceid"]: race["year"] for race in read_archive_rows(data_dir, "races")
    }
    duels_by_year = defaultdict(list)
    for race, *duel in duels(data_dir):
        duels_by_year[year_by_race.get(race)].append(duel)
    duels_by_year.pop(None, None)

    ratings = defaultdict(lambda: 1500.0)
    expected = []
    for year in sorted(duels_by_year):
        residuals_by_driver = defaultdict(list)
        for a, b, score in duels_by_year[year]:
            residuals_by_driver[a].append(
                score - 1 / (1 + 10 ** ((ratings[b] - ratings[a]) / 400))
            )
        for driver, residuals in sorted(residuals_by_driver.items()):
            previous_rating = ratings[driver]
            ratings[driver] += 200 * sum(residuals) / len(residuals)
            expected.append(
                pytest.approx(
                    (year, driver, len(residuals), previous_rating, ratings[driver]),
                    1e-12,
                )
            )
    return expected


def test_season_ratings_are_exact_at_every_size(spark, data_dir, monkeypatch):
    monkeypatch.setattr("pitwall.plans.teammates.ratings.spread_on_grid", None)
    monkeypatch.setattr("pitwall.plans.teammates.ratings.RATINGS_PER_BLOCK", 8)
    assert collect_sorted_tuples(
        queries.driver_season_ratings(spark, data_dir)
    ) == expected_ratings(data_dir)


def test_grid_interpolated_season_ratings_match_reference(spark, crowded_dir):
    interpolated_df = queries.driver_season_ratings(
        spark, crowded_dir, grid_spacing=20.0
    )
    assert collect_sorted_tuples(interpolated_df) == expected_ratings(crowded_dir)


def test_drivers_with_identical_large_lineups_share_a_representative(spark, archive_of):
    result_rows = [
        (race, 1, 1000 * n) for n in range(20_000) for race in (1, 2) if n % 10 != race
    ]
    archive_dir = archive_of(
        results=records("raceid constructorid driverid", *result_rows)
    )
    representatives_df = (
        find_representative_drivers(Archive(spark, archive_dir).results)
        .select("stand_in")
        .distinct()
    )
    assert collect_sorted_tuples(representatives_df) == [(0,), (1000,), (2000,)]
    counts_df = queries.teammate_groups(spark, archive_dir).groupBy("teammates").count()
    assert collect_sorted_tuples(counts_df) == [(17_999, 4000), (19_999, 16_000)]


@pytest.mark.parametrize(
    "query, rows",
    [
        (queries.teammate_groups, [(7, 7, 1, 0)]),
        (queries.teammate_dominance_scores, []),
        (queries.driver_season_ratings, []),
    ],
)
def test_driver_without_teammates(spark, archive_of, query, rows):
    single_result = {
        "resultid": 1,
        "raceid": 1,
        "constructorid": 1,
        "driverid": 7,
        "positionorder": 1,
    }
    assert (
        collect_sorted_tuples(query(spark, archive_of(results=[single_result]))) == rows
    )


def test_entries_are_split_into_regular_and_large_lineups(spark, crowded_dir):
    regular_df, large_df = entries(Archive(spark, crowded_dir).results)
    assert regular_df.count() > 50 and large_df.count() > 50


def test_head_to_head_matches_reference_sql_for_multi_block_lineups(spark, crowded_dir):
    expected = run_sql(load_reference_sql(queries.teammate_head_to_head), crowded_dir)
    assert_same_rows(
        queries.teammate_head_to_head(spark, crowded_dir).toArrow(), expected
    )


def test_contests_count_each_non_tied_duel_once_without_row_explosion(spark):
    positions = [-(2**31), 2**31 - 1, 0, 0, *(i // 3 for i in range(1500))]
    schema = "race_id bigint, constructor_id bigint, driver_id bigint, place bigint"
    lineup_df = create_df(
        spark,
        schema,
        *((1, 1, driver, position) for driver, position in enumerate(positions)),
    )
    outcomes_df = compute_contest_outcomes(build_contests(lineup_df))
    assert outcomes_df.count() < 12 * len(positions)
    assert collect_sorted_tuples(
        outcomes_df.groupBy("driver_id").sum("won", "lost")
    ) == [
        (
            driver,
            sum(position < other for other in positions),
            sum(position > other for other in positions),
        )
        for driver, position in enumerate(positions)
    ]
