"""Championship standings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, lead, when

from pitwall.functions.nulls import all_not_null, select_non_null
from pitwall.functions.scoring import sum_points, wins
from pitwall.operators.joins import join_groups
from pitwall.operators.ranking import rank_overall, rank_within_group
from pitwall.plans.standings.results import distinct_results

# Standings are grouped by name, not id, so namesakes share a row and a driver has one row per team.
DRIVER_KEYS = ("race_year", "driver_name", "driver_nationality", "team_name")
TEAM_KEYS = ("race_year", "team_name")
POINTS_THEN_WINS = ("total_points", "wins")


def aggregate_totals(results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate points and wins per key. ``total_points`` is null if all points are null."""
    return results.groupBy(*keys).agg(
        F.sum("points").alias("total_points"), wins().alias("wins")
    )


def rank_by_season(season_totals: DataFrame) -> DataFrame:
    """Add each row's rank in its season, by points and then wins."""
    return rank_within_group(season_totals, ["race_year"], POINTS_THEN_WINS)


def standings(
    wide: DataFrame, keys: Sequence[str], season: int | None = None
) -> DataFrame:
    """Compute driver or team standings, grouped by ``keys``, for one season or all seasons."""
    return rank_by_season(aggregate_totals(_filter_by_season(wide, season), keys))


def build_leaderboard(wide: DataFrame, season: int | None = None) -> DataFrame:
    """Rank each season's drivers by points only, summed across their teams."""
    points = aggregate_totals(
        _filter_by_season(wide, season), ["driver_name", "race_year"]
    ).drop("wins")
    return rank_within_group(points, ["race_year"], ["total_points"])


def rank_drivers_all_time(results: DataFrame) -> DataFrame:
    """Rank driver ids across all seasons by career points, then wins."""
    entries = distinct_results(results, "driver_id", "position", "points")
    career_totals = aggregate_totals(
        entries.filter(all_not_null("driver_id")), ["driver_id"]
    )
    return rank_overall(career_totals, POINTS_THEN_WINS)


def compute_standings_by_round(results: DataFrame, races: DataFrame) -> DataFrame:
    """Compute driver standings after each round, forward-filling totals for absent drivers."""
    entries = distinct_results(results, "race_id", "driver_id", "position", "points")
    calendar = select_non_null(races, "race_id", "race_year", "round")
    round_totals = (
        entries.filter(all_not_null("driver_id"))
        .join(calendar, "race_id")
        .groupBy("race_year", "round", "driver_id")
        .agg(sum_points().alias("points"), wins().alias("round_wins"))
    )

    # Window partitions stay small: each driver has at most one row per round.
    season_window = Window.partitionBy("race_year", "driver_id").orderBy("round")
    running_totals = round_totals.select(
        "race_year",
        "driver_id",
        "points",
        col("round").alias("since"),
        lead("round").over(season_window).alias("until"),
        F.sum("points").over(season_window).alias("total_points"),
        F.sum("round_wins").over(season_window).alias("wins"),
    )

    # A running total is valid from its own round until the driver's next appearance.
    completed_races = (
        select_non_null(results, "race_id", "driver_id").select("race_id").distinct()
    )
    completed_rounds = calendar.join(completed_races, "race_id").groupBy("race_year")
    completed_rounds = completed_rounds.agg(collect_set("round").alias("held"))
    valid_rounds = F.filter(
        "held",
        lambda r: (r >= col("since")) & (col("until").isNull() | (r < col("until"))),
    )
    forward_filled = join_groups(
        running_totals, completed_rounds, ["race_year"]
    ).withColumn("round", explode(valid_rounds))
    round_points = when(col("round") == col("since"), col("points")).otherwise(0.0)
    round_standings = forward_filled.select(
        "race_year",
        "round",
        "driver_id",
        round_points.alias("round_points"),
        "total_points",
        "wins",
    )
    return rank_within_group(round_standings, ["race_year", "round"], POINTS_THEN_WINS)


def _filter_by_season(wide: DataFrame, season: int | None) -> DataFrame:
    return wide if season is None else wide.filter(col("race_year") == season)
