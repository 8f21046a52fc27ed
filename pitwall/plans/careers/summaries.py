"""Results aggregated by driver, team, nationality and circuit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from pitwall.functions.nulls import all_not_null, select_non_null
from pitwall.functions.scoring import sum_points, wins
from pitwall.plans.standings.results import distinct_results

# The provider's statuses for a car that finished and one that was lapped; all others are causes
# of retirement.
RUNNING_STATUSES = (1, 2)

# 2**14 registers give a standard error of 0.8 percent; small groups are counted almost exactly.
SKETCH_PRECISION = 14


def summarize_careers(
    drivers: DataFrame, results: DataFrame, races: DataFrame
) -> DataFrame:
    """Return one row of career totals for each driver in ``drivers``.

    Results with no matching race count towards the totals, but not the first or last season.
    """
    entries = distinct_results(
        results, "race_id", "driver_id", "constructor_id", "grid", "position", "points"
    )
    metrics = {
        "starts": count("*"),
        "wins": wins(),
        "podiums": count_if(col("position").between(1, 3)),
        "poles": count_if(col("grid") == 1),
        "unclassified": count_if(col("position").isNull()),
        "total_points": sum_points(),
        "teams": count_distinct("constructor_id"),
    }
    careers = (
        entries.join(races.select("race_id", "race_year"), "race_id", "left")
        .groupBy("driver_id")
        .agg(
            *(metric.alias(name) for name, metric in metrics.items()),
            F.min("race_year").alias("first_season"),
            F.max("race_year").alias("last_season"),
        )
    )
    driver_names = drivers.select(
        "driver_id", col("full_name").alias("driver_name")
    ).distinct()
    zero_filled_metrics = {name: coalesce(name, lit(0)) for name in metrics}
    return driver_names.join(careers, "driver_id", "left").withColumns(
        zero_filled_metrics
    )


def build_nationality_cube(
    results: DataFrame, races: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Aggregate results by season and nationality, with subtotals for each and a grand total.

    A cube duplicates its input per grouping set, so results are pre-aggregated by driver and season.
    """
    driver_seasons = (
        distinct_results(results, "race_id", "driver_id", "position", "points")
        .join(races.select("race_id", "race_year"), "race_id")
        .groupBy("race_year", "driver_id")
        .agg(
            count("*").alias("entries"),
            wins().alias("wins"),
            sum_points().alias("points"),
        )
    )
    # Indexed by grouping_id, whose bits indicate which of the two columns are rolled up.
    levels = lit(["season_nationality", "season", "nationality", "all"])
    cube = (
        driver_seasons.join(
            drivers.select("driver_id", "nationality").distinct(), "driver_id"
        )
        .cube("race_year", "nationality")
        .agg(
            get(levels, grouping_id().cast("int")).alias("level"),
            F.sum("entries").alias("entries"),
            count_distinct("driver_id").alias("drivers"),
            F.sum("wins").alias("wins"),
            F.sum("points").alias("total_points"),
        )
    )
    return cube.select(
        "level",
        "race_year",
        "nationality",
        "entries",
        "drivers",
        "wins",
        "total_points",
    )


def compute_grid_conversion(
    results: DataFrame, races: DataFrame, circuits: DataFrame
) -> DataFrame:
    """Compare grid and finishing positions per circuit, excluding pit-lane starts."""
    grid, position = col("grid"), col("position")
    finisher_grid = when(position.isNotNull(), grid)
    has_variance = (F.min(finisher_grid) < F.max(finisher_grid)) & (
        F.min(position) < F.max(position)
    )
    # The built-in corr() fails under ANSI mode when either column is constant.
    correlation = try_divide(
        covar_pop(grid, position), stddev_pop(finisher_grid) * stddev_pop(position)
    )
    poles = count_if(grid == 1)
    pole_wins = count_if((grid == 1) & (position == 1))
    circuit_stats = (
        distinct_results(results.filter(grid > 0), "race_id", "grid", "position")
        .join(races.select("race_id", "circuit_id"), "race_id")
        .groupBy("circuit_id")
        .agg(
            count("*").alias("starts"),
            poles.alias("pole_starts"),
            pole_wins.alias("pole_wins"),
            try_divide(pole_wins, poles).alias("pole_win_rate"),
            (count(position) / count("*")).alias("finish_rate"),
            avg(F.abs(grid.cast("bigint") - position)).alias("mean_places_moved"),
            when(has_variance, correlation).alias("grid_correlation"),
        )
    )
    return circuits.selectExpr("circuit_id", "name AS circuit_name").join(
        circuit_stats, "circuit_id"
    )


def compute_team_reliability(results: DataFrame, races: DataFrame) -> DataFrame:
    """Compute the retirement count, rate and most frequent cause per team and season.

    Results with a null status are excluded. Ties between causes go to the smallest status id.
    """
    columns = ("race_id", "constructor_id", "status_id")
    status_counts = (
        distinct_results(results.filter(all_not_null(*columns)), *columns)
        .join(select_non_null(races, "race_id", "race_year"), "race_id")
        .groupBy("race_year", "constructor_id", "status_id")
        .count()
    )
    is_retired = ~col("status_id").isin(*RUNNING_STATUSES)
    car_count = col("count")
    retirements = F.sum(when(is_retired, car_count).otherwise(0))
    return status_counts.groupBy("race_year", "constructor_id").agg(
        F.sum(car_count).alias("starts"),
        retirements.alias("retirements"),
        (retirements / F.sum(car_count)).alias("retirement_rate"),
        F.min(when(is_retired, struct(-car_count, "status_id"))).status_id.alias(
            "main_cause"
        ),
    )


def estimate_drivers_per_circuit(results: DataFrame, races: DataFrame) -> DataFrame:
    """Estimate the number of distinct drivers at each circuit, per season and cumulatively.

    Each race is aggregated map-side into a HyperLogLog sketch, so only bounded-size sketches are
    shuffled, joined and merged.
    """
    sketch = hll_sketch_agg("driver_id", SKETCH_PRECISION)
    season_sketches = (
        results.filter(all_not_null("driver_id"))
        .groupBy("race_id")
        .agg(count("*").alias("entries"), sketch.alias("sketch"))
        .join(select_non_null(races, "race_id", "circuit_id", "race_year"), "race_id")
        .groupBy("circuit_id", "race_year")
        .agg(F.sum("entries").alias("entries"), hll_union_agg("sketch").alias("sketch"))
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("circuit_id").orderBy("race_year")
    )
    return season_sketches.select(
        "circuit_id",
        "race_year",
        "entries",
        hll_sketch_estimate("sketch").alias("season_drivers"),
        hll_sketch_estimate(cumulative_sketch).alias("drivers_to_date"),
    )
