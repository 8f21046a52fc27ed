"""Pit stop analysis: stints, undercuts, strategies and crew rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    regr_slope,
    sequence,
    try_add,
    try_subtract,
    when,
)

from pitwall.functions.nulls import all_not_null, select_non_null
from pitwall.functions.scoring import wins
from pitwall.operators.joins import join_groups, prefilter_by_keys, union_by_name
from pitwall.operators.quantiles import median_by_group
from pitwall.operators.ranking import rank_within_group
from pitwall.operators.sequences import with_preceding_sums
from pitwall.plans.laps.timing import DRIVER_RACE_KEY, LAP_KEY, partition_by_driver_race
from pitwall.plans.laps.trace import get_lap_positions
from pitwall.plans.standings.results import distinct_results
from pitwall.session import materialize


def get_pit_stop_laps(pit_stops: DataFrame) -> DataFrame:
    """Return one row per race, driver and lap with a pit stop."""
    return select_non_null(pit_stops, *LAP_KEY).distinct()


def compute_stints(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Compute pace and lap time trend per stint, for races with pit stop data.

    The standing-start lap and pit stop laps are excluded because they do not reflect race pace.
    """
    lap = col("lap")
    races_with_stops = pit_stops.select("race_id").distinct()
    valid_lap_times = lap_times.filter(col("milliseconds") > 0)
    event_dfs = [
        valid_lap_times.selectExpr(*LAP_KEY, "milliseconds", "0 AS stopped"),
        pit_stops.selectExpr(*LAP_KEY, "1 AS stopped"),
    ]
    events, lap_ordering = partition_by_driver_race(union_by_name(event_dfs))
    laps = events.groupBy(*LAP_KEY).agg(
        F.min("milliseconds").alias("milliseconds"), F.max("stopped").alias("stopped")
    )
    return (
        with_preceding_sums(laps, lap_ordering, {"stops_before": col("stopped")})
        .filter("stopped = 0 AND lap != 1")
        .groupBy(*DRIVER_RACE_KEY, (col("stops_before") + 1).cast("int").alias("stint"))
        .agg(
            F.min(lap).alias("first_lap"),
            F.max(lap).alias("last_lap"),
            count("*").alias("laps"),
            F.min("milliseconds").alias("best_ms"),
            avg("milliseconds").alias("mean_ms"),
            regr_slope("milliseconds", lap).alias("slope_ms"),
        )
        .transform(join_groups, races_with_stops, ["race_id"], "inner")
    )


def find_undercuts(
    pit_stops: DataFrame, lap_times: DataFrame, within_laps: int
) -> DataFrame:
    """Find stops made up to ``within_laps`` before the car ahead stopped, and their outcomes.

    The rival is the sole driver one position ahead on the lap before the stop. The two drivers'
    positions are compared on the lap after the rival's stop.
    """
    attempts = materialize(_find_undercut_attempts(pit_stops, lap_times, within_laps))
    # Explode each attempt into one row per car so that a single join looks up both positions.
    cars = attempts.selectExpr(
        "*",
        "explode(array(driver_id, rival_id)) AS car",
        "try_add(rival_lap, 1) AS lap",
    )
    lap_positions = lap_times.selectExpr(
        "race_id", "driver_id AS car", "lap", "position"
    )
    join_keys = ["race_id", "car", "lap"]
    car_positions = cars.join(
        prefilter_by_keys(lap_positions, cars.select(*join_keys)), join_keys, "left"
    )

    def get_position(id_column: str) -> Column:
        return F.min(when(col("car") == col(id_column), col("position")))

    passed_rival = get_position("driver_id") < get_position("rival_id")
    outcome = (
        when(passed_rival, "passed").when(~passed_rival, "behind").otherwise("unknown")
    )
    return (
        car_positions.groupBy(*attempts.columns)
        .agg(outcome.alias("outcome"))
        .withColumnRenamed("stop_lap", "lap")
    )


def summarize_pit_strategies(
    pit_stops: DataFrame, results: DataFrame, races: DataFrame
) -> DataFrame:
    """Aggregate classified finishers' wins and positions gained by circuit and number of stops.

    Only races with pit stop data are included; for other races, missing rows do not imply no stops.
    """
    races_with_stops = select_non_null(races, "race_id", "circuit_id").join(
        pit_stops.select("race_id").distinct(), "race_id"
    )
    finishers = results.filter(
        (col("grid") > 0) & all_not_null("driver_id", "position")
    )
    stop_count = coalesce(col("count").cast("int"), lit(0))
    return (
        distinct_results(finishers, *DRIVER_RACE_KEY, "grid", "position")
        .join(
            get_pit_stop_laps(pit_stops).groupBy(*DRIVER_RACE_KEY).count(),
            DRIVER_RACE_KEY,
            "left",
        )
        .transform(join_groups, races_with_stops, ["race_id"], "inner")
        .groupBy("circuit_id", stop_count.alias("stops"))
        .agg(
            count("*").alias("finishers"),
            wins().alias("wins"),
            avg(col("grid").cast("bigint") - col("position")).alias(
                "mean_places_gained"
            ),
        )
    )


def rank_pit_crews(
    pit_stops: DataFrame, results: DataFrame, races: DataFrame
) -> DataFrame:
    """Rank teams per season by median stop time, which is robust to outliers from long repairs."""
    stop_key = [*DRIVER_RACE_KEY, "stop"]
    stops = (
        pit_stops.filter(col("milliseconds") > 0)
        .filter(all_not_null(*stop_key))
        .groupBy(*stop_key)
        .agg(F.min("milliseconds").alias("milliseconds"))
    )
    teams = (
        results.filter(all_not_null("constructor_id"))
        .groupBy(*DRIVER_RACE_KEY)
        .agg(F.min("constructor_id").alias("constructor_id"))
    )
    seasons = select_non_null(races, "race_id", "race_year")
    team_stops = stops.join(teams, DRIVER_RACE_KEY).join(seasons, "race_id")
    crew_stats = median_by_group(
        team_stops, ["race_year", "constructor_id"], "milliseconds"
    )
    crew_stats = crew_stats.withColumnsRenamed(
        {"count": "stops", "least": "best_ms", "median": "median_ms"}
    )
    return rank_within_group(crew_stats, ["race_year"], ["median_ms"], descending=False)


def _find_undercut_attempts(
    pit_stops: DataFrame, lap_times: DataFrame, within_laps: int
) -> DataFrame:
    stops = get_pit_stop_laps(pit_stops)
    # ``lap`` is the lap to look up. Offsetting the join key on the stops side avoids reshuffling
    # the much larger positions DataFrame.
    pre_stop_laps = stops.selectExpr(
        *DRIVER_RACE_KEY, "lap AS stop_lap", "try_subtract(lap, 1) AS lap"
    )
    lookup_keys = pit_stops.select("race_id", try_subtract("lap", lit(1)).alias("lap"))
    positions = get_lap_positions(prefilter_by_keys(lap_times, lookup_keys))
    unique_positions = (
        positions.groupBy("race_id", "lap", "position")
        .agg(F.min("driver_id").alias("rival_id"), count("*").alias("holders"))
        .filter(col("holders") == 1)
    )
    attempt_key = [*DRIVER_RACE_KEY, "stop_lap", "rival_id"]
    rival_stop_key = ["race_id", "rival_id", "rival_lap"]
    return (
        pre_stop_laps.join(positions, LAP_KEY)
        .withColumn("position", try_subtract("position", lit(1)))
        .join(unique_positions, ["race_id", "lap", "position"])
        .withColumn("delay", explode(sequence(lit(0), lit(within_laps))))
        .withColumn("rival_lap", try_add("stop_lap", "delay"))
        .join(stops.toDF(*rival_stop_key), rival_stop_key)
        .groupBy(*attempt_key)
        .agg(F.min("rival_lap").alias("rival_lap"))
        .filter("rival_lap > stop_lap")
    )
