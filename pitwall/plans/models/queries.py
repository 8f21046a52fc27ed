"""Entry points for the models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from pitwall.functions.nulls import all_not_null
from pitwall.operators.ridge import fit_two_way_effects
from pitwall.plans.models import driver_types, lap_anomalies, race_pace, top_ten
from pitwall.plans.standings.results import distinct_results
from pitwall.sources.archive import Archive


def predict_top_ten(
    spark: SparkSession, data_dir: str, last_training_season: int = 2018
) -> DataFrame:
    """Return the top-ten probability and actual outcome for each entry in the held-out seasons."""
    archive = Archive(spark, data_dir)
    return top_ten.predict(archive.results, archive.races, last_training_season)


def predict_race_pace(
    spark: SparkSession, data_dir: str, last_training_season: int = 2018
) -> DataFrame:
    """Predict median race lap times in held-out seasons from qualifying, alongside the actuals."""
    archive = Archive(spark, data_dir)
    return race_pace.predict(
        archive.lap_times, archive.qualifying, archive.races, last_training_season
    )


def driver_and_team_effects(
    spark: SparkSession, data_dir: str, penalty: float = 20.0
) -> DataFrame:
    """Estimate where a driver would finish in an average car, and a team with an average driver.

    The ridge ``penalty`` shrinks estimates based on few finishes towards the mean, equivalent to
    adding that many average finishes.
    """
    results = Archive(spark, data_dir).results
    columns = ("driver_id", "constructor_id", "position")
    finishes = distinct_results(results.filter(all_not_null(*columns)), *columns)
    effects = fit_two_way_effects(finishes, *columns, penalty)
    return effects.select(
        when(col("factor") == "driver_id", "driver").otherwise("team").alias("kind"),
        col("level").alias("entity_id"),
        col("observations").alias("finishes"),
        col("adjusted").alias("adjusted_position"),
    )


def cluster_drivers(
    spark: SparkSession, data_dir: str, clusters: int = 4, min_starts: int = 10
) -> DataFrame:
    """Cluster drivers by career grid position, finish rate and race results."""
    career_features = driver_types.build_career_features(
        Archive(spark, data_dir).results, min_starts
    )
    return driver_types.with_cluster(career_features, clusters)


def detect_lap_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = 6.0
) -> DataFrame:
    """Detect timing faults and slow laps not explained by a pit stop or shared slowdown."""
    archive = Archive(spark, data_dir)
    return lap_anomalies.detect_anomalies(
        archive.lap_times,
        archive.pit_stops,
        archive.races,
        archive.race_heats,
        threshold,
    )


def detect_club_lap_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = 6.0
) -> DataFrame:
    """Detect timing faults and incidents in club races, which have no pit stops or calendar.

    Their circuits are unknown, so baselines are estimated per race.
    """
    archive = Archive(spark, data_dir)
    laps = archive.club_laps
    races = laps.selectExpr("race_id", "race_id AS circuit_id").distinct()
    return lap_anomalies.detect_anomalies(
        laps, laps.limit(0), races, archive.race_heats, threshold
    )
