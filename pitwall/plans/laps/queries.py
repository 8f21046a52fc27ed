"""Entry points for lap, pit-stop and qualifying analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.plans.laps import pit_lane, timing, trace
from pitwall.sources.archive import Archive


def qualifying_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse qualifying times and return each entry's gap to pole."""
    return timing.compute_gaps_to_pole(Archive(spark, data_dir).qualifying)


def fastest_laps_per_race(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Return the fastest laps of each race across all drivers."""
    return timing.get_fastest_laps(Archive(spark, data_dir).lap_times, places)


def circuit_lap_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each circuit's lap record."""
    archive = Archive(spark, data_dir)
    return timing.compute_lap_records(archive.lap_times, archive.races)


def race_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each driver's median lap and consistency in a race with the whole field."""
    return timing.compare_pace_to_field(Archive(spark, data_dir).lap_times)


def approx_lap_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th, 90th and 99th percentile lap times per circuit and season."""
    archive = Archive(spark, data_dir)
    return timing.estimate_lap_percentiles(archive.lap_times, archive.races)


def lap_position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count laps led and positions gained and lost per driver and race."""
    return trace.compute_position_changes(Archive(spark, data_dir).lap_times)


def gap_to_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the elapsed time and the gaps to the leader and the car ahead for every lap."""
    return trace.build_race_trace(Archive(spark, data_dir).lap_times)


def stint_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's pace and lap time degradation per stint."""
    archive = Archive(spark, data_dir)
    return pit_lane.compute_stints(archive.lap_times, archive.pit_stops)


def undercut_outcomes(
    spark: SparkSession, data_dir: str, within_laps: int = 5
) -> DataFrame:
    """Find stops made shortly before the car ahead pitted, and whether they gained the position."""
    archive = Archive(spark, data_dir)
    return pit_lane.find_undercuts(archive.pit_stops, archive.lap_times, within_laps)


def pit_strategy_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize positions gained by circuit and number of pit stops."""
    archive = Archive(spark, data_dir)
    return pit_lane.summarize_pit_strategies(
        archive.pit_stops, archive.results, archive.races
    )


def pit_crew_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each season's teams by the median time of their pit stops."""
    archive = Archive(spark, data_dir)
    return pit_lane.rank_pit_crews(archive.pit_stops, archive.results, archive.races)
