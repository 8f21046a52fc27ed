"""Entry points for careers and result summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.plans.careers import summaries, timeline
from pitwall.sources.archive import Archive


def driver_career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per driver with career starts, wins, podiums, poles, points and teams."""
    archive = Archive(spark, data_dir)
    return summaries.summarize_careers(archive.drivers, archive.results, archive.races)


def driver_rolling_form(
    spark: SparkSession, data_dir: str, recent_starts: int = 5
) -> DataFrame:
    """Return each driver's rolling average and cumulative career points before each start."""
    archive = Archive(spark, data_dir)
    return timeline.compute_rolling_form(archive.results, archive.races, recent_starts)


def scoring_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's longest and current streak of points-scoring starts."""
    archive = Archive(spark, data_dir)
    return timeline.streaks(archive.results, archive.races)


def driver_team_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's successive team tenures, including mid-season team changes."""
    archive = Archive(spark, data_dir)
    return timeline.compute_team_tenures(archive.results, archive.races)


def nationality_points_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate entries, drivers, wins and points by season and nationality, with all subtotals."""
    archive = Archive(spark, data_dir)
    return summaries.build_nationality_cube(
        archive.results, archive.races, archive.drivers
    )


def circuit_grid_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well grid position predicts finishing position at each circuit."""
    archive = Archive(spark, data_dir)
    return summaries.compute_grid_conversion(
        archive.results, archive.races, archive.circuits
    )


def team_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's retirement rate and most frequent retirement cause per season."""
    archive = Archive(spark, data_dir)
    return summaries.compute_team_reliability(archive.results, archive.races)


def approx_distinct_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct drivers at each circuit, per season and cumulatively."""
    archive = Archive(spark, data_dir)
    return summaries.estimate_drivers_per_circuit(archive.results, archive.races)
