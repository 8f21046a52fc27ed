"""Entry points for comparisons between teammates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.plans.teammates import duels, network, ratings
from pitwall.sources.archive import Archive


def teammate_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each driver finished ahead of each teammate, per team."""
    return duels.compute_head_to_head(Archive(spark, data_dir).results)


def teammate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the teammate graph's connected components; ratings are only comparable within one."""
    return network.find_teammate_components(Archive(spark, data_dir).results)


def teammate_dominance_scores(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score drivers with PageRank, so wins over stronger teammates carry more weight."""
    return network.compute_dominance_scores(
        Archive(spark, data_dir).results, iterations, damping
    )


def driver_season_ratings(
    spark: SparkSession, data_dir: str, grid_spacing: float | None = None
) -> DataFrame:
    """Compute each driver's Elo-style rating against teammates, per season.

    Ratings are exact unless ``grid_spacing`` is set, which interpolates them for skewed line-ups.
    """
    archive = Archive(spark, data_dir)
    return ratings.compute_season_ratings(archive.results, archive.races, grid_spacing)
