"""Entry points for results, standings and dominance.

Entry points that persist data write to the presentation layer of ``warehouse``. If it is omitted,
each run creates a scratch warehouse in the shared directory.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last

from pitwall.plans.standings import dominance, presentation, seasons
from pitwall.plans.standings.results import (
    MasterData,
    build_expression_report,
    build_wide_results,
)
from pitwall.sources.archive import Archive
from pitwall.sources.catalog import Warehouse

# Minimum top-ten finishes for a dominance ranking, and the eras (first and last season) to compare.
# Both team eras include 2011.
MIN_DRIVER_FINISHES = 50
MIN_TEAM_FINISHES = 100
DRIVER_ERAS = ((2001, 2010), (2011, 2020))
TEAM_ERAS = ((2001, 2011), (2011, 2020))

# Default report: finishing vs. grid position for points scorers, retirements and disqualifications.
REPORT_FILTER = "grid > 0 AND (points > 0 OR position_text IN ('R', 'D'))"
REPORT_COLUMNS = {
    "result_id": "result_id",
    "race_id": "race_id",
    "driver_id": "driver_id",
    "places_gained": "CAST(grid AS BIGINT) - position",
    "outcome": """CASE WHEN places_gained > 0 THEN 'gained'
                       WHEN places_gained < 0 THEN 'lost'
                       WHEN places_gained = 0 THEN 'held'
                       ELSE 'unclassified' END""",
}


def race_results(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the results enriched with race, circuit, driver and team names."""
    archive = Archive(spark, data_dir)
    layer = (warehouse or Warehouse.scratch(spark)).presentation
    return presentation.publish_wide_results(
        archive.results, MasterData.of(archive), layer
    )


def race_classification(
    spark: SparkSession,
    data_dir: str,
    race_name: str = "Varnhelm Trophy",
    years: Sequence[int] = (2019, 2020),
) -> DataFrame:
    """List the results of ``race_name`` in the given years, ordered by points descending."""
    archive = Archive(spark, data_dir)
    wide = build_wide_results(archive.results, MasterData.of(archive))
    race_filter = (col("race_name") == race_name) & col("race_year").isin(list(years))
    return wide.filter(race_filter).orderBy(desc_nulls_last("points"))


def season_leaderboard(
    spark: SparkSession,
    data_dir: str,
    season: int | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Rank each season's drivers by points only, summed across their teams."""
    return seasons.build_leaderboard(race_results(spark, data_dir, warehouse), season)


def driver_standings(
    spark: SparkSession,
    data_dir: str,
    season: int | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write each season's points, wins and rank per driver and team."""
    warehouse = warehouse or Warehouse.scratch(spark)
    wide = race_results(spark, data_dir, warehouse)
    return presentation.publish_driver_standings(wide, warehouse.presentation, season)


def constructor_standings(
    spark: SparkSession,
    data_dir: str,
    season: int | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write each season's points, wins and rank per team."""
    warehouse = warehouse or Warehouse.scratch(spark)
    wide = race_results(spark, data_dir, warehouse)
    return presentation.publish_team_standings(wide, warehouse.presentation, season)


def all_time_driver_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank drivers across all seasons by career points, then wins."""
    return seasons.rank_drivers_all_time(Archive(spark, data_dir).results)


def standings_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the driver standings after each round of each season."""
    archive = Archive(spark, data_dir)
    return seasons.compute_standings_by_round(archive.results, archive.races)


def calculated_race_results(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write top-ten finishes rescored from 10 down to 1, which makes all seasons comparable."""
    layer = (warehouse or Warehouse.scratch(spark)).presentation
    with Archive(spark, data_dir).views(presentation.RESCORING_INPUTS) as tables:
        return presentation.publish_rescored_finishes(spark, tables, layer)


def dominant_drivers(
    spark: SparkSession,
    data_dir: str,
    min_races: int = MIN_DRIVER_FINISHES,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Rank drivers with at least ``min_races`` top-ten finishes by descending mean score."""
    scored = calculated_race_results(spark, data_dir, warehouse)
    return dominance.rank_all_time(scored, "driver_name", min_races)


def dominant_teams(
    spark: SparkSession,
    data_dir: str,
    min_races: int = MIN_TEAM_FINISHES,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Rank teams with at least ``min_races`` top-ten finishes by descending mean score."""
    scored = calculated_race_results(spark, data_dir, warehouse)
    return dominance.rank_all_time(scored, "team_name", min_races)


def dominant_drivers_by_era(
    spark: SparkSession,
    data_dir: str,
    eras: Sequence[tuple[int, int]] = DRIVER_ERAS,
    min_races: int = MIN_DRIVER_FINISHES,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """List each era's dominant drivers; ``min_races`` applies within the era."""
    scored = calculated_race_results(spark, data_dir, warehouse)
    return dominance.rank_by_era(scored, "driver_name", eras, min_races)


def dominant_teams_by_era(
    spark: SparkSession,
    data_dir: str,
    eras: Sequence[tuple[int, int]] = TEAM_ERAS,
    min_races: int = MIN_TEAM_FINISHES,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """List each era's dominant teams; ``min_races`` applies within the era."""
    scored = calculated_race_results(spark, data_dir, warehouse)
    return dominance.rank_by_era(scored, "team_name", eras, min_races)


def sliding_era_dominance(
    spark: SparkSession,
    data_dir: str,
    era_length: int = 10,
    min_races: int = MIN_DRIVER_FINISHES,
    places: int = 10,
) -> DataFrame:
    """Find the top drivers per sliding window of seasons, since fixed decades can split careers."""
    archive = Archive(spark, data_dir)
    with archive.views(presentation.RESCORING_INPUTS) as tables:
        scored = presentation.rescore_finishes(spark, tables)
    return dominance.rank_by_sliding_era(
        scored, archive.races, "driver_name", era_length, min_races, places
    )


def sql_expression_report(
    spark: SparkSession,
    data_dir: str,
    where: str = REPORT_FILTER,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run an ad hoc report over results, with its filter and columns given as SQL expressions."""
    return build_expression_report(
        Archive(spark, data_dir).results, where, columns or REPORT_COLUMNS
    )
