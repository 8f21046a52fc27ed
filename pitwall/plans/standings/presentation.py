"""The four presentation layer datasets. Each ``publish_*`` function returns the stored rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from pitwall.functions.scoring import SCORING_PLACES
from pitwall.plans.standings.results import MasterData, build_wide_results
from pitwall.plans.standings.seasons import DRIVER_KEYS, TEAM_KEYS, standings
from pitwall.sources.catalog import Layer, write_table
from pitwall.sources.writers import write_parquet

# Dataset names that downstream consumers depend on.
WIDE_RESULTS = "race_results_final"
DRIVER_STANDINGS = "drivers_final_rank"
TEAM_STANDINGS = "constructor_final_rank"
RESCORED_FINISHES = "calculated_race_results"
# Datasets stored as plain Parquet directories rather than catalog tables.
FOLDERS = (WIDE_RESULTS, DRIVER_STANDINGS, TEAM_STANDINGS)

RESCORING_INPUTS = ("results", "races", "drivers", "constructors")

_RESCORE_FINISHES_SQL = """
    WITH finishes AS (
        SELECT race_id, driver_id, constructor_id, position, points,
               :places + 1 - position AS calculated_points
        FROM IDENTIFIER(:results)
        WHERE position <= :places
    )
    SELECT race_year, team.name AS team_name, driver.full_name AS driver_name,
           position, points, calculated_points
    FROM finishes
    JOIN IDENTIFIER(:races) USING (race_id)
    JOIN IDENTIFIER(:drivers) AS driver USING (driver_id)
    JOIN IDENTIFIER(:constructors) AS team USING (constructor_id)
"""


def rescore_finishes(
    spark: SparkSession, tables: Mapping[str, str], places: int = SCORING_PLACES
) -> DataFrame:
    """Rescore finishes in the top ``places`` positions, from ``places`` for a win down to 1.

    Points systems changed over the years, so rescoring makes seasons comparable. ``tables`` maps
    each of ``RESCORING_INPUTS`` to a table or view name.
    """
    inputs = {name: tables[name] for name in RESCORING_INPUTS}
    return spark.sql(_RESCORE_FINISHES_SQL, args={**inputs, "places": places})


def publish_rescored_finishes(
    spark: SparkSession, tables: Mapping[str, str], layer: Layer
) -> DataFrame:
    """Create or replace the table of rescored finishes."""
    return write_table(rescore_finishes(spark, tables), layer, RESCORED_FINISHES)


def publish_wide_results(
    results: DataFrame, master: MasterData, layer: Layer
) -> DataFrame:
    """Overwrite the wide results dataset, from which all standings are derived."""
    return write_parquet(build_wide_results(results, master), layer.path(WIDE_RESULTS))


def publish_driver_standings(
    wide: DataFrame, layer: Layer, season: int | None = None
) -> DataFrame:
    """Overwrite the driver standings dataset."""
    return write_parquet(
        standings(wide, DRIVER_KEYS, season), layer.path(DRIVER_STANDINGS)
    )


def publish_team_standings(
    wide: DataFrame, layer: Layer, season: int | None = None
) -> DataFrame:
    """Overwrite the team standings dataset."""
    return write_parquet(standings(wide, TEAM_KEYS, season), layer.path(TEAM_STANDINGS))
