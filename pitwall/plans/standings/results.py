"""Results joined with the race, circuit, driver and team dimensions."""

from __future__ import annotations

import datetime
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pitwall.operators.audit import ingestion_timestamp
from pitwall.operators.joins import star_join
from pitwall.sources.archive import Archive


@dataclass(frozen=True)
class MasterData:
    """The four dimension tables that results reference, with cleaned column names."""

    races: DataFrame
    circuits: DataFrame
    drivers: DataFrame
    constructors: DataFrame

    @classmethod
    def of(cls, archive: Archive) -> MasterData:
        """Load the dimension tables from an archive."""
        return cls(
            archive.races, archive.circuits, archive.drivers, archive.constructors
        )


def build_wide_results(
    results: DataFrame, master: MasterData, as_of: datetime.datetime | None = None
) -> DataFrame:
    """Build one denormalized row per result with a matching race, circuit, driver and team.

    Each dimension is joined separately so that Spark plans with its actual size. Spark would
    estimate a races-circuits join at the product of their sizes and shuffle the results to join it.
    """
    circuits = master.circuits.selectExpr("circuit_id", "location AS circuit_location")
    races = master.races.selectExpr(
        "race_id",
        "circuit_id",
        "name AS race_name",
        "race_year",
        "race_timestamp AS race_date",
    )
    drivers = master.drivers.selectExpr(
        "driver_id", "full_name AS driver_name", "nationality AS driver_nationality"
    )
    teams = master.constructors.selectExpr("constructor_id", "name AS team_name")
    dimensions = {
        "race_id": races,
        "circuit_id": circuits,
        "driver_id": drivers,
        "constructor_id": teams,
    }
    return star_join(results, dimensions).select(
        "race_name",
        "race_year",
        "race_date",
        "circuit_location",
        "driver_name",
        "position",
        "driver_nationality",
        "team_name",
        "grid",
        "fastest_lap",
        "points",
        ingestion_timestamp(as_of).alias("created_date"),
    )


def distinct_results(results: DataFrame, *columns: str) -> DataFrame:
    """Select ``result_id`` and ``columns``, deduplicated. Rows sharing an id are duplicates."""
    return results.select("result_id", *columns).distinct()


def build_expression_report(
    df: DataFrame, where: str, columns: Mapping[str, str]
) -> DataFrame:
    """Filter and project with SQL expressions. An expression may reference earlier aliases."""
    return df.filter(where).select(
        *(expr(sql).alias(name) for name, sql in columns.items())
    )
