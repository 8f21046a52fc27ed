"""Incremental refresh of driver standings, recomputing only the seasons affected by corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.functions.nulls import all_not_null
from pitwall.functions.scoring import sum_points, wins
from pitwall.operators.incremental import iter_pending_deliveries
from pitwall.operators.merge import merge_into, replace_keys, get_effective_changes
from pitwall.plans.corrections.results import (
    RESULT_IDS_PER_RANGE,
    VERSION_ORDER,
    as_original_versions,
)
from pitwall.plans.standings.seasons import rank_by_season
from pitwall.sources.catalog import Layer
from pitwall.sources.partitioning import Partitioning, estimate_group_count
from pitwall.sources.versioned import VersionedTable

_STANDINGS_KEY = ["race_year", "driver_id"]
_RESULT_COLUMNS = ["result_id", "race_id", "driver_id", "position", "points"]
_RESULT_KEY = ["result_id"]
_INDEX_COLUMNS = ["result_id", "race_year", *VERSION_ORDER]
_SEASON_PARTITIONING = Partitioning.by_column("race_year")


class CorrectedStandings:
    """Maintains the standings table and the table of current results it is derived from.

    Both tables are partitioned by season. A narrow index table maps each result id to its season,
    so only the partitions affected by a delivery are read. Each standings row also includes the
    driver's points and rank before any corrections.
    """

    def __init__(self, spark: SparkSession, layer: Layer, races: DataFrame) -> None:
        self._seasons = races.select("race_id", "race_year")
        self._results = VersionedTable(spark, layer.path("current_results"))
        self._directory = VersionedTable(spark, layer.path("result_seasons"))
        self._original = VersionedTable(spark, layer.path("original_standings"))
        self.table = VersionedTable(spark, layer.path("corrected_standings"))

    def start(self, results: DataFrame) -> None:
        """Initialise the standings and supporting tables from the original results."""
        versions = as_original_versions(results.select(*_RESULT_COLUMNS))
        self._results.replace(self._with_season(versions), _SEASON_PARTITIONING)
        index_partitioning = Partitioning.by_id_groups(
            "result_id", estimate_group_count(results), RESULT_IDS_PER_RANGE
        )
        self._directory.replace(
            self._results.read().select(*_INDEX_COLUMNS), index_partitioning
        )
        self._original.replace(_compute_standings(self._results.read()))
        initial_standings = self._original.read().selectExpr(
            "*", "total_points AS previous_points", "rank AS previous_rank"
        )
        self.table.replace(
            initial_standings,
            _SEASON_PARTITIONING,
            {"results_version": self._results.version.number},
        )

    def apply(self, updates: DataFrame) -> None:
        """Merge each pending delivery and recompute the affected seasons.

        A correction can move a result to a race in another season, which affects both seasons. The
        index is updated last, so a retry after a failure selects the same updates.
        """
        self._catch_up()
        for delivery, metadata in iter_pending_deliveries(self._directory, updates):
            incoming = self._with_season(delivery)
            effective_updates = get_effective_changes(
                self._directory, incoming, _RESULT_KEY, VERSION_ORDER, ["race_year"]
            )
            affected_seasons = effective_updates.selectExpr(
                "explode(array(race_year, displaced_race_year)) AS race_year"
            )
            if season_sizes := self._results.partition_sizes(affected_seasons):
                changes = effective_updates.select(*incoming.columns)
                change_metadata = {"changed": list(season_sizes)}
                replace_keys(
                    self._results,
                    changes,
                    _RESULT_KEY,
                    season_sizes,
                    sum(season_sizes.values()),
                    change_metadata,
                )
                self._catch_up()
            merge_into(
                self._directory,
                effective_updates.select(*_INDEX_COLUMNS),
                _RESULT_KEY,
                notes=metadata,
            )

    def _catch_up(self) -> None:
        """Recompute the seasons changed by the last merge if the standings are stale.

        This also recovers from a failure between the results write and the standings write.
        """
        results_version = self._results.version
        if self.table.notes["results_version"] == results_version.number:
            return
        seasons = results_version.notes["changed"]
        original = self._original.read().selectExpr(
            *_STANDINGS_KEY, "total_points AS previous_points", "rank AS previous_rank"
        )
        recomputed = _compute_standings(self._results.read(seasons)).join(
            original, _STANDINGS_KEY, "left"
        )
        self.table.replace_partitions(
            recomputed, seasons, {"results_version": results_version.number}
        )

    def _with_season(self, versions: DataFrame) -> DataFrame:
        return versions.select(*_RESULT_COLUMNS, *VERSION_ORDER).join(
            self._seasons, "race_id", "left"
        )


def _compute_standings(results: DataFrame) -> DataFrame:
    per_driver = results.filter(all_not_null(*_STANDINGS_KEY)).groupBy(*_STANDINGS_KEY)
    return rank_by_season(
        per_driver.agg(sum_points().alias("total_points"), wins().alias("wins"))
    )
