"""Entry points that apply an archive's incremental deliveries on top of its initial load.

Tables are stored in ``warehouse``; if omitted, each run creates a scratch warehouse in the shared
directory. Each table tracks its applied deliveries, so a run processes only the pending ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pitwall.operators.incremental import iter_pending_deliveries
from pitwall.plans.corrections import drivers, results
from pitwall.plans.corrections.standings import CorrectedStandings
from pitwall.sources.archive import Archive
from pitwall.sources.catalog import Warehouse
from pitwall.sources.versioned import VersionedTable
from pitwall.sources.writers import quarantine

_RESULT_COLUMNS = (
    "result_id",
    "race_id",
    "driver_id",
    "constructor_id",
    "position",
    "points",
)


def upsert_results(
    spark: SparkSession,
    data_dir: str,
    file_date: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Upsert all weekly deliveries, or just ``file_date``, keeping each result's latest version.

    The table is initialised from the original results if it does not exist yet.
    """
    archive = Archive(spark, data_dir)
    layer = (warehouse or Warehouse.scratch(spark)).processed
    table = VersionedTable(spark, layer.path("results_by_id"))
    if not table.exists():
        results.init_table_by_result(table, archive.results)
    for delivery, metadata in iter_pending_deliveries(
        table, archive.result_updates, file_date
    ):
        results.merge_delivery(table, delivery, metadata)
    return table.read().select(*_RESULT_COLUMNS, "update_id", "file_date")


def replace_resent_races(
    spark: SparkSession,
    data_dir: str,
    file_date: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Apply all weekly deliveries, or just ``file_date``, overwriting only the races in each."""
    archive = Archive(spark, data_dir)
    layer = (warehouse or Warehouse.scratch(spark)).processed
    table = VersionedTable(spark, layer.path("results_by_race"))
    if not table.exists():
        results.init_table_by_race(table, archive.results)
    for delivery, metadata in iter_pending_deliveries(
        table, archive.result_updates, file_date
    ):
        invalid_updates = delivery.filter(col("race_id").isNull())
        quarantine(
            invalid_updates, layer.path("quarantine/result_updates"), "missing_race"
        )
        results.replace_races(table, delivery, metadata)
    return table.read().select(*_RESULT_COLUMNS, "file_date")


def refresh_standings_per_delivery(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh the stored driver standings for each delivery, recomputing only affected seasons."""
    archive = Archive(spark, data_dir)
    layer = (warehouse or Warehouse.scratch(spark)).presentation
    standings = CorrectedStandings(spark, layer, archive.races)
    if not standings.table.exists():
        standings.start(archive.results)
    standings.apply(archive.result_updates)
    return standings.table.read()


def result_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return result inserts and changes to position or points, with old and new values."""
    archive = Archive(spark, data_dir)
    return results.build_change_log(archive.results, archive.result_updates)


def delivery_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's update latency and the number of results outdated on arrival."""
    return results.compute_delivery_timeliness(Archive(spark, data_dir).result_updates)


def upsert_drivers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert delivered driver records into the drivers table."""
    archive = Archive(spark, data_dir)
    layer = (warehouse or Warehouse.scratch(spark)).processed
    table = VersionedTable(spark, layer.path("current_drivers"))
    if not table.exists():
        drivers.init_drivers_table(table, archive.drivers)
    drivers.merge_driver_files(
        table, archive.raw_files, layer.path("quarantine/drivers")
    )
    return table.read().drop("file_id", "line_no")
