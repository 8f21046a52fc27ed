"""Entry points that write an archive's tables to a warehouse.

If ``warehouse`` is omitted, each run creates a scratch warehouse in the shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pitwall.operators.joins import union_by_name
from pitwall.plans.ingest.backfill import backfill
from pitwall.session import run_concurrently
from pitwall.sources.archive import Archive
from pitwall.sources.catalog import Warehouse, describe_table, write_table
from pitwall.sources.datasets import LAP_TIMES, RACES, RESULTS, Dataset
from pitwall.sources.partitioning import Partitioning
from pitwall.sources.writers import write_parquet


def read_season_folders(
    spark: SparkSession,
    data_dir: str,
    first_season: int = 2011,
    last_season: int = 2020,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write all results partitioned by season, and read a range of seasons back by path.

    The range is a partition filter, so the other seasons' files are never opened.
    """
    archive = Archive(spark, data_dir)
    path = (warehouse or Warehouse.scratch(spark)).processed.path("results_by_season")
    results = archive.results.join(
        archive.races.select("race_id", "race_year"), "race_id", "left"
    )
    partitioned_results = write_parquet(results, path, partition_by=["race_year"])
    return partitioned_results.filter(
        col("race_year").between(first_season, last_season)
    ).select(
        "race_year",
        "result_id",
        "race_id",
        "driver_id",
        "constructor_id",
        "position",
        "points",
    )


def backfill_raw_deliveries(
    spark: SparkSession,
    data_dir: str,
    data_source: str = "",
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Upsert the valid records of all pending deliveries and return record counts per dataset."""
    processed = (warehouse or Warehouse.scratch(spark)).processed
    return backfill(Archive(spark, data_dir).raw_files, processed, data_source)


def table_detail(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write raw races (partitioned by year), results and lap times, and describe each table."""
    archive = Archive(spark, data_dir)
    layer = (warehouse or Warehouse.scratch(spark)).raw

    def write_and_describe(dataset: Dataset) -> DataFrame:
        partitioning = Partitioning.by_column("year") if dataset is RACES else None
        write_table(archive.delivered(dataset), layer, dataset.name, partitioning)
        return describe_table(spark, layer, dataset.name)

    return union_by_name(
        run_concurrently(spark, write_and_describe, (RACES, RESULTS, LAP_TIMES))
    )
