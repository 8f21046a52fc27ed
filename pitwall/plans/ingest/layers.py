"""Jobs that operate on entire warehouse layers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from pitwall.operators.joins import union_by_name
from pitwall.plans.ingest.loading import ingest_delivery, write_processed_table
from pitwall.plans.standings import presentation
from pitwall.plans.standings.results import MasterData
from pitwall.session import run_concurrently
from pitwall.sources import catalog, datasets
from pitwall.sources.catalog import Layer, Warehouse, register_external_table
from pitwall.sources.datasets import DATASETS, PARQUET, Dataset
from pitwall.sources.files import Folder
from pitwall.sources.readers import Delivery
from pitwall.sources.versioned import VersionedTable
from pitwall.sources.writers import is_published

STANDINGS_INPUTS = (
    datasets.CIRCUITS,
    datasets.RACES,
    datasets.CONSTRUCTORS,
    datasets.DRIVERS,
    datasets.RESULTS,
)


def register_delivery(spark: SparkSession, delivery: Delivery, raw: Layer) -> None:
    """Register a delivery's files as external tables in the raw layer."""
    for dataset in DATASETS:
        file_format = dataset.file_format.with_line_breaks(delivery.line_breaks)
        path = delivery.path(dataset)
        register_external_table(
            spark, raw, dataset.name, path, file_format, dataset.schema
        )


def attach_warehouse(spark: SparkSession, warehouse: Warehouse) -> None:
    """Register tables from earlier runs in this session's catalog without modifying any files."""
    presentation_layer = warehouse.presentation
    for layer in (warehouse.processed, presentation_layer):
        catalog.attach_layer(spark, layer)
    for name in presentation.FOLDERS:
        path = presentation_layer.path(name)
        if is_published(Folder(spark, path)):
            schema = spark.read.parquet(path).schema.toDDL()
            register_external_table(
                spark, presentation_layer, name, path, PARQUET, schema
            )


def rescore_processed(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Publish the rescored finishes from the processed tables, which must be in the catalog."""
    input_tables = {
        name: warehouse.processed.table(name) for name in presentation.RESCORING_INPUTS
    }
    return presentation.publish_rescored_finishes(
        spark, input_tables, warehouse.presentation
    )


def profile_raw_tables(spark: SparkSession, raw: Layer) -> DataFrame:
    """Return each raw table's row count and the number of distinct IDs in its first column."""

    def profile_table(dataset: Dataset) -> DataFrame:
        df = spark.table(raw.table(dataset.name))
        return df.agg(
            lit(dataset.name).alias("table_name"),
            lit(dataset.file_format.source).alias("file_format"),
            count("*").alias("row_count"),
            count_distinct(df.columns[0]).alias("distinct_ids"),
        )

    return union_by_name(map(profile_table, DATASETS))


def full_refresh(
    spark: SparkSession,
    read_dataset: Callable[[Dataset], DataFrame],
    warehouse: Warehouse,
    data_source: str = "",
    file_date: str | None = None,
) -> DataFrame:
    """Drop and rebuild the processed and presentation databases, and return table row counts.

    ``read_dataset`` returns a raw dataset. All inputs are opened first, so that a missing one
    fails the refresh before anything is dropped.
    """
    raw_dfs = {dataset.name: read_dataset(dataset) for dataset in DATASETS}
    layers = {"processed": warehouse.processed, "presentation": warehouse.presentation}
    for layer in layers.values():
        catalog.reset_database(spark, layer)

    def write_dataset(dataset: Dataset) -> None:
        raw_df = raw_dfs[dataset.name]
        write_processed_table(
            raw_df, dataset, warehouse.processed, data_source, file_date
        )

    run_concurrently(spark, write_dataset, DATASETS)
    rescore_processed(spark, warehouse)
    return union_by_name(
        spark.table(layer.table(name)).agg(
            lit(label).alias("layer"),
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
        )
        for label, layer in layers.items()
        for name in catalog.list_table_names(spark, layer)
    )


def publish_standings_from_delivery(
    spark: SparkSession, delivery: Delivery, warehouse: Warehouse, season: int | None
) -> DataFrame:
    """Run the scheduled pipeline: ingest raw files, then publish wide results and season standings.

    Each stage reads the previous stage's persisted output, and any failure aborts the run.
    """
    ingest_delivery(spark, delivery, warehouse.processed, STANDINGS_INPUTS)
    standings = publish_standings_from_warehouse(spark, warehouse, season)
    return standings if season is None else standings.drop("race_year")


def publish_standings_from_warehouse(
    spark: SparkSession, warehouse: Warehouse, season: int | None = None
) -> DataFrame:
    """Publish wide results and standings for one or all seasons from the processed tables.

    Requires neither raw files nor the catalog. Returns the union of the published driver and team
    standings, labelled by the ``standing`` column.
    """
    layer = warehouse.processed
    tables = {
        d.name: VersionedTable(spark, layer.path(d.name)).read()
        for d in STANDINGS_INPUTS
    }
    results = tables.pop("results")
    wide_results = presentation.publish_wide_results(
        results, MasterData(**tables), warehouse.presentation
    )
    driver_standings, team_standings = run_concurrently(
        spark,
        lambda publish: publish(wide_results, warehouse.presentation, season),
        (presentation.publish_driver_standings, presentation.publish_team_standings),
    )
    return union_by_name(
        standings.select(lit(label).alias("standing"), "*")
        for label, standings in (("driver", driver_standings), ("team", team_standings))
    )
