"""Ingestion of a delivery's files into the processed layer."""

from __future__ import annotations

import datetime
import logging
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from pitwall.operators.audit import with_ingestion_date, with_lineage
from pitwall.operators.joins import union_by_name
from pitwall.session import run_concurrently
from pitwall.sources.catalog import Layer, attach_table, compact_table, write_table
from pitwall.sources.datasets import DATASETS, Dataset
from pitwall.sources.files import Folder
from pitwall.sources.partitioning import Partitioning, estimate_group_count
from pitwall.sources.readers import Delivery, read_dated_batch
from pitwall.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


class IngestError(RuntimeError):
    """Raised when a dataset fails to load. Its table is left unchanged."""

    def __init__(self, dataset: Dataset, path: str) -> None:
        super().__init__(f"Could not load {dataset.name} from {path}")
        self.dataset = dataset


def write_processed_table(
    raw_df: DataFrame,
    dataset: Dataset,
    processed: Layer,
    data_source: str = "",
    file_date: str | None = None,
    as_of: datetime.datetime | None = None,
    metadata: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Clean raw rows, add audit columns, overwrite the dataset's table and return its contents."""
    cleaned_df = dataset.to_processed(dataset.clean(raw_df))
    output_df = with_ingestion_date(
        with_lineage(cleaned_df, data_source, file_date), as_of
    )
    partitioning = None
    if dataset.partition_key:
        partitioning = Partitioning.by_id_groups(
            dataset.partition_key, estimate_group_count(raw_df)
        )
    return write_table(output_df, processed, dataset.name, partitioning, metadata)


def ingest_dataset(
    spark: SparkSession,
    delivery: Delivery,
    processed: Layer,
    dataset: Dataset,
    as_of: datetime.datetime | None = None,
    attempt: int = 1,
) -> DataFrame:
    """Overwrite one processed table with a delivery's dataset and return the table's contents."""
    path = delivery.path(dataset)
    metadata = {"loaded_from": path, "attempt": attempt}
    try:
        raw_df = read_dated_batch(spark, delivery, dataset)
        table_df = write_processed_table(
            raw_df,
            dataset,
            processed,
            delivery.data_source,
            delivery.file_date,
            as_of,
            metadata,
        )
    except Exception as error:
        raise IngestError(dataset, path) from error
    log.info("Loaded %s from %s", dataset.name, path)
    return table_df


def ingest_delivery(
    spark: SparkSession,
    delivery: Delivery,
    processed: Layer,
    datasets: Sequence[Dataset] = DATASETS,
    as_of: datetime.datetime | None = None,
) -> DataFrame:
    """Load a delivery's datasets concurrently and report each table's row count.

    If any load fails, no report is returned: ``IngestError`` is raised after the others finish.
    """

    def load_dataset(dataset: Dataset) -> DataFrame:
        return _build_load_report(
            dataset, ingest_dataset(spark, delivery, processed, dataset, as_of)
        )

    return union_by_name(run_concurrently(spark, load_dataset, datasets))


def resume_delivery(
    spark: SparkSession,
    delivery: Delivery,
    processed: Layer,
    datasets: Sequence[Dataset] = DATASETS,
    at_once: int = 8,
) -> DataFrame:
    """Load a delivery's datasets, skipping those completed by an earlier attempt.

    Each table commits its source path atomically with its rows, so an interrupted run cannot
    lose or duplicate data. Returns the same report as ``ingest_delivery``, plus the attempt
    that wrote each table.
    """
    metadata = {
        d.name: VersionedTable(spark, processed.path(d.name)).notes for d in datasets
    }
    completed_attempts = {
        d.name: metadata[d.name]["attempt"]
        for d in datasets
        if metadata[d.name].get("loaded_from") == delivery.path(d)
    }
    attempt = max(completed_attempts.values(), default=0)
    if len(completed_attempts) < len(datasets):
        attempt = _begin_attempt(spark, delivery, processed, after=attempt)

    def resume_dataset(dataset: Dataset) -> DataFrame:
        if dataset.name in completed_attempts:
            table_df = attach_table(spark, processed, dataset.name)
        else:
            table_df = ingest_dataset(
                spark, delivery, processed, dataset, attempt=attempt
            )
        attempt_col = lit(completed_attempts.get(dataset.name, attempt)).alias(
            "attempt"
        )
        return _build_load_report(dataset, table_df).select(
            "table_name", attempt_col, "status", "row_count"
        )

    return union_by_name(run_concurrently(spark, resume_dataset, datasets, at_once))


def read_race(spark: SparkSession, processed: Layer, race_id: int) -> DataFrame:
    """Read one race's processed results, pruning the scan to a single partition."""
    results = VersionedTable(spark, processed.path("results"))
    race_key_df = spark.range(1).select(lit(race_id).alias("race_id"))
    return results.read(results.partition_sizes(race_key_df)).filter(
        col("race_id") == race_id
    )


def compact_laps(
    spark: SparkSession, processed: Layer, rows_per_file: int
) -> DataFrame:
    """Compact the processed lap times, clustering each race into as few files as possible."""
    return compact_table(
        spark, processed, "lap_times", ["race_id", "driver_id", "lap"], rows_per_file
    )


def _begin_attempt(
    spark: SparkSession, delivery: Delivery, processed: Layer, after: int
) -> int:
    """Allocate the delivery's next attempt number and persist it, in case no table is committed."""
    attempts_dir = Folder(
        spark, processed.path(f"_attempts/{delivery.file_date or 'undated'}")
    )
    attempt = 1 + max(
        [after, *(int(name) for name in attempts_dir.names() if name.isdigit())]
    )
    attempts_dir.add_text(str(attempt), datetime.datetime.now(datetime.UTC).isoformat())
    return attempt


def _build_load_report(dataset: Dataset, table_df: DataFrame) -> DataFrame:
    return table_df.agg(
        lit(dataset.name).alias("table_name"),
        lit("Success").alias("status"),
        count("*").alias("row_count"),
    )
