"""Entry points for data-quality jobs.

Jobs that persist output write to the processed layer of ``warehouse``. If none is given, each run
uses a new scratch warehouse in the shared folder.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pitwall.functions.nulls import all_not_null
from pitwall.operators.joins import union_by_name
from pitwall.plans.laps.timing import LAP_KEY
from pitwall.plans.quality import audits, consistency, schemas, validation
from pitwall.plans.quality.validation import ValidatedLoad
from pitwall.plans.standings.results import MasterData
from pitwall.session import run_concurrently
from pitwall.sources import datasets
from pitwall.sources.archive import Archive
from pitwall.sources.catalog import Warehouse
from pitwall.sources.writers import write_parquet

# Foreign and unique keys that the provider's tables imply but do not enforce, by raw column name.
FOREIGN_KEYS = {
    "races": ("circuitid",),
    "results": ("raceid", "driverid", "constructorid"),
    "qualifying": ("raceid", "driverid", "constructorid"),
    "lap_times": ("raceid", "driverid"),
    "pit_stops": ("raceid", "driverid"),
}
PARENT_TABLES = {
    "circuitid": "circuits",
    "raceid": "races",
    "driverid": "drivers",
    "constructorid": "constructors",
}
UNIQUE_KEYS = {
    "constructors": ("constructorid",),
    "drivers": ("driverid",),
    "results": ("raceid", "driverid"),
    "qualifying": ("raceid", "driverid"),
    "lap_times": ("raceid", "driverid", "lap"),
    "pit_stops": ("raceid", "driverid", "stop"),
    "employees": ("id",),
}


def read_dated_delivery(
    spark: SparkSession, data_dir: str, file_date: str = "2021-04-04"
) -> DataFrame:
    """Read the race calendar delivered on ``file_date``, regardless of each file's column order."""
    raw_files = Archive(spark, data_dir).raw_files
    date = datetime.date.fromisoformat(file_date)
    return datasets.RACES.to_processed(
        schemas.read_by_header(raw_files, datasets.RACES, date)
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type per delivery; a single malformed value can change it."""
    raw_files = Archive(spark, data_dir).raw_files
    return schemas.infer_column_types(raw_files, (datasets.CIRCUITS, datasets.RACES))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and value types in raw JSON Lines files, flagging undeclared keys."""
    raw_files = Archive(spark, data_dir).raw_files
    return schemas.detect_schema_drift(
        raw_files, (datasets.CONSTRUCTORS, datasets.DRIVERS, datasets.RESULTS)
    )


def resent_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw files that duplicate an earlier file and would load its rows again."""
    return consistency.find_duplicate_files(Archive(spark, data_dir).raw_files)


def validate_result_lines(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load valid lines from raw result files, quarantine the rest and report each line's status."""
    path = (warehouse or Warehouse.scratch(spark)).processed.path("checked/results")
    validated = validation.check_result_lines(Archive(spark, data_dir).raw_files)
    value_cols = (
        "result_id",
        "race_id",
        "driver_id",
        "constructor_id",
        "position",
        "points",
    )
    return ValidatedLoad.store(validated, path).records.select(
        "file_id", "line_no", "status", *value_cols
    )


def validate_lap_files(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load valid lines from raw lap files, quarantine the rest and report each line's status."""
    path = (warehouse or Warehouse.scratch(spark)).processed.path("checked/lap_times")
    validated = validation.validate_lap_lines(Archive(spark, data_dir).raw_files)
    value_cols = datasets.LAP_TIMES.cleaned_names.values()
    return ValidatedLoad.store(validated, path).records.select(
        "file_id", "line_no", "status", *value_cols
    )


def validate_json_documents(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Parse raw pit stop and qualifying documents, quarantining invalid files and records."""
    raw_files = Archive(spark, data_dir).raw_files
    layer = (warehouse or Warehouse.scratch(spark)).processed

    def load_dataset(dataset: datasets.Dataset) -> DataFrame:
        validated = validation.check_documents(raw_files, dataset)
        load_result = ValidatedLoad.store(
            validated, layer.path(f"checked/{dataset.name}")
        )
        dataset_col = lit(dataset.name).alias("dataset")
        return load_result.records.select(
            "file_id", "record_no", dataset_col, "status", "race_id", "driver_id"
        )

    return union_by_name(
        run_concurrently(spark, load_dataset, (datasets.PIT_STOPS, datasets.QUALIFYING))
    )


def deduplicate_lap_times(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write one record per race, driver and lap, and quarantine records with an incomplete key."""
    lap_times = Archive(spark, data_dir).lap_times
    layer = (warehouse or Warehouse.scratch(spark)).processed
    missing_key_df = lap_times.filter(~all_not_null(*LAP_KEY)).withColumn(
        "reason", lit("missing_key")
    )
    write_parquet(missing_key_df, layer.path("quarantine/lap_times"))
    return write_parquet(
        consistency.deduplicate_laps(lap_times), layer.path("clean_lap_times")
    )


def orphan_reference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that an inner join on each foreign key would drop."""
    return audits.audit_foreign_keys(
        _read_raw_tables(Archive(spark, data_dir)), FOREIGN_KEYS, PARENT_TABLES
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check key uniqueness per table, distinguishing exact duplicates from conflicting rows."""
    archive = Archive(spark, data_dir)
    tables = {**_read_raw_tables(archive), "employees": archive.employees}
    return union_by_name(
        audits.audit_key_uniqueness(tables[name], key).select(
            lit(name).alias("table_name"), "*"
        )
        for name, key in UNIQUE_KEYS.items()
    )


def results_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the raw results as a final check before publishing."""
    return audits.profile_columns(Archive(spark, data_dir).delivered(datasets.RESULTS))


def race_data_coverage(
    spark: SparkSession, data_dir: str, due: str = "2021-03-28"
) -> DataFrame:
    """Report row counts per race, and flag races on or before ``due`` that have no results."""
    archive = Archive(spark, data_dir)
    facts = {
        "result_rows": archive.results,
        "qualifying_rows": archive.qualifying,
        "lap_rows": archive.lap_times,
        "pit_stop_rows": archive.pit_stops,
    }
    due_date = datetime.date.fromisoformat(due)
    return consistency.compute_race_coverage(
        archive.races, archive.circuits, facts, due_date
    )


def reconcile_laps_with_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each driver's timed laps add up to the official lap count and race time."""
    archive = Archive(spark, data_dir)
    return consistency.reconcile_laps(archive.lap_times, archive.results)


def standings_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the points that the standings drop or count more than once, per season."""
    archive = Archive(spark, data_dir)
    return consistency.reconcile_standings(archive.results, MasterData.of(archive))


def namesake_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find driver ids with identical names (which the standings merge) or near-duplicate names."""
    return consistency.find_duplicate_driver_names(Archive(spark, data_dir).drivers)


def _read_raw_tables(archive: Archive) -> dict[str, DataFrame]:
    return {dataset.name: archive.delivered(dataset) for dataset in datasets.DATASETS}
