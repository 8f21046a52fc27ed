"""Upserts into the drivers table from delivered JSON Lines files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from pitwall.functions.json_text import (
    is_object,
    extract_json_string,
    member,
    cast_json_value,
)
from pitwall.functions.names import full_name
from pitwall.operators.incremental import iter_pending_deliveries
from pitwall.operators.joins import union_by_name
from pitwall.operators.merge import merge_into
from pitwall.session import checkpoint
from pitwall.sources.datasets import DRIVERS
from pitwall.sources.partitioning import Partitioning, estimate_group_count
from pitwall.sources.raw_text import filter_files_by_dataset, parse_json_lines
from pitwall.sources.versioned import VersionedTable
from pitwall.sources.writers import quarantine

# A record's source file and line, used to select the latest version. Rows from the initial load
# have null lineage and sort first.
LINEAGE_COLUMN_TYPES = {"file_date": "date", "file_id": "bigint", "line_no": "int"}


def init_drivers_table(table: VersionedTable, drivers: DataFrame) -> None:
    """Initialise the table with one row per driver."""
    distinct_drivers = drivers.select(
        "driver_id",
        "driver_ref",
        "name.forename",
        "name.surname",
        "full_name",
        "nationality",
    ).distinct()
    initial_rows = distinct_drivers.withColumns(
        {name: lit(None).cast(t) for name, t in LINEAGE_COLUMN_TYPES.items()}
    )
    table.replace(
        initial_rows,
        Partitioning.by_id_groups("driver_id", estimate_group_count(drivers)),
    )


def merge_driver_files(
    table: VersionedTable, raw_files: DataFrame, quarantine_path: str
) -> None:
    """Upsert the latest delivered record for each driver and quarantine invalid lines.

    All pending deliveries are applied in a single merge.
    """
    pending = list(
        iter_pending_deliveries(table, filter_files_by_dataset(raw_files, DRIVERS))
    )
    if not pending:
        return
    commit_metadata = {
        key: size for _, metadata in pending for key, size in metadata.items()
    }
    parsed = checkpoint(
        _parse_driver_files(union_by_name(files for files, _ in pending))
    )
    is_invalid = col("fault").isNotNull()
    invalid_records = parsed.filter(is_invalid).select(
        *LINEAGE_COLUMN_TYPES, "text", col("fault").alias("reason")
    )
    quarantine(invalid_records, quarantine_path, col("reason"))
    valid_records = parsed.filter(~is_invalid).drop("fault", "text")
    merge_into(
        table, valid_records, ["driver_id"], list(LINEAGE_COLUMN_TYPES), commit_metadata
    )


def _parse_driver_files(files: DataFrame) -> DataFrame:
    record = col("record")

    def get_string_field(path: str) -> Column:
        return extract_json_string(member(record, path))

    raw_id = member(record, "driverId")
    is_unsigned = ~raw_id.try_cast("string").startswith("-")
    driver_id = when(is_unsigned, cast_json_value(raw_id, "bigint"))
    forename = get_string_field("name.forename")
    surname = get_string_field("name.surname")
    reject_reason = when(~is_object(record), "malformed").when(
        driver_id.isNull(), "bad_id"
    )
    return parse_json_lines(files).select(
        driver_id.alias("driver_id"),
        get_string_field("driverRef").alias("driver_ref"),
        forename.alias("forename"),
        surname.alias("surname"),
        full_name(forename, surname).alias("full_name"),
        get_string_field("nationality").alias("nationality"),
        *LINEAGE_COLUMN_TYPES,
        reject_reason.alias("fault"),
        when(reject_reason.isNotNull(), col("text")).alias("text"),
    )
