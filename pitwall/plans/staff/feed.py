"""Staff CSV readers and incremental feed loads based on a high-water mark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, split, try_element_at, when

from pitwall.functions.parsing import (
    parse_integer,
    parse_iso_date,
    parse_iso_or_day_first_date,
)
from pitwall.operators.incremental import (
    split_by_delivery,
    get_high_water_mark,
    get_incremental_rows,
)
from pitwall.operators.joins import join_groups
from pitwall.sources.catalog import Layer, write_table
from pitwall.sources.datasets import CSV_WITH_HEADER, FileFormat
from pitwall.sources.partitioning import Partitioning
from pitwall.sources.readers import read_files
from pitwall.sources.versioned import VersionedTable

EMPLOYEE_COLUMNS = ["id", "name", "department", "salary", "last_updated"]
EMPLOYEE_SCHEMA = (
    "id bigint, name string, department string, salary int, last_updated date"
)

_FEED_SCHEMA = "feed_id bigint, id bigint, name string, department string, salary int, last_updated string"
# The leading row index has no name in the header, so the schema is applied by position.
_FEED_FORMAT = FileFormat(
    "csv",
    {**CSV_WITH_HEADER.options, "enforceSchema": "true", "recursiveFileLookup": "true"},
)
_LOAD_PARTITIONING = Partitioning.by_column("load_number")
_DELIVERY_PARTITIONING = Partitioning("delivery_day", "unix_date(loaded_from)")


def read_staff_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the staff list from a CSV file with a header, accepting ISO or day-first dates.

    Columns are selected by name, so a leading row index or any other extra column is ignored.
    """
    options = {**CSV_WITH_HEADER.options, "enforceSchema": "true"}
    raw = spark.read.options(**options).csv(path).select(*EMPLOYEE_COLUMNS)
    numeric_cols = {
        "id": parse_integer(col("id")),
        "salary": parse_integer(col("salary"), "int"),
    }
    return with_parsed_dates(raw.withColumns(numeric_cols))


def read_feed_files(spark: SparkSession, location: str) -> DataFrame:
    """Read the raw feed from ``<location>/<yyyy-MM-dd>/``, taking ``file_date`` from the path."""
    files = read_files(spark, location, _FEED_FORMAT, _FEED_SCHEMA)
    folder = try_element_at(split("_metadata.file_path", "/"), lit(-2))
    return files.select(
        "feed_id", parse_iso_date(folder).alias("file_date"), *EMPLOYEE_COLUMNS
    )


def with_parsed_dates(feed: DataFrame) -> DataFrame:
    """Parse ``last_updated`` as a date, since day-first strings do not sort chronologically."""
    return feed.withColumn(
        "last_updated", parse_iso_or_day_first_date(col("last_updated"))
    )


def ingest_feed(
    spark: SparkSession, location: str, processed_layer: Layer
) -> DataFrame:
    """Overwrite the typed feed table with all deliveries in ``location`` and return the table."""
    return write_table(
        with_parsed_dates(read_feed_files(spark, location)),
        processed_layer,
        "employee_feed",
    )


def init_staff_table(table: VersionedTable, employees: DataFrame) -> None:
    """Initialize a table for ``load_newer_rows``. This is the only full-table deduplication."""
    table.replace(
        employees.distinct().withColumn("load_number", lit(0)), _LOAD_PARTITIONING
    )


def load_newer_rows(table: VersionedTable, feed: DataFrame) -> DataFrame:
    """Append the feed rows newer than the high-water mark and return the full staff list.

    The rows go into a new partition, so existing rows are neither shuffled nor rewritten.
    """
    new_rows = get_incremental_rows(
        with_parsed_dates(feed), table.read().select(*EMPLOYEE_COLUMNS), "last_updated"
    )
    table.replace_partitions(
        new_rows.withColumn("load_number", lit(table.version.number)), []
    )
    return table.read().select(*EMPLOYEE_COLUMNS)


def init_delivery_log(table: VersionedTable, employees: DataFrame) -> None:
    """Initialize a table for ``load_pending_deliveries``, partitioned by delivery."""
    rows = employees.distinct().withColumn("loaded_from", lit(None).cast("date"))
    table.replace(rows, _DELIVERY_PARTITIONING, {"loaded": []})


def load_pending_deliveries(
    table: VersionedTable, feed: DataFrame, stop_after: int | None = None
) -> None:
    """Load pending deliveries, oldest first, recomputing the high-water mark for each.

    Each delivery adds only its own partition and is marked as loaded in the same commit. A run can
    therefore resume after failing at any point or stopping after ``stop_after`` deliveries.
    """
    pending = [
        (date, rows)
        for date, rows in split_by_delivery(with_parsed_dates(feed)).items()
        if date.isoformat() not in table.notes["loaded"]
    ]
    for date, rows in pending[:stop_after]:
        new_rows = get_incremental_rows(
            rows, table.read().select(*EMPLOYEE_COLUMNS), "last_updated"
        )
        loaded_dates = [*table.notes["loaded"], date.isoformat()]
        table.replace_partitions(
            new_rows.withColumn("loaded_from", lit(date)), [], {"loaded": loaded_dates}
        )


def classify_feed_rows(employees: DataFrame, feed: DataFrame) -> DataFrame:
    """Classify feed rows against the high-water mark and flag those already loaded.

    A row that is neither ``new`` nor loaded is a change that a high-water mark load would miss.
    """
    high_water_mark = lit(get_high_water_mark(employees, "last_updated")).cast("date")
    date = col("last_updated")
    status = (
        when(high_water_mark.isNull() | (date > high_water_mark), "new")
        .when(date.isNull(), "undated")
        .when(date == high_water_mark, "at_mark")
        .otherwise("late")
    )
    loaded = (
        employees.select(*EMPLOYEE_COLUMNS).distinct().withColumn("loaded", lit(True))
    )
    return join_groups(with_parsed_dates(feed), loaded, EMPLOYEE_COLUMNS).select(
        "feed_id",
        "id",
        date.alias("feed_date"),
        high_water_mark.alias("mark"),
        status.alias("status"),
        col("loaded").isNotNull().alias("already_loaded"),
    )
