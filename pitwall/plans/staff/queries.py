"""Entry points for staff data.

Entry points that persist data write to ``warehouse``. If it is omitted, each run creates a scratch
warehouse in the shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pitwall.operators.incremental import iter_pending_deliveries
from pitwall.operators.joins import union_by_name
from pitwall.plans.staff import departments, feed, versions
from pitwall.sources.archive import Archive
from pitwall.sources.catalog import Warehouse, write_table
from pitwall.sources.datasets import CSV_WITH_HEADER
from pitwall.sources.readers import read_files
from pitwall.sources.versioned import VersionedTable
from pitwall.sources.writers import export_csv, quarantine


def department_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each department's employee records, largest department first."""
    return departments.headcount(Archive(spark, data_dir).employees)


def department_max_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's maximum salary, highest first."""
    return departments.get_max_salary(Archive(spark, data_dir).employees)


def nth_highest_salary(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """List the employees with the Nth-highest distinct salary in their department."""
    return departments.get_employees_with_nth_salary(
        Archive(spark, data_dir).employees, n
    )


def department_payroll_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's headcount and payroll over time, counting each employee once."""
    archive = Archive(spark, data_dir)
    return departments.compute_monthly_payroll(
        versions.build_scd2_history(archive.employees, archive.employee_feed)
    )


def employee_feed_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which feed rows a high-water mark load would include and which it would miss."""
    archive = Archive(spark, data_dir)
    return feed.classify_feed_rows(archive.employees, archive.employee_feed)


def employee_incremental_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append the feed rows newer than the high-water mark to the employee table."""
    return _load_staff(spark, data_dir, warehouse or Warehouse.scratch(spark)).orderBy(
        "id"
    )


def staff_load_to_reports(
    spark: SparkSession,
    data_dir: str,
    n: int = 2,
    files: int | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load new feed rows, then build the department reports and export the updated staff list.

    The ``report`` column identifies each row's source: ``headcount``, ``max_salary``,
    ``nth_salary`` or ``export`` (the rows read back from the exported CSV).
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    staff = _load_staff(spark, data_dir, warehouse)
    reports = {
        "export": _export_staff(staff, warehouse, files),
        "nth_salary": departments.get_employees_with_nth_salary(staff, n).drop("rank"),
        "max_salary": departments.get_max_salary(staff).withColumnRenamed(
            "max_salary", "salary"
        ),
        "headcount": departments.headcount(staff),
    }
    return union_by_name(
        df.select(lit(name).alias("report"), "*") for name, df in reports.items()
    )


def resume_employee_loads(
    spark: SparkSession,
    data_dir: str,
    stop_after: int | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load the feed one delivery at a time, resuming from the last run in the warehouse."""
    archive = Archive(spark, data_dir)
    layer = (warehouse or Warehouse.scratch(spark)).processed
    table = VersionedTable(spark, layer.path("employees_by_delivery"))
    if not table.exists():
        feed.init_delivery_log(table, archive.employees)
    feed.load_pending_deliveries(table, archive.employee_feed, stop_after)
    return table.read()


def upsert_employees(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the feed to keep one current row per employee, and quarantine rows with a null id."""
    archive = Archive(spark, data_dir)
    layer = (warehouse or Warehouse.scratch(spark)).processed
    table = VersionedTable(spark, layer.path("current_employees"))

    def quarantine_null_ids(df: DataFrame) -> None:
        with_feed_schema = union_by_name(
            [feed.with_parsed_dates(archive.employee_feed).limit(0), df]
        )
        null_id_rows = with_feed_schema.filter(col("id").isNull())
        quarantine(null_id_rows, layer.path("quarantine/employees"), "missing_id")

    if not table.exists():
        quarantine_null_ids(archive.employees)
        versions.init_current_table(table, archive.employees)
    for delivery, notes in iter_pending_deliveries(table, archive.employee_feed):
        quarantine_null_ids(feed.with_parsed_dates(delivery))
        versions.merge_feed(table, delivery, notes)
    return table.read()


def employee_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each employee's department and salary."""
    archive = Archive(spark, data_dir)
    layer = (warehouse or Warehouse.scratch(spark)).presentation
    history = versions.build_scd2_history(archive.employees, archive.employee_feed)
    return write_table(history, layer, "employee_history")


def employee_csv_export(
    spark: SparkSession,
    data_dir: str,
    files: int | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Export the distinct employee records as CSV, sorted by id, and read the export back.

    Unless ``files`` is given, fewer than a million records are written to a single file.
    """
    staff = Archive(spark, data_dir).employees.distinct()
    return _export_staff(staff, warehouse or Warehouse.scratch(spark), files)


def _load_staff(spark: SparkSession, data_dir: str, warehouse: Warehouse) -> DataFrame:
    archive = Archive(spark, data_dir)
    table = VersionedTable(spark, warehouse.processed.path("employees"))
    if not table.exists():
        feed.init_staff_table(table, archive.employees)
    return feed.load_newer_rows(table, archive.employee_feed)


def _export_staff(
    staff: DataFrame, warehouse: Warehouse, num_files: int | None
) -> DataFrame:
    path = warehouse.presentation.path("employees_export")
    export_csv(staff, path, ["id"], num_files)
    return read_files(staff.sparkSession, path, CSV_WITH_HEADER, feed.EMPLOYEE_SCHEMA)
