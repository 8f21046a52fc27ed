"""Department metrics. Department names are matched exactly, and null forms its own group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, desc_nulls_last, expr, last_day

from pitwall.functions.nulls import all_not_null
from pitwall.operators.ranking import get_nth_highest_rows


def headcount(employees: DataFrame) -> DataFrame:
    """Count the distinct records per department, largest first."""
    counts = (
        employees.distinct()
        .groupBy("department")
        .agg(count("*").alias("employee_count"))
    )
    return counts.orderBy(desc("employee_count"))


def get_max_salary(employees: DataFrame) -> DataFrame:
    """Return the maximum salary per department, highest first."""
    salaries = employees.groupBy("department").agg(F.max("salary").alias("max_salary"))
    return salaries.orderBy(desc_nulls_last("max_salary"))


def get_employees_with_nth_salary(employees: DataFrame, n: int) -> DataFrame:
    """Return the distinct records with their department's Nth-highest salary. Nulls rank last.

    Duplicates do not affect which salary that is, so only the small result is deduplicated.
    """
    return get_nth_highest_rows(employees, ["department"], "salary", n).distinct()


def compute_monthly_payroll(history: DataFrame) -> DataFrame:
    """Compute month-end headcount and annual payroll for each month in which a department changed.

    Each period contributes a positive delta at its start and a negative delta at its end. A running
    sum of the deltas avoids a range join between periods and months.
    """
    monthly_deltas = (
        history.selectExpr("*", "stack(2, valid_from, 1, valid_to, -1) AS (day, n)")
        .filter(all_not_null("day"))
        .groupBy("department", last_day("day").alias("month_end"))
        .agg(
            F.sum("n").alias("people"),
            expr("sum(n * coalesce(salary, 0L))").alias("pay"),
        )
    )
    # Window partitions stay small: each department has at most one row per month.
    running_window = Window.partitionBy("department").orderBy("month_end")
    return monthly_deltas.select(
        "department",
        "month_end",
        F.sum("people").over(running_window).alias("headcount"),
        F.sum("pay").over(running_window).alias("payroll"),
    )
