"""Incremental loading by high-water mark or by tracking applied deliveries."""

from __future__ import annotations

import datetime
from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pitwall.sources.versioned import VersionedTable


def get_high_water_mark(target: DataFrame, column: str) -> Any:
    """Return the maximum loaded value, or None. As a literal, it allows predicate pushdown."""
    return target.agg(F.max(column)).first()[0]


def filter_after_high_water_mark(
    source: DataFrame, column: str, high_water_mark: Any
) -> DataFrame:
    """Return the rows strictly after the high-water mark, or all rows if it is None."""
    return (
        source
        if high_water_mark is None
        else source.filter(col(column) > lit(high_water_mark))
    )


def get_incremental_rows(
    source: DataFrame, target: DataFrame, column: str
) -> DataFrame:
    """Return the distinct source rows after the target's high-water mark.

    A changed row is appended alongside its old version. Rows at or before the mark, or with a null
    ``column``, are skipped. Rows after the mark cannot already exist in the target, so
    deduplication against the target is only needed when it has no mark.
    """
    high_water_mark = get_high_water_mark(target, column)
    new_rows = filter_after_high_water_mark(source, column, high_water_mark).select(
        *target.columns
    )
    return new_rows.subtract(target) if high_water_mark is None else new_rows.distinct()


def split_by_delivery(feed: DataFrame) -> dict[datetime.date, DataFrame]:
    """Split a feed by ``file_date``, oldest delivery first. Only the dates are collected."""
    dates = sorted(date for (date,) in feed.select("file_date").distinct().collect())
    return {date: feed.filter(col("file_date") == lit(date)) for date in dates}


def iter_pending_deliveries(
    table: VersionedTable, feed: DataFrame, file_date: str | None = None
) -> Iterator[tuple[DataFrame, dict[str, Any]]]:
    """Yield each pending delivery's rows and the notes that mark it as applied, oldest first.

    The notes must be committed together with the delivery's changes. They record its row count, so
    a delivery that has since grown becomes pending again. If ``file_date`` (an ISO date) is given,
    only that delivery is yielded, even if it has already been applied.
    """
    if file_date:
        feed = feed.filter(
            col("file_date") == lit(datetime.date.fromisoformat(file_date))
        )
    for date, row_count in sorted(feed.groupBy("file_date").count().collect()):
        if file_date or table.notes.get(f"applied {date}") != row_count:
            yield feed.filter(col("file_date") == lit(date)), {
                f"applied {date}": row_count
            }
