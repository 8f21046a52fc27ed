"""Audit columns for data lineage and ingestion time."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import current_timestamp, lit


def ingestion_timestamp(as_of: datetime.datetime | None = None) -> Column:
    """Return the run timestamp, identical for all rows. Override with ``as_of`` for backfills."""
    return current_timestamp() if as_of is None else lit(as_of)


def with_ingestion_date(
    df: DataFrame, as_of: datetime.datetime | None = None
) -> DataFrame:
    """Add the load timestamp as ``ingestion_date``."""
    return df.withColumn("ingestion_date", ingestion_timestamp(as_of))


def with_lineage(
    df: DataFrame, data_source: str = "", file_date: str | None = None
) -> DataFrame:
    """Add the ``data_source`` and ``file_date`` lineage columns."""
    return df.withColumns(
        {"data_source": lit(data_source), "file_date": lit(file_date).cast("string")}
    )
