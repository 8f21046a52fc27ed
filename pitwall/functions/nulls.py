"""Null filters that, unlike ``dropna``, support predicate pushdown."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def all_not_null(*columns: str) -> Column:
    """Check whether all the given columns are non-null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def select_non_null(df: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns, dropping rows where any of them is null."""
    return df.filter(all_not_null(*columns)).select(*columns)
