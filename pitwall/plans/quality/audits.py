"""Table-level audits: referential integrity, duplicate keys and column profiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, NumericType, StructField

from pitwall.functions.nulls import all_not_null
from pitwall.functions.parsing import NULL_MARKERS
from pitwall.operators.joins import union_by_name


def audit_foreign_keys(
    tables: Mapping[str, DataFrame],
    foreign_keys: Mapping[str, Sequence[str]],
    parent_tables: Mapping[str, str],
) -> DataFrame:
    """Count null and orphaned rows for each foreign key column.

    ``foreign_keys`` lists each table's foreign key columns, and ``parent_tables`` maps each column
    to the table it references. Each table is scanned once and aggregated by id before the join.
    """
    key_counts = union_by_name(
        _value_counts(tables[table], {name: col(name) for name in columns}).withColumn(
            "table_name", lit(table)
        )
        for table, columns in foreign_keys.items()
    )
    parent_keys = union_by_name(
        tables[parent]
        .select(lit(name), name, lit(True))
        .toDF("column_name", "value", "known")
        for name, parent in parent_tables.items()
    ).distinct()
    is_orphan = col("value").isNotNull() & col("known").isNull()
    return (
        key_counts.join(parent_keys, ["column_name", "value"], "left")
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            _count_rows_where(col("value").isNull()).alias("null_rows"),
            _count_rows_where(is_orphan).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_ids"),
        )
    )


def audit_key_uniqueness(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return a one-row summary of null keys, duplicate keys and keys with conflicting values."""
    # Comparing each key's min and max row takes one shuffle; counting distinct rows takes two.
    payload = struct(*(name for name in df.columns if name not in key_cols))
    key_stats = df.groupBy(*key_cols).agg(
        count("*").alias("rows"),
        (F.min(payload) != F.max(payload)).alias("conflicting"),
    )
    is_key_complete = all_not_null(*key_cols)
    return key_stats.agg(
        _count_rows_where(lit(True)).alias("row_count"),
        _count_rows_where(~is_key_complete).alias("null_key_rows"),
        count_if(is_key_complete).alias("distinct_keys"),
        count_if(is_key_complete & (col("rows") > 1)).alias("repeated_keys"),
        count_if(is_key_complete & col("conflicting")).alias("conflicting_keys"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null, placeholder and exact distinct counts and range in one scan.

    For string columns, the range is the minimum and maximum length.
    """
    value_structs = {field.name: _to_value_struct(field) for field in df.schema}
    value_or_length = coalesce(
        "value.fraction", "value.whole", length("value.text")
    ).cast("double")
    return (
        _value_counts(df, value_structs)
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            _count_rows_where(value_or_length.isNull()).alias("null_count"),
            _count_rows_where(col("value.text").isin(*NULL_MARKERS)).alias(
                "placeholder_count"
            ),
            count(value_or_length).alias("distinct_count"),
            F.min(value_or_length).alias("min_value"),
            F.max(value_or_length).alias("max_value"),
        )
    )


def _value_counts(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Count rows per ``column_name`` and ``value``.

    Each column also gets a zero-count entry, so that an empty table is still reported.
    """
    entries = (
        struct(lit(n).alias("column_name"), v.alias("value"))
        for n, v in columns.items()
    )
    counts = df.select(inline(array(*entries))).groupBy("column_name", "value").count()
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(columns))).alias("column_name"), lit(0).alias("count")
    )
    return union_by_name([counts, zero_counts]).withColumnRenamed("count", "rows")


def _to_value_struct(field: StructField) -> Column:
    """Wrap any column in a common struct type. Casting large ids to double would lose precision."""
    if isinstance(field.dataType, IntegralType):
        target_field = "whole"
    else:
        target_field = "fraction" if isinstance(field.dataType, NumericType) else "text"
    field_types = {"whole": "bigint", "fraction": "double", "text": "string"}
    return struct(
        *(
            (col(field.name) if name == target_field else lit(None))
            .cast(sql_type)
            .alias(name)
            for name, sql_type in field_types.items()
        )
    )


def _count_rows_where(condition: Column) -> Column:
    return coalesce(F.sum(when(condition, col("rows"))), lit(0))
