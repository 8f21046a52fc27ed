"""Header-based reading, type inference and drift detection for files with varying schemas."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    lower,
    when,
)

from pitwall.functions import parsing
from pitwall.functions.csv_text import get_field_by_name
from pitwall.functions.json_text import json_type, members
from pitwall.operators.joins import union_by_name
from pitwall.sources.datasets import Dataset
from pitwall.sources.raw_text import (
    parse_csv_records,
    filter_files_by_dataset,
    parse_json_lines,
    with_header,
)


def read_by_header(
    raw_files: DataFrame, dataset: Dataset, file_date: datetime.date
) -> DataFrame:
    """Read and clean one delivery of a CSV dataset, resolving columns by each file's header.

    Missing columns and unparseable values become null.
    """
    files = filter_files_by_dataset(raw_files, dataset).filter(
        col("file_date") == lit(file_date)
    )
    columns = (
        _parse_as_type(
            get_field_by_name(col("header"), col("fields"), name), sql_type
        ).alias(name)
        for name, sql_type in dataset.columns.items()
    )
    return dataset.clean(parse_csv_records(files).select("file_id", *columns))


def infer_column_types(raw_files: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    """Infer the narrowest type that fits all values of each CSV column, per delivery."""
    files = filter_files_by_dataset(raw_files, *datasets)
    delivery_key = ["dataset", "file_date"]
    column_values = parse_csv_records(files).select(
        *delivery_key,
        inline(arrays_zip("header", "fields")).alias("column_name", "value"),
    )
    # Include the headers so that columns are reported even for files with no valid records.
    header_columns = with_header(files).select(
        *delivery_key, explode("header").alias("column_name")
    )

    value = col("value")
    candidate_types = {
        "int": parsing.parse_integer(value, "int"),
        "bigint": parsing.parse_integer(value, "bigint"),
        "double": when(parsing.is_full_match(value, parsing.DECIMAL_PATTERN), value),
        "date": parsing.parse_iso_date(value),
    }
    inferred_type = when(count(value) == 0, "string")
    for sql_type, parsed in candidate_types.items():
        inferred_type = inferred_type.when(count(parsed) == count(value), sql_type)
    return (
        union_by_name([column_values, header_columns])
        .groupBy(*delivery_key, "column_name")
        .agg(
            inferred_type.otherwise("string").alias("inferred_type"),
            count(value).alias("value_count"),
        )
    )


def detect_schema_drift(raw_files: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    """Report each top-level key and type in JSON Lines files, and whether the key is declared."""
    declared_fields = [
        f"{d.name}.{name.lower()}" for d in datasets for name in d.columns
    ]
    exploded_members = explode(members(col("record"))).alias("field", "value")
    field_values = parse_json_lines(
        filter_files_by_dataset(raw_files, *datasets)
    ).select("*", exploded_members)
    return field_values.groupBy(
        "dataset", "field", json_type(col("value")).alias("json_type")
    ).agg(
        count("*").alias("record_count"),
        count_distinct("file_id").alias("file_count"),
        F.min("file_date").alias("first_date"),
        F.max("file_date").alias("last_date"),
        concat_ws(".", "dataset", lower("field"))
        .isin(declared_fields)
        .alias("declared"),
    )


def _parse_as_type(text: Column, sql_type: str) -> Column:
    if sql_type in ("int", "bigint"):
        return parsing.parse_integer(text, sql_type)
    if sql_type in ("float", "double"):
        return parsing.parse_float(text, sql_type)
    return parsing.parse_iso_date(text) if sql_type == "date" else text
