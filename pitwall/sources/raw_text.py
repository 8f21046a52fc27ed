"""Parse raw files, loaded as one text row per file, into lines and records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    posexplode,
    size,
    split,
    transform,
)

from pitwall.functions.csv_text import csv_fields
from pitwall.functions.json_text import parse_json_document
from pitwall.functions.parsing import missing_as_null
from pitwall.sources.datasets import Dataset

_LINE_END = r"\r?\n"


def filter_files_by_dataset(files_df: DataFrame, *datasets: Dataset) -> DataFrame:
    """Return the files that belong to the given datasets."""
    return files_df.filter(col("dataset").isin([dataset.name for dataset in datasets]))


def lines(files_df: DataFrame) -> DataFrame:
    """Return each non-empty line as ``text``. ``line_no`` is 1-based and counts empty lines."""
    exploded_lines = posexplode(split("content", _LINE_END)).alias("line_no", "text")
    return (
        files_df.select("*", exploded_lines)
        .drop("content")
        .filter(col("text") != "")
        .withColumn("line_no", col("line_no") + 1)
    )


def parse_json_lines(files_df: DataFrame) -> DataFrame:
    """Parse each non-empty line into ``record``, which is null for invalid JSON."""
    return with_parsed_json(lines(files_df), "text", "record")


def with_parsed_json(df: DataFrame, input_column: str, output_column: str) -> DataFrame:
    """Parse a JSON string column into ``output_column``. Duplicate keys keep their last value.

    The parse is wrapped in a generator (``explode``) because Spark would inline a plain expression
    into every downstream filter and reparse the text for each.
    """
    # Spark reads this setting at execution time, so it must stay set on the session.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df.withColumn(
        output_column, explode(array(parse_json_document(col(input_column))))
    )


def first_line() -> Column:
    """Return the first line of a file's ``content``."""
    return get(split("content", _LINE_END, 2), 0)


def with_header(files_df: DataFrame) -> DataFrame:
    """Parse each CSV file's first line into ``header``, dropping files where that line is empty."""
    return files_df.filter(first_line() != "").withColumn(
        "header", csv_fields(first_line())
    )


def parse_csv_records(files_df: DataFrame) -> DataFrame:
    """Return records whose ``fields`` match the ``header`` length, with missing values as null."""
    return (
        lines(with_header(files_df))
        .filter(col("line_no") > 1)
        .withColumn("fields", transform(csv_fields(col("text")), missing_as_null))
        .filter(size("fields") == size("header"))
    )
