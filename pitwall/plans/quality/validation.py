"""Record-level validation of raw files, so that an invalid record does not fail the whole load.

Each validation function returns one row per record with its source location and ``status``. If the
status is ``ok``, the row holds the dataset's typed columns; otherwise it holds the raw ``text``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    forall,
    get,
    lit,
    posexplode_outer,
    size,
    split,
    to_json,
    when,
)

from pitwall.functions.json_text import (
    elements,
    is_missing,
    is_object,
    member,
    cast_json_value,
)
from pitwall.functions.nulls import all_not_null
from pitwall.functions.parsing import is_full_match, missing_as_null, parse_integer
from pitwall.sources.datasets import LAP_TIMES, RESULTS, Dataset
from pitwall.sources.raw_text import (
    filter_files_by_dataset,
    parse_json_lines,
    lines,
    with_parsed_json,
)
from pitwall.sources.writers import write_parquet

OK = "ok"


@dataclass(frozen=True)
class ValidatedLoad:
    """Stored validation output, partitioned into accepted and quarantined records."""

    records: DataFrame

    @classmethod
    def store(cls, validated: DataFrame, path: str) -> ValidatedLoad:
        """Write both partitions in one pass, so the text is parsed once and they are consistent."""
        verdict = when(col("status") == OK, "accepted").otherwise("quarantined")
        records = validated.withColumn("verdict", verdict)
        return cls(write_parquet(records, path, ["verdict"], rebalance=False))

    @property
    def accepted(self) -> DataFrame:
        """The valid records, with typed columns."""
        return self.records.filter(col("verdict") == "accepted").drop(
            "status", "text", "verdict"
        )

    @property
    def quarantined(self) -> DataFrame:
        """The invalid records, with their source location, raw text and rejection reason."""
        location_cols = self.records.columns[: self.records.columns.index("status")]
        rejected = self.records.filter(col("verdict") == "quarantined")
        return rejected.select(*location_cols, "text", col("status").alias("reason"))


def check_result_lines(raw_files: DataFrame) -> DataFrame:
    """Classify each result line as ``malformed``, ``bad_id``, ``bad_value`` or ``ok``.

    Only fields that the standings depend on can reject a line; other unparsable values become null.
    """
    record = col("record")
    typed = parse_json_lines(filter_files_by_dataset(raw_files, RESULTS)).withColumns(
        _extract_typed_fields(record, RESULTS)
    )
    parse_failures = (
        col(name).isNull() & ~is_missing(member(record, name))
        for name in ("position", "points")
    )
    status = (
        when(~is_object(record), "malformed")
        .when(
            ~all_not_null("result_id", "race_id", "driver_id", "constructor_id"),
            "bad_id",
        )
        .when(reduce(or_, parse_failures), "bad_value")
        .otherwise(OK)
    )
    return _build_validated_records(typed, "line_no", status, RESULTS)


def validate_lap_lines(raw_files: DataFrame) -> DataFrame:
    """Classify each lap line as ``field_count``, ``bad_number``, ``missing_key`` or ``ok``."""
    values, parse_failures = {}, []
    for index, (source_name, name) in enumerate(LAP_TIMES.cleaned_names.items()):
        field = missing_as_null(get("fields", index))
        sql_type = LAP_TIMES.columns[source_name]
        values[name] = field if sql_type == "string" else parse_integer(field, sql_type)
        parse_failures.append(field.isNotNull() & col(name).isNull())
    split_lines = lines(filter_files_by_dataset(raw_files, LAP_TIMES)).withColumn(
        "fields", split("text", ",")
    )
    status = (
        when(size("fields") != len(values), "field_count")
        .when(reduce(or_, parse_failures), "bad_number")
        .when(~all_not_null("race_id", "driver_id", "lap"), "missing_key")
        .otherwise(OK)
    )
    return _build_validated_records(
        split_lines.withColumns(values), "line_no", status, LAP_TIMES
    )


def check_documents(raw_files: DataFrame, dataset: Dataset) -> DataFrame:
    """Classify the objects in multi-line JSON files, numbered from 1, as ``bad_id`` or ``ok``.

    A file that is neither an object nor an array of objects yields only record 0, with status
    ``empty`` or ``malformed``, so a truncated file is never partially loaded. A record with one
    invalid id keeps the other for traceability.
    """
    document = col("document")
    record = col("record")
    items = coalesce(elements(document), array(document))
    file_error = when(
        is_full_match(col("content"), r"\s*") | (size("items") == 0), "empty"
    ).when(~forall("items", is_object), "malformed")
    files = (
        with_parsed_json(
            filter_files_by_dataset(raw_files, dataset), "content", "document"
        )
        .withColumn("items", items)
        .withColumn("file_fault", file_error)
    )
    is_valid_file = col("file_fault").isNull()
    records = files.select(
        "file_id",
        "file_date",
        "file_fault",
        when(~is_valid_file, col("content")).alias("broken_content"),
        when(is_valid_file, col("items")).alias("items"),
    ).select("*", posexplode_outer("items").alias("index", "record"))
    typed = records.withColumns(
        {
            "record_no": coalesce(col("index") + 1, lit(0)),
            "text": coalesce("broken_content", to_json(record)),
            **_extract_typed_fields(record, dataset),
        }
    )
    status = coalesce(
        "file_fault",
        when(~all_not_null("race_id", "driver_id"), "bad_id").otherwise(OK),
    )
    return _build_validated_records(
        typed, "record_no", status, dataset, always=("race_id", "driver_id")
    )


def _extract_typed_fields(record: Column, dataset: Dataset) -> Mapping[str, Column]:
    return {
        name: cast_json_value(member(record, source_name), dataset.columns[source_name])
        for source_name, name in dataset.cleaned_names.items()
    }


def _build_validated_records(
    typed: DataFrame,
    number_col: str,
    status: Column,
    dataset: Dataset,
    always: Sequence[str] = (),
) -> DataFrame:
    is_valid = col("status") == OK
    values = (
        col(name) if name in always else when(is_valid, col(name)).alias(name)
        for name in dataset.cleaned_names.values()
    )
    text = when(~is_valid, col("text")).alias("text")
    with_status = typed.withColumn("status", status)
    records = with_status.select(
        "file_id", "file_date", number_col, "status", *values, text
    )
    return records.withColumns(dataset.derive())
