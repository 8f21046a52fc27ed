"""Backfill of deliveries that are stored as raw text.

Unlike a full load, a weekly delivery holds only some rows of each dataset, and some of its records
are invalid. Those are quarantined, and the rest are upserted by key into ``delivered_<dataset>``.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    forall,
    from_json,
    inline,
    lit,
    posexplode_outer,
    size,
    split,
    struct,
    when,
)
from pyspark.sql.types import StructType

from pitwall.functions.csv_text import csv_fields, get_field_by_name
from pitwall.functions.json_text import elements, is_object, member, cast_json_value
from pitwall.functions.parsing import (
    is_full_match,
    missing_as_null,
    parse_float,
    parse_integer,
    parse_iso_date,
)
from pitwall.operators.audit import with_ingestion_date
from pitwall.operators.merge import merge_into
from pitwall.session import materialize, run_concurrently
from pitwall.sources import datasets
from pitwall.sources.catalog import Layer
from pitwall.sources.datasets import DATASETS, Dataset
from pitwall.sources.partitioning import Partitioning, estimate_group_count
from pitwall.sources.raw_text import (
    filter_files_by_dataset,
    first_line,
    parse_json_lines,
    lines,
    with_parsed_json,
)
from pitwall.sources.versioned import VersionedTable
from pitwall.sources.writers import quarantine

# A record's source location. Also the deduplication order: the latest record per key is kept.
LINEAGE_COLUMNS = ("file_date", "file_id", "record_no")

_DIAGNOSTIC_COLUMNS = ("file_name", "text", "reason")
_LOAD_LOG_SCHEMA = "file_date date, dataset string, accepted bigint, rejected bigint, stored_rows bigint"

# Records with their raw ``text`` and a well-formedness flag (``sound``), plus a typed field getter.
ParsedRecords = tuple[DataFrame, Callable[[str, str], Column]]


def backfill(
    raw_files: DataFrame, processed: Layer, data_source: str = ""
) -> DataFrame:
    """Load pending deliveries, oldest first, and return the full load log.

    Each table stores its own log entries. An entry is written after its merge, and merges are
    idempotent, so a run can be interrupted at any point. A delivery with new files is reloaded.
    """
    spark = raw_files.sparkSession
    file_counts = (
        filter_files_by_dataset(raw_files, *DATASETS)
        .groupBy("file_date", "dataset")
        .count()
    )
    deliveries = sorted(file_counts.collect())

    def backfill_dataset(dataset: Dataset) -> list[dict]:
        table = VersionedTable(spark, processed.path(f"delivered_{dataset.name}"))
        pending = {
            str(date): file_count
            for date, name, file_count in deliveries
            if name == dataset.name
            and table.notes.get(str(date), {}).get("files") != file_count
        }
        if pending:
            files = filter_files_by_dataset(raw_files, dataset).filter(
                col("file_date").isin(*pending)
            )
            records = materialize(_validate_records(files, dataset, data_source))
            rejected = records.select(*LINEAGE_COLUMNS, *_DIAGNOSTIC_COLUMNS).filter(
                "reason IS NOT NULL"
            )
            quarantine_path = processed.path(f"quarantine/delivered_{dataset.name}")
            quarantine(rejected, quarantine_path, col("reason"))
            _merge_pending_deliveries(table, records, dataset, pending)
        return list(table.notes.values())

    log_json = json.dumps(
        [
            entry
            for entries in run_concurrently(spark, backfill_dataset, DATASETS)
            for entry in entries
        ]
    )
    return spark.range(1).select(
        inline(from_json(lit(log_json), f"array<struct<{_LOAD_LOG_SCHEMA}>>"))
    )


def _merge_pending_deliveries(
    table: VersionedTable, records: DataFrame, dataset: Dataset, pending: dict[str, int]
) -> None:
    merge_keys = [dataset.cleaned_names[name] for name in _get_merge_keys(dataset)]
    is_valid = col("reason").isNull()
    accepted = records.filter(is_valid).drop(*_DIAGNOSTIC_COLUMNS)
    partitioning = Partitioning.by_id_groups(
        merge_keys[0], estimate_group_count(records)
    )
    table.create_if_missing(accepted.schema, partitioning)
    count_rows = records.groupBy("file_date", is_valid).count().collect()
    counts = {(str(date), valid): count for date, valid, count in count_rows}
    for date, file_count in pending.items():
        merge_into(
            table,
            accepted.filter(col("file_date") == date),
            merge_keys,
            LINEAGE_COLUMNS,
        )
        entry = {
            "file_date": date,
            "dataset": dataset.name,
            "files": file_count,
            "accepted": counts.get((date, True), 0),
            "rejected": counts.get((date, False), 0),
            "stored_rows": table.read().count(),
        }
        table.add_notes({date: entry})


def _get_merge_keys(dataset: Dataset) -> list[str]:
    """Return the dataset's ID column, or the composite key of race, driver and lap or stop."""
    return list(dataset.columns)[
        : 3 if dataset in (datasets.LAP_TIMES, datasets.PIT_STOPS) else 1
    ]


def _validate_records(
    files: DataFrame, dataset: Dataset, data_source: str
) -> DataFrame:
    """Return typed records with lineage, plus the raw text and reason for rejected records."""
    parse_records = (
        _parse_json_records
        if dataset.file_format.source == "json"
        else _parse_csv_records
    )
    records, get_field = parse_records(files, dataset)
    cleaned_names = dataset.cleaned_names
    has_valid_key = lit(True)
    for name in _get_merge_keys(dataset):
        is_castable = get_field(name, dataset.columns[name]).isNotNull()
        has_valid_key &= is_castable & is_full_match(
            get_field(name, "string"), "[0-9]+"
        )
    reason = when(~col("sound"), "malformed").when(~has_valid_key, "bad_key")
    typed_records = records.withColumn("reason", reason).select(
        *(
            get_field(name, sql_type).alias(cleaned_names[name])
            for name, sql_type in dataset.columns.items()
        ),
        *LINEAGE_COLUMNS,
        lit(data_source).alias("data_source"),
        "file_name",
        when(col("reason").isNotNull(), col("text")).alias("text"),
        "reason",
    )
    return with_ingestion_date(typed_records)


def _parse_csv_records(files: DataFrame, dataset: Dataset) -> ParsedRecords:
    if dataset.file_format is datasets.CSV_WITH_HEADER:
        records = lines(files.withColumn("header", csv_fields(first_line()))).filter(
            "line_no > 1"
        )
        records = records.withColumn("fields", csv_fields(col("text")))
    else:
        header = lit(list(dataset.columns))
        records = lines(files).withColumns(
            {"header": header, "fields": split("text", ",")}
        )

    def get_field(name: str, sql_type: str) -> Column:
        text = missing_as_null(get_field_by_name(col("header"), col("fields"), name))
        if sql_type == "date":
            return parse_iso_date(text)
        if sql_type == "double":
            return parse_float(text)
        return text if sql_type == "string" else parse_integer(text, sql_type)

    numbered_records = records.withColumnRenamed("line_no", "record_no")
    return (
        numbered_records.withColumn("sound", size("fields") == size("header")),
        get_field,
    )


def _parse_json_records(files: DataFrame, dataset: Dataset) -> ParsedRecords:
    record = col("record")
    document = col("document")
    if dataset.file_format is datasets.JSON_LINES:
        records = parse_json_lines(files).withColumnRenamed("line_no", "record_no")
    else:
        # A file containing anything other than JSON objects yields a single null record.
        items = coalesce(elements(document), array(document))
        all_objects = forall(items, is_object)
        records = (
            with_parsed_json(files, "content", "document")
            .withColumns(
                {
                    "items": when(all_objects, items),
                    "text": when(~all_objects, col("content")),
                }
            )
            .select("*", posexplode_outer("items").alias("index", "record"))
            .filter("index IS NOT NULL OR text IS NOT NULL")
            .withColumn("record_no", coalesce(col("index") + 1, lit(0)))
        )

    def get_field(path: str, sql_type: str) -> Column:
        if not sql_type.startswith("struct"):
            return cast_json_value(member(record, path), sql_type)
        nested_fields = (
            get_field(f"{path}.{field.name}", field.dataType.simpleString()).alias(
                field.name
            )
            for field in StructType.fromDDL(sql_type)
        )
        return when(is_object(member(record, path)), struct(*nested_fields))

    return records.withColumn("sound", is_object(record)), get_field
