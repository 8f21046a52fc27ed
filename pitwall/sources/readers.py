"""Readers for source CSV and JSON files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, regexp_extract, row_number, shiftleft, unix_date

from pitwall.functions.parsing import parse_iso_date
from pitwall.session import materialize
from pitwall.sources.datasets import CSV_WITH_HEADER, Dataset, FileFormat

# Captures the delivery date, the path within the delivery and the dataset (file or directory) name.
_DELIVERED_PATH = r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/(([^/.]+)[^/]*(?:/[^/]+)?)$"


@dataclass(frozen=True)
class Delivery:
    """A batch of files from the provider.

    Attributes:
        raw_location: Root directory with one subdirectory per delivery date.
        file_date: Subdirectory to read. If unset, files are read directly from ``raw_location``.
        data_source: Provider name, added to every ingested row.
        strict: Whether a record that does not match the schema fails the read. Otherwise,
            malformed values become null.
        line_breaks: Whether to allow multiline quoted fields in headerless CSV too. Each such
            file is then read by a single task.
    """

    raw_location: str
    file_date: str | None = None
    data_source: str = ""
    strict: bool = True
    line_breaks: bool = False

    def path(self, dataset: Dataset) -> str:
        """Return the path to a dataset in this delivery."""
        parts = (self.raw_location.rstrip("/"), self.file_date, dataset.file_name)
        return "/".join(part for part in parts if part)


def read_files(
    spark: SparkSession,
    path: str,
    file_format: FileFormat,
    schema: str,
    strict: bool = True,
) -> DataFrame:
    """Read a file or directory with an explicit schema, avoiding a schema inference pass."""
    mode = "FAILFAST" if strict else "PERMISSIVE"
    return spark.read.load(
        path, file_format.source, schema, mode=mode, **file_format.options
    )


def read_dated_batch(
    spark: SparkSession, delivery: Delivery, dataset: Dataset
) -> DataFrame:
    """Read one dataset from a delivery without listing the files of other deliveries."""
    file_format = dataset.file_format.with_line_breaks(delivery.line_breaks)
    return read_files(
        spark, delivery.path(dataset), file_format, dataset.schema, delivery.strict
    )


def read_csv_inferred(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read CSV with a header and infer its schema, at the cost of a second pass.

    ``options`` are passed to Spark's reader; day-first dates need ``dateFormat="dd/MM/yyyy"``. Only
    full ISO timestamps are inferred as timestamps, since Spark would otherwise add today's date to
    time-only values.
    """
    defaults = {
        **CSV_WITH_HEADER.options,
        "inferSchema": "true",
        # Spark generates names for unnamed columns, which would then fail header validation.
        "enforceSchema": "true",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSS][XXX]",
    }
    return spark.read.options(**{**defaults, **options}).csv(path)


def read_raw_files(spark: SparkSession, raw_location: str) -> DataFrame:
    """Read each file of every dated delivery as one row of raw text, for the validation jobs.

    ``file_id`` increases by delivery date, then file name. IDs are assigned from a separate file
    listing that excludes the content. Spark does not list zero-length files.
    """
    options = {"wholetext": True, "recursiveFileLookup": True}
    file_date, file_name, dataset = (
        regexp_extract("_metadata.file_path", _DELIVERED_PATH, group)
        for group in (1, 2, 3)
    )
    files_df = spark.read.text(raw_location, **options).select(
        parse_iso_date(file_date).alias("file_date"),
        dataset.alias("dataset"),
        file_name.alias("file_name"),
        col("value").alias("content"),
    )
    # The binaryFile source lists the same file names without opening any file.
    listing_df = spark.read.load(raw_location, "binaryFile", **options).select(
        parse_iso_date(file_date).alias("file_date"), file_name.alias("file_name")
    )
    file_number = row_number().over(
        Window.partitionBy("file_date").orderBy("file_name")
    )
    file_id = shiftleft(unix_date("file_date").cast("bigint"), 32) + file_number
    file_ids_df = materialize(listing_df.withColumn("file_id", file_id))
    return files_df.join(file_ids_df, ["file_date", "file_name"]).select(
        "file_id", "file_date", "dataset", "file_name", "content"
    )
