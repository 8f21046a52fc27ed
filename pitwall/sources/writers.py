"""Writers that overwrite unversioned output directories."""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import lit

from pitwall.sources.files import Folder

# By default, Spark's CSV writer trims values and escapes with backslashes.
LOSSLESS_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}

ROWS_PER_EXPORT_FILE = 1_000_000

_DROPPED_MARKER = "_DROPPED"
# Matches Spark write output: data files, marker files, their checksums and partition directories.
_SPARK_OUTPUT = re.compile(r"\.?(part-|_)|\.spark-staging|\w+=")


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), rebalance: bool = True
) -> DataFrame:
    """Overwrite a Parquet directory and return a DataFrame that reads it back."""
    _check_replaceable(df, path)
    writer = _partitioned_writer(df, partition_by, rebalance)
    writer.option("partitionOverwriteMode", "static").parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def quarantine(rejected: DataFrame, path: str, reason: str | Column) -> None:
    """Quarantine rejected rows by ``file_date``. Reloading a delivery overwrites its partition."""
    writer = _partitioned_writer(
        rejected.withColumn("reason", lit(reason)), ["file_date"]
    )
    writer.option("partitionOverwriteMode", "dynamic").parquet(path, mode="overwrite")


def is_published(folder: Folder) -> bool:
    """Return whether an unversioned directory has a completed write not marked as dropped."""
    return folder.exists("_SUCCESS") and not folder.exists(_DROPPED_MARKER)


def mark_dropped(folder: Folder) -> None:
    """Mark an unversioned directory as dropped. The next overwrite clears the marker."""
    if is_published(folder):
        folder.add_text(_DROPPED_MARKER, "")


def export_csv(
    df: DataFrame, path: str, order_by: Sequence[str], files: int | None = None
) -> None:
    """Overwrite a directory with globally sorted CSV files, each with a header.

    Each file is written by one task. ``files`` defaults to one per million rows. The remaining
    columns break ties in range partitioning, so a skewed sort key can span several files.
    """
    _check_replaceable(df, path)
    files = files or df.count() // ROWS_PER_EXPORT_FILE + 1
    range_columns = [*order_by, *(name for name in df.columns if name not in order_by)]
    sorted_df = df.repartitionByRange(files, *range_columns).sortWithinPartitions(
        *order_by
    )
    sorted_df.write.options(**LOSSLESS_CSV_OPTIONS).csv(
        path, mode="overwrite", header=True
    )


def _partitioned_writer(
    df: DataFrame, partition_by: Sequence[str], rebalance: bool = True
) -> DataFrameWriter:
    """Return a writer partitioned by ``partition_by``.

    Rebalancing keeps the file count per partition low while spreading large partitions over many
    tasks. The shuffle is not worth it when there are only a few partitions.
    """
    if partition_by and rebalance:
        df = df.hint("rebalance", *partition_by)
    return df.write.partitionBy(*partition_by)


def _check_replaceable(df: DataFrame, path: str) -> None:
    """Raise if the target contains input or unrelated files, which an overwrite would delete."""
    target = Folder(df.sparkSession, path)
    if not target.exists():
        return
    folder = _normalize_slashes(f"{target.absolute}/")
    if any(
        _normalize_slashes(unquote(file)).startswith(folder) for file in df.inputFiles()
    ):
        raise ValueError(
            f"Cannot replace {path}: the rows to be written are read from it"
        )
    if unexpected := [name for name in target.names() if not _SPARK_OUTPUT.match(name)]:
        raise ValueError(
            f"Cannot replace {path}: it holds other files, such as {unexpected[0]}"
        )


def _normalize_slashes(location: str) -> str:
    """Collapse repeated slashes, since Spark reports a path as either ``file:/a`` or ``file:///a``."""
    return re.sub("/+", "/", location)
