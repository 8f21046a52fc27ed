"""Warehouse layers and management of their tables in the Spark catalog."""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from pitwall.session import new_work_dir
from pitwall.sources.datasets import FileFormat
from pitwall.sources.files import Folder
from pitwall.sources.partitioning import Partitioning
from pitwall.sources.versioned import VersionedTable, partition_value
from pitwall.sources.writers import mark_dropped

PARTITIONS_PER_STATEMENT = 500


@dataclass(frozen=True)
class Layer:
    """A database and its storage location."""

    database: str
    location: str

    def table(self, name: str) -> str:
        """Return the qualified, quoted name of a table in this layer."""
        return f"{_quote_identifier(self.database)}.{_quote_identifier(name)}"

    def path(self, name: str) -> str:
        """Return the storage path of a table or dataset in this layer."""
        return f"{self.location.rstrip('/')}/{name}"


@dataclass(frozen=True)
class Warehouse:
    """Source files (raw), typed tables (processed) and reporting tables (presentation)."""

    raw: Layer
    processed: Layer
    presentation: Layer

    @classmethod
    def under(cls, root: str, prefix: str = "racing") -> Warehouse:
        """Define the three layers under ``root``, with databases named ``<prefix>_<layer>``."""
        layers = ("raw", "processed", "presentation")
        return cls(
            *(
                Layer(f"{prefix}_{layer}", f"{root.rstrip('/')}/{layer}")
                for layer in layers
            )
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Return a new, empty warehouse in the shared directory, for runs that specify none."""
        return cls.under(new_work_dir(spark), f"run_{uuid.uuid4().hex[:12]}")


def create_database(spark: SparkSession, layer: Layer) -> None:
    """Create the layer's database at its location if it does not exist."""
    database = _quote_identifier(layer.database)
    location = _location(spark, layer.location)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}")


def reset_database(spark: SparkSession, layer: Layer) -> None:
    """Drop the layer's database and all its tables, then recreate it empty.

    Spark deletes a dropped database's entire directory, including unrelated files. To preserve the
    layer's files, the database is pointed at an unused location first. Each table is also marked
    as dropped in storage, so that later sessions do not rediscover it.
    """
    for name in Folder(spark, layer.location).names():
        VersionedTable(spark, layer.path(name)).drop()
        mark_dropped(Folder(spark, layer.path(name)))
    database = _quote_identifier(layer.database)
    if spark.catalog.databaseExists(database):
        temp_location = _location(spark, new_work_dir(spark))
        spark.sql(f"ALTER DATABASE {database} SET LOCATION {temp_location}")
        spark.sql(f"DROP DATABASE {database} CASCADE")
    create_database(spark, layer)


def write_table(
    df: DataFrame,
    layer: Layer,
    name: str,
    partitioning: Partitioning | None = None,
    notes: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Create or replace a Parquet table and return the rows as stored.

    Readers see the previous version until all new files are written.
    """
    _check_not_managed(df.sparkSession, layer.table(name))
    table = VersionedTable(df.sparkSession, layer.path(name))
    table.replace(df, partitioning, notes)
    return _register_table(table, layer, name)


def attach_table(spark: SparkSession, layer: Layer, name: str) -> DataFrame:
    """Register a stored table in the catalog and return its rows.

    Required in a new session when there is no persistent metastore.
    """
    return _register_table(VersionedTable(spark, layer.path(name)), layer, name)


def attach_layer(spark: SparkSession, layer: Layer) -> None:
    """Register every table stored directly under the layer's location in the catalog."""
    create_database(spark, layer)
    for name in Folder(spark, layer.location).names():
        table = VersionedTable(spark, layer.path(name))
        if table.exists():
            _register_table(table, layer, name)


def create_table_as(
    spark: SparkSession, layer: Layer, name: str, query: str
) -> DataFrame:
    """Create or replace a table with the result of a SQL query, which may read that table."""
    return write_table(spark.sql(query), layer, name)


def register_external_table(
    spark: SparkSession,
    layer: Layer,
    name: str,
    path: str,
    file_format: FileFormat,
    schema: str,
) -> None:
    """Create or replace an external table definition without modifying any files."""
    options = {**file_format.options, "path": Folder(spark, path).absolute}
    opts_sql = ", ".join(
        f"{_quote_literal(key)} = {_quote_literal(value)}"
        for key, value in options.items()
    )
    create_database(spark, layer)
    _drop_table(spark, layer.table(name))
    spark.sql(
        f"CREATE TABLE {layer.table(name)} ({schema}) USING {file_format.source} OPTIONS ({opts_sql})"
    )


def list_table_names(spark: SparkSession, layer: Layer) -> list[str]:
    """Return the sorted names of the layer's catalog tables, excluding temp views."""
    tables = spark.sql(f"SHOW TABLES IN {_quote_identifier(layer.database)}").collect()
    return sorted(row.tableName for row in tables if not row.isTemporary)


def describe_table(spark: SparkSession, layer: Layer, name: str) -> DataFrame:
    """Return one row with a table's format, columns, partitioning, row and file counts, and size.

    Statistics come from file metadata and a directory listing, so no column data is decoded and
    files with no rows are included.
    """
    qualified_name = layer.table(name)
    df = spark.table(qualified_name)
    metadata = json.loads(
        spark.sql(f"DESCRIBE EXTENDED {qualified_name} AS JSON").first()[0]
    )
    file_count = size_bytes = 0
    if data_dirs := sorted(
        {unquote(file).rpartition("/")[0] for file in df.inputFiles()}
    ):
        listing = spark.read.load(data_dirs, "binaryFile", recursiveFileLookup=True)
        file_count, size_bytes = listing.agg(count("*"), F.sum("length")).first()
    return df.agg(
        lit(name).alias("table_name"),
        lit(metadata["provider"].lower()).alias("table_format"),
        count("*").alias("row_count"),
        lit(_join_sorted_names(df.columns)).alias("column_names"),
        lit(_join_sorted_names(metadata.get("partition_columns", []))).alias(
            "partition_columns"
        ),
        lit(file_count).cast("bigint").alias("file_count"),
        lit(size_bytes).cast("bigint").alias("size_bytes"),
    )


def compact_table(
    spark: SparkSession,
    layer: Layer,
    name: str,
    order_by: Sequence[str],
    file_rows: int,
) -> DataFrame:
    """Compact an unpartitioned table into sorted files that each cover one ``order_by`` range.

    Each file has at most ``file_rows`` rows, and the file count is at most twice the minimum.
    Readers see the previous version until all new files are written. Returns the rows as
    stored, each with its ``data_file``.
    """
    table = VersionedTable(spark, layer.path(name))
    if table.version.partitioning:
        raise ValueError(
            f"{layer.table(name)} is partitioned, and is regrouped by every write"
        )
    df = table.read()
    num_files = max(math.ceil(df.count() / file_rows), 1)
    # A unique row id breaks ties, so a hot sort key can span several range partitions.
    with_id = df.withColumn("_row", monotonically_increasing_id())
    sorted_df = with_id.repartitionByRange(
        num_files, *order_by, "_row"
    ).sortWithinPartitions(*order_by)
    table.replace(sorted_df.drop("_row"), notes=table.notes, file_rows=file_rows)
    return _register_table(table, layer, name).withColumn(
        "data_file", col("_metadata.file_path")
    )


def _register_table(table: VersionedTable, layer: Layer, name: str) -> DataFrame:
    """Create the table under a staging name, then swap it in with a metadata-only rename."""
    spark, version = table.spark, table.version
    schema = StructType.fromJson(version.schema)
    columns = schema.fieldNames()
    partitioned_by = ""
    if version.partitioning:
        partitioned_by = (
            f"PARTITIONED BY ({_quote_identifier(version.partitioning.name)})"
        )
        if version.partitioning.name not in columns:
            schema.add(version.partitioning.name, "integer")

    staging_name = layer.table(f"{name}_{uuid.uuid4().hex[:8]}")
    location = _location(spark, f"{table.location}/{version.folder}")
    create_database(spark, layer)
    spark.sql(
        f"CREATE TABLE {staging_name} ({schema.toDDL()}) USING parquet {partitioned_by} "
        f"LOCATION {location}"
    )
    if version.partitioning:
        _add_partitions(table, staging_name)
    _drop_table(spark, layer.table(name))
    spark.sql(f"ALTER TABLE {staging_name} RENAME TO {layer.table(name)}")
    return spark.table(layer.table(name)).select(*columns)


def _add_partitions(table: VersionedTable, qualified_name: str) -> None:
    """Register each partition with an explicit location, since a merge leaves most in place."""
    root = Folder(table.spark, table.location).absolute
    version = table.version
    column = _quote_identifier(version.partitioning.name)
    clauses = [
        f"PARTITION ({column} = {partition_value(partition)}) "
        f"LOCATION {_quote_literal(f'{root}/{folder}/{partition}')}"
        for partition, folder in version.partitions.items()
    ]
    for start in range(0, len(clauses), PARTITIONS_PER_STATEMENT):
        batch_sql = " ".join(clauses[start : start + PARTITIONS_PER_STATEMENT])
        table.spark.sql(f"ALTER TABLE {qualified_name} ADD {batch_sql}")


def _drop_table(spark: SparkSession, table: str) -> None:
    _check_not_managed(spark, table)
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def _check_not_managed(spark: SparkSession, table: str) -> None:
    """Reject managed tables, as dropping one deletes data. This library's tables are external."""
    if (
        spark.catalog.tableExists(table)
        and spark.catalog.getTable(table).tableType == "MANAGED"
    ):
        raise ValueError(
            f"{table} is a managed table; replacing it would delete its files"
        )


def _join_sorted_names(names: list[str]) -> str:
    return ",".join(sorted(name.lower() for name in names))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _location(spark: SparkSession, path: str) -> str:
    """Return a quoted absolute path; the catalog and readers resolve relative paths differently."""
    return _quote_literal(Folder(spark, path).absolute)


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
