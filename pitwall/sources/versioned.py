"""Versioned, copy-on-write Parquet tables.

Spark's overwrite mode deletes the old files first, so a failed job loses the table and a job cannot
read the table it overwrites. Here each change is written to a new directory and then committed
with a small JSON manifest that lists the directories making up the table::

    <location>/table_version=1-5f3a09c1/race_year=2019/...
    <location>/table_version=1-5f3a09c1/race_year=2020/...
    <location>/table_version=2-b77e21d4/race_year=2020/...
    <location>/_versions/1.json
    <location>/_versions/2.json

Files are never deleted. Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pitwall.session import empty_dataframe
from pitwall.sources.files import Folder
from pitwall.sources.partitioning import Partitioning

# Spark's directory name for a null partition value.
_NULL_VALUE = "__HIVE_DEFAULT_PARTITION__"
# Name of the single partition of an unpartitioned table.
_UNPARTITIONED = ""


@dataclass(frozen=True)
class Version:
    """A snapshot of a table after one commit.

    Attributes:
        number: Version number, starting at 1.
        folder: Directory written by this commit.
        partitions: Maps each non-empty partition (``race_year=2020``) to its version directory.
        schema: Table schema in Spark's JSON format.
        partitioning: Partitioning scheme, if any.
        notes: Job progress metadata, committed atomically with the data.
        dropped: Whether this commit dropped the table.
    """

    number: int
    folder: str
    partitions: dict[str, str]
    schema: dict[str, Any]
    partitioning: Partitioning | None
    notes: dict[str, Any]
    dropped: bool = False


class VersionedTable:
    """A Parquet table with atomic commits."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self._records = Folder(spark, f"{self.location}/_versions")
        self._latest: Version | None = None

    def exists(self) -> bool:
        """Return whether the table has a committed version and is not currently dropped."""
        latest = self._refresh()
        return latest is not None and not latest.dropped

    @property
    def version(self) -> Version:
        """The current version."""
        if not self.exists():
            raise FileNotFoundError(f"There is no table in {self.location}")
        return self._latest

    @property
    def notes(self) -> dict[str, Any]:
        """The current version's progress metadata; empty if the table does not exist."""
        return self.version.notes if self.exists() else {}

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current version, optionally limited to the given partitions."""
        version = self.version
        schema = StructType.fromJson(version.schema)
        selected = version.partitions.keys() if partitions is None else set(partitions)
        paths = [
            f"{self.location}/{folder}/{partition}"
            for partition, folder in version.partitions.items()
            if partition in selected
        ]
        if not paths:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.location)
        return reader.parquet(*paths).to(schema)

    def partition_sizes(self, df: DataFrame) -> dict[str, int]:
        """Count the rows of ``df`` per table partition. The partitioning bounds the result size."""
        partitioning = self.version.partitioning
        if partitioning is None:
            return {_UNPARTITIONED: df.count()}
        counts = df.groupBy(partitioning.value).count().collect()
        return {
            f"{partitioning.name}={_NULL_VALUE if v is None else v}": n
            for v, n in counts
        }

    def create_if_missing(self, schema: StructType, partitioning: Partitioning) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            schema_json = schema.toNullable().jsonValue()
            self._record(
                Version(self._next_number(), "", {}, schema_json, partitioning, {})
            )

    def drop(self) -> None:
        """Drop the table and its ``notes``, if it exists. Its files are superseded, not deleted."""
        if self.exists():
            self._record(
                Version(self._next_number(), "", {}, {}, None, {}, dropped=True)
            )

    def add_notes(self, notes: Mapping[str, Any]) -> None:
        """Commit progress metadata without changing any data."""
        version = self.version
        if (merged := {**version.notes, **notes}) != version.notes:
            self._record(replace(version, number=version.number + 1, notes=merged))

    def replace(
        self,
        df: DataFrame,
        partitioning: Partitioning | None = None,
        notes: Mapping[str, Any] | None = None,
        file_rows: int | None = None,
    ) -> None:
        """Overwrite the whole table with ``df``, which may be read from the table itself.

        ``file_rows`` is the maximum number of rows per output file.
        """
        schema = df.schema.toNullable().jsonValue()
        output_df = _assign_partitions(df, partitioning)
        self._write(output_df, schema, partitioning, {}, dict(notes or {}), file_rows)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[str],
        notes: Mapping[str, Any] | None = None,
        carried_over: DataFrame | None = None,
    ) -> None:
        """Overwrite the given partitions with ``df``, leaving all other partitions untouched.

        A listed partition with no incoming rows becomes empty, and new partitions need not be
        listed. ``notes`` is merged into the existing metadata. ``carried_over`` holds additional
        rows to write, which come directly from ``read`` and so need no rebalancing.
        """
        version = self.version
        replaced = set(partitions)
        retained = {
            name: folder
            for name, folder in version.partitions.items()
            if name not in replaced
        }
        schema = StructType.fromJson(version.schema)
        if dict(df.dtypes) != {
            column.name: column.dataType.simpleString() for column in schema
        }:
            raise ValueError(
                f"{self.location} holds {schema.simpleString()}, not {df.dtypes}"
            )
        output_df = _assign_partitions(df, version.partitioning)
        if carried_over is not None:
            output_df = _assign_partitions(
                carried_over, version.partitioning, regroup=False
            ).unionByName(output_df)
        notes = {**version.notes, **(notes or {})}
        self._write(output_df, version.schema, version.partitioning, retained, notes)

    def superseded_folders(self) -> list[str]:
        """List directories the current version does not reference, for a retention job to expire.

        Includes whole version directories, even from failed writes, and the replaced partitions of
        versions that are still partly referenced. Excludes writes that may still be in progress.
        """
        latest = self._refresh() or self.version
        referenced = {latest.folder, *latest.partitions.values()}
        superseded = []
        for name in _list_partition_dirs(self.spark, self.location):
            path = f"{self.location}/{name}"
            if name in referenced:
                partition_dirs = _list_partition_dirs(self.spark, path)
                replaced = (
                    p for p in partition_dirs if latest.partitions.get(p) != name
                )
                superseded += [f"{path}/{partition}" for partition in replaced]
            elif int(name.split("=")[1].split("-")[0]) <= latest.number:
                superseded.append(path)
        return superseded

    def _write(
        self,
        df: DataFrame,
        schema: dict[str, Any],
        partitioning: Partitioning | None,
        retained_partitions: dict[str, str],
        notes: dict[str, Any],
        file_rows: int | None = None,
    ) -> None:
        version_number = self._next_number()
        folder = f"table_version={version_number}-{uuid.uuid4().hex[:8]}"
        path = f"{self.location}/{folder}"
        options = {"maxRecordsPerFile": file_rows} if file_rows else {}
        if partitioning is None:
            df.write.options(**options).parquet(path)
            written_partitions = [_UNPARTITIONED]
        else:
            if partitioning.sorted_by:
                df = df.sortWithinPartitions(partitioning.name, partitioning.sorted_by)
            df.write.options(**options).partitionBy(partitioning.name).parquet(path)
            written_partitions = _list_partition_dirs(self.spark, path)
        if conflicts := sorted(retained_partitions.keys() & set(written_partitions)):
            raise ValueError(
                f"Rows belong to partitions that are not being replaced: {conflicts}"
            )
        partitions = {
            **retained_partitions,
            **dict.fromkeys(written_partitions, folder),
        }
        self._record(
            Version(version_number, folder, partitions, schema, partitioning, notes)
        )

    def _next_number(self) -> int:
        latest = self._refresh()
        return latest.number + 1 if latest else 1

    def _record(self, version: Version) -> None:
        self._records.add_text(f"{version.number}.json", json.dumps(asdict(version)))
        self._latest = version

    def _refresh(self) -> Version | None:
        if self._latest is None or self._records.exists(
            f"{self._latest.number + 1}.json"
        ):
            names = (name for name in self._records.names() if name.endswith(".json"))
            latest_file = max(
                names, key=lambda name: int(name.removesuffix(".json")), default=None
            )
            if latest_file:
                manifest = json.loads(self._records.read_text(latest_file))
                spec = manifest.pop("partitioning")
                self._latest = Version(
                    partitioning=spec and Partitioning(**spec), **manifest
                )
        return self._latest


def partition_value(partition: str) -> str:
    """The SQL literal in a partition's name, such as ``2020`` for ``race_year=2020``."""
    return partition.split("=")[1].replace(_NULL_VALUE, "NULL")


def _list_partition_dirs(spark: SparkSession, path: str) -> list[str]:
    return [name for name in Folder(spark, path).names() if "=" in name]


def _assign_partitions(
    df: DataFrame, partitioning: Partitioning | None, regroup: bool = True
) -> DataFrame:
    """Add the partition column and optionally rebalance on it to limit small files and skew."""
    if partitioning is None:
        return df
    output_df = df.withColumn(partitioning.name, partitioning.value)
    return output_df.hint("rebalance", partitioning.name) if regroup else output_df
