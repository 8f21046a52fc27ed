"""Access to the provider's data, archived as a directory of Parquet tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pitwall.session import empty_dataframe
from pitwall.sources import datasets
from pitwall.sources.datasets import Dataset
from pitwall.sources.files import Folder
from pitwall.sources.writers import write_parquet

_RAW_FILES_SCHEMA = (
    "file_id bigint, file_date date, dataset string, file_name string, content string"
)
_DRIVER_RACE_SCHEMA = "raceid bigint, driverid bigint"
_EMPLOYEE_SCHEMA = "id bigint, name string, department string, salary int"


class Archive:
    """A directory with one ``<table>.parquet`` per table, using lower-cased source column names.

    The properties return each table with the normalized column names used by the jobs. Schemas
    are explicit, so opening a table does not trigger a Spark job.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._location = str(location).rstrip("/")

    def delivered(self, dataset: Dataset) -> DataFrame:
        """Read a raw dataset exactly as it was archived."""
        return self._read(dataset.name, dataset.schema.lower())

    def store(self, table: str, raw_df: DataFrame) -> None:
        """Overwrite an archived table with ``raw_df``, lower-casing its column names."""
        renamed = raw_df.toDF(*(name.lower() for name in raw_df.columns))
        write_parquet(renamed, self._path(table))

    def cleaned(self, dataset: Dataset) -> DataFrame:
        """Read a dataset with normalized column names and derived columns."""
        return dataset.clean(self.delivered(dataset))

    @contextmanager
    def views(self, names: Iterable[str]) -> Iterator[dict[str, str]]:
        """Register cleaned datasets as temp views until exit; yield the view names by dataset."""
        datasets_by_name = {dataset.name: dataset for dataset in datasets.DATASETS}
        views = {name: f"{name}_{uuid.uuid4().hex}" for name in names}
        try:
            for name, view in views.items():
                self.cleaned(datasets_by_name[name]).createTempView(view)
            yield views
        finally:
            for view in views.values():
                self._spark.catalog.dropTempView(view)

    @property
    def circuits(self) -> DataFrame:
        """One row per circuit."""
        return self.cleaned(datasets.CIRCUITS)

    @property
    def races(self) -> DataFrame:
        """One row per race."""
        return self.cleaned(datasets.RACES)

    @property
    def constructors(self) -> DataFrame:
        """The teams. Rows with the same id are duplicates."""
        return self.cleaned(datasets.CONSTRUCTORS)

    @property
    def drivers(self) -> DataFrame:
        """The drivers. Rows with the same id are duplicates."""
        return self.cleaned(datasets.DRIVERS)

    @property
    def results(self) -> DataFrame:
        """Each car's result in a race. Rows with the same id are duplicates."""
        return self.cleaned(datasets.RESULTS)

    @property
    def qualifying(self) -> DataFrame:
        """Each car's qualifying times for a race. Rows with the same id are duplicates."""
        return self.cleaned(datasets.QUALIFYING)

    @property
    def lap_times(self) -> DataFrame:
        """Lap time records; a lap may have zero or more."""
        return self.cleaned(datasets.LAP_TIMES)

    @property
    def pit_stops(self) -> DataFrame:
        """Pit stop records; a stop may have more than one."""
        return self.cleaned(datasets.PIT_STOPS)

    @property
    def club_laps(self) -> DataFrame:
        """Unvalidated lap times from club races, which are not in the race calendar."""
        raw_df = self._read(
            "club_laps", f"{_DRIVER_RACE_SCHEMA}, lap int, milliseconds int"
        )
        return raw_df.toDF("race_id", "driver_id", "lap", "milliseconds")

    @property
    def race_heats(self) -> DataFrame:
        """Heat assignments for races run in heats. Empty if this optional table is missing."""
        schema = f"{_DRIVER_RACE_SCHEMA}, heatid bigint"
        if Folder(self._spark, self._path("race_heats")).exists():
            heats = self._read("race_heats", schema)
        else:
            heats = empty_dataframe(self._spark, StructType.fromDDL(schema))
        return heats.toDF("race_id", "driver_id", "heat_id")

    @property
    def result_updates(self) -> DataFrame:
        """New and corrected results from later deliveries, one row per ``update_id``."""
        return self.cleaned(datasets.RESULT_UPDATES)

    @property
    def raw_files(self) -> DataFrame:
        """Unparsed source text files, one row per ``file_id``."""
        return self._read("raw_files", _RAW_FILES_SCHEMA)

    @property
    def employees(self) -> DataFrame:
        """Employee records loaded so far; an id may have several versions."""
        return self._read("employees", f"{_EMPLOYEE_SCHEMA}, last_updated date")

    @property
    def employee_feed(self) -> DataFrame:
        """Employee inserts and updates, one row per ``feed_id``, with ``last_updated`` unparsed."""
        schema = (
            f"feed_id bigint, file_date date, {_EMPLOYEE_SCHEMA}, last_updated string"
        )
        return self._read("employee_feed", schema)

    def _read(self, table: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(self._path(table))

    def _path(self, table: str) -> str:
        return f"{self._location}/{table}.parquet"
