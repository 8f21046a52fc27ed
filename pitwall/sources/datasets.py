"""Source dataset definitions: file formats, schemas and cleaning rules."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from pitwall.functions.names import full_name
from pitwall.functions.parsing import combine_date_time, parse_iso_date, parse_seconds


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format and its reader options."""

    source: str
    options: Mapping[str, str]

    def with_line_breaks(self, enabled: bool) -> FileFormat:
        """Return the format with CSV ``multiLine`` set if enabled. Such files are unsplittable."""
        if not enabled or self.source != "csv":
            return self
        return FileFormat(self.source, {**self.options, "multiLine": "true"})


# Files with a header contain free text, so quoted fields may span lines. The header is validated
# against the schema, because Spark otherwise silently maps CSV columns by position.
CSV_WITH_HEADER = FileFormat(
    "csv",
    {"header": "true", "escape": '"', "multiLine": "true", "enforceSchema": "false"},
)
# The next two formats have one record per line, so Spark can split large files across tasks.
CSV_WITHOUT_HEADER = FileFormat("csv", {"header": "false", "escape": '"'})
JSON_LINES = FileFormat("json", {})
JSON_DOCUMENTS = FileFormat("json", {"multiLine": "true"})
PARQUET = FileFormat("parquet", {})


@dataclass(frozen=True)
class Dataset:
    """The definition of one dataset in a delivery.

    Attributes:
        name: Table name, used in every layer.
        file_name: File or directory name within a delivery.
        file_format: Format and reader options of the source files.
        columns: Source column names mapped to SQL types, in source order.
        renames: Overrides for the default snake_case column names.
        derive: Returns the columns to add or replace, as expressions over the renamed columns.
        stored: Columns of the processed table, in order; all cleaned columns if empty.
        omitted: Cleaned columns to drop from the processed table.
        partition_key: ID column used to partition the processed table into ID groups.
    """

    name: str
    file_name: str
    file_format: FileFormat
    columns: Mapping[str, str]
    renames: Mapping[str, str] = field(default_factory=dict)
    derive: Callable[[], dict[str, Column]] = dict
    stored: tuple[str, ...] = ()
    omitted: tuple[str, ...] = ()
    partition_key: str | None = None

    def __post_init__(self) -> None:
        # Validate up front: Spark silently ignores renames and drops of missing columns.
        unknown_columns = set(self.renames) - set(self.columns)
        unknown_columns |= set(self.omitted) - set(self.cleaned_names.values())
        if unknown_columns:
            raise ValueError(
                f"{self.name} has no columns named {sorted(unknown_columns)}"
            )

    @property
    def schema(self) -> str:
        """The source schema as a DDL string."""
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def cleaned_names(self) -> dict[str, str]:
        """The mapping from source column names to cleaned names."""
        return {
            name: self.renames.get(name, to_snake_case(name)) for name in self.columns
        }

    def clean(self, raw_df: DataFrame) -> DataFrame:
        """Rename the source columns and add the derived columns."""
        renames = {old: new for old, new in self.cleaned_names.items() if old != new}
        renamed_df = raw_df.withColumnsRenamed(renames)
        derived_columns = self.derive()
        return (
            renamed_df.withColumns(derived_columns) if derived_columns else renamed_df
        )

    def to_processed(self, cleaned_df: DataFrame) -> DataFrame:
        """Select the columns of the processed table."""
        return (
            cleaned_df.select(*self.stored)
            if self.stored
            else cleaned_df.drop(*self.omitted)
        )


def to_snake_case(name: str) -> str:
    """Convert camelCase to snake_case, e.g. ``fastestLapTime`` to ``fastest_lap_time``."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name).lower()


CIRCUITS = Dataset(
    name="circuits",
    file_name="circuits.csv",
    file_format=CSV_WITH_HEADER,
    columns={
        "circuitId": "bigint",
        "circuitRef": "string",
        "name": "string",
        "location": "string",
        "country": "string",
        "lat": "double",
        "lng": "double",
        "alt": "int",
        "url": "string",
    },
    renames={"lat": "latitude", "lng": "longitude", "alt": "altitude"},
    omitted=("url",),
)

RACES = Dataset(
    name="races",
    file_name="races.csv",
    file_format=CSV_WITH_HEADER,
    columns={
        "raceId": "bigint",
        "year": "int",
        "round": "int",
        "circuitId": "bigint",
        "name": "string",
        "date": "date",
        "time": "string",
        "url": "string",
    },
    renames={"year": "race_year"},
    derive=lambda: {"race_timestamp": combine_date_time(col("date"), col("time"))},
    omitted=("date", "time", "url"),
)

CONSTRUCTORS = Dataset(
    name="constructors",
    file_name="constructors.json",
    file_format=JSON_LINES,
    columns={
        "constructorId": "bigint",
        "constructorRef": "string",
        "name": "string",
        "nationality": "string",
        "url": "string",
    },
    omitted=("url",),
)

DRIVERS = Dataset(
    name="drivers",
    file_name="drivers.json",
    file_format=JSON_LINES,
    columns={
        "driverId": "bigint",
        "driverRef": "string",
        "number": "int",
        "code": "string",
        "name": "struct<forename: string, surname: string>",
        "dob": "string",
        "nationality": "string",
        "url": "string",
    },
    derive=lambda: {
        "full_name": full_name(col("name.forename"), col("name.surname")),
        "dob": parse_iso_date(col("dob")),
    },
    stored=(
        "driver_id",
        "driver_ref",
        "number",
        "code",
        "name",
        "full_name",
        "dob",
        "nationality",
    ),
)

LAP_TIMES = Dataset(
    name="lap_times",
    file_name="lap_times",
    file_format=CSV_WITHOUT_HEADER,
    columns={
        "raceId": "bigint",
        "driverId": "bigint",
        "lap": "int",
        "position": "int",
        "time": "string",
        "milliseconds": "int",
    },
)

PIT_STOPS = Dataset(
    name="pit_stops",
    file_name="pit_stops.json",
    file_format=JSON_DOCUMENTS,
    columns={
        "raceId": "bigint",
        "driverId": "bigint",
        "stop": "int",
        "lap": "int",
        "time": "string",
        "duration": "string",
        "milliseconds": "int",
    },
    renames={"duration": "duration_text"},
    derive=lambda: {"duration": parse_seconds(col("duration_text"))},
    stored=("race_id", "driver_id", "stop", "lap", "time", "duration", "milliseconds"),
)

RESULTS = Dataset(
    name="results",
    file_name="results.json",
    file_format=JSON_LINES,
    columns={
        "resultId": "bigint",
        "raceId": "bigint",
        "driverId": "bigint",
        "constructorId": "bigint",
        "number": "int",
        "grid": "int",
        "position": "int",
        "positionText": "string",
        "positionOrder": "int",
        "points": "float",
        "laps": "int",
        "time": "string",
        "milliseconds": "int",
        "fastestLap": "int",
        "rank": "int",
        "fastestLapTime": "string",
        "fastestLapSpeed": "float",
        "statusId": "int",
    },
    omitted=("status_id",),
    partition_key="race_id",
)

QUALIFYING = Dataset(
    name="qualifying",
    file_name="qualifying",
    file_format=JSON_DOCUMENTS,
    columns={
        "qualifyId": "bigint",
        "raceId": "bigint",
        "driverId": "bigint",
        "constructorId": "bigint",
        "number": "int",
        "position": "int",
        "q1": "string",
        "q2": "string",
        "q3": "string",
    },
)

# Sent between deliveries. Each record is a result plus its update ID and official issue time.
RESULT_UPDATES = Dataset(
    name="result_updates",
    file_name="result_updates.json",
    file_format=JSON_LINES,
    columns={
        "update_id": "bigint",
        "file_date": "date",
        "issued_at": "timestamp_ntz",
        **RESULTS.columns,
    },
)

# All datasets in a full delivery: master data first, then the fact tables that reference it.
DATASETS = (
    CIRCUITS,
    RACES,
    CONSTRUCTORS,
    DRIVERS,
    LAP_TIMES,
    PIT_STOPS,
    RESULTS,
    QUALIFYING,
)
