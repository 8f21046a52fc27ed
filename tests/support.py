"""Shared test helpers for building small archives and comparing results with DuckDB."""

from __future__ import annotations

import inspect
import math
import re
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from pitwall.sources.datasets import DATASETS, RESULT_UPDATES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "struct<forename: string, surname: string>": pa.struct(
        {"forename": pa.string(), "surname": pa.string()}
    ),
}
_EMPLOYEE = {"id": "bigint", "name": "string", "department": "string", "salary": "int"}
_TABLES = {
    **{dataset.name: dataset.columns for dataset in (*DATASETS, RESULT_UPDATES)},
    "raw_files": {
        "file_id": "bigint",
        "file_date": "date",
        "dataset": "string",
        "file_name": "string",
        "content": "string",
    },
    "club_laps": {
        "raceid": "bigint",
        "driverid": "bigint",
        "lap": "int",
        "milliseconds": "int",
    },
    "race_heats": {"raceid": "bigint", "driverid": "bigint", "heatid": "bigint"},
    "employees": {**_EMPLOYEE, "last_updated": "date"},
    "employee_feed": {
        "feed_id": "bigint",
        "file_date": "date",
        **_EMPLOYEE,
        "last_updated": "string",
    },
}

# Columns omitted from the reference SQL because their values vary between runs.
RUN_DEPENDENT_COLUMNS = {
    "ingestion_date",
    "created_date",
    "file_count",
    "size_bytes",
    "data_file",
}


def write_archive(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write an archive from dict rows. Omitted columns are null and omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    assert tables.keys() <= _TABLES.keys()
    for name, columns in _TABLES.items():
        schema = pa.schema(
            {column.lower(): _ARROW_TYPES[t] for column, t in columns.items()}
        )
        rows = list(tables.get(name, []))
        assert all(row.keys() <= set(schema.names) for row in rows)
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def read_archive_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an archive table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def list_data_files(folder: str) -> set[Path]:
    """Recursively list the Parquet files in a folder."""
    return set(Path(folder).rglob("*.parquet"))


def records(columns: str, *rows: tuple) -> list[dict]:
    """Build dict rows from space-separated column names and tuples of values."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def create_df(spark, schema: str, *rows: tuple) -> DataFrame:
    """Create a small DataFrame from flat DDL and tuples, using Arrow to avoid a Python worker."""
    columns = dict(re.findall(r"(\w+) (\w+)", schema))
    arrow_schema = pa.schema({name: _ARROW_TYPES[t] for name, t in columns.items()})
    table = pa.Table.from_pylist(records(" ".join(columns), *rows), arrow_schema)
    return spark.createDataFrame(table, schema)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sort_nulls_first(tuple(row) for row in selected_df.collect())


def sort_nulls_first(rows) -> list[tuple]:
    """Sort tuples with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def load_reference_sql(query: Callable) -> str | None:
    """Load a query's DuckDB SQL, if any, from the ``sql`` folder next to its module."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with an archive's tables registered as views."""
    with duckdb.connect() as connection:
        for name in _TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats approximately."""
    extra_columns = set(actual.column_names) - set(expected.column_names)
    actual = _plain(actual.drop_columns(extra_columns & RUN_DEPENDENT_COLUMNS))
    expected = _plain(expected)
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"

    columns_floats_last = sorted(
        actual.schema, key=lambda column: pa.types.is_floating(column.type)
    )
    sort_keys = [(column.name, "ascending") for column in columns_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
        for index, (actual_value, expected_value) in enumerate(pairs):
            assert _values_match(
                actual_value, expected_value
            ), f"{actual.slice(index, 1).to_pylist()} != {expected.slice(index, 1).to_pylist()}"


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _columns(table: pa.Table) -> list[str]:
    return [f"{column.name} {column.type}" for column in table.schema]


def _plain(table: pa.Table) -> pa.Table:
    """Flatten struct columns and convert timestamps to timezone-naive UTC."""
    table = table.flatten()
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(c.type) else c.type
        for c in table.schema
    ]
    return table.cast(pa.schema(zip(table.column_names, types, strict=True)))
