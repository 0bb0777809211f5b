"""Test helpers for building small tables and comparing actual and expected results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter

from daymark.sources.outputs import OutputTable
from daymark.sources.tables import RUN_COUNTERS, SCHEMAS
from daymark.sources.versions import VersionedTable

Row = dict[str, Any]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    SCHEMAS["etl_runs"]["counters"]: pa.struct(
        [(name, pa.int64()) for name in RUN_COUNTERS]
    ),
}


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(
    table: str, label: str | None = None, after_writing: bool = False
) -> Iterator[None]:
    """Raise `Stopped` when a job writes or publishes `table`, optionally only for the given label."""

    def inject_failure(write):
        def wrapper(self, content, write_label, *args, **kwargs):
            should_fail = self.path.endswith(f"/{table}") and label in (
                None,
                write_label,
            )
            result = (
                write(self, content, write_label, *args, **kwargs)
                if after_writing or not should_fail
                else None
            )
            if should_fail:
                raise Stopped(table)
            return result

        return wrapper

    with (
        patch.object(OutputTable, "store", inject_failure(OutputTable.store)),
        patch.object(VersionedTable, "publish", inject_failure(VersionedTable.publish)),
    ):
        yield


@contextmanager
def plans_written() -> Iterator[list[tuple[str, str]]]:
    """Capture the output path and physical plan of every write inside the block."""
    plans = []

    def capture_plan(write):
        def wrapper(self, path, *args, **kwargs):
            plans.append(
                (path, self._df._jdf.queryExecution().executedPlan().toString())
            )
            return write(self, path, *args, **kwargs)

        return wrapper

    with patch.multiple(
        DataFrameWriter,
        save=capture_plan(DataFrameWriter.save),
        parquet=capture_plan(DataFrameWriter.parquet),
    ):
        yield plans


def get_file_mtimes(folder: str, pattern: str = "*") -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each matching file under `folder`."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob(pattern)
        if path.is_file()
    }


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_tables(folder: Path, **tables: Iterable[Mapping[str, Any]]) -> str:
    """Write the source tables to `folder` as Parquet. Omitted columns are null and omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in SCHEMAS.items():
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in columns.items()]
        )
        pq.write_table(
            pa.Table.from_pylist(list(tables.pop(name, [])), schema),
            folder / f"{name}.parquet",
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def read_input_rows(source: str, table: str) -> list[Row]:
    """Read an input table as a list of dictionaries."""
    return pq.read_table(f"{source}/{table}.parquet").to_pylist()


def _cast_timestamps_to_utc(table: pa.Table) -> pa.Table:
    fields = [
        (
            field.name,
            (
                _ARROW_TYPES["timestamp"]
                if pa.types.is_timestamp(field.type)
                else field.type
            ),
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def collect_dicts(df: DataFrame) -> list[Row]:
    """Collect rows as dictionaries, with timestamps in UTC regardless of the session or system time zone."""
    return _cast_timestamps_to_utc(df.toArrow()).to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return _sort_rows(
        [tuple(row.values()) for row in collect_dicts(df.select(*columns or "*"))]
    )


def run_sql(source: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a source folder and return the result."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{source}/{table}.parquet").create_view(table)
        return _cast_timestamps_to_utc(connection.sql(sql).to_arrow_table())


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: Sequence) -> list:
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _is_close(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, ignoring row order."""
    _assert_rows_equal(collect_tuples(df), _sort_rows(expected))


def assert_table(df: DataFrame, expected: pa.Table) -> None:
    """Assert that the DataFrame matches the expected table's schema and rows, ignoring row order."""
    actual = _cast_timestamps_to_utc(df.toArrow())
    assert (
        actual.schema == expected.schema
    ), f"\n{actual.schema}\n\ninstead of\n\n{expected.schema}"
    _assert_rows_equal(
        *(_sort_rows(zip(*table.to_pydict().values())) for table in (actual, expected))
    )


def _assert_rows_equal(actual: list[tuple], expected: list[tuple]) -> None:
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"\n{actual_row}\ninstead of\n{expected_row}"
    unmatched_rows = (actual[len(expected) :] or expected[len(actual) :])[:3]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}, such as {unmatched_rows}"
