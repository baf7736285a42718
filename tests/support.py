"""Helpers for building small test extracts and comparing results regardless of row order."""

import math
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from glomera.plans import sql
from glomera.sources.schemas import EXTRACTS, get_schema_ddl

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}


def lab_row(
    patient,
    day,
    nclp,
    value,
    time="30.12.1899 8:00:00",
    unit="ml/s/spt",
    analyte="marker",
    loaded=None,
):
    """Build a ``labs_all`` row. Dates are ISO strings; the load date defaults to the sample date."""
    sample_date = day and date.fromisoformat(day)
    return (
        patient,
        sample_date,
        time,
        nclp,
        analyte,
        value,
        unit,
        date.fromisoformat(loaded or day or "2020-01-01"),
    )


def report_row(patient, day, main, other=None, loaded=None):
    """Build a ``dg_from_report`` row."""
    return (
        patient,
        day and date.fromisoformat(day),
        main,
        other,
        date.fromisoformat(loaded or day or "2020-01-01"),
    )


def measurement_row(patient, day, bmi=25.0, weight=81.0, height=180.0):
    """Build a ``bmi_dataset`` row."""
    return (
        patient,
        day and date.fromisoformat(day),
        bmi,
        weight,
        height,
        date(2020, 1, 1),
    )


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp."""
    return datetime.fromisoformat(text)


def extract(spark: SparkSession, name: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from rows using the named extract's declared schema."""
    return spark.createDataFrame(make_arrow_extract(name, rows), get_schema_ddl(name))


def make_arrow_extract(name: str, rows: Sequence[tuple]) -> pa.Table:
    """Create an Arrow table from rows using the named extract's declared schema."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[data_type]
            for column, data_type in EXTRACTS[name].items()
        }
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_source(source_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write each extract as Parquet and return the directory path. Omitted extracts are written as empty tables."""
    source_dir.mkdir(exist_ok=True)
    for name in EXTRACTS:
        pq.write_table(
            make_arrow_extract(name, tables.get(name, [])),
            source_dir / f"{name}.parquet",
        )
    return str(source_dir)


def read_rows(source: str, name: str) -> list[tuple]:
    """Read an extract's rows as tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(Path(source, f"{name}.parquet")).to_pylist()
    ]


def get_executed_plan(rows: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution (AQE)."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def first_plan(rows: DataFrame) -> str:
    """Return the initial physical plan without executing the query."""
    return rows._jdf.queryExecution().sparkPlan().toString()


def run_sql(source: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in the source directory."""
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def run_definition(source: str, name: str) -> pa.Table:
    """Run the named SQL definition against the source directory."""
    return run_sql(source, sql.build_definition_sql(name))


def to_sorted_rows(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Convert rows to nested tuples and sort them in an engine-independent order."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    rows = table.to_pylist() if isinstance(table, pa.Table) else table
    return sorted(map(_to_tuples, rows), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order and within a float tolerance."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} differs from {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_definition(result_df: DataFrame, source: str, name: str) -> int:
    """Assert that a result matches its SQL definition's columns, types and rows, and return the row count."""
    actual = result_df.toArrow()
    expected = run_definition(source, name)
    assert actual.column_names == expected.column_names
    assert [_normalize_type(field.type) for field in actual.schema] == [
        _normalize_type(field.type) for field in expected.schema
    ]
    assert_same_rows(actual, expected)
    return actual.num_rows


def _to_tuples(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_tuples, value)) if isinstance(value, (list, tuple)) else value


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, tuple):
        return (1, *map(_sort_key, value))
    return (1, round(value, 7) if isinstance(value, float) else value)


def _is_close(left, right) -> bool:
    if left == right:
        return True
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return (
        isinstance(left, float)
        and isinstance(right, float | int)
        and math.isclose(left, right, abs_tol=1e-9)
    )


def _normalize_type(data_type: pa.DataType):
    if pa.types.is_list(data_type):
        return [_normalize_type(data_type.value_type)]
    if pa.types.is_struct(data_type):
        return [(field.name, _normalize_type(field.type)) for field in data_type]
    return str(data_type)
