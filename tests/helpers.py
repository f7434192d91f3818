"""Test helpers for building small tables, looking up queries by name, and comparing results."""

import importlib
import math
import pkgutil
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from matchflow import plans
from matchflow.plans.specs import render_sql
from matchflow.schemas import TABLES


def find_query(name):
    for module_info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
        if getattr(getattr(module, name, None), "__module__", None) == module.__name__:
            return getattr(module, name)
    raise LookupError(name)


def write_parquet_file(path, schema, rows):
    """Write rows, given as tuples or dicts, to one Parquet file."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)
    return str(path)


def write_tables(folder, **tables):
    for name, rows in tables.items():
        write_parquet_file(Path(folder) / f"{name}.parquet", TABLES[name], rows)
    return str(folder)


def read_table_rows(folder, name):
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def collect_rows(result):
    """Return the rows of a DataFrame or an Arrow table as tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(statement, folder):
    with duckdb.connect() as connection:
        for name in TABLES:
            if (path := Path(folder) / f"{name}.parquet").exists():
                # Use a table: with a view, DuckDB would rely on Parquet statistics, which omit NaN.
                connection.execute(f"CREATE TABLE {name} AS SELECT * FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _same(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, comparing doubles with a relative tolerance of 1e-9."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else collect_rows(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_same, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_meets_spec(spark, name, folder):
    actual = find_query(name)(spark, folder).toArrow()
    expected = run_sql(render_sql(name), folder)
    assert actual.column_names == expected.column_names, expected.column_names
    assert actual.schema.types == expected.schema.types, expected.schema
    assert_same_rows(actual, expected)
