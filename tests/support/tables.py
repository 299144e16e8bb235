"""Helpers for writing small input tables and comparing query results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formbook.sources.storage import create_local_df
from formbook.sources.tables import SCHEMAS


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_input_df(spark, table_name, rows):
    """Create a DataFrame from dicts using the input table's schema. Missing columns are null."""
    schema = StructType.fromDDL(SCHEMAS[table_name])
    return create_local_df(
        spark, ([row.get(column) for column in schema.names] for row in rows), schema
    )


def write_tables(folder, **tables):
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            f"{folder}/{table_name}.parquet",
        )
    return str(folder)


def read_rows(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def collect_rows(df):
    return df.toArrow().to_pylist()


def run_duckdb_query(folder, sql):
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.read_parquet(f"{folder}/{table_name}.parquet").create_view(table_name)
        return conn.sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two DataFrames or lists of dicts match in any row order, with floats within ``tolerance``."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else collect_rows(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected, strict=True):
        assert (
            row.keys() == expected_row.keys()
        ), f"columns differ: {row.keys() ^ expected_row.keys()}"
        mismatches = {
            name: (value, expected_row[name])
            for name, value in row.items()
            if not _is_close(value, expected_row[name], tolerance)
        }
        assert not mismatches, f"(actual, expected) {mismatches} in {row}"


def _sort_key(row):
    """Sort by exactly comparable values first, using rounded floats only to break ties."""
    items = sorted(row.items())
    exact_items = [item for item in items if not isinstance(item[1], float | list)]
    return repr(exact_items), [
        round(value, 6) for _, value in items if isinstance(value, float)
    ]


def _is_close(actual, expected, tolerance):
    if isinstance(actual, list) and isinstance(expected, list):
        pairs = zip(actual, expected, strict=False)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return type(actual) is type(expected) and actual == expected
