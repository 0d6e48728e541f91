"""Helpers to compare a query's result with its reference SQL statement."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import SparkSession

from galeworks import plain_sql
from galeworks.queries import Query
from galeworks.sources.landed import SCHEMAS, table_path


def run_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named reference SQL statement in DuckDB against the tables in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = table_path(data_dir, table)
        if Path(path).exists():
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')"
            )
    return connection.sql(plain_sql.build_statement(name)).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order and floating-point rounding."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    assert {name: actual[name].null_count for name in actual.schema.names} == {
        name: expected[name].null_count for name in expected.schema.names
    }
    sort_keys = [
        (f.name, "ascending") for f in actual.schema if not pa.types.is_floating(f.type)
    ]
    pd.testing.assert_frame_equal(
        actual.sort_by(sort_keys).to_pandas(),
        expected.sort_by(sort_keys).to_pandas(),
        rtol=1e-9,
        atol=1e-10,
    )


def assert_matches_sql(spark: SparkSession, data_dir: str, query: Query) -> pa.Table:
    """Run a query, assert that it matches the SQL statement of the same name, and return its rows."""
    actual = query(spark, data_dir).toArrow()
    assert_same_rows(actual, run_sql(query.__name__, data_dir))
    return actual
