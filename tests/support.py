"""Test helpers for comparing results and building small input datasets."""

import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airledger.crosscheck import with_dependencies
from airledger.session import build_session
from airledger.sources.inputs import SCHEMAS, input_path


def start_spark(checkpoint_dir: Path) -> SparkSession:
    """Start a local SparkSession in a time zone with daylight saving time, which must not affect any result."""
    settings = {
        "spark.checkpoint.dir": str(checkpoint_dir),
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
    }
    spark = build_session("local[4]", settings)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def sample_dir(name: str) -> str:
    """Return the path of the named sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.001 and sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query on the tables in ``data_dir``. It may also select from the library's reference queries."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if Path(input_path(data_dir, name)).exists():
                connection.read_parquet(input_path(data_dir, name)).create_view(name)
        return connection.sql(with_dependencies(sql)).to_arrow_table()


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table, padding short rows with nulls. ``schema`` is a Spark DDL string or an input table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=False)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from rows using ``make_arrow_table``."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = map(tuple, df.select(*columns or ["*"]).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats use a relative tolerance."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"{name} is null in other rows"
        if name in float_columns:
            actual_values, expected_values = (
                table[name].fill_null(0).to_numpy() for table in (actual, expected)
            )
            np.testing.assert_allclose(
                actual_values,
                expected_values,
                rtol=tolerance,
                atol=1e-30,
                equal_nan=False,
                err_msg=name,
            )
        else:
            assert actual[name].equals(expected[name]), f"{name} differs"
