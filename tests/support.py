"""Helpers for building test data and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.session import build_session
from ledgerloom.sources.feeds import FEEDS

PROCESSING_TIME_COLUMNS = ("ingestion_timestamp", "updated_at")


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def create_local_session(work_dir: Path) -> SparkSession:
    """Create a small local session with its checkpoints and warehouse under ``work_dir``."""
    config = {
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(work_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "3",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", "ledgerloom-tests", config)
    session.sparkContext.setLogLevel("OFF")
    return session


def create_session_with_config(
    spark: SparkSession, config: Mapping[str, object]
) -> SparkSession:
    """Create a new session on the same SparkContext with the given config overrides."""
    session = spark.newSession()
    for key, value in config.items():
        session.conf.set(key, value)
    return session


def create_df(spark: SparkSession, rows: Iterable[tuple], columns: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema, using Arrow to avoid Python workers."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, _to_arrow_schema(schema)), schema
    )


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan. After an action, this is the final adaptive (AQE) plan."""
    return rows._jdf.queryExecution().executedPlan().toString()


def write_feeds(data_dir: Path, **feeds: list[dict]) -> str:
    """Write all feeds and return their directory. Omitted feeds are empty, omitted fields null."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in FEEDS.items():
        table = pa.Table.from_pylist(feeds.get(name, []), _to_arrow_schema(schema))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_feed_rows(data_dir: str, name: str) -> list[dict]:
    """Read a feed's Parquet data as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def transaction(number: int, **changes: object) -> dict:
    """Build a valid 10.00 debit on account A1, using ``number`` for its sequence number and ID."""
    return {
        "seq_no": number,
        "transaction_id": f"T{number}",
        "account_id": "A1",
        "transaction_date": "2026-03-02",
        "transaction_time": "08:00:00",
        "transaction_type": "DEBIT",
        "amount": "10.00",
        "currency": "ZAR",
        "channel": "POS",
        **changes,
    }


def rows_of(rows: DataFrame, *columns: str | Column) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps as naive UTC datetimes."""
    table = (rows.select(*columns) if columns else rows).toArrow()
    return sort_rows(tuple(map(_plain, row.values())) for row in table.to_pylist())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values, nulls first."""

    def row_key(row: tuple) -> list:
        non_floats = (value for value in row if not isinstance(value, float))
        return [(value is not None, _sort_key(value)) for value in non_floats]

    return sorted(rows, key=row_key)


def query_feeds(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Query the feeds in ``data_dir`` with DuckDB and return the column names and sorted rows."""
    with duckdb.connect() as connection:
        for name in FEEDS:
            if Path(data_dir, f"{name}.parquet").exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
                )
        relation = connection.sql(sql)
        return list(relation.columns), sort_rows(relation.fetchall())


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that processing-time columns are non-null and the rest match the SQL result."""
    for name in set(PROCESSING_TIME_COLUMNS) & set(result_df.columns):
        assert result_df.where(f"{name} IS NULL").isEmpty()
    result_df = result_df.drop(*PROCESSING_TIME_COLUMNS)
    columns, expected = query_feeds(data_dir, sql)
    assert result_df.columns == columns
    assert_same_rows(rows_of(result_df), expected)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two sorted row lists are equal, within floating-point tolerance."""
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def _to_arrow_schema(schema: StructType) -> pa.Schema:
    return to_arrow_schema(schema, timestamp_utc=False)


def _plain(value: object) -> object:
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(value: object) -> tuple:
    return type(value).__name__, (
        repr(value) if isinstance(value, dict | None) else value
    )


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other and type(one) is type(other)
