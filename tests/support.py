"""Helpers for building small inputs and comparing results."""

import json
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tagtrail.plans.sql import build_query
from tagtrail.schemas import Schema
from tagtrail.sources.database import Database
from tagtrail.sources.dataset import TABLE_SCHEMAS

Record = dict[str, Any]

# Aligned to both 25-second and 120-second window boundaries.
T0 = datetime(2025, 3, 15, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float) -> datetime:
    """Return the timestamp the given number of seconds after T0."""
    return T0 + timedelta(seconds=seconds)


def read(tag: str, seconds: float, zone: str | None = "A", **columns: Any) -> Record:
    """Build an item event record for a tag read."""
    return {
        "epc_nbr": tag,
        "obsv_time": at(seconds),
        "to_zone": zone,
        "to_floor": "1",
        "to_fac": "S",
        **columns,
    }


def make_crossing(
    tag: str,
    seconds: float,
    door: str | None = "DOCK",
    side: str | None = "IN",
    **columns: Any,
) -> Record:
    """Build a threshold crossing record."""
    return {
        "epc_nbr": tag,
        "observation_time": at(seconds),
        "threshold": door,
        "to_zone": side,
        **columns,
    }


def make_message(
    msg_id: int,
    received_seconds: float,
    tag: str,
    observed_seconds: float,
    **body_fields: Any,
) -> Record:
    """Build a message that is valid for either feed."""
    body = {
        "epc": tag,
        "observationTime": at(observed_seconds).isoformat(),
        **body_fields,
    }
    return {
        "msg_id": msg_id,
        "received_at": at(received_seconds),
        "body": json.dumps(body),
    }


def arrow(records: Iterable[Record], schema: Schema) -> pa.Table:
    """Build an Arrow table, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        list(records),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def create_df(
    spark: SparkSession, records: Iterable[Record], schema: Schema
) -> DataFrame:
    """Build a DataFrame, filling missing columns with nulls."""
    return spark.createDataFrame(arrow(records, schema))


def write_stream_file(
    source_dir: Path, records: Iterable[Record], schema: Schema
) -> None:
    """Atomically add a Parquet file to a streaming source directory, so the stream never sees a partial file."""
    source_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow(records, schema), source_dir / "_draft")
    (source_dir / "_draft").rename(
        source_dir / f"{len(list(source_dir.iterdir())):04d}.parquet"
    )


def execute(spark: SparkSession, database: Database, sql: str) -> None:
    """Execute a SQL statement directly against the database over JDBC."""
    connection = spark._jvm.java.sql.DriverManager.getConnection(database.url)
    try:
        connection.createStatement().executeUpdate(sql)
    finally:
        connection.close()


def collect_records(data: DataFrame | pa.Table) -> list[Record]:
    """Collect all rows as dictionaries with timezone-aware timestamps."""
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row.values()) for row in collect_records(df.select(*columns or "*"))),
        key=_row_sort_key,
    )


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(data_dir: str, name: str) -> list[Record]:
    """Run the library's reference SQL for a job or shared relation and return the rows."""
    return collect_records(run_duckdb_query(data_dir, build_query(name)))


def assert_same_rows(
    actual: DataFrame | list[Record], expected: DataFrame | list[Record]
) -> None:
    """Assert that the rows match in any order. Floats are compared with a tolerance, all other values exactly."""
    actual_rows, expected_rows = (
        rows if isinstance(rows, list) else collect_records(rows)
        for rows in (actual, expected)
    )
    if actual_rows and expected_rows:
        assert list(actual_rows[0]) == list(expected_rows[0])
    actual_rows, expected_rows = (
        sorted((tuple(row.values()) for row in rows), key=_row_sort_key)
        for rows in (actual_rows, expected_rows)
    )
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert left == right or all(
            map(_values_match, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual_rows) == len(expected_rows)


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that rounding errors cannot change which rows are compared."""
    exact_key = [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    return exact_key, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


@contextmanager
def session_conf(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
