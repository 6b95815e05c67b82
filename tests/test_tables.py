"""Tests that Parquet-backed and database-backed tables behave consistently."""

import math
import sys
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tagtrail.operators.history import filter_to_time_spans, get_hourly_time_spans
from tagtrail.sources import parquet_table
from tagtrail.sources.database import Database, DatabaseTable
from tagtrail.sources.dialects import DIALECTS
from tagtrail.sources.parquet_table import ParquetTable
from tagtrail.sources.tables import TableSpec
from tests.support import (
    assert_same_rows,
    at,
    execute,
    create_df,
    collect_sorted_tuples,
)

SCHEMA = {
    "tag": "string",
    "value": "double",
    "time": "timestamp",
    "received_at": "timestamp",
    "note": "string",
}
SPEC = TableSpec(SCHEMA, key=("tag",), time="time")
HOURLY_SPEC = TableSpec(
    SCHEMA, key=("tag", "time"), time="time", period=timedelta(hours=1)
)
SECONDS_PER_HOUR = 3600


@pytest.fixture
def rows(spark):
    return lambda **values: create_df(
        spark,
        [{"tag": tag, "value": x, "time": at(0)} for tag, x in values.items()],
        SCHEMA,
    )


def content(table):
    return collect_sorted_tuples(table.read(), "tag", "value")


def test_compaction_merges_small_parts_and_preserves_rows(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(parquet_table, "MAX_PARTS", 2)
    table = ParquetTable(spark, str(tmp_path), SPEC)
    expected = {f"t{i}": 0 for i in range(3000)}
    table.append(rows(**expected))
    for step in range(1, 6):
        updates = {"t0": step, f"t{step}": step, f"new{step}": step}
        table.upsert(rows(**updates))
        expected |= updates
    assert content(table) == sorted(expected.items())
    assert len({Path(name).parent for name in table.read().inputFiles()}) <= 2


def test_cleanup_deletes_only_parts_written_by_current_run(spark, rows, tmp_path):
    ParquetTable(spark, str(tmp_path), SPEC).replace(rows(a=0))
    (previous_run_part,) = map(str, tmp_path.glob("added-*"))
    table = ParquetTable(spark, str(tmp_path), SPEC)
    for value in range(4):
        table.replace(rows(a=value))
    table.close()
    assert previous_run_part in table.unused_paths()
    assert len(list(tmp_path.glob("added-*"))) == 2


def test_close_deletes_own_superseded_and_empty_parts(spark, rows, tmp_path):
    table = ParquetTable(spark, str(tmp_path), HOURLY_SPEC)
    for batch_df in (rows(a=1), rows(), rows(a=2)):
        table.upsert(batch_df)
    table.close()
    assert content(table) == [("a", 2)]
    assert len(list(tmp_path.glob("added-*"))) == 1


@pytest.fixture
def hourly(spark, tmp_path):
    """Return a table with two rows in each of several hourly partitions, and a function that maps hours to files."""
    table = ParquetTable(spark, str(tmp_path / "history"), HOURLY_SPEC)
    times = [
        at(hour * SECONDS_PER_HOUR + second)
        for hour in (-72, -30, -2, -1, 0)
        for second in (10, 2000)
    ]
    pending_row = {
        "tag": "waiting",
        "time": at(-30 * SECONDS_PER_HOUR),
        "received_at": at(500),
    }
    table.append(
        create_df(
            spark,
            [*({"tag": "a", "time": time} for time in times), pending_row],
            SCHEMA,
        )
    )

    def get_files_by_hour():
        paths = [Path(uri.removeprefix("file://")) for uri in table.read().inputFiles()]
        return {
            int(path.parent.name.split("=")[1])
            - int(at(0).timestamp()) // SECONDS_PER_HOUR: path
            for path in paths
        }

    return table, get_files_by_hour


def test_batch_with_late_row_reads_only_affected_partitions(spark, hourly, tmp_path):
    table, get_files_by_hour = hourly
    for hour in (-30, -2, -1):
        # Deliberately corrupt the file so that any query that opens it fails.
        get_files_by_hour()[hour].write_bytes(b"unreadable")
    staging = ParquetTable(spark, str(tmp_path / "staging"), SPEC)
    staging.replace(
        create_df(
            spark,
            [
                {"tag": "a", "time": at(second)}
                for second in (-72 * SECONDS_PER_HOUR + 10, 10, 11)
            ],
            SCHEMA,
        )
    )
    table.add_missing(staging)
    affected_df = table.read(get_hourly_time_spans(staging.read(), "time"))
    assert collect_sorted_tuples(affected_df, "time") == [
        (at(-72 * SECONDS_PER_HOUR + 10),),
        (at(10),),
        (at(11),),
    ]


def test_expire_rewrites_only_boundary_partition_and_partitions_with_pending_rows(
    hourly,
):
    table, get_files_by_hour = hourly
    files_before = get_files_by_hour()
    table.expire(at(-SECONDS_PER_HOUR + 1000), received_before=at(120))
    assert {
        hour: path == files_before[hour] for hour, path in get_files_by_hour().items()
    } == {-30: False, -1: False, 0: True}
    assert collect_sorted_tuples(table.read(), "time") == [
        (at(second),)
        for second in (-30 * SECONDS_PER_HOUR, -SECONDS_PER_HOUR + 2000, 10, 2000)
    ]


def test_upsert_rewrites_only_affected_partition_and_adds_no_join_to_read_plan(
    spark, hourly
):
    table, get_files_by_hour = hourly
    files_before = get_files_by_hour()
    table.upsert(create_df(spark, [{"tag": "a", "time": at(10), "value": 5.0}], SCHEMA))
    assert [
        hour for hour, path in get_files_by_hour().items() if path != files_before[hour]
    ] == [0]
    assert collect_sorted_tuples(
        table.read().filter(col("time") >= at(0)), "time", "value"
    ) == [(at(10), 5), (at(2000), None)]
    assert "Join" not in table.read()._jdf.queryExecution().executedPlan().toString()


def test_time_span_filter_keeps_all_rows_when_span_limit_is_exceeded(spark):
    sparse_df = create_df(
        spark, [{"time": at(i * i * SECONDS_PER_HOUR)} for i in range(60)], SCHEMA
    )
    assert filter_to_time_spans(sparse_df, sparse_df, "time").count() == 60


def test_postgresql_dialect_escapes_and_restores_nul_characters(spark):
    dialect = DIALECTS["postgresql"]
    df = create_df(spark, [{"tag": "a\0b\ufdd0b"}], SCHEMA)
    assert "\0" not in dialect.storable(df).first()["tag"]
    assert_same_rows(dialect.restored(dialect.storable(df)), df)


def test_rejects_unsafe_table_names_and_unsupported_databases(spark):
    with pytest.raises(ValueError, match="plain table name"):
        DatabaseTable(spark, Database("jdbc:derby:unused"), 'x"; DROP TABLE y', SPEC)
    with pytest.raises(ValueError, match="must be one of"):
        Database("jdbc:unheard-of:x")
