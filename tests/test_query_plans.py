"""Test that physical query plans scale to large and skewed inputs."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count, spark_partition_id

from tagtrail.feeds import ITEM
from tagtrail.operators.history import filter_new_events
from tagtrail.operators.relational import with_group_aggregates
from tagtrail.operators.smoothing import rolling_positions
from tagtrail.operators.subscriptions import Subscription, filter_events
from tagtrail.operators.timeline import join_as_of, with_previous, with_running_sum
from tagtrail.operators.zones import zone_visits
from tagtrail.plans import discover_jobs
from tagtrail.sources.dataset import Dataset
from tests.support import create_df, read, session_conf

JOBS = discover_jobs()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with session_conf(
        spark,
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.debug.maxToStringFields": "200",
        },
    ):
        yield


@pytest.mark.parametrize(
    "name",
    [
        "allocate_serials",
        "daily_stock_snapshots",
        "dock_to_stock_times",
        "door_loads",
        "inventory_by_location",
        "label_read_rates",
        "rolling_positions",
        "route_item_subscriptions",
        "zone_peak_occupancy",
        "zone_visits",
    ],
)
def test_job_avoids_cross_joins_single_partitions_and_python_udfs(
    spark, data_dir, name
):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|EvalPython",
        get_executed_plan(JOBS[name](spark, data_dir)),
    )


def test_broadcast_joins_respect_auto_broadcast_threshold(spark, data_dir):
    assert "BroadcastHashJoin" in get_executed_plan(
        JOBS["inventory_by_location"](spark, data_dir)
    )
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" not in get_executed_plan(
            JOBS["inventory_by_location"](spark, data_dir)
        )


def test_messages_are_parsed_once_without_shuffle(spark, data_dir):
    plan = get_executed_plan(JOBS["parse_item_events"](spark, data_dir))
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan


def test_inventory_applies_group_limit_before_shuffle_and_prunes_columns(
    spark, data_dir
):
    plan = get_executed_plan(JOBS["inventory_by_location"](spark, data_dir))
    assert re.search(r"WindowGroupLimit .*Partial", plan)
    assert (
        "struct<epc_nbr:string,to_zone:string,to_floor:string,to_fac:string,obsv_time:timestamp>"
        in plan
    )


def test_subscription_filter_is_pushed_down_to_scan(spark, data_dir):
    events_df = filter_events(
        Dataset(spark, data_dir).history(ITEM), ITEM, Subscription(to_zone="DENIM")
    )
    assert "EqualTo(to_zone,DENIM)" in get_executed_plan(events_df)


def test_batch_time_range_is_pushed_down_to_history_scan(spark, data_dir):
    batch_df = create_df(spark, [read("a", 0)], ITEM.schema)
    plan = get_executed_plan(
        filter_new_events(
            batch_df, Dataset(spark, data_dir).history(ITEM), ITEM.key, ITEM.time
        )
    )
    assert (
        "GreaterThanOrEqual(obsv_time," in plan and "LessThanOrEqual(obsv_time," in plan
    )


UNIFORM_TIME_EXPR = "timestamp_seconds(id)"
SKEWED_TIME_EXPR = (
    "if(id % 10 IN (2, 4, 6, 8), timestamp_micros(id), timestamp_seconds(id))"
)


@pytest.fixture
def skewed_reads(spark):
    """Yield a factory for two days of reads, half from one hot tag, in a cluster-like session with 32 partitions."""
    conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with session_conf(spark, conf):
        yield lambda time_expr: spark.range(0, 160_000, numPartitions=16).selectExpr(
            "if(id % 2 = 0, 'hot', string(id % 9999)) AS epc_nbr",
            f"{time_expr} AS obsv_time",
            "'S' AS to_fac",
            "string(hash(id) % 2) AS to_zone",
            "double(id % 50) AS to_x",
            "1D AS to_y",
        )


def get_largest_partition_fraction(df: DataFrame) -> float:
    # Hash all columns so the optimizer cannot prune the operators that compute them.
    hashed_df = df.select(spark_partition_id().alias("task"), F.hash("*").alias("row"))
    partition_sizes = [
        row["rows"]
        for row in hashed_df.groupBy("task")
        .agg(count("*").alias("rows"), F.max("row"))
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    "time", [UNIFORM_TIME_EXPR, SKEWED_TIME_EXPR], ids=["steady", "burst"]
)
@pytest.mark.parametrize(
    "operation",
    [
        zone_visits,
        lambda df: with_previous(df, "epc_nbr", ["obsv_time"], ["to_zone"]),
        lambda df: join_as_of(
            df, df.filter("to_x < 5"), "epc_nbr", "obsv_time", before="mark"
        ),
        lambda df: with_running_sum(
            df, "total", "to_x", ["epc_nbr"], [asc("obsv_time")]
        ),
        lambda df: with_group_aggregates(df, ["epc_nbr"], F.sum("to_x").alias("total")),
    ],
    ids=["visits", "previous", "as of", "running sum", "totals"],
)
def test_hot_key_does_not_skew_partitions(skewed_reads, operation, time):
    assert get_largest_partition_fraction(operation(skewed_reads(time))) < 0.1


@pytest.mark.parametrize(
    "time", [UNIFORM_TIME_EXPR, SKEWED_TIME_EXPR], ids=["steady", "burst"]
)
def test_smoothing_distributes_hot_key_across_partitions(skewed_reads, time):
    assert get_largest_partition_fraction(rolling_positions(skewed_reads(time))) < 0.1


def test_zone_visits_scans_skewed_input_once_to_sample_and_once_to_compute(
    spark, skewed_reads
):
    reads_df = skewed_reads(UNIFORM_TIME_EXPR)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    zone_visits(reads_df.mapInArrow(count_rows, reads_df.schema)).write.format(
        "noop"
    ).mode("append").save()
    assert rows_scanned.value == 2 * reads_df.count()
