"""Streaming sessionization of tag reads: the periods during which each tag is visible to the readers."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tagtrail.feeds import ITEM, TAG
from tagtrail.functions.times import DAY, micros, shift_timestamp
from tagtrail.operators.relational import join_aggregated, get_time_bounds
from tagtrail.operators.timeline import aggregate_bursts, with_session_start
from tagtrail.session import checkpoint
from tagtrail.sources.tables import BatchToken, TableSpec
from tagtrail.streaming.runner import LiveTable, StreamFolder, start_foreach_batch

# Partitioned by session end, so that the sessions an on-time read can extend are in the latest partitions.
SESSIONS_SPEC = TableSpec(
    {
        TAG: "string",
        "session_start": "timestamp",
        "session_end": "timestamp",
        "read_count": "bigint",
    },
    (TAG, "session_end"),
    "session_end",
)

SESSION_GAP = timedelta(minutes=2)


def find_adjacent_sessions(
    sessions: DataFrame, reads: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return the sessions within `gap` of the time range covered by their tag's new reads."""
    bounds = reads.groupBy(TAG).agg(
        shift_timestamp(F.min(ITEM.time), -gap).alias("reach_from"),
        shift_timestamp(F.max(ITEM.time), gap).alias("reach_to"),
    )
    is_adjacent = (col("session_end") >= col("reach_from")) & (
        col("session_start") <= col("reach_to")
    )
    return (
        join_aggregated(sessions, bounds, [TAG])
        .filter(is_adjacent)
        .select(*SESSIONS_SPEC.schema)
    )


def extend_sessions(
    sessions: DataFrame, reads: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge new reads with existing sessions and return the resulting sessions."""
    new_bursts = aggregate_bursts(reads, [TAG], ITEM.time, gap).drop("burst_no")
    return (
        with_session_start(
            sessions.toDF(*new_bursts.columns).unionByName(new_bursts), [TAG], gap
        )
        .groupBy(TAG, "session_start")
        .agg(
            F.max("last_at").alias("session_end"),
            F.sum("row_count").alias("read_count"),
        )
    )


def start_read_sessions(
    events: DataFrame,
    folder: str,
    trigger_interval: timedelta | None = None,
    gap: timedelta = SESSION_GAP,
    partition_period: timedelta = DAY,
) -> LiveTable:
    """Start a stream that upserts each tag's sessions, including open ones, into a table under `folder`.

    The table serves as the state store. Spark's session windows would require a watermark, which drops late reads,
    and would sort all reads of a high-volume tag in one task. Each micro-batch scans the partitions from its earliest
    read onward, and rewrites only those that contain a session adjacent to a new read.
    """
    stream_folder = StreamFolder(events.sparkSession, folder, partition_period)
    table = stream_folder.table("read_sessions", SESSIONS_SPEC)

    def process_batch(reads: DataFrame, batch_token: BatchToken) -> None:
        if span := get_time_bounds(reads, ITEM.time):
            adjacent = checkpoint(
                find_adjacent_sessions(
                    table.read([(span[0] - micros(gap), math.inf)]), reads, gap
                )
            )
            table.upsert(
                extend_sessions(adjacent, reads, gap), batch_token, removed=adjacent
            )

    return LiveTable(
        start_foreach_batch(
            events.select(*ITEM.key),
            process_batch,
            stream_folder.checkpoint,
            trigger_interval,
        ),
        table,
    )
