"""Streaming traffic counts per zone, over sliding windows of observation time."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, window

from tagtrail.feeds import ITEM, TAG
from tagtrail.functions.text import or_absent
from tagtrail.functions.times import DAY, format_interval
from tagtrail.operators.history import get_hourly_time_spans
from tagtrail.operators.relational import join_aggregated
from tagtrail.sources.tables import BatchToken, TableSpec
from tagtrail.streaming.runner import LiveTable, StreamFolder, start_foreach_batch

_ZONE_SCHEMA = {"facility": "string", "zone_name": "string"}
_KEY_SCHEMA = {"window_start": "timestamp", **_ZONE_SCHEMA}
TRAFFIC_SPEC = TableSpec(
    _KEY_SCHEMA | {"event_count": "bigint", "tags": "bigint"},
    tuple(_KEY_SCHEMA),
    "window_start",
)
READS_SPEC = TableSpec(
    {TAG: "string", ITEM.time: "timestamp", **_ZONE_SCHEMA},
    (*ITEM.key, *_ZONE_SCHEMA),
    ITEM.time,
)

WINDOW_DURATION = timedelta(minutes=2)
SLIDE_DURATION = timedelta(minutes=1)


def start_zone_traffic(
    events: DataFrame,
    output_dir: str,
    trigger_interval: timedelta | None = None,
    window_duration: timedelta = WINDOW_DURATION,
    slide_duration: timedelta = SLIDE_DURATION,
    partition_interval: timedelta = DAY,
) -> LiveTable:
    """Start a stream that upserts traffic counts into a table under `output_dir`. Late events are always counted.

    Reads are stored in a table rather than in streaming state, which could never be evicted. Each micro-batch
    recomputes only the windows and zones it affects, using the stored reads in the surrounding time range.
    """
    stream_folder = StreamFolder(events.sparkSession, output_dir, partition_interval)
    traffic_table = stream_folder.table("zone_traffic", TRAFFIC_SPEC)
    reads_table = stream_folder.table("reads", READS_SPEC)

    def add_window_start(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "window_start",
            window(
                ITEM.time,
                format_interval(window_duration),
                format_interval(slide_duration),
            )["start"],
        )

    def process_batch(batch_df: DataFrame, batch_token: BatchToken) -> None:
        reads_table.append(batch_df.distinct(), batch_token)
        nearby_reads = reads_table.read(
            get_hourly_time_spans(
                batch_df, ITEM.time, before=window_duration, after=window_duration
            )
        )
        affected_reads = join_aggregated(
            add_window_start(nearby_reads),
            add_window_start(batch_df).select(*_KEY_SCHEMA).distinct(),
            list(_KEY_SCHEMA),
            "left_semi",
        )
        tag_counts = affected_reads.groupBy(*_KEY_SCHEMA, TAG).agg(
            count_distinct(ITEM.time).alias("events")
        )
        zone_counts = tag_counts.groupBy(*_KEY_SCHEMA).agg(
            F.sum("events").alias("event_count"), count("*").alias("tags")
        )
        traffic_table.upsert(zone_counts, batch_token)

    zone_reads = events.select(
        *ITEM.key, or_absent("to_fac"), or_absent("to_zone")
    ).toDF(*READS_SPEC.schema)
    return LiveTable(
        start_foreach_batch(
            zone_reads, process_batch, stream_folder.checkpoint, trigger_interval
        ),
        traffic_table,
    )
