"""Streaming confirmation of inbound door crossings against ceiling reader events."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tagtrail.feeds import ITEM, TAG, THRESHOLD
from tagtrail.functions.times import DAY
from tagtrail.operators.doors import confirm_arrivals
from tagtrail.operators.history import get_hourly_time_spans
from tagtrail.operators.relational import join_aggregated
from tagtrail.places import INSIDE
from tagtrail.session import checkpoint
from tagtrail.sources.tables import BatchToken, Table, TableSpec
from tagtrail.streaming.runner import LiveTable, StreamFolder, start_foreach_batch

OUTCOMES_SPEC = TableSpec(
    {
        TAG: "string",
        "arrived_at": "timestamp",
        "confirmed": "boolean",
        "confirmed_at": "timestamp",
    },
    (TAG, "arrived_at"),
    "arrived_at",
)
READS_SPEC = TableSpec(
    {TAG: "string", ITEM.time: "timestamp"}, tuple(ITEM.key), ITEM.time
)

CONFIRMATION_WINDOW = timedelta(minutes=2)


def start_confirmed_arrivals(
    crossings: DataFrame,
    events: DataFrame,
    folder: str,
    trigger_interval: timedelta | None = None,
    confirmation_window: timedelta = CONFIRMATION_WINDOW,
    partition_period: timedelta = DAY,
) -> LiveTable:
    """Start a stream that upserts the confirmation status of every inbound crossing into a table under `folder`.

    An arrival is written immediately as unconfirmed and updated when a matching read arrives, however late either is.
    A stream-stream outer join could do neither, and would pair every arrival of a high-volume tag with all its reads.
    Each micro-batch scans only the partitions near its own rows, and rewrites only those in which an outcome changes.
    """
    stream_folder = StreamFolder(events.sparkSession, folder, partition_period)
    outcomes = stream_folder.table("confirmed_arrivals", OUTCOMES_SPEC)
    reads = stream_folder.table("reads", READS_SPEC)

    def process_batch(batch: DataFrame, batch_token: BatchToken) -> None:
        new_reads = batch.filter(col(ITEM.time).isNotNull()).select(*ITEM.key)
        new_arrivals = batch.filter(col("arrived_at").isNotNull()).select(
            *OUTCOMES_SPEC.key
        )
        reads.append(new_reads, batch_token)
        batch_keys = new_reads.toDF(*OUTCOMES_SPEC.key).unionByName(new_arrivals)
        prior_outcomes = checkpoint(
            _filter_by_tags_and_time(outcomes, batch_keys, before=confirmation_window)
        )
        arrivals = checkpoint(
            new_arrivals.unionByName(
                prior_outcomes.select(*OUTCOMES_SPEC.key)
            ).distinct()
        )
        candidate_reads = _filter_by_tags_and_time(
            reads, arrivals.toDF(*ITEM.key), after=confirmation_window
        )
        outcomes.upsert(
            confirm_arrivals(arrivals, candidate_reads, confirmation_window).subtract(
                prior_outcomes
            ),
            batch_token,
        )

    inbound = crossings.filter(col("to_zone") == INSIDE).select(
        TAG, col(THRESHOLD.time).alias("arrived_at")
    )
    combined = inbound.unionByName(events.select(*ITEM.key), allowMissingColumns=True)
    return LiveTable(
        start_foreach_batch(
            combined, process_batch, stream_folder.checkpoint, trigger_interval
        ),
        outcomes,
    )


def _filter_by_tags_and_time(
    table: Table, keys: DataFrame, **margins: timedelta
) -> DataFrame:
    """Read a table filtered to the tags and time ranges in `keys`, with the ranges extended by `margins`."""
    stored = table.read(get_hourly_time_spans(keys, table.spec.time, **margins))
    return join_aggregated(stored, keys.select(TAG).distinct(), [TAG], "left_semi")
