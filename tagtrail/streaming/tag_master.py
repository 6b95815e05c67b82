"""Streaming upserts to the tag master directly from the feeds, without waiting for a refresh."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from tagtrail.feeds import FEEDS
from tagtrail.installation import Installation
from tagtrail.maintenance import apply_sightings
from tagtrail.operators.messages import select_valid_events
from tagtrail.operators.sightings import union_sightings
from tagtrail.schemas import with_missing_columns
from tagtrail.session import run_concurrently
from tagtrail.sources.inputs import with_spool_message_ids
from tagtrail.sources.tables import BatchToken
from tagtrail.streaming.ingest import inspected_stream
from tagtrail.streaming.runner import start_foreach_batch

_ALL_FEEDS_SCHEMA = {
    column: data_type for feed in FEEDS for column, data_type in feed.schema.items()
}


def start_tag_master(site: Installation, live: bool = True) -> StreamingQuery:
    """Start one stream over all configured feeds that upserts the tag master after each micro-batch.

    The master table is the only state. Its rows record their provenance, so the result is the same for out-of-order,
    late or duplicate messages.
    """
    feed_streams = [
        with_missing_columns(
            inspected_stream(site, feed), _ALL_FEEDS_SCHEMA
        ).withColumn("feed", lit(feed.name))
        for feed in site.settings.feeds
    ]
    messages = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), feed_streams
    )
    trigger_interval = site.settings.periods.batch if live else None
    return start_foreach_batch(
        messages,
        partial(_process_batch, site),
        site.checkpoint_folder("tag_master"),
        trigger_interval,
    )


def _process_batch(
    site: Installation, messages: DataFrame, receipt: BatchToken
) -> None:
    messages = with_spool_message_ids(messages, receipt.batch_no)
    rejected_count, accepted_count = messages.agg(
        count("reason"), count_if("wanted")
    ).first()
    writes = []
    if rejected_count:
        writes.append(
            partial(
                site.table("quarantine").append,
                messages.filter(col("reason").isNotNull()),
                receipt,
            )
        )
    if accepted_count:
        events = [
            select_valid_events(
                messages.filter(col("wanted") & (col("feed") == feed.name)), feed
            )
            for feed in FEEDS
        ]
        writes.append(partial(apply_sightings, site, union_sightings(*events)))
    run_concurrently(site.spark, writes)
