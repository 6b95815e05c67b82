"""Alerts for items that leave a store without being seen at the checkout."""

from datetime import timedelta

from pyspark.sql import DataFrame

from tagtrail.feeds import ITEM, TAG, THRESHOLD
from tagtrail.operators.doors import (
    CHECKOUT_GRACE,
    filter_store_exits,
    filter_unpaid_exits,
)
from tagtrail.operators.history import filter_to_time_spans
from tagtrail.operators.product_codes import assign_product_codes
from tagtrail.sources.tables import BatchToken, TableSpec
from tagtrail.streaming.runner import LiveTable, StreamFolder, start_foreach_batch

ALERTS_SPEC = TableSpec(
    {
        TAG: "string",
        THRESHOLD.time: "timestamp",
        "threshold": "string",
        "confidence": "double",
        "upc_nbr": "string",
        "retail_price": "double",
    },
    tuple(THRESHOLD.key),
)


def start_exit_alerts(
    crossings: DataFrame,
    item_history: DataFrame,
    item_file: DataFrame,
    catalog: DataFrame,
    folder: str,
    trigger_interval: timedelta | None = None,
    grace: timedelta = CHECKOUT_GRACE,
) -> LiveTable:
    """Check a stream of crossings against a stored item history, and append the alerts to a table under `folder`.

    Each micro-batch scans only the time ranges of the history that are relevant to its exits.
    """
    stream_folder = StreamFolder(crossings.sparkSession, folder)
    alerts = stream_folder.table("exit_alerts", ALERTS_SPEC)

    def process_batch(exits: DataFrame, batch_token: BatchToken) -> None:
        recent_history = filter_to_time_spans(
            item_history,
            exits.withColumnRenamed(THRESHOLD.time, ITEM.time),
            ITEM.time,
            before=grace,
        )
        unpaid_exits = assign_product_codes(
            filter_unpaid_exits(exits, recent_history, grace), item_file
        )
        alerts.append(
            unpaid_exits.join(
                catalog.select("upc_nbr", "retail_price"), "upc_nbr", "left"
            ),
            batch_token,
        )

    return LiveTable(
        start_foreach_batch(
            filter_store_exits(crossings),
            process_batch,
            stream_folder.checkpoint,
            trigger_interval,
        ),
        alerts,
    )
