"""Batch jobs on an installation's tables: refresh, retention, backfill and snapshots.

Each step is atomic and idempotent, so a failed job can safely be rerun. The service processes only newly
received events, so run `refresh_master` after a backfill.
"""

import math
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count_if, lit, when

from tagtrail.feeds import FEEDS, ITEM, TAG, Feed
from tagtrail.functions.text import is_non_empty
from tagtrail.functions.times import (
    DAY,
    EPOCH,
    is_valid_timestamp,
    micros,
    is_within_retention,
)
from tagtrail.installation import Installation
from tagtrail.operators.doors import flag_sold_tags
from tagtrail.operators.history import classify_backfill, filter_new_events
from tagtrail.operators.inventory import (
    count_tags_per_cell,
    apply_count_deltas,
    upsert_inventory,
)
from tagtrail.operators.master import compute_master_updates
from tagtrail.operators.product_codes import assign_product_codes
from tagtrail.operators.relational import top_n_per_key
from tagtrail.operators.sightings import union_sightings
from tagtrail.operators.smoothing import smooth_history
from tagtrail.schemas import DELIVERY, with_missing_columns
from tagtrail.session import checkpoint, run_concurrently
from tagtrail.sources.csv_files import parse_legacy_csv
from tagtrail.sources.dataset import STORED_TABLES, TABLE_SCHEMAS, Dataset
from tagtrail.sources.tables import BatchToken
from tagtrail.sources.xml_files import recover_xml_records

STOCK_TABLES = ("tag_master", "inventory", "catalog", "departments")


def refresh(site: Installation, as_of: datetime) -> None:
    """Update the tag master from the full histories, recount the inventory, and apply both retention limits."""
    periods = site.settings.periods
    site.create_tables(STOCK_TABLES)
    refresh_master(site)
    recount_inventory(site, as_of, periods.inventory_retention)
    expire_history(site, as_of, periods.history_retention)


def refresh_master(site: Installation, received_before: datetime | None = None) -> None:
    """Update the tag master from a full scan of both histories. A missing history is treated as empty.

    `received_before` excludes events received at or after that time.
    """
    master = site.table("tag_master")
    master.create()
    sightings = union_sightings(
        *(
            _filter_received_before(site.history(feed).read(), received_before)
            for feed in FEEDS
        )
    )
    master.upsert(
        _with_product_codes(site, compute_master_updates(master.read(), sightings))
    )


def apply_sightings(site: Installation, sightings: DataFrame) -> DataFrame:
    """Upsert the sightings that supersede existing tag master rows, and return those updates.

    The master is first filtered to the batch's tags, and product codes are assigned only to the updates.
    """
    master = site.table("tag_master")
    master.create()
    updates = checkpoint(
        _with_product_codes(
            site,
            compute_master_updates(master.matching(sightings.select(TAG)), sightings),
        )
    )
    master.upsert(updates)
    return updates


def refresh_product_codes(site: Installation) -> DataFrame:
    """Reassign every stored tag's product code from the current item file, and return the changed rows."""
    master = site.table("tag_master")
    with_codes = _with_product_codes(
        site, master.read().withColumnRenamed("upc_nbr", "old_code")
    )
    changed = checkpoint(with_codes.filter(~col("upc_nbr").eqNullSafe(col("old_code"))))
    master.upsert(changed)
    return changed


def _with_product_codes(site: Installation, tags: DataFrame) -> DataFrame:
    return assign_product_codes(
        tags, site.item_file(), site.settings.code_mode, site.settings.prefix_lengths
    )


def _filter_received_before(events: DataFrame, before: datetime | None) -> DataFrame:
    """Keep the events received before a cutoff. Events with a null `received_at` are always kept."""
    return (
        events
        if before is None
        else events.filter(col("received_at").isNull() | (col("received_at") < before))
    )


def recount_inventory(
    site: Installation,
    as_of: datetime,
    limit: timedelta | None = None,
    updates: DataFrame | None = None,
) -> None:
    """Upsert the tag master's counts into the inventory table. With a `limit`, also expire cells like `expire_inventory`.

    Passing `updates` (every change from `apply_sightings` since the last count) skips reading the master: each update
    decrements one cell and increments another. This mode is not idempotent; after a failure, recount without `updates`.
    """
    inventory = site.table("inventory")
    existing = inventory.read()
    counts = (
        count_tags_per_cell(site.table("tag_master").read())
        if updates is None
        else apply_count_deltas(existing, updates)
    )
    is_retained = (
        lit(True)
        if limit is None
        else is_within_retention("last_updt_time", as_of - limit)
    )
    cells = upsert_inventory(existing, counts, as_of, site.settings.vacated).withColumn(
        "stays", is_retained
    )
    if site.settings.sinks.refresh_log:
        # Write the log first, since a retry would no longer see the cells that the first attempt removed.
        cells = checkpoint(cells)
        site.table("refresh_log").append(
            _build_refresh_summary(site, cells, as_of),
            BatchToken("refreshes", micros(as_of - EPOCH)),
        )
    inventory.replace(cells.filter("stays"))


def _build_refresh_summary(
    site: Installation, cells: DataFrame, as_of: datetime
) -> DataFrame:
    """Summarise the tables' state after a refresh, excluding events received at or after `as_of`."""
    is_retained = col("stays")
    retention_ranges = [
        (micros(as_of - site.settings.periods.history_retention - EPOCH), math.inf)
    ]
    metrics = cells.select(
        col("tags").alias("master_tags"),
        is_retained.alias("inventory_cells"),
        (is_retained & (col("tags") == 0)).alias("vacated_cells"),
        (~is_retained).alias("expired_cells"),
        when(is_retained, col("qty")).alias("total_qty"),
    )
    for feed in FEEDS:
        events = _filter_received_before(
            site.history(feed).read(retention_ranges), as_of
        ).select(lit(1).alias(f"{feed.name}_rows"))
        metrics = metrics.unionByName(events, allowMissingColumns=True)
    sum_exprs = [
        f"coalesce(sum(bigint({name})), 0) AS {name}" for name in metrics.columns
    ]
    return metrics.selectExpr(*sum_exprs).withColumn("refresh_time", lit(as_of))


def refresh_sales_rates(
    site: Installation, as_of: datetime, period: timedelta
) -> DataFrame:
    """Update each tagged product's catalogue sales rate from the period before `as_of`, and return the `sold` counts."""
    catalog = site.table("catalog")
    tags = flag_sold_tags(
        *(site.history(feed).read() for feed in FEEDS), as_of - period, as_of
    )
    sales = checkpoint(
        _with_product_codes(site, tags)
        .groupBy("upc_nbr")
        .agg(count_if("sold").alias("sold"))
    )
    catalog.upsert(
        catalog.read()
        .join(sales, "upc_nbr")
        .withColumn("avg_rate_of_sale", col("sold") / (period / DAY))
    )
    return sales


def expire_history(
    site: Installation,
    as_of: datetime,
    limit: timedelta,
    received_before: datetime | None = None,
) -> None:
    """Delete events observed strictly more than `limit` before `as_of` from both histories.

    Events received at or after `received_before` are retained, since they have not been applied to the master yet.
    """
    run_concurrently(
        site.spark,
        [
            partial(site.history(feed).expire, as_of - limit, received_before)
            for feed in FEEDS
        ],
    )


def expire_inventory(site: Installation, as_of: datetime, limit: timedelta) -> None:
    """Delete inventory cells last updated strictly more than `limit` before `as_of`."""
    site.table("inventory").expire(as_of - limit)


def rebuild_smoothed_history(site: Installation) -> None:
    """Backfill the smoothed history from all stored item events, for when smoothing is enabled on an existing site."""
    smoothed = smooth_history(site.history(ITEM).read(), site.settings.periods.batch)
    site.table("smoothed_history").upsert(smoothed)


def backfill_from_csv(site: Installation, feed: Feed, files: DataFrame) -> DataFrame:
    """Backfill a history from legacy unquoted CSV exports, and return every line with its `status`.

    Missing events are appended to the history, and malformed lines are quarantined in `rejected_lines`.
    """
    history = site.history(feed)
    lines = checkpoint(
        classify_backfill(
            checkpoint(parse_legacy_csv(files, feed)), history.read(), feed
        )
    )
    lines = lines.withColumn("feed", lit(feed.name))
    run_concurrently(
        site.spark,
        [
            partial(
                site.table("rejected_lines").upsert,
                lines.filter(col("status") == "bad"),
            ),
            partial(
                history.append,
                with_missing_columns(lines.filter(col("status") == "added"), DELIVERY),
            ),
        ],
    )
    return lines


def backfill_from_xml(site: Installation, feed: Feed, files: DataFrame) -> DataFrame:
    """Backfill a history from legacy XML exports, and return the appended events.

    Records are deduplicated on tag and time, keeping the lowest `file_id` and breaking ties by ascending column values.
    """
    history = site.history(feed)
    records = recover_xml_records(files, feed).filter(
        is_non_empty(TAG) & is_valid_timestamp(feed.time)
    )
    deduplicated = checkpoint(
        top_n_per_key(records, feed.key, ["file_id", *feed.columns])
    )
    new_events = checkpoint(
        filter_new_events(deduplicated, history.read(), feed.key, feed.time)
    )
    history.append(with_missing_columns(new_events, DELIVERY))
    return new_events


def write_snapshot(site: Installation, folder: str) -> None:
    """Export the stored tables and the item file to a new data folder, as plain Parquet that any tool can read."""
    tables = {name: site.table(role).read() for role, name in STORED_TABLES.items()}
    tables["item_file"] = site.item_file().withColumn(
        "line", concat_ws(",", "description", "upc")
    )
    for name, df in tables.items():
        df.select(*TABLE_SCHEMAS[name]).write.parquet(
            Dataset(site.spark, folder).source(name).path
        )
