"""Jobs that store their tables in a relational database.

Jobs use the `database` argument if given, otherwise the JDBC URL in the Spark config `spark.tagtrail.database.url`.
If neither is set, they fall back to an embedded database, which is only accessible from a local session.
"""

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tagtrail import maintenance, schemas
from tagtrail.feeds import FEEDS
from tagtrail.installation import Installation
from tagtrail.operators.relational import union_all
from tagtrail.plans._common import AS_OF, with_feed_name, create_installation
from tagtrail.session import checkpoint
from tagtrail.settings import Sinks
from tagtrail.sources.database import Database
from tagtrail.sources.dataset import Dataset
from tagtrail.sources.embedded_database import embedded_database
from tagtrail.streaming.ingest import catch_up

URL_SETTING = "spark.tagtrail.database.url"

_COMBINED_EVENT_SCHEMA = {
    "epc_nbr": "string",
    "event_time": "timestamp",
    "job_id": "string",
    "from_zone": "string",
    "to_zone": "string",
    "to_x": "double",
    "to_y": "double",
    "threshold": "string",
    "confidence": "double",
}


def load_database_history(
    spark: SparkSession, data_dir: str, *, database: Database | None = None
) -> DataFrame:
    """Bulk-load both feeds into history tables via staging tables and return the combined history."""
    with _open_installation(
        Dataset(spark, data_dir), database, sinks=Sinks.only("history"), adopt={}
    ) as installation:
        catch_up(installation)
        histories = {
            feed: installation.history(feed)
            .read()
            .withColumnRenamed(feed.time, "event_time")
            for feed in FEEDS
        }
        event_dfs = (
            with_feed_name(
                feed,
                schemas.with_missing_columns(df, _COMBINED_EVENT_SCHEMA).select(
                    *_COMBINED_EVENT_SCHEMA
                ),
            )
            for feed, df in histories.items()
        )
        return checkpoint(union_all(event_dfs))


def refresh_database_master(
    spark: SparkSession, data_dir: str, *, database: Database | None = None
) -> DataFrame:
    """Load the history tables and tag master into the database, then refresh and return the tag master."""
    with _open_installation(Dataset(spark, data_dir), database) as installation:
        installation.create_tables(["item_history", "threshold_history", "tag_master"])
        maintenance.refresh_master(installation)
        return checkpoint(
            installation.table("tag_master").read().select(*schemas.TAG_MASTER)
        )


def recount_database_inventory(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    database: Database | None = None,
) -> DataFrame:
    """Load the tag master and inventory into the database, upsert recomputed counts and expire stale cells."""
    with _open_installation(Dataset(spark, data_dir), database) as installation:
        installation.create_tables(["tag_master", "inventory"])
        maintenance.recount_inventory(installation, as_of)
        maintenance.expire_inventory(
            installation, as_of, installation.settings.periods.inventory_retention
        )
        return checkpoint(
            installation.table("inventory").read().select(*schemas.INVENTORY)
        )


@contextmanager
def _open_installation(
    data: Dataset, database: Database | None, **settings: Any
) -> Iterator[Installation]:
    if database is None and (url := data.spark.conf.get(URL_SETTING, None)):
        database = Database(url)
    with nullcontext(database) if database else embedded_database(data.spark) as db:
        yield create_installation(data, database=db, **settings)
