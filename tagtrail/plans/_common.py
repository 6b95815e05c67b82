"""Shared job helpers: default dates and scratch installations backed by a data directory."""

from collections.abc import Iterable
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tagtrail.feeds import FEEDS, Feed
from tagtrail.installation import Installation
from tagtrail.session import new_work_folder_path
from tagtrail.settings import FeedSettings, Settings
from tagtrail.sources.dataset import MESSAGE_TABLES, STORED_TABLES, Dataset

# Default snapshot timestamp of a data directory's stored tables. Jobs can override it with `as_of`.
AS_OF = datetime(2025, 3, 15, tzinfo=UTC)


def build_feed_settings(
    data: Dataset, feeds: Iterable[Feed] = FEEDS
) -> dict[Feed, FeedSettings]:
    """Build settings that read each feed from the dataset's message table, with no filters."""
    return {feed: FeedSettings(data.source(MESSAGE_TABLES[feed])) for feed in feeds}


def create_installation(data: Dataset, **settings: Any) -> Installation:
    """Create an installation in a new directory, seeded with the stored tables and configured to read both feeds.

    `settings` overrides these defaults and any other field of `Settings`.
    """
    defaults = {
        "home": new_work_folder_path(data.spark),
        "feeds": build_feed_settings(data),
        "item_file": data.source("item_file"),
        "adopt": {role: data.source(name).path for role, name in STORED_TABLES.items()},
    }
    return Installation(data.spark, Settings(**defaults | settings))


def with_feed_name(feed: Feed, df: DataFrame) -> DataFrame:
    """Prepend a `feed` column containing the feed name."""
    return df.select(lit(feed.name).alias("feed"), "*")
