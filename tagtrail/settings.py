"""Deployment settings and the TOML loader for them."""

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from datetime import timedelta
from importlib.resources.abc import Traversable
from pathlib import Path
from string import Template
from typing import Any

from tagtrail.feeds import FEEDS, Feed
from tagtrail.operators.inventory import Vacated
from tagtrail.operators.messages import BATCH_PERIOD
from tagtrail.operators.product_codes import PREFIX_LENGTHS, CodeMode
from tagtrail.operators.subscriptions import Subscription
from tagtrail.sources.database import Database
from tagtrail.sources.inputs import Source


@dataclass(frozen=True)
class FeedSettings:
    """A feed's source, subscription filter and export directories, which default to locations under `home`."""

    source: Source
    subscription: Subscription = Subscription()
    csv_folder: str = ""
    xml_folder: str = ""


@dataclass(frozen=True)
class Sinks:
    """The sinks enabled for each batch. Rejected messages are always written to the quarantine table.

    `refresh_log` records every service refresh, at the cost of a row count on the history tables each time.
    """

    history: bool = True
    smoothing: bool = False
    csv: bool = True
    xml: bool = False
    batch_log: bool = True
    refresh_log: bool = False

    def __post_init__(self) -> None:
        if self.smoothing and not self.history:
            raise ValueError(
                "Smoothing reads the history, so it needs the history sink."
            )

    @classmethod
    def only(cls, *names: str) -> "Sinks":
        """Return a configuration with only the named sinks enabled."""
        return cls(
            **{sink.name: False for sink in fields(cls)} | dict.fromkeys(names, True)
        )


@dataclass(frozen=True)
class Periods:
    """Scheduling intervals and retention periods.

    Parquet history tables are partitioned by observation time into `partition`-sized intervals. Expiry rewrites the
    partition containing the retention cutoff, so for long retention periods, set `expiry` equal to `partition`.
    """

    batch: timedelta = BATCH_PERIOD
    refresh: timedelta = timedelta(seconds=120)
    expiry: timedelta = timedelta(seconds=120)
    partition: timedelta = timedelta(hours=1)
    history_retention: timedelta = timedelta(seconds=120)
    inventory_retention: timedelta = timedelta(days=7)

    def __post_init__(self) -> None:
        for period in fields(self):
            if getattr(self, period.name) <= timedelta(0):
                raise ValueError(f"The period {period.name!r} must be positive.")


@dataclass(frozen=True)
class TableNames:
    """Physical table names: either directories under `home`/tables or database tables."""

    item_history: str = "item_event_hist"
    item_staging: str = "item_event_staging"
    threshold_history: str = "threshold_hist"
    threshold_staging: str = "threshold_staging"
    smoothed_history: str = "smoothed_item_event_hist"
    tag_master: str = "epc_master"
    inventory: str = "upc_inv_loc"
    catalog: str = "item"
    departments: str = "dept"
    quarantine: str = "quarantine"
    rejected_lines: str = "rejected_lines"
    batch_log: str = "batch_log"
    refresh_queue: str = "refresh_queue"
    refresh_log: str = "refresh_log"


@dataclass(frozen=True)
class Settings:
    """Top-level configuration for a deployment.

    `home` is a shared directory for checkpoints, exports and, if no `database` is set, the tables. `adopt` maps
    `TableNames` fields to existing Parquet data used to seed those tables. With `refresh_while_idle`, the service
    also refreshes, and therefore applies retention, during intervals with no messages.
    """

    home: str
    feeds: Mapping[Feed, FeedSettings] = field(default_factory=dict)
    item_file: Source | None = None
    sinks: Sinks = Sinks()
    periods: Periods = Periods()
    refresh_while_idle: bool = False
    code_mode: CodeMode = CodeMode.AUTO
    prefix_lengths: tuple[int, ...] = PREFIX_LENGTHS
    vacated: Vacated = Vacated.KEEP
    tables: TableNames = TableNames()
    adopt: Mapping[str, str] = field(default_factory=dict)
    database: Database | None = None

    def __post_init__(self) -> None:
        if unknown_tables := set(self.adopt) - {
            table.name for table in fields(TableNames)
        }:
            raise ValueError(
                f"There are no tables to adopt data as {sorted(unknown_tables)}."
            )


def load_settings(
    path: str | Traversable, variables: Mapping[str, str] | None = None
) -> Settings:
    """Load settings from a TOML file. Unknown keys raise an error instead of being silently ignored.

    `${name}` placeholders resolve from `variables`, then the environment, which keeps passwords out of the file.
    """
    text = (Path(path) if isinstance(path, str) else path).read_text("utf-8")
    config = _substitute_variables(
        tomllib.loads(text), {**os.environ, **(variables or {})}
    )
    try:
        return Settings(
            **{
                key: _SECTION_PARSERS.get(key, lambda x: x)(value)
                for key, value in config.items()
            }
        )
    except TypeError as error:
        raise ValueError(f"Invalid settings in {path}: {error}") from error


def _substitute_variables(value: Any, variables: Mapping[str, str]) -> Any:
    if isinstance(value, dict):
        return {
            key: _substitute_variables(item, variables) for key, item in value.items()
        }
    if not isinstance(value, str):
        return value
    try:
        return Template(value).substitute(variables)
    except KeyError as error:
        raise ValueError(
            f"The settings use the variable {error}, which is not set."
        ) from error


def _parse_feeds(section: Mapping[str, dict[str, Any]]) -> dict[Feed, FeedSettings]:
    feeds_by_name = {feed.name: feed for feed in FEEDS}
    if unknown_feeds := set(section) - set(feeds_by_name):
        raise ValueError(f"There are no feeds called {sorted(unknown_feeds)}.")
    parsers = {"source": Source, "subscription": Subscription}
    return {
        feeds_by_name[name]: FeedSettings(
            **conf | {key: parsers[key](**conf[key]) for key in parsers if key in conf}
        )
        for name, conf in section.items()
    }


_SECTION_PARSERS = {
    "feeds": _parse_feeds,
    "item_file": lambda section: Source(**section),
    "sinks": lambda section: Sinks(**section),
    "periods": lambda section: Periods(
        **{name: timedelta(**duration) for name, duration in section.items()}
    ),
    "code_mode": CodeMode,
    "prefix_lengths": tuple,
    "vacated": Vacated,
    "tables": lambda section: TableNames(**section),
    "database": lambda section: Database(**section),
}
