"""The command line: run the service, maintain its tables, or run a ready-made job."""

import argparse
import inspect
import logging
import signal
from collections.abc import Callable, Sequence
from contextlib import ExitStack, closing
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from typing import Any

from tagtrail import maintenance
from tagtrail.feeds import FEEDS
from tagtrail.installation import TABLE_SPECS, Installation
from tagtrail.operators.inventory import Vacated
from tagtrail.plans import discover_jobs
from tagtrail.session import build_session
from tagtrail.settings import load_settings
from tagtrail.sources.inputs import read_export_files
from tagtrail.sources.parquet_table import ParquetTable
from tagtrail.streaming.service import TrackingService

Arguments = argparse.Namespace


def serve(arguments: Arguments) -> None:
    """Run the tracking service until it is interrupted or terminated."""
    service = TrackingService(_open_installation(arguments))
    if arguments.once:
        service.run_once()
        return
    for number in (signal.SIGINT, signal.SIGTERM):
        signal.signal(number, lambda *_: service.stop())
    service.run()


def refresh(arguments: Arguments) -> None:
    """Update the tag master and inventory from the histories, and apply retention."""
    maintenance.refresh(
        _open_installation(arguments), arguments.as_of or datetime.now(UTC)
    )


def recode(arguments: Arguments) -> None:
    """Give every stored tag its current product code after the item file has changed, and recount the inventory."""
    site = _open_installation(arguments, vacated=Vacated.ZERO)
    print(f"{maintenance.refresh_product_codes(site).count()} tags recoded")
    maintenance.recount_inventory(site, datetime.now(UTC))


def smooth(arguments: Arguments) -> None:
    """Fill the smoothed history from all stored item events."""
    maintenance.rebuild_smoothed_history(_open_installation(arguments))


def backfill(arguments: Arguments) -> None:
    """Restore a history from a folder of old exports, and update the tag master with it."""
    site = _open_installation(arguments)
    feed = next(feed for feed in FEEDS if feed.name == arguments.feed)
    files = read_export_files(site.spark, arguments.folder)
    if arguments.format == "xml":
        print(
            f"{maintenance.backfill_from_xml(site, feed, files).count()} events added"
        )
    else:
        maintenance.backfill_from_csv(site, feed, files).groupBy(
            "status"
        ).count().orderBy("status").show()
    maintenance.refresh_master(site)


def snapshot(arguments: Arguments) -> None:
    """Copy the stored tables into a new data folder, for the ready-made jobs or other tools."""
    maintenance.write_snapshot(_open_installation(arguments), arguments.folder)


def unused(arguments: Arguments) -> None:
    """List the paths that earlier runs left behind and that no table reads any more."""
    site = _open_installation(arguments)
    for table in map(site.table, TABLE_SPECS):
        for path in table.unused_paths() if isinstance(table, ParquetTable) else ():
            print(path)


def jobs(arguments: Arguments) -> None:
    """List the ready-made jobs, with their options."""
    for name, job in sorted(discover_jobs().items()):
        print(
            f"{name:32}{job.__doc__}",
            *(f"[{option}]" for option in _get_option_defaults(job)),
        )


def run(arguments: Arguments) -> None:
    """Run a ready-made job on a data folder."""
    job = discover_jobs()[arguments.job]
    options = {name: _parse_option(job, name, text) for name, text in arguments.set}
    result = job(build_session(), arguments.data_dir, **options)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=False)


def _open_installation(arguments: Arguments, **overrides: Any) -> Installation:
    """Open the installation until the command ends."""
    settings = replace(
        load_settings(arguments.settings, dict(arguments.set)), **overrides
    )
    return arguments.resources.enter_context(
        closing(Installation(build_session(), settings))
    )


def _get_option_defaults(job: Callable) -> dict[str, Any]:
    """Return those of a job's options that can be given as text, with their default values."""
    defaults = inspect.getfullargspec(job).kwonlydefaults or {}
    readable = (str, int, float, datetime, timedelta)
    return {
        name: value for name, value in defaults.items() if isinstance(value, readable)
    }


def _parse_option(job: Callable, name: str, text: str) -> Any:
    """Read an option as the type of its default. A time span is given in seconds."""
    if name not in _get_option_defaults(job):
        raise SystemExit(f"{job.__name__} has no option {name!r}.")
    kind = type(_get_option_defaults(job)[name])
    return {
        datetime: _instant,
        timedelta: lambda seconds: timedelta(seconds=float(seconds)),
    }.get(kind, kind)(text)


def _variable(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _instant(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=UTC)


def _add_set_option(options: argparse.ArgumentParser, meaning: str) -> None:
    options.add_argument(
        "--set",
        type=_variable,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=meaning,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tagtrail", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable[[Arguments], None], takes_settings: bool = True
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        options.set_defaults(action=action)
        if takes_settings:
            options.add_argument("settings", help="the settings file")
            _add_set_option(options, "a value for ${NAME} in the settings")
        return options

    command(serve).add_argument("--once", action="store_true", help="catch up and exit")
    command(refresh).add_argument(
        "--as-of", type=_instant, help="ISO-8601, UTC without an offset; default: now"
    )
    command(recode)
    command(smooth)
    backfill_options = command(backfill)
    backfill_options.add_argument("feed", choices=[feed.name for feed in FEEDS])
    backfill_options.add_argument("folder")
    backfill_options.add_argument("--format", choices=["csv", "xml"], default="csv")
    command(snapshot).add_argument("folder")
    command(unused)
    command(jobs, takes_settings=False)
    run_options = command(run, takes_settings=False)
    run_options.add_argument("job", choices=sorted(discover_jobs()), metavar="job")
    run_options.add_argument("data_dir")
    run_options.add_argument(
        "--output",
        help="a new folder for the result as Parquet; default: show its first rows",
    )
    _add_set_option(
        run_options, "an option of the job; instants in ISO-8601, time spans in seconds"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tagtrail").setLevel(logging.INFO)
    with ExitStack() as arguments.resources:
        arguments.action(arguments)
