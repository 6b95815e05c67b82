"""The tracking service: ingest both feeds, and periodically refresh the tag master and inventory."""

import logging
import math
import threading
import time
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql.streaming import StreamingQuery

from tagtrail import maintenance
from tagtrail.feeds import ITEM, Feed
from tagtrail.functions.times import (
    EPOCH,
    Span,
    from_epoch_micros,
    micros,
    period_index,
)
from tagtrail.installation import Installation
from tagtrail.operators.master import select_top_sightings
from tagtrail.operators.sightings import item_sightings, threshold_sightings
from tagtrail.session import run_concurrently
from tagtrail.streaming.ingest import Batch, start_ingest

log = logging.getLogger(__name__)

_POLL_SECONDS = 0.2


class Progress(NamedTuple):
    """Refresh scheduling state. Times are in epoch microseconds.

    `due` holds the end times of the periods pending a refresh, and `last` the end time of the latest refreshed period.
    """

    due: Sequence[int] = ()
    last: int = 0

    def after_arrivals(self, period_ends: Iterable[int]) -> "Progress":
        """Mark these periods as pending. Late messages for an already refreshed period reschedule the last refresh."""
        return Progress(
            sorted({*self.due, *(max(end, self.last) for end in period_ends)}),
            self.last,
        )

    def after_refresh(self, period_end: int) -> "Progress":
        """Mark the period ending at `period_end` as refreshed."""
        return Progress(
            [pending_end for pending_end in self.due if pending_end > period_end],
            period_end,
        )


class TrackingService:
    """Runs one ingest stream per feed, and runs scheduled refreshes concurrently with them.

    A refresh is scheduled for each epoch-aligned period of arrival time that contains an event passing the ingest
    filter, or with `refresh_while_idle` for every period since the first message. It runs once the period has ended
    and is fully ingested, as of the period end, and sees exactly the messages received before then. The master and
    inventory therefore depend only on the messages: a service that was down for an hour reaches the same state as
    one that kept running.

    Ingest passes sightings to the refreshes through a queue table, so it never blocks on a refresh, and only an
    installation's first refresh scans the history tables. Only a service's first refresh recounts the whole master.
    """

    def __init__(
        self,
        site: Installation,
        clock: Callable[[], datetime] = lambda: datetime.now(UTC),
    ) -> None:
        self._site = site
        self._periods = site.settings.periods
        self._clock = clock
        self._stopping = threading.Event()
        self._journal = site.journal("refreshes")
        saved_state = self._journal.read()
        self._progress = (
            Progress(saved_state["due"], saved_state["last"])
            if saved_state
            else Progress()
        )
        self._counts_are_current = False
        # Guards the state shared by the streams and the refreshes: the queue, the progress and the attributes below.
        self._handover = threading.Lock()
        self._queued_ends: dict[Feed, list[int]] = {}
        self._least_end_queued = math.inf
        self._last_arrival = dict.fromkeys(site.settings.feeds, -math.inf)

    def run(self) -> None:
        """Run until `stop` is called. If the history sink is disabled, there is nothing to refresh and this only ingests."""
        self._serve(live=True)

    def run_once(self) -> None:
        """Ingest the available messages, and refresh every period that ended before this call started."""
        self._serve(live=False)

    def stop(self) -> None:
        """Request a graceful shutdown after in-flight work finishes. Safe to call from any thread or signal handler."""
        self._stopping.set()

    def _serve(self, live: bool) -> None:
        site, started_at = self._site, self._now()
        refresh_enabled = site.settings.sinks.history
        site.create_tables(
            [*maintenance.STOCK_TABLES, "refresh_queue"] if refresh_enabled else []
        )
        hooks = (
            {"extra_sinks": [self._enqueue], "listener": self._note_arrivals}
            if refresh_enabled
            else {}
        )
        queries = dict(
            zip(site.settings.feeds, start_ingest(site, live, **hooks), strict=True)
        )
        try:
            while not self._stopping.is_set():
                # `awaitTermination` also raises the error of a failed query.
                active_feeds = [
                    feed
                    for feed, query in queries.items()
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
                ingested_until = (
                    self._ingested_until(feed, queries[feed]) for feed in active_feeds
                )
                complete_until = min(
                    [self._now() if live else started_at, *ingested_until]
                )
                if (
                    refresh_enabled
                    and (period_end := self._next_refresh()) <= complete_until
                ):
                    self._refresh(period_end)
                elif not active_feeds:
                    break
        finally:
            for query in queries.values():
                _stop_between_batches(query)
            site.close()

    def _now(self) -> int:
        return micros(self._clock() - EPOCH)

    def _ingested_until(self, feed: Feed, query: StreamingQuery) -> float:
        """Return the time before which a feed is fully ingested, based on its latest stored message or empty trigger."""
        report = query.lastProgress
        idle_at = (
            micros(datetime.fromisoformat(report.timestamp) - EPOCH)
            if report and not report.numInputRows
            else 0
        )
        return max(self._last_arrival[feed], idle_at)

    def _next_refresh(self) -> float:
        pending_ends, last_end = self._progress
        idle_end = (
            last_end + micros(self._periods.refresh)
            if last_end and self._site.settings.refresh_while_idle
            else math.inf
        )
        return min([idle_end, *pending_ends])

    def _enqueue(self, batch: Batch) -> None:
        sightings = (item_sightings if batch.feed is ITEM else threshold_sightings)(
            batch.events
        )
        period_end = (period_index("received_at", self._periods.refresh) + 1) * micros(
            self._periods.refresh
        )
        # Safe to collect: one value per period in the batch, regardless of the event count.
        period_ends = [
            end for (end,) in sightings.select(period_end).distinct().collect()
        ]
        top_sightings = select_top_sightings(
            sightings.withColumn("end", period_end), "end"
        )
        with self._handover:
            self._site.table("refresh_queue").append(top_sightings, batch.receipt)
            self._queued_ends[batch.feed] = period_ends
            self._least_end_queued = min(self._least_end_queued, *period_ends)

    def _note_arrivals(self, feed: Feed, arrival_span: Span) -> None:
        period = micros(self._periods.refresh)
        with self._handover:
            period_ends = self._queued_ends.pop(feed, [])
            if self._site.settings.refresh_while_idle and not self._progress.last:
                period_ends.append((arrival_span[0] // period + 1) * period)
            self._save(self._progress.after_arrivals(period_ends))
            self._last_arrival[feed] = max(self._last_arrival[feed], arrival_span[1])

    def _refresh(self, period_end: int) -> None:
        site = self._site
        periods = self._periods
        as_of = from_epoch_micros(period_end)
        queue = self._site.table("refresh_queue")
        with self._handover:
            last_end, self._least_end_queued = self._progress.last, math.inf
        can_count_incrementally, self._counts_are_current, updates = (
            self._counts_are_current,
            False,
            None,
        )
        if last_end:
            updates = maintenance.apply_sightings(
                site, queue.read([(-math.inf, period_end - 1)])
            )
        else:
            maintenance.refresh_master(site, received_before=as_of)
        updates = updates if can_count_incrementally else None
        steps = [
            partial(
                maintenance.recount_inventory,
                site,
                as_of,
                periods.inventory_retention,
                updates,
            )
        ]
        if period_end // micros(periods.expiry) > last_end // micros(periods.expiry):
            steps.append(
                partial(
                    maintenance.expire_history,
                    site,
                    as_of,
                    periods.history_retention,
                    as_of,
                )
            )
        run_concurrently(site.spark, steps)
        self._counts_are_current = True
        with self._handover:
            progress = self._progress.after_refresh(period_end)
            # Reschedule the refresh if a message for this period arrived while it was running.
            if self._least_end_queued <= period_end or any(
                min(ends) <= period_end for ends in self._queued_ends.values()
            ):
                progress = progress.after_arrivals([period_end])
            else:
                queue.expire(as_of)
            self._save(progress)
        log.info("refreshed the tag master and inventory as of %s", as_of)

    def _save(self, progress: Progress) -> None:
        if progress != self._progress:
            self._journal.update(lambda _: progress._asdict())
            self._progress = progress


def _stop_between_batches(query: StreamingQuery) -> None:
    """Stop a query after its current micro-batch finishes, since `stop` would otherwise interrupt the batch."""

    def get_progress_timestamp() -> str | None:
        return query.lastProgress and query.lastProgress.timestamp

    initial_timestamp = get_progress_timestamp()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_progress_timestamp() == initial_timestamp
    ):
        time.sleep(_POLL_SECONDS)
    query.stop()
