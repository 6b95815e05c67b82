"""Tests for ingestion and the tracking service across micro-batches, shutdowns, crashes and restarts."""

import os
import threading
import time
from dataclasses import replace
from datetime import timedelta
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from tagtrail import maintenance, schemas
from tagtrail.feeds import FEEDS, ITEM
from tagtrail.installation import Installation
from tagtrail.operators.inventory import Vacated
from tagtrail.settings import FeedSettings, Periods, Settings, Sinks
from tagtrail.sources.dataset import MESSAGE_TABLES, STORED_TABLES
from tagtrail.sources.inputs import Source, kafka_records_to_messages
from tagtrail.streaming.runner import await_all
from tagtrail.streaming.service import TrackingService
from tagtrail.streaming.tag_master import start_tag_master
from tests.awkward_data import write_edge_case_data
from tests.support import (
    assert_same_rows,
    at,
    write_stream_file,
    make_message,
    run_reference_sql,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    return write_edge_case_data(tmp_path_factory.mktemp("awkward"), seed=2)


@pytest.fixture
def fresh(tmp_path):
    """Return settings for a new installation whose feeds read from directories that the test writes to."""
    for feed in FEEDS:
        (tmp_path / feed.name).mkdir()
    return Settings(
        str(tmp_path / "home"),
        {feed: FeedSettings(Source(str(tmp_path / feed.name))) for feed in FEEDS},
    )


@pytest.fixture
def adopting(fresh, awkward_dir):
    seed_paths = {
        role: f"{awkward_dir}/{name}.parquet" for role, name in STORED_TABLES.items()
    }
    return replace(
        fresh, adopt=seed_paths, item_file=Source(f"{awkward_dir}/item_file.parquet")
    )


@pytest.fixture
def deliver_between(tmp_path, awkward_dir):
    def write_messages_between(start, end):
        for feed in FEEDS:
            messages = pq.read_table(
                f"{awkward_dir}/{MESSAGE_TABLES[feed]}.parquet"
            ).to_pylist()
            messages_in_range = [
                row for row in messages if at(start) <= row["received_at"] < at(end)
            ]
            write_stream_file(tmp_path / feed.name, messages_in_range, schemas.MESSAGE)

    return write_messages_between


def crash(*_arguments, **_options):
    raise RuntimeError("simulated crash")


def stock(installation):
    return installation.table("inventory").read().select(*schemas.INVENTORY)


def inventory(installation):
    return collect_sorted_tuples(
        installation.table("inventory").read(), "zone_name", "qty", "last_updt_time"
    )


def test_service_matches_uninterrupted_run_after_restarts_and_crash(
    spark, adopting, deliver_between, awkward_dir, monkeypatch
):
    def run_at(seconds):
        installation = Installation(
            spark, replace(adopting, sinks=Sinks.only("history"))
        )
        TrackingService(installation, clock=lambda: at(seconds)).run_once()
        return installation

    deliver_between(0, 100)
    run_at(100)
    deliver_between(100, 123)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="simulated crash"
    ):
        patch.setattr(maintenance, "recount_inventory", crash)
        run_at(123)
    run_at(123)
    deliver_between(123, 999)
    installation = run_at(999)

    assert_same_rows(
        stock(installation), run_reference_sql(awkward_dir, "run_tracking_service")
    )
    assert all(
        min(collect_sorted_tuples(installation.history(feed).read(), feed.time))
        >= (at(120),)
        for feed in FEEDS
    )


def test_streaming_tag_master_is_independent_of_message_order(
    spark, adopting, deliver_between, awkward_dir
):
    for end, start in pairwise([999, 120, 25, 0]):
        deliver_between(start, end)
        installation = Installation(spark, adopting)
        await_all([start_tag_master(installation, live=False)])
    maintenance.refresh_master(installation)
    master_df = installation.table("tag_master").read().select(*schemas.TAG_MASTER)
    assert_same_rows(master_df, run_reference_sql(awkward_dir, "stream_tag_master"))
    quarantine_df = (
        installation.table("quarantine")
        .read()
        .select("feed", "msg_id", "reason", "body")
    )
    assert_same_rows(
        quarantine_df, run_reference_sql(awkward_dir, "quarantine_messages")
    )


def test_incremental_refresh_updates_counts_and_recovers_from_crash_after_master_update(
    spark, fresh, tmp_path, monkeypatch
):
    moves = [
        ("a", 0, "A"),
        ("b", 1, "A"),
        ("a", 130, "B"),
        ("b", 250, "B"),
        ("a", 370, "C"),
    ]
    write_stream_file(
        tmp_path / "item",
        [make_message(t, t, tag, t, toZone=zone) for tag, t, zone in moves],
        schemas.MESSAGE,
    )
    installation = Installation(
        spark,
        replace(fresh, feeds={ITEM: fresh.feeds[ITEM]}, sinks=Sinks.only("history")),
    )
    original_recount = maintenance.recount_inventory
    full_recount_flags = []

    def recount_spy(installation, as_of, limit, updates):
        full_recount_flags.append(updates is None)
        (crash if len(full_recount_flags) == 2 else original_recount)(
            installation, as_of, limit, updates
        )

    monkeypatch.setattr(maintenance, "recount_inventory", recount_spy)
    with pytest.raises(RuntimeError, match="simulated crash"):
        TrackingService(installation).run_once()
    TrackingService(installation).run_once()
    assert full_recount_flags == [True, False, True, False, False]
    # Each tag maps to a distinct product.
    assert inventory(installation) == [
        (zone, 1, at(t))
        for zone, t in zip("AABBC", (120, 240, 360, 480, 480), strict=True)
    ]
    assert installation.table("refresh_queue").read().isEmpty()


def test_small_batch_does_not_shuffle_tag_master(spark, adopting, tmp_path):
    write_stream_file(tmp_path / "tags", [{"epc_nbr": "a"}], {"epc_nbr": "string"})
    matched_df = (
        Installation(spark, adopting)
        .table("tag_master")
        .matching(spark.read.parquet(str(tmp_path / "tags")))
    )
    plan = matched_df._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan[plan.index("BroadcastHashJoin") :]


@pytest.mark.parametrize(
    ("vacated", "left_behind"),
    [
        (Vacated.KEEP, [("A", 1, at(0))]),
        (Vacated.ZERO, [("A", 0, at(120))]),
        (Vacated.DROP, []),
    ],
)
def test_recount_applies_empty_cell_policy(
    spark, fresh, tmp_path, vacated, left_behind
):
    cell = {"upc_nbr": "p", "floor": "1", "facility": "S"}
    write_stream_file(
        tmp_path / "master",
        [{"epc_nbr": "a", "zone_name": "B", **cell}],
        schemas.TAG_MASTER,
    )
    write_stream_file(
        tmp_path / "cells",
        [{"zone_name": "A", "qty": 1, "last_updt_time": at(0), **cell}],
        schemas.INVENTORY,
    )
    seed_paths = {
        "tag_master": str(tmp_path / "master"),
        "inventory": str(tmp_path / "cells"),
    }
    installation = Installation(
        spark, replace(fresh, vacated=vacated, adopt=seed_paths)
    )
    for seconds in (120, 240):
        maintenance.recount_inventory(installation, at(seconds))
    assert inventory(installation) == [*left_behind, ("B", 1, at(240))]


@pytest.mark.parametrize(("while_idle", "left"), [(False, 1), (True, 0)])
def test_retention_runs_on_idle_feeds_only_when_enabled(
    spark, fresh, tmp_path, while_idle, left
):
    write_stream_file(
        tmp_path / "item", [make_message(1, 10, "a", 10, toZone="A")], schemas.MESSAGE
    )
    installation = Installation(
        spark,
        replace(fresh, sinks=Sinks.only("history"), refresh_while_idle=while_idle),
    )
    TrackingService(installation, clock=lambda: at(250)).run_once()
    assert installation.history(ITEM).read().count() == left
    assert inventory(installation) == [("A", 1, at(240 if while_idle else 120))]


def test_late_message_is_counted_without_rewinding_refresh_time(spark, fresh, tmp_path):
    installation = Installation(
        spark,
        replace(fresh, feeds={ITEM: fresh.feeds[ITEM]}, sinks=Sinks.only("history")),
    )
    for message in (
        make_message(2, 130, "b", 130, toZone="B"),
        make_message(1, 5, "a", 5, toZone="A"),
    ):
        write_stream_file(tmp_path / "item", [message], schemas.MESSAGE)
        TrackingService(installation).run_once()
    assert inventory(installation) == [("A", 1, at(240)), ("B", 1, at(240))]


def test_history_is_expired_only_once_per_expiry_period(spark, fresh, tmp_path):
    periods = Periods(expiry=timedelta(hours=1))
    installation = Installation(
        spark, replace(fresh, feeds={ITEM: fresh.feeds[ITEM]}, periods=periods)
    )
    for tag, received_at, expected_tags in (
        ("a", 10, "a"),
        ("b", 1000, "ab"),
        ("c", 3590, "c"),
    ):
        write_stream_file(
            tmp_path / "item",
            [make_message(received_at, received_at, tag, received_at)],
            schemas.MESSAGE,
        )
        TrackingService(installation).run_once()
        assert collect_sorted_tuples(
            installation.history(ITEM).read(), "epc_nbr"
        ) == list(zip(expected_tags))


def test_service_only_exports_when_history_sink_is_disabled(spark, fresh, tmp_path):
    installation = Installation(spark, replace(fresh, sinks=Sinks.only("csv")))
    write_stream_file(tmp_path / "item", [make_message(1, 0, "a", 0)], schemas.MESSAGE)
    TrackingService(installation).run_once()
    assert installation.csv_export(ITEM).read().count() == 1
    assert [path.name for path in (tmp_path / "home/tables").iterdir()] == [
        "quarantine"
    ]


def wait_for(condition):
    deadline = time.monotonic() + 180
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def test_service_runs_until_stopped(spark, fresh, tmp_path):
    installation = Installation(
        spark,
        replace(
            fresh,
            periods=Periods(batch=timedelta(seconds=1)),
            sinks=Sinks.only("history"),
        ),
    )
    service = TrackingService(installation)
    thread = threading.Thread(target=service.run)
    thread.start()
    try:
        write_stream_file(
            tmp_path / "item",
            [make_message(1, 0, "a", -9999, toZone="A")],
            schemas.MESSAGE,
        )
        wait_for(lambda: inventory(installation))
    finally:
        service.stop()
        thread.join()
    assert inventory(installation) == [("A", 1, at(120))]
    assert installation.history(ITEM).read().isEmpty()
    assert not spark.streams.active


def test_slow_refresh_does_not_block_ingestion(spark, fresh, tmp_path, monkeypatch):
    settings = replace(
        fresh,
        feeds={ITEM: fresh.feeds[ITEM]},
        periods=Periods(batch=timedelta(seconds=1)),
    )
    installation = Installation(spark, settings)
    refresh_started = threading.Event()
    refresh_unblocked = threading.Event()
    original_recount = maintenance.recount_inventory

    def blocking_recount(*args):
        refresh_started.set()
        refresh_unblocked.wait()
        original_recount(*args)

    monkeypatch.setattr(maintenance, "recount_inventory", blocking_recount)
    write_stream_file(
        tmp_path / "item",
        [make_message(1, 0, "a", 0, toZone="A"), make_message(2, 120, "", 0)],
        schemas.MESSAGE,
    )
    service = TrackingService(installation)
    thread = threading.Thread(target=service.run)
    thread.start()
    try:
        wait_for(refresh_started.is_set)
        # This message falls in the period of the in-progress refresh, so that refresh must be rerun.
        write_stream_file(
            tmp_path / "item", [make_message(3, 5, "b", 5, toZone="B")], schemas.MESSAGE
        )
        wait_for(lambda: installation.history(ITEM).read().count() == 2)
        refresh_unblocked.set()
        wait_for(lambda: len(inventory(installation)) == 2)
    finally:
        refresh_unblocked.set()
        service.stop()
        thread.join()
    assert inventory(installation) == [("A", 1, at(120)), ("B", 1, at(120))]


def test_kafka_records_get_unique_message_ids_in_offset_order(spark):
    records_df = spark.sql(
        "SELECT partition, bigint(offset) AS offset, now() AS timestamp, binary(text) AS value"
        " FROM VALUES (0, 1, 'c'), (1, 0, 'b'), (0, 0, 'é') AS t(partition, offset, text)"
    )
    assert [
        body
        for _, body in collect_sorted_tuples(
            kafka_records_to_messages(records_df), "msg_id", "body"
        )
    ] == ["é", "b", "c"]
