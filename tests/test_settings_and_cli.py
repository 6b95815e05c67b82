"""Tests for settings loading and the command-line interface."""

import json
from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tagtrail import cli
from tagtrail.feeds import ITEM
from tagtrail.plans import discover_jobs
from tagtrail.plans.service import SETTINGS_FILE
from tagtrail.settings import Settings, load_settings
from tests.support import at


def test_example_settings_file_matches_defaults():
    settings = load_settings(SETTINGS_FILE, {"home": 'odd "name" $x', "data": "d"})
    assert replace(settings, feeds={}, item_file=None, adopt={}) == Settings(
        home='odd "name" $x'
    )


def test_secrets_are_read_from_environment_and_hidden_from_repr(tmp_path, monkeypatch):
    # Dummy password used only by this test.
    monkeypatch.setenv("DATABASE_PASSWORD", "not-a-real-password")
    path = tmp_path / "settings.toml"
    path.write_text("""
        home = "h"
        periods.refresh = { minutes = 5 }
        feeds.item = { source.format = "kafka", subscription.to_zone = "DENIM" }
        database = { url = "jdbc:postgresql://db.example.com/x", properties.password = "${DATABASE_PASSWORD}" }
        """)
    settings = load_settings(path)
    assert settings.database.properties == {"password": "not-a-real-password"}
    assert "not-a-real-password" not in repr(settings)
    assert settings.periods.refresh == timedelta(minutes=5)
    assert settings.feeds[ITEM].subscription.to_zone == "DENIM"


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("sinks.cvs = true", "cvs"),
        ("colour = 1", "colour"),
        ('feeds.door.source.path = "p"', "door"),
        ('adopt.master = "p"', "master"),
        ('vacated = "forget"', "forget"),
        ("periods.batch = { seconds = 0 }", "positive"),
        ("sinks = { history = false, smoothing = true }", "needs the history"),
        ('item_file.path = "${NOT_SET_ANYWHERE}"', "NOT_SET_ANYWHERE"),
    ],
)
def test_invalid_settings_raise_descriptive_errors(tmp_path, line, complaint):
    path = tmp_path / "settings.toml"
    path.write_text(f'home = "h"\n{line}')
    with pytest.raises(ValueError, match=complaint):
        load_settings(path)


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_cli_end_to_end_from_first_run_to_snapshot(command, tmp_path, capsys):
    for name, text in {
        "settings.toml": 'home = "${root}/home"\ntables.inventory = "stock"\n'
        'feeds.item.source = { format = "text", path = "${root}/spool" }',
        "spool/1.jsonl": json.dumps(
            {"epc": "new", "toZone": "DENIM", "observationTime": "2025-03-15T00:00:00Z"}
        ),
        "old/doors.csv": "header\nold,3/14/2025 11:59:00 PM,OUT,IN,DOCK,0.9,job,doors\nnot a crossing\n",
        "older/doors.xml": "<is_thresh><epc>older</epc>"
        "<observationTime>2025-03-01T00:00:00Z</observationTime></is_thresh>",
    }.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    settings_args = [tmp_path / "settings.toml", "--set", f"root={tmp_path}"]

    command("serve", *settings_args, "--once")
    for status in ("added", "stored"):
        command("backfill", *settings_args, "threshold", tmp_path / "old")
        assert status in capsys.readouterr().out
    for count in (1, 0):
        command(
            "backfill",
            *settings_args,
            "threshold",
            tmp_path / "older",
            "--format",
            "xml",
        )
        assert f"{count} events added" in capsys.readouterr().out
    command("smooth", *settings_args)
    command("refresh", *settings_args, "--as-of", "2025-03-15T00:00:00")
    command("snapshot", *settings_args, tmp_path / "snapshot")

    inventory_rows = pq.read_table(
        tmp_path / "snapshot/upc_inv_loc.parquet"
    ).to_pylist()
    quantities = {
        (row["upc_nbr"], row["zone_name"]): row["qty"] for row in inventory_rows
    }
    assert quantities == {
        ("new", "DENIM"): 1,
        ("old", "DOCK"): 1,
        ("older", "ABSENT"): 1,
    }
    assert pq.read_table(tmp_path / "snapshot/threshold_hist.parquet")[
        "epc_nbr"
    ].to_pylist() == ["old"]
    assert {"stock", "item", "dept", "epc_master"} <= {
        path.name for path in (tmp_path / "home/tables").iterdir()
    }

    command("run", "inventory_by_location", tmp_path / "snapshot")
    assert "DENIM" in capsys.readouterr().out
    command("refresh", *settings_args)
    command("unused", *settings_args)
    assert f"{tmp_path}/home/tables/stock/" in capsys.readouterr().out


def test_cli_lists_and_runs_jobs(command, data_dir, tmp_path, capsys):
    command("jobs")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        discover_jobs()
    )
    options = ["--set", "as_of=2025-03-15T01:00:00+01:00", "--set", "limit=60"]
    command("run", "expire_history", data_dir, *options, "--output", tmp_path / "kept")
    min_event_time = min(pq.read_table(tmp_path / "kept")["event_time"].to_pylist())
    assert at(-60) <= min_event_time < at(-50)
    with pytest.raises(SystemExit, match="no option 'colour'"):
        command("run", "expire_history", data_dir, "--set", "colour=red")
