"""Test that live tables reach the same final state regardless of micro-batch boundaries and replays."""

import random

import pyarrow.parquet as pq
import pytest

from tagtrail.feeds import ITEM
from tagtrail.sources.dataset import TABLE_SCHEMAS, Dataset
from tagtrail.streaming.zone_traffic import start_zone_traffic
from tests.awkward_data import write_edge_case_data
from tests.support import at, write_stream_file, read, collect_sorted_tuples

NUM_BATCHES = 3
SECONDS_PER_DAY = 86_400


@pytest.fixture(scope="module")
def whole(spark, tmp_path_factory):
    return Dataset(
        spark, write_edge_case_data(tmp_path_factory.mktemp("awkward"), seed=3)
    )


@pytest.fixture
def run_in_pieces(spark, whole, tmp_path):
    """Return a runner that feeds tables in batches, restarting the stream for each and replaying the second."""

    def run(start_stream, table_names):
        tables = {
            name: pq.read_table(whole.source(name).path).to_pylist()
            for name in table_names
        }
        for rows in tables.values():
            random.Random(0).shuffle(rows)
        input_dataset = Dataset(spark, str(tmp_path))
        stream_dir = tmp_path / "stream"
        for batch_id in range(NUM_BATCHES):
            for name, rows in tables.items():
                batch_rows = rows[
                    batch_id
                    * len(rows)
                    // NUM_BATCHES : (batch_id + 1)
                    * len(rows)
                    // NUM_BATCHES
                ]
                write_stream_file(
                    tmp_path / f"{name}.parquet", batch_rows, TABLE_SCHEMAS[name]
                )
            result = start_stream(input_dataset, str(stream_dir)).final_rows()
            if batch_id == 1:
                # Simulate a crash between the last write and the micro-batch commit.
                for name in ("1", ".1.crc"):
                    (stream_dir / "checkpoint" / "commits" / name).unlink()
        return result

    return run


def test_zone_traffic_counts_arbitrarily_late_events(spark, tmp_path):
    for reads in (
        [read("a", 3600)],
        [read("days late", -3 * SECONDS_PER_DAY), read("late", 3540), read("a", 3600)],
    ):
        write_stream_file(tmp_path / "item_event_hist.parquet", reads, ITEM.schema)
        events_df = Dataset(spark, str(tmp_path)).stream("item_event_hist")
        counts_df = start_zone_traffic(events_df, str(tmp_path / "stream")).final_rows()
    expected = {
        -3 * SECONDS_PER_DAY - 60: 1,
        -3 * SECONDS_PER_DAY: 1,
        3480: 1,
        3540: 2,
        3600: 1,
    }
    assert collect_sorted_tuples(counts_df, "window_start", "event_count") == [
        (at(start), count) for start, count in expected.items()
    ]
