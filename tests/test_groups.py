"""Test connected components, and the jobs built on them, against a reference union-find."""

import random
from collections import defaultdict
from itertools import pairwise, product

import pytest

from tagtrail.feeds import ITEM, THRESHOLD
from tagtrail.operators import groups
from tagtrail.operators.components import connected_components
from tagtrail.plans import movement, reader_health
from tests.support import (
    make_crossing,
    run_duckdb_query,
    create_df,
    read,
    collect_records,
    session_conf,
    run_reference_sql,
    collect_sorted_tuples,
)

# Use many small partitions and Arrow batches, as on a cluster, so that no single task sees the whole graph.
MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
}


def find_connected_components(edges):
    """Return the connected components of an edge list as sets of nodes."""
    component_by_node = {}
    for left, right in edges:
        smaller, larger = sorted(
            (
                component_by_node.setdefault(left, {left}),
                component_by_node.setdefault(right, {right}),
            ),
            key=len,
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return list(
        {id(members): members for members in component_by_node.values()}.values()
    )


def make_test_edges():
    rng = random.Random(5)
    shuffled_nodes = [f"r{i}" for i in rng.sample(range(60), 60)]
    return [
        *pairwise(f"chain{i:03d}" for i in range(60)),
        *pairwise(shuffled_nodes),
        *(("z-hub", f"spoke{i}") for i in range(80)),
        *(("a-hub", f"ray{i}") for i in range(80)),
        *((f"n{rng.randrange(120)}", f"n{rng.randrange(120)}") for _ in range(90)),
        *[("twice", "again")] * 2,
        ("loop", "loop"),
        ("", "empty"),
        ("😀", "～"),
    ]


@pytest.mark.parametrize(
    ("conf", "chunk"),
    [({}, 1000), (MANY_PARTITIONS_CONF, 8)],
    ids=["together", "scattered"],
)
def test_connected_components_handles_chains_hubs_and_edge_cases(spark, conf, chunk):
    edges = make_test_edges()
    edges_df = create_df(
        spark, [{"a": a, "b": b} for a, b in edges], {"a": "string", "b": "string"}
    )
    with session_conf(spark, conf):
        actual = collect_sorted_tuples(
            connected_components(edges_df.repartition(5), edges_per_chunk=chunk)
        )
    assert actual == sorted(
        (node, min(nodes))
        for nodes in find_connected_components(edges)
        for node in nodes
        if node != min(nodes)
    )


def test_empty_graph_has_no_components(spark):
    assert connected_components(
        create_df(spark, [], {"a": "string", "b": "string"})
    ).isEmpty()


def test_chip_identity_groups(spark, data_dir):
    tag_chip_pairs = collect_records(
        run_duckdb_query(
            data_dir,
            "SELECT epc_nbr, tag_id FROM item_event_hist WHERE tag_id NOT IN ('', 'ABSENT')",
        )
    )
    expected = []
    for nodes in find_connected_components(
        (("tag", row["epc_nbr"]), ("chip", row["tag_id"])) for row in tag_chip_pairs
    ):
        tags = [name for node_type, name in nodes if node_type == "tag"]
        expected += [
            (tag, min(tags), len(tags), len(nodes) - len(tags)) for tag in tags
        ]
    assert collect_sorted_tuples(
        reader_health.chip_identity_groups(spark, data_dir)
    ) == sorted(expected)


def test_missing_chip_ids_do_not_link_tags(spark):
    tag_chip_pairs = [("a", "1"), ("b", "1"), ("b", "2"), ("c", "2"), ("d", "3")]
    tag_chip_pairs += [("a", ""), ("d", ""), ("e", "ABSENT"), ("f", None)]
    events_df = create_df(
        spark,
        [read(tag, i, tag_id=chip) for i, (tag, chip) in enumerate(tag_chip_pairs)],
        ITEM.schema,
    )
    assert collect_sorted_tuples(groups.group_tags_by_chip(events_df)) == [
        ("a", "a", 3, 2),
        ("b", "a", 3, 2),
        ("c", "a", 3, 2),
        ("d", "d", 1, 1),
    ]


def test_travel_groups(spark, data_dir):
    loads_by_tag = defaultdict(list)
    for row in sorted(
        run_reference_sql(data_dir, "loaded_crossings"),
        key=lambda row: row["observation_time"],
    ):
        loads_by_tag[row["epc_nbr"]].append(
            (row["threshold"], row["to_zone"], row["load_start"])
        )
    tag_leg_edges = [
        (tag, leg)
        for tag, loads in loads_by_tag.items()
        for leg in pairwise(loads)
        if leg[0][0] != leg[1][0]
    ]
    tag_groups = [
        [node for node in nodes if isinstance(node, str)]
        for nodes in find_connected_components(tag_leg_edges)
    ]
    expected = [
        (tag, min(tags), len(tags))
        for tags in tag_groups
        if len(tags) > 1
        for tag in tags
    ]
    assert collect_sorted_tuples(movement.travel_groups(spark, data_dir)) == sorted(
        expected
    )


def test_travel_group_requires_more_than_one_shared_load(spark):
    departures = [make_crossing(tag, 0, "SHIP", "OUT") for tag in "abc"]
    arrivals = [
        make_crossing("a", 1000),
        make_crossing("b", 1030),
        make_crossing("c", 1060.000001),
        make_crossing("b", 500, door=None),
    ]
    result_df = groups.find_travel_groups(
        create_df(spark, departures + arrivals, THRESHOLD.schema)
    )
    assert collect_sorted_tuples(result_df) == [("a", "a", 2), ("b", "a", 2)]


def test_read_hotspots(spark, data_dir):
    dense_cells = run_duckdb_query(
        data_dir,
        """
        SELECT to_fac, to_floor, floor(to_x)::BIGINT AS x, floor(to_y)::BIGINT AS y, count(DISTINCT epc_nbr) AS weight
        FROM item_event_hist
        WHERE to_fac <> '' AND to_floor <> '' AND abs(to_x) < 1e6 AND abs(to_y) < 1e6 AND (to_x <> 0 OR to_y <> 0)
        GROUP BY to_fac, to_floor, x, y
        QUALIFY weight >= 2 * avg(weight) OVER (PARTITION BY to_fac, to_floor)
        """,
    )
    cell_weights = {
        tuple(row.values())[:4]: row["weight"] for row in collect_records(dense_cells)
    }
    offsets = list(product((-1, 0, 1), repeat=2))
    neighbour_pairs = (
        ((*floor, x, y), (*floor, x + dx, y + dy))
        for *floor, x, y in cell_weights
        for dx, dy in offsets
    )
    hotspots = find_connected_components(
        (cell, neighbour)
        for cell, neighbour in neighbour_pairs
        if neighbour in cell_weights
    )
    expected = [
        (*min(cells), len(cells), sum(map(cell_weights.get, cells)))
        for cells in hotspots
    ]
    assert collect_sorted_tuples(movement.read_hotspots(spark, data_dir)) == sorted(
        expected
    )


def test_hotspots_connect_diagonally_and_across_origin(spark):
    dense_positions = [(-0.5, -0.5), (0.5, 0.5), (5.5, 5.5)]
    dense_reads = [
        read(f"t{tag}", i, to_x=x, to_y=y)
        for i, (x, y) in enumerate(dense_positions)
        for tag in range(9)
    ]
    sparse_reads = [read("lone", i, to_x=20.0 + i, to_y=1.0) for i in range(10)]
    unlocated_reads = [read(f"u{tag}", 0, to_x=0.0, to_y=0.0) for tag in range(30)]
    result_df = groups.find_read_hotspots(
        create_df(spark, dense_reads + sparse_reads + unlocated_reads, ITEM.schema)
    )
    assert collect_sorted_tuples(result_df) == [
        ("S", "1", -1, -1, 2, 18),
        ("S", "1", 5, 5, 1, 9),
    ]
