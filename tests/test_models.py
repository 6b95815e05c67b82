"""Evaluate models against simple baselines on held-out data, and against brute force on small inputs."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest

from tagtrail.feeds import ITEM, THRESHOLD
from tagtrail.models.door_traffic import forecast_door_traffic
from tagtrail.models.position_clusters import cluster_positions
from tagtrail.models.smoothing_weights import learn_smoothing_weights
from tagtrail.models.stray_crossings import score_stray_crossings, get_latest_verdicts
from tagtrail.models.trails import predict_next_zones, compute_reach_probabilities
from tagtrail.models.zone_map import predict_zones
from tagtrail.operators.zones import zone_visits
from tagtrail.plans import learning
from tagtrail.sources.dataset import Dataset
from tests.awkward_data import write_tables
from tests.support import (
    assert_same_rows,
    at,
    make_crossing,
    run_duckdb_query,
    create_df,
    read,
    collect_records,
    run_reference_sql,
    collect_sorted_tuples,
)

LOCATED_EVENTS_SQL = """
    SELECT * FROM item_event_hist
    WHERE to_fac <> '' AND to_floor <> '' AND abs(to_x) < 1e6 AND abs(to_y) < 1e6 AND (to_x <> 0 OR to_y <> 0)
"""
SECONDS_PER_DAY = 86_400


def get_most_frequent_labels(pairs):
    """Map each context to its most frequent label, breaking ties by the smallest label."""
    label_counts = defaultdict(Counter)
    for context, label in pairs:
        label_counts[context][label] += 1
    return {
        context: min(counts, key=lambda label: (-counts[label], label))
        for context, counts in label_counts.items()
    }


def test_zone_map_matches_or_beats_single_grid_baseline_on_held_out_reads(
    spark, data_dir
):
    def get_grid_cell(row):
        return row["to_fac"], row["to_floor"], row["to_x"] // 2, row["to_y"] // 2

    located_reads = collect_records(run_duckdb_query(data_dir, LOCATED_EVENTS_SQL))
    labelled_reads = [
        row for row in located_reads if row["to_zone"] not in (None, "", "ABSENT")
    ]
    training = [row for row in labelled_reads if row["obsv_time"] < learning.SPLIT_AT]
    held_out = [row for row in labelled_reads if row["obsv_time"] >= learning.SPLIT_AT]
    baseline = get_most_frequent_labels(
        (get_grid_cell(row), row["to_zone"]) for row in training
    )
    training_zones = {
        (row["to_fac"], row["to_floor"], row["to_zone"]) for row in training
    }

    result = collect_sorted_tuples(
        learning.predict_zone_from_position(spark, data_dir),
        "epc_nbr",
        "obsv_time",
        "predicted_zone",
    )

    predictions = {(tag, time): zone for tag, time, zone in result}
    assert (
        len(result)
        == len(predictions)
        == sum(row["obsv_time"] >= learning.SPLIT_AT for row in located_reads)
    )
    held_out_predictions = [
        (row, predictions[row["epc_nbr"], row["obsv_time"]]) for row in held_out
    ]
    assert all(
        zone is None or (row["to_fac"], row["to_floor"], zone) in training_zones
        for row, zone in held_out_predictions
    )
    num_correct = sum(zone == row["to_zone"] for row, zone in held_out_predictions)
    assert num_correct >= sum(
        baseline.get(get_grid_cell(row)) == row["to_zone"] for row in held_out
    )


def test_zone_map_falls_back_only_within_same_floor(spark):
    events = [
        read("a", -3, "LEFT", to_x=1.0, to_y=1.0),
        read("a", -2, "RIGHT", to_x=50.0, to_y=1.0),
        read("a", -1, "RIGHT", to_x=51.0, to_y=1.0),
        read("near", 0, None, to_x=1.5, to_y=0.5),
        read("far", 1, "NEW", to_x=-900.0, to_y=900.0),
        read("upstairs", 2, "LEFT", to_x=1.0, to_y=1.0, to_floor="2"),
        read("nowhere", 3, "LEFT", to_x=0.0, to_y=0.0),
        read("broken", 4, "LEFT", to_x=float("nan"), to_y=1.0),
    ]
    predictions_df = predict_zones(create_df(spark, events, ITEM.schema), at(0))
    assert collect_sorted_tuples(predictions_df, "epc_nbr", "predicted_zone") == [
        ("far", "RIGHT"),
        ("near", "LEFT"),
        ("upstairs", None),
    ]


def test_next_zone_matches_or_beats_first_order_markov_chain_on_held_out_visits(
    spark, data_dir
):
    visits = run_reference_sql(data_dir, "zone_visits")
    zone_by_visit = {
        (row["epc_nbr"], row["visit_no"]): row["zone_name"] for row in visits
    }
    examples = [
        (row, zone_by_visit[row["epc_nbr"], row["visit_no"] + 1])
        for row in visits
        if row["left_at"]
    ]
    baseline = get_most_frequent_labels(
        (row["zone_name"], next_zone)
        for row, next_zone in examples
        if row["left_at"] < learning.SPLIT_AT
    )
    held_out = [
        (row, next_zone)
        for row, next_zone in examples
        if row["entered_at"] >= learning.SPLIT_AT
    ]

    result = collect_records(learning.predict_next_zone(spark, data_dir))

    assert sorted(
        (row["epc_nbr"], row["entered_at"], row["next_zone"]) for row in result
    ) == sorted(
        (row["epc_nbr"], row["entered_at"], next_zone) for row, next_zone in held_out
    )
    num_correct = sum(row["predicted_zone"] == row["next_zone"] for row in result)
    assert num_correct >= sum(
        baseline.get(row["zone_name"]) == next_zone for row, next_zone in held_out
    )


def test_next_zone_does_not_train_on_data_after_split(spark):
    new_tag_reads = [read("new", 10, "UNSEEN"), read("new", 11, "Z")]
    old_tag_reads = [read("old", -9, "A"), read("old", -8, "B"), read("old", 5, "LEAK")]
    for events, expected in (
        (new_tag_reads, None),
        (new_tag_reads + old_tag_reads, "B"),
    ):
        predictions_df = predict_next_zones(
            zone_visits(create_df(spark, events, ITEM.schema)), at(0)
        )
        assert collect_sorted_tuples(predictions_df, "epc_nbr", "predicted_zone") == [
            ("new", expected)
        ]


def test_checkout_reach_matches_brute_force(spark, data_dir):
    visits = run_reference_sql(data_dir, "zone_visits")
    state_by_visit = {
        (row["epc_nbr"], row["visit_no"]): (row["facility"], row["zone_name"])
        for row in visits
    }
    transitions = defaultdict(list)
    for (tag, visit_no), state in state_by_visit.items():
        transitions[state].append(state_by_visit.get((tag, visit_no + 1)))
    reach = {state: float(state[1] == "CHECKOUT") for state in transitions}
    for _ in range(12):
        reach = {
            state: (
                1.0
                if state[1] == "CHECKOUT"
                else sum(reach.get(target, 0.0) for target in targets) / len(targets)
            )
            for state, targets in transitions.items()
        }
    expected = [
        {
            "facility": state[0],
            "zone_name": state[1],
            "visits": len(transitions[state]),
            "reach": probability,
        }
        for state, probability in reach.items()
    ]
    assert_same_rows(learning.checkout_reach_by_zone(spark, data_dir), expected)


def test_reach_probability_respects_move_limit(spark):
    events = [
        read("a", second, zone)
        for second, zone in enumerate(["FAR", "MID", "NEAR", "GOAL", "AFTER"])
    ]
    visits_df = zone_visits(
        create_df(spark, [*events, read("b", 0, "NEAR")], ITEM.schema)
    )
    reach = dict(
        collect_sorted_tuples(
            compute_reach_probabilities(visits_df, "GOAL", moves=2),
            "zone_name",
            "reach",
        )
    )
    assert reach == {"FAR": 0.0, "MID": 0.5, "NEAR": 0.5, "GOAL": 1.0, "AFTER": 0.0}


def test_smoothing_weights_match_or_beat_grid_search(spark, data_dir):
    read_pairs = run_duckdb_query(
        data_dir,
        f"""
        WITH located AS ({LOCATED_EVENTS_SQL})
        SELECT dense_rank() OVER (ORDER BY own.epc_nbr, own.obsv_time) - 1 AS read_no,
            least((epoch_us(own.obsv_time) - epoch_us(seen.obsv_time) - 1) // 2000000, 3) AS band,
            seen.to_x - own.to_x AS dx, seen.to_y - own.to_y AS dy
        FROM located own JOIN located seen
            ON own.epc_nbr = seen.epc_nbr AND epoch_us(own.obsv_time) - epoch_us(seen.obsv_time) BETWEEN 1 AND 10000000
        """,
    ).to_pandas()

    def compute_loss(weights):
        pair_weights = np.array(weights)[read_pairs.band]
        total_weight, dx, dy = (
            np.bincount(read_pairs.read_no, pair_weights * value)
            for value in (1, read_pairs.dx, read_pairs.dy)
        )
        return np.mean(np.hypot(dx, dy) / total_weight)

    result_df = learning.learn_smoothing_weights(spark, data_dir)

    bands, pair_counts, weights, losses, default_losses = zip(
        *collect_sorted_tuples(result_df), strict=True
    )
    assert bands == (1, 2, 3, 4)
    assert list(pair_counts) == np.bincount(read_pairs.band).tolist()
    assert min(weights) >= 0.01 and sum(weights) == pytest.approx(1)
    assert losses == pytest.approx([compute_loss(weights)] * 4)
    assert default_losses == pytest.approx([compute_loss([0.5, 0.25, 0.18, 0.07])] * 4)
    assert (
        losses[0]
        <= min(
            compute_loss(candidate)
            for candidate in product(range(1, 8), repeat=4)
            if sum(candidate) == 10
        )
        + 1e-12
    )


def test_smoothing_weights_fall_back_to_defaults_without_read_pairs(spark):
    isolated_reads_df = create_df(
        spark,
        [read("a", 0, to_x=1.0, to_y=1.0), read("a", 11, to_x=2.0, to_y=1.0)],
        ITEM.schema,
    )
    assert collect_sorted_tuples(learn_smoothing_weights(isolated_reads_df)) == [
        (band, 0, weight, None, None)
        for band, weight in enumerate([0.5, 0.25, 0.18, 0.07], start=1)
    ]


def assert_clustering_converged(rows, clusters, tolerance):
    for _, floor_pdf in pd.DataFrame(rows).groupby(["facility", "floor"]):
        points = floor_pdf[["x_coord", "y_coord"]].to_numpy()
        assigned_centroids = floor_pdf[["centre_x", "centre_y"]].to_numpy()
        centroids = (
            floor_pdf[["cluster_no", "centre_x", "centre_y"]]
            .drop_duplicates()
            .set_index("cluster_no")
            .sort_index()
        )
        cluster_means = floor_pdf.groupby("cluster_no")[["x_coord", "y_coord"]].mean()
        squared_distances = ((points - assigned_centroids) ** 2).sum(axis=1)
        assert centroids.index.is_unique and set(centroids.index) <= set(
            range(clusters)
        )
        assert squared_distances == pytest.approx(
            ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2).min(axis=1)
        )
        assert (
            np.hypot(*(cluster_means.to_numpy() - centroids.to_numpy()).T).max()
            <= tolerance
        )
        assert (
            squared_distances.sum()
            <= 0.25 * ((points - points.mean(axis=0)) ** 2).sum() + 1e-6
        )


def test_clusters_are_compact_converged_and_deterministic(spark, data_dir):
    latest_positions_sql = f"{LOCATED_EVENTS_SQL} QUALIFY obsv_time = max(obsv_time) OVER (PARTITION BY epc_nbr)"
    expected = collect_records(
        run_duckdb_query(
            data_dir,
            f"SELECT epc_nbr, to_fac, to_floor, to_x, to_y FROM ({latest_positions_sql})",
        )
    )
    result_df = learning.cluster_tag_positions(spark, data_dir)
    assert [row[:5] for row in collect_sorted_tuples(result_df)] == sorted(
        tuple(row.values()) for row in expected
    )
    assert_clustering_converged(collect_records(result_df), clusters=8, tolerance=0.5)
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
        learning.cluster_tag_positions(spark, data_dir)
    )


def test_clustering_handles_outliers_and_floors_with_few_positions(spark):
    rng = random.Random(3)
    uniform_reads = [
        read(f"s{i}", 0, to_x=rng.uniform(1, 90), to_y=rng.uniform(1, 40))
        for i in range(150)
    ]
    outlier_reads = [read("outlier", 0, to_x=1500.0, to_y=900.0)]
    colocated_reads = [
        read(f"p{i}", 0, to_x=5.0, to_y=5.0, to_floor="2") for i in range(20)
    ]
    collinear_reads = [
        read(f"l{i}", 0, to_x=float(i), to_y=5.0, to_floor="3") for i in range(3)
    ]
    events_df = create_df(
        spark,
        uniform_reads + outlier_reads + colocated_reads + collinear_reads,
        ITEM.schema,
    )
    rows = collect_records(cluster_positions(events_df, clusters=8, tolerance=0.25))
    assert len(rows) == events_df.count()
    assert_clustering_converged(rows, clusters=8, tolerance=0.25 + 1e-6)


@pytest.mark.parametrize(
    "per_group", [100, 400], ids=["all positions", "drawn positions"]
)
def test_extreme_outlier_does_not_collapse_other_clusters(spark, per_group):
    rng = random.Random(5)
    grid_points = product((20, 40, 60, 80), (20, 40), range(per_group))
    positions = [(x + rng.random(), y + rng.random()) for x, y, _ in grid_points]
    reads = [
        read(f"t{i}", 0, to_x=x, to_y=y)
        for i, (x, y) in enumerate([*positions, (20_000.0, 20_000.0)])
    ]
    cluster_sizes = Counter(
        row["cluster_no"]
        for row in collect_records(
            cluster_positions(create_df(spark, reads, ITEM.schema), 8)
        )
    )
    assert sorted(cluster_sizes.values()) == [1, *[per_group] * 6, 2 * per_group]


def test_forecast_beats_per_door_mean_baseline(spark, data_dir):
    hourly_counts = Counter(
        (
            row["threshold"],
            row["observation_time"].replace(minute=0, second=0, microsecond=0),
        )
        for row in collect_records(
            run_duckdb_query(
                data_dir, "SELECT * FROM threshold_hist WHERE threshold <> ''"
            )
        )
    )
    training_counts = Counter()
    for (door, hour), count in hourly_counts.items():
        if learning.TRAIN_FROM <= hour < learning.SPLIT_AT:
            training_counts[door] += count

    result_df = learning.forecast_door_traffic(spark, data_dir)

    forecast_hours = [learning.SPLIT_AT + timedelta(hours=i) for i in range(48)]
    assert collect_sorted_tuples(
        result_df, "threshold", "hour_start", "actual", "baseline"
    ) == sorted(
        (door, hour, hourly_counts[door, hour], count / 264)
        for door, count in training_counts.items()
        for hour in forecast_hours
    )
    result_pdf = pd.DataFrame(collect_records(result_df))
    assert result_pdf.forecast.min() >= 0
    assert ((result_pdf.forecast - result_pdf.actual) ** 2).mean() < (
        (result_pdf.baseline - result_pdf.actual) ** 2
    ).mean()


def test_forecast_learns_daily_seasonality_without_leakage(spark):
    training = [
        make_crossing(f"t{i}", day * SECONDS_PER_DAY + 9 * 3600)
        for day in range(4)
        for i in range(6)
    ]
    held_out = [make_crossing("t", 4 * SECONDS_PER_DAY + i) for i in range(50)] + [
        make_crossing("t", 4 * SECONDS_PER_DAY + 99, door="NEW")
    ]
    crossings_df = create_df(
        spark,
        [
            *training,
            *held_out,
            make_crossing("u", 0, door=None),
            make_crossing("v", 0, door=""),
        ],
        THRESHOLD.schema,
    )
    result_df = forecast_door_traffic(
        crossings_df, at(0), at(4 * SECONDS_PER_DAY), timedelta(days=1)
    )
    forecast = dict(collect_sorted_tuples(result_df, "hour_start", "forecast"))
    assert forecast == {
        at(4 * SECONDS_PER_DAY + hour * 3600): pytest.approx(6 * (hour == 9))
        for hour in range(24)
    }


def test_detects_stray_crossings_without_labels(spark):
    """The simulation's ground-truth stray labels are used only for evaluation and never passed to the model."""
    rng = random.Random(7)
    crossings, events, stray_keys = [], [], set()

    def add_crossing(tag, second, side, is_stray):
        confidence = rng.uniform(0.1, 0.8) if is_stray else rng.uniform(0.55, 1.0)
        crossings.append(
            make_crossing(
                tag,
                second,
                side=side,
                confidence=None if rng.random() < 0.2 else confidence,
            )
        )
        if is_stray:
            stray_keys.add((tag, at(second)))

    for i in range(300):
        events += [
            read(f"moving{i}", 0, to_fac="DC"),
            read(f"moving{i}", 2000, to_fac="STORE"),
        ]
        add_crossing(f"moving{i}", 1000, "IN", is_stray=False)
        if i % 10 == 0:
            add_crossing(f"moving{i}", 1005, "OUT", is_stray=True)
    for i, hour in product(range(5), range(20)):
        events.append(
            read(
                f"stuck{i}",
                hour * 3600,
                rng.choice("AB"),
                to_x=9 + rng.random(),
                to_y=3.0,
            )
        )
        add_crossing(f"stuck{i}", hour * 3600 + 60, "OUT", is_stray=True)
    add_crossing("never read", 0, None, is_stray=False)

    rows = collect_records(
        score_stray_crossings(
            create_df(spark, crossings, THRESHOLD.schema),
            create_df(spark, events, ITEM.schema),
        )
    )

    def compute_accuracy(predict):
        return np.mean(
            [
                predict(row)
                == ((row["epc_nbr"], row["observation_time"]) in stray_keys)
                for row in rows
            ]
        )

    assert len(rows) == len(crossings)
    assert all(
        0 <= row["stray_score"] <= 1 and row["stray"] == (row["stray_score"] > 0.5)
        for row in rows
    )
    assert (
        compute_accuracy(lambda row: row["stray"])
        > 0.97
        > compute_accuracy(lambda row: (row["confidence"] or 1) < 0.55)
    )


def count_misclassifications(rows):
    """Return the error counts of the model, the same-door baseline and the confidence baseline, in that order."""
    classifiers = (
        lambda row: row["stray"],
        lambda row: row["echo"] != "none",
        lambda row: (row["confidence"] or 1) < 0.65,
    )
    return [
        sum(predict(row) != (row["verdict"] == "stray") for row in rows)
        for predict in classifiers
    ]


def test_stray_model_trained_on_audits_beats_rule_baselines(spark, data_dir):
    dataset = Dataset(spark, data_dir)
    audits_df = dataset.table("crossing_audits")
    is_held_out = "crc32(epc_nbr) % 3 = 0"
    scored_df = score_stray_crossings(
        dataset.history(THRESHOLD),
        dataset.history(ITEM),
        audits_df.where(f"NOT {is_held_out}"),
    )
    model_errors, *baseline_errors = count_misclassifications(
        collect_records(
            scored_df.join(
                get_latest_verdicts(audits_df.where(is_held_out)), THRESHOLD.key
            )
        )
    )
    assert model_errors < 0.6 * min(baseline_errors)


@pytest.fixture(scope="module")
def simulated_site(tmp_path_factory):
    """Simulate three products: RETN (real same-day return), PICK (stray read while stationary), BNCE (door bounce).

    Only the crossings of the first half of the tags are audited. Returns the data directory and the
    ground-truth crossings of the held-out half.
    """
    rng = random.Random(11)
    events = []
    labelled_crossings = []
    for i in range(60):
        start = i * 5000
        returning_tag, stationary_tag, bouncing_tag = (
            f"{code}{i}" for code in ("RETN", "PICK", "BNCE")
        )
        events += [read(returning_tag, start), read(returning_tag, start + 900, "YARD")]
        events += [read(stationary_tag, start + 299), read(bouncing_tag, start)]
        crossing_specs = [
            (returning_tag, 600, "OUT", "real"),
            (returning_tag, 3000, "IN", "real"),
            (stationary_tag, 300, "OUT", "stray"),
        ]
        for tag, second, side, verdict in [
            *crossing_specs,
            (bouncing_tag, 1200, "OUT", "real"),
            (bouncing_tag, 1203, "IN", "stray"),
        ]:
            extra_fields = {
                "confidence": rng.uniform(0.6, 1),
                "verdict": verdict,
                "audit_id": len(labelled_crossings),
            }
            labelled_crossings.append(
                make_crossing(
                    tag, start + second, side=side, audited_at=at(0), **extra_fields
                )
            )
    item_file_rows = [
        {"line_no": i, "line": f"goods,{code}"}
        for i, code in enumerate(["RETN", "PICK", "BNCE"])
    ]
    tables = {
        "item_event_hist": events,
        "threshold_hist": labelled_crossings,
        "crossing_audits": labelled_crossings[:150],
        "item_file": item_file_rows,
    }
    return (
        write_tables(tmp_path_factory.mktemp("site"), tables),
        labelled_crossings[150:],
    )


def test_distinguishes_real_returns_from_high_confidence_strays(spark, simulated_site):
    site_dir, held_out = simulated_site
    rows = collect_records(learning.score_stray_crossings(spark, site_dir))
    scored_by_key = {(row["epc_nbr"], row["observation_time"]): row for row in rows}
    model_errors, *baseline_errors = count_misclassifications(
        [
            row | scored_by_key[row["epc_nbr"], row["observation_time"]]
            for row in held_out
        ]
    )
    assert model_errors == 0 and min(baseline_errors) > 40


def test_stray_crossings_do_not_affect_inventory(spark, simulated_site):
    assert collect_sorted_tuples(
        learning.inventory_without_strays(spark, simulated_site[0])
    ) == [
        ("BNCE", "ABSENT", "DOCK", "OUT", 60),
        ("PICK", "1", "A", "S", 60),
        ("RETN", "ABSENT", "DOCK", "IN", 60),
    ]
