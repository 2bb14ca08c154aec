"""Tests comparing graph algorithms with reference computations on the same graphs."""

import numpy as np
import pandas as pd
import pytest

from tests.compare import select
from tests.made_up import make_timestamp, create_df, rows, make_trip
from tripflow.functions.geometry import Point
from tripflow.operators.communities import detect_communities
from tripflow.operators.hotspots import label_clusters
from tripflow.operators.network import (
    BROADCAST_LIMIT_NODES,
    compute_pagerank,
    compute_shortest_travel_times,
)
from tripflow.plans.flows import cell_flow_rank, flow_communities


def build_trip_matrix(
    data_dir: str, with_loops: bool
) -> tuple[list[tuple], np.ndarray]:
    """Return the sorted grid cells and their origin-destination matrix of trip counts."""
    edges = select(
        data_dir,
        """
        SELECT floor(pickup_x * 200), floor(pickup_y * 200), floor(x * 200), floor(y * 200)
        FROM fleet_trips
        WHERE has_pickup AND has_dropoff
        """,
    ).to_numpy(int)
    if not with_loops:
        edges = edges[(edges[:, :2] != edges[:, 2:]).any(1)]
    cells, cell_indices = np.unique(edges.reshape(-1, 2), axis=0, return_inverse=True)
    trip_matrix = np.zeros((len(cells), len(cells)))
    np.add.at(trip_matrix, tuple(cell_indices.reshape(-1, 2).T), 1)
    return list(map(tuple, cells.tolist())), trip_matrix


def solve_pagerank(trip_matrix: np.ndarray) -> np.ndarray:
    transitions = trip_matrix / np.maximum(trip_matrix.sum(1, keepdims=True), 1)
    ranks = np.linalg.solve(
        np.eye(len(trip_matrix)) - 0.85 * transitions.T, np.ones(len(trip_matrix))
    )
    return ranks / ranks.sum()


def modularity_matrix(trip_matrix: np.ndarray, labels: list[tuple]) -> np.ndarray:
    """Return observed minus expected trip share per community pair; the trace is the modularity."""
    membership = pd.get_dummies(pd.Series(labels)).to_numpy(float)
    shares = (
        membership.T
        @ (trip_matrix + trip_matrix.T)
        @ membership
        / (2 * trip_matrix.sum())
    )
    return shares - np.outer(shares.sum(1), shares.sum(1))


def create_trips_from_edges(spark, edges: list[tuple[int, int, int]]):
    """Create one trip per (source, target, minutes) edge along a row of one-degree cells."""
    records = [
        make_trip(make_timestamp("12:00").replace(minute=minutes), (target + 0.5, 0.5))
        | {
            "pickup_datetime": make_timestamp("12:00"),
            "pickup_longitude": source + 0.5,
            "pickup_latitude": 0.5,
        }
        for source, target, minutes in edges
    ]
    return create_df(spark, "taxi_trips", records)


def test_pagerank_matches_exact_solution(spark, data_dir):
    cells, trip_matrix = build_trip_matrix(data_dir, with_loops=True)
    ranks = rows(cell_flow_rank(spark, data_dir))
    assert [rank[:2] for rank in ranks] == cells
    assert [rank[2] for rank in ranks] == pytest.approx(
        solve_pagerank(trip_matrix), rel=1e-8
    )


def test_pagerank_matches_exact_solution_above_broadcast_limit(spark):
    trip_matrix = np.array([[1, 1, 2], [0, 1, 0], [0, 0, 0]])
    edges = [
        (a, b, 5) for (a, b), count in np.ndenumerate(trip_matrix) for _ in range(count)
    ]
    ranks = rows(
        compute_pagerank(create_trips_from_edges(spark, edges), 1, broadcast_limit=0)
    )
    assert [rank for *_, rank in ranks] == pytest.approx(
        solve_pagerank(trip_matrix), rel=1e-8
    )


@pytest.mark.parametrize(
    "limit", [BROADCAST_LIMIT_NODES, 0], ids=["broadcast", "shuffle"]
)
def test_shortest_paths_follow_long_chains_and_break_ties_by_hop_count(spark, limit):
    chain = [(cell + 1, cell, 1) for cell in range(12)]
    edges = [*chain, (12, 0, 13), (2, 0, 2), (2, 0, 50), (0, 20, 1)]
    times = compute_shortest_travel_times(
        create_trips_from_edges(spark, edges), Point(0.5, 0.5), 1, broadcast_limit=limit
    )
    assert rows(times) == [
        (cell, 0, 60 * cell, cell - (cell >= 2)) for cell in range(13)
    ]


def test_modularity_beats_grid_baseline_and_no_merge_improves_it(spark, data_dir):
    cells, trip_matrix = build_trip_matrix(data_dir, with_loops=False)
    members = rows(flow_communities(spark, data_dir))
    assert [member[:2] for member in members] == cells
    labels = [member[2:] for member in members]
    assert all(cells[labels.index(label)] == label for label in set(labels))

    modularity = modularity_matrix(trip_matrix, labels)
    baseline_modularity = modularity_matrix(
        trip_matrix, [(x // 20, y // 20) for x, y in cells]
    )
    assert modularity.trace() >= baseline_modularity.trace()
    assert 2 * np.triu(modularity, 1).max() <= 0.001


def test_cell_moves_to_most_connected_community_above_broadcast_limit(spark):
    edges = [(0, 1, 5), (1, 2, 5), (2, 0, 5), (3, 4, 5), (4, 5, 5), (5, 3, 5)] * 3 + [
        (2, 3, 5)
    ]
    members = detect_communities(
        create_trips_from_edges(spark, edges), 1, block_cells=4, broadcast_limit=0
    )
    assert rows(members, "cell_x", "community_x") == [
        (cell, cell // 3 * 3) for cell in range(6)
    ]


def test_connected_components_span_long_chains(spark):
    chain_cells = [(x, x % 2 - 1) for x in range(-5000, 5000)]
    off_chain_cells = [(0, 2), (1, 3), (63, 63), (64, 64), (66, 64)]
    cells = spark.createDataFrame(
        chain_cells + off_chain_cells, "cell_x bigint, cell_y bigint"
    )
    sizes = label_clusters(cells).groupBy("cluster").count()
    assert [size for _, size in rows(sizes)] == [10_000, 2, 2, 1]
