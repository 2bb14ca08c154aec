"""Polygon ring intersection predicates, implemented as Arrow UDFs.

Spark's array functions would need an interpreted nested loop to compare edges. Instead, a
south-to-north sweep line pairs only edges whose latitude ranges overlap, vectorised per batch.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PAIRS_PER_CHUNK = 50_000


def is_self_intersecting(ring: Column) -> Column:
    """Return whether any two edges of a ring with finite vertices cross. False for a null ring.

    Edges cross if they are not parallel and intersect at a point that is not an endpoint of either.
    """
    return F.arrow_udf(_is_self_intersecting, "boolean")(ring)


def rings_overlap(ring: Column, other: Column) -> Column:
    """Return whether two valid rings have crossing edges, or one contains a vertex of the other."""
    return F.arrow_udf(_rings_overlap, "boolean")(ring, other)


def edge_arrays(rings: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return all edges as an array with rows ``x1, y1, x2, y2``, and each edge's ring index."""
    lengths = rings.value_lengths().fill_null(0).to_numpy()
    x, y = (
        rings.flatten().field(axis).to_numpy() for axis in ("longitude", "latitude")
    )
    next_idx = np.arange(1, len(x) + 1)
    nonzero_lengths = lengths[lengths > 0]
    next_idx[np.cumsum(nonzero_lengths) - 1] -= nonzero_lengths
    return np.array([x, y, x[next_idx], y[next_idx]]), np.repeat(
        np.arange(len(rings)), lengths
    )


def _is_self_intersecting(rings: pa.Array) -> pa.Array:
    edges, row_idx = edge_arrays(rings)
    intersects = np.zeros(len(rings), bool)
    for a, b in _latitude_overlap_pairs(edges, row_idx):
        intersects[row_idx[a[_edges_cross(edges[:, a], edges[:, b])]]] = True
    return pa.array(intersects)


def _rings_overlap(rings: pa.Array, others: pa.Array) -> pa.Array:
    edges, ring_idx = edge_arrays(pa.concat_arrays([rings, others]))
    row_idx = ring_idx % len(rings)
    overlaps = np.zeros(len(rings), bool)
    start_is_inside = np.zeros(len(row_idx), bool)
    for a, b in _latitude_overlap_pairs(edges, row_idx):
        in_different_rings = ring_idx[a] != ring_idx[b]
        a = a[in_different_rings]
        b = b[in_different_rings]
        first, second = edges[:, a], edges[:, b]
        overlaps[row_idx[a[_edges_cross(first, second)]]] = True
        np.logical_xor.at(start_is_inside, a[_ray_crosses(second, *first[:2])], True)
        np.logical_xor.at(start_is_inside, b[_ray_crosses(first, *second[:2])], True)
    x, y = edges[:2]
    is_valid = (np.abs(x) <= 180) & (np.abs(y) <= 90) & ((x != 0) | (y != 0))
    overlaps[row_idx[start_is_inside & is_valid]] = True
    return pa.array(overlaps)


def _latitude_overlap_pairs(
    edges: np.ndarray, row_idx: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of same-row edges whose latitude ranges overlap, in bounded chunks."""
    # Complex numbers sort by real part first: here by row, then by latitude.
    south = row_idx + 1j * edges[1::2].min(0)
    north = row_idx + 1j * edges[1::2].max(0)
    order = np.argsort(south, kind="stable")
    ranks = np.arange(len(order))
    pair_counts = np.searchsorted(south[order], north[order], "right") - ranks - 1
    chunk_starts = (
        np.flatnonzero(np.diff(np.cumsum(pair_counts) // _PAIRS_PER_CHUNK)) + 1
    )
    for chunk_ranks in np.split(ranks, chunk_starts):
        counts = pair_counts[chunk_ranks]
        first = np.repeat(chunk_ranks, counts)
        offsets = (
            np.arange(len(first)) - np.repeat(np.cumsum(counts) - counts, counts) + 1
        )
        yield order[first], order[first + offsets]


def _edges_cross(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return _straddles_line(first, second) & _straddles_line(second, first)


def _straddles_line(line: np.ndarray, edge: np.ndarray) -> np.ndarray:
    """Return whether ``edge``'s endpoints are strictly on opposite sides of extended ``line``."""
    x1, y1, x2, y2 = line
    with np.errstate(all="ignore"):
        sides = np.sign((x2 - x1) * (edge[1::2] - y1) - (y2 - y1) * (edge[0::2] - x1))
    return sides[0] * sides[1] < 0


def _ray_crosses(edge: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """NumPy version of :func:`tripflow.functions.geometry.ray_crosses`."""
    x1, y1, x2, y2 = edge
    with np.errstate(all="ignore"):
        crossing_x = (y - y1) * (x2 - x1) / (y2 - y1) + x1
    return ((y > y1) != (y > y2)) & (x <= np.maximum(x1, x2)) & (x <= crossing_x)
