"""Split geofences into quadtree tiles that each store only the edges intersecting them.

The even-odd point-in-polygon test needs every edge east of the point. Within a tile, however,
non-intersecting edges change the parity only at latitudes where they connect to an intersecting
edge. Each tile therefore stores its intersecting edges, each with that latitude (``turn_y``), and
a constant base parity (``odd``)::

    inside = odd XOR (for each intersecting edge: ray_crosses(edge, point) XOR y > edge.turn_y)

This matches the full test exactly, including rounding, for rings of any length. Tiles entirely
inside a geofence have no edges, and tiles entirely outside are dropped.

Spark partitions the geofences, and each task subdivides its partition with NumPy.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tripflow.functions.rings import edge_arrays

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Cells per degree at each grid level, finest first. Powers of two keep cell boundaries exact.
GRID_LEVELS = (1024.0, 256.0, 16.0, 1.0, 1 / 16)
# Maximum geofence extent in degrees for each level. The last level is unbounded.
_MAX_EXTENTS = (1 / 64, 0.75, 8.0, 64.0)

# A tile's first edges use flat columns, one group per edge; overflow goes in ``tile_more_edges``.
EDGES_PER_TILE = 4
EDGE_FIELDS = ["x1", "y1", "x2", "y2", "turn_y"]
EDGE_COLUMNS = [
    [f"tile_{field}_{slot}" for field in EDGE_FIELDS] for slot in range(EDGES_PER_TILE)
]

_MAX_TILES_ACROSS_CELL = 1024
_TILES_PER_CHUNK = 200_000
_TILE_COLUMNS = [
    "tile_level int",
    "tile_west double",
    "tile_south double",
    "tile_size double",
    "tile_odd boolean",
    "tile_edge_count bigint",
    *(f"{name} double" for names in EDGE_COLUMNS for name in names),
    f"tile_more_edges array<struct<{', '.join(f'{field}: double' for field in EDGE_FIELDS)}>>",
]


def tile_fences(fences: DataFrame) -> DataFrame:
    """Expand each geofence into one row per tile and drop its ``ring``, which must be usable.

    Each tile lies within one grid cell at ``tile_level``. Large geofences use a coarse grid to
    limit their tile count; small ones use a fine grid so that few share a cell. Cells are split
    until each tile has at most ``EDGES_PER_TILE`` edges, unless more converge at one point.
    """

    def tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(all="ignore"):
            for batch in batches:
                for chunk in _chunks(batch):
                    yield from _generate_tiles(chunk)

    tile_schema = StructType.fromDDL(
        ", ".join(f"{column} not null" for column in _TILE_COLUMNS)
    )
    return fences.mapInArrow(
        tile_batches, StructType([*fences.drop("ring").schema, *tile_schema])
    )


def _chunks(fences: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into chunks by estimated tile count to limit memory usage."""
    edges, ring_idx = edge_arrays(fences["ring"])
    level, _, _, size, _ = _build_root_tiles(edges, ring_idx)
    estimated_tiles = (size * np.take(GRID_LEVELS, level) / 2) ** 2 + 4 * np.bincount(
        ring_idx
    )
    _, starts, lengths = np.unique(
        np.cumsum(estimated_tiles) // _TILES_PER_CHUNK, True, return_counts=True
    )
    return (fences.slice(start, length) for start, length in zip(starts, lengths))


def _build_root_tiles(
    edges: np.ndarray, ring_idx: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each ring's grid level, a root tile covering its clipped bounds, and its padding."""
    starts = np.flatnonzero(np.diff(ring_idx, prepend=-1))
    low, high = (
        ufunc.reduceat(edges[:2], starts, 1) for ufunc in (np.minimum, np.maximum)
    )
    # The padding far exceeds a ray crossing's rounding error, so borderline edges are always kept.
    pad = 1e-12 * np.maximum(np.maximum(-low, high).max(0), 180)
    limits = np.array([[180.0], [90.0]])
    low = np.clip(low - pad, -limits, limits)
    high = np.clip(high + pad, -limits, limits)
    extent = (high - low).max(0)
    level = np.searchsorted(_MAX_EXTENTS, extent)
    half_size = 2 ** np.ceil(
        np.log2(np.maximum(extent * 1.01, 1 / np.take(GRID_LEVELS, level)))
    )
    west, south = np.floor_divide(low, half_size) * half_size
    return level, west, south, 2 * half_size, pad


def _generate_tiles(fences: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Subdivide the tiles of all geofences breadth-first, yielding the leaf tiles at each depth.

    ``fence_idx``, ``odd``, ``size``, ``west`` and ``south`` have one entry per pending tile;
    ``edges``, ``turn_y`` and ``tile_idx`` have one per edge intersecting a pending tile.
    """
    edges, tile_idx = edge_arrays(fences["ring"])
    level, west, south, size, pad = _build_root_tiles(edges, tile_idx)
    has_length = (edges[:2] != edges[2:]).any(0)
    edges, tile_idx = edges[:, has_length], tile_idx[has_length]
    fence_idx, odd, turn_y = (
        np.arange(len(fences)),
        np.zeros(len(fences), bool),
        tile_idx + np.inf,
    )

    while len(fence_idx):
        parent_count = len(fence_idx)
        fence_idx, odd, size = (
            np.tile(fence_idx, 4),
            np.tile(odd, 4),
            np.tile(size / 2, 4),
        )
        west = np.tile(west, 4) + size * np.repeat([0, 1, 0, 1], parent_count)
        south = np.tile(south, 4) + size * np.repeat([0, 0, 1, 1], parent_count)
        edges = np.tile(edges, 4)
        turn_y = np.tile(turn_y, 4)
        tile_idx = np.concatenate(
            [tile_idx + quadrant * parent_count for quadrant in range(4)]
        )

        # Dropped terms have constant parity in a quadrant, so fold in their value at its centre.
        x = (west + size / 2)[tile_idx]
        y = (south + size / 2)[tile_idx]
        intersects, crossed, new_turn_y = _classify_edges(
            edges, x, y, (size / 2 + pad[fence_idx])[tile_idx]
        )
        flips_parity = (y > turn_y) ^ np.where(intersects, y > new_turn_y, crossed)
        odd ^= np.bincount(tile_idx[flips_parity], minlength=len(fence_idx)) % 2 == 1
        edge_count = np.bincount(tile_idx[intersects], minlength=len(fence_idx))

        cells_across = size * np.take(GRID_LEVELS, level[fence_idx])
        can_split = (cells_across > 1 / _MAX_TILES_ACROSS_CELL) & (
            size > pad[fence_idx]
        )
        should_split = (cells_across > 1) | ((edge_count > EDGES_PER_TILE) & can_split)
        overlaps_fence = odd | (edge_count > 0)

        is_leaf = overlaps_fence & ~should_split
        if is_leaf.any():
            edge_mask = intersects & is_leaf[tile_idx]
            fence_attrs = fences.drop_columns(["ring"]).take(fence_idx[is_leaf])
            tile_attrs = (
                level[fence_idx].astype(np.int32),
                west,
                south,
                size,
                odd,
                edge_count,
            )
            leaf_edges = _edge_columns(
                np.vstack([edges[:, edge_mask], new_turn_y[edge_mask]]),
                edge_count[is_leaf],
            )
            yield pa.record_batch(
                [
                    *fence_attrs.columns,
                    *(values[is_leaf] for values in tile_attrs),
                    *leaf_edges,
                ],
                [
                    *fence_attrs.column_names,
                    *(column.split()[0] for column in _TILE_COLUMNS),
                ],
            )

        is_pending = overlaps_fence & should_split
        edge_mask = intersects & is_pending[tile_idx]
        edges, turn_y, tile_idx = (
            edges[:, edge_mask],
            new_turn_y[edge_mask],
            (np.cumsum(is_pending) - 1)[tile_idx[edge_mask]],
        )
        fence_idx, odd, size, west, south = (
            values[is_pending] for values in (fence_idx, odd, size, west, south)
        )


def _classify_edges(
    edges: np.ndarray, x: np.ndarray, y: np.ndarray, half_size: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Classify each edge against the square extending ``half_size`` from its centre ``(x, y)``.

    Returns whether the edge intersects the square; for non-intersecting edges, whether the ray
    from the centre crosses it; and for intersecting edges, the latitude of its endpoint east of
    the square (infinity if there is none).
    """
    x1, y1, x2, y2 = edges
    from_y = np.clip(y1, y - half_size, y + half_size)
    to_y = np.clip(y2, y - half_size, y + half_size)
    from_x = np.where(from_y == y1, x1, (from_y - y1) * (x2 - x1) / (y2 - y1) + x1)
    to_x = np.where(to_y == y2, x2, (to_y - y1) * (x2 - x1) / (y2 - y1) + x1)
    overlaps_y = (np.maximum(y1, y2) >= y - half_size) & (
        np.minimum(y1, y2) <= y + half_size
    )
    is_east = np.minimum(from_x, to_x) > x + half_size
    is_west = np.maximum(from_x, to_x) < x - half_size
    turn_y = np.where(x1 > x + half_size, y1, np.where(x2 > x + half_size, y2, np.inf))
    return overlaps_y & ~is_east & ~is_west, is_east & ((y > y1) != (y > y2)), turn_y


def _edge_columns(fields: np.ndarray, counts: np.ndarray) -> list:
    """Pack tile-ordered edges into columns. Unused slots hold infinity and do not affect parity."""
    tile_idx = np.repeat(np.arange(len(counts)), counts)
    slot_idx = np.arange(len(tile_idx)) - (np.cumsum(counts) - counts)[tile_idx]
    has_slot = slot_idx < EDGES_PER_TILE
    slots = np.full((EDGES_PER_TILE, len(EDGE_FIELDS), len(counts)), np.inf)
    slots[slot_idx[has_slot], :, tile_idx[has_slot]] = fields[:, has_slot].T
    overflow_edges = pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(np.maximum(counts - EDGES_PER_TILE, 0))],
        pa.StructArray.from_arrays(list(fields[:, ~has_slot]), EDGE_FIELDS),
    )
    return [*slots.reshape(-1, len(counts)), overflow_edges]
