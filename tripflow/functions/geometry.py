"""Planar geometry on points and rings, as native Spark expressions.

x is longitude and y latitude, in degrees. A ring is an implicitly closed array of
``(longitude, latitude)`` vertices. Its edges are structs of ``x1, y1, x2, y2``.
"""

import math
import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# The length of a degree at the latitude of New York.
METRES_PER_DEGREE_X = 84_000.0
METRES_PER_DEGREE_Y = 111_000.0


class Point(NamedTuple):
    """A position given by two columns or two numbers."""

    x: Column | float
    y: Column | float


class Edge(NamedTuple):
    """A line segment between two points, given by four columns or four numbers."""

    x1: Column | float
    y1: Column | float
    x2: Column | float
    y2: Column | float


class Box(NamedTuple):
    """An axis-aligned bounding box given by four columns or four numbers."""

    west: Column | float
    south: Column | float
    east: Column | float
    north: Column | float

    def holds(self, point: Point) -> Column:
        """Check whether the box contains the point, boundary included."""
        return point.x.between(self.west, self.east) & point.y.between(
            self.south, self.north
        )

    @property
    def centre(self) -> Point:
        """The centre point of the box."""
        return Point((self.west + self.east) / 2, (self.south + self.north) / 2)

    @property
    def ring(self) -> Column:
        """The box as a ring."""
        west, south, east, north = map(F.lit, self)
        corners = [(west, south), (east, south), (east, north), (west, north)]
        return F.array(
            *(F.struct(x.alias("longitude"), y.alias("latitude")) for x, y in corners)
        )

    def widened(self, metres: float) -> "Box":
        """Return the box expanded by ``metres`` on every side."""
        dx = metres / METRES_PER_DEGREE_X
        dy = metres / METRES_PER_DEGREE_Y
        return Box(self.west - dx, self.south - dy, self.east + dx, self.north + dy)


WORLD_BOUNDS = Box(-180.0, -90.0, 180.0, 90.0)


def is_valid(point: Point) -> Column:
    """Check whether a point is within world bounds and is not (0, 0), the "no GPS fix" sentinel.

    NaN is not valid. A missing coordinate gives null or false, and a filter drops both.
    """
    return WORLD_BOUNDS.holds(point) & ((point.x != 0) | (point.y != 0))


def squared_distance_m2(a: Point, b: Point) -> Column:
    """Return the squared distance between two points, in square metres."""
    dx = (a.x - b.x) * METRES_PER_DEGREE_X
    dy = (a.y - b.y) * METRES_PER_DEGREE_Y
    return dx * dx + dy * dy


def distance_m(a: Point, b: Point) -> Column:
    """Return the distance between two points, in metres."""
    return F.sqrt(squared_distance_m2(a, b))


def grid_cell(
    point: Point, cells_per_degree: float, name: str = "cell"
) -> list[Column]:
    """Return the columns ``<name>_x`` and ``<name>_y`` of the grid cell that contains a point."""
    return [
        F.floor(point.x * cells_per_degree).alias(f"{name}_x"),
        F.floor(point.y * cells_per_degree).alias(f"{name}_y"),
    ]


def encode_cell_id(cell_x: Column, cell_y: Column) -> Column:
    """Pack a grid cell into one ID with magnitude below 2**47. IDs sort by x, then by y."""
    return F.shiftleft(cell_x.cast("long"), 24) + (cell_y + 2**23)


def decode_cell_id(number: Column, name: str = "cell") -> list[Column]:
    """Unpack an ID from :func:`encode_cell_id` into the columns ``<name>_x`` and ``<name>_y``."""
    return [
        F.shiftright(number, 24).alias(f"{name}_x"),
        (number.bitwiseAND(2**24 - 1) - 2**23).alias(f"{name}_y"),
    ]


def has_finite_vertices(ring: Column) -> Column:
    """Check that no vertex or coordinate of a ring is null, NaN or infinite."""
    coordinates = F.concat(ring.longitude, ring.latitude)
    return F.forall(coordinates, lambda value: F.abs(value) < math.inf).eqNullSafe(True)


def is_usable_ring(ring: Column) -> Column:
    """Check whether a ring can contain points: it needs at least three vertices, all finite."""
    return (F.size(ring) >= 3) & has_finite_vertices(ring)


def ring_bounding_box(ring: Column) -> Box:
    """Return the bounding box of a ring."""
    xs, ys = ring.longitude, ring.latitude
    return Box(F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys))


def ring_edges(ring: Column) -> Column:
    """Return the edges of a ring, including the closing edge."""
    next_vertices = F.concat(F.slice(ring, 2, F.array_size(ring)), F.slice(ring, 1, 1))
    return F.arrays_zip(
        ring.longitude, ring.latitude, next_vertices.longitude, next_vertices.latitude
    ).cast("array<struct<x1: double, y1: double, x2: double, y2: double>>")


def ring_area_m2(ring: Column) -> Column:
    """Compute a ring's absolute shoelace area, relative to its first vertex to keep precision."""
    base_y = F.get(ring, 0).latitude
    twice_signed_area = F.aggregate(
        ring_edges(ring),
        F.lit(0.0),
        lambda acc, edge: acc
        + (edge.x2 - edge.x1) * ((edge.y1 - base_y) + (edge.y2 - base_y)),
    )
    return F.abs(twice_signed_area) * (METRES_PER_DEGREE_X * METRES_PER_DEGREE_Y / 2)


def ring_to_wkt(ring: Column) -> Column:
    """Format a ring as a well-known text (WKT) polygon for use in GIS tools."""
    closed_ring = F.concat(ring, F.slice(ring, 1, 1))
    vertices = F.transform(
        closed_ring, lambda vertex: F.concat_ws(" ", vertex.longitude, vertex.latitude)
    )
    return F.concat(F.lit("POLYGON (("), F.array_join(vertices, ", "), F.lit("))"))


def ray_crosses(edge: Edge, point: Point) -> Column:
    """Check whether a ray cast east from a point crosses an edge.

    The edge's lower endpoint is excluded and its upper one included, so a vertex counts once and a
    horizontal edge never does. For points on an edge, the result depends on the order of operations.
    """
    x, y = point
    x1, y1, x2, y2 = edge
    crossing_x = F.try_divide((y - y1) * (x2 - x1), F.lit(y2 - y1)) + x1
    return ((y > y1) != (y > y2)) & ((x <= x1) | (x <= x2)) & (x <= crossing_x)


def polygon_contains(vertices: Sequence[tuple[float, float]], point: Point) -> Column:
    """Check by ray casting whether a polygon with a few literal vertices contains a valid point.

    Under the even-odd rule used here, an axis-aligned rectangle includes its top and right edges
    but not its left and bottom ones. The result is never null.
    """
    if len(vertices) < 3:
        raise ValueError("an outline needs at least three vertices")
    xs, ys = zip(*vertices)
    edges = [
        Edge(*start, *end) for start, end in zip(vertices, [*vertices[1:], vertices[0]])
    ]
    has_odd_crossings = reduce(
        operator.ne, (ray_crosses(edge, point) for edge in edges)
    )
    in_box = Box(min(xs), min(ys), max(xs), max(ys)).holds(point)
    return F.when(in_box, is_valid(point) & has_odd_crossings).otherwise(False)


def distance_to_edge_m(edge: Edge, point: Point) -> Column:
    """Return the distance from a point to the nearest point on an edge, in metres."""
    x1, y1, x2, y2 = edge
    dx = (x2 - x1) * METRES_PER_DEGREE_X
    dy = (y2 - y1) * METRES_PER_DEGREE_Y
    px = (point.x - x1) * METRES_PER_DEGREE_X
    py = (point.y - y1) * METRES_PER_DEGREE_Y
    projection = F.try_divide(px * dx + py * dy, dx * dx + dy * dy)
    projection = F.least(F.greatest(projection, F.lit(0.0)), F.lit(1.0))
    return F.hypot(px - projection * dx, py - projection * dy)
