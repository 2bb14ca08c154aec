"""Tests for point-in-polygon matching against a reference implementation of the even-odd rule."""

import math
from random import Random

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from tests.made_up import (
    create_df,
    ring,
    rows,
    make_square,
    make_star,
    make_trip,
    make_zone,
)
from tripflow.functions.clock import add_seconds
from tripflow.functions.geometry import polygon_contains
from tripflow.functions.trips import dropoff_point
from tripflow.operators.events import (
    event_attendance,
    match_events,
    filter_valid_events,
)
from tripflow.operators.geofence import FenceIndex
from tripflow.operators.nearest import find_nearest_zones
from tripflow.operators.skew import BROADCAST_LIMIT_BYTES
from tripflow.operators.tiling import EDGES_PER_TILE
from tripflow.sources.tables import read_events, read_trips, read_zones

SQUARE = [(1.0, 1.0), (2.0, 1.0), (2.0, 2.0), (1.0, 2.0)]
INSIDE = [(1.5, 1.5), (2.0, 1.5), (1.5, 2.0), (2.0, 2.0)]
OUTSIDE = [
    (1.0, 1.5),
    (1.5, 1.0),
    (1.0, 1.0),
    (2.0, 1.0),
    (1.0, 2.0),
    (None, 1.5),
    (1.5, math.nan),
]


def holds(polygon: list[tuple], point: tuple) -> bool:
    x, y = point
    crossings = sum(
        min(y1, y2) < y <= max(y1, y2)
        and x <= min(max(x1, x2), (y - y1) * (x2 - x1) / (y2 - y1) + x1)
        for (x1, y1), (x2, y2) in zip(polygon, polygon[1:] + polygon[:1])
    )
    return abs(x) <= 180 and abs(y) <= 90 and point != (0, 0) and crossings % 2 == 1


def create_points_df(spark, points: list[tuple]):
    trips_df = create_df(
        spark, "taxi_trips", [make_trip(None, point) for point in points]
    )
    return trips_df.select("trip_id", *dropoff_point())


def build_fence_index(
    spark, polygons: list[list], broadcast_limit: int = BROADCAST_LIMIT_BYTES
) -> FenceIndex:
    zones_df = create_df(
        spark,
        "zones",
        [make_zone(i, ring(*polygon)) for i, polygon in enumerate(polygons)],
    )
    return FenceIndex.build(zones_df.select("zone_id", "ring"), broadcast_limit)


def expected_pairs(polygons: list[list], points: list[tuple]) -> list[tuple[int, int]]:
    return [
        (trip_id, zone_id)
        for trip_id, point in enumerate(points)
        for zone_id, polygon in enumerate(polygons)
        if holds(polygon, point)
    ]


def sample_boundary_points(polygon: list[tuple], rng: Random) -> list[tuple]:
    points = []
    for (x1, y1), (x2, y2) in zip(polygon, polygon[1:] + polygon[:1]):
        fraction = rng.random()
        x, y = x1 + fraction * (x2 - x1), y1 + fraction * (y2 - y1)
        adjacent_points = [
            (math.nextafter(x, direction), y) for direction in (-math.inf, math.inf)
        ]
        points += [(x1, y1), (x, y), (x1, y2), (x, y1), *adjacent_points]
    return points


@pytest.mark.parametrize(
    "outline", [SQUARE, SQUARE[::-1], [SQUARE[0], *SQUARE, SQUARE[0]]]
)
def test_rectangle_includes_top_and_right_edges(spark, outline):
    points_df = create_points_df(spark, INSIDE + OUTSIDE)
    expected = [(i,) for i in range(len(INSIDE))]
    assert (
        rows(points_df.filter(polygon_contains(outline, dropoff_point())), "trip_id")
        == expected
    )
    assert (
        rows(
            build_fence_index(spark, [outline]).match(points_df, dropoff_point()),
            "trip_id",
        )
        == expected
    )


def test_missing_gps_fix_matches_no_polygon(spark):
    origin_square = [(-1.0, -1.0), (1.0, -1.0), (1.0, 1.0), (-1.0, 1.0)]
    points_df = create_points_df(spark, [(0.0, 0.0), (0.0, 0.5)])
    assert rows(
        points_df.filter(polygon_contains(origin_square, dropoff_point())), "trip_id"
    ) == [(1,)]
    assert rows(
        build_fence_index(spark, [origin_square]).match(points_df, dropoff_point()),
        "trip_id",
    ) == [(1,)]


@st.composite
def outlines(draw) -> list[tuple]:
    x, y = draw(st.sampled_from([(-74.0, 40.7), (0.0, 0.0), (180.0, -90.0)]))
    step = draw(st.sampled_from([1e-7, 2**-12, 1e-3, 2**-8, 0.1, 16.0, 1e12]))
    offsets = st.tuples(st.integers(-6, 6), st.integers(-6, 6))
    vertices = draw(st.lists(offsets, min_size=3, max_size=14))
    return [(x + dx * step, y + dy * step) for dx, dy in vertices]


@settings(max_examples=15, deadline=None, derandomize=True, phases=[Phase.generate])
@given(st.lists(outlines(), min_size=6, max_size=12))
def test_tiled_index_matches_even_odd_rule_for_any_polygon(spark, polygons):
    points = [
        point
        for polygon in polygons
        for point in sample_boundary_points(polygon, Random(0))
    ]
    matches_df = build_fence_index(spark, polygons).match(
        create_points_df(spark, points), dropoff_point()
    )
    assert rows(matches_df, "trip_id", "zone_id") == expected_pairs(polygons, points)


def test_complex_polygon_stays_within_edges_per_tile_limit(spark):
    rng = Random(1)
    polygon = make_star(
        (-73.97, 40.78), [rng.uniform(0.0028, 0.003) for _ in range(800)]
    )
    points = sample_boundary_points(polygon, rng)[::3]
    index = build_fence_index(spark, [polygon])
    assert index.most_edges <= EDGES_PER_TILE
    matches_df = index.match(create_points_df(spark, points), dropoff_point())
    assert rows(matches_df, "trip_id", "zone_id") == expected_pairs([polygon], points)


@pytest.mark.parametrize(
    "limit", [BROADCAST_LIMIT_BYTES, 0], ids=["broadcast", "shuffle"]
)
def test_all_lookup_methods_across_grid_levels(spark, limit):
    rng = Random(2)
    polygons = [
        [
            (v["longitude"], v["latitude"])
            for v in make_square((10 + half_width * rng.random(), 10), half_width)
        ]
        for half_width in (0.01, 3.0, 0.02, 20.0, 0.01)
    ]
    scales = [10 ** rng.uniform(-3, 2) for _ in range(300)]
    points = [
        (10 + rng.uniform(-scale, scale), 10 + rng.uniform(-scale, scale))
        for scale in scales
    ]
    points_df = create_points_df(spark, points)
    index = build_fence_index(spark, polygons, limit)
    assert len(index.levels) == 3 and index.broadcastable == bool(limit)

    pairs = expected_pairs(polygons, points)
    min_zone_by_trip = {trip_id: None for trip_id in range(len(points))} | dict(
        reversed(pairs)
    )
    assert rows(index.match(points_df, dropoff_point()), "trip_id", "zone_id") == pairs
    tagged_df = index.lowest(points_df, dropoff_point(), "zone_id", "first")
    assert rows(tagged_df, "trip_id", "first") == list(min_zone_by_trip.items())
    expected_unmatched = [
        (trip_id,) for trip_id, zone_id in min_zone_by_trip.items() if zone_id is None
    ]
    assert (
        rows(index.unmatched(points_df, dropoff_point()), "trip_id")
        == expected_unmatched
    )


def test_event_matches_are_unchanged_above_broadcast_limit(spark, awkward_dir):
    trips_df = read_trips(spark, awkward_dir).drop("delivery_no")
    events_df = filter_valid_events(read_events(spark, awkward_dir))
    broadcast_matches = rows(match_events(trips_df, events_df), "event_id", "trip_id")
    assert broadcast_matches
    assert (
        rows(
            match_events(trips_df, events_df, broadcast_limit=0), "event_id", "trip_id"
        )
        == broadcast_matches
    )


def test_attendance_is_unchanged_when_hotspots_are_matched_in_bulk(spark, awkward_dir):
    trips_df = read_trips(spark, awkward_dir)
    events_df = read_events(spark, awkward_dir)
    shifted_events_df = events_df.withColumns(
        {column: add_seconds(column, 77) for column in ("starts_at", "ends_at")}
    )
    expected = rows(event_attendance(trips_df, shifted_events_df))
    assert (
        rows(event_attendance(trips_df, shifted_events_df, busy_spot_rows=10))
        == expected
    )


def test_nearest_zones_are_unchanged_above_broadcast_limit(spark, awkward_dir):
    trips_df = read_trips(spark, awkward_dir)
    zones_df = read_zones(spark, awkward_dir, "building")
    assert rows(find_nearest_zones(trips_df, zones_df, broadcast_limit=0)) == rows(
        find_nearest_zones(trips_df, zones_df)
    )


def test_nearest_zone_is_null_without_candidates(spark):
    trips_df = create_df(spark, "taxi_trips", [make_trip(None)])
    zones_df = create_df(spark, "zones", [make_zone(1, None)])
    assert rows(find_nearest_zones(trips_df, zones_df)) == [(0, None, None)]
