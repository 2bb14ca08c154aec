"""Tests for shareable rides on synthetic trips: brute-force comparison and shuffle volume."""

import math
from collections import Counter
from datetime import UTC, datetime, timedelta
from random import Random

import pytest

from tests.effort import effort
from tests.made_up import create_df, rows, make_trip
from tripflow.operators.sharing import count_shareable_rides

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
RIDE_COLUMNS = (
    "pickup_datetime",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)


def random_rides(count: int, minutes: range, seed: int) -> list[tuple]:
    rng = Random(seed)

    def sample_point() -> tuple[float, float]:
        return rng.uniform(-74.008, -73.992), rng.uniform(40.745, 40.757)

    times = (EPOCH + timedelta(minutes=rng.choice(minutes)) for _ in range(count))
    return [(time, *sample_point(), *sample_point()) for time in times]


def as_trip(ride: tuple, **columns: object) -> dict:
    return make_trip(None, trip_id=7, **dict(zip(RIDE_COLUMNS, ride)) | columns)


def brute_force_shared_counts(rides: list[tuple]) -> list[tuple]:
    def is_shareable_pair(a: tuple, b: tuple) -> bool:
        time_delta, *coord_deltas = (left - right for left, right in zip(a, b))
        distances_m = (
            math.hypot(x * 84_000, y * 111_000)
            for x, y in (coord_deltas[:2], coord_deltas[2:])
        )
        return (
            a != b
            and abs(time_delta.total_seconds()) <= 300
            and max(distances_m) <= 300
        )

    ride_counts = Counter()
    shareable_counts = Counter()
    for ride in set(rides):
        hour = ride[0].replace(minute=0)
        ride_counts[hour] += 1
        shareable_counts[hour] += any(is_shareable_pair(ride, other) for other in rides)
    return [
        (hour, ride_counts[hour], shareable_counts[hour])
        for hour in sorted(ride_counts)
    ]


@pytest.mark.parametrize(
    "options",
    [{}, {"busy_slot_rows": 100}, {"busy_slot_rows": 1}],
    ids=["calm", "mixed", "busy"],
)
def test_counts_match_brute_force_across_time_slots_with_invalid_rows(spark, options):
    rides = random_rides(300, range(-120, 120, 5), 1) + random_rides(150, range(30), 2)
    invalid_overrides = [
        {"pickup_datetime": None},
        {"pickup_longitude": None},
        {"dropoff_latitude": math.nan},
        {"taxi_type": None, "pickup_datetime": rides[0][0] + timedelta(seconds=1)},
    ]
    trips = [
        *map(as_trip, rides + rides[::10]),
        *(as_trip(rides[0], **override) for override in invalid_overrides),
    ]
    result = count_shareable_rides(create_df(spark, "taxi_trips", trips), **options)
    assert rows(result) == brute_force_shared_counts(rides)


def test_rides_are_shuffled_once_and_only_boundary_rides_are_replicated(spark):
    trips = create_df(
        spark, "taxi_trips", map(as_trip, random_rides(2000, range(600), 3))
    )
    with effort(spark) as metrics:
        assert sum(count for _, count, _ in rows(count_shareable_rides(trips))) == 2000
    assert 2000 < metrics["rows_shuffled"] < 3000
