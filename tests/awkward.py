"""Generate small test tables with a high proportion of edge cases.

All data is synthetic, including the malformed feed lines. Points and vertices share a grid and
timestamps are biased toward window boundaries, so ties and boundary cases are common.
"""

import math
from datetime import UTC, datetime, timedelta
from random import Random

from tests.made_up import (
    AT_CITIGROUP,
    AT_GOLDMAN,
    make_timestamp,
    line,
    ring,
    make_square,
    make_star,
    make_trip,
    make_zone,
)
from tripflow.sources.layouts import FLEETS, RECORD_TYPES, get_fleet_column_name

_GRID_STEP = 2**-10
_ORIGIN = (-74.015625, 40.7109375)
_ZONE_KINDS = ["building"] * 4 + [
    "venue",
    "terminal",
    "district",
    "district",
    "borough",
    "Venue",
    None,
]
_BAD_POINTS = [
    (0.0, 0.0),
    (None, 40.7),
    (-74.0, None),
    (math.nan, 40.7),
    (-74.0, math.inf),
    (181.0, 40.7),
    (-74.0, -90.5),
    (1e300, -1e300),
]
_FAR_POINTS = [
    (40.7, -74.0),
    (180.0, 90.0),
    (-180.0, -90.0),
    (0.0, 0.5),
    (-0.0001, -0.0001),
]
_BAD_FIELDS = [
    "",
    " 1",
    "nan",
    "1e3",
    "+1",
    "1.",
    ".5",
    '"a',
    "\\",
    "２",
    "1234567890",
    "é",
]
_BAD_FILE_NAMES = [
    "feed-2021-11-31-1000.csv",
    "feed-2021-11-07-2400.csv",
    "feed-2021-11-07-1000.csv.1",
]
_BAD_TIMES = [
    "2021-02-30 10:00:00",
    "2021-11-07 24:00:00",
    "2021-11-07 23:59:60",
    "2021-11-07T10:00:00",
    "2021-11-07 10:00:00.5",
    "2021-11-07 10:00:00 ",
    "2021-11-7 10:00:00",
    "2021-11-07",
    "0000-00-00 00:00:00",
]


def generate_tables(seed: int, trip_count: int = 2500) -> dict[str, list[dict]]:
    rng = Random(seed)
    trips = _trips(rng, trip_count)
    fleet_tables = {
        f"{fleet}_trips": [
            record
            | {
                get_fleet_column_name(fleet, name): record.get(name)
                for name in RECORD_TYPES
            }
            for record in rng.sample(trips, 300)
            if fleet == "yellow" or record["delivery_no"] != 1
        ]
        for fleet in FLEETS
    }
    tables = {
        "taxi_trips": trips,
        "trip_lines": [_random_feed_row(rng, record) for record in trips],
        "zones": _random_zones(rng),
        "event_zones": _random_events(rng),
        **fleet_tables,
    }
    dropoff_offsets = [timedelta(0)] * 8 + [
        timedelta(microseconds=1),
        timedelta(days=9000),
    ]
    tables["unchecked_trips"] = [
        record
        | {
            "dropoff_datetime": dropoff_time
            and dropoff_time + rng.choice(dropoff_offsets)
        }
        for record in trips
        for dropoff_time in [record["dropoff_datetime"]]
    ]
    return tables


def _random_grid_point(rng: Random, grid_size: int = 12) -> tuple[float, float]:
    return tuple(origin + rng.randrange(grid_size) * _GRID_STEP for origin in _ORIGIN)


def _random_point(rng: Random) -> tuple:
    x, y = _random_grid_point(rng)
    candidates = [
        (x, y),
        (x + rng.random() * _GRID_STEP, y + rng.random() * _GRID_STEP),
        (x + rng.random() * 0.05, y + rng.random() * 0.05),
        rng.choice([AT_GOLDMAN, AT_CITIGROUP]),
        rng.choice(_BAD_POINTS),
        rng.choice(_FAR_POINTS),
    ]
    return rng.choices(candidates, [30, 30, 15, 15, 6, 4])[0]


def _random_timestamp(rng: Random) -> datetime:
    day = rng.choice([1, 1, 2, 7, 7, 8, 8, 9, 12, 14])
    return make_timestamp("00:00", day) + timedelta(minutes=10 * rng.randrange(-6, 40))


def _trips(rng: Random, count: int) -> list[dict]:
    trips = []
    while len(trips) < count:
        start = _random_timestamp(rng)
        hotspot = _random_point(rng)
        for _ in range(rng.choice([1, 1, 1, 2, 5, 12, 30, 60])):
            offset = rng.choice([0, 0, 300, 600, 599.999999, rng.uniform(0, 1500)])
            point = hotspot if rng.random() < 0.85 else _random_point(rng)
            trips.append(_random_trip(rng, start + timedelta(seconds=offset), point))
    for record in rng.choices(trips, k=count // 15):
        delivery_no = min(record["delivery_no"] + rng.randrange(3), 4)
        trips.append(
            {
                **record,
                "delivery_no": delivery_no,
                "received_at": _random_timestamp(rng),
            }
        )
    rng.shuffle(trips)
    return trips


def _random_trip(rng: Random, dropoff_time: datetime, dropoff_point: tuple) -> dict:
    delivery_cutoffs = [
        make_timestamp("03:00", 1),
        make_timestamp("04:00", 7),
        make_timestamp("05:10", 8),
    ]
    on_time_delivery_no = 1 + sum(dropoff_time > cutoff for cutoff in delivery_cutoffs)
    edge_case_durations = [-900, 0, 0.5, 60, 21_600, 86_400, 86_401]
    duration_seconds = rng.choice(edge_case_durations + [rng.randrange(2000)] * 9)
    pickup_point = _random_point(rng)
    amounts = [
        12.345,
        0.005,
        -0.005,
        1.005,
        -7.5,
        2e9,
        math.nan,
        math.inf,
        rng.uniform(3, 60),
    ]
    record = make_trip(
        dropoff_time,
        dropoff_point,
        delivery_no=min(on_time_delivery_no + rng.choice([0] * 8 + [1, 2]), 4),
        received_at=dropoff_time + timedelta(hours=rng.choice([0, 0, 1, -1, 720, 721])),
        taxi_type=rng.choice(["yellow"] * 14 + ["green"] * 6 + ["Yellow", "green "]),
        vendor_id=rng.choice(["1", "2", "", " 1", "x" * 300]),
        pickup_datetime=dropoff_time - timedelta(seconds=duration_seconds),
        pickup_longitude=pickup_point[0],
        pickup_latitude=pickup_point[1],
        passenger_count=rng.choice([1, 2, -1, 2**31 - 1]),
        rate_code_id=rng.choice([1, 99, -5]),
        trip_distance=rng.choice(amounts),
        fare_amount=rng.choice(amounts),
        tip_amount=rng.choice(amounts),
        total_amount=rng.choice(amounts),
    )
    if rng.random() < 0.01:
        record["dropoff_datetime"] = datetime(2009, 3, 8, 2, 30, tzinfo=UTC)
    if rng.random() < 0.2:
        record[rng.choice(list(RECORD_TYPES))] = None
    return record


def _random_feed_row(rng: Random, record: dict) -> dict:
    fields = line(record).split(",")
    corruption_case = rng.randrange(40)
    if corruption_case == 0:
        fields = fields[: rng.randrange(len(fields))]
    elif corruption_case == 1:
        fields += ["surplus" * 500, ""]
    elif corruption_case == 2:
        fields[3] = rng.choice(_BAD_TIMES)
    elif corruption_case == 3:
        fields[0] = rng.choice(["green", "yellow", '"yellow"', "#yellow"])
    elif corruption_case == 4:
        fields = [rng.choice(["", "   ", ";".join(fields)])]
    elif corruption_case < 9:
        fields[rng.randrange(1, len(fields))] = rng.choice(_BAD_FIELDS)
    file_name = record["received_at"].strftime("feed-%Y-%m-%d-%H%M.csv")
    return {
        "file_name": rng.choice([file_name] * 50 + _BAD_FILE_NAMES),
        "delivery_no": record["delivery_no"],
        "received_at": record["received_at"],
        "line_text": ",".join(fields),
    }


def _random_ring(rng: Random) -> list | None:
    x, y = _random_grid_point(rng)
    star_vertex_count = rng.choice([7, 300])
    vertices = [_random_grid_point(rng) for _ in range(rng.randrange(3, 9))]
    invalid_rings = [
        None,
        [],
        ring(*vertices[:2]),
        ring(*vertices, None),
        ring(*vertices, (None, y)),
        ring(*vertices, (x, math.nan)),
        ring(*vertices, (-math.inf, y)),
        ring(*[vertices[0]] * 3),
        ring(*vertices[:2] * 3),
    ]
    candidates = [
        make_square((x, y), rng.randrange(1, 4) * _GRID_STEP),
        ring(*vertices),
        ring(*vertices, vertices[-1], vertices[0]),
        ring(
            *make_star(
                (x, y),
                [rng.uniform(1, 3) * _GRID_STEP for _ in range(star_vertex_count)],
            )
        ),
        rng.choice(invalid_rings),
    ]
    return rng.choices(candidates, [8, 5, 2, 1, 4])[0]


def _random_zones(rng: Random) -> list[dict]:
    labels = [None, "", '100% Café, "Nord"', "%s {}", "twin", "twin"]
    zones = [
        make_zone(
            i * 7 - 20, _random_ring(rng), rng.choice(_ZONE_KINDS), rng.choice(labels)
        )
        for i in range(50)
    ]
    return [
        *zones,
        make_zone(1000, make_square(_ORIGIN, 2**-4), "district"),
        make_zone(1001, make_square(_ORIGIN, 2**-4), "borough"),
        make_zone(1002, make_square(_ORIGIN, 4.0), "terminal"),
        make_zone(1003, make_square((0.0, 0.0), 256.0), "district"),
        make_zone(
            1004, ring((-(2.0**40), 40.5), (2.0**40, 40.71875), (0.0, 41.0)), "park"
        ),
    ]


def _random_events(rng: Random) -> list[dict]:
    events = []
    for event_id in range(120):
        start = _random_timestamp(rng)
        duration_hours = rng.choice([-1, 0, 0.5, 1, 1, 3, 3, 30, 24 * 400])
        events.append(
            {
                "event_id": event_id,
                "delivery_no": rng.randrange(1, 5),
                "starts_at": rng.choice([start] * 15 + [None]),
                "ends_at": rng.choice(
                    [start + timedelta(hours=duration_hours)] * 15 + [None]
                ),
                "ring": (
                    make_square(_ORIGIN, 32.0)
                    if event_id % 30 == 0
                    else _random_ring(rng)
                ),
            }
        )
    return events + rng.choices(events, k=15)
