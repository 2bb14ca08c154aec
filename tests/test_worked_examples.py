"""Boundary-case tests for queries, using small synthetic inputs and hand-computed results."""

import math
from datetime import date, timedelta

import pytest

from tests.made_up import (
    make_timestamp,
    line,
    rows,
    make_square,
    make_trip,
    write_tables,
    make_zone,
)
from tripflow.plans.catalogue import QUERIES

HERE = (-73.905, 40.705)
THERE = (-73.805, 40.705)
AWAY = (-73.855, 40.805)
SUNDAY = date(2021, 11, 7)


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query_name, *columns, **tables):
        return rows(
            QUERIES[query_name](spark, write_tables(tmp_path, **tables)), *columns
        )

    return run_query


def make_arrivals(*times, point=HERE, day=7, **columns):
    return [
        make_trip(make_timestamp(time_str, day), point, **columns) for time_str in times
    ]


def make_ride(
    pickup_time, duration_seconds=600, origin=HERE, destination=AWAY, **columns
):
    pickup_fields = {
        "pickup_datetime": pickup_time,
        "pickup_longitude": origin[0],
        "pickup_latitude": origin[1],
    }
    dropoff_time = (
        None
        if duration_seconds is None
        else pickup_time + timedelta(seconds=duration_seconds)
    )
    return make_trip(dropoff_time, destination, **pickup_fields, **columns)


def make_single_zone(kind="building"):
    return [make_zone(1, make_square(HERE), kind)]


def east_of(point, metres):
    return point[0] + metres / 84_000, point[1]


def test_union_keeps_only_rows_whose_taxi_type_matches_feed(answer):
    yellow = {"taxi_type": "yellow", "tpep_dropoff_datetime": make_timestamp("01:00")}
    green = {
        "taxi_type": "green",
        "lpep_dropoff_datetime": make_timestamp("02:00"),
        "trip_type": 2,
    }
    feeds = {
        "yellow_trips": [
            yellow,
            yellow,
            {"taxi_type": "green"},
            {"taxi_type": "Yellow"},
            {},
        ],
        "green_trips": [green],
    }
    assert answer(
        "union_trip_types", "taxi_type", "dropoff_datetime", "trip_type", **feeds
    ) == [
        ("green", make_timestamp("02:00"), 2),
        *[("yellow", make_timestamp("01:00"), None)] * 2,
    ]


def test_zone_tags_sort_numerically_and_nearly_equal_areas_tie(answer):
    half_widths = {10: 0.001, 9: 0.0010004, 2: 0.001001}
    zones = [
        make_zone(zone_id, make_square(HERE, half_width))
        for zone_id, half_width in half_widths.items()
    ]
    trips = [
        make_trip(None, HERE),
        make_trip(None, (None, None)),
        make_trip(None, HERE, taxi_type="livery"),
    ]
    assert answer("trip_zone_tags", taxi_trips=trips, zones=zones) == [
        (0, 3, "2,9,10", 9),
        (1, 0, "", None),
    ]


def test_trip_counts_once_per_zone_kind_and_share_is_relative_to_all_trips(answer):
    zones = [
        make_zone(zone_id, make_square(HERE), kind)
        for zone_id, kind in enumerate(["park", "park", "Park", None])
    ]
    trips = make_arrivals("01:00") + make_arrivals(
        "01:10", "01:20", "01:59:59", "02:00", point=(0.0, 0.0)
    )
    assert answer("hourly_any_zone_arrivals", taxi_trips=trips, zones=zones) == [
        ("Park", make_timestamp("01:00"), 1, 1, 0.25),
        ("park", make_timestamp("01:00"), 1, 2, 0.25),
    ]


def test_near_misses_include_exclusive_boundary_and_25_metre_buffer(answer):
    west, east = ((HERE[0] + offset, HERE[1]) for offset in (-0.001, 0.001))
    points = (HERE, east, west, east_of(east, 24.9), east_of(east, 25.1))
    trips = [make_trip(None, point) for point in points]
    zones = [*make_single_zone(), make_zone(2, make_square(THERE)), make_zone(3, [])]
    assert answer("zone_near_misses", taxi_trips=trips, zones=zones) == [
        (1, 2, 2),
        (2, 0, 0),
    ]


def test_flows_use_lowest_district_id_and_median_of_positive_durations(answer):
    centres = {5: HERE, 4: HERE, 6: THERE}
    zones = [
        make_zone(zone_id, make_square(centre), "district")
        for zone_id, centre in centres.items()
    ]
    trips = [
        make_ride(make_timestamp("01:00"), seconds, HERE, THERE)
        for seconds in (0, 100, 201)
    ]
    trips += [
        make_ride(make_timestamp("01:00"), -5, THERE, THERE),
        make_ride(make_timestamp("01:00")),
    ]
    flows = answer("zone_flow_matrix", taxi_trips=trips, zones=zones)
    assert flows == [(4, 6, 3, 150.5), (6, 6, 1, None)]


def test_revenue_rollup_rounds_each_amount_and_skips_invalid_values(answer):
    trips = make_arrivals("01:00", "02:00", total_amount=0.125, tip_amount=math.nan)
    edge_case_values = {
        "total_amount": 2e9,
        "tip_amount": -0.125,
        "passenger_count": None,
    }
    trips += make_arrivals("03:00", taxi_type="green", **edge_case_values)
    assert answer(
        "trip_revenue_rollup", taxi_trips=trips, zones=make_single_zone("borough")
    ) == [
        (0, None, None, None, 3, 2, 26, -13),
        (1, 1, None, None, 3, 2, 26, -13),
        (2, 1, SUNDAY, None, 3, 2, 26, -13),
        (3, 1, SUNDAY, "green", 1, 0, 0, -13),
        (3, 1, SUNDAY, "yellow", 2, 2, 26, 0),
    ]


def test_net_flow_resets_daily(answer):
    trips = [
        make_ride(make_timestamp("22:00"), None),
        make_ride(make_timestamp("23:50"), 600, HERE, HERE),
    ]
    assert answer("zone_net_flow", taxi_trips=trips, zones=make_single_zone()) == [
        (1, make_timestamp("22:00"), 0, 1, -1),
        (1, make_timestamp("23:00"), 0, 1, -2),
        (1, make_timestamp("00:00", 8), 1, 0, 1),
    ]


def test_next_pickup_is_strictly_later_and_from_different_trip(answer):
    next_pickup_time = make_timestamp("01:00:30.9")
    trips = [
        *make_arrivals("01:00"),
        make_ride(make_timestamp("01:00")),
        make_ride(next_pickup_time, None),
        make_ride(next_pickup_time),
    ]
    trips.append(make_ride(make_timestamp("05:00"), -60, HERE, HERE))
    assert answer(
        "zone_next_pickup_wait", taxi_trips=trips, zones=make_single_zone("terminal")
    ) == [
        (0, 1, 2, 30),
        (4, 1, None, None),
    ]


def test_in_progress_interval_includes_pickup_and_excludes_dropoff(answer):
    trips = [
        make_ride(make_timestamp("01:00"), 120),
        make_ride(make_timestamp("01:00:59"), 2, taxi_type="green"),
    ]
    trips += [
        make_ride(make_timestamp("01:05:01"), 59),
        make_ride(make_timestamp("01:00"), 86_401),
        make_ride(make_timestamp("01:07"), 0.5),
    ]
    counts_by_minute = answer("trips_in_progress", taxi_trips=trips)
    assert counts_by_minute == [
        (make_timestamp("01:00"), 1, 0),
        (make_timestamp("01:01"), 1, 1),
    ]


def test_shareable_trips_match_within_300_seconds_and_metres_excluding_duplicates(
    answer,
):
    trips = [
        make_ride(make_timestamp("01:55")),
        make_ride(make_timestamp("02:00"), 600, east_of(HERE, 299), east_of(AWAY, 299)),
    ]
    trips += [make_ride(make_timestamp("02:05:01"))] * 2 + [
        make_ride(make_timestamp("01:54"), 600, HERE, east_of(AWAY, 301))
    ]
    assert answer("shareable_trips", taxi_trips=trips) == [
        (make_timestamp("01:00"), 2, 1),
        (make_timestamp("02:00"), 2, 1),
    ]


def test_peak_window_can_span_midnight_and_has_exclusive_end(answer):
    trips = make_arrivals("23:55", "23:55") + make_arrivals("00:04:59", "00:05", day=8)
    assert answer(
        "zone_peak_ten_minutes", taxi_trips=trips, zones=make_single_zone()
    ) == [
        (1, SUNDAY, make_timestamp("23:55"), 3, 2),
        (1, date(2021, 11, 8), make_timestamp("00:04:59", 8), 2, 2),
    ]


def test_growth_accumulates_across_empty_hours_and_resets_after_alarm(answer):
    trips = make_arrivals("01:00", day=1) * 4 + make_arrivals("01:00", day=8) * 12
    trips += make_arrivals("03:00", day=8) * 6 + make_arrivals("04:00", day=8) * 10
    assert answer(
        "zone_sustained_growth", taxi_trips=trips, zones=make_single_zone()
    ) == [(1, make_timestamp("03:00", 8), make_timestamp("01:00", 8), 10.0)]


def test_baseline_is_seven_day_median_including_empty_days(answer):
    counts = {1: 5, 2: 6, 3: 7, 4: 30, 8: 10, 9: 11}
    trips = [
        make_trip(make_timestamp("09:00", day), HERE)
        for day, count in counts.items()
        for _ in range(count)
    ]
    assert answer(
        "seasonal_arrival_anomalies", taxi_trips=trips, zones=make_single_zone()
    ) == [(1, make_timestamp("09:00", 8), 10, 5, 30)]


def test_ranking_breaks_ties_by_id_and_tracks_previous_rank_outside_top_five(answer):
    zones = [make_zone(zone_id, make_square(HERE)) for zone_id in range(1, 6)] + [
        make_zone(6, make_square(THERE))
    ]
    trips = make_arrivals("01:00") + make_arrivals(
        "01:30", "02:00", "04:00", point=THERE
    )
    assert answer("top_zones_per_hour", taxi_trips=trips, zones=zones) == [
        *(
            (make_timestamp("01:00"), zone_id, zone_id, 1, None)
            for zone_id in range(1, 6)
        ),
        (make_timestamp("02:00"), 1, 6, 1, 6),
        (make_timestamp("04:00"), 1, 6, 1, None),
    ]


def test_hotspot_score_peaks_in_corner_cell_with_single_dropoff(answer):
    trips = make_arrivals("00:00", point=(-74.055, 40.605), day=1)
    first, second, *others = answer("grid_hotspot_scores", taxi_trips=trips)
    # With one drop-off in n cells, a neighbourhood of w cells containing it scores sqrt(n / w - 1).
    assert first == (
        1,
        -7406,
        4060,
        make_timestamp("00:00", 1),
        1,
        pytest.approx(math.sqrt(301_056 / 8 - 1)),
    )
    assert second == (
        2,
        -7406,
        4061,
        make_timestamp("00:00", 1),
        1,
        pytest.approx(math.sqrt(301_056 / 12 - 1)),
    )
    assert len(others) == 48


def test_late_trip_counts_only_in_open_sliding_windows(answer):
    trips = make_arrivals("02:40", point=AWAY) + make_arrivals(
        "01:05", "09:00", delivery_no=2
    )
    assert answer(
        "stream_sliding_arrivals", taxi_trips=trips, zones=make_single_zone("venue")
    ) == [
        (1, make_timestamp("00:50"), make_timestamp("01:50"), 1),
        (1, make_timestamp("01:00"), make_timestamp("02:00"), 1),
    ]


def test_hourly_peak_excludes_late_trips_in_closed_ten_minute_windows(answer):
    trips = make_arrivals("01:00", "01:40", "01:40", "05:10")
    trips += make_arrivals("01:09", "01:09", "01:10", "01:19", "06:00", delivery_no=2)
    assert answer(
        "stream_hourly_peaks", taxi_trips=trips, zones=make_single_zone()
    ) == [(1, make_timestamp("01:00"), 5, 2, make_timestamp("01:10"))]


def test_watermark_sweep_classifies_every_row_as_dropped_emitted_or_pending(answer):
    trips = make_arrivals("01:00", "02:10") + make_arrivals(
        "01:05", delivery_no=2, taxi_type="livery"
    )
    counts_if_closed = (1, 1, 1)
    counts_if_open = (0, 0, 3)
    assert answer("watermark_delay_sweep", taxi_trips=trips) == [
        (
            window_minutes,
            delay,
            *(counts_if_closed if delay <= max_closing_delay else counts_if_open),
        )
        for window_minutes, max_closing_delay in ((10, 60), (60, 10))
        for delay in (0, 10, 60, 240, 1440)
    ]


def test_spike_thresholds_are_inclusive_in_every_configuration(answer):
    trips = make_arrivals("01:00") * 5 + make_arrivals("01:05") * 10
    sweep = answer("spike_threshold_sweep", taxi_trips=trips, zones=make_single_zone())
    alerts = {row[:3]: row[3:] for row in sweep}
    assert len(alerts) == 36
    assert [alerts[5, 200, 5], alerts[5, 200, 10], alerts[5, 300, 10]] == [
        (2, 1),
        (1, 1),
        (0, 0),
    ]
    assert [alerts[10, 300, 10], alerts[60, 150, 50]] == [(1, 1), (0, 0)]


def test_field_profile_counts_missing_unparseable_and_parsed_values(answer):
    texts = [
        line(make_trip(make_timestamp("01:00"), passenger_count=count))
        for count in (-1, 6, "1.0", None)
    ]
    lines = [{"line_text": text} for text in (*texts, "yellow", "Yellow,1")]
    profile = answer("feed_field_profile", trip_lines=lines)
    assert len(profile) == 20
    assert profile[3] == ("yellow", 3, "dropoff_datetime", 1, 0, 4, None, None)
    assert profile[4] == ("yellow", 4, "passenger_count", 2, 1, 2, -1, 6)


def test_plausibility_audit_limits_are_inclusive(answer):
    month_later = make_timestamp("01:00") + timedelta(hours=720)
    trips = [
        make_ride(make_timestamp("01:00"), 21_600),
        make_trip(make_timestamp("01:00"), received_at=month_later),
    ]
    invalid_trips = [
        make_ride(make_timestamp("01:00"), 21_601),
        make_ride(make_timestamp("01:00"), 0),
        make_trip(None, (0.0, 0.0)),
    ]
    invalid_trips.append(make_trip(make_timestamp("00:59:59"), received_at=month_later))
    invalid_trips.append(
        make_trip(make_timestamp("01:00"), received_at=make_timestamp("00:59"))
    )
    trips += [record | {"vendor_id": None} for record in invalid_trips]
    assert answer("trip_plausibility_audit", taxi_trips=trips) == [
        ("1", 2, 0, 0, 0, 0, 2),
        (None, 5, 1, 2, 2, 1, 0),
    ]
