"""Tests for batch and streaming spike detection using the doubling rule."""

from datetime import timedelta

import pytest

from tests.made_up import (
    AT_GOLDMAN,
    make_timestamp,
    create_df,
    rows,
    make_square,
    make_trip,
    make_zone,
)
from tripflow.operators.false_alarms import (
    find_spikes_changed_by_duplicates,
    with_feed_coverage,
)
from tripflow.operators.sites import site_alerts, site_arrivals
from tripflow.operators.spikes import (
    DOUBLING_RULE,
    PAIR_COLUMNS,
    SpikeRule,
    running_window_pairs,
)
from tripflow.operators.surges import surge_durations, zone_alerts, zone_window_pairs
from tripflow.sources.sites import OFFICES

# Arrivals per window: zero to ten, one short of double, exactly double, a decrease, doubled but
# under ten, doubled from under ten, an empty window, ten after the empty window, and no change.
SERIES = [10, 19, 38, 4, 9, 18, 0, 10, 10]
SPIKES = [
    (make_timestamp("00:10"), 0, 10),
    (make_timestamp("00:30"), 19, 38),
    (make_timestamp("01:00"), 9, 18),
    (make_timestamp("01:20"), 0, 10),
]


def create_trips_from_counts(spark, counts: list[int]):
    window_starts = [
        make_timestamp("00:00") + timedelta(minutes=10 * window)
        for window in range(len(counts))
    ]
    dropoff_times = [
        start for start, count in zip(window_starts, counts) for _ in range(count)
    ]
    return create_df(
        spark, "taxi_trips", [make_trip(time, AT_GOLDMAN) for time in dropoff_times]
    )


@pytest.fixture
def zones(spark):
    return create_df(spark, "zones", [make_zone(5, make_square(AT_GOLDMAN))])


def test_thresholds_are_inclusive_and_empty_window_counts_as_zero(spark, zones):
    alerts = zone_alerts(create_trips_from_counts(spark, SERIES), zones)
    assert rows(alerts, "window_end", "previous_count", "current_count") == SPIKES


def test_streaming_window_pairs_match_batch(spark, zones):
    trips = create_trips_from_counts(spark, SERIES)
    streaming_pairs = running_window_pairs(
        site_arrivals(trips, OFFICES), ["zone"], DOUBLING_RULE.width
    )
    batch_pairs = zone_window_pairs(trips, zones, DOUBLING_RULE.width)
    assert rows(streaming_pairs, *PAIR_COLUMNS) == rows(batch_pairs, *PAIR_COLUMNS)


def test_alert_message_includes_location_and_window_end(spark, zones):
    trips = create_trips_from_counts(spark, [4, 1200])
    pairs = running_window_pairs(
        site_arrivals(trips, OFFICES), ["zone"], DOUBLING_RULE.width
    )
    template = (
        "The number of arrivals to {} has doubled from 4 to 1200 at 2021-11-07 00:20:00"
    )
    alerts = site_alerts(pairs, OFFICES, DOUBLING_RULE)
    assert rows(alerts, "message") == [(template.format("Goldman Sachs"),)]
    assert rows(zone_alerts(trips, zones), "message") == [(template.format(5),)]


def test_spike_rule_is_configurable(spark, zones):
    alerts = zone_alerts(
        create_trips_from_counts(spark, SERIES),
        zones,
        SpikeRule(1200, factor=1.4, min_count=30),
    )
    assert rows(alerts, "window_end", "previous_count", "current_count") == [
        (make_timestamp("00:40"), 29, 42)
    ]


def test_spike_within_surge_has_its_own_baseline(spark, zones):
    pairs = zone_window_pairs(
        create_trips_from_counts(spark, [6, 12, 30, 24, 23, 11, 20]),
        zones,
        DOUBLING_RULE.width,
    )
    assert rows(surge_durations(pairs)) == [
        (5, make_timestamp("00:10"), 6, make_timestamp("00:50"), 30, 89),
        (5, make_timestamp("00:20"), 12, make_timestamp("00:40"), 30, 54),
    ]


def test_alert_after_feed_gap_is_flagged_as_suspect(spark, zones):
    alerts = zone_alerts(create_trips_from_counts(spark, [8, 16, 0, 4, 20]), zones)
    feed_minutes = [
        (make_timestamp("00:00") + timedelta(minutes=n),)
        for n in [*range(20), *range(38, 50)]
    ]
    coverage_df = with_feed_coverage(
        alerts, spark.createDataFrame(feed_minutes, "minute timestamp")
    )
    assert rows(
        coverage_df, "window_start", "previous_minutes", "current_minutes", "is_suspect"
    ) == [
        (make_timestamp("00:10"), 10, 10, False),
        (make_timestamp("00:40"), 2, 10, True),
    ]


def test_duplicates_can_cause_false_spike_and_mask_the_next(spark, zones):
    duplicate_trips = [make_trip(make_timestamp("00:05"), AT_GOLDMAN)] * 10
    distinct_trips = [
        make_trip(make_timestamp("00:15"), AT_GOLDMAN, passenger_count=n)
        for n in range(12)
    ]
    assert rows(
        find_spikes_changed_by_duplicates(
            create_df(spark, "taxi_trips", duplicate_trips + distinct_trips), zones
        )
    ) == [
        (5, make_timestamp("00:00"), "invented", 0, 10, 0, 1),
        (5, make_timestamp("00:10"), "hidden", 10, 12, 1, 12),
    ]
