"""The individual steps of the office monitoring pipeline, as batch queries over stored tables."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.functions.clock import HOUR
from tripflow.functions.trips import EVENT_TIME
from tripflow.operators import sites, windows
from tripflow.operators.records import (
    DROPOFF_COLUMNS,
    parse_dropoffs,
    filter_fleet_trips,
    filter_timed_trips,
)
from tripflow.operators.spikes import DOUBLING_RULE, running_window_pairs
from tripflow.sources.feed import POINT_FIELD_COUNT, split_lines
from tripflow.sources.sites import OFFICES
from tripflow.sources.tables import read_lines, read_trips


def filter_trip_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drop-offs whose taxi type exactly matches a known fleet."""
    return filter_fleet_trips(read_trips(spark, data_dir)).select(
        "trip_id", *DROPOFF_COLUMNS
    )


def zone_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each fleet trip ends at each office building."""
    flagged_trips = sites.with_site_flags(filter_trip_type(spark, data_dir), OFFICES)
    return flagged_trips.drop(*DROPOFF_COLUMNS)


def any_zone_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drop-off at either office building once."""
    return filter_trip_type(spark, data_dir).filter(sites.ends_at_any_site(OFFICES))


def tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each fleet trip to a ten-minute tumbling window by drop-off time."""
    trips = filter_timed_trips(read_trips(spark, data_dir))
    windowed_trips = trips.select(
        "trip_id", EVENT_TIME, windows.time_window(DOUBLING_RULE.width)
    )
    return windows.flatten_window(windowed_trips)


def window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records of any taxi type per drop-off hour, sorted by window."""
    counts = windows.window_count(read_trips(spark, data_dir), HOUR)
    return windows.sort_by_window(windows.flatten_window(counts))


def window_conditional_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals per office building for every ten-minute window in which any trip ends."""
    return sites.site_trend(
        filter_timed_trips(read_trips(spark, data_dir)), OFFICES, DOUBLING_RULE.width
    )


def spike_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the windows in the archived feed where an office building's arrivals doubled."""
    dropoffs = parse_dropoffs(
        split_lines(read_lines(spark, data_dir), POINT_FIELD_COUNT)
    )
    pairs = running_window_pairs(
        sites.site_arrivals(dropoffs, OFFICES), ["zone"], DOUBLING_RULE.width
    )
    return pairs.filter(DOUBLING_RULE.fires())
