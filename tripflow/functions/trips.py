"""Column expressions for typed trip records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions.clock import seconds_between
from tripflow.functions.geometry import Point
from tripflow.sources.layouts import FLEETS, RECORD_COLUMNS

EVENT_TIME = "dropoff_datetime"
DIGEST_COLUMNS = ("digest_high", "digest_low")


def is_fleet_trip(*fleets: str) -> Column:
    """Return whether ``taxi_type`` exactly matches one of ``fleets`` (default: any known fleet)."""
    return F.col("taxi_type").isin(*(fleets or FLEETS))


def pickup_point() -> Point:
    """Return the pick-up coordinates."""
    return Point(F.col("pickup_longitude"), F.col("pickup_latitude"))


def dropoff_point() -> Point:
    """Return the drop-off coordinates."""
    return Point(F.col("dropoff_longitude"), F.col("dropoff_latitude"))


def duration_seconds() -> Column:
    """Return the trip duration in whole seconds, or null if either timestamp is null."""
    return seconds_between("pickup_datetime", "dropoff_datetime")


def record_digest() -> list[Column]:
    """Return a 128-bit record hash for deduplication, split across ``DIGEST_COLUMNS``."""
    # xxhash64 skips nulls, so also hash a bitmask of the null columns.
    mask = sum(
        F.isnull(name).cast("long") * 2**i for i, name in enumerate(RECORD_COLUMNS)
    )
    return [
        F.xxhash64(F.lit(name), mask, *RECORD_COLUMNS).alias(name)
        for name in DIGEST_COLUMNS
    ]


def fleet_counts() -> list[Column]:
    """Return one ``<fleet>_count`` aggregate per fleet."""
    return [
        F.count_if(is_fleet_trip(fleet)).alias(f"{fleet}_count") for fleet in FLEETS
    ]
