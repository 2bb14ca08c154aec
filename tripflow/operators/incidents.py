"""Merge spikes caused by the same trips in nested and overlapping zones into incidents."""

import sys
from collections import Counter
from itertools import combinations

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.clock import window_start
from tripflow.functions.trips import EVENT_TIME, dropoff_point
from tripflow.operators.records import filter_timed_trips
from tripflow.operators.spikes import DOUBLING_RULE, SpikeRule, with_previous_count
from tripflow.operators.zones import index_zones
from tripflow.storage.workspace import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_INCIDENT_SCHEMA = (
    "window_start timestamp, lead_zone_id long, zone_ids array<long>, trip_count long"
)


def group_spikes_into_incidents(
    trips: DataFrame,
    zones: DataFrame,
    rule: SpikeRule = DOUBLING_RULE,
    min_overlap: float = 0.5,
) -> DataFrame:
    """Group each window's spikes, linking pairs that share at least ``min_overlap`` of their trips.

    The fraction must hold for both spikes. Each incident is one row, led by the zone that grew
    most, and counts each trip once. Trips are scanned once and pre-aggregated by their set of
    drop-off zones, so a window's task gets at most one count per region of the zone overlay.
    """
    start = window_start(EVENT_TIME, rule.width).alias("window_start")
    matches = index_zones(zones).gather(
        filter_timed_trips(trips), dropoff_point(), start
    )
    by_region = matches.groupBy(
        "window_start", F.sort_array("fences.zone_id").alias("piece")
    ).count()
    zone_regions = materialize(by_region).withColumn("zone_id", F.explode("piece"))
    counts = zone_regions.groupBy("zone_id", "window_start").agg(
        F.sum("count").alias("current_count")
    )
    spikes = with_previous_count(counts, ["zone_id"], rule.width).filter(rule.fires())

    def merge_window(table: pa.Table) -> pa.Table:
        return _merge_spikes(table, min_overlap)

    spike_regions = zone_regions.join(spikes, ["zone_id", "window_start"])
    incidents = spike_regions.groupBy("window_start").applyInArrow(
        merge_window, _INCIDENT_SCHEMA
    )
    return incidents.select(
        "window_start",
        "lead_zone_id",
        F.size("zone_ids").alias("zone_count"),
        F.array_join(F.col("zone_ids").cast("array<string>"), ",").alias("zone_ids"),
        "trip_count",
    )


def _merge_spikes(table: pa.Table, min_overlap: float) -> pa.Table:
    """Build one window's incidents from one row per spike and overlay region in its zone."""
    spikes, region_counts = {}, {}
    for row in table.drop_columns(["window_start", "window_end"]).to_pylist():
        spikes[row["zone_id"]], region_counts[tuple(row["piece"])] = row, row["count"]
    overlaps = Counter()
    for region, count in region_counts.items():
        overlaps.update(
            dict.fromkeys(combinations(filter(spikes.__contains__, region), 2), count)
        )

    incident_by_zone = {zone_id: frozenset([zone_id]) for zone_id in spikes}
    for pair, count in overlaps.items():
        if all(
            count >= min_overlap * spikes[zone_id]["current_count"] for zone_id in pair
        ):
            merged = incident_by_zone[pair[0]] | incident_by_zone[pair[1]]
            incident_by_zone.update(dict.fromkeys(merged, merged))
    trip_counts = Counter()
    for region, count in region_counts.items():
        trip_counts.update(
            {
                incident_by_zone[zone_id]: count
                for zone_id in region
                if zone_id in spikes
            }
        )

    def get_growth(zone_id: int) -> int:
        return spikes[zone_id]["current_count"] - spikes[zone_id]["previous_count"]

    zone_groups = list(map(sorted, trip_counts))
    return pa.table(
        {
            "window_start": table["window_start"][: len(zone_groups)].cast(
                pa.timestamp("us", "UTC")
            ),
            "lead_zone_id": [max(zone_ids, key=get_growth) for zone_ids in zone_groups],
            "zone_ids": zone_groups,
            "trip_count": list(trip_counts.values()),
        }
    )
