"""Spatial joins and aggregations of trip drop-offs against static zones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.clock import window_start
from tripflow.functions.geometry import (
    Box,
    Edge,
    is_usable_ring,
    distance_to_edge_m,
    ring_area_m2,
    ring_edges,
)
from tripflow.functions.trips import EVENT_TIME, dropoff_point
from tripflow.operators.geofence import FenceIndex
from tripflow.operators.records import filter_fleet_trips, filter_timed_trips


def index_zones(zones: DataFrame, *columns: str) -> FenceIndex:
    """Build a spatial index whose matches include ``zone_id`` and the given ``columns``."""
    return FenceIndex.build(zones.select("zone_id", *columns, "ring"))


def zone_arrivals(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Join timestamped fleet trips to their drop-off zones, one row per trip and ``zone_id``."""
    return index_zones(zones).match(filter_timed_trips(trips), dropoff_point())


def arrival_counts(
    trips: DataFrame, zones: DataFrame, width: int, name: str = "arrival_count"
) -> DataFrame:
    """Count arrivals per ``zone_id`` and ``window_start``. Empty windows are omitted."""
    start = window_start(EVENT_TIME, width).alias("window_start")
    return (
        zone_arrivals(trips, zones)
        .groupBy("zone_id", start)
        .agg(F.count("*").alias(name))
    )


def tag_trips_with_zones(
    trips: DataFrame, zones: DataFrame, area_tolerance: float = 0.001
) -> DataFrame:
    """Tag each fleet trip with all of its drop-off zones and the smallest one by area.

    Areas within a relative ``area_tolerance`` of the minimum are tied; ties go to the lowest ID.
    """
    index = index_zones(zones.withColumn("area", ring_area_m2(F.col("ring"))), "area")
    matches = index.gather(filter_fleet_trips(trips), dropoff_point(), "trip_id")
    tagged = matches.withColumn("hits", F.sort_array("fences"))
    area_threshold = F.array_min("hits.area") * (1 + area_tolerance)
    smallest_zone = F.get(F.filter("hits", lambda zone: zone.area <= area_threshold), 0)
    return tagged.select(
        "trip_id",
        F.size("hits").alias("zone_count"),
        F.array_join(F.col("hits.zone_id").cast("array<string>"), ",").alias(
            "zone_ids"
        ),
        smallest_zone.zone_id.alias("smallest_zone_id"),
    )


def arrivals_by_kind(trips: DataFrame, zones: DataFrame, width: int) -> DataFrame:
    """Return the trip count, zone match count and share of trips per zone kind and window.

    Trips are scanned once and pre-aggregated by window and matched zone kinds.
    """
    index = FenceIndex.build(
        zones.filter(F.isnotnull("zone_kind")).select("zone_kind", "ring")
    )
    start = window_start(EVENT_TIME, width).alias("window_start")
    matches = index.gather(filter_timed_trips(trips), dropoff_point(), start)
    kind_match_count = F.size(
        F.filter("kinds", lambda kind: kind == F.col("zone_kind"))
    )
    return (
        matches.groupBy("window_start", F.col("fences.zone_kind").alias("kinds"))
        .count()
        .withColumn("total", F.sum("count").over(Window.partitionBy("window_start")))
        .withColumn("zone_kind", F.explode(F.array_distinct("kinds")))
        .groupBy("zone_kind", "window_start")
        .agg(
            F.sum("count").alias("trip_count"),
            F.sum(F.col("count") * kind_match_count).alias("hit_count"),
            (F.sum("count") / F.max("total")).alias("trip_share"),
        )
    )


def count_near_misses(trips: DataFrame, zones: DataFrame, margin_m: float) -> DataFrame:
    """Count drop-offs inside each usable zone, and those outside within ``margin_m`` of an edge.

    Each edge is indexed by its buffered bounding box, so only nearby edges need a distance check.
    """
    outlines = zones.filter(is_usable_ring(F.col("ring"))).select("zone_id", "ring")
    x1, y1, x2, y2 = edge = Edge(*map(F.col, Edge._fields))
    edge_box = Box(
        F.least(x1, x2), F.least(y1, y2), F.greatest(x1, x2), F.greatest(y1, y2)
    )
    edge_fences = outlines.select(
        "zone_id", F.inline(ring_edges(F.col("ring")))
    ).withColumn("ring", edge_box.widened(margin_m + 1).ring)
    index = FenceIndex.build(
        edge_fences.unionByName(outlines, allowMissingColumns=True)
    )

    point, is_outline = dropoff_point(), x1.isNull()
    dropoffs = filter_fleet_trips(trips).select("trip_id", *point)
    is_near = distance_to_edge_m(edge, point) <= margin_m
    matches = index.match(dropoffs, point, where=is_outline | is_near)
    matches = matches.select(*dropoffs.columns, "zone_id", is_outline.alias("inside"))
    # Exclude points inside a zone from its near misses, and count points near several edges once.
    matches = index.unmatched(
        matches, point, on=["zone_id"], where=is_outline & ~F.col("inside")
    )
    counts = matches.groupBy("zone_id").agg(
        F.count_if("inside").alias("inside_count"),
        F.count_distinct(F.when(~F.col("inside"), F.col("trip_id"))).alias(
            "near_count"
        ),
    )
    return outlines.select("zone_id").join(counts, "zone_id", "left").fillna(0)
