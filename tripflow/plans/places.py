"""Spatial queries on drop-offs: geofence matches, nearest buildings, heatmaps and hotspots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.clock import HOUR
from tripflow.functions.trips import EVENT_TIME, dropoff_point
from tripflow.operators import events, summaries, zones
from tripflow.operators.hotspots import cluster_dense_cells, hotspot_scores
from tripflow.operators.nearest import find_nearest_zones
from tripflow.operators.quality import validate_rings
from tripflow.operators.records import filter_fleet_trips
from tripflow.plans.study import CITY_BOUNDS, STUDY_PERIOD
from tripflow.sources.tables import read_events, read_trips, read_zones


def geofence_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fleet trip to every zone that contains its drop-off point."""
    zone_index = zones.index_zones(read_zones(spark, data_dir), "zone_kind")
    matches = zone_index.match(
        filter_fleet_trips(read_trips(spark, data_dir)), dropoff_point()
    )
    return matches.select("trip_id", "zone_id", EVENT_TIME, "zone_kind")


def trip_zone_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each trip with all its drop-off zones, if any, and the smallest of them."""
    return zones.tag_trips_with_zones(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def hourly_any_zone_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals per hour and zone kind, counting each trip once per kind."""
    return zones.arrivals_by_kind(
        read_trips(spark, data_dir), read_zones(spark, data_dir), HOUR
    )


def approx_zone_dropoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count drop-offs per zone in a single pass that shuffles only the counts."""
    trips = read_trips(spark, data_dir)
    geofences = read_zones(spark, data_dir)
    return summaries.zone_dropoff_counts(trips, geofences, "dropoff_estimate")


def zone_ring_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each permanent and temporary geofence, returning its error or, if valid, its area."""
    zone_rings = read_zones(spark, data_dir).select(F.lit("zone"), "zone_id", "ring")
    event_rings = read_events(spark, data_dir).select(
        F.lit("event"), "event_id", "ring"
    )
    geofences = zone_rings.union(event_rings.dropDuplicates(["event_id"]))
    return validate_rings(geofences.toDF("source", "fence_id", "ring"))


def event_zone_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals at each temporary event, during the event and in the preceding hour."""
    return events.event_attendance(
        read_trips(spark, data_dir), read_events(spark, data_dir)
    )


def event_zone_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of event geofences that overlap in space and time, double-counting arrivals."""
    return events.find_event_conflicts(read_events(spark, data_dir))


def zone_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count drop-offs inside each building and those up to 25 metres outside its boundary."""
    buildings = read_zones(spark, data_dir, "building")
    return zones.count_near_misses(read_trips(spark, data_dir), buildings, margin_m=25)


def nearest_building(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest building to each drop-off and the distance to its centre."""
    return find_nearest_zones(
        read_trips(spark, data_dir), read_zones(spark, data_dir, "building")
    )


def dropoff_heatmap_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count drop-offs per fleet and map tile at five zoom levels."""
    return summaries.heatmap_tiles(
        read_trips(spark, data_dir), zoom_levels=(4, 6, 8, 10, 12)
    )


def grid_hotspot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 drop-off hotspots by grid cell and hour, ranked by Getis-Ord score."""
    trips = read_trips(spark, data_dir)
    return hotspot_scores(
        trips, CITY_BOUNDS, STUDY_PERIOD, cells_per_degree=100, top=50
    )


def dropoff_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent grid cells with high drop-off density as candidates for new geofences."""
    return cluster_dense_cells(read_trips(spark, data_dir), cells_per_degree=1000)
