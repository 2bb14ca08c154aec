"""Origin-destination queries: trip volumes, revenue, travel and wait times, and graph analysis."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import activity, summaries
from tripflow.operators.communities import detect_communities
from tripflow.operators.network import compute_pagerank, compute_shortest_travel_times
from tripflow.operators.sharing import count_shareable_rides
from tripflow.operators.zones import zone_arrivals
from tripflow.plans.study import DESTINATION_KINDS, OFFICE_ENTRANCE
from tripflow.sources.tables import read_trips, read_zones
from tripflow.storage.dated_table import DatePartitionedTable
from tripflow.storage.workspace import make_unique_dir_path

_NETWORK_CELLS_PER_DEGREE = 200


def zone_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and median duration for each origin-destination pair of districts."""
    districts = read_zones(spark, data_dir, "district")
    return summaries.flow_matrix(read_trips(spark, data_dir), districts)


def trip_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up arrivals, passengers and revenue by borough, day and fleet, with subtotals."""
    return summaries.revenue_rollup(_read_zone_arrivals(spark, data_dir, "borough"))


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly arrivals, departures and net flow for buildings, venues and terminals."""
    zones = read_zones(spark, data_dir, *DESTINATION_KINDS)
    return activity.net_flow(activity.zone_visits(read_trips(spark, data_dir), zones))


def zone_next_pickup_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each terminal drop-off, return the next pickup at that terminal and the wait time."""
    terminals = read_zones(spark, data_dir, "terminal")
    return activity.next_departures(
        activity.zone_visits(read_trips(spark, data_dir), terminals)
    )


def trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active trips per fleet at each minute."""
    return activity.count_active_trips(read_trips(spark, data_dir))


def shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips per hour that could have been pooled with another on a similar route."""
    return count_shareable_rides(read_trips(spark, data_dir))


def approx_distinct_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct origins per destination district, daily and overall."""
    sketches = summaries.build_origin_sketches(
        _read_zone_arrivals(spark, data_dir, "district"), 1000
    )
    table = DatePartitionedTable(
        spark, make_unique_dir_path(spark, "origin-sketches"), sketches.schema
    )
    table.replace_dates(sketches.hint("rebalance", "dropoff_date"))
    return summaries.estimate_distinct_origins(table.read())


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trip duration quantiles by destination district and hour of day."""
    return summaries.duration_quantiles(
        _read_zone_arrivals(spark, data_dir, "district")
    )


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cell-to-cell routes that each account for at least 1 in 500 trips."""
    trips = read_trips(spark, data_dir)
    return summaries.find_frequent_routes(trips, cells_per_degree=100, one_in=500)


def cell_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each grid cell's PageRank in the trip graph to show where taxis accumulate."""
    return compute_pagerank(read_trips(spark, data_dir), _NETWORK_CELLS_PER_DEGREE)


def travel_time_to_building(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time from each cell to an office building in the trip graph."""
    return compute_shortest_travel_times(
        read_trips(spark, data_dir), OFFICE_ENTRANCE, _NETWORK_CELLS_PER_DEGREE
    )


def flow_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group grid cells into service areas so that most trips start and end in the same area."""
    return detect_communities(read_trips(spark, data_dir), _NETWORK_CELLS_PER_DEGREE)


def _read_zone_arrivals(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return zone_arrivals(read_trips(spark, data_dir), read_zones(spark, data_dir, kind))
