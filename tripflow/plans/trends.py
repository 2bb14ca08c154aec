"""Time series queries on zone arrivals: spikes, anomalies and trends."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.clock import DAY, HOUR, WEEK, Period, timestamp_literal
from tripflow.functions.trips import EVENT_TIME
from tripflow.operators import activity, incidents, series, surges
from tripflow.operators.correlation import lead_lag_correlations
from tripflow.operators.spikes import DOUBLING_RULE
from tripflow.operators.zones import arrival_counts, zone_arrivals
from tripflow.plans.study import DESTINATION_KINDS, STUDY_PERIOD, SECOND_WEEK
from tripflow.sources.tables import read_trips, read_zones


def previous_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten-minute arrival counts per zone, each with the previous window's count."""
    trips = read_trips(spark, data_dir)
    zones = read_zones(spark, data_dir)
    return surges.zone_window_pairs(trips, zones, DOUBLING_RULE.width)


def all_zone_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute doubling alerts for all zones from historical trips."""
    return surges.zone_alerts(read_trips(spark, data_dir), read_zones(spark, data_dir))


def grid_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect doublings per grid cell and measure how much of each is outside destination zones."""
    geofences = read_zones(spark, data_dir, *DESTINATION_KINDS)
    return surges.cell_spikes(
        read_trips(spark, data_dir), geofences, cells_per_degree=500
    )


def spike_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts the detector would raise for each of 36 parameter combinations."""
    return surges.sweep_thresholds(
        read_trips(spark, data_dir),
        read_zones(spark, data_dir),
        window_minutes=(5, 10, 30, 60),
        factor_percents=(150, 200, 300),
        min_counts=(5, 10, 50),
    )


def spike_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three origin districts by trip count for each building or venue spike."""
    return surges.top_spike_origins(
        read_trips(spark, data_dir),
        zones=read_zones(spark, data_dir, "building", "venue"),
        origins=read_zones(spark, data_dir, "district"),
    )


def spike_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group spikes caused by the same arrivals in nested or overlapping zones into incidents."""
    return incidents.group_spikes_into_incidents(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def spike_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each spike's peak and how long it stays at or above twice its pre-spike baseline."""
    return surges.surge_durations(previous_window_count(spark, data_dir))


def seasonal_arrival_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours, from the second week on, when a zone doubles its baseline for that time of day."""
    history_start = timestamp_literal(SECOND_WEEK.start - timedelta(days=7))
    trips = read_trips(spark, data_dir).filter(F.col(EVENT_TIME) >= history_start)
    hourly_counts = arrival_counts(trips, read_zones(spark, data_dir), HOUR)
    return series.detect_seasonal_anomalies(
        hourly_counts, judged_from=SECOND_WEEK.start
    )


def zone_sustained_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gradual, sustained growth in a zone's second-week arrivals relative to its first."""
    zones = read_zones(spark, data_dir)
    hourly_counts = _hourly_counts(
        spark, data_dir, zones, SECOND_WEEK.with_history(WEEK)
    )
    return series.detect_sustained_growth(hourly_counts, zones, SECOND_WEEK)


def top_zones_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest buildings per hour, with their rank in the previous hour."""
    buildings = read_zones(spark, data_dir, "building")
    return series.top_zones(
        arrival_counts(read_trips(spark, data_dir), buildings, HOUR), top=5
    )


def zone_peak_ten_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest rolling ten-minute window per zone and day."""
    trips = read_trips(spark, data_dir)
    zones = read_zones(spark, data_dir)
    return activity.daily_peaks(zone_arrivals(trips, zones))


def zone_lead_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of districts whose arrivals are correlated at a one-hour lag."""
    districts = read_zones(spark, data_dir, "district")
    hourly_counts = _hourly_counts(spark, data_dir, districts, STUDY_PERIOD)
    return lead_lag_correlations(hourly_counts, STUDY_PERIOD, districts.count())


def zone_hourly_dense_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled hourly arrival counts per district, with a rolling 24-hour total."""
    districts = read_zones(spark, data_dir, "district")
    hourly_counts = _hourly_counts(
        spark, data_dir, districts, STUDY_PERIOD.with_history(DAY)
    )
    return series.with_rolling_24h_total(hourly_counts, districts, STUDY_PERIOD)


def _hourly_counts(
    spark: SparkSession, data_dir: str, zones: DataFrame, period: Period
) -> DataFrame:
    return arrival_counts(
        read_trips(spark, data_dir).filter(period.holds(EVENT_TIME)), zones, HOUR
    )
