"""Machine learning queries: forecasting, anomaly detection, clustering and geofence refinement."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.clock import HOUR, timestamp_literal
from tripflow.functions.trips import (
    EVENT_TIME,
    dropoff_point,
    duration_seconds,
    pickup_point,
)
from tripflow.models import anomalies
from tripflow.models.destination import (
    CONTEXT_COLUMNS,
    predict_destinations,
    with_pickup_context,
)
from tripflow.models.duration import PLAUSIBLE_SECONDS, DurationModel
from tripflow.models.forecast import forecast_arrivals
from tripflow.models.outlines import compare_outlines, learn_outlines
from tripflow.models.rhythms import build_daily_profiles, cluster_profiles
from tripflow.models.spike_risk import predict_spike_probabilities
from tripflow.models.stands import place_stands
from tripflow.operators.records import filter_fleet_trips, filter_routed_trips
from tripflow.operators.series import dense_series
from tripflow.operators.spikes import DOUBLING_RULE
from tripflow.operators.zones import arrival_counts, index_zones, zone_arrivals
from tripflow.plans.study import (
    CITY_BOUNDS,
    STUDY_PERIOD,
    HOLDOUT_PERIOD,
    TRAINING_PERIOD,
)
from tripflow.sources.tables import read_trips, read_zones
from tripflow.storage.workspace import materialize


def zone_arrival_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast hourly arrivals per district for the three-day holdout period."""
    districts = read_zones(spark, data_dir, "district")
    trips = read_trips(spark, data_dir).filter(STUDY_PERIOD.holds(EVENT_TIME))
    hourly_counts = materialize(arrival_counts(trips, districts, HOUR))
    forecast = forecast_arrivals(
        hourly_counts, districts, TRAINING_PERIOD, HOLDOUT_PERIOD
    )
    actual = F.coalesce("arrival_count", F.lit(0)).alias("actual_count")
    join_keys = ["zone_id", "window_start"]
    return forecast.join(hourly_counts, join_keys, "left").select(
        *join_keys, actual, "predicted_count"
    )


def spike_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the spike probability per venue and ten-minute window for the last three days."""
    venues = read_zones(spark, data_dir, "venue")
    trips = read_trips(spark, data_dir).filter(STUDY_PERIOD.holds(EVENT_TIME))
    counts = arrival_counts(trips, venues, DOUBLING_RULE.width)
    series = dense_series(counts, venues, STUDY_PERIOD, DOUBLING_RULE.width)
    return predict_spike_probabilities(series, TRAINING_PERIOD.end)


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual duration and pickup-time prediction for each holdout trip in the city."""
    trips = filter_fleet_trips(read_trips(spark, data_dir)).filter(
        CITY_BOUNDS.holds(pickup_point())
        & CITY_BOUNDS.holds(dropoff_point())
        & duration_seconds().between(*PLAUSIBLE_SECONDS)
    )
    training, holdout = _train_test_split(trips)
    predicted = DurationModel.fit(training).predicted_seconds()
    return holdout.select(
        "trip_id", duration_seconds().alias("actual_seconds"), predicted
    )


def destination_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout trip's destination district and the top three pickup-time predictions."""
    districts = read_zones(spark, data_dir, "district")
    trips = filter_routed_trips(read_trips(spark, data_dir)).filter(
        duration_seconds().isNotNull()
    )
    labelled = index_zones(districts).lowest(
        trips, dropoff_point(), "zone_id", "actual_zone_id"
    )
    features = with_pickup_context(labelled.filter("actual_zone_id IS NOT NULL"))
    training, holdout = _train_test_split(
        features.select("trip_id", "actual_zone_id", EVENT_TIME, *CONTEXT_COLUMNS)
    )
    ranks = ("first", "second", "third")
    predictions = predict_destinations(
        training, materialize(holdout), districts, top=len(ranks)
    )
    rank_columns = (
        F.get("likeliest", i).alias(f"{rank}_zone_id") for i, rank in enumerate(ranks)
    )
    return predictions.select("trip_id", "actual_zone_id", *rank_columns)


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by daily profile, such as office, residential or nightlife."""
    arrivals = zone_arrivals(read_trips(spark, data_dir), read_zones(spark, data_dir))
    return cluster_profiles(
        build_daily_profiles(arrivals, min_arrivals=20), group_count=4
    )


def taxi_stand_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 20 taxi stand locations close to the city's drop-offs."""
    return place_stands(read_trips(spark, data_dir), CITY_BOUNDS, columns=5, rows=4)


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each trip for anomalous combinations of route, distance, duration and charges."""
    signals = anomalies.with_signals(filter_fleet_trips(read_trips(spark, data_dir)))
    return anomalies.score_anomalies(signals, anomalies.fit_baselines(signals))


def learned_zone_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn each building's geofence from observed taxi stops and evaluate it on holdout data."""
    training, holdout = _train_test_split(read_trips(spark, data_dir))
    outlines = learn_outlines(training, read_zones(spark, data_dir, "building"))
    return compare_outlines(holdout, outlines)


def _train_test_split(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_training = F.col(EVENT_TIME) < timestamp_literal(TRAINING_PERIOD.end)
    return trips.filter(is_training), trips.filter(~is_training)
