"""Forecast each zone's hourly arrivals from its daily seasonality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.clock import HOUR, Period, hour_of_day, is_weekend
from tripflow.operators.series import dense_series


def forecast_arrivals(
    hourly_counts: DataFrame,
    zones: DataFrame,
    training: Period,
    horizon: Period,
    prior_arrivals: float = 5,
) -> DataFrame:
    """Return ``predicted_count`` per zone and hour of ``horizon``, using only ``training`` data.

    The prior for each weekday or weekend hour is the citywide count for that slot multiplied by
    the zone's overall share of arrivals. The zone's observed count is smoothed towards this prior
    with a pseudo-count of ``prior_arrivals``, so high-volume zones follow their own profile and
    low-volume zones follow the citywide one.
    """
    observed = F.col("arrivals")
    slot_window = Window.partitionBy("hour_of_day", "is_weekend")
    slot_counts = (
        dense_series(hourly_counts, zones, training)
        .groupBy("zone_id", *_time_slot_columns())
        .agg(F.sum("arrival_count").alias("arrivals"), F.count("*").alias("days"))
        .withColumn(
            "zone_arrivals", F.sum(observed).over(Window.partitionBy("zone_id"))
        )
    )
    zone_share = F.zeroifnull(
        F.try_divide("zone_arrivals", F.sum("zone_arrivals").over(slot_window))
    )
    prior = F.col("guess")
    rate = (
        prior / F.col("days") * (observed + prior_arrivals) / (prior + prior_arrivals)
    )
    rates = (
        slot_counts.withColumn("guess", zone_share * F.sum(observed).over(slot_window))
        .groupBy("zone_id", "hour_of_day")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("is_weekend", rate))).alias(
                "rates"
            )
        )
    )
    # If the training period has no weekdays or no weekends, fall back to the other day type.
    rates_by_day_type = F.col("rates")
    weekend = F.col("is_weekend")
    predicted = F.coalesce(
        rates_by_day_type[weekend], rates_by_day_type[~weekend], F.lit(0.0)
    )
    return (
        zones.select("zone_id", horizon.each_window_start(HOUR))
        .select("*", *_time_slot_columns())
        .join(rates, ["zone_id", "hour_of_day"], "left")
        .select("zone_id", "window_start", predicted.alias("predicted_count"))
    )


def _time_slot_columns() -> list[Column]:
    return [
        hour_of_day("window_start").alias("hour_of_day"),
        is_weekend("window_start").alias("is_weekend"),
    ]
