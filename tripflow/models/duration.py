"""Predict trip duration at pickup time."""

import math
from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.clock import HOUR, MINUTE, hour_of_day, is_weekend
from tripflow.functions.geometry import distance_m
from tripflow.functions.trips import dropoff_point, duration_seconds, pickup_point
from tripflow.models.linear import build_training_table, weighted_sum

PLAUSIBLE_SECONDS = (MINUTE, 3 * HOUR)
_TIME_SLOT_COUNT = 48
_BINS_PER_UNIT = 20


@dataclass(frozen=True)
class DurationModel:
    """Models log duration in seconds as a quadratic in log distance plus an hourly traffic term.

    Weekdays and weekends each have 24 hourly terms. The untrained model predicts three minutes
    plus three minutes per kilometre.
    """

    distance_weights: tuple[float, ...] = (1.0, 0.0)
    slot_terms: tuple[float, ...] = (math.log(3 * MINUTE),) * _TIME_SLOT_COUNT

    @classmethod
    def fit(cls, trips: DataFrame) -> "DurationModel":
        """Fit the model in one pass. Trips must have both endpoints and a positive duration."""
        distance_features = _distance_features()
        binned_df = (
            trips.withColumns(
                {
                    "slot": _time_slot(),
                    "band": F.floor(distance_features[0] * _BINS_PER_UNIT),
                }
            )
            .groupBy("slot", "band")
            .agg(
                F.array(*map(F.avg, distance_features)).alias("curve"),
                F.avg(F.log(duration_seconds())).alias("label"),
                F.count("*").alias("weight"),
            )
        )
        slots = F.sequence(F.lit(0), F.lit(_TIME_SLOT_COUNT - 1))
        one_hot = F.transform(
            slots, lambda slot: (slot == F.col("slot")).cast("double")
        )
        training_df = build_training_table(binned_df, F.concat("curve", one_hot))
        if training_df is None:
            return cls()
        model = LinearRegression(
            weightCol="weight", solver="normal", regParam=1e-4
        ).fit(training_df)
        weights = model.coefficients.toArray()
        slot_terms = weights[len(distance_features) :] + model.intercept
        return cls(
            tuple(weights[: len(distance_features)].tolist()),
            tuple(slot_terms.tolist()),
        )

    def predicted_seconds(self) -> Column:
        """Predict the duration using only the pickup time and the pickup and dropoff locations."""
        traffic_term = F.lit(list(self.slot_terms))[_time_slot()]
        seconds = F.exp(
            weighted_sum(_distance_features(), self.distance_weights) + traffic_term
        )
        min_seconds, max_seconds = map(F.lit, PLAUSIBLE_SECONDS)
        return F.least(F.greatest(seconds, min_seconds), max_seconds).alias(
            "predicted_seconds"
        )


def _distance_features() -> list[Column]:
    log_km = F.log1p(distance_m(pickup_point(), dropoff_point()) / 1000)
    return [log_km, log_km**2]


def _time_slot() -> Column:
    return hour_of_day("pickup_datetime") + 24 * is_weekend("pickup_datetime").cast(
        "int"
    )
