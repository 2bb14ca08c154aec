"""Predict the probability of an arrival spike in each zone's next time window."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.clock import DAY, timestamp_literal
from tripflow.models.linear import build_training_table, weighted_sum
from tripflow.operators.spikes import DOUBLING_RULE, SpikeRule
from tripflow.storage.workspace import materialize

_FEATURE_COLUMNS = (
    "previous",
    "before_previous",
    "usual_count",
    "usual_spikes",
    "within_reach",
)


def predict_spike_probabilities(
    series: DataFrame, training_end: datetime, rule: SpikeRule = DOUBLING_RULE
) -> DataFrame:
    """Return ``is_spike`` and its predicted probability for each window from ``training_end`` on.

    ``series`` must have an ``arrival_count`` for every zone and window. The logistic regression
    features are the counts in the previous two windows, the zone's mean count and spike rate at
    that time of day in the training data, and the ratio of that mean to the current threshold.
    """
    count = F.col("arrival_count")
    is_training = F.col("window_start") < timestamp_literal(training_end)
    zone_window = Window.partitionBy("zone_id").orderBy("window_start")
    slot_window = Window.partitionBy(
        "zone_id", F.pmod(F.unix_seconds("window_start"), DAY)
    )

    def leave_one_out_mean(value: Column) -> Column:
        """Average training rows at this time of day, excluding this row to avoid label leakage."""
        training_value = F.when(is_training, value).otherwise(0)
        indicator = is_training.cast("int")
        total, days = (
            F.sum(term).over(slot_window) - term for term in (training_value, indicator)
        )
        return F.zeroifnull(F.try_divide(total, days))

    previous_count = F.col("previous")
    mean_count = F.col("usual_count")
    features = (
        series.withColumn("previous", F.lag(count, 1, 0).over(zone_window))
        .withColumn("before_previous", F.lag(count, 2, 0).over(zone_window))
        .withColumn("is_spike", count >= rule.threshold(previous_count))
        .withColumn("usual_count", leave_one_out_mean(count))
        .withColumn(
            "usual_spikes", 10 * leave_one_out_mean(F.col("is_spike").cast("int"))
        )
        .withColumn("within_reach", 10 * mean_count / rule.threshold(previous_count))
    )
    binned_columns = {
        name: F.rint(2 * F.log2(1 + F.col(name))) for name in _FEATURE_COLUMNS
    }
    dataset = materialize(features.withColumns(binned_columns))

    label = F.col("is_spike").cast("int").alias("label")
    groups = (
        dataset.filter(is_training)
        .groupBy(*_FEATURE_COLUMNS, label)
        .agg(F.count("*").alias("weight"))
    )
    training_table = build_training_table(groups, F.array(*_FEATURE_COLUMNS))
    log_odds = F.lit(0.0)
    if training_table is not None:
        model = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-4).fit(
            training_table
        )
        weights = model.coefficients.toArray()
        log_odds = model.intercept + weighted_sum(map(F.col, _FEATURE_COLUMNS), weights)
    probability = (1 / (1 + F.exp(-log_odds))).alias("spike_probability")
    return dataset.filter(~is_training).select(
        "zone_id", "window_start", "is_spike", probability
    )
