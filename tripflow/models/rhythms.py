"""Cluster zones by their distribution of arrivals over the hours of the day."""

import math
import warnings
from collections.abc import Iterator

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.clock import hour_of_day
from tripflow.functions.trips import EVENT_TIME
from tripflow.storage.workspace import materialize

_RANDOM_STARTS = 8
# Ratios of within-cluster to total variance: the early-stopping target and the warning threshold.
_GOOD_COST_RATIO = 0.8
MAX_COST_RATIO = 0.9


def build_daily_profiles(arrivals: DataFrame, min_arrivals: int) -> DataFrame:
    """Return the count, peak hour and 24 hourly shares for zones with at least ``min_arrivals``."""
    by_hour = F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias(
        "by_hour"
    )
    profile = F.transform(
        F.sequence(F.lit(0), F.lit(23)),
        lambda hour: F.coalesce(F.col("by_hour")[hour], F.lit(0))
        / F.col("arrival_count"),
    )
    peak_hour = (F.array_position("profile", F.array_max("profile")) - 1).cast("int")
    return (
        arrivals.groupBy("zone_id", hour_of_day(EVENT_TIME).alias("hour"))
        .count()
        .groupBy("zone_id")
        .agg(F.sum("count").alias("arrival_count"), by_hour)
        .filter(F.col("arrival_count") >= min_arrivals)
        .withColumn("profile", profile)
        .select("zone_id", "arrival_count", peak_hour.alias("peak_hour"), "profile")
    )


def cluster_profiles(profiles: DataFrame, group_count: int) -> DataFrame:
    """Replace ``profile`` with ``group_zone_id``, the lowest zone ID in its k-means cluster.

    If there are at most ``group_count`` distinct profiles, each forms its own cluster.
    """
    profiles = materialize(profiles.sortWithinPartitions("zone_id"))
    if profiles.select("profile").distinct().count() <= group_count:
        clustered = profiles.withColumn("group", F.col("profile"))
    else:
        clustered = _fit_k_means(
            profiles.withColumn("features", array_to_vector("profile")), group_count
        )
    labels = clustered.groupBy("group").agg(F.min("zone_id").alias("group_zone_id"))
    return clustered.join(labels, "group").select(
        *profiles.drop("profile").columns, "group_zone_id"
    )


def _fit_k_means(points: DataFrame, group_count: int) -> DataFrame:
    """Run k-means to convergence, restarting with a new initialization while the fit is poor.

    Random initialization can waste clusters on a few outliers or leave one empty. If every restart
    does, fall back to farthest-first initialization. If no clustering meets ``MAX_COST_RATIO``,
    warn and return the best one found.
    """
    variance_agg = Summarizer.variance(F.col("features"))
    count, variance = points.agg(F.count("*"), variance_agg).first()
    total_cost = (count - 1) * variance.toArray().sum()
    best_cost, best_fit = math.inf, None
    for cost, clustered in _generate_candidate_fits(points, group_count):
        if cost < best_cost:
            best_cost, best_fit = cost, clustered
        if cost <= _GOOD_COST_RATIO * total_cost:
            break
    if best_cost > MAX_COST_RATIO * total_cost:
        cost_ratio = best_cost / total_cost
        warnings.warn(
            f"the groups leave {cost_ratio:.0%} of the variance", stacklevel=3
        )
    return best_fit


def _generate_candidate_fits(
    points: DataFrame, group_count: int
) -> Iterator[tuple[float, DataFrame]]:
    """Yield (sum of squared distances, assignments) for converged fits with no empty cluster."""
    for seed in range(_RANDOM_STARTS):
        k_means = KMeans(
            k=group_count, seed=seed, tol=0.0, maxIter=1000, predictionCol="group"
        )
        model = k_means.fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == group_count:
            yield model.summary.trainingCost, model.transform(points)
    yield _fit_farthest_first(points, group_count)


def _fit_farthest_first(points: DataFrame, group_count: int) -> tuple[float, DataFrame]:
    """Run Lloyd's algorithm, seeding missing clusters at the profile farthest from all centres."""
    centres, cost = [points.orderBy("zone_id").first().profile], math.inf
    while True:
        costs = F.array(*(_squared_distance(centre) for centre in centres))
        nearest = {
            "cost": F.array_min(costs),
            "group": F.array_position(costs, F.array_min(costs)),
        }
        clustered = points.withColumns(nearest)
        if len(centres) < group_count:
            centres.append(clustered.orderBy(F.desc("cost"), "zone_id").first().profile)
            continue
        stats = clustered.groupBy("group").agg(
            Summarizer.mean(F.col("features")), F.sum("cost")
        )
        _, means, cluster_costs = zip(*sorted(stats.collect()))
        if len(means) == group_count and sum(cluster_costs) >= cost:
            return cost, clustered
        centres, cost = [mean.toArray().tolist() for mean in means], sum(cluster_costs)


def _squared_distance(centre: list[float]) -> Column:
    squared_diffs = F.zip_with("profile", F.lit(centre), lambda x, y: (x - y) ** 2)
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
