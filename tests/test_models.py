"""Tests for model accuracy on the holdout period and for data leakage."""

import shutil
from datetime import timedelta
from pathlib import Path
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import connect, select
from tests.made_up import (
    ELSEWHERE,
    make_timestamp,
    create_df,
    rows,
    make_square,
    make_trip,
    write_tables,
    make_zone,
)
from tripflow.models import rhythms
from tripflow.models.outlines import compare_outlines, learn_outlines
from tripflow.models.rhythms import cluster_profiles
from tripflow.models.stands import place_stands
from tripflow.operators.quality import validate_rings
from tripflow.plans import learning
from tripflow.plans.study import CITY_BOUNDS
from tripflow.sources.tables import read_trips, read_zones

HOLDOUT_FILTER = "dropoff_datetime >= TIMESTAMPTZ '2021-11-12 00:00:00+00'"
IN_CITY_FILTER = "{0}x BETWEEN -74.06 AND -73.74 AND {0}y BETWEEN 40.60 AND 40.88"
METRES_PER_DEGREE = np.array([84_000, 111_000])


def create_data_dir_with_trips(data_dir: str, folder: Path, sql: str) -> str:
    """Populate ``folder`` with the zones from ``data_dir`` and the trips selected by ``sql``."""
    connect(data_dir).sql(sql).write_parquet(str(folder / "taxi_trips.parquet"))
    shutil.copyfile(f"{data_dir}/zones.parquet", folder / "zones.parquet")
    return str(folder)


def area_under_roc(is_positive: pd.Series, scores: pd.Series) -> float:
    positives = is_positive.sum()
    rank_sum = scores.rank()[is_positive].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(scores) - positives)
    )


def test_forecast_beats_district_mean_baseline(spark, small_dir):
    series = select(
        small_dir, "SELECT * FROM dense_hourly_arrivals WHERE zone_kind = 'district'"
    )
    counts = series.pivot(
        index="zone_id", columns="hour_no", values="arrival_count"
    ).to_numpy()
    forecast = np.array(
        [row[2:] for row in rows(learning.zone_arrival_forecast(spark, small_dir))]
    )
    actual, predicted = forecast.T.reshape(2, -1, 72)
    assert (actual == counts[:, 264:]).all() and (predicted >= 0).all()
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.25)
    baseline_error = np.abs(actual - counts[:, :264].mean(1, keepdims=True)).sum()
    assert np.abs(actual - predicted).sum() <= 0.85 * baseline_error


def test_spikes_rank_above_non_spike_windows(spark, large_dir):
    windows = learning.spike_prediction(spark, large_dir).toPandas()
    assert len(windows) == 432 * read_zones(spark, large_dir, "venue").count()
    assert windows.is_spike.sum() >= 20
    assert area_under_roc(windows.is_spike, windows.spike_probability) >= 0.95


def test_spike_labels_are_exact_and_probabilities_are_in_range(spark, data_dir):
    spikes = select(
        data_dir,
        """
        SELECT zone_id, window_start FROM spikes JOIN zones USING (zone_id)
        WHERE zone_kind = 'venue' AND window_start::DATE BETWEEN '2021-11-12' AND '2021-11-14'
        ORDER BY ALL
        """,
    )
    windows = rows(learning.spike_prediction(spark, data_dir))
    assert [window[:2] for window in windows if window[2]] == list(
        spikes.itertuples(index=False)
    )
    assert all(0 <= probability <= 1 for *_, probability in windows)


def test_duration_model_beats_median_baseline(spark, small_dir):
    trips = select(
        small_dir,
        f"""
        SELECT trip_id, seconds, {HOLDOUT_FILTER} AS held_out FROM fleet_trips
        WHERE seconds BETWEEN 60 AND 10800 AND has_pickup AND has_dropoff
            AND {IN_CITY_FILTER.format("")} AND {IN_CITY_FILTER.format("pickup_")}
        ORDER BY trip_id
        """,
    )
    ids, actual, predicted = np.array(
        rows(learning.trip_duration_model(spark, small_dir))
    ).T
    assert (
        np.c_[ids, actual] == trips[trips.held_out][["trip_id", "seconds"]].to_numpy()
    ).all()
    baseline_error = np.abs(actual - trips.seconds[~trips.held_out].median()).mean()
    assert np.abs(actual - predicted).mean() <= 0.4 * baseline_error


def test_destination_model_beats_popularity_baseline(spark, small_dir):
    trips = select(
        small_dir,
        f"""
        SELECT trip_id, district_id, {HOLDOUT_FILTER} AS held_out
        FROM fleet_trips JOIN district_points USING (x, y)
        WHERE has_pickup AND seconds IS NOT NULL
        ORDER BY trip_id
        """,
    )
    holdout = trips[trips.held_out]
    result = np.array(rows(learning.destination_prediction(spark, small_dir)))
    assert (result[:, :2] == holdout[["trip_id", "district_id"]].to_numpy()).all()
    assert all(
        len(set(predicted_zones)) == 3 for predicted_zones in result[:, 2:].tolist()
    )
    top_districts = trips.district_id[~trips.held_out].value_counts().index[:3]
    top3_accuracy = (result[:, 2:] == result[:, 1:2]).any(1).mean()
    assert top3_accuracy >= holdout.district_id.isin(top_districts).mean() + 0.15


def test_models_predict_without_training_data(spark, tmp_path):
    districts = [
        make_zone(1, make_square(ELSEWHERE), "district"),
        make_zone(2, None, "district"),
    ]
    data_dir = write_tables(
        tmp_path,
        taxi_trips=[make_trip(make_timestamp("10:00", day=13))],
        zones=districts,
    )
    assert rows(learning.destination_prediction(spark, data_dir)) == [
        (0, 1, 1, 2, None)
    ]
    assert 60 < rows(learning.trip_duration_model(spark, data_dir))[0][2] < 3600
    assert (
        rows(learning.zone_arrival_forecast(spark, data_dir), "predicted_count")
        == [(0,)] * 144
    )


def test_models_fit_on_single_training_trip(spark, tmp_path):
    trips = [make_trip(make_timestamp("10:00", day)) for day in (3, 13)]
    data_dir = write_tables(
        tmp_path,
        taxi_trips=trips,
        zones=[make_zone(1, make_square(ELSEWHERE), "venue")],
    )
    assert rows(learning.trip_duration_model(spark, data_dir)) == [
        (1, 600, pytest.approx(600))
    ]
    assert (
        rows(learning.spike_prediction(spark, data_dir), "spike_probability")
        == [(0,)] * 432
    )


@pytest.mark.parametrize(
    ("query", "columns", "changed_trips"),
    [
        (
            learning.zone_arrival_forecast,
            ["zone_id", "window_start", "predicted_count"],
            f"SELECT * FROM taxi_trips WHERE NOT {HOLDOUT_FILTER}",
        ),
        (
            lambda spark, data_dir: learning.spike_prediction(spark, data_dir).where(
                F.col("window_start") <= make_timestamp("21:20", day=13)
            ),
            ["zone_id", "window_start", "spike_probability"],
            "SELECT * FROM taxi_trips WHERE dropoff_datetime < '2021-11-13 21:20:00+00'",
        ),
        (
            learning.trip_duration_model,
            ["trip_id", "predicted_seconds"],
            f"""
            SELECT * REPLACE (
                0.0::DOUBLE AS trip_distance,
                0.0::DOUBLE AS fare_amount,
                if(
                    {HOLDOUT_FILTER.replace("dropoff", "pickup")}
                        AND epoch(dropoff_datetime) - epoch(pickup_datetime) BETWEEN 60 AND 10800,
                    pickup_datetime + INTERVAL 1 HOUR,
                    dropoff_datetime
                ) AS dropoff_datetime
            )
            FROM taxi_trips
            """,
        ),
    ],
    ids=["forecast", "spike", "duration"],
)
def test_future_data_does_not_leak_into_predictions(
    spark, small_dir, tmp_path, query, columns, changed_trips
):
    changed_dir = create_data_dir_with_trips(small_dir, tmp_path, changed_trips)
    assert rows(query(spark, changed_dir), *columns) == rows(
        query(spark, small_dir), *columns
    )


def test_holdout_dropoffs_do_not_leak_into_destination_predictions(
    spark, small_dir, tmp_path
):
    moved_dropoffs_sql = f"""
        SELECT * REPLACE (
            if({HOLDOUT_FILTER}, -73.98, dropoff_longitude) AS dropoff_longitude,
            if({HOLDOUT_FILTER}, 40.76, dropoff_latitude) AS dropoff_latitude
        )
        FROM taxi_trips
    """
    before, after = (
        set(
            rows(
                learning.destination_prediction(spark, data_dir).drop("actual_zone_id")
            )
        )
        for data_dir in (
            small_dir,
            create_data_dir_with_trips(small_dir, tmp_path, moved_dropoffs_sql),
        )
    )
    assert before <= after


def test_profile_clusters_are_a_converged_kmeans_solution(spark, data_dir):
    hours = select(
        data_dir, "SELECT zone_id, hour(dropoff) AS hour_of_day FROM arrivals"
    )
    counts = pd.crosstab(hours.zone_id, hours.hour_of_day)
    counts = counts[counts.sum(axis=1) >= 20]
    result = rows(learning.zone_profile_clusters(spark, data_dir))
    expected = zip(counts.index, counts.sum(axis=1), counts.idxmax(axis=1))
    assert [row[:3] for row in result] == list(expected)

    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    cluster_ids, first_indices, labels = np.unique(
        [row[3] for row in result], True, True
    )
    assert len(cluster_ids) == 4 and (counts.index[first_indices] == cluster_ids).all()
    centroids = np.array([profiles[labels == label].mean(0) for label in range(4)])
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert (assigned_distances <= distances.min(1) + 1e-9).all()
    assert (assigned_distances**2).sum() <= 0.9 * (
        (profiles - profiles.mean(0)) ** 2
    ).sum()


def test_each_distinct_profile_forms_a_cluster_when_fewer_than_k(spark):
    records = [(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, [1.0, 0.0])]
    profiles = spark.createDataFrame(records, "zone_id bigint, profile array<double>")
    assert rows(cluster_profiles(profiles, 4)) == [(1, 1), (2, 2), (3, 1)]


def test_clustering_falls_back_to_farthest_first_seeding(spark, monkeypatch):
    monkeypatch.setattr(rhythms, "_RANDOM_STARTS", 0)
    records = [(zone_id, [zone_id % 3 + zone_id / 100, 0.0]) for zone_id in range(9)]
    profiles = spark.createDataFrame(records, "zone_id bigint, profile array<double>")
    assert rows(cluster_profiles(profiles, 3)) == [
        (zone_id, zone_id % 3) for zone_id in range(9)
    ]
    orthogonal_profiles = spark.createDataFrame(
        enumerate(np.eye(24).tolist()), profiles.schema
    )
    with pytest.warns(UserWarning, match="96% of the variance"):
        cluster_profiles(orthogonal_profiles, 2)


def test_stands_are_at_dropoff_centroids_and_beat_grid_baseline(spark, data_dir):
    in_city = IN_CITY_FILTER.format("")
    points = select(
        data_dir, f"SELECT x, y FROM fleet_trips WHERE has_dropoff AND {in_city}"
    )
    stands = rows(learning.taxi_stand_placement(spark, data_dir))
    positions = [stand[1:3] for stand in stands]
    assert [stand[0] for stand in stands] == list(range(1, 21)) and positions == sorted(
        positions
    )

    sq_distances = (
        ((points.to_numpy()[:, None] - positions) * METRES_PER_DEGREE) ** 2
    ).sum(2)
    nearest_stand = sq_distances.argmin(1)
    assert np.bincount(nearest_stand).tolist() == [stand[3] for stand in stands]
    centroids = points.groupby(nearest_stand).mean().to_numpy()
    assert (
        np.linalg.norm((centroids - positions) * METRES_PER_DEGREE, axis=1).max() <= 25
    )
    grid_keys = [
        ((points.x + 74.06) // 0.064).clip(0, 4),
        ((points.y - 40.6) // 0.07).clip(0, 3),
    ]
    grid_centroids = points.groupby([key.to_numpy() for key in grid_keys]).transform(
        "mean"
    )
    assert (
        sq_distances.min(1).sum()
        <= (((points - grid_centroids) * METRES_PER_DEGREE) ** 2).sum().sum()
    )


@pytest.mark.parametrize("distinct", [1, 3, 25])
def test_dense_dropoffs_get_one_stand_per_distinct_point_up_to_limit(spark, distinct):
    points = [(-73.9 + i * 1e-6, 40.7) for i in range(distinct)]
    trips = create_df(
        spark, "taxi_trips", [make_trip(None, point) for point in points * 3]
    )
    counts = [
        count for *_, count in rows(place_stands(trips, CITY_BOUNDS, columns=5, rows=4))
    ]
    assert len(counts) == min(distinct, 20) and sum(counts) == 3 * distinct


def test_multivariate_anomalies_are_flagged_with_top_feature(spark, tmp_path):
    def make_trip_of_length(km: float, **overrides: float) -> dict:
        miles = km * rng.uniform(0.75, 0.85)
        fare = 3 + 2 * km
        pickup_time = make_timestamp("10:30") - timedelta(
            minutes=overrides.pop("minutes", 2 + 2.5 * km)
        )
        defaults = {
            "trip_distance": miles,
            "fare_amount": fare,
            "total_amount": fare * 1.2,
        }
        dropoff_point = (-73.99, 40.75 + km / 111)
        return make_trip(
            make_timestamp("10:30"),
            dropoff_point,
            pickup_datetime=pickup_time,
            **defaults | overrides,
        )

    rng = Random(3)
    # Each anomalous value would be normal on a longer or shorter trip.
    trips = [
        make_trip_of_length(1, fare_amount=22.0, total_amount=26.4),
        make_trip_of_length(9, minutes=5),
        make_trip_of_length(2, total_amount=27.0),
        make_trip(None, (None, None), trip_distance=None, total_amount=None),
    ]
    trips += [make_trip_of_length(rng.uniform(0.8, 10)) for _ in range(3000)]
    scores = rows(
        learning.trip_anomaly_scores(spark, write_tables(tmp_path, taxi_trips=trips))
    )
    assert len(scores) == len(trips)
    flagged = {
        trip_id: feature for trip_id, _, is_anomaly, feature, *_ in scores if is_anomaly
    }
    assert flagged == {0: "fare", 1: "duration", 2: "total"}
    assert scores[3][1:4] == (0, False, None)


def test_anomaly_scores_rank_impossible_trips_highest(spark, small_dir):
    trips = select(
        small_dir,
        """
        SELECT
            trip_id,
            (seconds NOT BETWEEN 1 AND 21600 OR fare_amount NOT BETWEEN 0 AND 1000
                OR trip_distance > 500) IS TRUE AS is_impossible
        FROM fleet_trips
        """,
    )
    scored = trips.merge(
        learning.trip_anomaly_scores(spark, small_dir).toPandas(), on="trip_id"
    )
    assert len(scored) == len(trips) and scored.is_anomaly.mean() < 0.05
    assert area_under_roc(scored.is_impossible, scored.anomaly_score) >= 0.98


def test_anomaly_scores_are_finite_for_edge_case_trips(spark, awkward_dir):
    scores = rows(learning.trip_anomaly_scores(spark, awkward_dir), "anomaly_score")
    assert np.isfinite(scores).all()


def test_learned_outline_covers_kerbside_dropoffs(spark, tmp_path):
    rng, (x, y) = Random(4), ELSEWHERE
    kerb_points = [
        (x + rng.gauss(0.0005, 0.00003), y + rng.gauss(0, 0.0001)) for _ in range(400)
    ]
    outlines = [
        make_square(ELSEWHERE, 0.0003),
        make_square((x + 0.0013, y), 0.0003),
        [],
    ]
    data_dir = write_tables(
        tmp_path,
        taxi_trips=[
            make_trip(make_timestamp("10:00", day), point)
            for point in kerb_points
            for day in (7, 13)
        ],
        zones=[make_zone(zone_id, outline) for zone_id, outline in enumerate(outlines)],
    )
    busy_zone, neighbour = (
        learning.learned_zone_outlines(spark, data_dir).orderBy("zone_id").collect()
    )
    assert (
        busy_zone.is_redrawn
        and busy_zone.stop_count == 400
        and busy_zone.outline_wkt.startswith("POLYGON ((")
    )
    assert busy_zone.drawn_count == 0 and busy_zone.learned_count >= 380
    assert (
        busy_zone.learned_area_m2 < busy_zone.drawn_area_m2
        and busy_zone.density_gain > 0
    )
    assert (
        not neighbour.is_redrawn
        and neighbour.learned_area_m2 == neighbour.drawn_area_m2
    )


@pytest.mark.parametrize("passing", [600, 200_000])
def test_outline_is_redrawn_for_kerbside_cluster_but_not_background_traffic(
    spark, passing
):
    def generate_dropoffs(count, x_offset, width, height, seed):
        return spark.range(count, numPartitions=2).select(
            F.lit("yellow").alias("taxi_type"),
            (x + x_offset + width * F.rand(seed)).alias("dropoff_longitude"),
            (y + height * (F.rand(seed + 10) - 0.5)).alias("dropoff_latitude"),
        )

    x, y = ELSEWHERE
    background_dropoffs = generate_dropoffs(passing, -0.002, 0.008, 0.004, seed=100)
    kerb_dropoffs = generate_dropoffs(passing // 10, 0.0005, 0.0001, 0.0002, seed=200)
    buildings = [
        make_zone(0, make_square(ELSEWHERE, 0.0003)),
        make_zone(1, make_square((x + 0.004, y), 0.0003)),
    ]
    outlines = learn_outlines(
        background_dropoffs.union(kerb_dropoffs), create_df(spark, "zones", buildings)
    )
    holdout = generate_dropoffs(1000, 0.0005, 0.0001, 0.0002, seed=300)
    kerb_zone, background_zone = (
        compare_outlines(holdout, outlines).orderBy("zone_id").collect()
    )
    assert kerb_zone.learned_count >= 950 and kerb_zone.learned_area_m2 < 700
    assert not background_zone.is_redrawn


def test_learned_outlines_are_valid_geofences(spark, data_dir):
    outlines = learn_outlines(
        read_trips(spark, data_dir), read_zones(spark, data_dir, "building")
    )
    statuses = validate_rings(outlines.where("is_redrawn").select("ring"))
    assert rows(statuses.select("status").distinct()) == [("ok",)]
