"""Tests comparing approximate aggregates with exact results."""

import math

from tests.compare import select
from tests.made_up import rows
from tripflow.plans.flows import approx_distinct_origins, approx_duration_quantiles


def test_approx_distinct_origins_are_within_ten_percent(spark, data_dir):
    exact = select(
        data_dir,
        """
        SELECT
            zone_id,
            coalesce(dropoff_date::VARCHAR, 'all') AS period_name,
            count(DISTINCT (floor(pickup_x * 1000), floor(pickup_y * 1000))) AS origins
        FROM arrivals
        WHERE zone_kind = 'district' AND has_pickup
        GROUP BY zone_id, ROLLUP (dropoff_date)
        """,
    ).set_index(["zone_id", "period_name"])["origins"]
    estimates = rows(approx_distinct_origins(spark, data_dir))
    assert [estimate[:2] for estimate in estimates] == sorted(exact.index)
    for zone_id, period_name, estimate in estimates:
        exact_count = exact[zone_id, period_name]
        assert estimate >= 1 and abs(estimate - exact_count) <= max(2, exact_count / 10)


def test_duration_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact = select(
        data_dir,
        """
        SELECT zone_id, hour(dropoff) AS hour_of_day, list(seconds ORDER BY seconds) AS durations
        FROM arrivals
        WHERE zone_kind = 'district' AND seconds > 0
        GROUP BY ALL
        """,
    ).set_index(["zone_id", "hour_of_day"])["durations"]
    estimates = rows(approx_duration_quantiles(spark, data_dir))
    assert [estimate[:2] for estimate in estimates] == sorted(exact.index)
    for zone_id, hour, count, *quantiles in estimates:
        durations = exact[zone_id, hour]
        assert count == len(durations) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            max_rank = min(math.ceil((probability + 0.005) * count), count)
            assert durations[min_rank - 1] <= estimate <= durations[max_rank - 1]
