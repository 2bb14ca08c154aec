"""Scalability tests for large, skewed data: physical plans, salting and blockwise sorts."""

import re
from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.made_up import ELSEWHERE, make_timestamp, create_df, rows, make_square
from tripflow.functions.clock import DAY, Period, is_on_days, window_index
from tripflow.functions.trips import EVENT_TIME
from tripflow.operators.correlation import lead_lag_correlations
from tripflow.operators.events import find_event_conflicts
from tripflow.operators.ordering import with_next_values, with_row_number
from tripflow.operators.runs import nest_runs
from tripflow.operators.skew import salt_hot_keys, salted_join, split_hot_rows
from tripflow.plans.catalogue import QUERIES
from tripflow.session import session_settings
from tripflow.sources.tables import read_trips
from tripflow.storage import workspace

# The JVM does not JIT-compile methods larger than this.
MAX_METHOD_BYTES = 8000


def get_explain_output(df: DataFrame, mode: str, capsys) -> str:
    capsys.readouterr()
    df.explain(mode=mode)
    return capsys.readouterr().out


def test_geofence_match_prunes_scan_and_avoids_shuffles_and_python_udfs(
    spark, small_dir, capsys
):
    plan = get_explain_output(
        QUERIES["geofence_match"](spark, small_dir), "formatted", capsys
    )
    assert "BroadcastHashJoin" in plan and "PushedFilters: [In(taxi_type" in plan
    assert not re.search(r"\bExchange|Python|Arrow|fare_amount|lambdafunction", plan)


@pytest.mark.parametrize(
    "name",
    [
        "all_zone_spike_alerts",
        "event_zone_arrivals",
        "hourly_any_zone_arrivals",
        "resent_record_spikes",
        "shareable_trips",
        "spike_filter",
        "spike_origins",
        "zone_flow_matrix",
        "zone_near_misses",
    ],
)
def test_plan_uses_equi_joins_and_codegen_fits_jit_limit(
    spark, small_dir, capsys, name
):
    result = QUERIES[name](spark, small_dir)
    with session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        plan = get_explain_output(result, "codegen", capsys)
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plan)
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan))) < MAX_METHOD_BYTES
    )


@pytest.mark.parametrize(
    ("name", "unwanted"),
    [
        ("trip_zone_tags", r"\bExchange"),
        (
            "hourly_any_zone_arrivals",
            r"hashpartitioning\([^)]*(trip_id|row_no|dropoff_)",
        ),
        ("resent_record_spikes", r"hashpartitioning\([^)]*fare_amount"),
    ],
)
def test_trips_are_scanned_once_without_full_shuffle(
    spark, small_dir, capsys, name, unwanted
):
    plan = get_explain_output(QUERIES[name](spark, small_dir), "formatted", capsys)
    assert plan.count("taxi_trips.parquet") == 1 and not re.search(unwanted, plan)


def test_split_hot_rows_does_not_cap_hot_key_count(spark):
    hot_df = spark.range(60_000).selectExpr("id", "id % 12000 AS key")
    assert split_hot_rows(hot_df, ["key"], min_rows=2)[1].isEmpty()


def test_nest_runs_preserves_runs_across_arrow_batches(spark):
    flat_df = spark.range(0, 20, numPartitions=1).selectExpr(
        "id div 7 AS run", "nullif(id, 8) AS n"
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        nested_rows = (
            nest_runs(flat_df, "run", ["n"], "entries").select("entries.n").collect()
        )
    assert [row.n for row in nested_rows] == [
        [*range(7)],
        [7, *range(9, 14)],
        [*range(14, 20)],
    ]


@pytest.fixture
def sides(spark) -> tuple[DataFrame, DataFrame]:
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    right_df = spark.range(60).selectExpr("int(id / 3) AS k", "id AS v")
    return spark.range(3000).selectExpr("id", key_expr), right_df


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(sides, how):
    skewed_df, right_df = sides
    condition = F.expr("(id + v) % 5 = 0")
    joined_df = salted_join(
        skewed_df, right_df, {"key": "k"}, condition, how, rows_per_part=100
    )
    assert rows(joined_df) == rows(
        skewed_df.join(right_df, [F.expr("key = k"), condition], how)
    )


def test_only_hot_keys_are_salted_and_replicated(sides):
    salted_df, replicated_df, _ = salt_hot_keys(*sides, {"key": "k"}, rows_per_part=100)
    assert max(rows(salted_df.groupBy("key", "dealt_part").count(), "count"))[0] < 150
    assert replicated_df.filter("k != 7").count() == 57


def test_blockwise_sorts_match_global_sort(spark):
    rng = Random(5)
    times = sorted(
        make_timestamp("00:00") + timedelta(minutes=n)
        for n in rng.sample(range(30_000), 80)
    )
    values = [rng.choice([i, None, None]) for i in range(len(times))]
    series = spark.createDataFrame(
        list(zip(times, values)), "time timestamp, value int"
    )
    assert [row[2] for row in rows(with_row_number(series, "time", "n"))] == list(
        range(1, 81)
    )
    result = (
        with_next_values(series, "value", ["time"], count=2).orderBy("time").collect()
    )
    for position, row in enumerate(result):
        assert (
            row.following
            == [value for value in values[position + 1 :] if value is not None][:2]
        )


def test_blockwise_correlations_match_full_matrix(spark):
    counts = np.random.default_rng(6).poisson(1.5, (9, 24))
    counts[8] = 2
    day = Period(make_timestamp("00:00"), make_timestamp("00:00", day=8))
    hourly_df = spark.createDataFrame(
        [
            (zone, make_timestamp(f"{hour:02}:00"), int(n))
            for (zone, hour), n in np.ndenumerate(counts)
            if n
        ],
        "zone_id bigint, window_start timestamp, arrival_count bigint",
    )
    actual = rows(
        lead_lag_correlations(hourly_df, day, 9, min_correlation=0.1, zones_per_block=2)
    )
    matrix = np.corrcoef(counts[:8, :-1], counts[:8, 1:])[:8, 8:]
    expected = {
        (a, b): r for (a, b), r in np.ndenumerate(matrix) if a != b and r >= 0.1
    }
    assert {(a, b): r for a, b, r in actual} == pytest.approx(expected)


def test_colocated_events_report_each_conflict_once(spark):
    def make_event(event_id: int) -> dict:
        start = make_timestamp("10:00") + timedelta(seconds=event_id)
        period = {"starts_at": start, "ends_at": start + timedelta(seconds=2)}
        return {"event_id": event_id, "ring": make_square(ELSEWHERE), **period}

    conflicts = find_event_conflicts(
        create_df(spark, "event_zones", map(make_event, range(3000)))
    )
    assert rows(conflicts, "event_a", "event_b") == [(n, n + 1) for n in range(2999)]


def test_day_filter_is_pushed_down_to_scan(spark, small_dir, capsys):
    days = [18932, 18933, 18940]
    trips = read_trips(spark, small_dir)
    filtered_df = trips.filter(is_on_days(EVENT_TIME, days))
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(" in get_explain_output(
        filtered_df, "formatted", capsys
    )
    assert (
        filtered_df.count()
        == trips.filter(window_index(EVENT_TIME, DAY).isin(days)).count()
        > 0
    )


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.make_unique_dir_path(spark, "anything")
