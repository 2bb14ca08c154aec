"""Tests for reading the raw feed. All lines, valid or malformed, are synthetic."""

import math
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tests.made_up import (
    AT_CITIGROUP,
    AT_GOLDMAN,
    make_timestamp,
    line,
    rows,
    make_trip,
)
from tripflow.functions.clock import HOUR, format_local_time
from tripflow.functions.fields import parse_field, format_field
from tripflow.operators.records import (
    parse_dropoffs,
    filter_fleet_trips,
    parse_dropoff_times,
    parse_records,
)
from tripflow.operators.sites import with_site_flags
from tripflow.operators.windows import flatten_window, window_count
from tripflow.sources.feed import (
    POINT_FIELD_COUNT,
    TIME_FIELD_COUNT,
    field_name,
    read_feed,
)
from tripflow.sources.sites import OFFICES

MIXED_FEED = [
    line(make_trip(make_timestamp("08:00"), AT_GOLDMAN)),
    line(make_trip(make_timestamp("08:59:59"), AT_CITIGROUP, taxi_type="green")),
    line(make_trip(make_timestamp("09:00"))),
    line(make_trip(make_timestamp("09:10"), AT_GOLDMAN, taxi_type="Yellow")),
    "green,2,2021-11-07 09:05:00,2021-11-07 09:20:00",
    line(make_trip(make_timestamp("09:30"), AT_GOLDMAN, dropoff_datetime="not-a-time")),
    "",
]


@pytest.fixture(params=["\n", "\r\n"], ids=["lf", "crlf"])
def feed_dir(request, tmp_path) -> str:
    (tmp_path / "feed.csv").write_bytes(request.param.join(MIXED_FEED).encode())
    return str(tmp_path)


def parse(spark, texts: list[str], type_name: str, time_zone: str = "UTC") -> list:
    column = parse_field(F.col("text"), type_name, time_zone)
    parsed_df = spark.createDataFrame(
        [(text,) for text in texts], "text string"
    ).select(column)
    return parsed_df.toArrow()[0].to_pylist()


def test_counts_lines_by_dropoff_time_regardless_of_taxi_type_or_field_count(
    spark, feed_dir
):
    dropoffs_df = parse_dropoff_times(read_feed(spark, feed_dir, TIME_FIELD_COUNT))
    assert rows(flatten_window(window_count(dropoffs_df, HOUR))) == [
        (make_timestamp("08:00"), make_timestamp("09:00"), 2),
        (make_timestamp("09:00"), make_timestamp("10:00"), 3),
    ]


def test_dropoff_coordinates_are_parsed_with_fleet_layout(spark, feed_dir):
    flagged_df = with_site_flags(
        parse_dropoffs(read_feed(spark, feed_dir, POINT_FIELD_COUNT)), OFFICES
    )
    assert rows(flagged_df, "dropoff_datetime", "at_goldman", "at_citigroup") == [
        (make_timestamp("08:00"), True, False),
        (make_timestamp("08:59:59"), False, True),
        (make_timestamp("09:00"), False, False),
        (make_timestamp("09:20"), False, False),
    ]


def test_taxi_type_selects_layout_regardless_of_field_count(spark, tmp_path):
    green_line = line(
        make_trip(
            make_timestamp("08:00"),
            AT_GOLDMAN,
            taxi_type="green",
            passenger_count=3,
            trip_type=2,
        )
    )
    (tmp_path / "feed.csv").write_text(
        f"{green_line}\n{green_line.replace('green', 'yellow')}\n"
    )
    records_df = parse_records(read_feed(spark, str(tmp_path)))
    assert rows(records_df, "taxi_type", "dropoff_longitude", "trip_type") == [
        ("green", AT_GOLDMAN[0], 2),
        ("yellow", 3.0, None),
    ]
    assert rows(filter_fleet_trips(records_df, "green"), "taxi_type") == [("green",)]


def test_comma_is_the_only_special_character(spark, tmp_path):
    fields = ('"a', "\0b\\", " ", "#")
    (tmp_path / "feed.csv").write_text(",".join(fields) + ",surplus" * 300_000)
    raw_df = read_feed(spark, str(tmp_path), TIME_FIELD_COUNT)
    assert rows(raw_df, *map(field_name, range(TIME_FIELD_COUNT))) == [fields]


def test_malformed_numbers_parse_as_null(spark):
    malformed = ["nan", "1e3", " 1", "1 ", "+1", "1.", ".5", "1,5", "1d", "١", "1 "]
    assert (
        parse(spark, ["-1.50", "007", *malformed], "double") == [-1.5, 7] + [None] * 11
    )
    integers = parse(spark, ["-12", "999999999", "1234567890", "1.0"], "int")
    assert integers == [-12, 999_999_999, None, None]


def test_finite_doubles_round_trip(spark):
    finite = [
        0.0,
        -7.5,
        1e7,
        -1.2345678e7,
        1.5e-4,
        -5e-324,
        1.7976931348623157e308,
        0.1 + 0.2,
    ]
    numbers_df = spark.createDataFrame(
        zip([*finite, math.nan, -math.inf, None]), "number double"
    )
    round_trip_df = numbers_df.select(
        parse_field(format_field(F.col("number"), "double"), "double")
    )
    assert round_trip_df.toArrow()[0].to_pylist() == [*finite, None, None, None]


def test_invalid_or_incomplete_timestamps_parse_as_null(spark):
    malformed = [
        "2021-02-29 00:00:00",
        "2021-11-07 24:00:00",
        "2021-11-07 08:00",
        "2021-11-07",
    ]
    timestamps = parse(spark, ["2021-11-07 01:30:00", *malformed], "timestamp")
    assert timestamps == [make_timestamp("01:30")] + [None] * 4


def test_parses_local_times_at_dst_transitions(spark):
    texts = ["2021-11-07 01:30:00", "2021-11-07 02:30:00", "2021-03-14 02:30:00"]
    ambiguous, after_transition, nonexistent = parse(
        spark, texts, "timestamp", "America/New_York"
    )
    assert (ambiguous, after_transition) == (
        make_timestamp("05:30"),
        make_timestamp("07:30"),
    )
    assert nonexistent == datetime(2021, 3, 14, 7, 30, tzinfo=UTC)


@pytest.mark.parametrize(
    ("time_zone", "text"),
    [
        ("America/New_York", "2021-11-07T01:00:00.000-05:00"),
        ("Asia/Kolkata", "2021-11-07T11:30:00.000+05:30"),
        ("UTC", "2021-11-07T06:00:00.000Z"),
    ],
)
def test_formatted_local_time_includes_utc_offset(spark, time_zone, text):
    assert (
        spark.range(1)
        .select(format_local_time(F.lit(make_timestamp("06:00")), time_zone))
        .first()[0]
        == text
    )
