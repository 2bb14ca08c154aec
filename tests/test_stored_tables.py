"""Tests for jobs that write tables: reruns, partial overwrites and crashes, on synthetic input."""

import math
from datetime import date
from pathlib import Path

import pytest

from tests.effort import effort
from tests.made_up import (
    AT_GOLDMAN,
    make_timestamp,
    create_df,
    line,
    rows,
    make_square,
    make_trip,
    write_tables,
    make_zone,
)
from tripflow.batch import corrections
from tripflow.batch.feed import load_feed, quarantine_lines, write_feed_reports
from tripflow.batch.feed_export import export_feed
from tripflow.batch.feed_repair import repair_lines
from tripflow.batch.trip_store import TripStore, merge_delivery
from tripflow.operators.zones import index_zones
from tripflow.plans.intake import trip_dedup_merge
from tripflow.sources.layouts import RECORD_COLUMNS
from tripflow.sources.tables import read_lines, read_trips
from tripflow.storage import files
from tripflow.storage.batch_table import BatchTable
from tripflow.storage.dated_table import DatePartitionedTable

STORE_COLUMNS = ("trip_id", "first_delivery_no", "copy_count", "last_received_at")


def list_partition_files(folder: Path, day: str) -> set[Path]:
    paths = set((folder / f"dropoff_date={day}").glob("*.parquet"))
    assert paths
    return paths


@pytest.fixture
def feed_dir(tmp_path) -> Path:
    trips = [
        *[make_trip(make_timestamp("08:05"), AT_GOLDMAN)] * 10,
        make_trip(make_timestamp("23:59:59", day=8)),
        make_trip(None),
    ]
    trips.append(make_trip(make_timestamp("10:00"), AT_GOLDMAN, taxi_type="livery"))
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "a.csv").write_text("\n".join(map(line, trips)))
    return tmp_path / "feed"


def test_load_feed_keeps_null_dates_and_is_idempotent(spark, feed_dir, tmp_path):
    for _ in range(2):
        loaded = load_feed(spark, str(feed_dir), str(tmp_path / "trips"))
        counts_by_date = rows(loaded.groupBy("dropoff_date").count())
        assert counts_by_date == [
            (date(2021, 11, 7), 10),
            (date(2021, 11, 8), 1),
            (None, 1),
        ]
    list_partition_files(tmp_path / "trips", "2021-11-08")


def test_load_feed_replaces_only_rows_from_same_source_files(spark, tmp_path):
    def load(name, *times):
        (tmp_path / name).mkdir(exist_ok=True)
        (tmp_path / name / "feed.csv").write_text(
            "\n".join(line(make_trip(time)) for time in times)
        )
        loaded = load_feed(spark, str(tmp_path / name), str(tmp_path / "trips"))
        return [time for (time,) in rows(loaded, "dropoff_datetime")]

    first = [make_timestamp("08:00"), make_timestamp("08:00"), None]
    second = [make_timestamp("23:00"), make_timestamp("01:00", day=8)]
    load("first day", *first)
    expected = [*first[:2], *second, None]
    assert load("second day", *second) == expected
    assert load("first day", *first) == expected
    assert load("second day", make_timestamp("22:00")) == [
        *first[:2],
        make_timestamp("22:00"),
        None,
    ]


def test_export_feed_writes_one_file_per_minute_and_is_idempotent(spark, tmp_path):
    trips = [
        make_trip(make_timestamp("08:05:59.9"), vendor_id="a,b"),
        make_trip(make_timestamp("08:05"), taxi_type="green"),
    ]
    trips += [make_trip(make_timestamp("08:06"))] * 2 + [
        make_trip(None),
        make_trip(make_timestamp("09:00"), taxi_type="livery"),
    ]
    for _ in range(2):
        export_feed(create_df(spark, "taxi_trips", trips), str(tmp_path))
        assert {
            path.name: path.read_text().splitlines() for path in tmp_path.iterdir()
        } == {
            "feed-2021-11-07-0805.csv": [
                line(trips[1]),
                line(trips[0] | {"vendor_id": None}),
            ],
            "feed-2021-11-07-0806.csv": [line(trips[2])] * 2,
        }


def test_repair_lines_writes_repaired_feed_and_lineage(spark, tmp_path):
    valid_line = line(
        make_trip(make_timestamp("08:00"), taxi_type="green", store_and_fwd_flag="N")
    )
    malformed_line = valid_line.replace("green", " YELLOW ").replace(",", ";")
    texts = [
        valid_line,
        malformed_line,
        malformed_line.replace("08:00", "25:00"),
        valid_line.replace("green", "livery"),
    ]
    lines = create_df(
        spark, "trip_lines", [{"file_name": "f", "line_text": text} for text in texts]
    )
    lineage = repair_lines(lines, str(tmp_path))
    assert rows(lineage) == [
        ("f", 1, "separator,spelling,layout", valid_line, malformed_line)
    ]
    assert rows(spark.read.text(f"{tmp_path}/feed")) == [(valid_line,)]


def test_rerun_overwrites_all_four_reports(spark, feed_dir, tmp_path):
    reports = write_feed_reports(spark, str(feed_dir), str(tmp_path / "out"))
    assert rows(reports.hourly_trips, "event_count") == [(1,), (1,), (10,)]
    assert rows(reports.hourly_arrivals) == [
        (make_timestamp("08:00"), make_timestamp("09:00"), 10)
    ]
    assert rows(reports.trend.drop("window_end")) == [
        (make_timestamp("08:00"), 10, 0),
        (make_timestamp("23:50", 8), 0, 0),
    ]
    assert rows(reports.alerts, "zone", "window_end") == [
        ("goldman", make_timestamp("08:10"))
    ]

    (feed_dir / "a.csv").write_text(line(make_trip(make_timestamp("08:05"))))
    reports = write_feed_reports(spark, str(feed_dir), str(tmp_path / "out"))
    assert [report.count() for report in reports] == [1, 0, 1, 0]


def test_every_line_is_either_accepted_or_quarantined(spark, awkward_dir, tmp_path):
    lines = read_lines(spark, awkward_dir)
    accepted, quarantined = quarantine_lines(lines, str(tmp_path))
    assert not accepted.isEmpty() and not quarantined.isEmpty()
    assert rows(accepted.union(quarantined.drop("reason"))) == rows(lines)
    with pytest.raises(FileExistsError):
        quarantine_lines(lines, str(tmp_path))


@pytest.mark.parametrize("order", [[1, 2], [1, 2, 2, 1], [2, 1]])
def test_merge_delivery_is_idempotent_and_order_independent(spark, tmp_path, order):
    edge_case_trip = make_trip(None, (math.nan, None))
    records = [
        {**edge_case_trip, "delivery_no": 2, "received_at": make_timestamp("01:00")},
        {**edge_case_trip, "delivery_no": 1, "received_at": make_timestamp("03:00")},
        {**edge_case_trip, "delivery_no": 1, "received_at": make_timestamp("02:00")},
        make_trip(make_timestamp("05:00"), vendor_id="a"),
        make_trip(make_timestamp("05:00"), vendor_id="A", delivery_no=2),
    ]
    store = TripStore(spark, str(tmp_path))
    for delivery_no in order:
        merge_delivery(store, create_df(spark, "taxi_trips", records), delivery_no)
    assert rows(store.read(), *STORE_COLUMNS) == [
        (2, 1, 3, make_timestamp("03:00")),
        (3, 1, 1, make_timestamp("05:00")),
        (4, 2, 1, make_timestamp("05:00")),
    ]


def test_interrupted_partition_overwrite_loses_no_rows(spark, tmp_path, monkeypatch):
    def make_single_row_df(key, day):
        return spark.createDataFrame([(key, date(2021, 11, day))], table.schema)

    def fail_during_overwrite(_table, _df):
        for path in list_partition_files(tmp_path, "2021-11-07"):
            path.unlink()
        raise OSError("cut short")

    table = DatePartitionedTable(spark, str(tmp_path), "key int, dropoff_date date")
    table.upsert(make_single_row_df(1, day=7), ["key"])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="cut short"):
        patch.setattr(DatePartitionedTable, "_overwrite_dates", fail_during_overwrite)
        table.upsert(make_single_row_df(2, day=7), ["key"])
    assert rows(table.read(), "key") == [(1,), (2,)]
    table.upsert(make_single_row_df(3, day=8), ["key"])
    assert rows(spark.read.parquet(str(tmp_path)), "key") == [(1,), (2,), (3,)]
    table.upsert(make_single_row_df(2, day=7), ["key"])
    assert rows(table.read(), "key") == [(1,), (2,), (3,)]


def test_interrupted_batch_is_not_visible_until_next_write(
    spark, tmp_path, monkeypatch
):
    def make_batch(value):
        return spark.createDataFrame(
            [(1, value, 5), (2, value, 6)], "key int, value int, day long"
        )

    def move_or_fail(spark, source, target, original_move=files.move):
        if "day=6" in target:
            raise OSError("cut short")
        original_move(spark, source, target)

    table = BatchTable(spark, str(tmp_path), "key int, value int")
    table.add(make_batch(10), 0)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="cut short"):
        patch.setattr(files, "move", move_or_fail)
        table.add(make_batch(11), 1)
    assert rows(table.latest(["key"])) == [(1, 10, 5), (2, 10, 6)]
    table.add(make_batch(99), 1)
    assert rows(table.latest(["key"])) == [(1, 11, 5), (2, 11, 6)]
    assert all("day=6" in path for path in table.read([6, 7]).inputFiles())


def test_late_duplicate_appends_one_row_without_rewriting_files(spark, tmp_path):
    trips = [make_trip(make_timestamp(f"05:{minute:02}")) for minute in range(50)]
    records = create_df(spark, "taxi_trips", [*trips, trips[0] | {"delivery_no": 2}])
    store = TripStore(spark, str(tmp_path))
    merge_delivery(store, records, 1)
    files_before = set(tmp_path.rglob("*.parquet"))
    merge_delivery(store, records, 2)
    assert (
        files_before < set(tmp_path.rglob("*.parquet"))
        and store.table.read().count() == 51
    )
    assert rows(store.read(), "copy_count", "dropoff_datetime")[-1] == (
        2,
        make_timestamp("05:00"),
    )


def test_merge_does_not_reread_written_delivery(spark, tmp_path):
    for delivery_no in (1, 2):
        trips = [
            make_trip(
                make_timestamp("05:00"),
                fare_amount=n / delivery_no,
                delivery_no=delivery_no,
            )
            for n in range(500)
        ]
        create_df(spark, "taxi_trips", trips).write.parquet(
            f"{tmp_path}/taxi_trips.parquet", "append"
        )
    with effort(spark) as metrics:
        counts = rows(trip_dedup_merge(spark, str(tmp_path)), "copy_count")
    assert counts == [(1,)] * 500 + [(2,)] * 250
    # Expected scans: the input twice (dates and records), the first delivery's hashes once,
    # and the store twice.
    assert metrics["rows_read"] < 5000


def test_edge_case_records_are_duplicates_only_if_all_columns_match(spark, tmp_path):
    # Synthetic near-duplicate records that all share one trip_id.
    variants = [{"vendor_id": text} for text in (None, "", " ", "a", "A")]
    variants += [
        {"extra": 1.0},
        {"mta_tax": 1.0},
        {"extra": math.nan},
        {"taxi_type": None},
    ]
    edge_cases = [
        make_trip(time, **columns)
        for columns in variants
        for time in (make_timestamp("05:00"), None)
    ]
    records = [
        record | {"delivery_no": number}
        for record in edge_cases
        for number in (1, 1, 3)
    ]
    signed_zeros = [(1, 0.0), (1, -0.0), (2, -0.0)]
    records += [
        make_trip(make_timestamp("05:00", 9), extra=zero, delivery_no=number)
        for number, zero in signed_zeros
    ]
    data_dir = write_tables(
        tmp_path / "data", taxi_trips=[r | {"trip_id": 7} for r in records]
    )
    merged = rows(trip_dedup_merge(spark, data_dir))
    assert [row[:3] for row in merged] == [(7, 1, 3)] * (len(edge_cases) + 1)

    trips = read_trips(spark, data_dir)
    store = TripStore(spark, str(tmp_path / "store"))
    for delivery_no in (1, 2, 3, 4):
        merge_delivery(store, trips, delivery_no)
    stored = store.read()
    assert rows(stored, *STORE_COLUMNS) == merged
    assert (
        trips.select(*RECORD_COLUMNS).subtract(stored.select(*RECORD_COLUMNS)).isEmpty()
    )


def test_backfill_rewrites_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    arrivals = [make_trip(make_timestamp("10:00", day), AT_GOLDMAN) for day in (7, 8)]
    late_trips = [
        make_trip(make_timestamp("11:00", 8), AT_GOLDMAN, delivery_no=2),
        make_trip(make_timestamp("11:00", 7), delivery_no=2),
    ]
    trips = create_df(spark, "taxi_trips", arrivals + late_trips)
    zones = index_zones(
        create_df(spark, "zones", [make_zone(1, make_square(AT_GOLDMAN))])
    )
    table = corrections.daily_zone_counts(spark, str(tmp_path))
    corrections.store_daily_zone_counts(table, trips.filter("delivery_no = 1"), zones)
    unaffected_files = list_partition_files(tmp_path, "2021-11-07")
    for _ in range(2):
        corrections.backfill_daily_zone_counts(table, trips, zones, delivery_no=2)
        assert rows(table.read()) == [
            (1, 1, 1, False, date(2021, 11, 7)),
            (1, 2, 1, True, date(2021, 11, 8)),
        ]
    assert list_partition_files(tmp_path, "2021-11-07") == unaffected_files


def test_reconcile_stores_late_lines_and_corrects_only_affected_hours(spark, tmp_path):
    times_by_delivery = {
        1: [
            make_timestamp("01:10", 6),
            make_timestamp("01:10"),
            make_timestamp("02:10"),
            make_timestamp("09:00"),
        ],
        2: [make_timestamp("01:20")],
    }
    lines = [
        {
            "file_name": "f",
            "delivery_no": delivery_no,
            "line_text": line(make_trip(time)),
        }
        for delivery_no, times in times_by_delivery.items()
        for time in times
    ]
    feed = corrections.RecordedFeed(create_df(spark, "trip_lines", lines))
    table = corrections.published_hours(spark, str(tmp_path / "hours"))
    corrections.store_published_hours(table, feed)
    unaffected_files = list_partition_files(tmp_path / "hours", "2021-11-06")
    for _ in range(2):
        corrections.reconcile_late_lines(table, feed, str(tmp_path / "late"))
        assert rows(table.read().drop("dropoff_date")) == [
            (make_timestamp("01:00", 6), 1, 0, 1, None),
            (make_timestamp("01:00"), 1, 1, 2, 2),
            (make_timestamp("02:00"), 1, 0, 1, None),
        ]
        assert rows(spark.read.parquet(f"{tmp_path}/late"), "file_name", "line_no") == [
            ("f", 4)
        ]
    assert list_partition_files(tmp_path / "hours", "2021-11-06") == unaffected_files
