"""Tests for streaming jobs: late data, restarts, crashes, sinks and triggers, on synthetic feeds."""

import inspect
import itertools
import time
from datetime import UTC, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.effort import effort
from tests.made_up import (
    AT_CITIGROUP,
    AT_GOLDMAN,
    make_timestamp,
    line,
    rows,
    make_square,
    table,
    make_trip,
    make_zone,
)
from tripflow import cli
from tripflow.operators.geofence import FenceIndex
from tripflow.operators.zones import index_zones
from tripflow.sources.layouts import get_fleet_column_name
from tripflow.sources.tables import watch_table
from tripflow.storage.batch_table import BatchTable
from tripflow.storage.files import list_dir
from tripflow.storage.workspace import get_checkpoint_dir
from tripflow.streaming import feed_jobs, zone_jobs, zone_tables
from tripflow.streaming.clock_guard import write_guarded_trip_counts
from tripflow.streaming.console import recorded_console
from tripflow.streaming.cooldown import write_notifications
from tripflow.streaming.event_matches import write_event_matches
from tripflow.streaming.fence_counts import update_fence_counts
from tripflow.streaming.fleet_counts import write_fleet_counts
from tripflow.streaming.replay import Replay
from tripflow.streaming.runner import BacklogTrigger, Polling
from tripflow.streaming.sinks import BatchDirectorySink

ONCE = BacklogTrigger()
NULL_POINT = (None, None)
# With a one-hour watermark delay, hour 0 is closed and hour 2 is still open at the second delivery.
DELIVERIES = [["00:10", "00:50", "03:30"], ["00:20", "02:10"], ["06:00"]]


class Folders:
    """The input, output and checkpoint directories of one streaming job."""

    def __init__(self, root: Path) -> None:
        self.watched, self.output, self.checkpoint = (
            str(root / name) for name in ("watched", "output", "checkpoint")
        )
        Path(self.watched).mkdir(parents=True)
        self._numbers = itertools.count()

    def __iter__(self):
        return iter((self.watched, self.output, self.checkpoint))

    @property
    def resuming(self) -> dict:
        """Options to resume from the checkpoint and run once, for jobs with no output directory."""
        return {"checkpoint_dir": self.checkpoint, "pace": ONCE}

    def add_lines(self, trips: list[dict]) -> None:
        Path(self.watched, f"{next(self._numbers)}.csv").write_text(
            "\n".join(map(line, trips))
        )

    def add_rows(self, records: list[dict], name: str = "taxi_trips") -> None:
        pq.write_table(
            table(name, records), Path(self.watched, f"{next(self._numbers)}.parquet")
        )

    def lose_last_commit(self) -> None:
        """Delete the latest commit to simulate a crash between writing and committing a batch."""
        last_commit = max(
            Path(self.checkpoint).glob("**/commits/[0-9]*"),
            key=lambda path: int(path.name),
        )
        for path in last_commit.parent.glob(f"*{last_commit.name}*"):
            path.unlink()


@pytest.fixture
def folders(tmp_path) -> Folders:
    return Folders(tmp_path)


@pytest.fixture(scope="module")
def zones(spark):
    fences = [
        make_zone(1, make_square(AT_GOLDMAN)),
        make_zone(2, make_square(AT_CITIGROUP)),
    ]
    return index_zones(spark.createDataFrame(table("zones", fences)))


@pytest.fixture
def zone_job(spark, folders, zones):
    def run(job, **options):
        trips = watch_table(spark, folders.watched, "taxi_trips")
        return job(
            trips, zones, folders.output, folders.checkpoint, pace=ONCE, **options
        )

    return run


@pytest.mark.parametrize(
    ("job", "callback", "emitted"),
    [
        (feed_jobs.publish_trip_counts, "on_batch", [{0: 2}, {}, {2: 1, 3: 1}]),
        (
            partial(feed_jobs.publish_site_trend_updates, width=3600, delay=3600),
            "on_batch",
            [{0: 2, 3: 1}, {2: 1}, {6: 1}],
        ),
        (
            feed_jobs.show_site_arrivals,
            "also",
            [{0: 2, 3: 1}, {0: 3, 2: 1, 3: 1}, {0: 3, 2: 1, 3: 1, 6: 1}],
        ),
    ],
    ids=["append", "update", "complete"],
)
def test_late_data_handling_per_output_mode(spark, folders, job, callback, emitted):
    def record_batch(batch_df, _batch_id):
        received.update({start.hour: count for start, _, count, *_ in rows(batch_df)})

    for times, expected in zip(DELIVERIES, emitted):
        received = {}
        folders.add_lines(
            [make_trip(make_timestamp(time_str), AT_GOLDMAN) for time_str in times]
        )
        job(spark, folders.watched, **folders.resuming, **{callback: record_batch})
        assert received == expected


@pytest.mark.parametrize(
    ("job", "row_count"),
    [
        (feed_jobs.ingest_feed, 11),
        (feed_jobs.write_trip_counts, 1),
        (feed_jobs.write_trip_counts_csv, 1),
        (feed_jobs.write_distinct_trip_counts, 1),
        (feed_jobs.write_site_arrivals, 1),
        (feed_jobs.log_site_alerts, 1),
    ],
)
def test_writes_exactly_once_across_restarts_and_crashes(
    spark, folders, job, row_count
):
    folders.add_lines(
        [make_trip(make_timestamp("01:05"), AT_GOLDMAN)] * 10
        + [make_trip(make_timestamp("09:00"), AT_GOLDMAN)]
    )
    written = rows(job(spark, *folders, pace=ONCE))
    assert len(written) == row_count
    assert rows(job(spark, *folders, pace=ONCE)) == written
    folders.lose_last_commit()
    assert rows(job(spark, *folders, pace=ONCE)) == written


def test_csv_output_uses_utc_and_omits_open_windows(spark, folders):
    folders.add_lines(
        [
            make_trip(make_timestamp(time_str))
            for time_str in ("21:59:59", "22:00", "23:59:59")
        ]
    )
    feed_jobs.write_trip_counts_csv(spark, *folders, pace=ONCE)
    text = "".join(path.read_text() for path in Path(folders.output).glob("*.csv"))
    assert text == "2021-11-07T21:00:00.000Z,2021-11-07T22:00:00.000Z,1\n"


@pytest.mark.parametrize("catalog_forgets", [False, True])
def test_appends_to_catalog_table_across_restarts(spark, folders, catalog_forgets):
    name = f"trend_{catalog_forgets:d}"
    for time_str, point in [
        ("01:00", AT_CITIGROUP),
        ("06:00", NULL_POINT),
        ("11:00", NULL_POINT),
    ]:
        folders.add_lines([make_trip(make_timestamp(time_str), point)])
        if catalog_forgets:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
        feed_jobs.write_site_trend_table(
            spark, folders.watched, name, folders.checkpoint, pace=ONCE
        )
    assert rows(spark.table(name)) == [
        (make_timestamp("01:00"), make_timestamp("01:10"), 0, 1),
        (make_timestamp("06:00"), make_timestamp("06:10"), 0, 0),
    ]
    assert all(path.endswith(".csv") for path in spark.table(name).inputFiles())


def test_console_shows_sorted_untruncated_rows_up_to_limit(spark, folders, capsys):
    folders.add_lines(
        [
            make_trip(make_timestamp(time_str), AT_GOLDMAN)
            for time_str in ("09:00", "07:00", "08:00")
        ]
    )
    feed_jobs.show_site_trend(
        spark, folders.watched, also=lambda *_: None, max_rows=2, pace=ONCE
    )
    stdout = capsys.readouterr().out
    data_rows = [row for row in stdout.splitlines() if row.startswith("|2021")]
    assert len(data_rows) == 2 and data_rows == sorted(data_rows)
    assert "only showing top 2 rows" in stdout


def test_builtin_console_sink_shows_sorted_untruncated_rows_up_to_limit(spark, folders):
    folders.add_lines(
        [
            make_trip(make_timestamp(t), AT_GOLDMAN)
            for t in ("09:00", "07:00", "08:00", "08:30")
        ]
    )
    with recorded_console(spark) as tables:
        query = feed_jobs.show_site_arrivals(
            spark, folders.watched, max_rows=2, pace=ONCE
        )
    sink = query.lastProgress.sink
    assert "Console" in sink.description and sink.numOutputRows == 3
    # Timestamps are displayed in the session time zone (UTC-03:30).
    assert tables == [
        [
            ["2021-11-07 03:30:00", "2021-11-07 04:30:00", "1"],
            ["2021-11-07 04:30:00", "2021-11-07 05:30:00", "2"],
        ]
    ]


def test_pre_epoch_row_is_counted_until_its_window_closes(spark, folders):
    pre_epoch = datetime(1969, 12, 31, 22, tzinfo=UTC)
    for _ in range(2):
        folders.add_lines([make_trip(pre_epoch), make_trip(make_timestamp("01:00"))])
        counts = feed_jobs.write_trip_counts(spark, *folders, pace=ONCE)
        assert rows(counts, "window_start", "event_count") == [(pre_epoch, 1)]


def test_line_with_many_extra_fields_is_counted(spark, folders):
    wide_line = line(make_trip(make_timestamp("01:00"))) + ",surplus" * 300_000
    Path(folders.watched, "wide.csv").write_text(
        f"{wide_line}\n{line(make_trip(make_timestamp('05:00')))}"
    )
    counts = feed_jobs.write_trip_counts(spark, *folders, pace=ONCE)
    assert rows(counts, "window_start", "event_count") == [(make_timestamp("01:00"), 1)]


def test_only_monitoring_jobs_have_default_timeout():
    trigger_params = {
        job.__name__: inspect.signature(job).parameters.get("pace") for job in cli.JOBS
    }
    assert {
        name: p.default for name, p in trigger_params.items() if p and p.default.timeout
    } == {
        "publish_trip_counts": Polling(every=10, timeout=600),
        "show_site_arrivals": Polling(every=600, timeout=600),
        "show_site_trend": Polling(every=600, timeout=600),
    }


@pytest.mark.parametrize("replayed", [False, True])
def test_timeout_during_batch_raises(spark, replayed):
    trigger = Polling(every=1, timeout=0.5)
    replay = Replay(spark, trigger)
    recorded_lines = table(
        "trip_lines",
        [{"delivery_no": 1, "line_text": line(make_trip(make_timestamp("01:00")))}],
    )
    feed_dir = replay.add_lines(spark.createDataFrame(recorded_lines))
    if not replayed:
        replay.deliver_all()
    with pytest.raises(TimeoutError, match="still at work"):
        feed_jobs.publish_trip_counts(
            spark,
            feed_dir,
            lambda *_: time.sleep(4),
            pace=replay if replayed else trigger,
        )


def test_future_timestamp_is_quarantined_once_without_advancing_watermark(
    spark, folders, tmp_path
):
    def run(run_no):
        trips = watch_table(spark, folders.watched, "taxi_trips")
        job_dirs = (folders.output, f"{tmp_path}/aside", folders.checkpoint)
        counts = write_guarded_trip_counts(trips, *job_dirs, run_no=run_no, pace=ONCE)
        return rows(counts.drop("window_end"))

    first_batch = [
        make_trip(make_timestamp("23:00"), received_at=make_timestamp("01:00")),
        make_trip(make_timestamp("01:10")),
    ]
    folders.add_rows(first_batch)
    assert run(1) == []
    folders.add_rows(
        [
            make_trip(make_timestamp("01:20")),
            make_trip(make_timestamp("03:00"), received_at=make_timestamp("02:00")),
        ]
    )
    assert run(2) == [(make_timestamp("01:00"), 2, 2)]
    quarantined_row = tuple(table("taxi_trips", first_batch).to_pylist()[0].values())
    assert rows(spark.read.parquet(f"{tmp_path}/aside")) == [quarantined_row]


def test_sink_stores_replayed_batch_once(spark, folders):
    sink = BatchDirectorySink(
        folders.output, "window_start timestamp, event_count bigint"
    )
    for times in (["01:00", "05:00"], ["09:00"]):
        folders.add_lines([make_trip(make_timestamp(time_str)) for time_str in times])
        feed_jobs.publish_trip_counts(spark, folders.watched, sink, **folders.resuming)
        folders.lose_last_commit()
    assert rows(sink.read(spark).drop("batch_id")) == [
        (make_timestamp("01:00"), 1),
        (make_timestamp("05:00"), 1),
    ]


def test_alerts_are_evaluated_across_batches_and_printed(spark, folders, capsys):
    for _ in range(2):
        assert "doubled" not in capsys.readouterr().out
        folders.add_lines([make_trip(make_timestamp("08:01"), AT_CITIGROUP)] * 5)
        feed_jobs.show_site_alerts(spark, folders.watched, **folders.resuming)
    assert (
        "Citigroup has doubled from 0 to 10 at 2021-11-07 08:10:00"
        in capsys.readouterr().out
    )


def test_polling_picks_up_new_files_and_stops_at_timeout(spark, folders):
    received = []

    def record_batch_and_add_input(batch_df, batch_id):
        received.extend(rows(batch_df))
        if batch_id == 0:
            folders.add_lines([make_trip(make_timestamp("05:00"))])

    folders.add_lines([make_trip(make_timestamp("01:00"))])
    start_time = time.monotonic()
    trigger = Polling(every=1, timeout=15)
    query = feed_jobs.publish_trip_counts(
        spark, folders.watched, record_batch_and_add_input, pace=trigger
    )
    assert not query.isActive and time.monotonic() - start_time >= trigger.timeout
    assert received == [(make_timestamp("01:00"), make_timestamp("02:00"), 1)]


def test_callback_error_fails_job_and_batch_is_replayed_on_restart(spark, folders):
    def fail_on_rows(batch_df, _batch_id):
        assert not batch_df.collect()

    folders.add_lines(
        [make_trip(make_timestamp("01:00")), make_trip(make_timestamp("05:00"))]
    )
    job = partial(feed_jobs.publish_trip_counts, **folders.resuming)
    with pytest.raises(StreamingQueryException):
        job(spark, folders.watched, fail_on_rows)
    received = []
    job(spark, folders.watched, lambda batch_df, _: received.extend(rows(batch_df)))
    assert received == [(make_timestamp("01:00"), make_timestamp("02:00"), 1)]


def test_job_preserves_session_config(spark, folders):
    conf_before = spark.conf.getAll
    feed_jobs.write_distinct_trip_counts(spark, *folders, pace=ONCE)
    assert spark.conf.getAll == conf_before


def test_durable_sink_requires_checkpoint(spark, folders):
    with pytest.raises(ValueError, match="checkpoint"):
        feed_jobs.write_trip_counts(
            spark, folders.watched, folders.output, None, pace=ONCE
        )


def test_per_feed_watermarks_persist_across_restarts(spark, folders, tmp_path):
    def deliver_and_run(fleet_folders, fleet, *times):
        column = get_fleet_column_name(fleet, "dropoff_datetime")
        fleet_folders.add_rows(
            [{column: make_timestamp(time_str)} for time_str in times], f"{fleet}_trips"
        )
        counts = write_fleet_counts(spark, yellow_folders.watched, *folders, pace=ONCE)
        return [(start.hour, *fleet_counts) for start, _, *fleet_counts in rows(counts)]

    yellow_folders = Folders(tmp_path / "yellow")
    assert deliver_and_run(yellow_folders, "yellow", "01:10", "04:10", "20:00") == []
    assert deliver_and_run(folders, "green", "01:20", "03:00") == [(1, 1, 1)]
    assert deliver_and_run(folders, "green", "01:30", "06:00") == [
        (1, 1, 1),
        (3, 0, 1),
        (4, 1, 0),
    ]


def test_dropped_late_trip_is_excluded_from_previous_window_count(folders, zone_job):
    first_window_trips = [make_trip(make_timestamp("01:05"), AT_GOLDMAN)] * 5
    # The trips with null coordinates advance the watermark to close each window in turn.
    folders.add_rows(
        [
            *first_window_trips,
            *[make_trip(make_timestamp("01:15"), AT_GOLDMAN)] * 10,
            make_trip(make_timestamp("05:10"), NULL_POINT),
        ]
    )
    assert rows(zone_job(zone_jobs.write_zone_alerts, run_no=1)) == []
    folders.add_rows(
        [*first_window_trips, make_trip(make_timestamp("05:20"), NULL_POINT)]
    )
    expected = [(1, make_timestamp("01:10"), make_timestamp("01:20"), 5, 10, 2)]
    assert rows(zone_job(zone_jobs.write_zone_alerts, run_no=2)) == expected
    folders.lose_last_commit()
    assert rows(zone_job(zone_jobs.write_zone_alerts, run_no=3)) == expected


def test_inactivity_is_reported_once_when_sixth_empty_window_closes(folders, zone_job):
    folders.add_rows(
        [
            make_trip(make_timestamp("01:05"), AT_GOLDMAN),
            make_trip(make_timestamp("03:09:59"), NULL_POINT),
        ]
    )
    assert rows(zone_job(zone_jobs.write_zone_silences, run_no=1)) == []
    for run_no, time_str in [(2, "03:10"), (3, "20:00")]:
        folders.add_rows([make_trip(make_timestamp(time_str), NULL_POINT)])
        inactivity_alerts = zone_job(zone_jobs.write_zone_silences, run_no=run_no)
        assert rows(inactivity_alerts) == [
            (1, make_timestamp("01:10"), make_timestamp("01:05"), 2)
        ]


def test_cooldown_state_persists_across_restarts_and_crashes(spark, folders):
    zone_id = 2**62 + 1
    for file_no, times in enumerate(
        [["01:00", "01:20"], ["01:50"], ["02:00", "02:50", "04:00"]]
    ):
        alerts = spark.createDataFrame(
            [(zone_id, make_timestamp(time_str), 10) for time_str in times],
            "zone_id bigint, window_start timestamp, current_count bigint",
        )
        pq.write_table(alerts.toArrow(), f"{folders.watched}/{file_no}.parquet")
        notifications = write_notifications(spark, *folders, pace=ONCE)
        folders.lose_last_commit()
    expected = {"01:00": 0, "02:00": 2, "04:00": 1}
    assert rows(notifications) == [
        (zone_id, make_timestamp(time_str), 10, suppressed_count)
        for time_str, suppressed_count in expected.items()
    ]


def test_replayed_batch_is_not_upserted_twice(folders, zone_job):
    folders.add_rows(
        [
            make_trip(make_timestamp("01:05"), AT_GOLDMAN),
            make_trip(make_timestamp("01:05", day=9), AT_GOLDMAN),
        ]
    )
    zone_job(zone_tables.upsert_zone_counts)
    folders.add_rows(
        [
            make_trip(make_timestamp(time_str), AT_GOLDMAN, delivery_no=2)
            for time_str in ("01:30", "02:00")
        ]
    )
    zone_job(zone_tables.upsert_zone_counts)
    folders.lose_last_commit()
    assert rows(zone_job(zone_tables.upsert_zone_counts)) == [
        (1, make_timestamp("01:00"), 2, 1, 2),
        (1, make_timestamp("02:00"), 1, 2, 2),
        (1, make_timestamp("01:00", day=9), 1, 1, 1),
    ]


def test_late_trip_merges_two_sessions_across_midnight(folders, zone_job):
    times = (
        make_timestamp("23:52"),
        make_timestamp("00:02", 8),
        make_timestamp("00:07:01", 8),
    )
    folders.add_rows([make_trip(dropoff, AT_GOLDMAN) for dropoff in times])
    assert zone_job(zone_tables.write_arrival_sessions).count() == 3
    folders.add_rows([make_trip(make_timestamp("23:57"), AT_GOLDMAN)])
    for _ in range(2):
        assert rows(zone_job(zone_tables.write_arrival_sessions)) == [
            (1, make_timestamp("23:52"), make_timestamp("00:02", 8), 3),
            (1, make_timestamp("00:07:01", 8), make_timestamp("00:07:01", 8), 1),
        ]
        folders.lose_last_commit()


def test_alert_is_raised_revised_and_withdrawn(folders, zone_job):
    deliveries = [
        (make_timestamp("00:00", 8), 10),
        (make_timestamp("23:50"), 5),
        (make_timestamp("23:59"), 1),
    ]
    for delivery_no, (dropoff, count) in enumerate(deliveries):
        folders.add_rows(
            [make_trip(dropoff, AT_GOLDMAN, delivery_no=delivery_no)] * count
        )
        revisions = zone_job(zone_tables.write_alert_revisions)
        folders.lose_last_commit()
    assert rows(revisions) == [
        (0, 1, make_timestamp("00:00", 8), "raised", 0, 10),
        (1, 1, make_timestamp("00:00", 8), "revised", 5, 10),
        (2, 1, make_timestamp("00:00", 8), "withdrawn", 6, 10),
    ]


def test_fence_index_above_broadcast_limit_gives_same_alerts(spark, folders):
    fences = spark.createDataFrame(
        table("zones", [make_zone(1, make_square(AT_GOLDMAN))])
    )
    index = FenceIndex.build(fences.select("zone_id", "ring"), broadcast_limit=0)
    spike_trips = [
        make_trip(make_timestamp(f"01:05:{second:02}"), AT_GOLDMAN)
        for second in range(40)
    ]
    folders.add_rows([*spike_trips, make_trip(make_timestamp("09:00"), NULL_POINT)])
    trips = watch_table(spark, folders.watched, "taxi_trips")
    alerts = zone_jobs.write_zone_alerts(
        trips, index, folders.output, **folders.resuming
    )
    assert rows(alerts) == [
        (1, make_timestamp("01:00"), make_timestamp("01:10"), 0, 40, 0)
    ]


def test_batch_reads_only_affected_partitions_and_cleans_up_temp_files(
    spark, folders, zone_job, tmp_path, monkeypatch
):
    def spy_read(table, days=None, original_read=BatchTable.read):
        df = original_read(table, days)
        if days is not None:
            scanned_partitions.update(
                Path(path).parent.parent.name for path in df.inputFiles()
            )
        return df

    monkeypatch.setattr(BatchTable, "read", spy_read)
    event_folders = Folders(tmp_path / "events")
    checkpoints_before = list_dir(spark, get_checkpoint_dir(spark))
    for day in (1, 9, 5):
        period = {
            "starts_at": make_timestamp("01:00", day),
            "ends_at": make_timestamp("02:00", day),
        }
        event_folders.add_rows(
            [{"event_id": day, "ring": make_square(AT_GOLDMAN), **period}],
            "event_zones",
        )
        folders.add_rows([make_trip(make_timestamp("01:30", day), AT_GOLDMAN)])
        scanned_partitions = set()
        zone_job(zone_tables.upsert_zone_counts)
        trips = watch_table(spark, folders.watched, "taxi_trips")
        events = watch_table(spark, event_folders.watched, "event_zones")
        matches = write_event_matches(
            trips, events, event_folders.output, event_folders.checkpoint, pace=ONCE
        )
        assert scanned_partitions == {f"day={18931 + day}"}
    assert (
        matches.count() == 3
        and list_dir(spark, get_checkpoint_dir(spark)) == checkpoints_before
    )


def test_event_matching_fails_on_null_trip_id(spark, folders, tmp_path):
    folders.add_rows([make_trip(make_timestamp("01:00"), trip_id=None)])
    trips = watch_table(spark, folders.watched, "taxi_trips")
    events = watch_table(spark, Folders(tmp_path / "events").watched, "event_zones")
    with pytest.raises(StreamingQueryException, match="no trip_id"):
        write_event_matches(trips, events, folders.output, **folders.resuming)


def test_trips_and_events_match_once_regardless_of_arrival_order(
    spark, folders, tmp_path
):
    def build_event(event_id, delivery_no, point):
        period = {
            "starts_at": make_timestamp("01:00"),
            "ends_at": make_timestamp("02:00"),
        }
        return {
            "event_id": event_id,
            "delivery_no": delivery_no,
            "ring": make_square(point),
            **period,
        }

    def run():
        trips = watch_table(spark, folders.watched, "taxi_trips")
        events = watch_table(spark, event_folders.watched, "event_zones")
        matches = write_event_matches(
            trips, events, folders.output, folders.checkpoint, pace=ONCE
        )
        return rows(matches, "event_id", "trip_id", "matched_in")

    event_folders = Folders(tmp_path / "events")
    folders.add_rows(
        [
            make_trip(make_timestamp("01:00"), AT_GOLDMAN),
            make_trip(make_timestamp("01:30"), AT_CITIGROUP),
        ]
    )
    event_folders.add_rows([build_event(7, 1, AT_GOLDMAN)], "event_zones")
    assert run() == [(7, 0, 1)]
    late_trips = [(2, make_timestamp("01:59:59")), (3, make_timestamp("02:00"))]
    folders.add_rows(
        [
            make_trip(dropoff, AT_GOLDMAN, trip_id=trip_id, delivery_no=2)
            for trip_id, dropoff in late_trips
        ]
    )
    event_folders.add_rows(
        [build_event(7, 2, AT_GOLDMAN), build_event(8, 2, AT_CITIGROUP)], "event_zones"
    )
    assert run() == [(7, 0, 1), (7, 2, 2), (8, 1, 2)]
    folders.lose_last_commit()
    assert run() == [(7, 0, 1), (7, 2, 2), (8, 1, 2)]


@pytest.fixture
def fence_job(spark, folders, zones, tmp_path):
    event_folders = Folders(tmp_path / "events")

    def run(*new_events):
        if new_events:
            event_folders.add_rows(list(new_events), "event_zones")
        events = watch_table(spark, event_folders.watched, "event_zones")
        job_dirs = (folders.output, folders.checkpoint)
        return rows(
            update_fence_counts(spark, folders.watched, zones, events, *job_dirs)
        )

    return run


def make_event(event_id, **columns):
    period = {"starts_at": make_timestamp("01:00"), "ends_at": make_timestamp("02:00")}
    return {
        "event_id": event_id,
        "delivery_no": 1,
        "ring": make_square(AT_GOLDMAN),
        **period,
        **columns,
    }


def test_fence_counts_read_each_trip_once_per_step(spark, folders, fence_job):
    folders.add_lines([make_trip(make_timestamp("01:30"), AT_GOLDMAN)] * 1000)
    fence_job(make_event(7))
    folders.add_lines([make_trip(make_timestamp("01:45"), AT_GOLDMAN)] * 1000)
    with effort(spark) as metrics:
        assert fence_job() == [
            ("event", 7, make_timestamp("01:00"), 2000),
            ("zone", 1, make_timestamp("01:00"), 2000),
        ]
    # Five reads per new trip: ingest, match zones, partition by day, match events, count matches.
    assert metrics["rows_read"] < 5 * 1000 + 100


def test_fence_counts_handle_batches_without_trips_and_malformed_events(
    spark, folders, fence_job
):
    # Synthetic input: non-trip lines, trips with null coordinates or times, and malformed events.
    arrival = make_trip(make_timestamp("01:30"), AT_GOLDMAN)
    folders.add_lines(
        [
            arrival,
            arrival,
            make_trip(None),
            make_trip(make_timestamp("01:30"), NULL_POINT),
        ]
    )
    assert fence_job() == [("zone", 1, make_timestamp("01:00"), 2)]
    folders.add_lines([arrival | {"taxi_type": None}])
    year_long_event = make_event(8, ends_at=datetime(2022, 11, 7, tzinfo=UTC))
    fence_job(
        make_event(7),
        make_event(7),
        make_event(None),
        year_long_event,
        make_event(9, ring=None),
        make_event(10, ends_at=None),
    )
    folders.add_lines([make_trip(make_timestamp("01:40"), AT_GOLDMAN)])
    assert fence_job(make_event(7)) == [
        ("event", 7, make_timestamp("01:00"), 3),
        ("event", 8, make_timestamp("01:00"), 3),
        # An event with a null ID is not matched to its previous count.
        ("event", None, make_timestamp("01:00"), 1),
        ("zone", 1, make_timestamp("01:00"), 3),
    ]
    stored = spark.read.parquet(f"{folders.output}/trips")
    assert rows(stored, "trip_id") == [(trip_id,) for trip_id in range(5)]


def test_events_are_recovered_after_crash_before_write(folders, fence_job, monkeypatch):
    def add_or_fail(table, batch_df, batch_id, original_add=BatchTable.add):
        if table.folder.endswith("/events"):
            raise OSError("cut short")
        original_add(table, batch_df, batch_id)

    folders.add_lines([make_trip(make_timestamp("01:30"), AT_GOLDMAN)])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="cut short"
    ):
        patch.setattr(BatchTable, "add", add_or_fail)
        fence_job(make_event(7))
    assert fence_job() == [
        ("event", 7, make_timestamp("01:00"), 1),
        ("zone", 1, make_timestamp("01:00"), 1),
    ]
