"""Tests for the command-line interface."""

import json

import pyarrow.parquet as pq
import pytest

from tests.made_up import (
    ELSEWHERE,
    make_timestamp,
    line,
    rows,
    make_square,
    table,
    make_trip,
    write_tables,
    make_zone,
)
from tripflow import cli
from tripflow.plans.catalogue import QUERIES
from tripflow.streaming.zone_tables import ArrivalCountsTable


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert (
        exc_info.value.code == 0 and "positional arguments" in capsys.readouterr().out
    )


def test_queries_are_listed(capsys):
    cli.main(["queries"])
    assert [row.split()[0] for row in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_query_writes_result_to_output_dir(spark, tmp_path):
    data_dir = write_tables(tmp_path, taxi_trips=[make_trip(make_timestamp("08:30"))])
    cli.main(
        ["query", "window_count", data_dir, "--output-dir", f"{tmp_path}/out"], spark
    )
    assert rows(spark.read.parquet(f"{tmp_path}/out")) == [
        (make_timestamp("08:00"), make_timestamp("09:00"), 1)
    ]


def test_site_alerts_accept_custom_sites_and_thresholds(spark, tmp_path, capsys):
    polygon = [list(vertex.values()) for vertex in make_square(ELSEWHERE)]
    sites_path = tmp_path / "sites.json"
    sites_path.write_text(
        json.dumps([{"name": "hall", "label": "Town Hall", "outline": polygon}])
    )
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "a.csv").write_text(line(make_trip(make_timestamp("08:01"))))
    options = ["--once", "--sites", str(sites_path), "--min-count", "1"]
    cli.main(["show-site-alerts", f"{tmp_path}/feed", *options], spark)
    assert "arrivals to Town Hall has doubled from 0 to 1" in capsys.readouterr().out


def test_zone_jobs_consume_ingested_feed(spark, tmp_path):
    write_tables(tmp_path, zones=[make_zone(3, make_square(ELSEWHERE))])
    (tmp_path / "feed").mkdir()
    trips = [
        *[make_trip(make_timestamp("08:01"))] * 10,
        make_trip(make_timestamp("08:15")),
    ]
    (tmp_path / "feed" / "a.csv").write_text("\n".join(map(line, trips)))
    for command, *paths in [
        ("ingest-feed", "feed", "trips", "c1"),
        ("write-zone-alerts --delay 300", "trips", "zones.parquet", "alerts", "c2"),
        ("write-notifications", "alerts", "sent", "c3"),
    ]:
        cli.main(
            [*command.split(), *(f"{tmp_path}/{name}" for name in paths), "--once"],
            spark,
        )
    assert rows(spark.read.parquet(f"{tmp_path}/sent")) == [
        (3, make_timestamp("08:00"), 10, 0)
    ]


def test_event_matches_and_zone_counts_recover_from_lost_checkpoint_commits(
    spark, tmp_path
):
    period = {"starts_at": make_timestamp("08:00"), "ends_at": make_timestamp("09:00")}
    event = {"event_id": 7, "delivery_no": 1, "ring": make_square(ELSEWHERE), **period}
    write_tables(tmp_path, zones=[make_zone(3, make_square(ELSEWHERE))])
    for name in ("feed", "events"):
        (tmp_path / name).mkdir()
    pq.write_table(table("event_zones", [event]), tmp_path / "events" / "a.parquet")
    for name in ("a.csv", "b.csv"):
        (tmp_path / "feed" / name).write_text(
            f"{line(make_trip(make_timestamp('08:01')))}\n" * 2
        )
        for command, *paths in [
            ("ingest-feed", "feed", "trips", "c1"),
            ("write-event-matches", "trips", "events", "pairs", "c2"),
            ("upsert-zone-counts", "trips", "zones.parquet", "counts", "c3"),
        ]:
            cli.main(
                [command, *(f"{tmp_path}/{name}" for name in paths), "--once"], spark
            )
        for commit in tmp_path.glob("c?/**/commits/*"):
            commit.unlink()
    pairs = rows(
        spark.read.parquet(f"{tmp_path}/pairs"), "event_id", "trip_id", "matched_in"
    )
    assert pairs == [(7, 0, 1), (7, 1, 1), (7, 2, 2), (7, 3, 2)]
    counts_df = ArrivalCountsTable(spark, f"{tmp_path}/counts", "zone_id", 3600).read()
    assert rows(counts_df) == [(3, make_timestamp("08:00"), 4, 1, 2)]


@pytest.mark.parametrize(
    ("command", "row_count"),
    [
        ("quarantine-lines {0}/trip_lines.parquet {0}/out", 2),
        ("merge-delivery {0}/out {0}/taxi_trips.parquet 2", 1),
        ("reconcile-late-lines {0}/out {0}/trip_lines.parquet {0}/late", 1),
        (
            "backfill-daily-zone-counts {0}/out {0}/taxi_trips.parquet {0}/zones.parquet 2",
            1,
        ),
    ],
)
def test_table_maintenance_commands_write_expected_row_counts(
    spark, tmp_path, command, row_count
):
    trips = [
        make_trip(make_timestamp("09:00")),
        make_trip(make_timestamp("01:00"), delivery_no=2),
    ]
    lines = [
        {"delivery_no": record["delivery_no"], "line_text": line(record)}
        for record in trips
    ]
    write_tables(
        tmp_path,
        taxi_trips=trips,
        trip_lines=lines,
        zones=[make_zone(3, make_square(ELSEWHERE))],
    )
    cli.main([arg.format(tmp_path) for arg in command.split()], spark)
    assert (
        spark.read.parquet(f"{tmp_path}/out", recursiveFileLookup=True).count()
        == row_count
    )
