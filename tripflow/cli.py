"""Command-line interface: ``python -m tripflow COMMAND ...``.

Each job's arguments are generated from its function signature, so the two stay in sync.
"""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession

from tripflow.batch import corrections
from tripflow.batch.feed import load_feed, quarantine_lines, write_feed_reports
from tripflow.batch.feed_export import export_feed
from tripflow.batch.feed_repair import repair_lines
from tripflow.batch.trip_store import TripStore, merge_delivery
from tripflow.operators.zones import index_zones
from tripflow.plans.catalogue import QUERIES
from tripflow.session import build_session
from tripflow.sources.sites import Site
from tripflow.sources.tables import read_table_at, watch_table
from tripflow.streaming import feed_jobs, zone_jobs, zone_tables
from tripflow.streaming.clock_guard import write_guarded_trip_counts
from tripflow.streaming.cooldown import write_notifications
from tripflow.streaming.event_matches import write_event_matches
from tripflow.streaming.fence_counts import update_fence_counts
from tripflow.streaming.fleet_counts import write_fleet_counts
from tripflow.streaming.runner import BacklogTrigger, Polling

JOBS = (
    feed_jobs.publish_trip_counts,
    feed_jobs.show_site_arrivals,
    feed_jobs.show_site_trend,
    feed_jobs.show_site_alerts,
    feed_jobs.log_site_alerts,
    feed_jobs.write_trip_counts,
    feed_jobs.write_trip_counts_csv,
    feed_jobs.write_distinct_trip_counts,
    feed_jobs.write_site_arrivals,
    feed_jobs.write_site_trend_table,
    feed_jobs.publish_site_trend_updates,
    feed_jobs.ingest_feed,
    zone_jobs.write_zone_alerts,
    zone_jobs.write_zone_silences,
    zone_jobs.write_sliding_arrivals,
    zone_jobs.write_hourly_peaks,
    zone_tables.upsert_zone_counts,
    zone_tables.write_alert_revisions,
    zone_tables.write_arrival_sessions,
    write_notifications,
    write_event_matches,
    write_fleet_counts,
    write_guarded_trip_counts,
    update_fence_counts,
    load_feed,
    export_feed,
    repair_lines,
    write_feed_reports,
    quarantine_lines,
    merge_delivery,
    corrections.store_published_hours,
    corrections.reconcile_late_lines,
    corrections.store_daily_zone_counts,
    corrections.backfill_daily_zone_counts,
)

_HELP = {
    "input_dir": "the folder to read or watch",
    "yellow_dir": "the watched folder of the yellow fleet's Parquet files",
    "green_dir": "the watched folder of the green fleet's Parquet files",
    "trips": "a watched folder of Parquet trip records",
    "events": "a watched folder of Parquet event zones",
    "zones": "the Parquet table of zones",
    "records": "the Parquet table of trip records",
    "lines": "the Parquet table of archived feed lines",
    "feed": "the Parquet table of archived feed lines",
    "store": "the folder of the table of distinct records",
    "hours": "the folder of the table of published hours",
    "counts": "the folder of the table of daily zone arrivals",
    "delivery_no": "the number of the delivery",
    "late_dir": "the folder for the lines that came too late",
    "quarantine_dir": "the folder for the rows that are set aside",
    "output_dir": "the folder to write to",
    "checkpoint_dir": "where the job keeps its progress",
    "table": "the name of the table to write to",
    "table_dir": "where the table's files go, if not in the warehouse",
    "width": "the length of a window in seconds",
    "slide": "the seconds between the starts of two windows",
    "delay": "the seconds by which the watermark trails the newest drop-off",
    "lead": "the seconds by which a drop-off may be dated after its receipt",
    "gap": "the longest pause within a wave, in seconds",
    "cooldown": "the least seconds between two notifications of a zone",
    "quiet_windows": "how many empty windows make a silence",
    "max_rows": "the most rows to print",
    "run_no": "the number with which this run marks its rows",
    "time_zone": "the zone in which the feed writes its times",
}

# Readers for path arguments that are opened before being passed to the job.
_SOURCE_READERS: dict[str, Callable[[SparkSession, str], object]] = {
    "trips": partial(watch_table, name="taxi_trips"),
    "events": partial(watch_table, name="event_zones"),
    "zones": lambda spark, path: index_zones(read_table_at(spark, path, "zones")),
    "records": partial(read_table_at, name="taxi_trips"),
    "lines": partial(read_table_at, name="trip_lines"),
    "feed": lambda spark, path: corrections.RecordedFeed(
        read_table_at(spark, path, "trip_lines")
    ),
    "store": TripStore,
    "hours": corrections.published_hours,
    "counts": corrections.daily_zone_counts,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command in the given Spark session, or in a new one if none is given."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command is _list_queries:
        _list_queries()
        return
    # Set the session time zone so windows are displayed in the feed's time zone.
    session_conf = {"spark.sql.session.timeZone": options.get("time_zone", "UTC")}
    command(spark or build_session(settings=session_conf), **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tripflow", description="Windowed, geofenced trip analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    list_parser = subparsers.add_parser("queries", help="List the ready-made queries.")
    list_parser.set_defaults(command=_list_queries)

    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a folder of tables."
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one that `queries` lists"
    )
    query_parser.add_argument(
        "data_dir", help="the folder that holds the Parquet tables"
    )
    query_parser.add_argument(
        "--output-dir", help="a new folder for the result; else it is previewed"
    )
    query_parser.set_defaults(command=_run_query)

    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=_docstring_summary(job),
            description=inspect.getdoc(job),
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_argument(job_parser, parameter)
        job_parser.set_defaults(command=partial(_run_job, job))
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    add = parser.add_argument
    name = parameter.name
    default = parameter.default
    arg_type = int if parameter.annotation is int else str
    if name == "pace":
        add(
            "--every",
            type=int,
            default=default.every,
            help="seconds between looks for new files",
        )
        add(
            "--timeout",
            type=float,
            default=default.timeout,
            help="seconds to run; 0 for no end",
        )
        add(
            "--once",
            action="store_true",
            help="work off the files that are new, then stop",
        )
    elif name == "rule":
        add(
            "--factor",
            type=float,
            default=default.factor,
            help="the growth that is a spike",
        )
        add(
            "--min-count",
            type=int,
            default=default.min_count,
            help="the least count of a spike",
        )
    elif name == "sites":
        add(
            "--sites",
            type=_read_sites,
            default=argparse.SUPPRESS,
            help=_docstring_summary(_read_sites),
        )
    elif name in _HELP and default is inspect.Parameter.empty:
        add(name, type=arg_type, help=_HELP[name])
    elif name in _HELP:
        add(
            "--" + name.replace("_", "-"),
            type=arg_type,
            default=default,
            help=_HELP[name],
        )


def _run_job(job: Callable, spark: SparkSession, **options: object) -> None:
    parameters = inspect.signature(job).parameters
    if "spark" in parameters:
        options["spark"] = spark
    if "pace" in parameters:
        polling_trigger = Polling(options.pop("every"), options.pop("timeout") or None)
        options["pace"] = BacklogTrigger() if options.pop("once") else polling_trigger
    if "rule" in parameters:
        thresholds = {name: options.pop(name) for name in ("factor", "min_count")}
        options["rule"] = replace(parameters["rule"].default, **thresholds)
    for name in _SOURCE_READERS.keys() & options.keys():
        options[name] = _SOURCE_READERS[name](spark, options[name])
    job(**options)


def _run_query(
    spark: SparkSession, name: str, data_dir: str, output_dir: str | None
) -> None:
    result = QUERIES[name](spark, data_dir)
    if output_dir is None:
        result.show(truncate=False)
    else:
        result.write.parquet(output_dir)


def _list_queries() -> None:
    for name, query in QUERIES.items():
        print(f"{name:30}{_docstring_summary(query)}")


def _read_sites(path: str) -> list[Site]:
    """Read a JSON list of sites (name, label and outline) to monitor instead of the offices."""
    try:
        return [
            Site(**site) for site in json.loads(Path(path).read_text(encoding="utf-8"))
        ]
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]
