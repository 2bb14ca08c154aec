"""Batch jobs that load historical feed files, build reports and quarantine invalid lines."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.clock import HOUR, utc_date, window_start
from tripflow.functions.trips import EVENT_TIME, is_fleet_trip
from tripflow.operators.quality import with_rejection_reason
from tripflow.operators.records import (
    DROPOFF_COLUMNS,
    filter_fleet_trips,
    parse_records,
)
from tripflow.operators.sites import site_alerts, with_site_flags
from tripflow.operators.spikes import DOUBLING_RULE, SpikeRule, with_previous_count
from tripflow.operators.stages import break_codegen_stage
from tripflow.operators.windows import (
    flatten_window,
    time_window,
    window_conditional_counts,
)
from tripflow.sources.feed import POINT_FIELD_COUNT, read_feed
from tripflow.sources.sites import OFFICES, Site
from tripflow.storage.dated_table import DatePartitionedTable
from tripflow.storage.files import list_dir, read_dir_or_empty
from tripflow.storage.workspace import materialize


class FeedReports(NamedTuple):
    """The four feed reports. Each is stored in a directory named after its field."""

    hourly_trips: DataFrame
    hourly_arrivals: DataFrame
    trend: DataFrame
    alerts: DataFrame

    def by_hour(self) -> DataFrame:
        """Join the trip, arrival and alert counts into one row per hour."""
        hour_start = window_start("window_start", HOUR).alias("window_start")
        arrival_counts = self.hourly_arrivals.selectExpr(
            "window_start", "event_count AS arrival_count"
        )
        alert_counts = self.alerts.groupBy(hour_start).agg(
            F.count("*").alias("alert_count")
        )
        return (
            self.hourly_trips.drop("window_end")
            .join(arrival_counts, "window_start", "left")
            .join(alert_counts, "window_start", "left")
            .fillna(0)
        )


class QuarantineResult(NamedTuple):
    """The accepted and quarantined lines returned by :func:`quarantine_lines`."""

    accepted: DataFrame
    quarantined: DataFrame


def load_feed(
    spark: SparkSession, input_dir: str, output_dir: str, *, time_zone: str = "UTC"
) -> DataFrame:
    """Load fleet trips from feed files into one typed table, partitioned by drop-off date.

    Each row records the path of its ``source_file``. New files are appended, and reloading a file
    replaces only that file's rows. Feed files span minutes, so each task writes to few partitions
    and no shuffle is needed.
    """
    raw_lines = read_feed(spark, input_dir)
    trips = filter_fleet_trips(
        parse_records(raw_lines, time_zone=time_zone, keep=["source_file"])
    )
    dated_trips = trips.withColumn("dropoff_date", utc_date(EVENT_TIME))
    table = DatePartitionedTable(spark, output_dir, dated_trips.schema)
    file_listing = spark.read.format("binaryFile").load(
        input_dir, recursiveFileLookup=True
    )
    input_files = file_listing.select(F.col("_metadata.file_path").alias("source_file"))

    def join_input_files(df: DataFrame, how: str) -> DataFrame:
        return df.join(input_files, "source_file", how)

    existing_file_dates = table.read().select("source_file", "dropoff_date").distinct()
    if reloaded_days := table.days_of(
        join_input_files(existing_file_dates, "left_semi")
    ):
        affected_days = {*reloaded_days, *table.days_of(dated_trips)}
        table.rewrite(
            affected_days,
            lambda df: join_input_files(df, "left_anti").unionByName(dated_trips),
        )
    else:
        table.append(dated_trips)
    return table.read()


def write_feed_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    sites: Sequence[Site] = OFFICES,
    rule: SpikeRule = DOUBLING_RULE,
    time_zone: str = "UTC",
) -> FeedReports:
    """Write the hourly trip, hourly arrival, site trend and alert reports, overwriting old ones.

    The input is scanned once into per-window counts, from which all four reports are derived.
    """
    if HOUR % rule.width:
        raise ValueError(f"windows of {rule.width} seconds do not add up to hours")
    records = parse_records(
        read_feed(spark, input_dir, POINT_FIELD_COUNT), DROPOFF_COLUMNS, time_zone
    )
    site_conditions = {f"{site.name}_count": F.col(f"at_{site.name}") for site in sites}
    conditions = {
        "lines": F.lit(True),
        "trips": is_fleet_trip(),
        "arrivals": F.greatest(F.lit(False), *site_conditions.values()),
        **site_conditions,
    }
    flagged_records = with_site_flags(break_codegen_stage(records), sites)
    counts = materialize(
        flatten_window(
            window_conditional_counts(flagged_records, rule.width, conditions)
        )
    )

    def sum_by_hour(count_col: str) -> DataFrame:
        hourly_groups = counts.filter(F.col(count_col) > 0).groupBy(
            time_window(HOUR, time="window_start")
        )
        return flatten_window(hourly_groups.agg(F.sum(count_col).alias("event_count")))

    site_columns = [F.col(f"{site.name}_count").alias(site.name) for site in sites]
    site_counts = counts.unpivot("window_start", site_columns, "zone", "current_count")
    reports = FeedReports(
        hourly_trips=sum_by_hour("lines"),
        hourly_arrivals=sum_by_hour("arrivals"),
        trend=counts.filter("trips > 0").select(
            "window_start", "window_end", *site_conditions
        ),
        alerts=site_alerts(
            with_previous_count(site_counts, ["zone"], rule.width), sites, rule
        ),
    )
    stored_reports = {}
    for name, report in reports._asdict().items():
        report.write.parquet(f"{output_dir}/{name}", mode="overwrite")
        stored_reports[name] = read_dir_or_empty(
            spark, f"{output_dir}/{name}", report.schema
        )
    return FeedReports(**stored_reports)


def quarantine_lines(lines: DataFrame, output_dir: str) -> QuarantineResult:
    """Write each line to ``verdict=accepted`` or, with its reason, to ``verdict=quarantined``.

    Both partitions are written in one pass and one commit, so every line lands in exactly one.
    """
    if list_dir(lines.sparkSession, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    verdict = F.when(F.isnull("reason"), "accepted").otherwise("quarantined")
    classified_lines = with_rejection_reason(lines).withColumn("verdict", verdict)
    classified_lines.write.partitionBy("verdict").parquet(output_dir, mode="append")
    stored_lines = read_dir_or_empty(
        lines.sparkSession, output_dir, classified_lines.schema
    )
    return QuarantineResult(
        accepted=stored_lines.filter("verdict = 'accepted'").drop("verdict", "reason"),
        quarantined=stored_lines.filter("verdict = 'quarantined'").drop("verdict"),
    )
