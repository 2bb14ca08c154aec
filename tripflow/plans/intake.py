"""Ingestion queries: parsing and combining feeds, data quality checks and late data handling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.batch import corrections
from tripflow.batch.feed import load_feed, quarantine_lines, write_feed_reports
from tripflow.batch.feed_export import export_feed
from tripflow.batch.feed_repair import repair_lines
from tripflow.batch.trip_store import TripStore, get_delivery_days, merge_delivery
from tripflow.functions.clock import HOUR, format_local_time
from tripflow.operators import false_alarms, quality
from tripflow.operators.lateness import sweep_watermark_delays
from tripflow.operators.records import parse_dropoff_times, parse_records, union_fleets
from tripflow.operators.windows import flatten_window, window_count
from tripflow.operators.zones import index_zones
from tripflow.plans.offices import spike_filter
from tripflow.sources.feed import TIME_FIELD_COUNT, read_feed, split_lines
from tripflow.sources.layouts import FLEETS, RECORD_COLUMNS
from tripflow.sources.tables import read_lines, read_table, read_trips, read_zones
from tripflow.storage.scratch import ScratchScope
from tripflow.storage.workspace import make_unique_dir_path

_LOCAL_TIME_ZONE = "America/New_York"


def csv_prefix_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the four leading fields common to both layouts from non-empty lines (null if invalid)."""
    raw = read_feed(spark, _write_feed_csv_files(spark, data_dir), TIME_FIELD_COUNT)
    return parse_records(raw, RECORD_COLUMNS[:TIME_FIELD_COUNT])


def normalize_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the mixed-layout CSV feed into a typed, date-partitioned table and return its rows."""
    trips = load_feed(
        spark,
        _write_feed_csv_files(spark, data_dir),
        make_unique_dir_path(spark, "trips"),
    )
    return trips.drop("source_file")


def union_trip_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the two fleets' trip feeds under a common schema."""
    feeds = {fleet: read_table(spark, data_dir, f"{fleet}_trips") for fleet in FLEETS}
    return union_fleets(feeds, keep=["delivery_no"])


def minute_feed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both fleets' trips to per-minute feed files and read them back."""
    feed_dir = make_unique_dir_path(spark, "feed")
    export_feed(union_trip_types(spark, data_dir), feed_dir)
    records = parse_records(
        read_feed(spark, feed_dir), keep=["source_file", "fields_found"]
    )
    file_name = F.substring_index("source_file", "/", -1).alias("file_name")
    return records.select(
        file_name, F.col("fields_found").alias("field_count"), *RECORD_COLUMNS
    )


def local_time_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per UTC hour, interpreting feed timestamps as New York local time."""
    lines = parse_dropoff_times(
        split_lines(read_lines(spark, data_dir), TIME_FIELD_COUNT), _LOCAL_TIME_ZONE
    )
    local_start = format_local_time("window_start", _LOCAL_TIME_ZONE).alias(
        "local_start"
    )
    counts = flatten_window(window_count(lines, HOUR))
    return counts.select("window_start", "window_end", local_start, "event_count")


def feed_combined_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four batch feed reports and return hourly trips, office arrivals and alerts."""
    feed_dir = _write_feed_csv_files(spark, data_dir)
    return write_feed_reports(
        spark, feed_dir, make_unique_dir_path(spark, "reports")
    ).by_hour()


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed lines quarantined as malformed or lacking a valid location, with reasons."""
    lines = quarantine_lines(
        read_lines(spark, data_dir), make_unique_dir_path(spark, "quarantine")
    )
    return lines.quarantined.select("file_name", "line_no", "reason", "line_text")


def feed_line_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed lines that become valid trips after their delimiter or tag is repaired."""
    repaired = repair_lines(
        read_lines(spark, data_dir), make_unique_dir_path(spark, "repairs")
    )
    return repaired.drop("original_text")


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each field per layout: missing, unparseable and valid counts, and value range."""
    return quality.profile_fields(read_lines(spark, data_dir))


def feed_file_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals with no feed files, which indicate an outage rather than low trip volume."""
    return quality.find_file_gaps(read_lines(spark, data_dir))


def alert_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return office building alerts, flagging those that missing feed files may have caused."""
    files = quality.summarize_feed_files(read_lines(spark, data_dir))
    return false_alarms.with_feed_coverage(spike_filter(spark, data_dir), files)


def resent_record_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zone spikes that are caused or masked by duplicate records."""
    trips = read_trips(spark, data_dir)
    zones = read_zones(spark, data_dir)
    return false_alarms.find_spikes_changed_by_duplicates(trips, zones)


def trip_plausibility_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each meter vendor for implausible timestamps or coordinates that would skew counts."""
    return quality.audit_plausibility(read_trips(spark, data_dir))


def trip_dedup_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each delivery into the trip store and return the deduplicated records."""
    records = read_trips(spark, data_dir)
    store = TripStore(spark, make_unique_dir_path(spark, "store"))
    with ScratchScope() as scratch:
        pairs = F.collect_set(F.struct("delivery_no", "day"))
        delivery_days = scratch.store(get_delivery_days(records), pairs=pairs)
        for delivery_no in _delivery_numbers(delivery_days.select("delivery_no").rows):
            days = [
                day
                for number, day in delivery_days.measures["pairs"]
                if number == delivery_no
            ]
            merge_delivery(store, records, delivery_no, days)
    return store.read().select(
        "trip_id", "first_delivery_no", "copy_count", "last_received_at"
    )


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped, emitted and pending trips for each window width and watermark delay."""
    trips = read_trips(spark, data_dir)
    return sweep_watermark_delays(
        trips, window_minutes=(10, 60), delay_minutes=(0, 10, 60, 240, 1440)
    )


def late_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published counts with late rows the stream dropped and return the changed hours."""
    feed = corrections.RecordedFeed(read_lines(spark, data_dir))
    table = corrections.published_hours(spark, make_unique_dir_path(spark, "hours"))
    corrections.store_published_hours(table, feed)
    corrections.reconcile_late_lines(
        table, feed, make_unique_dir_path(spark, "late-lines")
    )
    return table.read().filter("late_count > 0").drop("dropoff_date")


def zone_counts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily zone arrivals after backfilling the dates affected by the latest delivery."""
    trips = read_trips(spark, data_dir)
    zone_index = index_zones(read_zones(spark, data_dir))
    latest_delivery_no = max(_delivery_numbers(trips), default=0)
    table = corrections.daily_zone_counts(spark, make_unique_dir_path(spark, "days"))
    corrections.store_daily_zone_counts(
        table, trips.filter(F.col("delivery_no") < latest_delivery_no), zone_index
    )
    corrections.backfill_daily_zone_counts(table, trips, zone_index, latest_delivery_no)
    columns = [
        "dropoff_date",
        "zone_id",
        "arrival_count",
        "count_before",
        "day_rebuilt",
    ]
    return table.read().select(*columns)


def _write_feed_csv_files(spark: SparkSession, data_dir: str) -> str:
    """Write the archived feed lines as raw CSV files and return the output directory."""
    feed_dir = make_unique_dir_path(spark, "feed")
    read_lines(spark, data_dir).select("line_text").write.text(feed_dir)
    return feed_dir


def _delivery_numbers(rows: DataFrame) -> list[int]:
    return sorted(
        row.delivery_no for row in rows.select("delivery_no").distinct().collect()
    )
