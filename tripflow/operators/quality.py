"""Data quality checks for feed, trip and geofence errors that would distort the counts."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.clock import DAY, HOUR, MINUTE, seconds_between, add_seconds
from tripflow.functions.fields import parse_field
from tripflow.functions.geometry import has_finite_vertices, is_valid, ring_area_m2
from tripflow.functions.rings import is_self_intersecting
from tripflow.functions.trips import (
    EVENT_TIME,
    dropoff_point,
    duration_seconds,
    is_fleet_trip,
    pickup_point,
)
from tripflow.operators.ordering import with_next_values
from tripflow.operators.records import DROPOFF_COLUMNS, parse_records
from tripflow.sources.feed import MAX_FIELD_COUNT, split_lines
from tripflow.sources.layouts import LAYOUTS, RECORD_TYPES

# A feed file is named for the minute in which its lines were collected.
_FILE_NAME_PATTERN = r"\Afeed-(\d{4}-\d\d-\d\d)-(\d\d)(\d\d)\.csv\z"


def with_rejection_reason(lines: DataFrame) -> DataFrame:
    """Add ``reason``: the first validation check that ``line_text`` fails, or null if valid."""
    passthrough_cols = [*lines.columns, "fields_found"]
    records = parse_records(split_lines(lines), DROPOFF_COLUMNS, keep=passthrough_cols)
    required_field_count = _layout_attribute(len)
    reason = (
        F.when(F.col("line_text") == "", "empty_line")
        .when(required_field_count.isNull(), "unknown_type")
        .when(F.col("fields_found") < required_field_count, "too_few_fields")
        .when(F.isnull(EVENT_TIME), "bad_dropoff_time")
        .when(~is_valid(dropoff_point()).eqNullSafe(True), "bad_dropoff_point")
    )
    return records.select(*lines.columns, reason.alias("reason"))


def profile_fields(lines: DataFrame) -> DataFrame:
    """Return missing, unparseable and parseable counts and numeric range per layout and field."""
    taxi_type = F.col("taxi_type")
    position = F.col("field_position")
    types = _layout_attribute(lambda layout: [RECORD_TYPES[name] for name in layout])
    # Pad short lines with commas so that absent fields become empty strings.
    padded = F.split(
        F.concat("line_text", F.lit("," * MAX_FIELD_COUNT)), ",", MAX_FIELD_COUNT + 1
    )
    raw_fields = F.posexplode(F.slice(padded, 1, F.size("types"))).alias(
        "field_position", "text"
    )
    fields = (
        lines.withColumn("taxi_type", F.substring_index("line_text", ",", 1))
        .filter(is_fleet_trip())
        .withColumn("types", types)
        .select(taxi_type, "types", raw_fields)
        .withColumn("type", F.get("types", position))
    )

    text, field_type = F.col("text"), F.col("type")
    is_missing = text == ""
    number = (
        F.when(is_missing, None)
        .when(field_type == "double", parse_field(text, "double"))
        .when(field_type == "int", parse_field(text, "int"))
    )
    is_timestamp = (field_type == "timestamp") & parse_field(
        text, "timestamp"
    ).isNotNull()
    is_string = (field_type == "string") & ~is_missing
    parsed = fields.withColumns(
        {"number": number, "other_readable": is_timestamp | is_string}
    )
    is_parseable = F.isnotnull("number") | F.col("other_readable")
    profile = parsed.groupBy(taxi_type, position).agg(
        F.count_if(is_missing).alias("missing_count"),
        F.count_if(~is_missing & ~is_parseable).alias("unreadable_count"),
        F.count_if(is_parseable).alias("readable_count"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )
    field_name = F.get(_layout_attribute(list), position).alias("field_name")
    return profile.select(taxi_type, position, field_name, *profile.columns[2:])


def summarize_feed_files(lines: DataFrame) -> DataFrame:
    """Return the ``minute`` and ``line_count`` of each feed file with a valid name."""
    name = F.col("file_name")
    time_str = F.when(
        name.rlike(_FILE_NAME_PATTERN),
        F.regexp_replace(name, _FILE_NAME_PATTERN, "$1 $2:$3:00"),
    )
    # The generator blocks predicate pushdown, so names are parsed per file rather than per line.
    minute = F.explode(F.array(parse_field(time_str, "timestamp"))).alias("minute")
    counts = lines.groupBy(name).agg(F.count("*").alias("line_count"))
    return counts.select(minute, "line_count").filter("minute IS NOT NULL")


def find_file_gaps(lines: DataFrame) -> DataFrame:
    """Find ranges of minutes with no feed file, with the line counts of the adjacent files."""
    files = summarize_feed_files(lines).withColumn(
        "file", F.struct("minute", "line_count")
    )
    gap_start = add_seconds("minute", MINUTE)
    next_file = F.get("following", 0)
    return (
        with_next_values(files, "file", ["minute"])
        .filter(next_file.minute > gap_start)
        .select(
            gap_start.alias("gap_start"),
            next_file.minute.alias("gap_end"),
            F.floor(seconds_between(gap_start, next_file.minute) / MINUTE).alias(
                "missing_minutes"
            ),
            F.col("line_count").alias("lines_before"),
            next_file.line_count.alias("lines_after"),
        )
    )


def audit_plausibility(
    records: DataFrame, max_duration: int = 6 * HOUR, max_age: int = 30 * DAY
) -> DataFrame:
    """Count records per vendor that fail each time or coordinate check, and those that pass all."""
    dropoff = F.col(EVENT_TIME)
    violations = {
        "no_time": F.isnull("pickup_datetime") | dropoff.isNull(),
        "bad_duration": ~duration_seconds().between(1, max_duration),
        "bad_clock": ~dropoff.between(
            add_seconds("received_at", -max_age), F.col("received_at")
        ),
        "bad_point": ~(is_valid(pickup_point()) & is_valid(dropoff_point())).eqNullSafe(
            True
        ),
    }
    return (
        records.withColumns(violations)
        .groupBy("vendor_id")
        .agg(
            F.count("*").alias("trip_count"),
            *(F.count_if(name).alias(f"{name}_count") for name in violations),
            F.count_if(~F.greatest(*violations)).alias("clean_count"),
        )
    )


def validate_rings(geofences: DataFrame) -> DataFrame:
    """Replace ``ring`` with its ``vertex_count``, validation ``status`` and, if valid, its area."""
    ring = F.col("ring")
    structural_error = (
        F.when(ring.isNull() | (F.size(ring) == 0), "missing")
        .when(~has_finite_vertices(ring), "bad_vertex")
        .when(F.size(F.array_distinct(ring)) < 3, "too_short")
    )
    self_intersects = is_self_intersecting(F.when(F.isnull("status"), ring))
    status = F.coalesce("status", F.when(self_intersects, "self_crossing"), F.lit("ok"))
    return (
        geofences.withColumns(
            {"vertex_count": F.array_size(ring), "status": structural_error}
        )
        .withColumn("status", status)
        .withColumn("area_m2", F.when(F.col("status") == "ok", ring_area_m2(ring)))
        .drop("ring")
    )


def _layout_attribute(getter: Callable[[Sequence[str]], object]) -> Column:
    """Return ``getter(layout)`` for each row's fleet tag, or null if the tag is unknown."""
    cases = (
        F.when(is_fleet_trip(tag), F.lit(getter(layout)))
        for tag, layout in LAYOUTS.items()
    )
    return F.coalesce(*cases)
