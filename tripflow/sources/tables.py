"""Readers for the Parquet tables. Schemas are explicit, so reading triggers no Spark job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.sources.layouts import (
    LAYOUTS,
    RECORD_SCHEMA,
    RECORD_TYPES,
    get_fleet_column_name,
)

RING_TYPE = "array<struct<longitude: double, latitude: double>>"
_TRIP_SCHEMA = (
    f"trip_id bigint, delivery_no int, received_at timestamp, {RECORD_SCHEMA}"
)


def _build_fleet_schema(fleet: str) -> str:
    fields = (
        f"{get_fleet_column_name(fleet, name)} {RECORD_TYPES[name]}"
        for name in LAYOUTS[fleet]
    )
    return ", ".join([*fields, "delivery_no int"])


SCHEMAS = {
    "trip_lines": (
        "file_name string, line_no bigint, delivery_no int, received_at timestamp, line_text string"
    ),
    "taxi_trips": _TRIP_SCHEMA,
    "unchecked_trips": _TRIP_SCHEMA,
    "yellow_trips": _build_fleet_schema("yellow"),
    "green_trips": _build_fleet_schema("green"),
    "zones": f"zone_id bigint, zone_label string, zone_kind string, ring {RING_TYPE}",
    "event_zones": (
        "event_id bigint, delivery_no int, event_name string,"
        f" starts_at timestamp, ends_at timestamp, ring {RING_TYPE}"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return read_table_at(spark, f"{data_dir}/{name}.parquet", name)


def read_table_at(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet file or directory using the named table's schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def watch_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream Parquet files from ``folder``, recursively, using the named table's schema."""
    return spark.readStream.schema(SCHEMAS[name]).parquet(
        folder, recursiveFileLookup=True
    )


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed, uncleaned trip records."""
    return read_table(spark, data_dir, "taxi_trips")


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed archive, one row per CSV line."""
    return read_table(spark, data_dir, "trip_lines")


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the temporary event geofences, including duplicate rows."""
    return read_table(spark, data_dir, "event_zones")


def read_zones(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    """Read the permanent geofences, filtered by exact match on ``kinds`` if any are given."""
    zones = read_table(spark, data_dir, "zones")
    return zones.filter(F.col("zone_kind").isin(*kinds)) if kinds else zones
