"""Builders for synthetic test data: trips, feed lines and geofences."""

import cmath
import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tripflow.sources.layouts import LAYOUTS, RECORD_TYPES, get_fleet_column_name

AT_GOLDMAN = (-74.0141, 40.7146)
AT_CITIGROUP = (-74.011, 40.721)
ELSEWHERE = (-73.98, 40.76)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_ARROW_TYPES = {
    "string": pa.string(),
    "timestamp": _TIMESTAMP_TYPE,
    "int": pa.int32(),
    "double": pa.float64(),
}
_RING_TYPE = pa.list_(pa.struct({"longitude": pa.float64(), "latitude": pa.float64()}))
_TABLE_COLUMNS = {
    "trip_lines": {
        "file_name": pa.string(),
        "line_no": pa.int64(),
        "delivery_no": pa.int32(),
        "received_at": _TIMESTAMP_TYPE,
        "line_text": pa.string(),
    },
    "taxi_trips": {
        "trip_id": pa.int64(),
        "delivery_no": pa.int32(),
        "received_at": _TIMESTAMP_TYPE,
        **{name: _ARROW_TYPES[type_name] for name, type_name in RECORD_TYPES.items()},
    },
    **{
        f"{fleet}_trips": {
            **{
                get_fleet_column_name(fleet, name): _ARROW_TYPES[RECORD_TYPES[name]]
                for name in layout
            },
            "delivery_no": pa.int32(),
        }
        for fleet, layout in LAYOUTS.items()
    },
    "zones": {
        "zone_id": pa.int64(),
        "zone_label": pa.string(),
        "zone_kind": pa.string(),
        "ring": _RING_TYPE,
    },
    "event_zones": {
        "event_id": pa.int64(),
        "delivery_no": pa.int32(),
        "event_name": pa.string(),
        "starts_at": _TIMESTAMP_TYPE,
        "ends_at": _TIMESTAMP_TYPE,
        "ring": _RING_TYPE,
    },
}
_TABLE_COLUMNS["unchecked_trips"] = _TABLE_COLUMNS["taxi_trips"]


def make_timestamp(time_of_day: str, day: int = 7) -> datetime:
    """Return a UTC timestamp in November 2021 from ``HH:MM`` with optional seconds."""
    return datetime.fromisoformat(f"2021-11-{day:02} {time_of_day}").replace(tzinfo=UTC)


def make_trip(
    dropoff: datetime | None, point: tuple = ELSEWHERE, **columns: object
) -> dict:
    """Build a default ten-minute yellow taxi trip with the given dropoff time and location."""
    return {
        "delivery_no": 1,
        "received_at": dropoff or make_timestamp("12:00"),
        "taxi_type": "yellow",
        "vendor_id": "1",
        "pickup_datetime": dropoff and dropoff - timedelta(minutes=10),
        "dropoff_datetime": dropoff,
        "pickup_longitude": -73.99,
        "pickup_latitude": 40.75,
        "dropoff_longitude": point[0],
        "dropoff_latitude": point[1],
        "passenger_count": 1,
        "trip_distance": 2.5,
        "total_amount": 13.3,
        **columns,
    }


def line(record: dict) -> str:
    """Serialize a record as a feed line, using the yellow layout unless its taxi type is green."""
    layout = LAYOUTS.get(record["taxi_type"], LAYOUTS["yellow"])
    return ",".join(_format_field(record.get(name)) for name in layout)


def ring(*vertices: tuple | None) -> list:
    return [
        vertex and {"longitude": vertex[0], "latitude": vertex[1]}
        for vertex in vertices
    ]


def make_square(centre: tuple, half_width: float = 0.001) -> list:
    (west, east), (south, north) = (
        (coord - half_width, coord + half_width) for coord in centre
    )
    return ring((west, south), (east, south), (east, north), (west, north))


def make_star(centre: tuple, radii: Sequence[float]) -> list[tuple]:
    """Return one vertex per radius, at evenly spaced angles around a centre."""
    offsets = (
        cmath.rect(radius, math.tau * i / len(radii)) for i, radius in enumerate(radii)
    )
    return [(centre[0] + offset.real, centre[1] + offset.imag) for offset in offsets]


def make_zone(
    zone_id: int, vertices: list | None, kind: str | None = "building", label=None
) -> dict:
    return {
        "zone_id": zone_id,
        "zone_label": label,
        "zone_kind": kind,
        "ring": vertices,
    }


def table(name: str, records: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named schema. Trip IDs and line numbers default to the row index."""
    indexed_records = [
        {"trip_id": i, "line_no": i, **record} for i, record in enumerate(records)
    ]
    return pa.Table.from_pylist(indexed_records, pa.schema(_TABLE_COLUMNS[name]))


def create_df(spark: SparkSession, name: str, records: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(table(name, records))


def write_tables(folder: Path, **records: Sequence[dict]) -> str:
    """Write every table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in _TABLE_COLUMNS:
        pq.write_table(table(name, records.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timestamps in UTC and nulls last."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    sorted_table = arrow_table.sort_by(
        [(name, "ascending") for name in arrow_table.column_names]
    )
    return [tuple(record.values()) for record in sorted_table.to_pylist()]


def _format_field(value: object) -> str:
    if isinstance(value, datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S")
    return "" if value is None else str(value)
