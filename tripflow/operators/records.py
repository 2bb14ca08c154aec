"""Normalize fleet-specific record layouts to a common schema, in batch or streaming queries."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.fields import parse_field
from tripflow.functions.geometry import is_valid
from tripflow.functions.trips import (
    EVENT_TIME,
    dropoff_point,
    is_fleet_trip,
    pickup_point,
)
from tripflow.operators.stages import break_codegen_stage
from tripflow.sources.feed import field_name
from tripflow.sources.layouts import (
    LAYOUTS,
    RECORD_COLUMNS,
    RECORD_TYPES,
    get_fleet_column_name,
)

DROPOFF_COLUMNS = ("taxi_type", EVENT_TIME, "dropoff_longitude", "dropoff_latitude")
_FIELDS_PER_STEP = 6


def parse_records(
    raw_df: DataFrame,
    columns: Sequence[str] = RECORD_COLUMNS,
    time_zone: str = "UTC",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse ``columns`` from the raw fields using the layout for each line's fleet tag.

    Both layouts are parsed in a single pass. Columns at the same position in all layouts are
    parsed regardless of the tag; the others are null for an unknown tag. Input columns listed in
    ``keep`` are passed through.
    """
    exprs = [
        parse_field(_select_raw_field(name), RECORD_TYPES[name], time_zone).alias(name)
        for name in columns
    ]
    records = raw_df
    for start in range(0, len(exprs), _FIELDS_PER_STEP):
        # Use a generator to parse each field once; otherwise each later filter inlines the parsing.
        parsed = F.inline(F.array(F.struct(*exprs[start : start + _FIELDS_PER_STEP])))
        records = (break_codegen_stage(records) if start else records).select(
            "*", parsed
        )
    return records.select(*keep, *columns)


def parse_dropoff_times(
    raw_df: DataFrame, time_zone: str = "UTC", keep: Sequence[str] = ()
) -> DataFrame:
    """Parse drop-off times regardless of fleet tag, dropping lines without a valid one."""
    return parse_records(raw_df, [EVENT_TIME], time_zone, keep).filter(
        F.isnotnull(EVENT_TIME)
    )


def parse_dropoffs(raw_df: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Parse drop-off times and coordinates, keeping fleet trips with a valid drop-off time."""
    return filter_timed_trips(parse_records(raw_df, DROPOFF_COLUMNS, time_zone))


def filter_fleet_trips(records: DataFrame, *fleets: str) -> DataFrame:
    """Keep records whose tag exactly matches one of ``fleets`` (default: any known fleet)."""
    return records.filter(is_fleet_trip(*fleets))


def filter_timed_trips(records: DataFrame) -> DataFrame:
    """Keep fleet trips with a non-null drop-off time."""
    return filter_fleet_trips(records).filter(F.isnotnull(EVENT_TIME))


def filter_routed_trips(records: DataFrame) -> DataFrame:
    """Keep fleet trips with valid pick-up and drop-off coordinates."""
    return filter_fleet_trips(records).filter(
        is_valid(pickup_point()) & is_valid(dropoff_point())
    )


def normalize_column_names(feed: DataFrame, fleet: str) -> DataFrame:
    """Rename the columns of a fleet's typed feed to match the common schema."""
    return feed.withColumnsRenamed(
        {get_fleet_column_name(fleet, name): name for name in LAYOUTS[fleet]}
    )


def union_fleets(feeds: Mapping[str, DataFrame], keep: Sequence[str] = ()) -> DataFrame:
    """Normalize the per-fleet feeds to the common schema and union them by column name.

    Rows whose tag does not match their feed are dropped. Missing columns are filled with nulls.
    """
    fleet_dfs = []
    for fleet, feed in feeds.items():
        missing = RECORD_TYPES.keys() - LAYOUTS[fleet]
        trips = filter_fleet_trips(normalize_column_names(feed, fleet), fleet)
        filled = trips.withColumns(
            {name: F.lit(None).cast(RECORD_TYPES[name]) for name in missing}
        )
        fleet_dfs.append(filled.select(*RECORD_COLUMNS, *keep))
    return reduce(DataFrame.unionByName, fleet_dfs)


def _select_raw_field(column: str) -> Column:
    positions = {
        tag: layout.index(column) for tag, layout in LAYOUTS.items() if column in layout
    }
    first, *others = positions.values()
    if len(positions) == len(LAYOUTS) and all(position == first for position in others):
        return F.col(field_name(first))
    tag = F.col(field_name(0))
    cases = (
        F.when(tag == fleet, F.col(field_name(index)))
        for fleet, index in positions.items()
    )
    return F.coalesce(*cases)
