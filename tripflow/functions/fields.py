"""Strict parsing and formatting of the feed's text fields.

A plain cast would accept ``nan``, ``1e3``, padded numbers and dates without a time, letting
misaligned or corrupt fields through. Here a field must match its type's pattern exactly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions.clock import from_wall_clock, utc_text

# The regex that a well-formed field of each type must match.
_FIELD_PATTERNS = {
    "timestamp": r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
    "double": r"-?\d+(?:\.\d+)?",
    "int": r"-?\d{1,9}",
}


def parse_field(text: Column, type_name: str, time_zone: str = "UTC") -> Column:
    """Parse a field, returning null if it is malformed. Timestamps are local to ``time_zone``."""
    if type_name == "string":
        return text
    well_formed = F.when(text.rlike(rf"\A{_FIELD_PATTERNS[type_name]}\z"), text)
    if type_name == "timestamp":
        return from_wall_clock(well_formed.try_cast("timestamp_ntz"), time_zone)
    return well_formed.try_cast(type_name)


def format_field(value: Column, type_name: str) -> Column:
    """Format ``value`` to round-trip through :func:`parse_field`, or as empty text if it cannot.

    Timestamps are rounded down to whole seconds.
    """
    formatters = {"timestamp": utc_text, "double": _format_plain_decimal}
    text = (
        formatters[type_name](value)
        if type_name in formatters
        else value.cast("string")
    )
    pattern = _FIELD_PATTERNS.get(type_name, r"[^,\r\n]*")
    return F.coalesce(F.regexp_extract(text, rf"\A{pattern}\z", 0), F.lit(""))


def _format_plain_decimal(number: Column) -> Column:
    """Format a double without scientific notation: ``1.5E-4`` becomes ``0.00015``."""
    text = number.cast("string")
    digits = F.translate(F.substring_index(text, "E", 1), "-.", "")
    exponent = F.substring_index(text, "E", -1).try_cast("int")
    padded = F.concat(
        F.repeat(F.lit("0"), -exponent), digits, F.repeat(F.lit("0"), exponent)
    )
    point_pos = F.greatest(exponent, F.lit(0)) + 2
    plain_text = F.concat(
        F.when(number < 0, "-").otherwise(""),
        F.overlay(padded, F.lit("."), point_pos, 0),
    )
    return F.when(text.contains("E"), plain_text).otherwise(text)
