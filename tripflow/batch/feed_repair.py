"""Repair feed lines with the wrong delimiter or a malformed or mismatched fleet tag."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.geometry import is_valid
from tripflow.functions.trips import dropoff_point
from tripflow.operators.records import (
    DROPOFF_COLUMNS,
    filter_timed_trips,
    parse_records,
)
from tripflow.sources.feed import POINT_FIELD_COUNT, split_lines
from tripflow.sources.layouts import FLEETS, LAYOUTS
from tripflow.storage.files import read_dir_or_empty


def repair_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Repair malformed lines and write the recovered trips as feed files to a new ``feed`` directory.

    The sibling ``origins`` directory records each line's file name, line number, ``original_text``,
    ``repaired_text`` and the ``repairs`` applied. These audit rows are returned.
    """
    repaired = repaired_lines(lines)
    repaired.write.parquet(f"{output_dir}/origins")
    audit_rows = read_dir_or_empty(
        lines.sparkSession, f"{output_dir}/origins", repaired.schema
    )
    audit_rows.select("repaired_text").write.text(f"{output_dir}/feed")
    return audit_rows


def repaired_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that repairs turn into fleet trips with a valid drop-off time and point."""
    repair_steps = {
        "separator": _normalise_delimiters,
        "spelling": _normalise_tag,
        "layout": _infer_tag_from_layout,
    }
    df = lines.select("file_name", "line_no", F.col("line_text").alias("original_text"))
    text, applied_repairs = F.col("original_text"), []
    for name, repair in repair_steps.items():
        # Wrap each step in explode() so it is evaluated once, not inlined into every later filter.
        df = df.withColumn(name, F.explode(F.array(repair(text))))
        applied_repairs.append(F.when(F.col(name) != text, name))
        text = F.col(name)
    changed_lines = df.filter(text != F.col("original_text")).withColumns(
        {"repairs": F.concat_ws(",", *applied_repairs), "line_text": text}
    )
    output_columns = ["file_name", "line_no", "repairs", "line_text", "original_text"]
    raw_records = split_lines(changed_lines, POINT_FIELD_COUNT)
    trips = filter_timed_trips(
        parse_records(raw_records, DROPOFF_COLUMNS, keep=output_columns)
    )
    valid_trips = trips.filter(is_valid(dropoff_point())).select(*output_columns)
    return valid_trips.withColumnRenamed("line_text", "repaired_text")


def _normalise_delimiters(text: Column) -> Column:
    return F.when(text.contains(","), text).otherwise(
        F.replace(text, F.lit(";"), F.lit(","))
    )


def _normalise_tag(text: Column) -> Column:
    tag = F.translate(
        F.trim(_extract_tag(text)), string.ascii_uppercase, string.ascii_lowercase
    )
    return _replace_tag(text, F.when(tag.isin(*FLEETS), tag))


def _infer_tag_from_layout(text: Column) -> Column:
    """Infer the fleet tag from the store-and-forward flag's position, which differs by layout."""
    fields = F.split(F.substring_index(text, ",", POINT_FIELD_COUNT), ",")
    matching_fleets = F.array_compact(
        F.array(
            *(
                F.when(
                    F.get(fields, layout.index("store_and_fwd_flag")).isin("Y", "N"),
                    fleet,
                )
                for fleet, layout in LAYOUTS.items()
            )
        )
    )
    can_infer_tag = _extract_tag(text).isin("", *FLEETS) & (
        F.size(matching_fleets) == 1
    )
    return _replace_tag(text, F.when(can_infer_tag, matching_fleets[0]))


def _extract_tag(text: Column) -> Column:
    return F.substring_index(text, ",", 1)


def _replace_tag(text: Column, tag: Column) -> Column:
    """Replace the line's first field with ``tag``, unless ``tag`` is null."""
    return F.coalesce(
        F.concat(tag, F.substr(text, F.length(_extract_tag(text)) + 1)), text
    )
