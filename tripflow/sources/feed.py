"""Readers for the raw feed: directories of headerless CSV files that mix both fleets' layouts.

Fields are read by position, as strings, into ``field_0``, ``field_1`` and so on. There is no quote
handling, trimming or type inference. Missing and empty fields are null; extra fields are ignored.
:func:`tripflow.operators.records.parse_records` then assigns column names and types.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.sources.layouts import LAYOUTS

# Leading fields needed in both layouts for timestamps, timestamps and coordinates, and all fields.
TIME_FIELD_COUNT = 4
POINT_FIELD_COUNT = 12
MAX_FIELD_COUNT = max(map(len, LAYOUTS.values()))


def field_name(position: int) -> str:
    """Return the raw column name for a zero-based field position."""
    return f"field_{position}"


def read_feed(
    spark: SparkSession, folder: str, field_count: int = MAX_FIELD_COUNT
) -> DataFrame:
    """Read the leading fields and ``source_file`` of non-empty lines in ``folder``, recursively."""
    raw_df = spark.read.text(folder, recursiveFileLookup=True)
    lines = raw_df.select(F.col("value").alias("line_text"), "_metadata.file_path")
    return _parse_leading_fields(
        lines.withColumnRenamed("file_path", "source_file"), field_count
    )


def read_feed_stream(
    spark: SparkSession, folder: str, field_count: int = MAX_FIELD_COUNT
) -> DataFrame:
    """Stream the leading fields of every non-empty line, reading each new file once."""
    return _parse_leading_fields(read_feed_lines_stream(spark, folder), field_count)


def read_feed_lines_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the unparsed feed lines as ``line_text``."""
    return spark.readStream.text(folder, recursiveFileLookup=True).toDF("line_text")


def split_lines(lines: DataFrame, field_count: int = MAX_FIELD_COUNT) -> DataFrame:
    """Split ``line_text`` into raw columns and record how many are present in ``fields_found``."""
    line_prefix = F.substring_index("line_text", ",", field_count)
    field_exprs = (
        f"nullif(get(fields, {position}), '') AS {field_name(position)}"
        for position in range(field_count)
    )
    return (
        lines.withColumn("fields", F.split(line_prefix, ","))
        .selectExpr("*", "size(fields) AS fields_found", *field_exprs)
        .drop("fields")
    )


def _parse_leading_fields(lines: DataFrame, field_count: int) -> DataFrame:
    return split_lines(lines.filter("line_text != ''"), field_count).drop("line_text")
