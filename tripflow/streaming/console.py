"""Capture the output of Spark's built-in console sink."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

Table = list[list[str]]


@contextmanager
def recorded_console(spark: SparkSession) -> Iterator[list[Table]]:
    """Capture console sink output, yielding a list that is filled with the parsed tables on exit.

    The tables are still printed to stdout. Only queries started by this thread are captured, and
    each table is truncated to the sink's row limit.
    """
    jvm, tables = spark._jvm, []
    console = getattr(getattr(jvm.scala, "Console$"), "MODULE$")
    original_stdout = console.out()
    buffer = jvm.java.io.ByteArrayOutputStream()
    tee_stream = jvm.org.apache.commons.io.output.TeeOutputStream(
        original_stdout, buffer
    )
    console.setOutDirect(jvm.java.io.PrintStream(tee_stream, True, "UTF-8"))
    try:
        yield tables
    finally:
        console.setOutDirect(original_stdout)
    for batch_output in re.split(
        r"^Batch: \d+$", buffer.toString("UTF-8"), flags=re.MULTILINE
    )[1:]:
        _header, *lines = (
            line for line in batch_output.splitlines() if line.startswith("|")
        )
        tables.append(
            [[cell.strip() for cell in line.split("|")[1:-1]] for line in lines]
        )
