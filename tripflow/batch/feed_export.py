"""Export trips as feed files, so historical data can be replayed through the streaming jobs."""

import sys
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.clock import utc_text
from tripflow.functions.fields import format_field
from tripflow.functions.trips import EVENT_TIME, is_fleet_trip
from tripflow.operators.records import filter_timed_trips
from tripflow.sources.layouts import LAYOUTS, RECORD_TYPES
from tripflow.storage import files

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def export_feed(records: DataFrame, output_dir: str) -> None:
    """Export timestamped fleet trips in their fleet's layout, one feed file per drop-off minute.

    Values that the feed parser could not read back become empty fields. Tasks write to hidden
    temporary files and rename each on completion, so reruns and task retries are idempotent.
    ``output_dir`` must be accessible to PyArrow from the executors.
    """
    minute_label = F.regexp_replace(
        utc_text(EVENT_TIME), r" (\d\d):(\d\d):\d\d$", "-$1$2"
    )
    formatted_trips = filter_timed_trips(records).select(
        F.concat(F.lit("feed-"), minute_label, F.lit(".csv")).alias("file_name"),
        *(
            format_field(F.col(name), type_name).alias(name)
            for name, type_name in RECORD_TYPES.items()
        ),
    )
    line_exprs = (
        F.when(is_fleet_trip(fleet), F.concat_ws(",", *layout))
        for fleet, layout in LAYOUTS.items()
    )
    lines = formatted_trips.select(
        "file_name", F.coalesce(*line_exprs).cast("binary").alias("line")
    )
    files.make_dirs(records.sparkSession, output_dir)
    write_partition = partial(
        _write_files, folder=files.get_qualified_uri(records.sparkSession, output_dir)
    )
    sorted_lines = lines.repartition("file_name").sortWithinPartitions(
        "file_name", "line"
    )
    sorted_lines.mapInArrow(write_partition, "file_name string").write.save(
        format="noop", mode="append"
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    file_system, root = FileSystem.from_uri(folder)
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for file_name, file_rows in groupby(rows, itemgetter(0)):
        temp_path = f"{root}/_unfinished-{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path, buffer_size=2**16) as stream:
            stream.writelines(line + b"\n" for _, line in file_rows)
        file_system.move(temp_path, f"{root}/{file_name}")
        yield pa.record_batch({"file_name": [file_name]})
