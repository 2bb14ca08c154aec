"""Run a streaming job on recorded data by replaying it into the job's input directories."""

from collections import defaultdict
from collections.abc import Callable, Iterator
from threading import Timer

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripflow.storage import files
from tripflow.storage.workspace import make_unique_dir_path
from tripflow.streaming.runner import Polling


class Replay:
    """Replays recorded rows unchanged into input directories, in ``delivery_no`` order.

    Also implements :class:`~tripflow.streaming.runner.TriggerPolicy`: a job using this policy fully
    processes each delivery, including watermark updates and output, before the next is published.
    Each delivery is published atomically by renaming its directory. Two renames are not atomic
    together, so a job with several input directories must use :meth:`restart_per_delivery` instead.

    With ``polling``, the job polls at that trigger's interval and must process all deliveries
    within its timeout.
    """

    def __init__(self, spark: SparkSession, polling: Polling | None = None) -> None:
        self._spark = spark
        self._polling = polling or Polling(every=0)
        self._root = make_unique_dir_path(spark, "replay")
        self._moves: dict[int, list[tuple[str, str]]] = defaultdict(list)
        self.output_dir = self.folder("output")
        self.checkpoint_dir = self.folder("checkpoint")
        self.delivery_no: int | None = None

    def folder(self, name: str) -> str:
        """Return a path under this replay's root directory."""
        return f"{self._root}/{name}"

    def add_lines(self, lines: DataFrame) -> str:
        """Stage ``line_text`` as headerless CSV files and return the input directory to watch."""
        return self._prepare("feed", lines, ["line_text"], "text")

    def add_rows(self, name: str, df: DataFrame) -> str:
        """Stage ``df`` as Parquet files and return the input directory to watch."""
        return self._prepare(name, df, df.columns, "parquet")

    def outstanding(self) -> list[int]:
        """Return the pending delivery numbers in ascending order."""
        return sorted(self._moves)

    def deliveries(self) -> Iterator[int]:
        """Publish one delivery per iteration to all its input directories and yield its number."""
        for self.delivery_no in self.outstanding():
            for staged_path, target_path in self._moves.pop(self.delivery_no):
                files.move(self._spark, staged_path, target_path)
            yield self.delivery_no

    def deliver_all(self) -> None:
        """Publish all pending deliveries immediately."""
        list(self.deliveries())

    def restart_per_delivery(self, job: Callable[[int], DataFrame]) -> DataFrame:
        """Run ``job`` after each delivery, or once if there are none, and return its last result."""
        if not self._moves:
            return job(0)
        return [job(delivery_no) for delivery_no in self.deliveries()][-1]

    def trigger(self, writer: DataStreamWriter) -> DataStreamWriter:
        return self._polling.trigger(writer)

    def wait(self, query: StreamingQuery) -> None:
        timeout_timer = Timer(self._polling.timeout, query.stop)
        timeout_timer.start()
        try:
            for _ in self.deliveries():
                query.processAllAvailable()
                if not query.isActive:
                    raise query.exception() or self._polling.interruption()
        finally:
            timeout_timer.cancel()

    def _prepare(
        self, name: str, df: DataFrame, columns: list[str], file_format: str
    ) -> str:
        staging_dir = self.folder(f"prepared/{name}")
        input_dir = self.folder(f"watched/{name}")
        staged_df = df.select(*columns, F.col("delivery_no").alias("delivery"))
        staged_df.write.partitionBy("delivery").save(staging_dir, file_format)
        files.make_dirs(self._spark, input_dir)
        for entry in files.list_dir(self._spark, staging_dir):
            if entry.startswith("delivery="):
                delivery_no = int(entry.removeprefix("delivery="))
                self._moves[delivery_no].append(
                    (f"{staging_dir}/{entry}", f"{input_dir}/delivery-{delivery_no}")
                )
        return input_dir
