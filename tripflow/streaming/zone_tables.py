"""Streaming jobs that incrementally update zone tables, no matter how late trips arrive.

The queries are stateless. Each micro-batch is aggregated independently and merged with the existing
rows it affects, so its cost scales with the batch size and affected days, not the table's history.
Batches replayed after a crash are detected by batch ID.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    add_seconds,
    window_index,
    window_start,
)
from tripflow.functions.trips import EVENT_TIME, dropoff_point
from tripflow.operators.geofence import FenceIndex
from tripflow.operators.records import filter_timed_trips
from tripflow.operators.spikes import DOUBLING_RULE, SpikeRule
from tripflow.storage.batch_table import BatchTable
from tripflow.storage.scratch import ScratchScope
from tripflow.streaming import sinks
from tripflow.streaming.feed_jobs import EVERY_TEN_MINUTES
from tripflow.streaming.runner import STATELESS, TriggerPolicy, Run

_COUNTS_SCHEMA = "window_start timestamp, arrival_count long, first_delivery_no int, last_delivery_no int"
_SESSION_COLUMNS = ("first_arrival", "last_arrival", "arrival_count")
_SESSIONS_SCHEMA = (
    "zone_id bigint,"
    " sessions array<struct<first_arrival timestamp, last_arrival timestamp, arrival_count long>>"
)
_REVISIONS_SCHEMA = (
    "delivery_no int, zone_id bigint, window_start timestamp, change_kind string,"
    " previous_count bigint, current_count bigint"
)


def upsert_zone_counts(
    trips: DataFrame,
    zones: FenceIndex,
    output_dir: str,
    checkpoint_dir: str,
    *,
    pace: TriggerPolicy = EVERY_TEN_MINUTES,
    width: int = HOUR,
) -> DataFrame:
    """Upsert arrival counts per zone and window (hourly by default), including all late trips."""
    counts_table = ArrivalCountsTable(trips.sparkSession, output_dir, "zone_id", width)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        counts_table.add(_match_arrivals(batch, zones), batch_id)

    sinks.write_to_tables(
        _select_dropoffs(trips), process_batch, Run(pace, checkpoint_dir, STATELESS)
    )
    return counts_table.read()


def write_alert_revisions(
    trips: DataFrame,
    zones: FenceIndex,
    output_dir: str,
    checkpoint_dir: str,
    *,
    pace: TriggerPolicy = EVERY_TEN_MINUTES,
    rule: SpikeRule = DOUBLING_RULE,
) -> DataFrame:
    """Log per-zone spike alerts immediately, then revise or withdraw them as late trips arrive.

    Each change is ``raised``, ``revised`` or ``withdrawn``, and includes the counts after its batch
    and that batch's highest ``delivery_no``. Replaying the changelog in order yields the active alerts.
    """
    counts_table = ArrivalCountsTable(
        trips.sparkSession, f"{checkpoint_dir}/counts", "zone_id", rule.width
    )
    changelog_sink = sinks.BatchDirectorySink(output_dir, _REVISIONS_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        affected_days = counts_table.add(_match_arrivals(batch, zones), batch_id)
        margin_days = -(-rule.width // DAY)
        days_to_read = {
            day + offset
            for day in affected_days
            for offset in range(-margin_days, margin_days + 1)
        }
        (delivery_no,) = batch.agg(F.max("delivery_no")).first()
        changes = _compute_alert_changes(
            counts_table.table.read(days_to_read), batch_id, rule
        )
        changelog_sink(
            changes.select(F.lit(delivery_no).cast("int").alias("delivery_no"), "*"),
            batch_id,
        )

    sinks.write_to_tables(
        _select_dropoffs(trips),
        process_batch,
        Run(pace, f"{checkpoint_dir}/query", STATELESS),
    )
    return changelog_sink.read(trips.sparkSession).drop("batch_id")


def write_arrival_sessions(
    trips: DataFrame,
    zones: FenceIndex,
    output_dir: str,
    checkpoint_dir: str,
    *,
    pace: TriggerPolicy = EVERY_TEN_MINUTES,
    gap: int = 5 * MINUTE,
) -> DataFrame:
    """Maintain a table of sessions in which consecutive arrivals are at most ``gap`` seconds apart.

    Late trips are never dropped, so one may merge two existing sessions. The table has one row per
    zone and day; sessions that span midnight are merged on read.
    """
    table = BatchTable(trips.sparkSession, output_dir, _SESSIONS_SCHEMA)

    def aggregate_daily_sessions(intervals: DataFrame) -> DataFrame:
        sessions = F.sort_array(F.collect_list(F.struct(*_SESSION_COLUMNS))).alias(
            "sessions"
        )
        return (
            _merge_sessions(intervals, ["zone_id", "day"], gap)
            .groupBy("zone_id", "day")
            .agg(sessions)
        )

    def explode_sessions(df: DataFrame) -> DataFrame:
        return df.select("zone_id", "day", F.inline("sessions"))

    def merge_with_existing(updates: DataFrame, days: list[int]) -> DataFrame:
        existing = table.latest(["zone_id"], days).join(
            updates, ["zone_id", "day"], "left_semi"
        )
        return aggregate_daily_sessions(explode_sessions(updates.unionByName(existing)))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Arrivals in the same gap-sized window share a session, so pre-aggregate them map-side.
        day = window_index(EVENT_TIME, DAY)
        slot = window_index(EVENT_TIME, gap)
        intervals = (
            _match_arrivals(batch, zones)
            .groupBy("zone_id", day.alias("day"), slot.alias("slot"))
            .agg(*_build_session_aggregates(EVENT_TIME, EVENT_TIME, F.lit(1)))
        )
        _upsert(
            table, aggregate_daily_sessions(intervals), batch_id, merge_with_existing
        )

    sinks.write_to_tables(
        _select_dropoffs(trips), process_batch, Run(pace, checkpoint_dir, STATELESS)
    )
    return _merge_sessions(
        explode_sessions(table.latest(["zone_id"])), ["zone_id"], gap
    )


class ArrivalCountsTable:
    """A persistent table of arrival counts keyed by ``fence_col`` and window of ``width`` seconds."""

    def __init__(
        self, spark: SparkSession, folder: str, fence_col: str, width: int
    ) -> None:
        self.table = BatchTable(spark, folder, f"{fence_col} bigint, {_COUNTS_SCHEMA}")
        self._keys = [fence_col, "window_start"]
        self._width = width

    def add(self, arrivals: DataFrame, batch_id: int) -> list[int]:
        """Add a batch of arrivals to the counts unless already applied. Return the affected days."""
        unit_counts = arrivals.withColumns(
            {
                "window_start": window_start(EVENT_TIME, self._width),
                "arrival_count": F.lit(1),
                "first_delivery_no": F.col("delivery_no"),
                "last_delivery_no": F.col("delivery_no"),
            }
        )
        return _upsert(
            self.table, self._totals(unit_counts), batch_id, self._with_stored
        )

    def read(self) -> DataFrame:
        """Return the current counts, each with its lowest and highest contributing ``delivery_no``."""
        return self.table.latest(self._keys).drop("day")

    def _totals(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy(*self._keys).agg(
            F.sum("arrival_count").alias("arrival_count"),
            F.min("first_delivery_no").alias("first_delivery_no"),
            F.max("last_delivery_no").alias("last_delivery_no"),
            window_index("window_start", DAY).alias("day"),
        )

    def _with_stored(self, updates: DataFrame, days: list[int]) -> DataFrame:
        """Add each key's latest stored count to its new count. Null fence keys never match."""
        fence_col, _ = self._keys
        versions = self.table.read(days).filter(F.isnotnull(fence_col))
        # New rows have a null batch_id, so max_by ignores them.
        added_count = F.sum(F.when(F.isnull("batch_id"), F.col("arrival_count")))
        stored_count = F.zeroifnull(F.max_by("arrival_count", "batch_id"))
        return (
            updates.unionByName(versions, allowMissingColumns=True)
            .groupBy(*self._keys, "day")
            .agg(
                (added_count + stored_count).alias("arrival_count"),
                F.min("first_delivery_no").alias("first_delivery_no"),
                F.max("last_delivery_no").alias("last_delivery_no"),
            )
            .filter("arrival_count IS NOT NULL")
        )


def _select_dropoffs(trips: DataFrame) -> DataFrame:
    return filter_timed_trips(trips).select("delivery_no", EVENT_TIME, *dropoff_point())


def _match_arrivals(dropoffs: DataFrame, zones: FenceIndex) -> DataFrame:
    return zones.match(dropoffs, dropoff_point())


def _upsert(
    table: BatchTable,
    updates: DataFrame,
    batch_id: int,
    merge_with_existing: Callable[[DataFrame, list[int]], DataFrame],
) -> list[int]:
    """Upsert a batch using ``merge_with_existing`` unless already applied. Return the affected days."""
    with ScratchScope() as scratch:
        materialized = scratch.store(updates, days=F.collect_set("day"))
        affected_days = materialized.measures["days"]
        if not table.holds(batch_id):
            table.add(merge_with_existing(materialized.rows, affected_days), batch_id)
    return affected_days


def _compute_alert_changes(
    versions: DataFrame, batch_id: int, rule: SpikeRule
) -> DataFrame:
    """Return the alerts a batch changed by comparing the stored counts before and after it."""

    def count_as_of(max_batch_id: int) -> Column:
        return F.zeroifnull(
            F.max(F.when(F.col("batch_id") <= max_batch_id, F.col("arrival_count")))
        )

    def sum_counts(count_col: str, is_later: bool) -> Column:
        return F.sum(
            F.when(F.col("is_later") == is_later, F.col(count_col)).otherwise(0)
        )

    # Each window is the later window of one pair and the earlier window of the next.
    later_window_start = add_seconds(
        "window_start", F.when(F.col("is_later"), 0).otherwise(rule.width)
    )
    window_pairs = (
        versions.groupBy("zone_id", "window_start")
        .agg(count_as_of(batch_id - 1).alias("old"), count_as_of(batch_id).alias("new"))
        .withColumn("is_later", F.explode(F.lit([True, False])))
        .groupBy("zone_id", later_window_start.alias("window_start"))
        .agg(
            sum_counts("new", is_later=False).alias("previous_count"),
            sum_counts("new", is_later=True).alias("current_count"),
            (
                sum_counts("old", is_later=True)
                >= rule.threshold(sum_counts("old", is_later=False))
            ).alias("stood"),
            F.max(F.col("old") != F.col("new")).alias("has_changed"),
        )
    )
    change_kind = (
        F.when(~F.col("stood"), "raised")
        .when(rule.fires(), "revised")
        .otherwise("withdrawn")
    )
    return window_pairs.filter(
        F.col("has_changed") & (F.col("stood") | rule.fires())
    ).select(
        "zone_id",
        "window_start",
        change_kind.alias("change_kind"),
        "previous_count",
        "current_count",
    )


def _merge_sessions(intervals: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Merge arrival intervals that overlap or are at most ``gap`` seconds apart into sessions."""
    window_spec = Window.partitionBy(*keys).orderBy("first_arrival")
    max_previous_end = F.max("last_arrival").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "is_apart", F.col("first_arrival") > add_seconds(max_previous_end, gap)
        )
        .withColumn("session", F.count_if("is_apart").over(window_spec))
        .groupBy(*keys, "session")
        .agg(*_build_session_aggregates(*_SESSION_COLUMNS))
        .drop("session")
    )


def _build_session_aggregates(
    start_col: str, end_col: str, count_col: Column | str
) -> list[Column]:
    agg_exprs = (F.min(start_col), F.max(end_col), F.sum(count_col))
    return [expr.alias(name) for expr, name in zip(agg_exprs, _SESSION_COLUMNS)]
