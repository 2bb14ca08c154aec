"""Convert a stream of spike alerts to notifications, suppressing repeats during a cooldown."""

import sys
from collections.abc import Iterable, Iterator
from functools import partial

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tripflow.functions.clock import HOUR
from tripflow.streaming import sinks
from tripflow.streaming.feed_jobs import EVERY_TEN_SECONDS
from tripflow.streaming.runner import PER_ZONE_STATE, TriggerPolicy, Run

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ALERT_SCHEMA = "zone_id bigint, window_start timestamp, current_count bigint"
_SENT_ALERT_COLUMNS = ("zone_id", "window_start", "current_count", "muted_before")


def write_notifications(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    *,
    pace: TriggerPolicy = EVERY_TEN_SECONDS,
    cooldown: int = HOUR,
) -> DataFrame:
    """Emit a zone's alert unless it starts less than ``cooldown`` seconds after the last one sent.

    ``input_dir`` is the output of :func:`tripflow.streaming.zone_jobs.write_zone_alerts`, which
    writes alerts in event-time order. ``muted_before`` counts the alerts suppressed since the
    previous notification.
    """
    alerts = spark.readStream.schema(_ALERT_SCHEMA).parquet(input_dir)
    notifications = (
        alerts.withColumn("window_start", F.unix_seconds("window_start"))
        .groupBy("zone_id")
        .applyInPandasWithState(
            partial(_apply_alert_cooldown, cooldown),
            ", ".join(f"{name} bigint" for name in _SENT_ALERT_COLUMNS),
            "last_sent bigint, muted bigint",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .withColumn("window_start", F.timestamp_seconds("window_start"))
    )
    return sinks.write_to_dir(
        notifications, output_dir, Run(pace, checkpoint_dir, PER_ZONE_STATE)
    )


def _apply_alert_cooldown(
    cooldown: int, key: tuple, batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Apply the cooldown to one zone's new alerts. Assumes at most one alert per window."""
    last_sent, muted_count = state.getOption or (None, 0)
    alerts = (
        alert
        for batch in batches
        for alert in zip(batch.window_start, batch.current_count)
    )
    notifications = []
    for window_start, count in sorted(alerts):
        if last_sent is not None and window_start - last_sent < cooldown:
            muted_count += 1
        else:
            notifications.append((*key, window_start, count, muted_count))
            last_sent, muted_count = window_start, 0
    state.update((last_sent, muted_count))
    if notifications:
        yield pd.DataFrame(notifications, columns=_SENT_ALERT_COLUMNS)
