"""Equi-joins that mitigate data skew by salting hot keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.storage.workspace import materialize_with_metrics

BROADCAST_LIMIT_BYTES = 64 * 2**20
ROWS_PER_SALT = 200_000
STREAM_SALT_BUCKETS = 16
_HOT_KEY_BYTES = 24
_SAMPLED_ROWS_PER_SALT = 100


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    row_bytes: Column | int,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Left-join a computed lookup table, using a broadcast join if small or a salted join if not.

    Spark cannot know the table's size at planning time, and would shuffle ``df`` to find out.
    """
    lookup, metrics = materialize_with_metrics(lookup, size=F.sum(F.lit(row_bytes)))
    if (metrics["size"] or 0) <= broadcast_limit:
        return df.join(F.broadcast(lookup), list(join_keys), "left")
    key_mapping = {key: f"lookup_{key}" for key in join_keys}
    joined = salted_join(
        df, lookup.withColumnsRenamed(key_mapping), key_mapping, how="left"
    )
    return joined.drop(*key_mapping.values())


def salted_join(
    skewed: DataFrame,
    other: DataFrame,
    join_keys: Mapping[str, str],
    condition: Column | bool = True,
    how: str = "inner",
    rows_per_part: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run an inner or left-sided sort-merge join, salting hot keys to spread them across tasks."""
    salted, replicated, key_conditions = salt_hot_keys(
        skewed, other, join_keys, rows_per_part
    )
    joined = salted.join(
        replicated.hint("merge"), [*key_conditions, F.lit(condition)], how
    )
    return joined.drop("dealt_part", "copied_part")


def salt_hot_keys(
    skewed: DataFrame,
    other: DataFrame,
    join_keys: Mapping[str, str],
    rows_per_part: int = ROWS_PER_SALT,
) -> tuple[DataFrame, DataFrame, list[Column]]:
    """Return both sides of a join, salted where needed, and their equi-join conditions.

    ``join_keys`` maps columns of ``skewed`` to columns of ``other``; the inputs must not share
    column names. Each hot key is split into salt buckets of about ``rows_per_part`` rows, and only
    that key's rows in ``other`` are replicated to each bucket. Hot keys are detected by sampling,
    which affects partitioning but never the join result. The salt is a hash of the row, so it is
    deterministic across task retries, but ``skewed`` needs a unique ID if it has many duplicates.

    Streams cannot be sampled in advance, so every key gets ``STREAM_SALT_BUCKETS`` buckets.
    """
    key_conditions = [F.col(left) == F.col(right) for left, right in join_keys.items()]

    def add_salt(left: DataFrame, right: DataFrame, num_buckets: Column) -> tuple:
        left_salt = F.pmod(F.xxhash64(*skewed.columns), num_buckets).alias("dealt_part")
        right_salt = F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias(
            "copied_part"
        )
        salted = left.select(*skewed.columns, left_salt)
        replicated = right.select(*other.columns, right_salt)
        return (
            salted,
            replicated,
            [*key_conditions, F.col("dealt_part") == F.col("copied_part")],
        )

    if skewed.isStreaming:
        return add_salt(skewed, other, F.lit(STREAM_SALT_BUCKETS).cast("long"))
    skewed_key = F.xxhash64(*join_keys)
    hot_keys = _find_hot_keys(skewed, skewed_key, rows_per_part)
    if hot_keys is None:
        return skewed, other, key_conditions

    other_key = F.xxhash64(
        *(
            F.col(right).cast(skewed.schema[left].dataType)
            for left, right in join_keys.items()
        )
    )
    return add_salt(
        skewed.join(hot_keys, skewed_key == F.col("hot_key"), "left"),
        other.join(hot_keys, other_key == F.col("hot_key"), "left"),
        F.coalesce("part_count", F.lit(1)),
    )


def split_hot_rows(
    df: DataFrame, keys: Sequence[str], min_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into hot-key rows (over ``min_rows`` per key, by sampling) and the rest."""
    key = F.xxhash64(*keys)
    hot_keys = _find_hot_keys(df, key, min_rows)
    if hot_keys is None:
        return df.filter(F.lit(False)), df
    is_hot = key == F.col("hot_key")
    return df.join(hot_keys, is_hot, "left_semi"), df.join(
        hot_keys, is_hot, "left_anti"
    )


def _find_hot_keys(df: DataFrame, key: Column, rows_per_part: int) -> DataFrame | None:
    """Return keys needing multiple salt buckets (broadcast if small), or None if there are none."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / rows_per_part)
    hot_keys = (
        df.sample(fraction, seed=0)
        .groupBy(key.alias("hot_key"))
        .agg(F.ceil(F.count("*") / (fraction * rows_per_part)).alias("part_count"))
        .filter("part_count > 1")
    )
    if hot_keys.isEmpty():
        return None
    # Materialize so that both sides of the join see the same keys, even if tasks are retried.
    hot_keys, metrics = materialize_with_metrics(
        hot_keys, size=F.count("*") * _HOT_KEY_BYTES
    )
    return (
        F.broadcast(hot_keys) if metrics["size"] <= BROADCAST_LIMIT_BYTES else hot_keys
    )
