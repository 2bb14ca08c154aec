"""Column expressions and join helpers shared by the corpus operators."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.llm import sieve
from tripflow.operators.skew import salted_join
from tripflow.storage.scratch import MaterializedTable, store

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOC_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
BROADCAST_LIMIT_BYTES = 16 * 2**20


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(name), F.lit(""))


def text_bytes(name: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(name).cast("binary")


def doc_key() -> Column:
    """Build a composite key of id and text hash, which works even with null or duplicate ids.

    The key is never null. Rows with the same key are duplicates of the same document.
    """
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def pack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    return rows.select(
        F.struct("*").alias("row"), *(c.alias(name) for name, c in columns.items())
    )


def unpack_rows(
    rows: DataFrame, extra_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_columns``, replacing any with the same name."""
    extra_columns = extra_columns or {}
    extra_names = {name.lower() for name in extra_columns}
    retained_names = (
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in extra_names
    )
    return rows.select(
        *(F.col("row")[name].alias(name) for name in retained_names),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def map_columns(rows: DataFrame, func: Callable, extra_schema: str) -> DataFrame:
    """Map Arrow batches to ``row`` plus the ``extra_schema`` columns with ``func``, then unpack."""
    fields = StructType.fromDDL(extra_schema)
    mapped = rows.mapInArrow(func, StructType([rows.schema["row"], *fields]))
    return unpack_rows(mapped, {name: F.col(name) for name in fields.names})


def join_uniform(
    rows: DataFrame, table: MaterializedTable, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join on non-skewed keys, broadcasting the table if it is small and shuffling otherwise."""
    return rows.join(table.broadcast_up_to(BROADCAST_LIMIT_BYTES), list(keys), how)


def join_selective(
    rows: DataFrame, table: MaterializedTable, key: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or left-sided :func:`join_uniform` for wide ``rows`` with a low match rate.

    If the table is too large to broadcast, a Bloom filter of its keys is broadcast instead, and
    only rows that pass it are shuffled. With too many keys for the filter, all rows are shuffled.
    """
    if table.size <= BROADCAST_LIMIT_BYTES or table.count > sieve.MAX_KEYS:
        return join_uniform(rows, table, key, how=how)
    candidates, unmatched = sieve.split_by_bloom_filter(rows, table.rows, key)
    joined = join_uniform(candidates, table, key, how=how)
    if how in ("left", "left_anti"):
        return joined.unionByName(unmatched, allowMissingColumns=True)
    return joined


def join_skewed(
    rows: DataFrame, table: MaterializedTable, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join on keys that may be skewed in ``rows``: broadcast a small table, else salt hot keys."""
    if table.size <= BROADCAST_LIMIT_BYTES:
        return join_uniform(rows, table, *keys, how=how)
    return join_salted(rows, table, *keys, how=how)


def join_salted(
    rows: DataFrame, table: MaterializedTable, *keys: str, how: str = "inner"
) -> DataFrame:
    """Sort-merge join with hot keys salted, for a table whose size scales with ``rows``."""
    key_mapping = {key: f"table_{key}" for key in keys}
    joined = salted_join(
        rows, table.rows.withColumnsRenamed(key_mapping), key_mapping, how=how
    )
    return joined.drop(*key_mapping.values())


def exclude_documents(docs: DataFrame, excluded: MaterializedTable) -> DataFrame:
    """Drop the rows of ``docs`` whose :func:`doc_key` is in the ``doc`` column of ``excluded``."""
    return unpack_rows(
        join_selective(pack_rows(docs, doc=doc_key()), excluded, "doc", how="left_anti")
    )


def keep_group_winners(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``doc`` key that equals its ``winner`` in ``groups``.

    ``groups`` must have one row per row of ``docs``.
    """
    key_stats = groups.groupBy("doc").agg(
        F.count("*").alias("rows"), F.max(F.col("doc") == F.col("winner")).alias("wins")
    )
    duplicate_keys = store(
        key_stats.filter("rows > 1 OR NOT wins"), repeated_winners=F.count_if("wins")
    )
    unique_winners = exclude_documents(docs, duplicate_keys.select("doc"))
    if not duplicate_keys.measures["repeated_winners"]:
        return unique_winners
    repeated_winners = join_selective(
        pack_rows(docs, doc=doc_key()), duplicate_keys, "doc"
    ).filter("wins")
    first_row = F.min_by("row", F.to_json("row")).alias("row")
    return unique_winners.union(
        unpack_rows(repeated_winners.groupBy("doc").agg(first_row))
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
