"""A sharded index of the distinct digests seen so far, using minimal perfect hashing.

The index is a table with one row per shard, intended to be stored as Parquet. A shard has exactly
one slot per digest. Each slot stores the full digest, to reject false positives from other digests
that hash to it, and the key of the document retained by deduplication (the ``winner``).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.frames import DOC_KEY_TYPE, get_shuffle_partitions
from tripflow.llm.perfect_hash import PerfectHash

DIGESTS_PER_SHARD = 200_000

_DIGEST_WORDS = 4
_WINNER_TYPE = pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()})
_SHARDS_SCHEMA = (
    "shard bigint, level_bits array<bigint>, bits binary, digests binary,"
    f" winners array<{DOC_KEY_TYPE}>"
)
_LOOKUP_SCHEMA = (
    f"digest binary, copies bigint, winner {DOC_KEY_TYPE}, is_known boolean"
)


def index_digests(
    winners: DataFrame, count: int, shard_size: int = DIGESTS_PER_SHARD
) -> DataFrame:
    """Index up to ``count`` rows, each with a distinct 32-byte ``digest`` and its ``winner``."""
    num_shards = max(get_shuffle_partitions(winners), -(-count // shard_size))
    sharded = winners.select(
        _digest_shard_id(num_shards).alias("shard"), "digest", "winner"
    )
    index = sharded.groupBy("shard").applyInArrow(_build_shard, _SHARDS_SCHEMA)
    return index.withColumn("shards", F.lit(num_shards))


def look_up_digests(
    index: DataFrame, groups: DataFrame, count: int, shard_size: int = DIGESTS_PER_SHARD
) -> DataFrame:
    """Look up at most ``count`` rows, each with a distinct ``digest``, ``copies`` and ``winner``.

    If a digest is in the index, ``is_known`` is true and the indexed winner replaces the row's.
    If there are far more rows than slots, each shard is replicated across several tasks.
    """
    num_shards = index.agg(F.max("shards")).first()[0] or get_shuffle_partitions(groups)
    num_replicas = max(1, -(-count // (num_shards * shard_size)))
    queries = groups.select(
        _digest_shard_id(num_shards).alias("shard"),
        F.pmod(F.hash("digest"), num_replicas).alias("part"),
        "digest",
        "copies",
        "winner",
    )
    replicated = index.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    )
    cogrouped = queries.groupBy("shard", "part").cogroup(
        replicated.groupBy("shard", "part")
    )
    return cogrouped.applyInArrow(_probe_shard, _LOOKUP_SCHEMA)


def _digest_shard_id(num_shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), num_shards)


def _build_shard(entries: pa.Table) -> pa.Table:
    keys = _digests_to_keys(b"".join(entries["digest"].to_pylist()))
    perfect_hash = PerfectHash.build(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    winners = entries["winner"].combine_chunks().cast(_WINNER_TYPE).take(slot_order)
    return pa.table(
        {
            "shard": entries["shard"][:1],
            "level_bits": [perfect_hash.level_bits],
            "bits": [perfect_hash.words.tobytes()],
            "digests": [keys[slot_order].tobytes()],
            "winners": pa.ListArray.from_arrays([0, len(winners)], winners),
        }
    )


def _probe_shard(questions: pa.Table, shard: pa.Table) -> pa.Table:
    winners = questions["winner"].combine_chunks().cast(_WINNER_TYPE)
    is_known = np.zeros(len(questions), bool)
    if len(shard) and len(questions):
        keys = _digests_to_keys(b"".join(questions["digest"].to_pylist()))
        (stored,) = shard.select(["level_bits", "bits", "digests"]).to_pylist()
        slots = PerfectHash(
            stored["level_bits"], np.frombuffer(stored["bits"], "<u8")
        ).slots(keys)
        is_known = (slots >= 0) & (
            _digests_to_keys(stored["digests"])[slots] == keys
        ).all(axis=1)
        indexed_winners = shard["winners"][0].values.cast(_WINNER_TYPE)
        take_indices = np.where(is_known, len(winners) + slots, np.arange(len(winners)))
        winners = pa.concat_arrays([winners, indexed_winners]).take(take_indices)
    results = questions.select(["digest", "copies"]).append_column("winner", winners)
    return results.append_column("is_known", pa.array(is_known))


def _digests_to_keys(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, "<u8").reshape(-1, _DIGEST_WORDS)
