"""Verification of candidate pairs that share a MinHash band.

Candidates are first filtered by the Bayesian test on their signatures, and only those that pass
have their full shingle sets compared. A bucket's pairs are never enumerated. Its members are
compared with one pivot, which connects a near-duplicate group of any size in linear work. Members
still in different components are then compared in tiles of bounded size, each of which emits only
the links needed to connect them.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.batches import rebatch_by_size, run_starts, rebatch_by_key
from tripflow.llm.frames import (
    join_uniform,
    join_selective,
    join_skewed,
    get_shuffle_partitions,
)
from tripflow.llm.minhash import ExactShingleSets, Similarity
from tripflow.llm.prefix_filter import select_rare_shingles
from tripflow.storage.scratch import ScratchScope, MaterializedTable

BUCKET_KEYS = ("band", "bucket")
# A tile has two blocks. A member's weight is its shingle count plus a fixed signature overhead.
BLOCK_WEIGHT = 100_000
_MEMBER_WEIGHT = 200
_HOT_BUCKET_BLOCKS = 16
_MAX_BATCH_TEXT_BYTES = 2**19
_LINKS_SCHEMA = "node bigint, other bigint"


def find_pivot_links(
    scratch: ScratchScope,
    members: DataFrame,
    candidates: MaterializedTable,
    similarity: Similarity,
) -> DataFrame:
    """Return the verified links between each ``node`` of ``members`` and its bucket's ``pivot``.

    ``candidates`` must contain the ``signature`` and ``text`` of every such node.
    """

    def join_both_sides(pairs: DataFrame, column: str) -> DataFrame:
        node_values = candidates.select("node", column)
        other_values = candidates.select(other="node", others=column)
        return join_uniform(
            join_skewed(scratch.store(pairs).rows, other_values, "other"),
            node_values,
            "node",
        )

    pairs = (
        members.filter("node != pivot")
        .select("node", F.col("pivot").alias("other"))
        .distinct()
    )
    with_signatures = join_both_sides(pairs, "signature")
    likely_pairs = with_signatures.mapInArrow(
        partial(_filter_candidate_pairs, similarity=similarity), _LINKS_SCHEMA
    )
    with_texts = join_both_sides(
        likely_pairs.repartition(get_shuffle_partitions(members), "node"), "text"
    )
    return with_texts.mapInArrow(
        partial(_verify_pairs, similarity=similarity), _LINKS_SCHEMA
    )


def find_remaining_links(
    scratch: ScratchScope,
    members: DataFrame,
    candidates: MaterializedTable,
    similarity: Similarity,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return enough links to merge the ``component`` of any two matching ``members`` of a bucket.

    A bucket's largest component by weight needs no internal comparisons, so its blocks are paired
    only with those of the other members. If several buckets have the same members, only the first
    is searched. In hot buckets, where the other members fill many blocks, all members are
    rebucketed by their rare shingles, which loses no links.

    A member may appear in tiles of every band, so its text is shuffled only to the tiles where it
    belongs to a pair that passes the Bayesian test.
    """
    is_hot = F.col("minor_blocks") > _HOT_BUCKET_BLOCKS
    buckets = scratch.store(
        _find_multi_component_buckets(members, block_weight), crowds=F.count_if(is_hot)
    )
    with_layout = join_skewed(members, buckets, *BUCKET_KEYS)
    tiled = _assign_tiles(with_layout.filter(~is_hot))
    if buckets.measures["crowds"]:
        hot_members = (
            with_layout.filter(is_hot)
            .select("node", "n_shingles", "component")
            .distinct()
        )
        hot_members = scratch.store(hot_members)
        texts = join_uniform(candidates.rows, hot_members, "node").select(
            "node", "text"
        )
        rare_shingles = join_uniform(
            select_rare_shingles(scratch, texts, similarity), hot_members, "node"
        )
        # Assign band 0 so that no pair is skipped as already covered by an earlier band.
        rebucketed = scratch.store(
            rare_shingles.withColumns({"band": F.lit(0), "bucket": F.col("shingle")})
        )
        buckets = scratch.store(
            _find_multi_component_buckets(rebucketed.rows, block_weight)
        )
        tiled = tiled.union(
            _assign_tiles(join_skewed(rebucketed.rows, buckets, *BUCKET_KEYS))
        )
    with_signatures = _partition_by_tile(
        join_uniform(tiled, candidates.select("node", "signature", "bands"), "node")
    )
    filtered = with_signatures.mapInArrow(
        partial(_filter_candidate_members, similarity=similarity), tiled.schema
    )
    tiles = _partition_by_tile(
        join_selective(candidates.rows, scratch.store(filtered), "node")
    )
    return tiles.mapInArrow(
        partial(_search_tiles, similarity=similarity), _LINKS_SCHEMA
    )


def _partition_by_tile(members: DataFrame) -> DataFrame:
    """Repartition and sort by ``tile``, trimming ``bands`` to the keys of earlier bands."""
    trimmed = members.withColumn("bands", F.slice("bands", 1, F.col("band")))
    return trimmed.repartition("tile").sortWithinPartitions("tile", "band")


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to every ``tile`` that pairs its block with another in its bucket."""
    node_hash = F.xxhash64("node")
    is_major = F.col("component") == F.col("major")
    block = F.when(
        is_major, F.col("minor_blocks") + F.pmod(node_hash, "major_blocks")
    ).otherwise(F.pmod(node_hash, "minor_blocks"))
    n_paired_blocks = F.col("minor_blocks") + F.when(is_major, 0).otherwise(
        F.col("major_blocks")
    )
    tile = F.xxhash64(*BUCKET_KEYS, F.least("block", "met"), F.greatest("block", "met"))
    return (
        members.withColumn("block", block)
        .withColumn("met", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
        .filter("met != block")
        .select(tile.alias("tile"), "band", "node", "component")
    )


def _find_multi_component_buckets(members: DataFrame, block_weight: int) -> DataFrame:
    """Return multi-component buckets with their ``major`` component and major/minor block counts."""
    component_weights = members.groupBy(*BUCKET_KEYS, "component").agg(
        F.sum(F.col("n_shingles") + _MEMBER_WEIGHT).alias("weight"),
        F.bit_xor(F.xxhash64("node")).alias("roster"),
    )
    buckets = component_weights.groupBy(*BUCKET_KEYS).agg(
        F.max(F.struct("weight", "component"))["component"].alias("major"),
        F.ceil(F.max("weight") / block_weight).alias("major_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_weight).alias(
            "minor_blocks"
        ),
        F.bit_xor("roster").alias("roster"),
    )
    layout_cols = ("major", "major_blocks", "minor_blocks")
    by_membership = buckets.filter("minor_blocks > 0").groupBy("roster", *layout_cols)
    return by_membership.agg(F.min(F.struct(*BUCKET_KEYS)).alias("first")).select(
        "first.*", *layout_cols
    )


def _filter_candidate_pairs(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        passing_indices = similarity.plausible(
            _signature_matrix(batch["signature"]), _signature_matrix(batch["others"])
        )
        yield batch.select(["node", "other"]).take(passing_indices)


def _verify_pairs(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text", _MAX_BATCH_TEXT_BYTES):
        shingle_sets = ExactShingleSets(
            pa.concat_arrays([batch["text"], batch["others"]]), similarity
        )
        is_linked = [
            shingle_sets.are_linked(row, len(batch) + row) for row in range(len(batch))
        ]
        yield batch.select(["node", "other"]).filter(np.array(is_linked))


def _filter_candidate_members(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        is_paired = np.zeros(len(batch), bool)
        for start, tile in _iter_tiles(batch):
            for row, other_rows in _iter_candidate_rows(
                tile, tile["component"].to_numpy(), similarity
            ):
                is_paired[start + row] = is_paired[start + other_rows] = True
        yield batch.select(["tile", "band", "node", "component"]).filter(is_paired)


def _search_tiles(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        links = [
            (start + first, start + second)
            for start, tile in _iter_tiles(batch)
            for first, second in _iter_spanning_links(tile, similarity)
        ]
        nodes, other_nodes = batch["node"].to_numpy()[
            np.array(links, int).reshape(-1, 2).T
        ]
        yield pa.record_batch({"node": nodes, "other": other_nodes})


def _iter_tiles(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield each tile's offset and rows. Bands stay separate even if their tile hashes collide."""
    starts = np.union1d(
        *(run_starts(batch[name].to_numpy()) for name in ("tile", "band"))
    )
    return ((start, batch[start:stop]) for start, stop in zip(starts, starts[1:]))


def _iter_spanning_links(
    tile: pa.RecordBatch, similarity: Similarity
) -> Iterator[tuple[int, int]]:
    """Yield the matching row pairs of a tile, skipping pairs that are already connected."""
    components = tile["component"].to_numpy().copy()
    shingle_sets = None
    for row, other_rows in _iter_candidate_rows(tile, components, similarity):
        shingle_sets = shingle_sets or ExactShingleSets(tile["text"], similarity)
        for other in other_rows:
            if components[other] != components[row] and shingle_sets.are_linked(
                row, other
            ):
                components[components == components[other]] = components[row]
                yield row, other


def _iter_candidate_rows(
    tile: pa.RecordBatch, components: np.ndarray, similarity: Similarity
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row that may match earlier rows in other ``components``, along with those rows."""
    band_keys = tile["bands"].flatten().to_numpy().reshape(len(tile), -1)
    signatures = _signature_matrix(tile["signature"])
    for row in range(1, len(tile)):
        other_rows = np.flatnonzero(components[:row] != components[row])
        # Skip pairs that share an earlier band, since they are compared in that band.
        other_rows = other_rows[(band_keys[other_rows] != band_keys[row]).all(axis=1)]
        if not len(other_rows):
            continue
        row_signature = np.broadcast_to(
            signatures[row], (len(other_rows), similarity.slots)
        )
        if len(
            passing_indices := similarity.plausible(
                row_signature, signatures[other_rows]
            )
        ):
            yield row, other_rows[passing_indices]


def _signature_matrix(signatures: pa.BinaryArray) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(
        len(signatures), -1
    )
