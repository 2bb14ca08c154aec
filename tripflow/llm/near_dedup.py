"""Near-duplicate removal by MinHash, with sequential Bayesian verification.

Identical texts are first collapsed into one node. Nodes that share a signature band become
candidate pairs (:mod:`tripflow.llm.minhash`), which are pruned by posterior similarity and then
verified on their full shingle sets (:mod:`tripflow.llm.near_links`). There are therefore no false
positives, and false negatives occur only with the configured probability.

A sketch can be as large as its text, so only the band keys are materialized for the whole corpus,
and only until the shared buckets are known. Signatures are stored only for those buckets' members.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.llm.batches import rebatch_by_size
from tripflow.llm.components import connected_components
from tripflow.llm.frames import (
    doc_key,
    join_uniform,
    join_selective,
    join_skewed,
    keep_group_winners,
    text_or_empty,
)
from tripflow.llm.minhash import Similarity
from tripflow.llm.near_links import (
    BLOCK_WEIGHT,
    BUCKET_KEYS,
    find_pivot_links,
    find_remaining_links,
)
from tripflow.storage.scratch import ScratchScope, MaterializedTable, store

_MAX_BATCH_TEXT_BYTES = 2 * 2**20
_BANDS_PER_PASS = 24
_SKETCH_SCHEMA = "n_shingles bigint, signature binary, bands array<bigint>"


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the document's connected component, including its own,
    and ``kept`` is true when it equals ``doc_id``. A text that is null or has no words has an empty
    shingle set and matches nothing. Null ids sort last. Rows that share an id are evaluated on
    their own texts, and duplicate rows get identical results. Other columns are ignored, and empty
    input gives empty output. ``block_weight`` only affects how the work is partitioned.
    """
    return _group_duplicates(docs, similarity, block_weight).select(
        "doc.doc_id",
        "n_shingles",
        F.col("winner.doc_id").alias("component_id"),
        F.col("doc.doc_id").eqNullSafe(F.col("winner.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row of ``docs``, with all its columns, per :func:`find_near_duplicates` group."""
    return keep_group_winners(docs, _group_duplicates(docs, similarity, BLOCK_WEIGHT))


def _group_duplicates(
    docs: DataFrame, similarity: Similarity, block_weight: int
) -> DataFrame:
    """Return each row's ``doc`` key, its ``n_shingles``, and the key of its group's ``winner``."""
    texts = docs.select(doc_key().alias("doc"), text_or_empty().alias("text"))
    nulls_last_key = F.struct(F.isnull("doc.doc_id").alias("unnumbered"), "doc")
    with ScratchScope() as scratch:
        hashed_texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
        sketched = _compute_sketches(
            hashed_texts, similarity, "doc", "digest", "n_shingles", "bands"
        )
        sketches = scratch.store(
            sketched.withColumn("node", F.monotonically_increasing_id())
        )
        non_empty = sketches.rows.filter("n_shingles > 0")
        nodes = scratch.store(
            non_empty.groupBy("digest").agg(
                F.min("node").alias("node"), F.min(nulls_last_key)["doc"].alias("doc")
            )
        )
        members = _find_bucket_members(scratch, non_empty, nodes, similarity)
        doc_digests = scratch.store(
            sketches.rows.select("doc", "digest", "n_shingles")
        ).rows
        scratch.free(sketches)
        roots = _find_component_roots(
            scratch, nodes.rows, members, texts, similarity, block_weight
        )

        labeled_nodes = scratch.store(_with_component(nodes.rows, roots)).rows
        winners = labeled_nodes.groupBy("component").agg(
            F.min(nulls_last_key)["doc"].alias("winner")
        )
        winners_by_digest = join_skewed(
            labeled_nodes, scratch.store(winners), "component"
        )
        winners_by_digest = scratch.store(winners_by_digest.select("digest", "winner"))
        grouped = join_skewed(doc_digests, winners_by_digest, "digest", how="left")
        winner = F.coalesce("winner", "doc").alias("winner")
        return store(grouped.select("doc", "n_shingles", winner)).rows


def _find_bucket_members(
    scratch: ScratchScope,
    sketches: DataFrame,
    nodes: MaterializedTable,
    similarity: Similarity,
) -> DataFrame:
    """Return one row per node and shared bucket, with the bucket's ``pivot`` and ``size``.

    Bands are processed in passes, and each pass's shuffle data is released before the next starts.
    """
    duplicates = join_uniform(
        sketches.select("node"), nodes.select("node"), "node", how="left_anti"
    )
    duplicates = scratch.store(duplicates)
    pass_results = []
    for first_band in range(0, similarity.bands, _BANDS_PER_PASS):
        band_keys = F.slice("bands", first_band + 1, _BANDS_PER_PASS).alias("keys")
        pass_sketches = sketches.select("node", "n_shingles", band_keys)
        banded = (
            join_selective(pass_sketches, duplicates, "node", how="left_anti")
            .select("node", "n_shingles", F.posexplode("keys").alias(*BUCKET_KEYS))
            .withColumn("band", F.col("band") + first_band)
        )
        shared_buckets = scratch.store(
            banded.groupBy(*BUCKET_KEYS)
            .agg(F.min("node").alias("pivot"), F.count("*").alias("size"))
            .filter("size > 1")
        )
        pass_results.append(
            scratch.store(join_skewed(banded, shared_buckets, *BUCKET_KEYS)).rows
        )
        scratch.free(shared_buckets)
    return reduce(DataFrame.unionByName, pass_results)


def _find_component_roots(
    scratch: ScratchScope,
    nodes: DataFrame,
    members: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    block_weight: int,
) -> MaterializedTable:
    """Return the component ``root`` of every ``node`` that is connected to a smaller node."""
    candidate_nodes = join_uniform(
        nodes, scratch.store(members.select("node").distinct()), "node"
    )
    node_texts = join_selective(
        texts, scratch.store(candidate_nodes.select("doc", "node")), "doc"
    ).distinct()
    candidates = scratch.store(
        _compute_sketches(node_texts, similarity, "node", "text", "signature", "bands")
    )

    roots = connected_components(
        scratch, find_pivot_links(scratch, members, candidates, similarity)
    )
    non_pivots = scratch.store(
        _with_component(members.filter("size > 2 AND node != pivot"), roots)
    ).rows
    new_links = scratch.store(
        find_remaining_links(scratch, non_pivots, candidates, similarity, block_weight)
    )
    return (
        connected_components(scratch, roots.rows.union(new_links.rows))
        if new_links.count
        else roots
    )


def _with_component(nodes: DataFrame, roots: MaterializedTable) -> DataFrame:
    with_roots = join_uniform(nodes, roots, "node", how="left")
    return with_roots.withColumn("component", F.coalesce("root", "node")).drop("root")


def _compute_sketches(
    texts: DataFrame, similarity: Similarity, *columns: str
) -> DataFrame:
    """Compute each text's MinHash sketch and select ``columns`` from the input and sketch fields."""
    full_schema = StructType([*texts.schema, *StructType.fromDDL(_SKETCH_SCHEMA)])
    schema = StructType([full_schema[name] for name in columns])
    return texts.mapInArrow(
        partial(_sketch_batches, similarity=similarity, columns=columns), schema
    )


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], similarity: Similarity, columns: tuple[str, ...]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text", _MAX_BATCH_TEXT_BYTES):
        shingle_counts, signatures, bands = similarity.sketch(batch["text"])
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * similarity.bands
        sketch_cols = {
            "n_shingles": shingle_counts,
            "signature": pa.array(map(bytes, signatures), pa.binary()),
            "bands": pa.ListArray.from_arrays(offsets, bands.ravel()),
        }
        yield pa.record_batch(
            {c: sketch_cols[c] if c in sketch_cols else batch[c] for c in columns}
        )
