"""Exact prefix filtering to split hot buckets of documents that share a band through boilerplate.

With shingles ordered from rarest to most frequent, two matching sets differ in so few shingles that
their prefixes must overlap (Chaudhuri et al., 2006). Those rare shingles produce small buckets, and
a document with enough unique shingles is assigned to none.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.batches import rebatch_by_size
from tripflow.llm.frames import join_salted
from tripflow.llm.minhash import Similarity
from tripflow.storage.scratch import ScratchScope

_MAX_BATCH_TEXT_BYTES = 4 * 2**20


def select_rare_shingles(
    scratch: ScratchScope, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return (``node``, ``shingle``) rows such that any two matching nodes share a shingle."""
    explode_shingles = partial(_list_shingles, similarity=similarity)
    shingles = scratch.store(
        texts.mapInArrow(explode_shingles, "node long, size long, shingle long")
    ).rows
    shared_counts = scratch.store(
        shingles.groupBy("shingle").count().filter("count > 1")
    )
    # Rank by descending frequency so that shingles unique to a node can be omitted.
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    )
    ranked = join_salted(shingles, shared_counts, "shingle").withColumn("place", rank)
    is_rare = 100 * F.col("place").cast("long") >= similarity.min_percent * F.col(
        "size"
    )
    return ranked.filter(is_rare).select("node", "shingle")


def _list_shingles(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text", _MAX_BATCH_TEXT_BYTES):
        shingle_sets = list(similarity.hashed_sets(batch["text"]))
        sizes = list(map(len, shingle_sets))
        yield pa.record_batch(
            {
                "node": np.repeat(batch["node"].to_numpy(), sizes),
                "size": np.repeat(sizes, sizes),
                "shingle": np.concatenate(shingle_sets).view(np.int64),
            }
        )
