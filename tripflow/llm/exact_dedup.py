"""Exact deduplication against a history, using a minimal perfect hash index of its digests.

Two texts are duplicates if they are identical after ASCII lowercasing. A text whose SHA-256 is in
the history index (:mod:`tripflow.llm.digest_index`) is matched to the document stored in that slot;
the remaining texts are grouped by digest. A digest match alone never drops a document: its bytes
are first compared with those of the group's winner, the document to be retained.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.digest_index import index_digests, look_up_digests
from tripflow.llm.frames import (
    doc_key,
    join_uniform,
    join_selective,
    join_skewed,
    keep_group_winners,
    text_bytes,
)
from tripflow.storage.scratch import ScratchScope, MaterializedTable, store

DigestFunction = Callable[[bytes], bytes]


def sha256(data: bytes) -> bytes:
    """Return the SHA-256 digest (the default). Custom digest functions must also return 32 bytes."""
    return hashlib.sha256(data).digest()


@dataclass(frozen=True)
class DedupHistory:
    """Previously accepted documents and their digest index from :func:`build_index`."""

    docs: DataFrame
    index: DataFrame


def build_index(docs: DataFrame, digest: DigestFunction = sha256) -> DataFrame:
    """Build a digest index of the distinct texts in ``docs``, keeping the largest id for each."""
    fingerprints = store(_compute_fingerprints(docs, digest))
    return index_digests(_group_by_digest(fingerprints.rows), fingerprints.count)


def find_exact_duplicates(
    docs: DataFrame,
    history: DedupHistory | None = None,
    digest: DigestFunction = sha256,
) -> DataFrame:
    """Map each row of ``docs`` to the document retained for its duplicate group.

    Returns ``doc_id``, ``keep_id``, ``group_size`` (the number of rows in ``docs`` with the same
    text), ``kept`` and ``text_sha256``. A document in the history takes precedence; otherwise the
    largest id is retained. Without a history, documents with ids at or above the mean are indexed
    as the history, so the largest id is always retained.

    Null text is treated as empty, and null ids sort lowest. If rows tie for the largest id or are
    identical, exactly one is kept. Other columns are ignored, and empty input produces empty
    output.
    """
    groups = _group_duplicates(docs, history, digest)
    row_counts = groups.groupBy(*groups.columns).count()
    return row_counts.withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), "count"))
    ).select(
        "doc.doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        ((F.col("doc") == F.col("winner")) & (F.col("repeat") == 1)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, history: DedupHistory | None = None
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_exact_duplicates` keeps, with all columns."""
    return keep_group_winners(docs, _group_duplicates(docs, history, sha256))


def _group_duplicates(
    docs: DataFrame, history: DedupHistory | None, digest: DigestFunction
) -> DataFrame:
    """Return the ``doc`` key, ``digest``, ``winner`` and ``group_size`` for each row."""
    with ScratchScope() as scratch:
        fingerprints = scratch.store(
            _compute_fingerprints(docs, digest), mean_id=F.avg("doc.doc_id")
        )
        if history is None:
            high_id_docs = fingerprints.rows.filter(
                F.col("doc.doc_id") >= (fingerprints.measures["mean_id"] or 0)
            )
            index = scratch.store(
                index_digests(_group_by_digest(high_id_docs), fingerprints.count)
            ).rows
            known_texts = _select_keyed_texts(docs)
        else:
            index, known_texts = history.index, _select_keyed_texts(docs).union(
                _select_keyed_texts(history.docs)
            )
        groups = scratch.store(
            look_up_digests(
                index, _group_by_digest(fingerprints.rows), fingerprints.count
            )
        )
        assignments = scratch.store(
            join_skewed(fingerprints.rows, groups, "digest")
        ).rows

        false_matches = _find_false_matches(
            scratch, assignments, _select_keyed_texts(docs), known_texts
        )
        if false_matches.count:
            assignments = _regroup_false_matches(scratch, assignments, false_matches)
        group_size = F.col("copies").alias("group_size")
        return store(assignments.select("doc", "digest", "winner", group_size)).rows


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(doc_key().alias("doc"), text_bytes().alias("text"))


def _compute_fingerprints(docs: DataFrame, digest: DigestFunction) -> DataFrame:
    @F.arrow_udf("binary")
    def compute_digests(texts: pa.Array) -> pa.Array:
        return pa.array((digest(text.as_py().lower()) for text in texts), pa.binary())

    return _select_keyed_texts(docs).select(
        "doc", compute_digests("text").alias("digest")
    )


def _group_by_digest(fingerprints: DataFrame) -> DataFrame:
    return fingerprints.groupBy("digest").agg(
        F.count("*").alias("copies"), F.max("doc").alias("winner")
    )


def _find_false_matches(
    scratch: ScratchScope,
    assignments: DataFrame,
    texts: DataFrame,
    known_texts: DataFrame,
) -> MaterializedTable:
    """Return ``doc`` and lowercased ``text`` for matches whose winner's text differs or is missing."""
    candidates = scratch.store(
        assignments.filter("doc != winner").select("doc", "winner").distinct()
    )
    winners = scratch.store(candidates.rows.select("winner").distinct())
    winner_texts = join_selective(
        known_texts.toDF("winner", "original"), winners, "winner"
    ).distinct()
    candidate_texts = scratch.store(join_selective(texts, candidates, "doc")).rows
    text_pairs = join_skewed(
        candidate_texts, scratch.store(winner_texts), "winner", how="left"
    )
    byte_mismatches = text_pairs.filter("NOT text <=> original").select(
        "doc", "text", "original"
    )
    false_matches = byte_mismatches.mapInArrow(
        _filter_text_mismatches, byte_mismatches.drop("original").schema
    )
    return scratch.store(false_matches.distinct())


def _filter_text_mismatches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text, original = (
            pc.ascii_lower(batch[c].view(pa.string())) for c in ("text", "original")
        )
        lowercased = pa.record_batch(
            {"doc": batch["doc"], "text": text.view(pa.binary())}
        )
        yield lowercased.filter(pc.not_equal(text, original).fill_null(True))


def _regroup_false_matches(
    scratch: ScratchScope, assignments: DataFrame, false_matches: MaterializedTable
) -> DataFrame:
    """Reassign false matches by grouping on their full text, then recompute all group sizes."""
    new_winners = scratch.store(
        false_matches.rows.groupBy("text").agg(F.max("doc").alias("heir"))
    )
    reassignments = scratch.store(
        join_skewed(false_matches.rows, new_winners, "text").drop("text")
    )
    updated = join_uniform(assignments, reassignments, "doc", how="left").select(
        "doc", "digest", F.coalesce("heir", "winner").alias("winner")
    )
    group_sizes = scratch.store(
        updated.groupBy("winner").agg(F.count("*").alias("copies"))
    )
    return join_skewed(updated, group_sizes, "winner")
