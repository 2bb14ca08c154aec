"""Removal of long repeated substrings, using a sparse suffix array built with prefix doubling.

One suffix per byte would mean sorting about twenty times the corpus size in each iteration.
Instead, suffixes start at content-defined anchors, about one per fifty bytes, and their symbols are
128-bit fingerprints of the phrases between anchors (:mod:`tripflow.llm.anchors`). Prefix doubling
finds the suffixes whose shared prefix is long enough to be part of a repeat
(:mod:`tripflow.llm.prefix_doubling`), and the bytes on either side determine each repeat's exact
boundaries (:mod:`tripflow.llm.margins`). The result matches that of a full suffix array.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.llm.anchors import AnchorSampling
from tripflow.llm.batches import rebatch_by_size, lengths_to_offsets
from tripflow.llm.frames import (
    DOC_KEY_TYPE,
    pack_rows,
    doc_key,
    join_uniform,
    text_bytes,
    unpack_rows,
)
from tripflow.llm.margins import HOT_GROUP_SIZE, find_repeated_spans
from tripflow.llm.prefix_doubling import find_shared_prefixes
from tripflow.storage.scratch import ScratchScope, MaterializedTable, store

_TEXT_BYTES_PER_BATCH = 4 * 2**20
# A document's suffixes are stored in pages, so prefix doubling only has to shuffle their positions.
_POSITIONS_PER_PAGE = 1024
_PAGES_PER_TASK = 2**28
_END_SENTINEL = 2**30
_FINGERPRINT_COLUMNS = ("name_high", "name_low")
_PAGE_SCHEMA = (
    f"doc {DOC_KEY_TYPE}, page bigint, start array<int>, depth array<int>, core_bytes array<int>,"
    " name_high array<bigint>, name_low array<bigint>, runs array<struct<start: int, end: int>>"
)
_RANGES_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_REMOVAL_SCHEMA = "removed array<struct<start: int, end: int>>, remaining binary"


def remove_repeated_substrings(
    docs: DataFrame, min_length: int = 400, crowd_size: int = HOT_GROUP_SIZE
) -> DataFrame:
    """Return ``docs`` with ``removed`` (the repeated byte ranges) and the ``remaining`` bytes.

    A byte of a text's UTF-8 encoding is removed if it lies in a ``min_length``-byte substring that
    also occurs at another position, in any document. All occurrences are removed, including
    overlapping ones, and substrings never span documents. The ranges are maximal and sorted, with
    an exclusive ``end``. They may split a multi-byte character, so ``remaining`` is binary.

    A null text is treated as empty. Every row is a separate document regardless of its id, so a
    duplicate row repeats its entire text. Existing ``removed`` and ``remaining`` columns are
    overwritten, and empty input gives empty output. ``crowd_size``, the hot group threshold, only
    affects how the work is partitioned.
    """
    sampling = AnchorSampling(min_length)
    keyed = pack_rows(docs, doc=doc_key(), text=text_bytes())
    texts = keyed.drop("row").filter(F.length("text") >= min_length)
    with ScratchScope() as scratch:
        anchors, runs = _find_shared_anchors(scratch, texts, sampling)
        with_anchors = join_uniform(texts, anchors, "doc")
        spans = find_repeated_spans(scratch, with_anchors, sampling, crowd_size)
        by_document = spans.union(runs.rows).groupBy("doc_id", "text_hash")
        span_sets = by_document.agg(
            F.collect_set(F.struct("start", "end")).alias("stretches")
        )
        doc_spans = store(
            span_sets.select(F.struct("doc_id", "text_hash").alias("doc"), "stretches")
        )

    schema = StructType([keyed.schema["row"], *StructType.fromDDL(_REMOVAL_SCHEMA)])
    deduped = join_uniform(keyed, doc_spans, "doc", how="left").mapInArrow(
        _remove_ranges_from_batches, schema
    )
    return unpack_rows(
        deduped, {"removed": F.col("removed"), "remaining": F.col("remaining")}
    )


def _find_shared_anchors(
    output_scope: ScratchScope, texts: DataFrame, sampling: AnchorSampling
) -> tuple[MaterializedTable, MaterializedTable]:
    """Return each document's ``anchors`` with a shared core, and the ranges of all periodic runs."""
    with ScratchScope() as scratch:
        sample_suffixes = partial(_sample_suffixes, sampling=sampling)
        pages = scratch.store(texts.mapInArrow(sample_suffixes, _PAGE_SCHEMA)).rows
        entries = pages.select(
            "page", F.posexplode(F.arrays_zip("depth", *_FINGERPRINT_COLUMNS))
        )
        position = F.col("page") * _POSITIONS_PER_PAGE + F.col("pos")
        suffixes = entries.select(position.alias("position"), "col.*")
        shared = find_shared_prefixes(scratch, suffixes, _FINGERPRINT_COLUMNS)

        def build_anchor(suffix: Column) -> Column:
            page_offset = (suffix["position"] % _POSITIONS_PER_PAGE).cast("int")
            return F.struct(
                *(
                    F.col(name)[page_offset].alias(name)
                    for name in ("start", "core_bytes")
                ),
                *(suffix[name].alias(name) for name in ("rank", "copies")),
            )

        by_page = shared.groupBy(
            F.expr(f"position div {_POSITIONS_PER_PAGE}").alias("page")
        )
        anchors = (
            by_page.agg(
                F.sort_array(F.collect_list(F.struct(*shared.columns))).alias("shared")
            )
            .join(pages, "page")
            .groupBy("doc")
            .agg(
                F.flatten(F.collect_set(F.transform("shared", build_anchor))).alias(
                    "anchors"
                )
            )
        )
        return output_scope.store(anchors), output_scope.store(
            pages.select("doc.*", F.inline("runs"))
        )


def _sample_suffixes(
    batches: Iterator[pa.RecordBatch], sampling: AnchorSampling
) -> Iterator[pa.RecordBatch]:
    next_page = TaskContext.get().partitionId() * _PAGES_PER_TASK
    for batch in rebatch_by_size(batches, "text", _TEXT_BYTES_PER_BATCH):
        doc_suffixes, runs = zip(
            *(_sample_text_suffixes(text.as_py(), sampling) for text in batch["text"])
        )
        # A text's last page is never full, which leaves a gap before the next text's positions.
        pages = [
            (
                doc_index,
                min(_POSITIONS_PER_PAGE, suffixes.shape[1] - start),
                [] if start else runs[doc_index],
            )
            for doc_index, suffixes in enumerate(doc_suffixes)
            for start in range(0, suffixes.shape[1] + 1, _POSITIONS_PER_PAGE)
        ]
        doc_indices, sizes, page_runs = map(list, zip(*pages))
        offsets, (*int_fields, high, low) = lengths_to_offsets(sizes).astype(
            np.int32
        ), np.hstack(doc_suffixes)
        flat_cols = zip(
            ("start", "depth", "core_bytes", *_FINGERPRINT_COLUMNS),
            (*np.int32(int_fields), high, low),
        )
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(doc_indices),
                "page": next_page + np.arange(len(pages)),
                **{
                    name: pa.ListArray.from_arrays(offsets, values)
                    for name, values in flat_cols
                },
                "runs": pa.array(page_runs, _RANGES_TYPE),
            }
        )
        next_page += len(pages)


def _sample_text_suffixes(
    text: bytes, sampling: AnchorSampling
) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Return a text's sampled suffixes and its periodic runs.

    The matrix has one column per suffix. Its rows are start, depth, core_bytes and the two halves
    of the fingerprint.
    """
    anchors = sampling.anchors(text)
    # A periodic run is itself a repeat and may have an anchor at every byte. Every substring in its
    # middle also occurs at its ends, so keep only the ends for matching against other documents.
    runs = []
    is_kept = np.ones(len(anchors) - 1, bool)
    for first, last in sampling.periodic_runs(text, anchors):
        runs.append((anchors[first], anchors[last]))
        n_end_phrases = 2 * sampling.length // (anchors[first + 1] - anchors[first])
        is_kept[first + n_end_phrases : last - n_end_phrases] = False

    (kept_indices,) = is_kept.nonzero()
    starts = anchors[kept_indices]
    core_ends = anchors.searchsorted(starts + sampling.core)
    depths = np.where(core_ends < len(anchors), core_ends - kept_indices, _END_SENTINEL)
    core_bytes = anchors.take(core_ends, mode="clip") - starts
    phrases = (
        text[a:b] for a, b in zip(starts.tolist(), anchors[kept_indices + 1].tolist())
    )
    fingerprints = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, phrases)), "<i8")
    return (
        np.array([starts, depths, core_bytes, fingerprints[::2], fingerprints[1::2]]),
        runs,
    )


def _remove_ranges_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text", _TEXT_BYTES_PER_BATCH):
        starts, ends = (
            field.to_numpy() for field in batch["stretches"].flatten().flatten()
        )
        offsets = lengths_to_offsets(
            batch["stretches"].value_lengths().fill_null(0).to_numpy()
        )
        removed = [
            _merged(starts[a:b], ends[a:b]) for a, b in zip(offsets, offsets[1:])
        ]
        remaining = map(_remove_byte_ranges, batch["text"].to_pylist(), removed)
        yield pa.record_batch(
            {
                "row": batch["row"],
                "removed": pa.array(removed, _RANGES_TYPE),
                "remaining": pa.array(remaining, pa.binary()),
            }
        )


def _merged(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ranges into sorted, maximal ranges."""
    if not len(starts):
        return []
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return list(zip(starts[[0, *(gaps + 1)]].tolist(), ends[[*gaps, -1]].tolist()))


def _remove_byte_ranges(text: bytes, ranges: list[tuple[int, int]]) -> bytes:
    boundaries = [0, *(boundary for span in ranges for boundary in span), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
