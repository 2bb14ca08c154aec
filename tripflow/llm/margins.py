"""Find the exact byte spans of repeated substrings from anchors that share a core.

A substring of ``length`` bytes starting ``lead`` bytes before an anchor consists of a left margin,
the core and a right margin. It is repeated if another anchor of the same rank has the same margins
on both sides. This module checks that condition for every lead.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.anchors import AnchorSampling
from tripflow.llm.batches import rebatch_by_size, run_starts, rebatch_by_key
from tripflow.llm.frames import get_shuffle_partitions
from tripflow.storage.scratch import ScratchScope

# A rank with more anchors than this is a hot key and is not shuffled to a single task.
HOT_GROUP_SIZE = 1_000

_MAX_BATCH_TEXT_BYTES = 2**20
_MAX_BATCH_MARGIN_BYTES = 4 * 2**20
_STRINGS_PER_BUCKET = 2**20
_MARGINS_SCHEMA = (
    "doc_id bigint, text_hash bigint, start int, rank bigint, copies bigint,"
    " min_lead int, max_lead int, margins binary"
)
_SPANS_SCHEMA = "doc_id bigint, text_hash bigint, start int, end int"
_PACKS_SCHEMA = (
    "bucket bigint, doc_id array<bigint>, text_hash array<bigint>, start array<int>,"
    " end array<int>"
)
_DIGEST_PACKS_SCHEMA = f"{_PACKS_SCHEMA}, digest array<binary>"
_RESOLVED = -1


def find_repeated_spans(
    scratch: ScratchScope,
    anchored_docs: DataFrame,
    sampling: AnchorSampling,
    hot_group_size: int = HOT_GROUP_SIZE,
) -> DataFrame:
    """Return byte spans ``[start, end)`` that together cover exactly the repeated substrings.

    ``anchored_docs`` holds each document's ``doc`` key, its ``text`` as bytes, and its ``anchors``
    that have a shared core, each with start, core_bytes, rank and copies.
    """
    is_hot = F.col("copies") > hot_group_size
    # Near the end of a text, an anchor's core may fit even though a full substring does not.
    has_valid_lead = F.col("min_lead") <= F.col("max_lead")
    margins = scratch.store(
        anchored_docs.mapInArrow(
            partial(_extract_margins, sampling=sampling), _MARGINS_SCHEMA
        ).filter(has_valid_lead),
        crowded=F.count_if(is_hot),
    )
    by_rank = (
        margins.rows.filter(~is_hot).repartition("rank").sortWithinPartitions("rank")
    )
    spans = by_rank.mapInArrow(
        partial(_compare_within_ranks, sampling=sampling), _SPANS_SCHEMA
    )
    if not margins.measures["crowded"]:
        return spans

    # Compare hot groups map-side first, then bucket the locally distinct substrings by digest.
    # This avoids skew even when one passage appears in a third of all documents.
    spans = scratch.store(spans).rows
    max_substrings = margins.measures["crowded"] * sampling.window
    buckets = max(
        get_shuffle_partitions(anchored_docs), max_substrings // _STRINGS_PER_BUCKET
    )
    assign_buckets = partial(_bucket_hot_groups, sampling=sampling, buckets=buckets)
    packs = scratch.store(
        margins.rows.filter(is_hot).mapInArrow(assign_buckets, _DIGEST_PACKS_SCHEMA)
    ).rows
    scratch.free(margins)
    is_resolved = F.col("bucket") == _RESOLVED
    resolved_spans = packs.filter(is_resolved).select(
        F.inline(F.arrays_zip(*spans.columns))
    )

    def find_bucket_duplicates(packs: pa.Table) -> pa.Table:
        return _find_duplicate_digests(packs, buckets)

    cross_batch_spans = (
        packs.filter(~is_resolved)
        .groupBy("bucket")
        .applyInArrow(find_bucket_duplicates, _PACKS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_merge_spans, _SPANS_SCHEMA)
    )
    return spans.union(resolved_spans).union(cross_batch_spans)


class _MarginComparison:
    """Finds equal substrings around a batch of anchors by comparing their margins."""

    def __init__(self, batch: pa.RecordBatch, sampling: AnchorSampling) -> None:
        self._batch, self._sampling = batch, sampling
        self._margins = batch["margins"].to_pylist()
        self._ranks = batch["rank"].to_numpy()
        self._before = sampling.window - 1
        width = self._before + sampling.length - sampling.core
        matrix = np.array(self._margins, f"S{width}").view(np.uint8).reshape(-1, width)
        self._left = self._sorted(matrix[:, : self._before][:, ::-1])
        self._right = self._sorted(matrix[:, self._before :])
        self._after = np.fromiter(map(len, self._margins), int) - self._before
        self._least_lead = np.full(len(batch), sampling.window)
        self._most_lead = np.full(len(batch), -1)

    def compare(self, lead: int) -> np.ndarray:
        """Record the repeats at this lead and return one anchor index per distinct substring."""
        group_ids = np.zeros(len(self._batch), np.int64)
        for (order, prefix_lengths), required_length in (self._left, lead), (
            self._right,
            self._after - lead,
        ):
            is_new_group = (
                prefix_lengths < np.broadcast_to(required_length, len(order))[order]
            )
            group_ids[order] = group_ids[order] << 32 | np.cumsum(is_new_group)
        min_leads, max_leads = (
            self._batch[name].to_numpy() for name in ("min_lead", "max_lead")
        )
        indices = np.flatnonzero((min_leads <= lead) & (lead <= max_leads))
        indices = indices[np.argsort(group_ids[indices])]
        starts = run_starts(group_ids[indices])
        repeated = indices[np.repeat(np.diff(starts) > 1, np.diff(starts))]
        self._least_lead[repeated] = np.minimum(self._least_lead[repeated], lead)
        self._most_lead[repeated] = np.maximum(self._most_lead[repeated], lead)
        return indices[starts[:-1]]

    def repeated(self) -> pa.RecordBatch:
        """Return one span per anchor covering its repeated substrings, which always overlap."""
        indices = np.flatnonzero(self._most_lead >= 0)
        leads = self._least_lead[indices], self._most_lead[indices]
        return _build_spans(self._batch, indices, *leads, self._sampling)

    def digests(self, indices: np.ndarray, lead: int) -> list[bytes]:
        """Return a 128-bit digest of each selected anchor's substring at this lead."""
        start = self._before - lead
        lead_prefix = lead.to_bytes(4)
        columns = indices, self._after[indices], self._ranks[indices]
        return [
            xxhash.xxh3_128_digest(
                lead_prefix + self._margins[row][start : start + size], rank
            )
            for row, size, rank in zip(*(column.tolist() for column in columns))
        ]

    def _sorted(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (rank, margin) sort order and the common prefix lengths in bytes.

        Each length is relative to the previous row and is negative where the rank changes.
        """
        sort_keys = np.hstack(
            [self._ranks.astype(">i8").view(np.uint8).reshape(-1, 8), margins]
        )
        order = np.argsort(
            np.ascontiguousarray(sort_keys).view(f"S{sort_keys.shape[1]}").ravel()
        )
        differs = np.ones((len(order), sort_keys.shape[1] + 1), bool)
        differs[1:, :-1] = sort_keys[order[1:]] != sort_keys[order[:-1]]
        return order, differs.argmax(axis=1) - 8


def _deduplicate_anchors(
    batch: pa.RecordBatch, sampling: AnchorSampling
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the distinct anchors sorted by rank, and the spans of all anchors with duplicates.

    Duplicates have the same rank, margins and lead range. Every anchor inside a long repeat has
    one, so only the ends of the repeat need further comparison.
    """
    margin_ids = batch["margins"].dictionary_encode().indices.to_numpy()
    min_leads, max_leads, ranks = (
        batch[name].to_numpy() for name in ("min_lead", "max_lead", "rank")
    )
    keys = np.array([margin_ids, min_leads, max_leads, ranks])
    order = np.lexsort(keys)
    starts = np.flatnonzero(
        np.concatenate([[True], np.diff(keys[:, order]).any(axis=0), [True]])
    )
    duplicates = order[np.repeat(np.diff(starts) > 1, np.diff(starts))]
    duplicate_spans = _build_spans(
        batch, duplicates, min_leads[duplicates], max_leads[duplicates], sampling
    )
    return batch.take(order[starts[:-1]]), duplicate_spans


def _build_spans(
    batch: pa.RecordBatch,
    indices: np.ndarray,
    min_lead: np.ndarray | int,
    max_lead: np.ndarray | int,
    sampling: AnchorSampling,
) -> pa.RecordBatch:
    """Build spans covering the selected anchors' substrings from ``min_lead`` to ``max_lead``."""
    starts = batch["start"].to_numpy()[indices]
    spans = batch.select(["doc_id", "text_hash"]).take(indices)
    spans = spans.append_column("start", pa.array(starts - max_lead, pa.int32()))
    return spans.append_column(
        "end", pa.array(starts - min_lead + sampling.length, pa.int32())
    )


def _extract_margins(
    batches: Iterator[pa.RecordBatch], sampling: AnchorSampling
) -> Iterator[pa.RecordBatch]:
    """Extract the bytes on both sides of each anchor's core and the lead range that fits the text."""
    left_width = sampling.window - 1
    length = sampling.length
    for batch in rebatch_by_size(batches, "text", _MAX_BATCH_TEXT_BYTES):
        texts = batch["text"].to_pylist()
        padded = [bytes(left_width) + text + bytes(length) for text in texts]
        anchors = pa.RecordBatch.from_struct_array(batch["anchors"].flatten())
        doc_indices = np.repeat(np.arange(len(batch)), batch["anchors"].value_lengths())
        starts, core_lengths = (
            anchors["start"].to_numpy(),
            anchors["core_bytes"].to_numpy(),
        )
        margins = [
            padded[row][pos : pos + left_width]
            + padded[row][pos + left_width + core_len : pos + left_width + length]
            for row, pos, core_len in np.column_stack(
                [doc_indices, starts, core_lengths]
            ).tolist()
        ]
        bytes_past_end = (
            starts + length - np.fromiter(map(len, texts), np.int32)[doc_indices]
        )
        doc_ids, text_hashes = batch["doc"].take(doc_indices).flatten()
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "text_hash": text_hashes,
                "start": starts,
                "rank": anchors["rank"],
                "copies": anchors["copies"],
                "min_lead": np.maximum(bytes_past_end, 0),
                "max_lead": np.minimum(starts, left_width),
                "margins": pa.array(margins, pa.binary()),
            }
        )


def _compare_within_ranks(
    batches: Iterator[pa.RecordBatch], sampling: AnchorSampling
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "rank"):
        distinct, duplicate_spans = _deduplicate_anchors(batch, sampling)
        rank_counts = np.diff(run_starts(distinct["rank"].to_numpy()))
        comparison = _MarginComparison(
            distinct.filter(np.repeat(rank_counts > 1, rank_counts)), sampling
        )
        for lead in range(sampling.window):
            comparison.compare(lead)
        yield from (duplicate_spans, comparison.repeated())


def _bucket_hot_groups(
    batches: Iterator[pa.RecordBatch], sampling: AnchorSampling, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pack each batch's distinct substrings by digest bucket and its repeats under ``_RESOLVED``."""
    for batch in rebatch_by_size(batches, "margins", _MAX_BATCH_MARGIN_BYTES):
        distinct, duplicate_spans = _deduplicate_anchors(batch, sampling)
        comparison = _MarginComparison(distinct, sampling)
        span_batches, bucket_ids = [], []
        for lead in range(sampling.window):
            indices = comparison.compare(lead)
            digests = comparison.digests(indices, lead)
            spans = _build_spans(distinct, indices, lead, lead, sampling)
            span_batches.append(
                spans.append_column("digest", pa.array(digests, pa.binary()))
            )
            bucket_ids.append(np.frombuffer(b"".join(digests), np.int64)[::2] % buckets)
        repeated = pa.concat_batches([duplicate_spans, comparison.repeated()])
        span_batches.append(
            repeated.append_column("digest", pa.nulls(len(repeated), pa.binary()))
        )
        bucket_ids.append(np.full(len(repeated), _RESOLVED))
        yield _pack_by_bucket(
            pa.concat_batches(span_batches), np.concatenate(bucket_ids)
        )


def _pack_by_bucket(batch: pa.RecordBatch, buckets: np.ndarray) -> pa.RecordBatch:
    """Return one row per bucket, collecting each column's values into a list."""
    order = np.argsort(buckets, kind="stable")
    starts = run_starts(buckets[order]).astype(np.int32)
    list_columns = {
        n: pa.ListArray.from_arrays(starts, batch[n].take(order))
        for n in batch.schema.names
    }
    return pa.record_batch({"bucket": buckets[order][starts[:-1]], **list_columns})


def _unpack_buckets(packs: pa.Table) -> pa.RecordBatch:
    names = packs.drop_columns("bucket").column_names
    return pa.record_batch(
        {name: packs[name].combine_chunks().flatten() for name in names}
    )


def _find_duplicate_digests(packs: pa.Table, buckets: int) -> pa.Table:
    """Find the spans in one bucket that have duplicate digests and rebucket them by document."""
    spans = _unpack_buckets(packs)
    digest_ids = spans["digest"].dictionary_encode().indices.to_numpy()
    repeated = spans.drop_columns("digest").filter(
        np.bincount(digest_ids)[digest_ids] > 1
    )
    return pa.table(
        _pack_by_bucket(repeated, repeated["text_hash"].to_numpy() % buckets)
    )


def _merge_spans(packs: pa.Table) -> pa.Table:
    """Merge a document's spans that start in the same bin, where bins are one span length wide."""
    spans = _unpack_buckets(packs)
    starts = spans["start"].to_numpy()
    ends = spans["end"].to_numpy()
    binned = pa.table(spans).append_column(
        "stretch", pa.array(starts // (ends - starts))
    )
    by_bin = binned.group_by(["doc_id", "text_hash", "stretch"], use_threads=False)
    merged = by_bin.aggregate([("start", "min"), ("end", "max")]).drop_columns(
        "stretch"
    )
    return merged.rename_columns({"start_min": "start", "end_max": "end"})
