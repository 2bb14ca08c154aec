"""Mix data sources using temperature sampling.

A source with a fraction ``p`` of the tokens is weighted in proportion to ``p ** exponent``: 1 keeps
the original distribution, and 0 weights all sources equally. The exponent is found by bisection.
Each weight is converted to a token budget, which is filled with blocks of the source's documents,
reshuffled every epoch.

A source with ``n`` documents has about ``sqrt(n)`` blocks of ``sqrt(n)`` documents. Sorting is
limited to the block list and the final partial block, so a very large source does not cause skew.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.frames import (
    WORD_PATTERN,
    pack_rows,
    doc_key,
    join_uniform,
    join_skewed,
    text_or_empty,
    unpack_rows,
)
from tripflow.storage.scratch import ScratchScope, MaterializedTable, store

_BISECTION_STEPS = 50


@dataclass(frozen=True)
class MixTarget:
    """Target size and constraints for a source mixture.

    ``entropy`` is the minimum entropy of the weights, relative to that of uniform weights.
    ``max_epochs`` caps the number of passes over a source and takes precedence over ``entropy``.
    ``budget`` is the mixture size, as a multiple of the corpus token count.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    budget: float = 1.0

    def __post_init__(self) -> None:
        if not (0 <= self.entropy <= 1 and 0 < self.budget <= self.max_epochs):
            raise ValueError("need 0 <= entropy <= 1 and 0 < budget <= max_epochs")


class SourceSizes:
    """A histogram of positive per-source token counts, used to evaluate mixing exponents."""

    def __init__(self, histogram: Mapping[int, int]) -> None:
        self._tokens, self._sources = np.array(sorted(histogram.items()), float).T
        self.total = float(self._tokens @ self._sources)

    def normaliser(self, exponent: float) -> float:
        """Return the divisor that makes the ``tokens ** exponent`` weights sum to 1."""
        return float(self._tokens**exponent @ self._sources)

    def evenness(self, exponent: float) -> float:
        """Return the entropy of the weights, normalised by the maximum for this many sources."""
        weights = self._tokens**exponent / self.normaliser(exponent)
        max_entropy = math.log(self._sources.sum())
        return (
            float(-(weights * np.log(weights)) @ self._sources / max_entropy)
            if max_entropy
            else 1.0
        )

    def most_epochs(self, exponent: float, budget: float) -> float:
        """Return the number of epochs for the smallest source, which is repeated the most."""
        return (
            budget
            * self.total
            * self._tokens[0] ** (exponent - 1)
            / self.normaliser(exponent)
        )

    def exponent_for(self, target: MixTarget) -> float:
        """Find the exponent closest to 1 that meets ``entropy``, raised as ``max_epochs`` requires."""
        entropy_exponent = _bisect(
            lambda x: self.evenness(x) >= target.entropy, safe=0.0, wanted=1.0
        )
        return _bisect(
            lambda x: self.most_epochs(x, target.budget) <= target.max_epochs,
            safe=1.0,
            wanted=entropy_exponent,
        )


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    token_count: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs`` to match the target mixture, emitting each row zero or more times.

    ``docs`` must have doc_id, text and source. ``token_count`` is the document length and defaults
    to the word count. Adds or replaces ``n_tokens``, ``source_weight``, the zero-based ``epoch``,
    and ``mix_position`` from 0 to 1. Sorting by ``mix_position`` orders rows block by block, with
    sources interleaved according to their weights. A source exceeds its budget by less than one
    document. The result depends on ``seed`` but not on the partitioning.

    A null source is treated like any other. A null text or length counts as zero tokens, and the
    document is still sampled with its block. A source with no tokens has zero weight and is
    excluded. Rows with the same id and text are sampled together. Empty input produces empty output.
    """
    length = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        if token_count is None
        else token_count
    )
    keyed_docs = pack_rows(
        docs,
        origin=F.struct("source"),
        draw=F.xxhash64(F.lit(seed), doc_key()),
        n_tokens=F.greatest(length.cast("long"), F.lit(0)),
    )
    with ScratchScope() as scratch:
        doc_lengths = scratch.store(keyed_docs.drop("row")).rows
        source_budgets = store(_compute_source_budgets(scratch, doc_lengths, target))
        schedule = store(
            _build_epoch_schedule(
                scratch, _assign_blocks(doc_lengths, source_budgets), seed
            )
        )

    scheduled_docs = join_uniform(
        _assign_blocks(keyed_docs, source_budgets), schedule, "origin", "block"
    )
    sampled_docs = scheduled_docs.filter(
        F.isnull("last_place") | (_block_sort_key() <= F.col("last_place"))
    )
    extra_columns = ("n_tokens", "source_weight", "epoch", "mix_position")
    return unpack_rows(sampled_docs, {name: F.col(name) for name in extra_columns})


def _bisect(predicate: Callable[[float], bool], safe: float, wanted: float) -> float:
    """Find the point closest to ``wanted`` that satisfies a monotone predicate true at ``safe``."""
    if predicate(wanted):
        return wanted
    for _ in range(_BISECTION_STEPS):
        midpoint = (safe + wanted) / 2
        safe, wanted = (midpoint, wanted) if predicate(midpoint) else (safe, midpoint)
    return safe


def _compute_source_budgets(
    scratch: ScratchScope, doc_lengths: DataFrame, target: MixTarget
) -> DataFrame:
    totals = scratch.store(
        doc_lengths.groupBy("origin")
        .agg(
            F.sum("n_tokens").alias("source_tokens"),
            F.ceil(F.sqrt(F.count("*"))).alias("blocks"),
        )
        .filter("source_tokens > 0")
    ).rows
    # Safe to collect: the distinct totals sum to at most the corpus token count, so there are
    # fewer than sqrt(2 * tokens) of them.
    histogram = dict(totals.groupBy("source_tokens").count().collect())
    sizes = SourceSizes(histogram or {1: 1})
    exponent = sizes.exponent_for(target)
    weight = F.pow("source_tokens", exponent) / sizes.normaliser(exponent)
    budget = F.round(weight * target.budget * sizes.total).cast("long")
    return totals.withColumns({"source_weight": weight, "budget": budget}).filter(
        "budget > 0"
    )


def _assign_blocks(docs: DataFrame, source_budgets: MaterializedTable) -> DataFrame:
    return join_skewed(docs, source_budgets, "origin").withColumn(
        "block", F.pmod("draw", "blocks")
    )


def _block_sort_key() -> Column:
    return F.xxhash64("epoch", "draw")


def _build_epoch_schedule(
    scratch: ScratchScope, docs: DataFrame, seed: int
) -> DataFrame:
    """Select the blocks for each epoch, with an inclusive ``last_place`` cutoff for partial blocks."""
    blocks = docs.groupBy("origin", "source_tokens", "budget", "block").agg(
        F.sum("n_tokens").alias("block_tokens")
    )
    epochs = F.sequence(F.lit(0), F.expr("(budget - 1) div source_tokens").cast("int"))
    epoch_window = Window.partitionBy("origin", "epoch").orderBy(
        F.xxhash64(F.lit(seed), "origin", "epoch", "block"), "block"
    )
    epoch_start = F.col("epoch") * F.col("source_tokens")
    token_offset = (
        epoch_start + F.sum("block_tokens").over(epoch_window) - F.col("block_tokens")
    )
    is_full_epoch = epoch_start + F.col("source_tokens") <= F.col("budget")
    scheduled_blocks = scratch.store(
        blocks.withColumn("epoch", F.explode(epochs))
        .withColumns(
            {
                "room": F.col("budget") - token_offset,
                "mix_position": token_offset / F.col("budget"),
            }
        )
        .filter(is_full_epoch | (F.col("room") > 0))
    ).rows

    schedule_keys = ["origin", "block", "epoch"]
    partial_blocks = scratch.store(
        scheduled_blocks.filter("room < block_tokens").select(*schedule_keys, "room")
    )
    tokens_by_sort_key = (
        join_uniform(docs, partial_blocks, "origin", "block")
        .groupBy(*schedule_keys, "room", _block_sort_key().alias("place"))
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    cumulative_tokens = F.sum("n_tokens").over(
        Window.partitionBy(*schedule_keys).orderBy("place")
    )
    cutoffs = (
        tokens_by_sort_key.withColumn("filled", cumulative_tokens)
        .filter("filled >= room")
        .groupBy(*schedule_keys)
        .agg(F.min("place").alias("last_place"))
    )
    return scheduled_blocks.select(*schedule_keys, "mix_position").join(
        cutoffs, schedule_keys, "left"
    )
