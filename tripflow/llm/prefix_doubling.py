"""Distributed prefix doubling to find the suffixes of a sequence that share a prefix.

Suffixes share a rank while their first ``span`` symbols are equal. Each iteration pairs a
position's rank with the rank ``span`` positions ahead, then sorts and reranks the pairs, which
doubles ``span``. A suffix stops iterating once its rank is unique or it has been compared to the
requested depth. Suffixes that share a rank form an interval of the suffix array. The order of the
intervals is never needed, so a rank is simply the interval's smallest position.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.frames import join_salted
from tripflow.storage.scratch import ScratchScope, MaterializedTable


def find_shared_prefixes(
    scratch: ScratchScope, suffixes: DataFrame, symbol_cols: Sequence[str]
) -> DataFrame:
    """Return ``position``, ``rank`` and ``copies`` for suffixes that share a prefix with another.

    ``suffixes`` has a unique ``position``, the ``symbol_cols``, and ``depth``, the number of
    symbols to compare. Positions are consecutive within a sequence, with gaps between sequences.
    ``depth`` must be determined by the symbols it covers, and ``position + depth`` must be
    non-decreasing within a sequence.
    """
    span, iterations = 1, []
    ranked = _rerank(scratch, suffixes, symbol_cols)
    while (ranked.measures["deepest"] or 0) > span:
        pairs = scratch.store(_build_rank_pairs(ranked.rows, span))
        iterations.append((ranked, span))
        ranked, span = (
            _rerank(scratch, pairs.rows, ("head", "offset", "tail")),
            2 * span,
        )
        scratch.free(pairs)
    iterations.append((ranked, span))
    fully_compared = (
        table.rows.filter(F.col("depth") <= span) for table, span in iterations
    )
    return reduce(DataFrame.unionByName, fully_compared).drop("depth")


def _build_rank_pairs(ranked: DataFrame, span: int) -> DataFrame:
    """Pair each unfinished suffix's rank (``head``) with the rank ``offset`` ahead (``tail``).

    In a suffix's last iteration the two spans overlap to cover its depth exactly. If the later
    suffix was dropped as unique, this one is unique too, so the inner join drops it.
    """
    tails = ranked.select(
        F.col("position").alias("tail_position"), F.col("rank").alias("tail")
    )
    heads = (
        ranked.filter(F.col("depth") > span)
        .withColumnRenamed("rank", "head")
        .withColumn("offset", F.least(F.col("depth") - span, F.lit(span)))
        .withColumn("tail_position", F.col("position") + F.col("offset"))
    )
    return heads.join(tails.hint("merge"), "tail_position").drop(
        "tail_position", "copies"
    )


def _rerank(
    scratch: ScratchScope, suffixes: DataFrame, key: Sequence[str]
) -> MaterializedTable:
    """Assign the same rank to equal keys, and drop the suffixes whose key is unique."""
    ranks = scratch.store(
        suffixes.groupBy(*key)
        .agg(F.min("position").alias("rank"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    ranked = scratch.store(
        join_salted(suffixes, ranks, *key).drop(*key), deepest=F.max("depth")
    )
    scratch.free(ranks)
    return ranked
