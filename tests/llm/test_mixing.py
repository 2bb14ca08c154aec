"""Tests for temperature-based source mixing, using synthetic sources."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import row_multiset, create_df, with_clashing_columns
from tripflow.llm.mixing import MixTarget, SourceSizes, mix_sources

DOCS_PER_SOURCE = {"web": 3000, "books": 400, None: 100}
MAX_DOC_LENGTH = 20


def create_sources_df(spark, records):
    return with_clashing_columns(
        create_df(spark, records, "doc_id bigint, text string, source string")
    )


@pytest.fixture(scope="module")
def records():
    sources = [
        source for source, count in DOCS_PER_SOURCE.items() for _ in range(count)
    ]
    return [
        (i, "word " * (1 + i % MAX_DOC_LENGTH), source)
        for i, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def mixture(spark, records):
    return mix_sources(
        create_sources_df(spark, records), MixTarget(entropy=0.8, max_epochs=10)
    )


def test_exponent_meets_target_entropy_unless_limited_by_max_epochs():
    sizes = SourceSizes({9000: 1, 500: 2, 10: 1})
    assert sizes.exponent_for(MixTarget(entropy=0.1)) == 1
    unconstrained = sizes.exponent_for(MixTarget(entropy=0.9, max_epochs=1000))
    weights = np.array([9000, 500, 500, 10]) ** unconstrained
    weights /= weights.sum()
    assert -(weights * np.log(weights)).sum() == pytest.approx(0.9 * np.log(4))
    constrained = sizes.exponent_for(MixTarget(entropy=0.9, max_epochs=4, budget=2))
    weights = np.array([9000, 500, 500, 10]) ** constrained
    assert constrained > unconstrained and weights[
        -1
    ] / weights.sum() * 2 * 10_010 / 10 == pytest.approx(4)


def test_each_source_meets_token_budget_within_one_document(records, mixture):
    total_tokens = sum(len(text.split()) for _, text, _ in records)
    actual = mixture.groupBy("source", "source_weight").agg(F.sum("n_tokens")).collect()
    weights = np.array([weight for _, weight, _ in actual])
    assert weights.sum() == pytest.approx(1)
    assert -(weights * np.log(weights)).sum() == pytest.approx(0.8 * np.log(3))
    assert all(
        0 <= tokens - round(weight * total_tokens) < MAX_DOC_LENGTH
        for _, weight, tokens in actual
    )


def test_documents_repeat_only_after_full_source_epoch(records, mixture):
    epoch_counts = row_multiset(mixture, "doc_id", "epoch")
    assert set(epoch_counts.values()) == {1}
    doc_counts = Counter(doc_id for doc_id, _ in epoch_counts)
    counts_by_source = {
        name: {doc_counts[doc_id] for doc_id, _, source in records if source == name}
        for name in DOCS_PER_SOURCE
    }
    assert counts_by_source["web"] == {0, 1}
    assert (
        all(max(counts) - min(counts) <= 1 for counts in counts_by_source.values())
        and min(counts_by_source[None]) > 1
    )


def test_sources_are_interleaved_in_proportion_to_weights(mixture):
    first_half_share = F.sum(
        F.when(F.col("mix_position") < 0.5, F.col("n_tokens"))
    ) / F.sum("n_tokens")
    shares = [
        share for _, share in mixture.groupBy("source").agg(first_half_share).collect()
    ]
    assert shares == pytest.approx([0.5] * 3, abs=0.05)


def test_mixture_is_independent_of_execution_plan(
    spark, records, mixture, no_broadcasts
):
    docs_df = create_sources_df(spark, records[::-1]).repartition(5)
    actual_df = mix_sources(docs_df, MixTarget(entropy=0.8, max_epochs=10))
    columns = ("doc_id", "epoch", "mix_position")
    assert row_multiset(actual_df, *columns) == row_multiset(mixture, *columns)


def test_balanced_sources_preserve_edge_case_rows(spark):
    expected = [
        (None, "a b", "x"),
        (1, None, "x"),
        (2, "", "x"),
        (3, "c", None),
        (3, "c", None),
    ]
    expected += [(4, "w " * 300_000, "x"), (5, "w " * 300_000, None)]
    mixed_df = mix_sources(
        create_sources_df(spark, [*expected, (6, None, "no tokens")])
    )
    assert row_multiset(mixed_df, "doc_id", "text", "source") == Counter(expected)
    assert mixed_df.first()["block"] == "block"


def test_empty_input_produces_no_rows(spark):
    assert mix_sources(create_sources_df(spark, [])).collect() == []


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="budget"):
        MixTarget(budget=5, max_epochs=4)
