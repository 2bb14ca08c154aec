"""Tests for quality signals and the label model. The low-quality texts are synthetic."""

import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    create_documents_df,
    read_table_rows,
    prose,
    uses_python_udf,
    words,
)
from tripflow.llm import queries
from tripflow.llm.quality import BAD, drop_low_quality, fit_label_model, score_quality

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_signals(doc_id, text):
    tokens = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)}
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 20 or 100 * n_repeat_words > 30 * len(tokens)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def test_base_signals_match_brute_force_on_sample_and_edge_case_texts(spark, small_dir):
    repeated_text = " ".join(map(str, [*range(15), *range(15)]))
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "x\nx\r\n x\n \n \nx\n\u00a0\n\u00a0",
    ]
    texts += [
        f"{repeated_text} {prose(0, 70)}",
        f"{repeated_text} {prose(0, 69)}",
        prose(0, 19),
    ]
    texts += ["#" * 300_000, "A" * 300_000, prose(1, 40_000) * 2]
    records = [
        *read_table_rows(small_dir, "documents", "doc_id", "text"),
        *((None, text) for text in texts),
    ]
    records += records[:2]
    scored_df = score_quality(create_documents_df(spark, records))
    assert row_multiset(scored_df, *BASE_COLUMNS) == Counter(
        brute_force_signals(*record) for record in records
    )
    assert not uses_python_udf(scored_df)


def test_predictions_agree_with_held_out_labels(spark, large_dir):
    predictions = {
        row.doc_id: row for row in queries.quality_verdicts(spark, large_dir).collect()
    }
    assert not any(row.kept and row.base_failed for row in predictions.values())
    kept_by_label = {0: [], 1: []}
    for doc_id, label in read_table_rows(large_dir, "labels", "doc_id", "quality"):
        if not predictions[doc_id].base_failed:
            kept_by_label[label].append(predictions[doc_id].kept)
    assert np.mean(kept_by_label[1]) > 0.99 and np.mean(kept_by_label[0]) < 0.05


def test_accuracies_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.9])
    labels = np.where(rng.random((100_000, 1)) < 0.7, 1, -1)
    votes = labels * np.where(rng.random((100_000, 5)) < accuracies, 1, -1)
    votes *= rng.random(votes.shape) < 0.6
    model = fit_label_model(Counter(map(tuple, votes.tolist())), 5)
    assert model.accuracies == pytest.approx(accuracies, abs=0.01)
    assert model.good_share == pytest.approx(0.7, abs=0.01)


@pytest.mark.parametrize("junk_count", [0, 30])
def test_drops_low_quality_documents_but_tolerates_one_bad_vote(spark, junk_count):
    clean_texts = [prose(seed) for seed in range(100)] + [prose(100) + "\n" + "#" * 40]
    formatters = [" | ".join, "$$$ ".join, lambda tokens: "!! ".join(tokens).upper()]
    junk_texts = [formatters[seed % 3](words(seed, 100)) for seed in range(junk_count)]
    docs_df = create_documents_df(spark, enumerate([*clean_texts, *junk_texts, None]))
    assert BAD in score_quality(docs_df).filter("doc_id = 100").first().votes
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(len(clean_texts))
    )


def test_handles_empty_input(spark):
    assert drop_low_quality(create_documents_df(spark, [])).collect() == []
