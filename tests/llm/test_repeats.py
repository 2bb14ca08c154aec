"""Tests for repeated substring removal against brute-force counts on synthetic texts."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import strategies as st

from tests.llm.corpus import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    read_table_rows,
    prose,
)
from tripflow.llm.anchors import AnchorSampling
from tripflow.llm.queries import repeated_passages
from tripflow.llm.repeats import remove_repeated_substrings


def brute_force_repeats(records, length):
    texts = [(text or "").encode() for _, text in records]
    counts = Counter(
        hash(t[i : i + length]) for t in texts for i in range(len(t) - length + 1)
    )
    for (doc_id, _), text in zip(records, texts):
        is_removed = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if counts[hash(text[i : i + length])] > 1:
                is_removed[i : i + length] = True
        spans = tuple(run.span() for run in re.finditer(b"\x01+", is_removed.tobytes()))
        yield doc_id, spans, np.frombuffer(text, np.uint8)[~is_removed].tobytes()


def assert_matches_brute_force(spark, records, length, **options):
    result_df = remove_repeated_substrings(
        create_documents_df(spark, records), length, **options
    )
    assert set(CLASHING_NAMES) <= set(result_df.columns)
    actual = (
        (r.doc_id, tuple(map(tuple, r.removed)), r.remaining)
        for r in result_df.collect()
    )
    assert Counter(actual) == Counter(brute_force_repeats(records, length))


def random_text(rng, size, alphabet="abcdefgh "):
    return "".join(rng.choices(alphabet, k=size))


def test_sample_documents_match_brute_force(spark, small_dir):
    assert_matches_brute_force(
        spark, read_table_rows(small_dir, "documents", "doc_id", "text"), 400
    )


def test_passages_near_length_threshold_and_edge_cases(spark):
    rng = random.Random(0)
    texts = list(EDGE_CASE_TEXTS)
    for size in [398, 399, 400, 401, 402, 450, 520] * 12:
        passage = random_text(rng, size)
        for marker in "XY":
            prefix, suffix = (
                random_text(rng, rng.choice([0, 1, 30, 300])) for _ in range(2)
            )
            texts.append(
                prefix
                + marker * bool(prefix)
                + passage
                + marker * bool(suffix)
                + suffix
            )
    split_text = random_text(rng, 600)
    long_text = prose(1, 60_000)
    texts += [
        split_text,
        split_text[:300],
        split_text[300:],
        long_text,
        long_text[262_000:262_400],
    ]
    texts += [
        "é" * 200,
        "z" * 401,
        "a" * 300_000,
        f"b{'a' * 400}b",
        f"x{'ab c' * 2_000}y",
    ]
    texts += [
        "q" * 5_000 + "r" * 5_000,
        "q" * 150 + "r" * 250,
        random_text(rng, 130) * 30,
    ]
    duplicate_id_records = [
        (7, prose(2)),
        (7, prose(2)),
        (7, prose(3)),
        (None, prose(4)),
        (None, prose(4)[5:]),
    ]
    assert_matches_brute_force(
        spark, [*enumerate(texts, 100), *duplicate_id_records], 400
    )


def test_shared_prefixes_and_suffixes_are_kept_only_below_length_threshold(spark):
    rng, texts = random.Random(1), []
    for size in range(290, 410):
        prefix, suffix = random_text(rng, size), random_text(rng, size)
        markers = "XY" if size % 2 else "WXYZ"
        texts += [
            f"{prefix}{marker}{random_text(rng, 200)}{marker}{suffix}"
            for marker in markers
        ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 400, crowd_size=3)


@pytest.mark.parametrize(("length", "crowd_size"), [(3, 1000), (20, 2)])
def test_dense_repeats_with_hot_keys_and_shuffle_joins(
    spark, no_broadcasts, length, crowd_size
):
    rng = random.Random(length)
    alphabet = "ab" if length > 10 else "abcdefghijklmnopqrstuvwxyz\x00"
    texts = [random_text(rng, rng.randrange(400), alphabet) for _ in range(150)]
    assert_matches_brute_force(
        spark, list(enumerate(texts)), length, crowd_size=crowd_size
    )


@pytest.mark.parametrize(
    "copies", [0, 2, 5], ids=["no documents", "one pair", "one crowd"]
)
def test_input_with_only_exact_duplicates(spark, copies):
    assert_matches_brute_force(
        spark, list(enumerate([prose(5)] * copies)), 400, crowd_size=3
    )


def test_report_distinguishes_total_bytes_from_removed_bytes(spark, tmp_path):
    # The synthetic passages differ in length by one byte. Both have many words, but only bytes count.
    removed, retained = prose(6)[:400], prose(7)[:399]
    assert min(len(removed.split()), len(retained.split())) > 50
    texts = [
        f"A{removed}B",
        f"é{removed}C{removed}D",
        f"E{retained}F",
        f"G{retained}H",
        None,
    ]
    docs_df = create_df(spark, enumerate(texts), "doc_id bigint, text string")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    def digest(text):
        return sha256(text.encode()).hexdigest()

    report_df = repeated_passages(spark, str(tmp_path))
    assert report_df.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ]
    assert sorted(map(tuple, report_df.collect())) == [
        (0, 402, 400, 1, digest("AB")),
        (1, 804, 800, 2, digest("éCD")),
        (2, 401, 0, 0, digest(texts[2])),
        (3, 401, 0, 0, digest(texts[3])),
        (4, 0, 0, 0, digest("")),
    ]


@for_all(st.data(), st.integers(2, 120))
def test_every_substring_has_context_independent_core_in_first_window(data, length):
    def draw_bytes(min_size, max_size):
        return data.draw(st.text("abc", min_size=min_size, max_size=max_size)).encode()

    def find_cores(prefix, suffix):
        anchors = sampling.anchors(prefix + substring + suffix) - len(prefix)
        ends = np.searchsorted(anchors, anchors + sampling.core)
        first_window_indices = np.flatnonzero(
            (0 <= anchors) & (anchors < sampling.window) & (ends < len(anchors))
        )
        return {
            tuple(anchors[i : ends[i] + 1])
            for i in first_window_indices
            if anchors[ends[i]] < length
        }

    sampling = AnchorSampling(length)
    substring = draw_bytes(length, length)
    assert find_cores(b"", b"") & find_cores(draw_bytes(0, 60), draw_bytes(0, 60))
