"""Tests for the Bloom filter and the joins that use it to reduce shuffling."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import row_multiset, create_df, uses_python_udf
from tripflow.llm import sieve
from tripflow.llm.frames import join_selective
from tripflow.storage.scratch import store


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df, unmatched_df = sieve.split_by_bloom_filter(
        spark.range(2_000_000), spark.range(1_000_000), "id"
    )
    is_member = F.col("id") < 1_000_000
    true_positives, false_positives = candidates_df.agg(
        F.count_if(is_member), F.count_if(~is_member)
    ).first()
    assert true_positives == 1_000_000 and 0 < false_positives < 2_000
    assert unmatched_df.count() == 1_000_000 - false_positives
    assert candidates_df.columns == unmatched_df.columns == [
        "id"
    ] and not uses_python_udf(candidates_df)


@pytest.mark.parametrize("max_keys", [sieve.MAX_KEYS, 0])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_selective_join_matches_regular_join(
    spark, no_broadcasts, monkeypatch, how, max_keys
):
    monkeypatch.setattr(sieve, "MAX_KEYS", max_keys)
    # A two-word bit array produces many false positives, which the join itself must resolve.
    monkeypatch.setattr(sieve, "_ADDRESS_BITS", 1)
    left_records = [(key, f"text {key}") for key in [*range(300), 3, 4, None]]
    left_df = create_df(spark, left_records, "key bigint, text string")
    right_records = [(key, 1) for key in [*range(0, 400, 3), 6, None]]
    right_table = store(create_df(spark, right_records, "key bigint, mark int"))
    expected_df = left_df.join(right_table.rows, "key", how)
    assert row_multiset(
        join_selective(left_df, right_table, "key", how)
    ) == row_multiset(expected_df)


def test_empty_bloom_filter_rejects_all_rows(spark):
    candidates_df, unmatched_df = sieve.split_by_bloom_filter(
        spark.range(10), spark.range(0), "id"
    )
    assert (candidates_df.count(), unmatched_df.count()) == (0, 10)
