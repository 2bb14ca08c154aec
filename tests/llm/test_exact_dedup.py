"""Tests for exact deduplication and its perfect hash index, using synthetic texts."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    create_documents_df,
    prose,
    run_reference_sql,
)
from tripflow.llm import queries, statements
from tripflow.llm.digest_index import index_digests, look_up_digests
from tripflow.llm.exact_dedup import (
    DedupHistory,
    build_index,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tripflow.llm.perfect_hash import PerfectHash

LONG_TEXT = prose(0, 100_000)
TEXTS = [*EDGE_CASE_TEXTS, "Same", "SAME", "é", "É", "same ", LONG_TEXT]
TEXTS += [*EDGE_CASE_TEXTS[4:], "sane", LONG_TEXT.upper(), "same"]
EDGE_CASE_ID_RECORDS = [
    (90, "tie"),
    (90, "tie"),
    (90, "TIE"),
    (90, "own"),
    (None, "sane"),
    (None, "x"),
]
RECORDS = [*enumerate(TEXTS), *EDGE_CASE_ID_RECORDS]


def brute_force_dedup(records):
    ids_by_text = {}
    for doc_id, text in records:
        ids_by_text.setdefault((text or "").encode().lower(), []).append(doc_id)
    for ids in ids_by_text.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        yield from ((doc_id, ids[0], len(ids), i == 0) for i, doc_id in enumerate(ids))


@pytest.mark.parametrize("count", [0, 1, 2, 65, 50_000])
def test_hash_function_is_minimal_and_perfect(count):
    keys = np.random.default_rng(count).integers(0, 2**64, (count, 4), np.uint64)
    keys[:, :3] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert sum(perfect_hash.level_bits) <= 3.5 * count + 256
    assert (perfect_hash.slots(keys + 1) < count).all()


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.zeros((2, 4), np.uint64))


def test_bulk_lookup_in_small_index_has_no_false_positives(spark):
    def create_groups_df(count, text_hash):
        digest = F.unhex(F.sha2(F.col("id").cast("string"), 256)).alias("digest")
        key = F.struct(
            F.col("id").alias("doc_id"),
            F.lit(text_hash).cast("long").alias("text_hash"),
        )
        return spark.range(count).select(
            digest, F.col("id").alias("copies"), key.alias("winner")
        )

    index = index_digests(create_groups_df(300, text_hash=1), 300)
    actual_df = look_up_digests(
        index, create_groups_df(2000, text_hash=2), 2000, shard_size=100
    )
    expected = [(i, (i, 1 if i < 300 else 2), i < 300) for i in range(2000)]
    assert (
        sorted(actual_df.select("copies", "winner", "is_known").collect()) == expected
    )


def test_sample_documents_match_reference_sql(spark, small_dir):
    expected = run_reference_sql(statements.EXACT_COPIES, small_dir, "documents")
    assert row_multiset(queries.exact_copies(spark, small_dir)) == expected


def test_edge_case_rows_match_brute_force_with_shuffle_joins(spark, no_broadcasts):
    actual_df = find_exact_duplicates(create_documents_df(spark, RECORDS)).drop(
        "text_sha256"
    )
    assert row_multiset(actual_df) == Counter(brute_force_dedup(RECORDS))


def test_digest_collisions_are_resolved_by_byte_comparison(spark):
    docs_df = create_documents_df(spark, RECORDS)
    actual_df = find_exact_duplicates(
        docs_df, digest=lambda text: bytes([len(text) % 3]) * 32
    )
    assert row_multiset(actual_df.drop("text_sha256")) == Counter(
        brute_force_dedup(RECORDS)
    )


def test_deduplicates_against_stored_history_and_within_batch(spark, tmp_path):
    history_df = create_documents_df(spark, [(1, "old"), (2, "OLD"), (3, "withdrawn")])
    build_index(history_df).write.parquet(f"{tmp_path}/index")
    history = DedupHistory(
        history_df.filter("doc_id < 3"), spark.read.parquet(f"{tmp_path}/index")
    )
    batch_df = create_documents_df(
        spark, [(7, "Old"), (8, "new"), (9, "NEW"), (9, "NEW"), (10, "withdrawn")]
    )
    actual = (
        find_exact_duplicates(batch_df, history)
        .select("doc_id", "keep_id", "kept")
        .collect()
    )
    assert sorted(actual) == [(7, 2, 0), (8, 9, 0), (9, 9, 0), (9, 9, 1), (10, 10, 1)]
    deduplicated_df = drop_exact_duplicates(batch_df, history)
    assert deduplicated_df.columns == batch_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [9, 10]


def test_empty_input_produces_no_rows(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).collect() == []
