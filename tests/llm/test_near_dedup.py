"""Tests for near-duplicate detection against a brute-force comparison of synthetic texts."""

import itertools
import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    create_documents_df,
    create_df,
    prose,
    run_reference_sql,
    words,
)
from tripflow.llm import near_links, queries, statements
from tripflow.llm.components import connected_components
from tripflow.llm.minhash import Similarity
from tripflow.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tripflow.llm.prefix_filter import select_rare_shingles
from tripflow.storage.files import get_hadoop_fs_and_path
from tripflow.storage.scratch import ScratchScope
from tripflow.storage.workspace import get_checkpoint_dir

TRIGRAM_SIMILARITY = Similarity(shingle_words=3, min_percent=85)


def brute_force_dedup(records, similarity):
    def get_shingles(text):
        tokens = (text or "").encode().lower().split()
        width = similarity.shingle_words
        return {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }

    shingle_sets = [get_shingles(text) for _, text in records]
    groups = [{i} for i in range(len(records))]
    for (a, left), (b, right) in itertools.combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= similarity.min_percent * (
            len(left) + len(right) - overlap
        ):
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    for (doc_id, _), shingles, group in zip(records, shingle_sets, groups):
        min_doc_id = min({records[i][0] for i in group} - {None}, default=None)
        yield doc_id, len(shingles), min_doc_id, doc_id == min_doc_id


def assert_matches_brute_force(spark, records, similarity, **options):
    result_df = find_near_duplicates(
        create_documents_df(spark, records), similarity, **options
    )
    assert row_multiset(result_df) == Counter(brute_force_dedup(records, similarity))


def numbered_words(name, start, stop):
    return " ".join(f"{name}{i}" for i in range(start, stop))


def test_sample_documents_match_reference_sql(spark, small_dir):
    expected = run_reference_sql(statements.NEAR_COPIES, small_dir, "documents")
    assert row_multiset(queries.near_copies(spark, small_dir)) == expected


def test_transitive_duplicates_threshold_and_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "Two\tWords",
        "two words more",
        "é",
        "É",
    ]
    texts += [numbered_words("at", 0, 102), numbered_words("at", 0, 87)]
    texts += [numbered_words("below", 0, 102), numbered_words("below", 0, 86)]
    texts += [numbered_words("chain", 6 * step, 6 * step + 100) for step in range(25)]
    texts += [prose(0, 100_000), prose(0, 90_000), "spam " * 50_000, "spam spam spam"]
    random.Random(0).shuffle(texts)
    duplicate_id_records = zip([500, 500, 500, None, None], map(prose, [1, 1, 2, 2, 3]))
    assert_matches_brute_force(
        spark, [*enumerate(texts, -5), *duplicate_id_records], TRIGRAM_SIMILARITY
    )


@pytest.mark.parametrize(
    "block_weight", [10_000, 1_000], ids=["tiles", "rare shingles"]
)
def test_finds_links_between_non_pivot_documents(spark, no_broadcasts, block_weight):
    rng = random.Random(0)
    base_words = words(0, 100)
    texts = []
    for variant in range(150):
        edit_positions = set(rng.sample(range(100), 4))
        tokens = [
            f"edit{variant}" if i in edit_positions else word
            for i, word in enumerate(base_words)
        ]
        texts += [" ".join(tokens), " ".join([*tokens, "tail"])][: 1 + (variant >= 100)]
    # With few, short bands, most near-duplicates only share buckets whose pivot is another document.
    coarse_similarity = Similarity(shingle_words=3, min_percent=98, band_slots=1)
    assert_matches_brute_force(
        spark, list(enumerate(texts)), coarse_similarity, block_weight=block_weight
    )


def test_scratch_tables_use_less_space_than_one_sketch_per_text(spark, monkeypatch):
    file_system, checkpoint_path = get_hadoop_fs_and_path(
        spark, get_checkpoint_dir(spark)
    )
    sizes = [file_system.getContentSummary(checkpoint_path).getLength()]
    original_store = ScratchScope.store

    def store_and_record_size(scratch, df, /, **metrics):
        table = original_store(scratch, df, **metrics)
        sizes.append(file_system.getContentSummary(checkpoint_path).getLength())
        return table

    monkeypatch.setattr(ScratchScope, "store", store_and_record_size)
    texts = [*map(prose, range(3000)), prose(0), prose(1) + " end"]
    similarity = Similarity()
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, enumerate(texts)), similarity
    )
    assert row_multiset(deduplicated_df, "doc_id") == Counter((i,) for i in range(3000))
    assert max(sizes) - sizes[0] < len(texts) * (
        similarity.slots + 8 * similarity.bands
    )


def test_texts_are_sent_only_to_tiles_with_candidate_matches(spark, monkeypatch):
    rows_sent = spark.sparkContext.accumulator(0)
    original_search = near_links._search_tiles

    def count_and_search(batches, similarity):
        batches = list(batches)
        rows_sent.add(sum(map(len, batches)))
        return original_search(batches, similarity)

    monkeypatch.setattr(near_links, "_search_tiles", count_and_search)
    texts = [
        f"{numbered_words('common', 0, 70)} {numbered_words(f'own{i}-', 0, 30)}"
        for i in range(200)
    ]
    assert_matches_brute_force(
        spark, list(enumerate([*texts, texts[-1] + " end"])), TRIGRAM_SIMILARITY
    )
    assert rows_sent.value <= 2


def test_prefix_filter_keeps_pair_at_threshold_and_drops_dissimilar_texts(spark):
    dissimilar_texts = [
        f"{numbered_words('common', 0, 60)} {numbered_words(f'own{i}-', 0, 40)}"
        for i in range(50)
    ]
    texts = [
        numbered_words("common", 0, 102),
        numbered_words("common", 0, 87),
        *dissimilar_texts,
    ]
    with ScratchScope() as scratch:
        nodes_df = create_df(spark, enumerate(texts), "node bigint, text string")
        first, *others = sorted(
            select_rare_shingles(scratch, nodes_df, TRIGRAM_SIMILARITY).collect()
        )
    assert (
        first.node == 0
        and {node for node, _ in others} == {1}
        and (1, first.shingle) in others
    )


def test_keeps_one_full_row_per_duplicate_group(spark):
    records = [
        (3, prose(0)),
        *[(2, prose(0) + " end")] * 2,
        (4, prose(1)),
        (5, None),
        (6, ""),
    ]
    docs_df = create_documents_df(spark, records)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [2, 4, 5, 6]


@pytest.mark.parametrize("records", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, records):
    assert_matches_brute_force(spark, records, TRIGRAM_SIMILARITY)


def test_bayesian_filter_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs():
    def build_sketches(size):
        return TRIGRAM_SIMILARITY.sketch(
            pa.array(numbered_words(f"w{pair}-", 0, size + 2) for pair in range(2000))
        )

    (_, base, base_bands), (_, similar, similar_bands), (_, dissimilar, _) = map(
        build_sketches, (100, 85, 50)
    )
    assert (base == similar).mean() == pytest.approx(0.85, abs=0.005)
    assert (base_bands == similar_bands).mean() == pytest.approx(0.85**7, abs=0.01)
    assert (base_bands == similar_bands).any(axis=1).all()
    assert len(TRIGRAM_SIMILARITY.plausible(base, similar)) == 2000
    assert len(TRIGRAM_SIMILARITY.plausible(base, dissimilar)) == 0


def test_higher_miss_probability_prunes_earlier():
    aggressive = Similarity(shingle_words=3, min_percent=85, miss_probability=0.01)
    assert (
        aggressive.bands < TRIGRAM_SIMILARITY.bands
        and aggressive.min_matches[0] > TRIGRAM_SIMILARITY.min_matches[0]
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *itertools.pairwise(path),
        *((999, leaf) for leaf in range(100, 200)),
        (70, 70),
    ]
    with ScratchScope() as scratch:
        roots = connected_components(
            scratch, create_df(spark, edges, "a bigint, b bigint")
        )
        root_by_node = dict(roots.rows.collect())
    assert root_by_node == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 200), 999], 100
    )
