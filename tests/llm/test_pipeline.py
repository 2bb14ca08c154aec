"""End-to-end pipeline tests on a synthetic corpus with injected data quality issues."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    prose,
    with_clashing_columns,
    words,
)
from tripflow.llm.queries import WORD_TOKENIZER
from tripflow.llm.tokenizing import read_tokenizer

pytestmark = pytest.mark.usefixtures("tokenizer_dir")


def create_corpus_df(spark, records):
    return with_clashing_columns(
        create_df(spark, records, "doc_id bigint, text string, source string")
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    large_source = [(i, prose(i), "large") for i in range(80)]
    small_source = [(i, prose(i), None) for i in range(100, 120)]
    bad_records = [
        (200, " | ".join(words(0, 90))),
        (90, prose(100).lower()),
        (201, prose(101) + " Ok."),
    ]
    bad_records += [
        (None, prose(102)),
        (103, prose(103)),
        *enumerate(EDGE_CASE_TEXTS, 300),
    ]
    docs_df = create_corpus_df(
        spark,
        [*large_source, *small_source, *((*record, None) for record in bad_records)],
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")

    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    sample_counts = Counter(row.doc_id for row in result if row.source is None)
    assert sorted(sample_counts) == list(range(100, 120)) and set(
        sample_counts.values()
    ) == {1, 2}
    assert 60 < sum(row.source == "large" for row in result) < 67
    tokenizer = Tokenizer.from_str(read_tokenizer(WORD_TOKENIZER))
    for row in result:
        assert (
            row.ids == tokenizer.encode(prose(row.doc_id), add_special_tokens=False).ids
        )
        assert (row.n_tokens, row.epoch, row["a.b"]) == (len(row.ids), "epoch", "a.b")


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_schema_on_empty_input(spark, stage):
    docs_df = create_corpus_df(spark, [])
    result_df = stage(spark, docs_df, "")
    assert result_df.dtypes == docs_df.dtypes and result_df.collect() == []
