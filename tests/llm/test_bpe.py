"""Tests for trie-based BPE against naive pairwise merging and the tokenizers library."""

import random
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    create_documents_df,
    read_table_rows,
    prose,
)
from tripflow.llm import queries
from tripflow.llm.bpe import BpeDecoder, BpeEncoder, decode_documents, encode_documents
from tripflow.llm.bpe_trie import MergeTable
from tripflow.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tripflow.llm.tokenizing import read_tokenizer

pytestmark = pytest.mark.usefixtures("tokenizer_dir")


def reference_round_trip(name, texts):
    tokenizer = Tokenizer.from_str(read_tokenizer(name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    ids = [encoding.ids for encoding in encodings]
    return list(zip(ids, tokenizer.decode_batch(ids, skip_special_tokens=False)))


def reference_bpe_merge(word, merges):
    tokens = list(word)
    while candidates := [
        (merges.index(p), i) for i, p in enumerate(pairwise(tokens)) if p in merges
    ]:
        _, i = min(candidates)
        tokens[i : i + 2] = ["".join(tokens[i : i + 2])]
    return tokens


@pytest.mark.parametrize("seed", range(30))
def test_trie_encoding_matches_pairwise_merging_for_all_short_words(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 14:
        pair = (rng.choice(tokens), rng.choice(tokens))
        if "".join(pair) not in tokens and len("".join(pair)) < 7:
            merges.append(pair)
            tokens.append("".join(pair))
    words = [
        "".join(chars)
        for length in range(1, 10)
        for chars in product("ab", repeat=length)
    ]
    actual = MergeTable(
        {token: i for i, token in enumerate(tokens)}, merges
    ).encode_words(words)
    for word, ids in zip(words, actual.to_pylist(), strict=True):
        assert [tokens[token_id] for token_id in ids] == reference_bpe_merge(
            word, merges
        )


def test_shared_prefix_is_encoded_once(monkeypatch):
    table = MergeTable({"a": 0, "b": 1}, [])
    calls = []
    monkeypatch.setattr(
        table, "_last_token", lambda _, symbol: calls.append(symbol) or symbol
    )
    table.encode_words(["a" * 100 + "ab", "b", "a" * 100 + "bb"])
    assert len(calls) == 100 + 2 + 2 + 1


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_random_unicode_round_trip_matches_tokenizers_library(name):
    rng = random.Random(0)
    fragments = [
        *"aaeetsSΣİ1'.!-é \n\x1c\x85\u00a0\u0301",
        "'ll",
        "<|endoftext|>",
        "</w>",
    ]
    fragments += map(
        chr, rng.sample(range(0xD800), 10) + rng.sample(range(0xE000, 0x20000), 10)
    )
    texts = ["".join(rng.choices(fragments, k=rng.randrange(16))) for _ in range(5000)]
    texts += [f"a{chr(code_point)}b {chr(code_point)}" for code_point in range(0x3100)]
    ids = [
        row.tolist() for row in BpeEncoder(read_tokenizer(name)).encode(pa.array(texts))
    ]
    decoded = BpeDecoder(read_tokenizer(name)).decode(
        pa.array(ids, pa.list_(pa.int32()))
    )
    assert list(zip(ids, decoded.to_pylist())) == reference_round_trip(name, texts)


def test_sample_documents_round_trip_matches_tokenizers_library(spark, small_dir):
    doc_ids, texts = zip(*read_table_rows(small_dir, "documents", "doc_id", "text"))
    expected = [
        (
            doc_id,
            len(ids),
            sha256(np.uint32(ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, (ids, text) in zip(
            doc_ids, reference_round_trip(WORD_TOKENIZER, texts)
        )
    ]
    assert sorted(
        row_multiset(queries.bpe_round_trip(spark, small_dir)).elements()
    ) == sorted(expected)


def test_round_trip_preserves_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", "a" * 100_001, prose(0, 100_000)]
    records = [(None if i == 3 else min(i, 10), text) for i, text in enumerate(texts)]
    encoded_df = encode_documents(create_documents_df(spark, records), WORD_TOKENIZER)
    actual = decode_documents(encoded_df, WORD_TOKENIZER).collect()
    assert [(row.doc_id, row.text) for row in actual] == records
    assert [(row.ids, row.decoded) for row in actual] == reference_round_trip(
        WORD_TOKENIZER, texts
    )
    assert actual[0]["row"] == "row"


@pytest.mark.parametrize("records", [[], [(1, None)]])
def test_empty_input_and_null_text_produce_no_tokens(spark, records):
    encoded_df = encode_documents(create_documents_df(spark, records), WORD_TOKENIZER)
    decoded_df = decode_documents(encoded_df, WORD_TOKENIZER).select("ids", "decoded")
    assert decoded_df.collect() == [([], "")] * len(records)


def test_decoder_skips_null_and_unknown_ids():
    ids = pa.array([None, [-1, 320, 10**6, None, 321]], pa.list_(pa.int32()))
    assert BpeDecoder(read_tokenizer(WORD_TOKENIZER)).decode(ids).to_pylist() == [
        "",
        "a</w> b</w>",
    ]
