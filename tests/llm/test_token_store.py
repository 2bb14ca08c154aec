"""Round-trip tests for token files and their Elias-Fano encoded document boundaries."""

import math
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_table_rows,
    prose,
)
from tripflow.llm import queries
from tripflow.llm.elias_fano import EliasFano
from tripflow.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tripflow.llm.token_store import (
    Shard,
    read_manifest,
    read_token_store,
    write_token_store,
)
from tripflow.llm.tokenizing import LibraryEncoder, read_tokenizer

pytestmark = pytest.mark.usefixtures("tokenizer_dir")


def reference_token_ids(name, texts):
    tokenizer = Tokenizer.from_str(read_tokenizer(name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@for_all(st.lists(st.integers(0, 3) | st.integers(0, 2**50), min_size=1, max_size=400))
def test_elias_fano_round_trips_sorted_integers(gaps):
    values = list(accumulate(gaps))
    assert list(EliasFano.from_bytes(EliasFano.encode(values).to_bytes())) == values


def test_elias_fano_size_is_near_optimal():
    values = np.cumsum(np.random.default_rng(0).integers(1, 2000, 50_000))
    encoded = EliasFano.encode(values)
    assert 8 * len(encoded.to_bytes()) / len(values) < 2.3 + math.log2(
        values[-1] / len(values)
    )
    assert list(encoded) == values.tolist()


def test_elias_fano_rejects_invalid_input():
    for values in ([], [2, 1], [-1]):
        with pytest.raises(ValueError, match="ascending"):
            EliasFano.encode(values)
    with pytest.raises(ValueError, match="whole"):
        EliasFano.from_bytes(EliasFano.encode([1, 900]).to_bytes()[:-1])


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_chunked_encoding_matches_full_text_encoding(name):
    rng = random.Random(0)
    whitespace = "  \n\t\x1c\x85\u00a0\u1680\u2003\u205f\u3000"
    parts = [*"ab1'.,é", *whitespace, "  ", "'s", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(5000)]
    encoder = LibraryEncoder(read_tokenizer(name))
    actual = encoder.encode(pa.array(["skipped", *texts])[1:])
    assert [ids.tolist() for ids in actual] == reference_token_ids(name, texts)
    assert [ids.tolist() for ids in encoder.encode(pa.array(["", ""]))] == [[], []]


def test_sample_documents_round_trip_in_order(spark, small_dir):
    doc_ids, texts = zip(
        *sorted(read_table_rows(small_dir, "documents", "doc_id", "text"))
    )
    token_arrays = [
        np.array([*ids, 0], "<u4") for ids in reference_token_ids(BYTE_TOKENIZER, texts)
    ]
    offsets = accumulate(map(len, token_arrays), initial=0)
    expected = list(
        zip(doc_ids, offsets, map(len, token_arrays), map(zlib.crc32, token_arrays))
    )
    assert sorted(queries.stored_token_ids(spark, small_dir).collect()) == expected


def test_edge_cases_random_access_orphan_files_and_corruption(spark, tmp_path):
    store_dir = tmp_path / "a store"
    records = [
        (-(2**63), "first"),
        *enumerate(EDGE_CASE_TEXTS),
        (50, "twice"),
        (50, "twice"),
    ]
    records += [(2**63 - 1, prose(0, 300_000)), (None, "last")]
    write_token_store(
        create_documents_df(spark, records[::-1]),
        str(store_dir),
        BYTE_TOKENIZER,
        end_id=50256,
    )
    expected = [
        [*ids, 50256]
        for ids in reference_token_ids(BYTE_TOKENIZER, [text for _, text in records])
    ]
    concatenated = b"".join(
        path.read_bytes() for path in sorted(store_dir.glob("*.ids"))
    )
    assert concatenated == np.concatenate(expected).astype("<u2").tobytes()

    # Simulate an orphan file left by a failed task.
    (store_dir / "shard-000000000-lost.ids").write_bytes(b"half")
    actual = read_token_store(spark, str(store_dir)).orderBy("start").collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in records]
    assert [row.ids for row in actual] == expected
    last_entry = read_manifest(spark, str(store_dir)).orderBy("first_doc").collect()[-1]
    last_shard = Shard(str(store_dir), last_entry.shard, last_entry.id_bytes)
    assert last_shard.tokens(last_entry.n_docs - 1).tolist() == expected[-1]

    with pytest.raises(FileExistsError):
        write_token_store(
            create_documents_df(spark, []), str(store_dir), BYTE_TOKENIZER
        )
    with (store_dir / f"{last_entry.shard}.ids").open("r+b") as shard_file:
        shard_file.write(b"\xff\xff")
    with pytest.raises(PySparkException, match="damaged"):
        read_token_store(spark, str(store_dir)).collect()


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_token_store(create_documents_df(spark, []), str(tmp_path), BYTE_TOKENIZER)
    assert read_token_store(spark, str(tmp_path)).collect() == []
