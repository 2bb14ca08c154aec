"""Byte-pair encoding and decoding of documents, with shared prefixes encoded once.

Each task extracts the distinct uncached words from its texts and encodes them in a single trie
traversal (:mod:`tripflow.llm.bpe_trie`), with no shuffle. The ``tokenizers`` library only
normalises and pre-tokenizes text chunks, so that Unicode is handled exactly as it was in training.
"""

import json
import re
from array import array
from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripflow.llm.batches import rebatch_by_size, lengths_to_offsets
from tripflow.llm.bpe_trie import MergeTable
from tripflow.llm.frames import pack_rows, map_columns, text_or_empty
from tripflow.llm.tokenizing import (
    CachingChunkEncoder,
    WorkerLocal,
    added_tokens_fit_chunks,
    id_bytes,
    read_tokenizer,
)

_MAX_BATCH_TEXT_BYTES = 4 * 2**20
_MAX_CACHE_BYTES = 24 * 2**20
_DOCS_PER_BATCH = 256
_CHARACTER_NORMALISERS = ("NFC", "NFD", "NFKC", "NFKD", "Lowercase")
# The steps that a tokenizer with an end-of-word suffix uses to collapse and then drop whitespace.
_WHITESPACE_NORMALISER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_WORD_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add the token ``ids`` of each full ``text``, using a BPE model from a ``tokenizers`` file.

    No special tokens are added, but any that appear in the text are encoded to their ids. Null text
    is treated as empty and produces no ids. All rows and columns are preserved, except that an
    existing ``ids`` column is replaced. Empty input returns an empty DataFrame.
    """
    encode = partial(_encode_batches, encoder=_create_encoder(docs, tokenizer_path))
    return map_columns(pack_rows(docs, text=text_or_empty()), encode, "ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, keeping special tokens.

    Null ids decode to an empty string, and out-of-vocabulary ids are skipped. If the tokenizer has
    no decoder, tokens are joined with spaces.
    """
    decoder = WorkerLocal(
        encoded.sparkSession, BpeDecoder, read_tokenizer(tokenizer_path)
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _DOCS_PER_BATCH):
                rows, ids = batch.slice(start, _DOCS_PER_BATCH).columns
                yield pa.record_batch(
                    {"row": rows, "decoded": decoder.get().decode(ids)}
                )

    id_lists = pack_rows(encoded, ids=F.col("ids").cast("array<int>"))
    return map_columns(id_lists, decode, "decoded string")


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode in one pass, to check how much of each text the tokenizer preserves.

    Adds ``id_bytes`` (the ids as little-endian unsigned 32-bit integers) and ``decoded``.
    """
    encoder = _create_encoder(docs, tokenizer_path)
    decoder = WorkerLocal(docs.sparkSession, BpeDecoder, read_tokenizer(tokenizer_path))

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, ids in (batch.columns for batch in _encode_batches(batches, encoder)):
            packed = pa.array(id_bytes(ids), pa.binary())
            decoded = decoder.get().decode(ids)
            yield pa.record_batch({"row": rows, "id_bytes": packed, "decoded": decoded})

    texts = pack_rows(docs, text=text_or_empty())
    return map_columns(texts, encode_and_decode, "id_bytes binary, decoded string")


class BpeEncoder:
    """Encodes batches of texts into token ids."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        model = config["model"]
        _validate_model(model)
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._table = MergeTable(
            model["vocab"], merges, model["end_of_word_suffix"] or ""
        )
        pipeline = _build_text_pipeline(config)
        self._normaliser = pipeline.normalizer
        self._splitter = pipeline.pre_tokenizer
        can_chunk = _splits_into_words(config) and added_tokens_fit_chunks(config)
        self._cache = (
            CachingChunkEncoder(self._encode_chunks, _MAX_CACHE_BYTES)
            if can_chunk
            else None
        )
        self._added = _added_tokens(config)
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

    def encode(self, texts: pa.StringArray) -> Iterator[np.ndarray]:
        """Return an iterator with one array of token ids per text."""
        if self._cache is not None:
            return self._cache.encode(texts)
        return (ids.values.to_numpy() for ids in self._encode_chunks(texts))

    def _encode_chunks(self, chunks: pa.Array) -> pa.LargeListArray:
        added_to_index = {text: index for index, text in enumerate(self._added)}
        word_to_index: dict[str, int] = {}
        piece_indices = array("q")
        offsets = array("q", [0])
        for chunk in chunks:
            for i, part in enumerate(self._added_pattern.split(chunk.as_py())):
                if i % 2:
                    piece_indices.append(added_to_index[part])
                    continue
                for word in self._words(part):
                    index = word_to_index.setdefault(word, len(word_to_index))
                    piece_indices.append(len(added_to_index) + index)
            offsets.append(len(piece_indices))

        word_token_ids = self._table.encode_words(list(word_to_index))
        added_token_ids = pa.array(
            [[token] for token in self._added.values()], word_token_ids.type
        )
        ids = pa.concat_arrays([added_token_ids, word_token_ids]).take(
            np.asarray(piece_indices)
        )
        return pa.LargeListArray.from_arrays(
            ids.offsets.take(np.asarray(offsets)), ids.values
        )

    def _words(self, text: str) -> list[str]:
        if self._normaliser is not None:
            text = self._normaliser.normalize_str(text)
        if self._splitter is None or not text:
            return [text] if text else []
        return [word for word, _ in self._splitter.pre_tokenize_str(text)]


class BpeDecoder:
    """Decodes batches of token id lists into texts."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        vocabulary = config["model"]["vocab"] | _added_tokens(config)
        id_to_token = {token_id: token for token, token_id in vocabulary.items()}
        self._ids = pa.array(id_to_token, pa.int32())
        self._tokens = pa.array(id_to_token.values(), pa.string())
        self._decoder = _build_text_pipeline(config).decoder

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids into a string."""
        indices = pc.index_in(ids.flatten(), self._ids)
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if indices.null_count:
            offsets = lengths_to_offsets(
                indices.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        tokens = pa.LargeListArray.from_arrays(
            offsets, self._tokens.take(indices.drop_null())
        )
        if self._decoder is None:
            return pc.binary_join(tokens, " ")
        return pa.array(map(self._decoder.decode, tokens.to_pylist()), pa.string())


def _create_encoder(docs: DataFrame, tokenizer_path: str) -> WorkerLocal:
    definition = read_tokenizer(tokenizer_path)
    _validate_model(json.loads(definition)["model"])
    return WorkerLocal(docs.sparkSession, BpeEncoder, definition)


def _validate_model(model: dict) -> None:
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    if model["type"] != "BPE" or any(map(model.get, unsupported)):
        raise ValueError(f"need a BPE model without {', '.join(unsupported)}")


def _added_tokens(definition: dict) -> dict[str, int]:
    options = ["single_word", "lstrip", "rstrip"] + ["normalized"] * bool(
        definition["normalizer"]
    )
    if any(token[option] for token in definition["added_tokens"] for option in options):
        raise ValueError("added tokens have to be matched as they are written")
    return {token["content"]: token["id"] for token in definition["added_tokens"]}


def _build_text_pipeline(definition: dict) -> Tokenizer:
    """Build a tokenizer with the same normaliser, pre-tokenizer and decoder, but an empty model."""
    empty_model = {
        "model": {"type": "BPE", "vocab": {}, "merges": []},
        "added_tokens": [],
    }
    return Tokenizer.from_str(json.dumps(definition | empty_model))


def _splits_into_words(definition: dict) -> bool:
    """Return whether words split on whitespace and punctuation, so chunks encode independently."""
    normaliser = definition["normalizer"]
    splitter = definition["pre_tokenizer"] or {}
    steps = normaliser.get("normalizers", [normaliser]) if normaliser else []
    return splitter.get("pretokenizers", [splitter])[:1] == [
        _WORD_PRE_TOKENIZER
    ] and all(
        step["type"] in _CHARACTER_NORMALISERS or step == _WHITESPACE_NORMALISER
        for step in steps
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encoder: WorkerLocal
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text", _MAX_BATCH_TEXT_BYTES):
        start = 0
        for ids in batched(encoder.get().encode(batch["text"]), _DOCS_PER_BATCH):
            offsets = lengths_to_offsets([len(row) for row in ids]).astype(np.int32)
            id_lists = pa.ListArray.from_arrays(offsets, np.concatenate(ids))
            yield pa.record_batch(
                {"row": batch["row"][start : start + len(ids)], "ids": id_lists}
            )
            start += len(ids)
        pa.default_memory_pool().release_unused()
