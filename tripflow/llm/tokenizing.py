"""Load tokenizer files and encode text with chunk-level deduplication and caching."""

import json
import os
import string
from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tripflow.llm.batches import lengths_to_offsets

_MAX_CACHE_BYTES = 48 * 2**20
_CHUNKS_PER_CALL = 256
_PUNCTUATION = ",.;:!?"
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = b"\x80\x81\x9a\xa0\xc2"


def read_tokenizer(path: str) -> str:
    """Read a ``tokenizers`` JSON file, resolving a relative path in ``$TOKENIZER_DIR`` if set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")


def id_bytes(ids: pa.ListArray) -> Iterator[bytes]:
    """Serialize each list of token ids as little-endian unsigned 32-bit integers."""
    return (row.values.to_numpy().astype("<u4").tobytes() for row in ids)


class WorkerLocal:
    """An object built lazily from a tokenizer definition, once per Python worker."""

    def __init__(
        self, spark: SparkSession, factory: Callable[[str], Any], definition: str
    ) -> None:
        self._build = factory
        # Workers cache broadcast values across tasks, so entries added to this dict persist too.
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def get(self) -> Any:
        """Return this worker's encoder or decoder, building it on first use."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["definition"])
        return cache["built"]


class CachingChunkEncoder:
    """Encodes texts chunk by chunk, sending only cache misses to the underlying encoder.

    Text is split before whitespace and between an ASCII letter and a punctuation mark. The earliest
    chunks seen, which include all the common ones, are cached up to ``max_bytes``.
    """

    def __init__(
        self, encode_chunks: Callable[[pa.Array], pa.LargeListArray], max_bytes: int
    ) -> None:
        self._encode_chunks = encode_chunks
        self._max_bytes = max_bytes
        self._chunks = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.int32()))

    def encode(self, texts: pa.StringArray) -> Iterator[np.ndarray]:
        """Yield the token ids of each text."""
        offsets, chunks = _split_into_chunks(texts)
        ids = self._ids_of(chunks.dictionary)
        for start, stop in zip(offsets, offsets[1:]):
            yield ids.take(chunks.indices[start:stop]).flatten().to_numpy()

    def _ids_of(self, unique_chunks: pa.Array) -> pa.LargeListArray:
        match_indices = (
            pc.index_in(self._chunks, unique_chunks)
            .fill_null(len(unique_chunks))
            .to_numpy()
        )
        cache_indices = np.full(len(unique_chunks) + 1, -1)
        cache_indices[match_indices] = np.arange(len(match_indices))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(match_indices) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [self._ids, self._encode_chunks(unique_chunks.take(misses))]
        )
        if self._chunks.nbytes + ids.nbytes <= self._max_bytes:
            self._chunks, self._ids = (
                pa.concat_arrays([self._chunks, unique_chunks.take(misses)]),
                ids,
            )
        return ids.take(cache_indices[:-1])


def added_tokens_fit_chunks(definition: dict) -> bool:
    """Return True if none of the tokenizer's added tokens can span a chunk boundary."""
    return not any(
        set(token["content"]) & set(_PUNCTUATION + string.whitespace)
        or any(map(token.get, ("lstrip", "rstrip", "single_word")))
        for token in definition["added_tokens"]
    )


class LibraryEncoder:
    """Encodes full texts with the ``tokenizers`` library, without adding special tokens.

    The byte-level pre-tokenizer regex never matches across chunk boundaries and has no lookbehind,
    so plain byte-level tokenizers can use the chunk cache. Other tokenizers receive full texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config, self._cache = json.loads(definition), None
        if _is_plain_byte_level(config) and added_tokens_fit_chunks(config):
            self._cache = CachingChunkEncoder(self._encode_chunks, _MAX_CACHE_BYTES)

    def encode(self, texts: pa.StringArray) -> Iterator[np.ndarray]:
        """Return an iterator over the token ids of each text."""
        if self._cache is not None:
            return self._cache.encode(texts)
        return (self._encode_text(text.as_py()) for text in texts)

    def _encode_text(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, np.int32)

    def _encode_chunks(self, chunks: pa.Array) -> pa.LargeListArray:
        """Encode chunks, batching space-prefixed words since they never merge when concatenated."""
        is_word = pc.match_substring_regex(chunks, r"^ [\pL\pN\pP]+$").to_numpy(False)
        sort_indices = np.argsort(~is_word, kind="stable")
        sorted_chunks = chunks.take(sort_indices)
        n_words = int(is_word.sum())
        bounds = [
            *range(0, n_words, _CHUNKS_PER_CALL),
            *range(n_words, len(chunks) + 1),
        ]
        texts = sorted_chunks.to_pylist()
        encoded_batches = (
            self._encode_text("".join(texts[a:b])) for a, b in zip(bounds, bounds[1:])
        )
        ids = np.concatenate([np.zeros(0, np.int32), *encoded_batches])
        chunk_starts = lengths_to_offsets(pc.binary_length(sorted_chunks).to_numpy())
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), chunk_starts
        )
        return pa.LargeListArray.from_arrays(offsets, ids).take(
            np.argsort(sort_indices)
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token's text, indexed by token id."""
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(token.content.encode())
        return sizes


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
    )


def _split_into_chunks(texts: pa.StringArray) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Split texts and return the per-text chunk offsets and the dictionary-encoded chunks."""

    def match_bytes(characters: bytes) -> np.ndarray:
        return np.frombuffer(
            data.translate(bytes(byte in characters for byte in range(256))), bool
        )

    encoded = texts.cast(pa.large_binary()).to_pylist()
    data = b"".join(encoded)
    text_offsets = lengths_to_offsets(list(map(len, encoded)))
    del encoded
    is_space = match_bytes(string.whitespace.encode())
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[2:-1] &= ~match_bytes(_UNICODE_SPACE_BYTES)[:-2]
    is_boundary[1:-1] |= (
        match_bytes(_PUNCTUATION.encode())[1:]
        & match_bytes(string.ascii_letters.encode())[:-1]
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return np.searchsorted(boundaries, text_offsets), chunks.dictionary_encode()
