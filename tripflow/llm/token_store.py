"""Store token ids in flat binary files with Elias-Fano encoded document boundaries.

A store is a folder of shards in ascending ``doc_id`` order:

``<shard>.ids``
    The concatenated token ids of the shard's documents, suitable for memory mapping: little-endian
    uint16, or uint32 if the vocabulary size exceeds 65,536.
``<shard>.bounds``
    Each document's start offset plus the final end offset, encoded with :class:`EliasFano`.
``<shard>.docs``
    The document ids, as a delta-encoded Parquet column.
``manifest``
    A Parquet table with each shard's name, document and token offsets, sizes and checksum.

The manifest alone defines which shards belong to the store. Each task attempt uses unique file
names and the manifest is written last, so orphaned files from a lost executor are never read.
"""

import json
import os
import uuid
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.batches import rebatch_by_size, lengths_to_offsets
from tripflow.llm.elias_fano import EliasFano
from tripflow.llm.frames import text_or_empty
from tripflow.llm.tokenizing import LibraryEncoder, WorkerLocal, read_tokenizer
from tripflow.storage.files import exists, get_qualified_uri, make_dirs
from tripflow.storage.scratch import ScratchScope

_SHARD_SCHEMA = (
    "shard string, id_bytes int, n_docs bigint, n_tokens bigint, crc32 bigint"
)
_MANIFEST_SCHEMA = f"{_SHARD_SCHEMA}, first_doc bigint, first_token bigint"
_TEXT_BYTES_PER_BATCH = 16 * 2**20
_TOKENS_PER_BATCH = 2**20


def write_token_store(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0
) -> None:
    """Tokenize each text in full, append ``end_id``, and write a new store to ``folder``.

    Tasks write shards directly, so ``folder`` must be accessible to PyArrow on the executors. Null
    text is treated as empty and produces only ``end_id``. Null document ids sort last; rows with
    duplicate ids are all written, ordered by text hash. Other columns are ignored, and empty input
    produces a store with no shards.
    """
    spark = docs.sparkSession
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds a token store")
    make_dirs(spark, folder)
    definition = read_tokenizer(tokenizer_path)
    write_partition = partial(
        _write_shards,
        folder=get_qualified_uri(spark, folder),
        encoder=WorkerLocal(spark, LibraryEncoder, definition),
        end_id=end_id,
        id_bytes=2 if max(end_id, _max_token_id(definition)) < 2**16 else 4,
    )
    sort_keys = (F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    texts_df = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with ScratchScope() as scratch:
        shards_df = scratch.store(
            sorted_df.mapInArrow(write_partition, _SHARD_SCHEMA)
        ).rows
        preceding_window = Window.orderBy("shard").rowsBetween(
            Window.unboundedPreceding, -1
        )
        offset_cols = {
            "first_doc": F.coalesce(F.sum("n_docs").over(preceding_window), F.lit(0)),
            "first_token": F.coalesce(
                F.sum("n_tokens").over(preceding_window), F.lit(0)
            ),
        }
        shards_df.withColumns(offset_cols).write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a store's manifest, which has one row per shard."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, and token ``ids``.

    A checksum mismatch in any shard fails the job.
    """
    manifest_df = read_manifest(spark, folder)
    partitioned_df = manifest_df.repartitionByRange(
        max(1, manifest_df.count()), "shard"
    )
    read_partition = partial(_read_shards, folder=get_qualified_uri(spark, folder))
    return partitioned_df.mapInArrow(
        read_partition, "doc_id bigint, start bigint, ids array<int>"
    )


class Shard:
    """Random access to a shard's documents by index, for use in training data loaders."""

    def __init__(self, folder: str, name: str, id_bytes: int) -> None:
        self._files, root = FileSystem.from_uri(folder)
        self._path = f"{root}/{name}"
        self._id_bytes = id_bytes
        with self._files.open_input_file(f"{self._path}.bounds") as stream:
            self.bounds = EliasFano.from_bytes(stream.read())

    def doc_ids(self) -> pa.Array:
        """Return the shard's document ids in storage order."""
        with self._files.open_input_file(f"{self._path}.docs") as stream:
            return pq.ParquetFile(stream).read()["doc_id"].combine_chunks()

    def tokens(self, start_doc: int, count: int = 1) -> np.ndarray:
        """Fetch the token ids of ``count`` documents from index ``start_doc`` in a single read."""
        start, stop = (
            self.bounds[i] * self._id_bytes for i in (start_doc, start_doc + count)
        )
        with self._files.open_input_file(f"{self._path}.ids") as stream:
            return np.frombuffer(
                stream.read_at(stop - start, start), f"<u{self._id_bytes}"
            )


def _max_token_id(definition: str) -> int:
    config = json.loads(definition)
    vocabulary = config["model"]["vocab"]
    ids = (
        vocabulary.values() if isinstance(vocabulary, dict) else range(len(vocabulary))
    )
    return max([*ids, *(token["id"] for token in config["added_tokens"])])


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    encoder: WorkerLocal,
    end_id: int,
    id_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Write a partition as a single shard and yield its metadata."""
    # Spark allocates one core per task, so stop the tokenizer from using threads on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    sized_batches = rebatch_by_size(batches, "text", _TEXT_BYTES_PER_BATCH)
    if (batch := next(sized_batches, None)) is None:
        return
    fs, root = FileSystem.from_uri(folder)
    name = f"shard-{TaskContext.get().partitionId():09}-{uuid.uuid4().hex}"
    doc_ids, lengths, checksum = [], [], 0
    with fs.open_output_stream(f"{root}/{name}.ids", buffer_size=2**20) as stream:
        while batch is not None:
            doc_ids.extend(batch["doc_id"].to_pylist())
            for ids in encoder.get().encode(batch["text"]):
                tokens = np.append(ids, end_id).astype(f"<u{id_bytes}")
                stream.write(tokens)
                checksum = zlib.crc32(tokens, checksum)
                lengths.append(len(tokens))
            batch = next(sized_batches, None)
    with fs.open_output_stream(f"{root}/{name}.bounds") as stream:
        stream.write(EliasFano.encode(lengths_to_offsets(lengths)).to_bytes())
    with fs.open_output_stream(f"{root}/{name}.docs") as stream:
        table = pa.table({"doc_id": pa.array(doc_ids, pa.int64())})
        pq.write_table(
            table, stream, use_dictionary=False, column_encoding="DELTA_BINARY_PACKED"
        )
    yield pa.record_batch(
        {
            "shard": [name],
            "id_bytes": pa.array([id_bytes], pa.int32()),
            "n_docs": [len(lengths)],
            "n_tokens": [sum(lengths)],
            "crc32": [checksum],
        }
    )


def _read_shards(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for entry in (row for batch in batches for row in batch.to_pylist()):
        shard = Shard(folder, entry["shard"], entry["id_bytes"])
        doc_ids = shard.doc_ids()
        bounds = np.fromiter(shard.bounds, np.int64)
        start = checksum = 0
        while start < len(doc_ids):
            stop = int(np.searchsorted(bounds[:-1], bounds[start] + _TOKENS_PER_BATCH))
            tokens = shard.tokens(start, stop - start)
            checksum = zlib.crc32(tokens, checksum)
            offsets = (bounds[start : stop + 1] - bounds[start]).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:stop],
                    "start": entry["first_token"] + bounds[start:stop],
                    "ids": pa.ListArray.from_arrays(offsets, tokens.astype(np.int32)),
                }
            )
            start = stop
        if checksum != entry["crc32"]:
            raise ValueError(f"{entry['shard']} in {folder} is damaged")
