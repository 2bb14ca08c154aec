"""Corpus pipeline: quality filtering, exact and near deduplication, source mixing, tokenization.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.bpe import encode_documents
from tripflow.llm.exact_dedup import drop_exact_duplicates
from tripflow.llm.frames import pack_rows, unpack_rows
from tripflow.llm.mixing import mix_sources
from tripflow.llm.near_dedup import drop_near_duplicates
from tripflow.llm.quality import drop_low_quality
from tripflow.llm.queries import WORD_TOKENIZER, read_corpus_table
from tripflow.storage.scratch import ScratchScope, store


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base checks or are classified as low quality."""
    return drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity, keeping each cluster's smallest ID."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones to near-uniform weights."""
    required_columns = {name: F.col(name) for name in ("doc_id", "text", "source")}
    return unpack_rows(mix_sources(pack_rows(docs, **required_columns)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with token ``ids`` and an ``n_tokens`` count, and materialize the result."""
    encoded_df = encode_documents(docs, WORD_TOKENIZER).drop("text")
    return store(encoded_df.withColumn("n_tokens", F.size("ids").cast("long"))).rows


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing to Parquet between stages."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with ScratchScope() as scratch:
        previous_outputs = []
        for _, stage in intermediate_stages:
            stage_output = scratch.store(stage(spark, docs, sf_dir))
            scratch.free(*previous_outputs)
            docs, previous_outputs = stage_output.rows, [stage_output]
        return final_stage(spark, docs, sf_dir)
