"""Queries that run each corpus operator on a full table of a data directory and summarize it.

Large outputs, such as texts and token ids, are reported as sizes and digests.
"""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.archive import read_archive, write_archive
from tripflow.llm.bpe import round_trip
from tripflow.llm.chat import ChatTemplate, expand_targets, trainable_text
from tripflow.llm.exact_dedup import find_exact_duplicates
from tripflow.llm.frames import text_bytes
from tripflow.llm.link_trust import classify_urls
from tripflow.llm.minhash import Similarity
from tripflow.llm.mixing import mix_sources
from tripflow.llm.near_dedup import find_near_duplicates
from tripflow.llm.quality import score_quality
from tripflow.llm.repeats import remove_repeated_substrings
from tripflow.llm.token_store import read_token_store, write_token_store
from tripflow.llm.tokenizing import id_bytes
from tripflow.llm.urls import ALLOW, BLOCK, UrlRule
from tripflow.llm.warc import header_field, build_page_records
from tripflow.storage.workspace import make_unique_dir_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``conversations`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def compute_chat_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Measure and hash each conversation's turns and trainable text, parsed from its examples."""

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    parsed_turns = F.when(F.col("is_whole"), template.parse(F.col("text")))
    turns_digest = F.sha2(F.array_join(F.transform("whole", serialize_turn), ""), 256)
    examples = expand_targets(turns, template, keep_unanswered=True).withColumn(
        "whole", parsed_turns
    )
    replies = F.collect_list(
        F.struct("n_turns", trainable_text(template).alias("reply"))
    )
    conversations = examples.groupBy("conv_id").agg(
        F.max(F.array_size("whole")).cast("long").alias("n_turns"),
        F.max(turns_digest).alias("turns_sha256"),
        F.array_join(F.sort_array(replies)["reply"], "").alias("trainable"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("trainable").cast("long").alias("loss_chars"),
        F.sha2("trainable", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def round_trip_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a WARC archive, read it back and summarize each record."""
    archive_dir = make_unique_dir_path(spark, "archive")
    write_archive(
        build_page_records(read_corpus_table(spark, data_dir, "pages")), archive_dir
    )
    return read_archive(spark, archive_dir).select(
        header_field("Page-ID").cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"),
        header_field("Refers-To-Page-ID").cast("long").alias("refers_to"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by the rules, falling back to host trust."""
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes and report removal stats per document."""
    deduped = remove_repeated_substrings(
        _read_document_texts(spark, data_dir).withColumn(
            "n_bytes", F.length(text_bytes())
        )
    )
    return deduped.select(
        "doc_id",
        F.col("n_bytes").cast("long"),
        (F.col("n_bytes") - F.length("remaining")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("remaining", 256).alias("kept_sha256"),
    )


def temperature_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the documents to a near-uniform source distribution at the same corpus size."""
    return mix_sources(read_corpus_table(spark, data_dir, "documents"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new token store and read back each document's offset, token count and checksum."""

    @F.arrow_udf("long")
    def crc32(ids: pa.Array) -> pa.Array:
        return pa.array(map(zlib.crc32, id_bytes(ids)), pa.int64())

    store_dir = make_unique_dir_path(spark, "tokens")
    write_token_store(_read_document_texts(spark, data_dir), store_dir, BYTE_TOKENIZER)
    return read_token_store(spark, store_dir).select(
        "doc_id",
        "start",
        F.size("ids").cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return round_trip(_read_document_texts(spark, data_dir), WORD_TOKENIZER).select(
        "doc_id",
        F.expr("length(id_bytes) div 4").alias("n_tokens"),
        F.sha2("id_bytes", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 85% similarity of three-word shingles."""
    return find_near_duplicates(
        _read_document_texts(spark, data_dir),
        Similarity(shingle_words=3, min_percent=85),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and which document in it is kept."""
    return find_exact_duplicates(_read_document_texts(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's signals, its probability of being good, and whether it is kept."""
    scored = score_quality(_read_document_texts(spark, data_dir))
    base_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    return scored.select("doc_id", *base_cols, "kept", "quality")


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
