"""A content-addressed archive of WARC records.

The archive is a folder with two Parquet tables. ``payloads`` stores deduplicated payloads keyed by
SHA-256. ``headers`` stores every record's exact header bytes and its payload digest. Joining the
two reconstructs the original records byte for byte.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.warc import header_field
from tripflow.operators.skew import salted_join

_HEADERS_SCHEMA = "head binary, digest string, has_payload boolean"
_PAYLOADS_SCHEMA = "digest string, payload binary"


def write_archive(records: DataFrame, folder: str) -> None:
    """Write ``head`` and ``payload`` records to a folder that does not yet contain an archive.

    Payloads are deduplicated by comparing their bytes. The job fails on a digest collision, or if a
    header declares a SHA-256 that does not match its payload. A record with a null payload, such as
    a revisit read from a file, is keyed by the SHA-256 declared in its header, if any. Duplicate
    records are preserved, other columns are ignored, and empty input produces an empty archive.
    """
    payloads = records.filter(F.isnotnull("payload")).select(
        _digest().alias("digest"), "payload"
    )
    payloads.distinct().write.parquet(f"{folder}/payloads", compression="zstd")
    stored = records.sparkSession.read.schema(_PAYLOADS_SCHEMA).parquet(
        f"{folder}/payloads"
    )
    if collision := stored.groupBy("digest").count().filter("count > 1").first():
        raise ValueError(f"different payloads have the digest {collision['digest']}")

    header_value = F.lower(header_field("WARC-Payload-Digest"))
    declared = F.nullif(
        F.regexp_extract(header_value, "^sha-?256:([0-9a-f]{64})$", 1), F.lit("")
    )
    digests = records.select(
        "head", _digest().alias("actual"), declared.alias("declared")
    )
    error = F.raise_error(
        F.concat(F.lit("a payload lacks its declared digest "), "declared")
    )
    payload_key = F.when(F.col("actual") != F.col("declared"), error).otherwise(
        F.coalesce("actual", "declared")
    )
    # Write the headers last so that a readable archive always has all its payloads.
    digests.select(
        "head", payload_key.alias("digest"), F.isnotnull("actual").alias("has_payload")
    ).write.parquet(f"{folder}/headers", compression="zstd")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read archived records as ``head`` and ``payload``, resolving revisits to their full payload.

    Each payload is verified against its digest on read, and a corrupt or missing payload fails the
    job. ``payload`` can be null only for records that were written without one. A salted join
    spreads the records of very common payloads across tasks to avoid skew.
    """
    headers = spark.read.schema(_HEADERS_SCHEMA).parquet(f"{folder}/headers")
    payloads = spark.read.schema(_PAYLOADS_SCHEMA).parquet(f"{folder}/payloads")
    verified = payloads.filter(_digest() == F.col("digest")).withColumnRenamed(
        "digest", "address"
    )
    is_missing = F.col("has_payload") & F.isnull("address")
    error = F.raise_error(F.concat(F.lit("missing or damaged payload "), "digest"))
    return salted_join(headers, verified, {"digest": "address"}, how="left").select(
        "head", F.when(is_missing, error).otherwise(F.col("payload")).alias("payload")
    )


def _digest() -> Column:
    return F.sha2("payload", 256)
