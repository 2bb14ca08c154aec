"""Tests for WARC records and archiving. All pages and corrupt files are synthetic."""

import gzip
import hashlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    create_df,
    run_reference_sql,
    with_clashing_columns,
)
from tripflow.llm import archive, queries, statements
from tripflow.llm.archive import read_archive, write_archive
from tripflow.llm.warc import (
    header_field,
    build_page_records,
    read_warc,
    serialize_record,
    write_warc,
)

LARGE, SMALL = "é" * 50, "x" * 99
PAGES = [
    (5, "http://a.example/5", LARGE),
    (3, "http://a.example/\r\nWARC-Type: revisit\r\n\r\n", LARGE),
    (5, "http://a.example/5", LARGE),
    (None, None, LARGE),
    (6, "http://b.example/", SMALL),
    (7, "http://b.example/", SMALL),
    (8, "http://c.example/", "\r\n\r\nWARC/1.1\r\n" * 100_000),
    *((100 + i, text, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
]


def create_pages_df(spark, records):
    return with_clashing_columns(
        create_df(spark, records, "page_id bigint, url string, html string")
    )


def create_records_df(spark, records):
    return create_df(spark, records, "head binary, payload binary")


def test_archived_pages_match_reference_sql(spark, small_dir):
    expected = run_reference_sql(statements.ARCHIVED_PAGES, small_dir, "pages")
    assert row_multiset(queries.round_trip_pages(spark, small_dir)) == expected


def test_only_large_duplicate_payloads_become_revisits_of_smallest_id(spark):
    fields = map(header_field, ("Page-ID", "WARC-Type", "Refers-To-Page-ID"))
    actual = row_multiset(
        build_page_records(create_pages_df(spark, PAGES)).select(*fields)
    )
    assert actual.total() == len(PAGES)
    revisits = {
        row: count for row, count in actual.items() if row[1:] != ("response", None)
    }
    assert revisits == {("5", "revisit", "3"): 2, (None, "revisit", "3"): 1}


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_round_trip_preserves_records_and_deduplicates_payloads(
    spark, tmp_path, compression
):
    original_df = build_page_records(create_pages_df(spark, PAGES))
    write_warc(original_df, f"{tmp_path}/warc", compression)
    write_archive(read_warc(spark, f"{tmp_path}/warc"), f"{tmp_path}/archive")
    assert row_multiset(read_archive(spark, f"{tmp_path}/archive")) == row_multiset(
        original_df
    )
    stored_rows = pq.read_table(tmp_path / "archive" / "payloads").to_pylist()
    distinct_payloads = {(html or "").encode() for *_, html in PAGES}
    assert sorted(row["payload"] for row in stored_rows) == sorted(distinct_payloads)
    assert all(
        hashlib.sha256(row["payload"]).hexdigest() == row["digest"]
        for row in stored_rows
    )


def test_external_warc_records_round_trip_byte_for_byte(spark, tmp_path):
    def make_record(headers, block):
        return b"WARC/1.0\r\n%scontent-length:  %d \r\n\r\n%s" % (
            headers,
            len(block),
            block,
        )

    external_records = [
        make_record(
            b"WARC-Type: warcinfo\r\nX-Odd: \xff\r\n\tfolded\r\n", b"software: none\r\n"
        ),
        make_record(b"warc-type:resource\r\n", bytes(range(256))),
        make_record(
            b"Content-Type: application/http\r\n",
            b"HTTP/1.0 404\r\n\r\n" + bytes(range(256)),
        ),
        make_record(
            b"WARC-Type: revisit\r\nWARC-Payload-Digest: sha1:ELSEWHERE\r\n", b""
        ),
    ]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(gzip.compress(r + b"\r\n\r\n") for r in external_records)
    )
    write_archive(read_warc(spark, f"{tmp_path}/a.warc.gz"), f"{tmp_path}/archive")
    restored_df = read_archive(spark, f"{tmp_path}/archive").select(serialize_record())
    assert row_multiset(restored_df) == Counter(zip(external_records))


def test_read_warc_rejects_truncated_file(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort")
    with pytest.raises(PySparkException, match="does not end where"):
        read_warc(spark, str(tmp_path)).collect()


def test_read_archive_rejects_corrupt_payload(spark, tmp_path):
    write_archive(
        create_records_df(spark, [(b"WARC/1.1\r\n\r\n", b"sound")]), str(tmp_path)
    )
    for path in (tmp_path / "payloads").glob("*.parquet"):
        table = pq.read_table(path)
        corrupt_payloads = pa.array([b"rotten"] * len(table), pa.binary())
        pq.write_table(table.set_column(1, "payload", corrupt_payloads), path)
        path.with_name(f".{path.name}.crc").unlink()
    with pytest.raises(PySparkException, match="damaged payload"):
        read_archive(spark, str(tmp_path)).collect()


def test_write_archive_rejects_declared_digest_mismatch(spark, tmp_path):
    header = b"WARC/1.1\r\nWARC-Payload-Digest: sha256:" + b"0" * 64 + b"\r\n\r\n"
    with pytest.raises(Exception, match="declared digest"):
        write_archive(create_records_df(spark, [(header, b"content")]), str(tmp_path))


def test_write_archive_rejects_digest_collision(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "_digest", lambda: F.length("payload").cast("string"))
    with pytest.raises(ValueError, match="different payloads"):
        write_archive(
            create_records_df(spark, [(b"", b"one"), (b"", b"two")]), str(tmp_path)
        )


def test_empty_input_produces_empty_archive(spark, tmp_path):
    write_archive(build_page_records(create_pages_df(spark, [])), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).collect() == []
