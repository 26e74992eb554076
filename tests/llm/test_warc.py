"""Test lossless WARC round trips, the on-disk format and third-party archives.

All pages and records are synthetic, and some are deliberately corrupted.
"""

import gzip
import hashlib
import random
import zlib
from datetime import datetime, timezone

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from clientlens.llm import jobs, statements
from clientlens.llm.warc import assemble_captures, read_records, write_archives
from clientlens.llm.warc_format import CorruptArchiveError, parse_records
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, run_sql
from tests.support.compare import assert_rows, assert_same_table

NOON = datetime(2024, 5, 1, 12, tzinfo=timezone.utc)


def round_trip_warc(spark, output_dir, rows, **options):
    pages_df = create_documents_df(spark, rows, "url").withColumnsRenamed(
        {"doc_id": "page_id", "text": "html"}
    )
    write_archives(pages_df, str(output_dir), NOON, **options)
    return assemble_captures(read_records(spark, str(output_dir)))


def record(kind, record_id, *extra_headers, block=b""):
    lines = [
        "WARC/1.0",
        f"warc-type: {kind}",
        f"WARC-Record-ID: <{record_id}>",
        *extra_headers,
    ]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}\r\n\r\n"])
    return header.encode() + block + b"\r\n\r\n"


def test_round_trip_preserves_payloads_with_one_gzip_member_per_record(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
        "é" * 1_000_000,
    ]
    rows = [(n, text, f"http://example.org/{n}") for n, text in enumerate(texts)]
    rows += [
        rows[3],
        (None, "x", None),
        (99, "x", "http://example.org/a\r\nWARC-Type: b"),
    ]
    captures_df = round_trip_warc(spark, tmp_path / "out", rows, captures_per_file=3)
    expected = [
        (
            (url or "about:blank").replace("\r\n", "%0D%0A"),
            (text or "").encode(),
            NOON,
            True,
        )
        for _, text, url in rows
    ]
    is_complete = (
        F.col("request.http_head").startswith("GET /") & F.col("metadata").isNotNull()
    )
    assert_rows(
        captures_df.select("url", "response.payload", "date", is_complete), expected
    )

    members = []
    paths = list((tmp_path / "out").glob("*.warc.gz"))
    for remaining in (path.read_bytes() for path in paths):
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    assert len(paths) >= len(rows) / 3 and len(members) == 3 * len(rows)
    assert all(
        m.startswith(b"WARC/1.1\r\n") and m.endswith(b"\r\n\r\n") for m in members
    )


def test_duplicate_100_byte_payloads_become_revisits_of_lowest_id(spark, tmp_path):
    large, small = "é" * 50, "x" * 99
    rows = [
        (7, large, "u7"),
        (3, large, "u3"),
        (3, large, "u3"),
        (3, large, "v3"),
        (None, large, "a"),
    ]
    captures_df = round_trip_warc(
        spark, tmp_path / "out", [*rows, (1, small, "u1"), (2, small, "u2")]
    )
    digest = hashlib.sha256(large.encode()).hexdigest()
    assert_rows(
        captures_df.select(
            "url", "response.record_type", "original.url", "original.payload_digest"
        ),
        [
            *((url, "response", None, None) for url in ("u1", "u2", "u3", "u3")),
            *((url, "revisit", "u3", digest) for url in ("u7", "v3", "a")),
        ],
    )


def test_assembles_records_across_files_with_references_in_either_direction(
    spark, tmp_path
):
    concurrent_to = "WARC-Concurrent-To: <{}>".format
    content_type = "Content-Type:\r\n application/http"
    first_file_records = [
        record("warcinfo", "info"),
        record(
            "response",
            "r1",
            concurrent_to("q1"),
            content_type,
            block=b"HTTP/1.1 404 Gone\r\n\r\nbody",
        ),
        record("request", "q2", concurrent_to("r2")),
        record("metadata", "m1", concurrent_to("q1"), block=b"Via: a\r\nvia: b:c\r\n"),
        record("request", "orphan", concurrent_to("lost")),
    ]
    second_file_records = [
        record("request", "q1"),
        record("response", "r2", concurrent_to("q2")),
        record("metadata", "m2", concurrent_to("r2"), concurrent_to("q2")),
        record("metadata", "m3", concurrent_to("r2")),
        record("revisit", "r3", "WARC-Refers-To: <lost>"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(first_file_records))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(second_file_records)))
    captures_df = assemble_captures(read_records(spark, str(tmp_path)))
    id_cols = (
        f"{part}.record_id" for part in ("response", "request", "metadata", "original")
    )
    assert_rows(
        captures_df.select(
            *id_cols, "n_companions", "response.payload", "metadata.fields.value"
        ),
        [
            ("<r1>", "<q1>", "<m1>", None, 2, b"body", ["a", "b:c"]),
            ("<r2>", "<q2>", "<m2>", None, 3, b"", []),
            ("<r3>", None, None, None, 0, b"", None),
        ],
    )


@pytest.mark.parametrize(
    "archive",
    [
        b"<html>",
        record("response", "r", block=b"0123456789")[:-9],
        gzip.compress(record("a", "b"))[:-9],
    ],
)
def test_corrupt_archive_raises_error(archive):
    with pytest.raises(CorruptArchiveError):
        list(parse_records(archive))


@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(record("response", "r", block=b"0123456789"))[:-12],
        gzip.compress(record("response", "r", block=b"0123456789")[:-9]),
        gzip.compress(b"<html>"),
    ],
    ids=["cut file", "cut record", "other format"],
)
def test_corrupt_file_error_includes_filename(spark, tmp_path, content):
    (tmp_path / "broken.warc.gz").write_bytes(content)
    with pytest.raises((PySparkException, Py4JJavaError), match="broken.warc.gz"):
        read_records(spark, str(tmp_path)).collect()


def test_reads_files_exceeding_batch_and_partition_size(spark, tmp_path, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    set_conf("spark.sql.files.maxPartitionBytes", 4096)
    nested_record = record("response", "quoted")
    random_bytes = random.Random(1).randbytes(200_000)
    blocks = [
        b"WARC/WARC/",
        b"WWARWARC/",
        nested_record * 3,
        b"",
        bytes(range(256)),
        random_bytes,
    ] * 5
    records = [record("resource", n, block=block) for n, block in enumerate(blocks)]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "b c.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (tmp_path / "d.warc").write_bytes(b"".join(records))
    actual_df = read_records(spark, str(tmp_path)).select("record_id", "payload")
    assert_rows(actual_df, [(f"<{n}>", block) for n, block in enumerate(blocks)] * 3)


def test_parser_consumes_chunks_lazily():
    chunks = iter([record("request", n) for n in range(100)])
    assert next(parse_records(chunks)).get("warc-record-id") == "<0>"
    assert len(list(chunks)) >= 98


def test_empty_input_yields_no_captures_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    assert round_trip_warc(spark, tmp_path / "out", []).count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        round_trip_warc(spark, tmp_path / "out", [])


def test_job_matches_reference_sql(spark, medium_dir):
    actual = jobs.archived_pages(spark, medium_dir).toArrow()
    assert_same_table(actual, run_sql(statements.ARCHIVED_PAGES, medium_dir))
