"""Write pages as WARC files, read WARC records, and assemble records into captures.

A capture is a response, or a revisit that refers to an earlier response with the same payload,
together with the request and metadata records linked to it by ``WARC-Concurrent-To``. I/O uses
Spark's built-in writer and reader, so any file system works and task retries do not produce
duplicate output.

Null HTML is written as an empty payload, a null URL as ``about:blank``, and a null id is omitted
from the metadata. Payloads are never truncated. When deduplicating payloads, ties on id are broken
by the smallest URL and null ids sort last. Duplicate rows are all written under the same record
ids, and each is read back as its own capture. Empty input produces an archive with no records.
Extra columns are never read.
"""

import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clientlens import files
from clientlens.llm.tasks import BLOCK_BYTES, Batches, split_batches, map_batches
from clientlens.llm.warc_format import (
    LINE_END,
    RECORD_START,
    CorruptArchiveError,
    encode_record,
    encode_fields,
    gzip_member,
    parse_records,
)
from clientlens.operators.joins import broadcast_if_small, look_up
from clientlens.session import run_concurrently
from clientlens.workspace import checkpoint_dataframe

MIN_REVISIT_BYTES = 100
CAPTURES_PER_FILE = 2_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)


def _record_id(record_type: str, page_id: int | None, url: str, digest: str) -> str:
    """Build a deterministic UUID, so a revisit can reference its response without a lookup."""
    h = hashlib.sha256(f"{record_type} {page_id} {digest} {url}".encode()).hexdigest()
    return f"<urn:uuid:{h[:8]}-{h[8:12]}-8{h[13:16]}-8{h[17:20]}-{h[20:32]}>"


def _encode_http_request(url: str) -> bytes:
    host, _, path = url.partition("://")[2].partition("#")[0].partition("/")
    request_line = f"GET /{quote(path, safe='/?&=%+:@,;')} HTTP/1.1\r\n".encode()
    return request_line + encode_fields({"Host": host}) + LINE_END


def _encode_capture(page: dict, date: str) -> bytes:
    """Encode the request, response (or revisit) and metadata records for one page."""
    page_key = page["page_id"], page["url"], page["digest"]
    response_id = _record_id("response", *page_key)

    def build_record(
        record_type: str,
        record_id: str,
        content_type: str,
        block: bytes,
        extra_fields: dict,
    ) -> bytes:
        common_fields = {
            "WARC-Date": date,
            "WARC-Target-URI": page["url"],
            "Content-Type": content_type,
        }
        return encode_record(
            {
                "WARC-Type": record_type,
                "WARC-Record-ID": record_id,
                **common_fields,
                **extra_fields,
            },
            block,
        )

    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    head = b"HTTP/1.1 200 OK\r\n" + encode_fields(http_headers) + LINE_END
    record_type, body = "response", page["payload"]
    fields = {"WARC-Payload-Digest": f"sha256:{page['digest']}"}
    if original := page["original"]:
        record_type, body = "revisit", b""
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(
            "response", *original.values(), page["digest"]
        )
        fields["WARC-Refers-To-Target-URI"] = original["url"]
        fields["WARC-Refers-To-Date"] = date
    link_fields = {"WARC-Concurrent-To": response_id}
    request_id, metadata_id = (
        _record_id(role, *page_key) for role in ("request", "metadata")
    )
    request_block = _encode_http_request(page["url"])
    metadata_block = encode_fields({"page-id": page["page_id"]})
    return (
        build_record(
            "request",
            request_id,
            "application/http; msgtype=request",
            request_block,
            link_fields,
        )
        + build_record(
            record_type,
            response_id,
            "application/http; msgtype=response",
            head + body,
            fields,
        )
        + build_record(
            "metadata",
            metadata_id,
            "application/warc-fields",
            metadata_block,
            link_fields,
        )
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original``: the first page with the same payload for revisits, otherwise null."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select(
        "page_id",
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    sort_key = F.struct(F.col("page_id").isNull().alias("no_id"), "page_id", "url")
    duplicate_digests = (
        pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("n"))
        .where(F.col("n") > 1)
    )
    original = F.when(F.col("first") != sort_key, F.col("first").dropFields("no_id"))
    joined = pages.join(broadcast_if_small(duplicate_digests), "digest", "left")
    return joined.select(*pages.columns, original.alias("original"))


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captures_per_file: int = CAPTURES_PER_FILE,
) -> None:
    """Write pages (``page_id``, ``url``, ``html``) as ``.warc.gz`` files to a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id is written as the response and the others as revisits.
    """
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def strip_trailing_nul(members: bytes) -> bytes:
        return (members if members.endswith(b"\0") else members + gzip_member(b""))[:-1]

    def encode_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, "payload"):
            captures = [
                strip_trailing_nul(_encode_capture(page, date))
                for page in batch.to_pylist()
            ]
            yield pa.record_batch({"value": pa.array(captures, pa.binary())})

    # The text writer preserves raw bytes but always appends a line separator. A gzip member ends
    # with its size, whose last byte is NUL below 16 MiB, so the separator supplies that byte.
    encoded = map_batches(
        _with_originals(pages, min_revisit_bytes), encode_batches, "value binary"
    )
    writer = encoded.select(F.col("value").cast("string")).write
    writer.option("maxRecordsPerFile", captures_per_file).text(
        output_dir, "none", lineSep="\0"
    )

    spark = pages.sparkSession
    part_files = [
        f"{output_dir}/{name}"
        for name in files.list_directory(spark, output_dir)
        if name.endswith(".txt")
    ]
    run_concurrently(
        spark,
        lambda p: files.rename(spark, p, p.removesuffix("txt") + "warc.gz"),
        part_files,
    )


def _pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each archive as (``path``, ``content``) chunks in consecutive rows of one partition.

    The text reader decompresses a gzipped file as a stream and splits it at every record marker.
    It would split an uncompressed file across tasks, which cannot distinguish a record boundary
    from a marker inside a payload, so uncompressed files are read as a single chunk.
    """
    gzipped = spark.read.text(
        input_dir, lineSep=RECORD_START.decode(), pathGlobFilter="*.warc.gz"
    )
    uncompressed = spark.read.load(input_dir, "binaryFile", pathGlobFilter="*.warc")
    path = F.col("_metadata.file_path").alias("path")
    return uncompressed.select(path, "content").union(
        gzipped.select(path, F.col("value").cast("binary"))
    )


def _reassemble_archives(batches: Batches) -> Iterator[tuple[str, Iterator[bytes]]]:
    """Yield each archive's path and chunks, restoring the record markers the reader stripped."""
    rows = (
        row
        for batch in split_batches(batches, "content")
        for row in zip(*batch.to_pydict().values())
    )
    for path, archive_rows in groupby(rows, itemgetter(0)):
        yield path, (
            RECORD_START + chunk if i else chunk
            for i, (_, chunk) in enumerate(archive_rows)
        )


def _iter_record_rows(
    path: str, archive: Iterator[bytes], response_payloads: bool
) -> Iterator[tuple]:
    try:
        for record in parse_records(archive):
            head, payload = record.http_parts()
            record_type = record.get("warc-type")
            yield (
                path,
                record.get("warc-record-id"),
                record_type,
                record.fields.get("warc-concurrent-to", []),
                record.get("warc-refers-to"),
                record.get("warc-target-uri"),
                record.get("warc-date"),
                None if head is None else head.decode(errors="replace"),
                payload if response_payloads or record_type != "response" else None,
                len(payload),
                (
                    hashlib.sha256(payload).hexdigest()
                    if record_type == "response"
                    else None
                ),
            )
    except CorruptArchiveError as error:
        raise CorruptArchiveError(f"{path}: {error}") from error


def read_records(
    spark: SparkSession, input_dir: str, response_payloads: bool = True
) -> DataFrame:
    """Read a directory's ``.warc`` and ``.warc.gz`` files as one ``RECORD_SCHEMA`` row per record.

    The size and SHA-256 of a response payload are computed from its bytes, which are kept only if
    ``response_payloads`` is true. Gzipped files of any size are streamed; uncompressed files are
    loaded into memory and cannot exceed 2 GB. A corrupt file fails the job with an error that
    includes its path.
    """

    def parse_batches(batches: Batches) -> Batches:
        def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch(list(map(list, zip(*rows))), RECORD_SCHEMA)

        rows, batch_bytes = [], 0
        for path, archive in _reassemble_archives(batches):
            for row in _iter_record_rows(path, archive, response_payloads):
                rows.append(row)
                batch_bytes += row[-2] + 512
                if batch_bytes >= 4 * BLOCK_BYTES:
                    yield to_record_batch(rows)
                    rows, batch_bytes = [], 0
        if rows:
            yield to_record_batch(rows)

    return map_batches(
        _pieces(spark, input_dir), parse_batches, from_arrow_schema(RECORD_SCHEMA)
    )


def _parse_fields(block: Column) -> Column:
    """Parse a block's ``name: value`` lines into an array of structs, since names may repeat."""
    lines = F.regexp_extract_all(
        block.cast("string"), F.lit(r"(?md)^[^:\r\n]+:[^\r\n]*"), 0
    )
    return F.transform(
        F.transform(lines, lambda line: F.split(line, r":[ \t]*", 2)),
        lambda parts: F.struct(
            F.lower(parts[0]).alias("name"), parts[1].alias("value")
        ),
    )


def _find_related_records(
    records: DataFrame, is_response_or_revisit: Column
) -> DataFrame:
    """Find the ``request`` and ``metadata`` linked to each response or revisit ``record_id``.

    Crawlers link requests and responses in either direction, and metadata may reference either one.
    """
    record_type = F.col("record_type")
    record_id = F.col("record_id")
    linked_id = F.col("other")
    links = (
        records.where(record_type.isin("request", "metadata") | is_response_or_revisit)
        .withColumn("other", F.explode("concurrent_to"))
        .select(
            F.when(is_response_or_revisit, linked_id)
            .otherwise(record_id)
            .alias("member"),
            F.when(is_response_or_revisit, record_id)
            .otherwise(linked_id)
            .alias("owner"),
        )
    )
    next_hops = links.groupBy(F.col("member").alias("owner")).agg(
        F.min("owner").alias("its_owner")
    )
    resolved_links = look_up(links, next_hops, ["owner"]).select(
        F.col("member").alias("record_id"),
        F.coalesce("its_owner", "owner").alias("owner"),
    )
    request = F.struct("record_id", "http_head", "payload")
    metadata = F.struct("record_id", _parse_fields(F.col("payload")).alias("fields"))
    related_records = records.where(record_type.isin("request", "metadata")).select(
        "record_id",
        F.when(record_type == "request", request).alias("request"),
        F.when(record_type == "metadata", metadata).alias("metadata"),
    )
    return (
        related_records.join(resolved_links.distinct(), "record_id")
        .groupBy(F.col("owner").alias("record_id"))
        .agg(
            F.min("request").alias("request"),
            F.min("metadata").alias("metadata"),
            F.count("*").alias("n_companions"),
        )
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Build one nested row per response or revisit, joining related records across archives.

    Returns ``url``, ``date``, ``response``, ``request``, ``metadata`` and, for revisits,
    ``original``: the referenced response with its payload size, payload digest and metadata.
    Missing values are null. If there are multiple request or metadata records, the one with the
    smallest id is kept and ``n_companions`` counts them all. Records not linked to a response or
    revisit are dropped.
    """
    records = checkpoint_dataframe(records)
    is_response_or_revisit = F.col("record_type").isin("response", "revisit")
    related_records = checkpoint_dataframe(
        _find_related_records(records, is_response_or_revisit)
    )
    captures = look_up(
        records.where(is_response_or_revisit), related_records, ["record_id"]
    )

    original_struct = F.struct(
        "record_id", "url", "payload_bytes", "payload_digest", "metadata"
    )
    referenced_ids = records.select(F.col("refers_to").alias("record_id")).distinct()
    originals = (
        captures.where(F.col("record_type") == "response")
        .join(referenced_ids, "record_id", "left_semi")
        .groupBy(F.col("record_id").alias("refers_to"))
        .agg(F.min(original_struct).alias("original"))
    )
    response_columns = (
        "record_id",
        "record_type",
        "http_head",
        "payload",
        "payload_bytes",
        "payload_digest",
    )
    is_revisit = F.col("record_type") == "revisit"
    revisits = look_up(captures.where(is_revisit), originals, ["refers_to"])
    return revisits.unionByName(
        captures.where(~is_revisit), allowMissingColumns=True
    ).select(
        "url",
        F.try_to_timestamp("date").alias("date"),
        F.struct(*response_columns, "archive").alias("response"),
        "request",
        "metadata",
        "original",
        F.coalesce("n_companions", F.lit(0)).alias("n_companions"),
    )
