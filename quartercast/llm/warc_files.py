"""Write pages to web archives (WARC 1.1, ISO 28500) and read records from arbitrary WARC files.

Files are opened only through Spark's built-in data sources, so any storage backend works and task retries do not
produce duplicates.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterable, Iterator, Mapping
from datetime import datetime, timezone
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    md5,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    struct,
    to_json,
    when,
)

from quartercast.llm.batches import SLICE_BYTES
from quartercast.llm.columns import text_or_empty
from quartercast.operators.skew import lookup_join
from quartercast.scratch import materialize_as_table
from quartercast.sources.files import change_file_extensions

MIN_REVISIT_BYTES = 100
UNKNOWN_URI = "about:blank"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_RECORD_PREFIX = b"WARC/1."
_MAX_GZIP_MEMBER_BYTES = 2**24 - 1
_HEADER_PATTERN = re.compile(rb"[\r\n]*(WARC/.*?)\r\n\r\n", re.DOTALL)
_CONTENT_LENGTH_PATTERN = re.compile(rb"\r\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)
_TEXT_CONTENT_TYPE_PATTERN = re.compile(
    rb"\r\ncontent-type:[ \t]*application/(?:http|warc-fields)", re.IGNORECASE
)


def _record_id(record_type: str, page: Column) -> Column:
    """Derive a deterministic UUID from the page, so revisits can reference their response and retries are idempotent."""
    digest = md5(concat(lit(record_type), to_json(page), col("digest")))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_header(
    start_line: Column | str, fields: Mapping[str, Column | str]
) -> Column:
    """Format a header as the start line, the non-null fields and a terminating blank line."""
    field_lines = [
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return concat(
        concat_ws("\r\n", lit(start_line), *field_lines).cast("binary"),
        lit(_BLANK_LINE),
    )


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page's key (`page`), `payload` and `digest`, plus the `original` page's key if it is a revisit."""
    uri = coalesce(nullif("url", lit("")), lit(UNKNOWN_URI))
    for character in "\t\n\r ":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    payloads = pages.select(
        struct(
            isnull("page_id").alias("is_anonymous"), "page_id", uri.alias("uri")
        ).alias("page"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", sha2("payload", 256))

    large_payloads = payloads.filter(length("payload") >= min_revisit_bytes)
    digest_stats = large_payloads.groupBy("digest").agg(
        F.min("page").alias("original"), count("*").alias("pages")
    )
    duplicates = materialize_as_table(digest_stats.filter("pages > 1").drop("pages"))
    joined = lookup_join(payloads, duplicates, ["digest"], "left")
    return joined.withColumn(
        "original", when(col("original") != col("page"), col("original"))
    )


def _build_page_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int
) -> DataFrame:
    """Build three records per page: a response or revisit, followed by its concurrent request and metadata."""
    page = col("page")
    uri = col("page.uri")
    is_revisit = isnotnull("original")
    host, target = (
        regexp_extract(uri, r"^[^:/]+://(?:[^/?#]*@)?([^/?#]*)/?([^#]*)", group)
        for group in (1, 2)
    )
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": length("payload"),
    }
    http_header = _format_header("HTTP/1.1 200 OK", http_fields)
    blocks = _deduplicate_payloads(pages, min_revisit_bytes).withColumns(
        {
            "response": concat(
                http_header, when(is_revisit, lit(b"")).otherwise(col("payload"))
            ),
            "request": _format_header(
                concat(lit("GET /"), target, lit(" HTTP/1.1")), {"Host": host}
            ),
            "metadata": concat_ws(
                "", lit("page-id: "), page["page_id"], lit("\r\n")
            ).cast("binary"),
            "response_id": _record_id("response", page),
        }
    )
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def build_record(
        record_type: str, content_type: str, fields: Mapping[str, Column]
    ) -> Column:
        base_fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _record_id(record_type, page),
            "WARC-Date": date,
            "WARC-Target-URI": uri,
        }
        header = _format_header(
            "WARC/1.1",
            {
                **base_fields,
                **fields,
                "Content-Type": content_type,
                "Content-Length": length(record_type),
            },
        )
        return concat(header, record_type, lit(_BLANK_LINE)).alias(record_type)

    concurrent_fields = {"WARC-Concurrent-To": col("response_id")}
    response_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("response_id"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": _record_id("response", col("original")),
        "WARC-Refers-To-Target-URI": col("original.uri"),
        "WARC-Refers-To-Date": when(is_revisit, date),
    }
    return blocks.select(
        build_record("response", "application/http; msgtype=response", response_fields),
        build_record("request", "application/http; msgtype=request", concurrent_fields),
        build_record("metadata", "application/warc-fields", concurrent_fields),
    )


def _compress(records: Iterable[bytes]) -> bytes:
    """Compress each record as one gzip member, or several if it is oversized.

    A member ends with its uncompressed size, so the size limit guarantees that its last byte is 0.
    """
    chunks = (
        record[offset : offset + _MAX_GZIP_MEMBER_BYTES]
        for record in records
        for offset in range(0, len(record), _MAX_GZIP_MEMBER_BYTES)
    )
    return b"".join(gzip.compress(chunk, compresslevel=4, mtime=0) for chunk in chunks)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    *,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write rows (page_id, url, html) as `.warc.gz` files, one per task, to a directory that must not exist yet.

    Each row becomes a response with the UTF-8 HTML, a request, and a metadata record with the `page-id`. Payloads of
    at least `min_revisit_bytes` are deduplicated: the one with the minimum `page_id` is stored and the rest become
    revisit records. Null IDs sort last and the URL breaks ties. Rows identical in all three columns produce identical
    records.

    Null HTML is treated as empty, a null or empty URL becomes `UNKNOWN_URI`, and whitespace in URLs is percent-encoded.
    Other columns are ignored. Empty input produces a directory with no records.
    """

    @arrow_udf("binary")
    def compress(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compress(row)[:-1]
                for row in zip(*[column.to_pylist() for column in columns])
            ],
            pa.binary(),
        )

    # The text writer copies bytes verbatim but appends a separator to each row, restoring the zero byte stripped above.
    records = _build_page_records(pages, captured_at, min_revisit_bytes)
    records.select(compress(*records.columns).cast("string")).write.text(
        output_dir, compression="none", lineSep="\0"
    )
    change_file_extensions(pages.sparkSession, output_dir, ".txt", ".warc.gz")


def _iter_raw_records(
    archive_path: str, chunks: Iterable[bytes]
) -> Iterator[tuple[bytes, bytes]]:
    """Yield each record's header and block. Blocks are delimited only by `Content-Length`, regardless of content."""
    buffer = bytearray()
    for chunk_index, chunk in enumerate(chunks):
        buffer += _RECORD_PREFIX + chunk if chunk_index else chunk
        while (header_match := _HEADER_PATTERN.match(buffer)) and (
            length_match := _CONTENT_LENGTH_PATTERN.search(header_match[1])
        ):
            end = header_match.end() + int(length_match[1])
            if len(buffer) < end:
                break
            yield bytes(header_match[1]), bytes(buffer[header_match.end() : end])
            del buffer[:end]
        else:
            if buffer.lstrip()[:5] not in (b"", b"WARC/") or header_match:
                raise ValueError(f"{archive_path} has a record without a valid header")
    if buffer.strip():
        raise ValueError(f"{archive_path} ends inside a record")


def _split_records(arrow_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        row
        for batch in arrow_batches
        for row in zip(batch["archive"].to_pylist(), batch["chunk"].to_pylist())
    )
    rows, batch_bytes = [], 0
    for archive_path, archive_chunks in groupby(chunks, key=itemgetter(0)):
        for header, block in _iter_raw_records(
            archive_path, map(itemgetter(1), archive_chunks)
        ):
            fields, _, payload = (
                block.partition(_BLANK_LINE)
                if _TEXT_CONTENT_TYPE_PATTERN.search(header)
                else (b"", b"", block)
            )
            decoded = {
                "header": header.decode(errors="replace"),
                "fields": fields.decode(errors="replace"),
            }
            rows.append({**decoded, "payload": payload})
            batch_bytes += len(header) + len(block)
            if batch_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows)
                rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _read_chunks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split each `archive` at every candidate record boundary, keeping its chunks in order in one partition."""

    def read_matching_files(pattern: str) -> DataFrame:
        chunks = spark.read.text(
            input_dir,
            lineSep=_RECORD_PREFIX.decode(),
            pathGlobFilter=pattern,
            recursiveFileLookup=True,
        )
        return chunks.select(
            col("_metadata.file_path").alias("archive"),
            col("value").cast("binary").alias("chunk"),
        )

    compressed = read_matching_files("*.warc.gz")
    uncompressed = read_matching_files("*.warc")
    if not uncompressed.inputFiles():
        return compressed
    # Spark splits uncompressed files into byte ranges. Only the preceding data shows whether a chunk starts a record
    # or is part of a payload, so restore file order with a sort, which can spill to disk.
    indexed = uncompressed.withColumns(
        {
            "range": col("_metadata.file_block_start"),
            "row": monotonically_increasing_id(),
        }
    )
    sorted_chunks = indexed.repartition("archive").sortWithinPartitions(
        "archive", "range", "row"
    )
    return compressed.union(sorted_chunks.select("archive", "chunk"))


def extract_field_values(lines: Column | str, name: str) -> Column:
    """Extract the non-empty values of all `name: value` lines, matching the name case-insensitively."""
    return regexp_extract_all(
        lines, lit(rf"(?imd)^{re.escape(name)}:[ \t]*([^\r\n]*\S)"), 1
    )


def extract_field_value(lines: Column | str, name: str) -> Column:
    """Return the first value from `extract_field_values`, or null if there is none."""
    return get(extract_field_values(lines, name), 0)


def read_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the `.warc.gz` and `.warc` files under a directory into one row per record.

    Columns: `record_id`, `record_type`, `target_uri`, `date`, `concurrent_to` (an array), `refers_to`, `fields` (the
    HTTP header, or the text of a metadata record) and `payload` (the rest of the block, as stored). Files are streamed,
    so they can be any size. A corrupt file raises an error that includes its path.
    """
    return (
        _read_chunks(spark, input_dir)
        .mapInArrow(_split_records, "header string, fields string, payload binary")
        .select(
            extract_field_value("header", "WARC-Record-ID").alias("record_id"),
            lower(extract_field_value("header", "WARC-Type")).alias("record_type"),
            extract_field_value("header", "WARC-Target-URI").alias("target_uri"),
            extract_field_value("header", "WARC-Date")
            .try_cast("timestamp")
            .alias("date"),
            extract_field_values("header", "WARC-Concurrent-To").alias("concurrent_to"),
            extract_field_value("header", "WARC-Refers-To").alias("refers_to"),
            "fields",
            "payload",
        )
    )
