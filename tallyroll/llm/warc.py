"""Write and read gzipped WARC 1.1 archives (ISO 28500) using Spark's built-in file sources."""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import ExitStack
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.llm.columns import null_to_empty
from tallyroll.llm.joins import lookup_join
from tallyroll.operators.spreading import repartition_fully
from tallyroll.storage import files, task_files
from tallyroll.storage.scratch import materialize
from tallyroll.tasks import flat_map, for_each

SUFFIX = ".warc.gz"
MAGIC = b"WARC/"
BLANK_LINE = b"\r\n\r\n"
RECORD_START = re.compile(rb"1\.[01]\r\n")
CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d{1,18})[ \t]*\r?$")
UNREPEATABLE_FIELD = re.compile(
    rb"(?m)^(?:warc-type|warc-record-id|warc-date|warc-target-uri|content-length):"
)
HTTP_CONTENT_TYPE = re.compile(rb"(?im)^content-type:[ \t]*application/http")
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URI = "about:blank"
PARSED_SCHEMA = "archive string, head binary, http_head binary, payload binary, payload_bytes long, payload_digest string"
READ_BYTES = 1 << 16
# Records that declare a larger size are read only after checking for a record boundary at the declared end.
TRUSTED_BYTES = 1 << 24
DECOMPRESSION_ERRORS = (EOFError, gzip.BadGzipFile, zlib.error)


def write_archives(
    pages: DataFrame, folder: str, captured_at: datetime, min_revisit_bytes: int = 1000
) -> None:
    """Write a request, a response and a metadata record for each page to a new `folder`, one file per task.

    The payload is the UTF-8 encoded `html`, and the metadata holds the `page_id`. Payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the largest id is stored, and the others get a revisit record
    that refers to it. Null ids sort lowest, and a hash breaks ties.

    Null html is treated as empty, a null url becomes `about:blank`, and line breaks in a url are percent-encoded.
    Record ids are derived from the row, so duplicate rows are written with the same ids. Other columns are ignored,
    and empty input produces an archive with no records.
    """
    html = null_to_empty("html")
    uri = F.coalesce("url", F.lit(UNKNOWN_URI))
    captures = pages.select(
        "page_id",
        F.regexp_replace(F.regexp_replace(uri, "\r", "%0D"), "\n", "%0A").alias("uri"),
        html.alias("html"),
        F.sha1(html).alias("digest"),
    ).withColumn("capture", F.md5(F.to_json(F.struct("page_id", "uri", "digest"))))
    large_by_digest = captures.where(
        F.octet_length("html") >= min_revisit_bytes
    ).groupBy("digest")
    stored_capture = F.max(F.struct("page_id", "capture"))["capture"].alias("stored")
    duplicates = materialize(
        large_by_digest.agg(F.count("*").alias("copies"), stored_capture).where(
            "copies > 1"
        )
    )

    records = lookup_join(captures, duplicates, "digest", "copies").select(
        F.explode(_build_records(captured_at))
    )
    writer = records.write.option("zlib.compress.level", "BEST_SPEED")
    writer.text(folder, compression="gzip", lineSep=BLANK_LINE.decode())
    root = files.qualify_path(pages.sparkSession, folder)

    def rename_to_warc(name: str) -> None:
        if name.endswith(".txt.gz") and task_files.exists(f"{root}/{name}"):
            task_files.rename(
                f"{root}/{name}", f"{root}/{name.removesuffix('.txt.gz')}{SUFFIX}"
            )

    for_each(task_files.list_names(pages.sparkSession, folder), rename_to_warc)


def _record_id(capture_column: str, record_type: str) -> Column:
    """Build a name-based UUID from the capture hash and record type."""
    digest = F.md5(F.concat(capture_column, F.lit(record_type)))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_header_fields(fields: Mapping[str, Column | str]) -> Column:
    """Format fields as `name: value` lines, skipping null values."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"), F.lit("\r\n"))
        for name, value in fields.items()
    ]
    return F.concat_ws("", *lines)


def _build_message(
    start_line: Column | str,
    fields: Mapping[str, Column | str],
    body: Column | str = "",
) -> Column:
    return F.concat(
        F.lit(start_line),
        F.lit("\r\n"),
        _format_header_fields(fields),
        F.lit("\r\n"),
        F.lit(body),
    )


def _build_records(captured_at: datetime) -> Column:
    def build_record(
        record_type: str, content_type: str, block: Column, fields: Mapping[str, Column]
    ) -> Column:
        common_fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _record_id("capture", record_type),
            "WARC-Date": f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
            "WARC-Target-URI": F.col("uri"),
        }
        content_fields = {
            "Content-Type": content_type,
            "Content-Length": F.octet_length(block),
        }
        return _build_message(
            "WARC/1.1", {**common_fields, **fields, **content_fields}, block
        )

    is_revisit = F.col("stored") != F.col("capture")
    response_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.octet_length("html"),
    }
    response = _build_message(
        "HTTP/1.1 200 OK",
        response_fields,
        F.when(is_revisit, "").otherwise(F.col("html")),
    )
    payload_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, IDENTICAL_PAYLOAD),
        "WARC-Refers-To": F.when(is_revisit, _record_id("stored", "response")),
    }
    host, path = (
        F.regexp_extract("uri", "://([^/?#]*)/?([^#]*)", group) for group in (1, 2)
    )
    request = _build_message(
        F.concat(F.lit("GET /"), path, F.lit(" HTTP/1.1")), {"Host": host}
    )
    concurrent_to = {"WARC-Concurrent-To": _record_id("capture", "response")}
    return F.array(
        build_record(
            "request", "application/http; msgtype=request", request, concurrent_to
        ),
        build_record(
            "response", "application/http; msgtype=response", response, payload_fields
        ),
        build_record(
            "metadata",
            "application/warc-fields",
            _format_header_fields({"page-id": F.col("page_id")}),
            concurrent_to,
        ),
    )


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the `*.warc.gz` files under `folder` into one row per record, whether gzipped per file or per record.

    Each row has the WARC header fields, the `http_head` of an HTTP message, and the `payload` with its computed
    `payload_bytes` and `payload_digest`. If `payloads` is false, HTTP payloads are omitted but keep their size and
    digest. Malformed data is reported with the `record_type` "damaged", and parsing resumes after it. A truncated or
    corrupt gzip file yields the complete records before the error, followed by one damaged row.

    Files are streamed, so a task buffers only some megabytes or the largest record, even if a declared length is wrong.
    """

    def parse_archive(archive: str) -> Iterator[tuple]:
        for header, block in _read_archive(archive):
            http_header, _, payload = (
                block.partition(BLANK_LINE)
                if HTTP_CONTENT_TYPE.search(header)
                else (None, None, block)
            )
            output_payload = payload if payloads or http_header is None else None
            yield archive, header, http_header, output_payload, len(
                payload
            ), hashlib.sha1(payload).hexdigest()

    def get_header_values(name: str) -> Column:
        return F.regexp_extract_all(
            "head", F.lit(rf"\n(?i:{name}):[ \t]*([^\r\n]*)"), 1
        )

    def get_header_value(name: str) -> Column:
        return F.get(get_header_values(name), 0)

    archives = (
        task_files.list_files(spark, folder)
        .where(F.col("path").endswith(SUFFIX))
        .select("path")
    )
    records = flat_map(
        repartition_fully(archives, "path"), parse_archive, PARSED_SCHEMA
    )
    return records.withColumn("head", F.col("head").cast("string")).select(
        "archive",
        get_header_value("WARC-Record-ID").alias("record_id"),
        F.coalesce(get_header_value("WARC-Type"), F.lit("damaged")).alias(
            "record_type"
        ),
        get_header_value("WARC-Target-URI").alias("target_uri"),
        get_header_value("WARC-Date").try_cast("timestamp").alias("captured_at"),
        get_header_values("WARC-Concurrent-To").alias("concurrent_to"),
        get_header_value("WARC-Refers-To").alias("refers_to"),
        F.make_valid_utf8(F.col("http_head").cast("string")).alias("http_head"),
        "payload",
        "payload_bytes",
        "payload_digest",
    )


class _LookaheadReader(ExitStack):
    """Checks record boundaries ahead of the main reader without buffering skipped data. Opens the gzip file lazily."""

    def __init__(self, path: str):
        super().__init__()
        self.path = path
        self.stream: gzip.GzipFile | None = None

    def may_end(self, start: int, length: int) -> bool:
        """Check that `length` decompressed bytes exist from `start`, followed by another record or by EOF."""
        if self.stream is None:
            file = self.enter_context(task_files.open_file(self.path))
            self.stream = self.enter_context(gzip.GzipFile(fileobj=file, mode="rb"))
        reached_offset, next_bytes = False, b""
        try:
            reached_offset = self.stream.seek(start + length) == start + length
            next_bytes = self.stream.read1(len(BLANK_LINE + MAGIC))
        except DECOMPRESSION_ERRORS:
            self.close()
            self.stream = None
        return reached_offset and MAGIC.startswith(
            next_bytes.lstrip(BLANK_LINE)[: len(MAGIC)]
        )


def _read_archive(path: str) -> Iterator[tuple[bytes, bytes]]:
    """Stream a gzip file through `_split_records`. A truncated or corrupt file ends with a damaged record."""
    is_corrupt, header = False, None

    def read_segments() -> Iterator[bytes]:
        nonlocal is_corrupt
        buffer = bytearray()
        with task_files.open_file(path) as file, gzip.GzipFile(
            fileobj=file, mode="rb"
        ) as stream:
            try:
                while chunk := stream.read1(READ_BYTES):
                    buffer += chunk
                    if MAGIC in buffer[-len(chunk) - len(MAGIC) :]:
                        *segments, buffer = buffer.split(MAGIC)
                        yield from map(bytes, segments)
            except DECOMPRESSION_ERRORS:
                is_corrupt = True
        # A truncated MAGIC must not be treated as trailing garbage in the previous record.
        last_segment, separator, tail = buffer.rpartition(BLANK_LINE)
        if tail and MAGIC.startswith(tail):
            buffer, is_corrupt = last_segment + separator, True
        yield bytes(buffer)

    with _LookaheadReader(path) as lookahead:
        for header, block in _split_records(read_segments(), lookahead):
            yield header, block
    if is_corrupt and header != b"":
        yield b"", b""


def _split_records(
    segments: Iterable[bytes], lookahead: _LookaheadReader
) -> Iterator[tuple[bytes, bytes]]:
    """Yield each record's header and block from a file split on `MAGIC`. Malformed data gets an empty header."""
    segment_iter = iter(segments)
    pushback = []
    offset = 0

    def next_segment() -> bytes | None:
        return pushback.pop() if pushback else next(segment_iter, None)

    for segment in iter(next_segment, None):
        record = bytearray(segment)
        parsed = RECORD_START.match(segment) and _read_full_record(
            record, iter(next_segment, None), partial(lookahead.may_end, offset)
        )
        offset += len(record if parsed else segment) + len(MAGIC)
        if parsed:
            yield parsed
        elif segment:
            # A truncated record may have consumed valid records after it, so push those segments back.
            pushback.extend(reversed(bytes(record).split(MAGIC)[1:]))
            yield b"", segment


def _read_full_record(
    record: bytearray, segments: Iterator[bytes], is_boundary: Callable[[int], bool]
) -> tuple[bytes, bytes] | None:
    """Return a record's header and block, or None if the header is invalid or the declared length is wrong.

    A record may itself contain `MAGIC`, so it is extended in place from `segments` up to its declared length.
    """
    while (header_end := record.find(BLANK_LINE)) < 0 and (
        segment := next(segments, None)
    ) is not None:
        record += MAGIC + segment
    header = bytes(record[: max(header_end, 0)])
    if not (length_match := CONTENT_LENGTH.search(header)) or _overlaps_next_header(
        header
    ):
        return None
    start = header_end + len(BLANK_LINE)
    end = start + int(length_match[1])
    if end - len(record) > TRUSTED_BYTES and not is_boundary(end):
        return None
    while len(record) < end and (segment := next(segments, None)) is not None:
        record += MAGIC + segment
    is_complete = len(record) >= end and not record[end:].strip(BLANK_LINE)
    return (header, bytes(record[start:end])) if is_complete else None


def _overlaps_next_header(header: bytes) -> bool:
    """Check whether a header runs into the next one. `MAGIC` can occur in a URI, so a field must also be duplicated."""
    fields = UNREPEATABLE_FIELD.findall(header.lower()) if MAGIC in header else []
    return len(fields) > len(set(fields))
