"""Build and parse WARC records as binary columns, and read and write WARC files.

A record consists of its header and content block, excluding the two CRLFs that follow it in a file.
"""

import gzip
import io
import re
from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.runtime import map_concurrently
from riskloom.sources import files

PAGE_ID_FIELD = "WARC-Page-ID"

_BLANK_LINE = b"\r\n\r\n"
_HTML = "text/html; charset=utf-8"
_RECORDS_PER_BATCH = 256
_GZIP_LEVEL = 6
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)

# The WARC standard's profile URI for revisits of an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base32 alphabets used by ``conv`` and RFC 4648, respectively.
_RADIX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: Column | str) -> Column:
    hex_chunks = F.regexp_extract_all(F.sha1(payload), F.lit("(.{10})"))
    digits = F.transform(
        hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")
    )
    return F.translate(F.array_join(digits, ""), _RADIX_DIGITS, _BASE32_DIGITS)


def target_uri(url_col: str, page_id_col: str) -> Column:
    """Return the URL with whitespace percent-encoded so that it cannot terminate its header line."""
    uri = F.coalesce(
        F.nullif(url_col, F.lit("")), F.concat(F.lit("urn:page:"), page_id_col)
    )
    for char in "\r\n\t ":
        uri = F.replace(uri, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return uri


def _record_id(page_id: Column) -> Column:
    """Build a deterministic, name-based UUID so that task retries write identical bytes."""
    digest = F.md5(F.concat(F.lit("urn:page:"), page_id))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_header_block(start_line: str, fields: dict[str, Column]) -> Column:
    """Serialize a header block, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat(
        F.concat_ws("\r\n", F.lit(start_line), *lines).cast("binary"),
        F.lit(_BLANK_LINE),
    )


def build_capture_headers(
    page_id: Column,
    uri: Column,
    n_bytes: Column,
    digest: Column,
    refers_to: Column,
    date: str,
) -> Column:
    """Build the WARC and HTTP headers for a response, or for a revisit if ``refers_to`` is not null."""
    is_revisit = refers_to.isNotNull()
    http_header = _format_header_block(
        "HTTP/1.1 200 OK", {"Content-Type": F.lit(_HTML), "Content-Length": n_bytes}
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": uri,
        PAGE_ID_FIELD: page_id,
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(refers_to),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), digest),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header)
        + F.when(is_revisit, 0).otherwise(n_bytes),
    }
    return F.concat(_format_header_block("WARC/1.1", fields), http_header)


def header(headers: Column | str, field_name: str) -> Column:
    """Return the value of a WARC header field, or null if it is missing."""
    lines = F.make_valid_utf8(F.substring_index(headers, _BLANK_LINE.decode(), 1))
    return F.get(
        F.regexp_extract_all(lines, F.lit(rf"(?i)\r\n{field_name}:[ \t]*([^\r\n]*)")), 0
    )


def split_headers_and_payload(record_col: str) -> tuple[Column, Column]:
    """Split a record after its WARC header, or after the HTTP header if its block is an HTTP message."""
    warc_header_end, http_header_end = (
        F.octet_length(F.substring_index(record_col, _BLANK_LINE.decode(), n))
        + len(_BLANK_LINE)
        for n in (1, 2)
    )
    header_length = F.when(
        header(record_col, "Content-Type").rlike("(?i)^application/http"),
        http_header_end,
    ).otherwise(warc_header_end)
    return F.substring(record_col, 1, header_length).alias("head"), F.substr(
        record_col, header_length + 1
    ).alias("payload")


def _gzip_record(record: bytes) -> bytes:
    """Compress a record as a gzip member, omitting the final zero byte that Spark adds as the line separator.

    A member ends with the most significant byte of its uncompressed size. That byte is nonzero for
    16 MiB or more, in which case an empty member is appended.
    """
    member = gzip.compress(record + _BLANK_LINE, _GZIP_LEVEL, mtime=0)
    if member[-1]:
        member += gzip.compress(b"", mtime=0)
    return member[:-1]


def write_warc(
    records_df: DataFrame,
    path: str,
    records_per_file: int = 10_000,
    compress: bool = True,
) -> None:
    """Write the non-null ``record`` values to ``.warc.gz`` or ``.warc`` files in the new directory ``path``.

    Each record is compressed separately so that readers can seek to it. Spark's built-in writer commits
    the files, so task retries do not produce duplicates.
    """

    @F.arrow_udf("binary")
    def gzip_lines(batch: pa.Array) -> pa.Array:
        return pa.array([_gzip_record(record.as_py()) for record in batch], pa.binary())

    if compress:
        line, line_sep, suffix = gzip_lines("record"), "\0", ".warc.gz"
    else:
        line, line_sep, suffix = F.col("record"), _BLANK_LINE.decode(), ".warc"
    lines_df = records_df.select("record").dropna().select(line.cast("string"))
    lines_df.write.option("maxRecordsPerFile", records_per_file).text(
        path, compression="none", lineSep=line_sep
    )

    spark = records_df.sparkSession
    stems = [
        f"{path}/{name.removesuffix('.txt')}"
        for name in files.list_names(spark, path)
        if name.endswith(".txt")
    ]
    map_concurrently(
        spark, lambda stem: files.move(spark, f"{stem}.txt", stem + suffix), stems
    )


def _parse_records(content: bytes) -> Iterator[bytes]:
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    for warc_header in stream:
        if not warc_header.strip():
            continue
        if not warc_header.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {warc_header[:40]!r}")
        while not warc_header.endswith(_BLANK_LINE) and (line := stream.readline()):
            warc_header += line
        length_match = _CONTENT_LENGTH_PATTERN.search(warc_header)
        if not length_match or len(block := stream.read(int(length_match[1]))) < int(
            length_match[1]
        ):
            raise ValueError(f"a WARC record is cut off: {warc_header[:200]!r}")
        yield warc_header + block


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into a ``record`` column. Tasks load whole files and fail on corrupt ones."""

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                for records in batched(
                    _parse_records(content.as_py()), _RECORDS_PER_BATCH
                ):
                    yield pa.record_batch({"record": pa.array(records, pa.binary())})

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("content")
        .mapInArrow(parse_batches, "record binary")
    )
