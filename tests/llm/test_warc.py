import base64
import gzip
import hashlib
import zlib

import pytest

from riskloom.llm.warc import Archive, list_captures
from riskloom.llm.warc_format import read_warc, write_warc
from tests.llm.support import make_pages_df
from tests.support import collect_by_key

# Synthetic pages, including a body that looks like a WARC record and a URL that attempts header injection.
PAGES = [
    (5, "http://a.example/1", "<p>größer 🙂</p>"),
    (3, "http://a.example/2", "<p>größer 🙂</p>"),
    (7, None, None),
    (8, "", ""),
    (
        9,
        "http://a.example/x\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (10, "http://a.example/long", "long " * 300_000),
    *(
        (page_id, "http://hot.example/", "the same error page")
        for page_id in range(100, 400)
    ),
]
# Synthetic records with unusual headers and binary payloads.
RECORDS = [
    b"WARC/1.0\r\nwarc-type:  resource \r\nX-Odd: \xff\r\n folded\r\ncontent-length: 6\r\n\r\n\x00\xfe\r\n\r\n",
    b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 6\r\n\r\n\x00\xfe\r\n\r\n",
    b"WARC/1.1\r\nContent-Type: application/http\r\nContent-Length: 25\r\n\r\nHTTP/1.1 200 OK\r\n\r\n\x00\xfe\r\n\r\n",
    *[b"WARC/1.1\r\nWARC-Type: warcinfo\r\nContent-Length: 0\r\n\r\n"] * 2,
]


def sorted_records(records_df):
    return sorted(bytes(row.record) for row in records_df.collect())


@pytest.mark.parametrize("min_revisit_bytes", [0, 1])
def test_pages_are_archived_as_responses_and_revisits(
    spark, tmp_path, min_revisit_bytes
):
    pages_df = make_pages_df(
        spark, [*PAGES, PAGES[0], (None, "http://a.example/", "no id")]
    )
    archive = Archive.of_pages(pages_df, str(tmp_path / "archive"), min_revisit_bytes)
    captures = collect_by_key(list_captures(archive.records()), "page_id")

    payloads = {page_id: (html or "").encode() for page_id, _, html in PAGES}
    assert captures.keys() == payloads.keys() and archive.payloads().count() == len(
        set(payloads.values())
    )
    for page_id, payload in payloads.items():
        first_id = min(
            other_id for other_id in payloads if payloads[other_id] == payload
        )
        type_and_ref = (
            ("revisit", first_id)
            if first_id != page_id and len(payload) >= min_revisit_bytes
            else ("response", None)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert captures[page_id][1:5] == (len(payload), digest, *type_and_ref)
    assert captures[7].target_uri == "urn:page:7"


def test_archive_round_trips_through_warc_files(spark, tmp_path):
    records_df = Archive.of_pages(
        make_pages_df(spark, PAGES), str(tmp_path / "archive")
    ).records()
    write_warc(records_df, str(tmp_path / "files"), records_per_file=100)
    assert sorted_records(read_warc(spark, str(tmp_path / "files"))) == sorted_records(
        records_df
    )


def test_each_record_is_a_separate_gzip_member(spark, tmp_path):
    large_record = b"WARC/1.1\r\nContent-Length: %d\r\n\r\n" % 2**24 + b"x" * 2**24
    records_df = spark.createDataFrame(
        [(record,) for record in [large_record, None, *RECORDS]], "record binary"
    )
    write_warc(records_df.coalesce(1), str(tmp_path / "files"))

    (warc_path,) = (tmp_path / "files").glob("*.warc.gz")
    remaining, members = warc_path.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert list(filter(None, members)) == [
        record + b"\r\n\r\n" for record in [large_record, *RECORDS]
    ]
    assert sorted_records(read_warc(spark, str(warc_path))) == sorted(
        [large_record, *RECORDS]
    )


def test_archive_pages_resolve_revisits(spark, tmp_path):
    pages = collect_by_key(
        Archive.of_pages(
            make_pages_df(spark, PAGES), str(tmp_path / "archive")
        ).pages(),
        "page_id",
    )
    assert {page.page_id: page.html for page in pages.values()} == {
        page_id: html or "" for page_id, _, html in PAGES
    }
    assert pages[5].url == "http://a.example/1"


def test_extracts_pages_from_external_records(spark, tmp_path):
    # Synthetic captures without page IDs: a response with invalid UTF-8, its revisit, and an orphaned revisit.
    captures = [
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:a>\r\nWARC-Target-URI: first\r\n\r\n<p>\xff",
        b"WARC/1.1\r\nWARC-Type: revisit\r\nWARC-Refers-To: <urn:a>\r\nWARC-Target-URI: again\r\n\r\n",
        b"WARC/1.1\r\nWARC-Type: revisit\r\nWARC-Refers-To: <urn:b>\r\nWARC-Target-URI: orphan\r\n\r\n",
    ]
    records_df = spark.createDataFrame(
        [(record,) for record in captures + RECORDS], "record binary"
    )
    pages = collect_by_key(
        Archive.of_records(records_df, str(tmp_path / "archive")).pages(), "page_id"
    ).values()
    assert {page.url: page.html for page in pages} == {
        "first": "<p>\ufffd",
        "again": "<p>\ufffd",
        "orphan": None,
    }


def test_external_records_are_reconstructed_byte_for_byte(spark, tmp_path):
    (tmp_path / "crawl.warc.gz").write_bytes(
        b"".join(gzip.compress(record + b"\r\n\r\n") for record in RECORDS)
    )
    Archive.of_records(
        read_warc(spark, str(tmp_path / "crawl.warc.gz")), str(tmp_path / "archive")
    )
    archive = Archive.open(spark, str(tmp_path / "archive"))
    assert archive.payloads().count() == 2

    write_warc(archive.records(), str(tmp_path / "files"), compress=False)
    assert sorted_records(read_warc(spark, str(tmp_path / "files"))) == sorted(RECORDS)


def test_detects_corrupt_payloads_and_truncated_files(spark, tmp_path):
    archive = Archive.of_pages(make_pages_df(spark, PAGES[:2]), str(tmp_path / "sound"))
    archive.heads().write.parquet(str(tmp_path / "damaged/heads"))
    archive.payloads().selectExpr(
        "address", "substr(payload, 2) AS payload"
    ).write.parquet(str(tmp_path / "damaged/payloads"))
    with pytest.raises(Exception, match="missing or damaged payload"):
        Archive.open(spark, str(tmp_path / "damaged")).records().collect()

    (tmp_path / "cut.warc").write_bytes(RECORDS[1][:-2])
    with pytest.raises(Exception, match="cut off"):
        read_warc(spark, str(tmp_path / "cut.warc")).collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive = Archive.of_pages(make_pages_df(spark, []), str(tmp_path / "archive"))
    assert list_captures(archive.records()).collect() == archive.pages().collect() == []
