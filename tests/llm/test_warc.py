"""The corrupt records and archives in this module are synthetic test data."""

import hashlib
import io
import random
import struct

import pytest
import zstandard
from pyspark.errors import PythonException

from firstbill.llm import jobs, specifications, warc
from firstbill.llm.warc_records import WarcError, build_record, parse_record
from firstbill.llm.zstd_frames import FrameReader, build_dictionary_frame
from tests.comparison import assert_same_rows, connect_duckdb
from tests.llm.corpus import generate_text, table

SCHEMA = "page_id long, url string, html string"
HEADER_FIELDS = {
    "WARC-Type": "response",
    "WARC-Record-ID": "<urn:x>",
    "WARC-Date": "2020-01-02",
    "WARC-Target-URI": "a:b",
}
RECORD = build_record(HEADER_FIELDS, 5, hashlib.sha1(b"hello").digest(), b"hello")
PAGES = [
    *(
        (
            page_id,
            f"http://example.com/{page_id}",
            f"<p>{generate_text(300, page_id)}</p>",
        )
        for page_id in range(100)
    ),
    *((page_id, "http://example.com/copy", "é" * 500) for page_id in range(200, 260)),
    (None, None, "é" * 500),
    (259, "", "é" * 500),
    (300, "a", "x" * 999),
    (301, "a", "x" * 999),
    (302, None, None),
    (303, "http://example.com/ü\r\nWARC-Type: forged", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (304, "b", generate_text(200_000, 1)),
]


def decode_archive(archive: bytes) -> list[bytes | None]:
    reader = FrameReader(io.BytesIO(archive))
    contents = []
    for frame in reader.frames(0, len(archive)):
        try:
            contents.append(reader.decode(*frame))
        except WarcError:
            contents.append(None)
    return contents


def test_parses_record_from_third_party_writer():
    digest = hashlib.sha256(b"abc").hexdigest()
    header = "WARC/1.0\r\nwarc-type:metadata\r\nWARC-Record-ID: <a>\r\nWARC-Date: 2020\r\nNote: one\r\n\ttwo\r\n"
    record = parse_record(
        f"{header}WARC-Block-Digest: sha256:{digest}\r\nContent-Length: 03\r\n\r\nabc\r\n\r\n".encode()
    )
    assert record.payload == b"abc" and record.headers["note"] == "one two"


@pytest.mark.parametrize(
    "old, new, message",
    [
        (b"WARC/1.1", b"WARC/9.9", "no WARC header"),
        (b"WARC-Record-ID", b"Other", "missing warc-record-id"),
        (b"WARC-Target-URI", b"Other", "missing warc-target-uri"),
        (b"WARC-Date:", b"WARC-Date", "malformed header line"),
        (b"2020-01-02", b"yesterday", "malformed warc-date"),
        (b"hello", b"hello!", "content-length"),
        (b"hello\r\n\r\n", b"hello\r\n", "two line breaks"),
        (b"hello", b"jello", "warc-block-digest"),
        (b"Payload-Digest: sha1:V", b"Payload-Digest: sha1:A", "warc-payload-digest"),
        (b"Payload-Digest: sha1:V", b"Payload-Digest: sha1:!", "unreadable digest"),
    ],
)
def test_malformed_record_raises_descriptive_error(old, new, message):
    with pytest.raises(WarcError, match=message):
        parse_record(RECORD.replace(old, new))


def test_reads_archives_with_raw_compressed_or_no_dictionary():
    contents = [
        RECORD,
        b"\0" * 400_000,
        random.Random(0).randbytes(200_000) + zstandard.FRAME_HEADER,
    ]
    skippable_frame = struct.pack("<II", 0x184D2A50, 3) + b"abc"
    dict_compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(RECORD), write_checksum=True
    )
    frames = skippable_frame.join(map(dict_compressor.compress, contents))
    assert decode_archive(build_dictionary_frame(RECORD) + frames) == contents
    assert (
        decode_archive(struct.pack("<II", 0x184D2A5D, len(RECORD)) + RECORD + frames)
        == contents
    )
    assert decode_archive(b"".join(map(zstandard.compress, contents))) == contents
    assert decode_archive(frames)[0] is None


def test_reader_recovers_after_corrupt_frames():
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)
    corrupt_frame = frame[:-1] + bytes([frame[-1] ^ 1])
    assert (
        decode_archive(frame + corrupt_frame + frame + b"noise" + frame + frame[:-9])
        == [RECORD, None] * 3
    )


def test_pages_round_trip_through_split_files(spark, tmp_path):
    output_dir = tmp_path / "with a blank"
    warc.write_archives(
        table(spark, SCHEMA, PAGES, partitions=1), str(output_dir), file_bytes=50_000
    )
    archives = list(output_dir.glob("*.warc.zst"))
    assert len(archives) > 1 and all(
        path.read_bytes().startswith(b"\x5d\x2a\x4d\x18") for path in archives
    )

    records = warc.read_archives(spark, str(output_dir), split_bytes=5000).collect()
    responses = {
        record.record_id: record.payload
        for record in records
        if record.record_type == "response"
    }
    restored = [
        (
            record.headers.get("page-id"),
            responses[record.headers.get("warc-refers-to", record.record_id)].decode(),
        )
        for record in records
    ]
    assert_same_rows(
        restored,
        [
            (page_id if page_id is None else str(page_id), html or "")
            for page_id, _, html in PAGES
        ],
    )
    assert sum(record.record_type == "revisit" for record in records) == 60


@pytest.mark.parametrize("pages", [PAGES, []])
def test_archive_pages_matches_reference_sql(spark, tmp_path, pages):
    table(spark, SCHEMA, pages).write.parquet(f"{tmp_path}/pages.parquet")
    expected = (
        connect_duckdb(str(tmp_path)).sql(specifications.ARCHIVED_PAGES_SQL).fetchall()
    )
    assert_same_rows(jobs.archive_pages(spark, str(tmp_path)), expected)


def test_corrupt_record_raises_in_strict_mode_and_is_reported_otherwise(
    spark, tmp_path
):
    records = [RECORD, RECORD.replace(b"hello", b"hi"), RECORD]
    (tmp_path / "a.warc.zst").write_bytes(b"".join(map(zstandard.compress, records)))
    with pytest.raises(PythonException, match="content-length"):
        warc.read_archives(spark, str(tmp_path)).collect()
    rows = warc.read_archives(spark, str(tmp_path), strict=False).collect()
    assert [(row.payload, bool(row.error)) for row in rows] == [
        (b"hello", False),
        (None, True),
        (b"hello", False),
    ]
