"""Read and write WARC files compressed with Zstandard and a shared dictionary."""

import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, count
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, sha2, unhex, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firstbill.llm import task_files
from firstbill.llm.tables import bounded_sample, broadcast_if_small
from firstbill.llm.texts import SLICE_BYTES, iter_rows
from firstbill.llm.warc_records import (
    IDENTICAL_PAYLOAD_PROFILE,
    Record,
    WarcError,
    build_record,
    decode_digest,
    parse_record,
)
from firstbill.llm.zstd_frames import FrameReader, build_dictionary_frame
from firstbill.sources import files
from firstbill.sources.workspace import scratch, ship_package, store

SUFFIX = ".warc.zst"
# WARC extension headers: the record's page id, and the page id of the response that a revisit refers to.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"

_RECORDS_SCHEMA = (
    "path string, offset long, frame_bytes long, error string, record_type string, record_id string, url string, "
    "headers map<string,string>, http_headers map<string,string>, "
    "payload_bytes long, payload_digest string, payload binary"
)
_MAX_DICTIONARY_BYTES = 112_640
_MAX_SAMPLED_PAGE_BYTES = 2**16


def _train_dictionary(pages: DataFrame, sample_pages: int) -> bytes:
    """Train a Zstandard dictionary on sampled pages, falling back to raw content if the sample is too small."""
    eligible_pages = pages.where(
        col("bytes").between(1, _MAX_SAMPLED_PAGE_BYTES)
    ).select("page_id", "payload")
    sample = [
        bytes(row.payload)
        for row in bounded_sample(eligible_pages, sample_pages, "page_id").collect()
    ]
    try:
        dict_size = min(_MAX_DICTIONARY_BYTES, sum(map(len, sample)) // 10)
        return zstandard.train_dictionary(dict_size, sample, k=1024, d=8).as_bytes()
    except zstandard.ZstdError:
        return (build_record({}, 0, hashlib.sha1().digest(), b"") + b"".join(sample))[
            :_MAX_DICTIONARY_BYTES
        ]


def _response_id(page_id: int, sha1: bytes) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{sha1.hex()}').urn}>"


def _build_page_record(row: tuple, date: str, location: str) -> bytes:
    page_id, url, payload, original_page_id, is_revisit_target = row
    sha1 = hashlib.sha1(payload).digest()
    is_revisit = original_page_id is not None and original_page_id != page_id
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": (
            _response_id(page_id, sha1)
            if is_revisit_target
            else f"<{uuid5(NAMESPACE_URL, location).urn}>"
        ),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;="),
        PAGE_ID: page_id,
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _response_id(original_page_id, sha1),
            REFERS_TO_PAGE_ID: original_page_id,
        }
    return build_record(headers, len(payload), sha1, b"" if is_revisit else payload)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    sample_pages: int = 1000,
    file_bytes: int = 10**9,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new or empty folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the
    response record and the others become revisit records. Duplicates are found by grouping digests, not payloads.
    The dictionary is trained on at most ``sample_pages`` pages. Files roll over once they reach ``file_bytes``.
    Records are timestamped with ``captured_at``, which defaults to the current time.

    Null html becomes an empty payload, and a missing URL becomes ``about:blank``. Payloads are never split across
    records. Null ids rank below all others. Duplicate rows produce duplicate records. Other columns are ignored, and
    empty input produces no archive files.
    """
    spark = pages.sparkSession
    ship_package(spark)
    folder = task_files.create_output_folder(spark, folder)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payload = (
        coalesce(col("html").cast("string"), lit("")).cast("binary").alias("payload")
    )
    page_payloads = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload
    )
    page_payloads = page_payloads.withColumns(
        {"bytes": length("payload"), "digest": unhex(sha2("payload", 256))}
    )
    dictionary = _train_dictionary(page_payloads, sample_pages)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True
        )
        rows = iter_rows(batches)
        for file_index, first_row in zip(count(), rows):
            path = files.join(
                folder,
                f"part-{TaskContext.get().partitionId():08d}-{file_index:04d}{SUFFIX}",
            )
            with task_files.writing(path) as stream:
                stream.write(build_dictionary_frame(dictionary))
                for row in chain([first_row], rows):
                    stream.write(
                        compressor.compress(
                            _build_page_record(
                                row, date, f"{path}#{date}/{stream.tell()}"
                            )
                        )
                    )
                    if stream.tell() >= file_bytes:
                        break
            yield pa.record_batch({"path": [path]})

    by_digest = page_payloads.where(col("bytes") >= min_revisit_bytes).groupBy("digest")
    duplicates = (
        by_digest.agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    with scratch(spark) as materialize:
        joined = page_payloads.join(
            broadcast_if_small(materialize(duplicates)), "digest", "left"
        )
        records = joined.select(
            "page_id", "url", "payload", "original", col("original") == col("page_id")
        )
        records.mapInArrow(write_partition, "path string").write.format("noop").mode(
            "append"
        ).save()
    files.write_atomic(spark, files.join(folder, "_SUCCESS"), b"")


def _plan_splits(spark: SparkSession, path: str, split_bytes: int) -> DataFrame:
    """Compute frame-aligned byte ranges. Large files are split by scanning headers, without decompressing."""

    def plan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_path, file_size in iter_rows(batches):
            offsets = [0]
            if file_size > split_bytes:
                with task_files.open_reader(file_path) as stream:
                    for start, _ in FrameReader(stream).frames(0, file_size):
                        if start - offsets[-1] >= split_bytes:
                            offsets.append(start)
            yield pa.record_batch(
                {
                    "path": [file_path] * len(offsets),
                    "start": offsets,
                    "stop": [*offsets[1:], file_size],
                }
            )

    listing = spark.read.format("binaryFile").load(
        path, pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    total_bytes = listing.agg(zeroifnull(F.sum("length"))).first()[0]
    splits = store(
        listing.select("path", "length").mapInArrow(
            plan_partition, "path string, start long, stop long"
        )
    )
    return splits.repartition(
        max(2 * spark.sparkContext.defaultParallelism, total_bytes // split_bytes)
    )


def _record_to_row(record: Record, payloads: bool) -> dict:
    headers = record.headers
    if headers["warc-type"] == "revisit":
        content_length = record.http_headers.get("content-length", "")
        algorithm, digest = decode_digest(headers.get("warc-payload-digest", "")) or (
            None,
            None,
        )
        size = int(content_length) if content_length.isdecimal() else None
        sha1 = algorithm == "sha1" and digest.hex()
    else:
        size = len(record.payload)
        sha1 = hashlib.sha1(record.payload).hexdigest()
    return {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "url": headers.get("warc-target-uri"),
        "headers": headers,
        "http_headers": record.http_headers,
        "payload_bytes": size,
        "payload_digest": sha1 or None,
        "payload": (
            record.payload if payloads and headers["warc-type"] != "revisit" else None
        ),
    }


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    payloads: bool = True,
    split_bytes: int = 2**26,
) -> DataFrame:
    """Read the ``.warc.zst`` files at or under ``path``, one row per record. Return no rows if no files match.

    Each row has the ``path``, ``offset`` and ``frame_bytes`` of its frame; its ``record_type``, ``record_id`` and
    ``url``; its ``headers`` and ``http_headers`` keyed by lowercase name; the size and hex SHA-1 of its payload; and
    the ``payload`` itself if ``payloads`` is set. Revisit records have no payload, but report the size and digest of
    the original.

    An invalid frame or record fails the job. If ``strict`` is false, it produces a row with an ``error`` instead, and
    reading resumes at the next frame. Files larger than ``split_bytes`` are decoded by multiple tasks.
    """
    ship_package(spark)
    schema = StructType.fromDDL(_RECORDS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_split(file_path: str, split_start: int, split_stop: int) -> Iterator[dict]:
        with task_files.open_reader(file_path) as stream:
            reader = FrameReader(stream)
            for start, end in reader.frames(split_start, split_stop):
                try:
                    fields = _record_to_row(
                        parse_record(reader.decode(start, end)), payloads
                    )
                except WarcError as error:
                    if strict:
                        raise WarcError(
                            f"{file_path}, byte {start}: {error}"
                        ) from error
                    fields = {"error": str(error)}
                yield {
                    "path": file_path,
                    "offset": start,
                    "frame_bytes": end - start,
                    **fields,
                }

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in chain.from_iterable(
            read_split(*split) for split in iter_rows(batches)
        ):
            rows.append(row)
            buffered_bytes += 1024 + len(row.get("payload") or b"")
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return _plan_splits(spark, path, split_bytes).mapInArrow(decode_partition, schema)
