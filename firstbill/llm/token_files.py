"""Read and write a corpus as entropy-coded token ids. Folder layout:

    frequencies.bin   rANS frequency table, computed over the whole corpus and shared by all blocks
    part-N.rans       blocks of whole documents, in ascending ``doc_id`` order within and across files
    index.parquet     location and global token offset of each block; written last as the completion marker

A block consists of the magic bytes ``RANS``, the CRC-32 and length of its body, and the body: the document count, each
document's id and length, and a ``rans`` stream. Blocks are independent, so tasks can decode one file in parallel.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lit,
    posexplode,
    sequence,
    xxhash64,
    zeroifnull,
)
from tokenizers import Tokenizer

from firstbill.llm import rans, task_files
from firstbill.llm.tables import get_shuffle_partitions, with_running_sums
from firstbill.llm.texts import (
    lengths_to_offsets,
    split_buffer,
    iter_rows,
    slices,
    to_utf8_buffer,
)
from firstbill.llm.tokenizing import shared_encoder
from firstbill.sources import files
from firstbill.sources.workspace import scratch, ship_package

FREQUENCIES_FILE = "frequencies.bin"
INDEX_FILE = "index.parquet"

_MAGIC = b"RANS"
_FRAME_HEADER = struct.Struct("<4sIQ")
_COUNT = struct.Struct("<Q")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("no_id", "?"), ("length", "<u4")])
_TEXT_SLICE_BYTES = 2**22
_IDS_PER_FILE = 2**26

# One ``_DOCUMENT_DTYPE`` entry per document, and the documents' concatenated token ids.
DocumentBatch = tuple[np.ndarray, np.ndarray]


def _tokenize_documents(
    docs: DataFrame, tokenizer_json: str, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    """Tokenize each document, returning its ``doc_id`` and its token ``ids`` packed as bytes."""
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_broadcast.value)
        for chunk in (
            batch[span]
            for batch in batches
            for span in slices(batch["text"], _TEXT_SLICE_BYTES)
        ):
            ids, offsets = encoder.encode(chunk["text"])
            terminated_ids = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
            ids_per_doc = split_buffer(
                terminated_ids, id_dtype.itemsize * (offsets + np.arange(len(offsets)))
            )
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "ids": ids_per_doc.cast(pa.binary())}
            )

    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    return texts.mapInArrow(tokenize_partition, "doc_id long, ids binary")


def _unpack_documents(
    batches: Iterable[pa.RecordBatch], id_dtype: np.dtype
) -> Iterator[DocumentBatch]:
    for chunk in (batch[span] for batch in batches for span in slices(batch["ids"])):
        data, offsets = to_utf8_buffer(chunk["ids"])
        entries = np.empty(len(chunk), _DOCUMENT_DTYPE)
        entries["doc_id"] = chunk["doc_id"].fill_null(0)
        entries["no_id"] = chunk["doc_id"].is_null()
        entries["length"] = np.diff(offsets) // id_dtype.itemsize
        yield entries, np.frombuffer(data, id_dtype)


def _group_into_blocks(
    batches: Iterable[DocumentBatch], block_ids: int
) -> Iterator[DocumentBatch]:
    """Group whole documents into blocks, closing each block once it has at least ``block_ids`` tokens."""
    entries = np.empty(0, _DOCUMENT_DTYPE)
    ids = np.empty(0, np.uint32)
    for batch_entries, batch_ids in batches:
        entries = np.concatenate([entries, batch_entries])
        ids = np.concatenate([ids, batch_ids])
        while len(ids) >= block_ids:
            offsets = lengths_to_offsets(entries["length"])
            num_docs = np.searchsorted(offsets, block_ids)
            yield entries[:num_docs], ids[: offsets[num_docs]]
            entries = entries[num_docs:]
            ids = ids[offsets[num_docs] :]
    if len(entries):
        yield entries, ids


def _pack_block(entries: np.ndarray, stream: bytes) -> bytes:
    body = _COUNT.pack(len(entries)) + entries.tobytes() + stream
    return _FRAME_HEADER.pack(_MAGIC, zlib.crc32(body), len(body)) + body


def _load_frequency_table(folder: str) -> rans.FrequencyTable:
    with task_files.open_reader(files.join(folder, FREQUENCIES_FILE)) as stream:
        return rans.FrequencyTable(stream.read())


def _load_block(
    path: str, offset: int, size: int, table: rans.FrequencyTable
) -> tuple[np.ndarray, rans.Stream]:
    with task_files.open_reader(path) as stream:
        stream.seek(offset)
        header = stream.read(_FRAME_HEADER.size)
        body = stream.read(size - _FRAME_HEADER.size)
    if header != _FRAME_HEADER.pack(_MAGIC, zlib.crc32(body), len(body)):
        raise rans.CorruptTokensError(
            f"the block at byte {offset} of {path} fails its checksum"
        )
    entries = np.frombuffer(
        body, _DOCUMENT_DTYPE, *_COUNT.unpack_from(body), _COUNT.size
    )
    return entries, rans.Stream(body[_COUNT.size + entries.nbytes :], table)


def _count_ids(tokenized: DataFrame, vocab_size: int, id_dtype: np.dtype) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for _, ids in _unpack_documents(batches, id_dtype):
            counts += np.bincount(ids, minlength=vocab_size)
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = np.zeros(vocab_size, np.int64)
    for token_id, count in (
        tokenized.mapInArrow(count_partition, "id long, n long")
        .groupBy("id")
        .sum("n")
        .collect()
    ):
        totals[token_id] = count
    return totals


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    block_ids: int = 2_000_000,
    segment_ids: int = rans.SEGMENT_IDS,
) -> None:
    """Tokenize each document's ``text``, append ``end_id``, and write the token ids to a new or empty folder.

    Texts are read and tokenized once; the token ids are counted, then the documents are sorted in a single shuffle.
    Each block holds about ``block_ids`` tokens, with a checkpoint every ``segment_ids`` tokens.

    Null text is treated as empty and produces only ``end_id``. Documents are never truncated or split across blocks.
    Every row is written, including duplicates: null ``doc_id`` values sort last, and ties are broken by the hash of
    the token ids. Other columns are ignored. Empty input produces a folder that reads back as empty.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = task_files.create_output_folder(spark, folder)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    vocab_size = (
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    id_dtype = np.dtype("<u2" if vocab_size <= 2**16 else "<u4")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = _group_into_blocks(_unpack_documents(batches, id_dtype), block_ids)
        if (first_block := next(blocks, None)) is None:
            return
        table = _load_frequency_table(folder)
        file_name = f"part-{TaskContext.get().partitionId():08d}.rans"
        index_rows = []
        with task_files.writing(files.join(folder, file_name)) as stream:
            for entries, ids in chain([first_block], blocks):
                block = _pack_block(entries, rans.encode(ids, table, segment_ids))
                index_rows.append(
                    {
                        "file": file_name,
                        "offset": stream.tell(),
                        "bytes": len(block),
                        "ids": len(ids),
                    }
                )
                stream.write(block)
        yield pa.RecordBatch.from_pylist(index_rows)

    with scratch(spark) as materialize:
        tokenized = materialize(
            _tokenize_documents(docs, tokenizer_json, end_id, id_dtype)
        )
        counts = _count_ids(tokenized, vocab_size, id_dtype)
        files.write_atomic(
            spark,
            files.join(folder, FREQUENCIES_FILE),
            rans.FrequencyTable.from_counts(counts).stored,
        )
        sort_keys = [asc_nulls_last("doc_id"), xxhash64("ids")]
        num_partitions = max(
            get_shuffle_partitions(spark), int(counts.sum()) // _IDS_PER_FILE
        )
        sorted_docs = tokenized.repartitionByRange(
            num_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        blocks = materialize(
            sorted_docs.mapInArrow(
                write_partition, "file string, offset long, bytes long, ids long"
            )
        )
        block_offsets = with_running_sums(
            blocks, ["file", "offset"], {"stop": col("ids")}, keep=materialize
        )
        index = block_offsets.withColumns(
            {"start": col("stop") - col("ids"), "segment_ids": lit(segment_ids)}
        )
        index.hint("rebalance").write.parquet(files.join(folder, INDEX_FILE))


def _repartition_by_token_count(index: DataFrame) -> DataFrame:
    """Repartition index rows based on their total token count, since row size doesn't reflect decoding cost."""
    num_tokens = index.agg(zeroifnull(F.sum("ids"))).first()[0]
    return index.repartition(
        max(
            2 * index.sparkSession.sparkContext.defaultParallelism,
            num_tokens // _IDS_PER_FILE,
        )
    )


def read_documents(spark: SparkSession, folder: str, packed: bool = False) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array, or little-endian uint32 bytes if ``packed`` is set. Corrupt data fails the job.
    """
    ship_package(spark)
    folder = files.qualify_path(spark, folder)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _load_frequency_table(folder)
        for file_name, offset, size, start in iter_rows(batches):
            entries, stream = _load_block(
                files.join(folder, file_name), offset, size, table
            )
            ids = stream.decode()
            doc_offsets = lengths_to_offsets(entries["length"])
            if packed:
                ids_per_doc = split_buffer(ids, 4 * doc_offsets).cast(pa.binary())
            else:
                ids_per_doc = pa.ListArray.from_arrays(
                    doc_offsets, ids.astype(np.int32)
                )
            doc_ids = pa.array(entries["doc_id"].copy(), mask=entries["no_id"].copy())
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": start + doc_offsets[:-1],
                    "n_tokens": np.diff(doc_offsets),
                    "ids": ids_per_doc,
                }
            )

    blocks = _repartition_by_token_count(
        spark.read.parquet(files.join(folder, INDEX_FILE))
    ).select("file", "offset", "bytes", "start")
    ids_type = "binary" if packed else "array<int>"
    return blocks.mapInArrow(
        decode_partition, f"doc_id long, start long, n_tokens long, ids {ids_type}"
    )


def read_range(spark: SparkSession, folder: str, start: int, stop: int) -> DataFrame:
    """Read the token ids at positions ``start`` to ``stop - 1``, as one row of ``start`` and ``ids`` per segment.

    Segments are decoded in parallel from their checkpoints. Segments outside the range are skipped.
    """
    ship_package(spark)
    folder = files.qualify_path(spark, folder)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _load_frequency_table(folder)
        for file_name, offset, size, segment_index, segment_start in iter_rows(batches):
            _, stream = _load_block(files.join(folder, file_name), offset, size, table)
            ids = stream.segment(segment_index)[
                max(start - segment_start, 0) : stop - segment_start
            ]
            yield pa.record_batch(
                {"start": [max(start, segment_start)], "ids": [ids.astype(np.int32)]}
            )

    blocks = spark.read.parquet(files.join(folder, INDEX_FILE)).filter(
        (col("stop") > start) & (col("start") < stop)
    )
    segment_starts = posexplode(
        sequence("start", col("stop") - 1, col("segment_ids").cast("long"))
    )
    segments = blocks.select("*", segment_starts.alias("number", "first")).withColumn(
        "ids", col("segment_ids")
    )
    overlapping = segments.filter(
        (col("first") + col("ids") > start) & (col("first") < stop)
    )
    partitioned = _repartition_by_token_count(overlapping).select(
        "file", "offset", "bytes", "number", "first"
    )
    return partitioned.mapInArrow(decode_partition, "start long, ids array<int>")
