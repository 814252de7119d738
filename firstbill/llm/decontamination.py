r"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards, builds a suffix array over each shard's words, and binary-searches it for
every suffix of every benchmark item. The corpus is never shuffled. The benchmark is read in blocks from the shared
directory, so it can be of any size.

Words are runs of ``[^\x00-\x2F\x3A-\x60\x7B-\x7F]`` after lowercasing A-Z, and positions are zero-based word offsets.
A null text has no words. Texts are never truncated or split across shards.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, isnull, min_by, struct

from firstbill.llm.suffix_array import SuffixArray
from firstbill.llm.task_files import QuerySet
from firstbill.llm.texts import Words, WordSplitter, ranges, slices
from firstbill.sources.workspace import ship_package, store

WINDOW_WORDS = 10
SHARD_BYTES = 2**22

_split_words = WordSplitter(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]", lower=True)
_OVERLAP_SCHEMA = "n_words long, n_hit long, item_ids array<string>, longest_match long, hit_spans array<struct<start:long,end:long>>"


def _materialize_benchmark_items(benchmark: DataFrame) -> QuerySet:
    ship_package(benchmark.sparkSession)
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    return QuerySet.of(
        store(
            items.distinct().coalesce(
                benchmark.sparkSession.sparkContext.defaultParallelism
            )
        )
    )


def _iter_item_blocks(items: QuerySet) -> Iterator[tuple[pa.Array, Words]]:
    for block in items.blocks():
        for row_slice in slices(block["text"]):
            yield block["item_id"][row_slice], _split_words(block["text"][row_slice])


def _build_hit_spans(suffix_array: SuffixArray, hit_mask: np.ndarray) -> pa.Array:
    starts, ends = np.flatnonzero(np.diff(hit_mask, prepend=False)).reshape(-1, 2).T
    _, word_offsets = suffix_array.locate(starts)
    spans = pa.StructArray.from_arrays(
        [word_offsets, word_offsets + ends - starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(np.searchsorted(starts, suffix_array.starts), spans)


def _compute_shard_overlap(texts: pa.Array, items: QuerySet, window: int) -> pa.Array:
    words = _split_words(texts)
    suffix_array = SuffixArray(words)
    match_lengths = np.zeros(len(suffix_array.order), np.int64)
    item_ids_by_doc = [set() for _ in range(len(texts))]
    for item_ids, item_words in _iter_item_blocks(items):
        item_id_list, min_lengths = item_ids.to_pylist(), np.minimum(
            item_words.counts, window
        )
        for length, item_indices, _, low, high in suffix_array.search(item_words):
            long_enough = length >= min_lengths[item_indices]
            unique_lows, first_indices = np.unique(low[long_enough], return_index=True)
            match_lengths[
                suffix_array.order[
                    ranges(unique_lows, high[long_enough][first_indices] - unique_lows)
                ]
            ] = length
            for item_index, start, stop in set(
                zip(
                    *(
                        values[length == min_lengths[item_indices]]
                        for values in (item_indices, low, high)
                    )
                )
            ):
                for doc_index in np.unique(
                    suffix_array.locate(suffix_array.order[start:stop])[0]
                ):
                    item_ids_by_doc[doc_index].add(item_id_list[item_index])

    positions = np.arange(len(match_lengths))
    hit_mask = np.maximum.accumulate(positions + match_lengths) > positions
    columns = {
        "n_words": words.counts,
        "n_hit": np.add.reduceat(hit_mask, suffix_array.starts[:-1], dtype=np.int64),
        "item_ids": pa.array(
            [sorted(matched_ids - {None}) for matched_ids in item_ids_by_doc],
            pa.list_(pa.string()),
        ),
        "longest_match": np.maximum.reduceat(match_lengths, suffix_array.starts[:-1]),
        "hit_spans": _build_hit_spans(suffix_array, hit_mask),
    }
    return pa.record_batch(columns).to_struct_array()


def _overlap_column(benchmark: DataFrame, window: int, shard_bytes: int) -> Column:
    items = _materialize_benchmark_items(benchmark)

    @arrow_udf(_OVERLAP_SCHEMA)
    def compute_overlap(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_shard_overlap(texts[row_slice], items, window)
                for row_slice in slices(texts, shard_bytes)
            ]
        )

    # Mark the UDF nondeterministic so the optimizer doesn't re-evaluate it in each filter on its result.
    return compute_overlap.asNondeterministic()(col("text").cast("string"))


def with_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add an ``overlap`` struct column to ``docs``, replacing any existing column of that name.

    A match must span at least ``window`` words, or all words of a shorter item. The struct holds the document's
    ``n_words``; ``n_hit`` and ``hit_spans``, the count and spans of matched words; the ``longest_match`` length in
    words; and the distinct matched ``item_ids``, as sorted strings.

    The result depends only on each row's ``text``, so null and duplicate ids don't matter. An item with no words
    matches nothing, and one with a null id can match but isn't listed. An empty benchmark produces no matches.
    """
    return docs.withColumn("overlap", _overlap_column(benchmark, window, shard_bytes))


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows in which ``with_overlap`` finds no match, unchanged."""
    return docs.filter(_overlap_column(benchmark, window, SHARD_BYTES)["n_hit"] == 0)


def _find_shard_matches(
    docs: pa.RecordBatch, items: QuerySet
) -> Iterator[pa.RecordBatch]:
    docs = docs.sort_by("doc_id")
    suffix_array = SuffixArray(_split_words(docs["text"]))
    for item_ids, item_words in _iter_item_blocks(items):
        best_matches = np.zeros((5, len(item_words.codes)), np.int64)
        for matches in suffix_array.search(item_words):
            best_matches[:, item_words.bounds[matches.text] + matches.offset] = (
                np.broadcast_arrays(*matches)
            )
        lengths, item_indices, item_offsets, low, high = best_matches[
            :, best_matches[0] > 0
        ]
        intervals, interval_indices = np.unique(
            np.column_stack([low, high]), axis=0, return_inverse=True
        )
        doc_indices, doc_offsets = suffix_array.locate(
            np.minimum.reduceat(suffix_array.order, intervals.ravel())[::2][
                interval_indices
            ]
        )
        columns = [
            item_ids.take(item_indices),
            item_offsets,
            lengths,
            docs["doc_id"].take(doc_indices),
            doc_offsets,
        ]
        yield pa.record_batch(
            columns, names=["item_id", "item_word", "length", "doc_id", "doc_word"]
        )


def longest_matches(
    docs: DataFrame, benchmark: DataFrame, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return the ``length`` and position of the longest exact match for each item suffix starting at ``item_word``.

    Ties are broken by the smallest ``doc_id`` (nulls last), then the smallest ``doc_word``. A suffix whose first word
    is not in the corpus produces no row. Items with the same id are treated as one.
    """
    items = _materialize_benchmark_items(benchmark)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices(batch["text"], shard_bytes):
                yield from _find_shard_matches(batch[row_slice], items)

    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    shard_matches = texts.mapInArrow(
        search_partition,
        "item_id string, item_word long, length long, doc_id long, doc_word long",
    )
    sort_key = struct(-col("length"), isnull("doc_id"), "doc_id", "doc_word")
    best_match = min_by(struct("length", "doc_id", "doc_word"), sort_key).alias("best")
    return (
        shard_matches.groupBy("item_id", "item_word")
        .agg(best_match)
        .select("item_id", "item_word", "best.*")
    )
