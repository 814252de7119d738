"""Distributed aggregation passes over the training data, for solvers and options that MLlib doesn't provide.

Each task computes partial sums over its partition, and a shuffle combines them. Only model-sized arrays are
shuffled, not the rows themselves. A single pass covers every candidate and fold of a hyperparameter search.
"""

import gc
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct

from firstbill.functions.vectors import stored_positions, stored_values
from firstbill.operators.encoding import FEATURES_COLUMN
from firstbill.sources.workspace import materialize, ship_package

Block = tuple[slice, np.ndarray, np.ndarray]
Entries = tuple[np.ndarray, np.ndarray]
Slot = tuple[int, np.ndarray]
_SLOT_SCHEMA = "slot bigint, numbers array<double>"

# Partial sums from up to this many partitions are collected directly to the driver to avoid a shuffle.
MAX_COLLECTED_PARTS = 8

# Below this many packed rows, task startup overhead exceeds the compute time of a single fit.
PACKED_ROWS_PER_TASK = 20_000

# Sentinel for the held-out fold when a model is trained on all rows.
NO_FOLD = -1

# Dense blocks of sparse rows are recursively halved while they exceed both the column and the row limit.
_BLOCK_COLUMNS, _BLOCK_ROWS = 768, 256
_MAX_UNMERGED_ENTRIES = 2**22


class ConvergenceError(RuntimeError):
    """Raised when a solver reaches its safety limit without converging."""


@cache
def settle_worker() -> None:
    """Exclude a worker's loaded modules from garbage collection, which runs after each of a search's short tasks."""
    if TaskContext.get():
        gc.freeze()


def sparse_features() -> list[Column]:
    return [
        stored_positions(col(FEATURES_COLUMN)).alias("positions"),
        stored_values(col(FEATURES_COLUMN)).alias("values"),
    ]


def iter_dense_blocks(
    positions: pa.Array, values: pa.Array, row_offset: int = 0
) -> Iterator[Block]:
    """Yield consecutive sparse rows as dense blocks with only their active columns, regardless of vector size."""
    column_indices = positions.flatten().to_numpy()
    n_rows = len(positions)
    is_active = np.bincount(column_indices) > 0
    columns = np.flatnonzero(is_active)
    if len(columns) > _BLOCK_COLUMNS and n_rows > _BLOCK_ROWS:
        for half in (slice(0, n_rows // 2), slice(n_rows // 2, n_rows)):
            yield from iter_dense_blocks(
                positions[half], values[half], row_offset + half.start
            )
        return
    matrix = np.zeros((n_rows, len(columns)))
    row_indices = np.repeat(np.arange(n_rows), positions.value_lengths())
    matrix[row_indices, (np.cumsum(is_active) - 1)[column_indices]] = (
        values.flatten().to_numpy()
    )
    yield slice(row_offset, row_offset + n_rows), columns, matrix


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


@dataclass(frozen=True)
class PackedMatrix:
    """A sparse matrix with delta-encoded non-zero indices (``gaps``) and dictionary-encoded entries (``codes``)."""

    shape: tuple[int, int]
    gaps: np.ndarray
    codes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> "PackedMatrix":
        nonzero_indices = np.flatnonzero(matrix != 0)
        entries = pa.array(matrix.take(nonzero_indices)).dictionary_encode()
        gaps = _downcast(np.diff(nonzero_indices, prepend=0))
        codes = _downcast(entries.indices.to_numpy())
        return cls(matrix.shape, gaps, codes, entries.dictionary.to_numpy())

    def dense(self) -> np.ndarray:
        matrix = np.zeros(self.shape, self.values.dtype)
        matrix.ravel()[self.gaps.astype(int).cumsum()] = self.values.take(self.codes)
        return matrix


def pack_blocks(
    df: DataFrame, pack_batch: Callable[[pa.RecordBatch], Iterable[tuple]], tasks: int
) -> DataFrame:
    """Serialize and materialize the blocks from ``pack_batch``, one per row, balanced across ``tasks`` partitions.

    Spark converts array columns element by element on every pass, which costs more than the computation itself.
    A binary block only needs to be copied.
    """
    n_partitions = df.rdd.getNumPartitions()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Consume all input before yielding to avoid a socket deadlock (see ``widening_udf``).
        blocks = [
            pickle.dumps(block) for batch in batches for block in pack_batch(batch)
        ]
        for i, block in enumerate(blocks):
            yield pa.record_batch(
                {
                    "number": [i * n_partitions + TaskContext.get().partitionId()],
                    "block": [block],
                }
            )

    ship_package(df.sparkSession)
    blocks_df = df.mapInArrow(pack_partition, "number bigint, block binary")
    if tasks != n_partitions:
        blocks_df = blocks_df.repartitionById(
            tasks, (col("number") % tasks).cast("int")
        ).sortWithinPartitions("number")
    return materialize(blocks_df)


def unpack_blocks(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Deserialize the blocks in a batch of ``pack_blocks`` output."""
    return (pickle.loads(block.as_buffer()) for block in batch["block"])


def as_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a NumPy matrix."""
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def as_lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
    )


def _to_batches(totals: Iterable[Slot]) -> Iterator[pa.RecordBatch]:
    for slot, values in totals:
        yield pa.record_batch(
            {"slot": [slot], "numbers": as_lists(values.astype(float).reshape(1, -1))}
        )


def _from_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Slot]:
    for batch in batches:
        yield from zip(
            batch["slot"].to_pylist(),
            (list_scalar.values.to_numpy() for list_scalar in batch["numbers"]),
        )


def _sum_by_slot(partials: Iterable[Slot]) -> list[Slot]:
    totals = {}
    for slot, values in partials:
        totals[slot] = np.add(totals.get(slot, 0.0), values, dtype=float)
    return sorted(totals.items())


def sum_over_rows(
    df: DataFrame, compute_stats: Callable[[pa.RecordBatch], Iterable[np.ndarray]]
) -> list[np.ndarray]:
    """Sum each array from ``compute_stats`` element-wise across all batches and return the flattened totals."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        settle_worker()
        return _to_batches(
            _sum_by_slot(
                partial
                for batch in batches
                for partial in enumerate(compute_stats(batch))
            )
        )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_batches(_sum_by_slot(_from_batches(batches)))

    ship_package(df.sparkSession)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    sums_df = df.mapInArrow(aggregate_partition, _SLOT_SCHEMA)
    if df.rdd.getNumPartitions() > MAX_COLLECTED_PARTS:
        sums_df = sums_df.repartition(n_cores, "slot").mapInArrow(
            merge_partials, _SLOT_SCHEMA
        )
    return [
        total
        for _, total in _sum_by_slot(_from_batches(sums_df.toArrow().to_batches()))
    ]


def _merge_entries(partials: list[Entries]) -> Entries:
    unique_keys, inverse_indices = np.unique(
        np.concatenate([keys for keys, _ in partials]), return_inverse=True
    )
    return unique_keys, np.bincount(
        inverse_indices, np.concatenate([values for _, values in partials])
    )


def sum_by_key(
    df: DataFrame, compute_stats: Callable[[pa.RecordBatch], Iterable[Entries]]
) -> Entries:
    """Sum values by integer key. Sparse variant of ``sum_over_rows``: ``compute_stats`` yields key and value arrays."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        settle_worker()
        partials = []
        for entries in (
            entries for batch in batches for entries in compute_stats(batch)
        ):
            partials.append(entries)
            if sum(len(keys) for keys, _ in partials[1:]) > _MAX_UNMERGED_ENTRIES:
                partials = [_merge_entries(partials)]
        if partials:
            yield pa.record_batch(
                list(_merge_entries(partials)), names=["key", "number"]
            )

    ship_package(df.sparkSession)
    sums_df = df.mapInArrow(aggregate_partition, "key bigint, number double")
    if df.rdd.getNumPartitions() > MAX_COLLECTED_PARTS:
        sums_df = sums_df.groupBy("key").sum("number")
    return _merge_entries(
        [tuple(column.to_numpy() for column in sums_df.toArrow().columns)]
    )


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def widening_udf(expand_fn: Callable[..., np.ndarray], *columns: Column) -> Column:
    """Build an array column by applying ``expand_fn``, which maps narrow training columns to a wide matrix.

    Each task buffers all its input before yielding, because a worker can deadlock if it writes megabytes of output
    while unread input fills its socket. Buffering is safe because training partitions are bounded in size.
    """

    @arrow_udf("array<double>")
    def expand_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in list(batches):
            yield as_lists(expand_fn(*batch.flatten()))

    return expand_batches(struct(*columns))
