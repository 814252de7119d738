"""A histogram-based implementation of MLlib's gradient-boosted tree classifier that trains on packed rows.

MLlib allocates several objects per row and rebuilds them for each of hundreds of trees. Here each row takes a few
bytes in a cached block, and Spark aggregates the block histograms once per tree level. Thresholds, splits and leaf
values match MLlib's. Ties between splits are decided by rounding errors in MLlib, whereas this implementation picks
the first split on any cluster.
"""

from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from operator import add
from pickle import loads

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, inline

from firstbill.models.boosting_grid import CachedBlocks, EnsembleScorer
from firstbill.models.dataset import Sample
from firstbill.models.histogram_tree import CELLS, Bins, GrowingTree, ValuedTree
from firstbill.models.passes import (
    PACKED_ROWS_PER_TASK,
    pack_blocks,
    settle_worker,
    sigmoid,
    sparse_features,
)
from firstbill.sources.schemas import LABEL

# MLlib computes bin thresholds from a sample of about this many rows. The trees are trained on all rows.
BINNING_SAMPLE_ROWS = 10_000

# Residuals are quantized to this step so that sums over millions of rows are exact and order-independent.
_RESOLUTION = 2.0**-30
# Reapplying a few trees on each pass is faster than re-caching the blocks after every tree.
_TREES_PER_UPDATE = 4
# Per-task histograms up to this total size are collected directly to the driver to avoid a shuffle.
_MAX_COLLECTED_BYTES = 2**25


def _sample_for_binning(train: Sample, seed: int) -> DataFrame:
    """Sample the same rows as MLlib for this seed. DataFrame and Python RDD sampling would select different rows."""
    spark = train.rows.sparkSession
    java_df = train.rows._jdf
    sampling_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
        seed
    ).nextInt()
    sampled_rdd = java_df.javaRDD().sample(
        False, BINNING_SAMPLE_ROWS / train.size, sampling_seed
    )
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, java_df.schema()), spark
    )


def _compute_thresholds(
    nonzero_counts: dict[float, int], expected_rows: float
) -> np.ndarray:
    """Return the midpoints that split a feature's sampled values into approximately equal-frequency bins."""
    n_zeros = expected_rows - sum(nonzero_counts.values())
    values, counts = np.array(
        sorted(
            (
                nonzero_counts | {0.0: n_zeros}
                if round(n_zeros) > 0
                else nonzero_counts
            ).items()
        )
    ).T
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= CELLS:
        return midpoints
    thresholds = []
    cumulative_counts = counts.cumsum()
    target_count = expected_rows / CELLS
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(current_count - target_count) < abs(next_count - target_count):
            thresholds.append(midpoint)
            target_count += expected_rows / CELLS
    return np.array(thresholds)


def _compute_bin_edges(train: Sample, seed: int) -> list[np.ndarray]:
    entries_df = (
        _sample_for_binning(train, seed)
        .select(*sparse_features())
        .select(inline(arrays_zip("positions", "values")))
    )
    counts_by_feature = [{} for _ in range(train.width)]
    for feature, value, count in (
        entries_df.filter(col("values") != 0)
        .groupBy("positions", "values")
        .count()
        .collect()
    ):
        counts_by_feature[feature][value] = count
    # Don't simplify this expression: its rounding error breaks ties between midpoints equally close to the target.
    expected_rows = BINNING_SAMPLE_ROWS / train.size * train.size
    return [
        _compute_thresholds(nonzero_counts, expected_rows)
        for nonzero_counts in counts_by_feature
    ]


@dataclass(frozen=True)
class _Block:
    """A block of binned rows with their labels and current log odds."""

    codes: np.ndarray
    label: np.ndarray
    log_odds: np.ndarray

    def after(self, trees: Sequence[ValuedTree], bins: Bins) -> "_Block":
        return replace(
            self,
            log_odds=sum(
                (bins.predict(tree, self.codes) for tree in trees), self.log_odds
            ),
        )

    def histograms(self, tree: GrowingTree, level: int, bins: Bins) -> np.ndarray:
        """Compute row counts and residual sums for each open node, by feature bundle and bin."""
        residuals = (
            np.rint((self.label - sigmoid(self.log_odds)) / _RESOLUTION) * _RESOLUTION
        )
        # Rows in finalized leaves go to an extra trailing slot, which is dropped from the result.
        node_slots = np.full(len(tree.split), len(tree.open))
        node_slots[tree.open] = np.arange(len(tree.open))
        offsets = (
            bins.n_cells * node_slots.take(bins.descend(tree, self.codes, level))
            if level
            else 0
        )
        bundle_sums = []
        size = (len(tree.open) + 1) * bins.n_cells
        for codes in self.codes.T:
            bin_indices = np.add(codes, offsets, dtype=int)
            bundle_sums.append(
                [
                    np.bincount(bin_indices, minlength=size),
                    np.bincount(bin_indices, residuals, size),
                ]
            )
        return np.reshape(
            bundle_sums, (len(bundle_sums), 2, -1, bins.n_cells)
        ).transpose(2, 1, 0, 3)[:-1]


class _TrainingTable(CachedBlocks):
    def histograms(
        self, pending_trees: Sequence[ValuedTree], tree: GrowingTree, level: int
    ) -> np.ndarray:
        """Aggregate the open nodes' histograms in one pass, after applying ``pending_trees`` to the cached log odds."""
        bins = self._bins

        def compute_histograms(block: _Block) -> np.ndarray:
            settle_worker()
            return block.after(pending_trees, bins).histograms(tree, level, bins)

        partials_rdd = self._blocks.map(compute_histograms)
        result_bytes = (
            16
            * len(tree.open)
            * len(bins.bundles)
            * bins.n_cells
            * partials_rdd.getNumPartitions()
        )
        total = (
            partials_rdd.treeReduce(add)
            if result_bytes > _MAX_COLLECTED_BYTES
            else partials_rdd.reduce(add)
        )
        self._release(but_last=1)
        return total

    def grow(self, pending_trees: Sequence[ValuedTree], max_depth: int) -> GrowingTree:
        """Fit the next tree. The loss is squared error, so the Hessian sum equals the row count."""
        tree = GrowingTree()
        level = 0
        min_split = 2 if max_depth else np.inf
        while len(tree.open):
            for node, (counts, residuals) in zip(
                tree.open, self.histograms(pending_trees, tree, level)
            ):
                histogram = np.array([counts, residuals, counts])
                tree.graft(
                    node,
                    GrowingTree.from_histogram(
                        self._bins, histogram, max_depth - level, min_split
                    ),
                )
            level += 1
        return tree


def _blocks(train: Sample, bins: Bins) -> RDD:
    def pack_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        yield bins.encode_sparse(batch["positions"], batch["values"]), batch[
            LABEL
        ].to_numpy().astype("int8")

    blocks_df = pack_blocks(
        train.rows.select(*sparse_features(), LABEL),
        pack_batch,
        train.tasks(PACKED_ROWS_PER_TASK),
    )
    return blocks_df.rdd.map(lambda row: loads(row.block)).map(
        lambda arrays: _Block(*arrays, np.zeros(len(arrays[0])))
    )


def fit_boosted_trees(
    train: Sample, n_trees: int, max_depth: int, learning_rate: float, seed: int
) -> EnsembleScorer:
    """Fit gradient-boosted trees. The training sample must have more than ``BINNING_SAMPLE_ROWS`` rows."""
    if n_trees < 1 or max_depth < 0 or not 0 < learning_rate <= 1:
        raise ValueError(
            f"cannot boost {n_trees} trees of depth {max_depth} at a rate of {learning_rate}"
        )
    bins = Bins(_compute_bin_edges(train, seed))
    trees = []
    pending_trees = ()
    with closing(
        _TrainingTable(train.rows.sparkSession, _blocks(train, bins), bins)
    ) as table:
        for _ in range(n_trees):
            if len(pending_trees) == _TREES_PER_UPDATE:
                table.add_trees(pending_trees)
                pending_trees = ()
            tree = table.grow(pending_trees, max_depth)
            # MLlib's margin is half the log odds. Its first tree fits 2x the residuals, and later trees fit 4x.
            node_values = (
                (8 * learning_rate if trees else 4) * tree.sums[:, 1] / tree.sums[:, 0]
            )
            trees.append(ValuedTree(tree.split, tree.left, node_values))
            pending_trees += (trees[-1],)
    return EnsembleScorer(
        [edges.tolist() for edges in bins.edges],
        [[array.tolist() for array in t] for t in trees],
    )
