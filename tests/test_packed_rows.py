"""Tests for lossless packing of rows into the blocks read by the solvers."""

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id
from firstbill.models.passes import PackedMatrix, pack_blocks, unpack_blocks
from tests.samples import sample


@pytest.mark.parametrize(
    ("shape", "filled"),
    [((0, 3), 1), ((4, 0), 1), ((5, 5), 0), ((400, 300), 1), ((9, 9000), 1e-4)],
)
def test_packed_matrix_round_trip_is_lossless(shape, filled):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=shape) * (rng.random(shape) < filled)
    assert np.array_equal(PackedMatrix.of(matrix).dense(), matrix)


def test_blocks_are_distributed_evenly_across_partitions(spark, configure):
    configure({"execution.arrow.maxRecordsPerBatch": "10"})
    blocks_df = pack_blocks(
        spark.range(120, numPartitions=3),
        lambda batch: [tuple(batch["id"].to_pylist())],
        tasks=4,
    )
    assert [
        n for _, n in blocks_df.groupBy(spark_partition_id()).count().collect()
    ] == [3] * 4
    keys = [
        key
        for batch in blocks_df.toArrow().to_batches()
        for block in unpack_blocks(batch)
        for key in block
    ]
    assert sorted(keys) == list(range(120))
