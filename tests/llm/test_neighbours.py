from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from firstbill.llm import binary_codes, jobs, neighbours
from firstbill.llm.binary_codes import Coder, MultiIndexHashTables, hamming
from firstbill.llm.neighbours import HashIndex
from firstbill.sources import workspace
from tests.comparison import assert_same_rows
from tests.llm.corpus import table

SCHEMA = "vec_id long, embedding array<float>"


def search_all(spark, rows, k=5, partitions=3):
    embeddings_df = table(spark, SCHEMA, rows, partitions)
    return sorted(HashIndex.build(embeddings_df).search(embeddings_df, k).collect())


def compute_recall(results, vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query_id, _, vec_id, score in results:
        similarities = unit_vectors @ unit_vectors[query_id]
        assert vec_id != query_id and score == pytest.approx(
            similarities[vec_id], abs=1e-12
        )
        hits += similarities[vec_id] >= np.sort(np.delete(similarities, query_id))[-5]
    return hits / len(results)


@pytest.mark.parametrize("count, words", [(1, 1), (300, 1), (5000, 4)])
def test_probing_returns_exactly_the_codes_within_radius(count, words):
    rng = np.random.default_rng(count)
    codes = np.packbits(
        rng.random((count, 64 * words)) < rng.random((count, 1)), axis=1
    ).view(np.uint64)
    tables = MultiIndexHashTables(codes)
    for radius in (0, 1, 7, 20, 21, 22, 43, 64 * words):
        for code in codes[:20]:
            assert (
                tables.within(code, radius).tolist()
                == np.flatnonzero(hamming(codes, code) <= radius).tolist()
            )


@pytest.mark.parametrize(
    "count, words", [(1, 1), (300, 1), (5000, 4), (70_000, 1), (200, 8)]
)
def test_batch_search_returns_codes_within_per_query_radius(count, words):
    rng = np.random.default_rng(count)
    codes = np.packbits(
        rng.random((count, 64 * words)) < rng.random((count, 1)), axis=1
    ).view(np.uint64)
    codes[::5] = codes[0]
    tables = MultiIndexHashTables(codes)
    queries = codes[rng.integers(count, size=150)]
    for max_radius in (0, 5, 64 * words):
        radii = rng.integers(max_radius + 1, size=len(queries))
        for rows, code, radius in zip(
            tables.within_each(queries, radii), queries, radii, strict=True
        ):
            assert np.array_equal(rows, np.flatnonzero(hamming(codes, code) <= radius))


def test_large_radius_queries_find_same_candidates_without_enumerating_buckets(
    monkeypatch,
):
    codes = np.random.default_rng(0).integers(2**64, size=(5000, 4), dtype=np.uint64)
    tables = MultiIndexHashTables(codes)
    queries = codes[:10]
    ranges_spy = Mock(wraps=binary_codes.ranges)
    hamming_spy = Mock(wraps=hamming)
    monkeypatch.setattr(binary_codes, "ranges", ranges_spy)
    monkeypatch.setattr(binary_codes, "hamming", hamming_spy)

    list(tables.within_each(queries, np.full(len(queries), 80)))
    assert not ranges_spy.called
    for code, batch_call in zip(queries, list(hamming_spy.call_args_list), strict=True):
        tables.within(code, 80)
        candidates = batch_call.args[0]
        assert np.array_equal(candidates, hamming_spy.call_args.args[0]) and len(
            candidates
        ) < len(codes)


def search_shard(vectors, k, floor):
    """Return the neighbour IDs of a single shard's first vector, using a radius that covers every code."""
    coder = Coder.fit(vectors.astype(float), 64, seed=0)
    codes = coder.encode(vectors).view(np.int64)
    shard = pa.record_batch(
        {
            "vec_id": np.arange(len(vectors)),
            "embedding": list(vectors),
            "code": list(codes),
        }
    )
    query = (
        shard.slice(0, 1).append_column("radius", [64]).append_column("floor", [floor])
    )
    result_batches = neighbours._search_shard(
        shard, Mock(blocks=lambda: [query]), coder, k
    )
    return [
        vec_id for batch in result_batches for vec_id in batch["vec_id"].to_pylist()
    ]


def rank_neighbours_of_first(vectors):
    vectors_f64 = vectors.astype(float)
    similarities = (vectors_f64 * vectors_f64[0]).sum(axis=1) / (
        np.linalg.norm(vectors_f64, axis=1) * np.linalg.norm(vectors_f64[0])
    )
    ranked_ids = 1 + np.argsort(-similarities[1:], kind="stable")
    return ranked_ids.tolist(), similarities[ranked_ids]


def test_shard_search_prunes_candidates_before_ranking(monkeypatch):
    vectors = np.random.default_rng(2).normal(size=(500, 16)).astype("float32")
    ranked_ids, similarities = rank_neighbours_of_first(vectors)
    monkeypatch.setattr(np, "lexsort", lexsort_spy := Mock(wraps=np.lexsort))
    assert search_shard(vectors, 5, floor=-1.0) == ranked_ids[:5]
    assert len(lexsort_spy.call_args.args[0][0]) == 5
    assert search_shard(vectors, 5, floor=similarities[1]) == ranked_ids[:2]
    assert search_shard(vectors, 5, floor=1.0) == []


@pytest.mark.parametrize("scale", [1e-38, 1.0, 1e37])
def test_ranking_is_exact_for_differences_below_float32_precision(scale):
    rng = np.random.default_rng(3)
    vectors = (
        scale * (rng.normal(size=200) + 1e-4 * rng.normal(size=(300, 200)))
    ).astype("float32")
    ranked_ids, similarities = rank_neighbours_of_first(vectors)
    assert (
        search_shard(vectors, 5, floor=-1.0)
        == search_shard(vectors, 5, floor=similarities[4])
        == ranked_ids[:5]
    )


def test_learned_rotation_quantizes_better_than_random_rotation():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(8, 64))[rng.integers(8, size=1000)] + 0.3 * rng.normal(
        size=(1000, 64)
    )
    projection = Coder.fit(points, 64, seed=0).projection
    assert np.allclose(projection.T @ projection, np.eye(64))
    random_rotation, _ = np.linalg.qr(rng.normal(size=(64, 64)))
    assert (
        np.abs(points @ projection).sum() > 1.1 * np.abs(points @ random_rotation).sum()
    )


def test_recall_on_sample_data(spark, large_data):
    vectors = (
        pq.read_table(f"{large_data}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    results = jobs.nearest_neighbours(spark, large_data).collect()
    assert sorted(row[:2] for row in results) == [
        (query_id, rank) for query_id in range(0, 2000, 50) for rank in range(1, 6)
    ]
    assert compute_recall(results, np.array(vectors)) >= 0.95


def test_recall_on_dense_high_dimensional_clusters_is_independent_of_partitioning(
    spark,
):
    rng = np.random.default_rng(1)
    vectors = (
        3 + rng.normal(size=(4, 300))[np.arange(400) % 4] + rng.normal(size=(400, 300))
    ).astype("float32")
    rows = list(enumerate(vectors.tolist()))
    results = search_all(spark, rows)
    assert compute_recall(results, vectors.astype(float)) >= 0.95
    assert results == search_all(spark, rows[::-1], partitions=1)


def test_breaks_ties_by_smallest_id(spark):
    results = search_all(
        spark, [(vec_id, [0.1, 0.7, -0.3]) for vec_id in range(200)], k=2
    )
    assert [row.vec_id for row in results] == [1, 2, 0, 2] + [0, 1] * 198


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0, 0.0]),
        (3, [0.0, 5.0]),
        (None, [1.0, 1.0]),
    ]
    expected = [
        (1, 1, 3, 0.0),
        (1, 2, 2, -1.0),
        (2, 1, 3, 0.0),
        (2, 2, 1, -1.0),
        (3, 1, 1, 0.0),
        (3, 2, 2, 0.0),
    ]
    assert_same_rows(
        search_all(spark, rows + list(enumerate(invalid_embeddings, 10))), expected
    )


def test_vectors_are_written_once_and_queries_once_per_radius(spark, monkeypatch):
    monkeypatch.setattr(
        workspace, "_write_and_read", write_spy := Mock(wraps=workspace._write_and_read)
    )
    duplicate_vectors = [
        (vec_id, [1.0, float(vec_id % 2)]) for vec_id in (0, 0, 1, 2, 3)
    ]
    embeddings_df = table(
        spark, SCHEMA, [*duplicate_vectors, (4, None), (None, [1.0, 0.0])]
    )
    index = HashIndex.build(embeddings_df)
    assert write_spy.call_count == 1

    assert [
        row.vec_id for row in sorted(index.search(embeddings_df, k=1).collect())
    ] == [2, 3, 0, 1]
    # All queries resolve at the first radius: they are written for that pass, and none remain for the second.
    assert (
        sum(
            "embedding" in call.args[0].columns for call in write_spy.call_args_list[1:]
        )
        == 2
    )


@pytest.mark.parametrize("count", [0, 1, 2500])
def test_codes_encode_projection_signs(count):
    rng = np.random.default_rng(count)
    vectors = rng.normal(size=(count, 8))
    coder = Coder(rng.normal(size=(8, 128)))
    assert np.array_equal(
        np.unpackbits(coder.encode(vectors).view(np.uint8), axis=1),
        vectors @ coder.projection > 0,
    )


def test_empty_input_returns_no_rows(spark):
    assert search_all(spark, []) == []
