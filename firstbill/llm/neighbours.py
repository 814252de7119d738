"""Approximate nearest neighbours by cosine similarity: multi-index hashing per shard, then exact reranking.

Searching does not shuffle the indexed rows. Each task builds binary codes and substring tables for its shard, reads
the queries in blocks from the shared directory, and emits at most k rows per query, however many vectors are similar.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    exists,
    forall,
    isnotnull,
    least,
    lit,
    mode,
    row_number,
    size,
)

from firstbill.llm.binary_codes import Coder, MultiIndexHashTables
from firstbill.llm.tables import bounded_sample, broadcast_if_small
from firstbill.llm.task_files import QuerySet
from firstbill.sources.tables import create_literal_table
from firstbill.sources.workspace import scratch, ship_package, store

# Hamming radii as fractions of the code length, tried in order until a query is resolved.
RADIUS_STEPS = (0.125, 0.25, 0.375, 0.5, 1.0)
_LOWEST_COSINE = -1.0
_FLOAT32_EPSILON = float(np.finfo(np.float32).eps)


def _to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(-1, width)


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = col("embedding")
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    is_valid = isnotnull("vec_id") & is_finite & exists(vector, lambda x: x != 0)
    return embeddings.filter(is_valid).select(col("vec_id").cast("long"), vector)


def _select_top_k_candidates(
    rows: np.ndarray,
    unit_vectors: np.ndarray,
    query: np.ndarray,
    k: int,
    min_score: float,
) -> np.ndarray:
    """Return the rows that could rank in the top ``k`` and reach ``min_score``, using float32 cosine similarity.

    The tolerance is twice the maximum rounding error, so no row that exact scoring would select is dropped.
    """
    approx_scores = unit_vectors.take(rows, axis=0) @ (
        query / np.linalg.norm(query)
    ).astype(np.float32)
    threshold = (
        max(min_score, np.partition(approx_scores, -k)[-k])
        if len(rows) > k
        else min_score
    )
    return rows[approx_scores >= threshold - (len(query) + 4) * _FLOAT32_EPSILON]


def _search_shard(
    shard: pa.RecordBatch, queries: QuerySet, coder: Coder, k: int
) -> Iterator[pa.RecordBatch]:
    dimensions = len(coder.projection)
    num_words = coder.bits // 64
    ids = shard["vec_id"].to_numpy()
    vectors = _to_matrix(shard["embedding"], dimensions)
    norms = np.linalg.norm(vectors.astype(float), axis=1)
    tables = MultiIndexHashTables(coder.encode(vectors))
    unit_vectors = np.divide(
        vectors, norms[:, None], out=np.empty(vectors.shape, np.float32)
    )
    for block in queries.blocks():
        query_vectors = _to_matrix(block["embedding"], dimensions)
        codes = _to_matrix(block["code"], num_words).view(np.uint64)
        candidates = tables.within_each(codes, block["radius"].to_numpy())
        query_ids = block["vec_id"].to_pylist()
        min_scores = block["floor"].to_pylist()
        results = []
        for query_id, query, min_score, rows in zip(
            query_ids, query_vectors.astype(float), min_scores, candidates
        ):
            if len(rows):
                rows = _select_top_k_candidates(
                    rows[ids[rows] != query_id], unit_vectors, query, k, min_score
                )
            if not len(rows):
                continue
            # Unlike a matrix product, this sums every row in the same order, so identical vectors tie exactly.
            scores = (vectors[rows] * query).sum(axis=1) / (
                norms[rows] * np.linalg.norm(query)
            )
            top_k = np.lexsort((ids[rows], -scores))[:k]
            results.append(
                (np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k])
            )
        if results:
            yield pa.record_batch(
                list(map(np.concatenate, zip(*results))),
                names=["query_id", "vec_id", "score"],
            )


@dataclass(frozen=True)
class HashIndex:
    """An index of materialized ``rows`` (``vec_id``, ``embedding``) and the coder fitted on them.

    Encoding a shard is much cheaper than reading it, so the rows are not rewritten to store their codes.
    """

    coder: Coder
    rows: DataFrame

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        bits: int = 256,
        sample_rows: int = 5_000,
        seed: int = 0,
    ) -> "HashIndex":
        """Fit the coder on at most ``sample_rows`` rows, and index all valid rows.

        A row is dropped if its ID is null, or if its vector is null, all zeros, not of the most common dimension, or
        has a null or non-finite component. For duplicate IDs, the smallest vector is kept. Other columns are ignored.
        """
        ship_package(embeddings.sparkSession)
        valid_embeddings = _filter_valid_embeddings(embeddings)
        dimensions = (
            valid_embeddings.agg(mode(size("embedding"), deterministic=True)).first()[0]
            or 1
        )
        vectors = store(_deduplicate_embeddings(valid_embeddings, dimensions))
        sample = (
            bounded_sample(vectors, sample_rows, "vec_id")
            .toArrow()["embedding"]
            .combine_chunks()
        )
        return cls(
            Coder.fit(_to_matrix(sample, dimensions).astype(float), bits, seed), vectors
        )

    def search(self, queries: DataFrame, k: int = 5) -> DataFrame:
        """Return each query's ``k`` nearest neighbours as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        A query retrieves every code within its radius, excluding self-matches. It is resolved once the radius covers
        all vectors likely to outscore its k-th result, so queries with close neighbours stop early and results do not
        depend on partitioning. A larger radius includes the earlier results, so the current k-th score is a lower
        bound for later rounds.

        The score is the exact cosine similarity in double precision, with ties broken by the smaller ID. A query
        returns fewer than ``k`` rows only if the index has no more. Queries use the same schema and validation rules
        as the indexed table.
        """
        spark = queries.sparkSession
        bits = self.coder.bits
        encoded = _deduplicate_embeddings(
            _filter_valid_embeddings(queries), len(self.coder.projection)
        ).withColumn("code", _binary_code(self.coder))
        default_bounds = {"needed": bits, "floor": _LOWEST_COSINE}
        initial_queries = encoded.withColumns(
            {name: lit(value) for name, value in default_bounds.items()}
        )
        first_radius, *later_radii = (int(fraction * bits) for fraction in RADIUS_STEPS)
        results = create_literal_table(
            spark, [], "query_id long, rank int, vec_id long, score double"
        )
        with scratch(spark) as materialize:
            pending = materialize(_expand_search_radius(initial_queries, first_radius))
            for next_radius in (*later_radii, bits):
                if pending.isEmpty():
                    break
                neighbours = materialize(self._nearest_within_radius(pending, k))
                bounds = neighbours.filter(col("rank") == k).select(
                    col("query_id").alias("vec_id"),
                    _required_radius(self.coder),
                    col("score").alias("floor"),
                )
                updated = (
                    pending.drop(*default_bounds)
                    .join(broadcast_if_small(materialize(bounds)), "vec_id", "left")
                    .fillna(default_bounds)
                )
                pending = materialize(
                    _expand_search_radius(
                        updated.filter(col("needed") > col("radius")), next_radius
                    )
                )
                pending_ids = broadcast_if_small(pending).select(
                    col("vec_id").alias("query_id")
                )
                results = results.unionByName(
                    neighbours.join(pending_ids, "query_id", "anti")
                )
            return store(results)

    def _nearest_within_radius(self, stored_queries: DataFrame, k: int) -> DataFrame:
        queries = QuerySet.of(stored_queries)
        coder = self.coder

        def search(shards: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in shards:
                yield from _search_shard(shard, queries, coder, k)

        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        shard_results = self.rows.mapInArrow(
            search, "query_id long, vec_id long, score double"
        )
        return shard_results.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= k
        )


def _expand_search_radius(queries: DataFrame, max_radius: int) -> DataFrame:
    """Set each query's next search radius, and coalesce because every task reads all query partitions."""
    num_partitions = queries.sparkSession.sparkContext.defaultParallelism
    return queries.withColumn("radius", least("needed", lit(max_radius))).coalesce(
        num_partitions
    )


def _deduplicate_embeddings(embeddings: DataFrame, dimensions: int) -> DataFrame:
    return (
        embeddings.filter(size("embedding") == dimensions)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _binary_code(coder: Coder) -> Column:
    @arrow_udf("array<long>")
    def encode_vectors(vectors: pa.Array) -> pa.Array:
        words = coder.encode(_to_matrix(vectors, len(coder.projection))).view(np.int64)
        return pa.ListArray.from_arrays(
            np.arange(0, words.size + 1, words.shape[1]), words.ravel()
        )

    return encode_vectors("embedding")


def _required_radius(coder: Coder) -> Column:
    @arrow_udf("int")
    def compute_radius(scores: pa.Array) -> pa.Array:
        return pa.array(coder.radius(scores.to_numpy()))

    return compute_radius("score").alias("needed")
