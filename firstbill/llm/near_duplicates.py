"""Near-duplicate detection with MinHash.

1. Sketch every text in a single scan, keeping one representative per distinct shingle set.
2. Compare signatures that share an LSH bucket, and cluster the matches into candidate groups.
3. Recompute shingles for the candidates only, and verify their links with exact Jaccard similarity.
4. Compute the connected components of the verified links.

Neither comparison emits all pairs in a bucket or candidate group; see ``group_links``. See ``minhash`` for the
definitions of words and shingle sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnull,
    lit,
    struct,
    xxhash64,
)

from firstbill.llm.components import connected_components
from firstbill.llm.group_links import BLOCK_ROWS, find_spanning_links
from firstbill.llm.minhash import Jaccard, MinHash, build_shingle_sets
from firstbill.llm.tables import broadcast_if_small, row_key
from firstbill.llm.texts import slices
from firstbill.sources.workspace import Materializer, scratch, ship_package, store


def _minhash_sketch(shingle_words: int, minhash: MinHash) -> Column:
    def sketch_slice(texts: pa.Array) -> pa.Array:
        shingle_sets = build_shingle_sets(texts, shingle_words)
        signatures = np.stack(
            [minhash.signature(shingles) for shingles in shingle_sets]
        )
        bands = minhash.bands(signatures)
        columns = {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "fingerprint": [
                xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
            ],
            "signature": [
                signature.tobytes() for signature in signatures.astype(np.uint8)
            ],
            "bands": pa.ListArray.from_arrays(
                np.arange(0, bands.size + 1, bands.shape[1]), bands.ravel()
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    @arrow_udf(
        "n_shingles long, fingerprint binary, signature binary, bands array<long>"
    )
    def sketch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([sketch_slice(texts[chunk]) for chunk in slices(texts)])

    return sketch("text")


def _with_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Replace ``text`` with a ``features`` column holding its full shingle set."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk] for batch in batches for chunk in slices(batch["text"])
        ):
            shingle_sets = [
                shingles.tobytes()
                for shingles in build_shingle_sets(rows["text"], shingle_words)
            ]
            yield rows.drop_columns("text").append_column(
                "features", pa.array(shingle_sets, pa.binary())
            )

    return texts.mapInArrow(
        shingle_batches,
        texts.drop("text").withColumn("features", lit(None).cast("binary")).schema,
    )


def _find_bucket_members(sketches: DataFrame, materialize: Materializer) -> DataFrame:
    """Return the ``group`` (bucket), ``id`` and bucket ``size`` for each member of a non-singleton LSH bucket."""
    banded = sketches.select(col("doc_id").alias("id"), explode("bands").alias("group"))
    shared_buckets = materialize(
        banded.groupBy("group").agg(count("*").alias("size")).filter("size > 1")
    )
    return banded.join(broadcast_if_small(shared_buckets), "group")


def _find_candidate_groups(
    sketches: DataFrame, minhash: MinHash, block_rows: int, materialize: Materializer
) -> DataFrame:
    """Return the ``row``, ``id``, ``centrality`` and candidate ``group`` of each text with a signature match."""
    with scratch(sketches.sparkSession) as materialize_temp:
        # The text with the most band collisions is the most likely to match all the others.
        by_doc = _find_bucket_members(sketches, materialize_temp).groupBy("id")
        buckets = by_doc.agg(
            collect_set("group").alias("groups"), F.sum("size").alias("centrality")
        )
        signatures = sketches.select(
            col("doc_id").alias("id"), "row", col("signature").alias("features")
        )
        candidates = materialize_temp(signatures.join(buckets, "id"))
        members = candidates.select(
            explode("groups").alias("group"), "id", "centrality", "features"
        )
        components = connected_components(
            find_spanning_links(
                members, minhash.signature_test(), materialize_temp, block_rows
            ),
            materialize_temp,
        )
        roots = components.select(
            col("component").alias("node"), "component"
        ).distinct()
        candidate_groups = broadcast_if_small(
            materialize_temp(components.unionByName(roots).toDF("id", "group"))
        )
        return materialize(
            candidates.select("row", "id", "centrality").join(candidate_groups, "id")
        )


@dataclass(frozen=True)
class Duplicates:
    """Shingle counts for every row of ``docs``, and component assignments for all but each component's smallest ID."""

    docs: DataFrame
    sizes: DataFrame
    components: DataFrame

    def report(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and the ``kept`` flag for each input row."""
        joined = self.sizes.join(
            broadcast_if_small(self.components), col("doc_id") == col("node"), "left"
        )
        component_id = coalesce("component", "doc_id").alias("component_id")
        return joined.select(
            "doc_id", "n_shingles", component_id, isnull("component").alias("kept")
        )

    def documents(self) -> DataFrame:
        """Return the unmodified rows with the smallest ID in each component, deduplicated by ID and text."""
        rows = self.docs.select(
            struct(col("doc_id").cast("long").alias("doc_id")).alias("id"), struct("*")
        )
        canonical = rows.toDF("id", "columns").join(
            broadcast_if_small(self.components), col("id.doc_id") == col("node"), "anti"
        )
        duplicate_ids = broadcast_if_small(
            store(
                self.sizes.groupBy(struct("doc_id").alias("id"))
                .count()
                .filter("count > 1")
            )
        )
        if not duplicate_ids.isEmpty():
            duplicates = canonical.join(duplicate_ids, "id", "semi").withColumn(
                "content", xxhash64("columns.text")
            )
            canonical = canonical.join(duplicate_ids, "id", "anti").union(
                duplicates.dropDuplicates(["id", "content"]).drop("content")
            )
        return canonical.select("columns.*")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    num_hashes: int = 128,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> Duplicates:
    """Cluster documents by linking pairs whose shingle sets have at least ``percent`` percent Jaccard similarity.

    Every link is verified on the full shingle sets. The false negative rate is about one in a million at the
    threshold, and much lower for more similar pairs. Each component is identified by its smallest ``doc_id``.

    Rows with no words, null text or a null ID are retained and never linked. Texts are never truncated. Rows with the
    same ID belong to the same component, regardless of which of their texts is linked. Other columns pass through,
    and empty input gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    minhash = MinHash(percent / 100, num_hashes, seed)
    texts = docs.select(
        col("doc_id").cast("long"), col("text").cast("string")
    ).withColumn("row", row_key())
    with scratch(spark) as materialize:
        sketched = texts.select(
            "doc_id", "row", _minhash_sketch(shingle_words, minhash).alias("sketch")
        )
        sketches = materialize(sketched.select("doc_id", "row", "sketch.*"))
        valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        fingerprints = valid_sketches.groupBy("fingerprint").agg(
            F.min("row").alias("first"), count("*").alias("n")
        )
        duplicate_fingerprints = materialize(fingerprints.filter("n > 1").drop("n"))
        flagged = valid_sketches.join(
            broadcast_if_small(duplicate_fingerprints), "fingerprint", "left"
        )
        representatives = flagged.filter("row = first").dropDuplicates(["fingerprint"])
        unique_sketches = flagged.filter("first IS NULL").unionByName(
            materialize(representatives)
        )

        candidate_groups = broadcast_if_small(
            _find_candidate_groups(unique_sketches, minhash, block_rows, materialize)
        )
        members = materialize(
            _with_shingle_sets(
                texts.select("row", "text").join(candidate_groups, "row").drop("row"),
                shingle_words,
            )
        )
        links = find_spanning_links(members, Jaccard(percent), materialize, block_rows)
        components = connected_components(
            links.union(flagged.select("doc_id", "first.doc_id"))
        )
        return Duplicates(
            docs, store(sketches.select("doc_id", "n_shingles")), components
        )
