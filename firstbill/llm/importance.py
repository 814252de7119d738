"""Select documents that resemble a target corpus using importance resampling (Xie et al. 2023).

A bag-of-hashed-n-grams model is fitted to each of the target and raw corpora. A document's importance weight is the
ratio of its likelihoods under the two. Adding Gumbel noise to the log weights and taking the top k samples k
documents without replacement, in proportion to their weights.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from firstbill.llm.tables import bounded_sample, row_key, with_running_sums
from firstbill.llm.texts import WordSplitter, combine_hashes, slices
from firstbill.sources.workspace import scratch, ship_package, store

BUCKETS = 10_000
# Weights are normalized to a passage of this many n-grams to avoid length bias.
PASSAGE_NGRAMS = 256

# Split into alphanumeric runs and punctuation runs. Case is preserved because all-caps text is a quality signal.
_split_words = WordSplitter(rb"[0-9A-Za-z\x80-\xFF]", rb"\S", lower=False)
_REPEATED_WORD_HASH = np.uint64(0)


def _hash_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of every unigram and bigram.

    A word that repeats the previous one gets a sentinel hash, so all consecutive repeats share the same n-grams.
    """
    words = _split_words(texts)
    hashes = words.hashes()
    text_indices = np.repeat(np.arange(len(texts)), words.counts)
    same_text = text_indices[1:] == text_indices[:-1]
    hashes[1:][same_text & (hashes[1:] == hashes[:-1])] = _REPEATED_WORD_HASH
    ngram_hashes = np.concatenate(
        [hashes, combine_hashes(hashes[:-1], hashes[1:])[same_text]]
    )
    return ((ngram_hashes >> 32) * buckets >> 32).view(np.int64), np.concatenate(
        [text_indices, text_indices[1:][same_text]]
    )


def count_ngrams(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Count n-grams per hash bucket across all texts. Each task pre-aggregates to one count per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for texts in (
            batch["text"][row_slice]
            for batch in batches
            for row_slice in slices(batch["text"])
        ):
            counts += np.bincount(_hash_ngrams(texts, buckets)[0], minlength=buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    ship_package(docs.sparkSession)
    partial_counts = docs.select(col("text").cast("string")).mapInArrow(
        count_partition, "bucket long, n long"
    )
    totals = np.zeros(buckets, np.int64)
    for bucket, count in partial_counts.groupBy("bucket").sum("n").collect():
        totals[bucket] = count
    return totals


@dataclass(frozen=True)
class ImportanceModel:
    """The log ratio of target probability to raw corpus probability for each hash bucket."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls, raw: DataFrame, target: DataFrame, buckets: int = BUCKETS
    ) -> "ImportanceModel":
        """Fit on both full corpora. The target is smoothed toward the raw model, so an empty one gives uniform weights."""
        raw_counts = count_ngrams(raw, buckets)
        target_counts = count_ngrams(target, buckets)
        raw_probs = (raw_counts + 1) / (raw_counts.sum() + buckets)
        target_probs = (target_counts + buckets * raw_probs) / (
            target_counts.sum() + buckets
        )
        return cls(np.log(target_probs / raw_probs))

    def log_weight(self, text: Column) -> Column:
        """Return the log importance weight over all n-grams of the text, or null if it has none."""
        log_ratios = self.log_ratios

        def score_texts(texts: pa.Array) -> pa.Array:
            buckets, text_indices = _hash_ngrams(texts, len(log_ratios))
            counts = np.bincount(text_indices, minlength=len(texts))
            sums = np.bincount(text_indices, log_ratios[buckets], len(texts))
            return pa.array(
                PASSAGE_NGRAMS * sums / np.maximum(counts, 1), mask=counts == 0
            )

        @arrow_udf("double")
        def compute_log_weight(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [score_texts(texts[row_slice]) for row_slice in slices(texts)]
            )

        return compute_log_weight(text.cast("string"))


def select_target_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int = 50_000
) -> DataFrame:
    """Return the documents whose non-null ``quality`` labels are all 1, sampled down to at most ``max_documents`` ids."""
    positive_ids = (
        labels.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("worst"))
        .filter("worst = 1")
    )
    return docs.join(
        broadcast(
            bounded_sample(positive_ids.select("doc_id"), max_documents, "doc_id")
        ),
        "doc_id",
        "semi",
    )


def _gumbel_noise(key: Column, seed: int) -> Column:
    uniform = (shiftrightunsigned(xxhash64(lit(seed), key), 12) + 0.5) / 2**52
    return -log(-log(uniform))


def _find_kth_largest(scores: DataFrame, k: int) -> float | None:
    with scratch(scores.sparkSession) as materialize:
        counts = scores.dropna(subset="draw").groupBy("draw").count()
        ranked = with_running_sums(
            counts, [desc("draw")], {"rank": col("count")}, keep=materialize
        )
        return (
            ranked.filter(col("rank") - col("count") < k).agg(F.min("draw")).first()[0]
        )


@dataclass(frozen=True)
class Selection:
    """The result of resampling ``docs``. A row is selected if its ``draw`` score is at least ``threshold``."""

    docs: DataFrame
    model: ImportanceModel
    seed: int
    drawn: DataFrame
    threshold: float | None

    def _reaches(self, score: Column) -> Column:
        return coalesce(score >= lit(self.threshold).cast("double"), lit(False))

    def report(self) -> DataFrame:
        """Return ``doc_id``, ``log_weight``, ``draw`` (log weight plus noise) and a ``kept`` flag for each input row."""
        return self.drawn.select(
            "row.doc_id", "log_weight", "draw", self._reaches(col("draw")).alias("kept")
        )

    def documents(self) -> DataFrame:
        """Return the selected rows, unchanged. Scores are recomputed rather than joined, so text is never shuffled."""
        return self.docs.filter(
            self._reaches(
                self.model.log_weight(col("text")) + _gumbel_noise(row_key(), self.seed)
            )
        )


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    k: int | None = None,
    tolerance: float = 0.25,
    seed: int = 0,
) -> Selection:
    """Sample ``k`` documents using Gumbel top-k, or all of them if there are fewer.

    By default, k is the number of documents whose log-likelihood under the target model is at most ``tolerance`` nats
    per n-gram below that under the raw model. The sample then shrinks as the share of low-quality documents grows,
    and a clean corpus is left intact.

    The noise is a hash of seed, id and text, so results are deterministic and null ids are safe. Duplicate rows count
    separately, and all rows tied with the k-th are kept. Null and blank texts have no weight and are never sampled;
    long texts are not truncated. Other columns are passed through, and empty input gives an empty selection.
    """
    ship_package(docs.sparkSession)
    log_weights = store(
        docs.select(
            row_key().alias("row"), model.log_weight(col("text")).alias("log_weight")
        )
    )
    scores = log_weights.withColumn(
        "draw", col("log_weight") + _gumbel_noise(col("row"), seed)
    )
    if k is None:
        k = scores.filter(col("log_weight") >= -tolerance * PASSAGE_NGRAMS).count()
    return Selection(docs, model, seed, scores, _find_kth_largest(scores, k))
