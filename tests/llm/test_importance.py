from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, when

from firstbill.llm import importance, jobs
from firstbill.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, preserves_extra_columns, generate_text, table

CLEAN_DOCS = [
    (doc_id, generate_text(300, doc_id, vocabulary=50)) for doc_id in range(60)
] + [(60, generate_text(50_000, 1, vocabulary=50))]
# Synthetic low-quality documents.
LOW_QUALITY_DOCS = [
    (100 + seed, generate_text(300, seed, vocabulary=50).upper().replace(" ", "!! "))
    for seed in range(10)
]
EDGE_CASE_DOCS = [
    (None, CLEAN_DOCS[0][1]),
    CLEAN_DOCS[1],
    (2, LOW_QUALITY_DOCS[0][1]),
    (200, None),
    (201, ""),
    (202, " \n"),
]


@pytest.fixture(scope="module")
def model(spark):
    return importance.ImportanceModel.fit(
        documents(spark, CLEAN_DOCS + LOW_QUALITY_DOCS),
        documents(spark, CLEAN_DOCS[:30]),
    )


def test_counts_unigrams_and_bigrams_within_document_boundaries(spark):
    counts = importance.count_ngrams(
        documents(spark, [(1, "a b, a b"), (2, "b"), (3, None)]), buckets=2**20
    )
    expected_counts = Counter(
        ["a", "b", ",", "a", "b", "b", "a b", "b ,", ", a", "a b"]
    )
    assert sorted(counts[counts > 0]) == sorted(expected_counts.values())


def test_drops_low_quality_documents_and_scores_rows_independently(spark, model):
    selection = importance.resample(
        documents(spark, CLEAN_DOCS + LOW_QUALITY_DOCS + EDGE_CASE_DOCS), model
    )
    assert_same_rows(
        selection.documents().select("doc_id", "text"), CLEAN_DOCS + EDGE_CASE_DOCS[:2]
    )
    assert preserves_extra_columns(selection.documents())
    assert (
        selection.report()
        .filter("doc_id >= 200 AND log_weight IS NULL AND NOT kept")
        .count()
        == 3
    )


@pytest.mark.parametrize("k", [0, 17, 500])
def test_keeps_top_k_documents_by_sampling_score(spark, model, k):
    rows = (
        importance.resample(documents(spark, CLEAN_DOCS + LOW_QUALITY_DOCS), model, k)
        .report()
        .collect()
    )
    assert {row.doc_id for row in rows if row.kept} == {
        row.doc_id for row in sorted(rows, key=lambda r: -r.draw)[:k]
    }


def test_samples_documents_in_proportion_to_weights(spark):
    ngram_counts = importance.count_ngrams(documents(spark, [(1, "likely")]))
    model = importance.ImportanceModel(
        ngram_counts * np.log(3) / importance.PASSAGE_NGRAMS
    )
    text_col = when(col("id") % 2 == 0, "likely").otherwise("plain")
    docs_df = spark.range(60_000).select(
        col("id").alias("doc_id"), text_col.alias("text")
    )
    sample_counts = dict(
        importance.resample(docs_df, model, k=1200)
        .documents()
        .groupBy("text")
        .count()
        .collect()
    )
    assert sample_counts["likely"] + sample_counts["plain"] == 1200 and sample_counts[
        "likely"
    ] == pytest.approx(900, abs=50)


def test_predicts_held_out_labels(spark, medium_data):
    docs_df, labels_df = (
        read_table(spark, medium_data, name) for name in ("documents", "labels")
    )
    report_df = jobs.select_by_quality(
        docs_df, labels_df.filter("doc_id % 3 > 0")
    ).report()
    held_out_by_quality = report_df.join(
        labels_df.filter("doc_id % 3 = 0"), "doc_id"
    ).groupBy("quality")
    keep_rates = dict(held_out_by_quality.agg(avg(col("kept").cast("int"))).collect())
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.1


def test_target_is_bounded_sample_of_high_quality_documents(spark):
    rows = [
        (0, 1),
        (0, 1),
        (1, 1),
        (1, 0),
        (2, None),
        (None, 1),
        *((doc_id, 1) for doc_id in range(10, 30)),
    ]
    docs_df = documents(spark, CLEAN_DOCS)
    labels_df = table(spark, "doc_id long, quality int", rows)
    assert {
        row.doc_id
        for row in importance.select_target_documents(docs_df, labels_df).collect()
    } == {0, *range(10, 30)}
    assert (
        importance.select_target_documents(docs_df, labels_df, max_documents=5).count()
        == 5
    )


def test_empty_labels_keep_all_documents_and_empty_corpus_returns_no_rows(spark):
    labels_df = table(spark, "doc_id long, quality int", [])
    assert jobs.select_by_quality(
        documents(spark, CLEAN_DOCS + LOW_QUALITY_DOCS), labels_df
    ).documents().count() == len(CLEAN_DOCS + LOW_QUALITY_DOCS)
    assert (
        jobs.select_by_quality(documents(spark, []), labels_df).report().collect() == []
    )
