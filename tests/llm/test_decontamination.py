import hashlib
import re

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from firstbill.llm import decontamination, jobs
from firstbill.llm.suffix_array import sort_suffixes
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, preserves_extra_columns, generate_text, table

LONG_TEXT = generate_text(25, 1)
BENCHMARK_ITEMS = [
    *[(10, LONG_TEXT), (9, "Über, SHORT item!"), (9, "Über, SHORT item!")],
    *[(3, " ... "), (4, None), (None, "nameless one"), (5, "la " * 12)],
    *(
        (100 + seed, generate_text(seed, seed, vocabulary=2))
        for seed in (7, 9, 11, 14, 30)
    ),
]
DOCS = [
    *[
        (1, f"before {LONG_TEXT.upper()} after"),
        (2, " ".join(LONG_TEXT.split()[:9])),
        (3, " ".join(LONG_TEXT.split()[9:19])),
    ],
    *[
        (4, "Über short_item"),
        (4, "über short item"),
        (None, "a nameless one"),
        (6, None),
        (7, ""),
    ],
    *[
        (8, "la " * 5000),
        (8, "la " * 5000),
        (9, generate_text(30_000, 2) + " " + LONG_TEXT),
    ],
    *((doc_id, generate_text(200, doc_id, vocabulary=2)) for doc_id in range(20, 30)),
]


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_overlaps(docs, items):
    item_ids_by_ngram = {}
    for item_id, item_words in ((key, words(text)) for key, text in items):
        for start in range(max(len(item_words) - 9, bool(item_words))):
            item_ids_by_ngram.setdefault(
                tuple(item_words[start : start + 10]), set()
            ).add(item_id)
    for doc_id, doc_words in ((key, words(text)) for key, text in docs):
        hit_positions, matched_item_ids = set(), set()
        for ngram_size in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(doc_words) - ngram_size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(doc_words[start : start + ngram_size])
                ):
                    hit_positions.update(range(start, start + ngram_size))
                    matched_item_ids |= item_ids
        yield doc_id, len(doc_words), hit_positions, sorted(
            map(str, matched_item_ids - {None})
        )


def benchmark(spark, rows=BENCHMARK_ITEMS):
    return table(spark, "item_id long, text string", rows)


@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 3]
    assert sort_suffixes(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


def test_overlap_matches_brute_force_ngram_search(spark):
    overlap_df = decontamination.with_overlap(
        documents(spark, DOCS), benchmark(spark), shard_bytes=2000
    )
    rows = overlap_df.select("doc_id", "overlap.*").collect()
    for row, expected in zip(
        rows, brute_force_overlaps(DOCS, BENCHMARK_ITEMS), strict=True
    ):
        hit_positions = {
            position for start, end in row.hit_spans for position in range(start, end)
        }
        assert (
            row.doc_id,
            row.n_words,
            hit_positions,
            row.item_ids,
        ) == expected and row.n_hit == len(hit_positions)
    assert [row.longest_match for row in rows[:11]] == [
        25,
        0,
        10,
        3,
        0,
        2,
        0,
        0,
        12,
        12,
        25,
    ]


def test_longest_matches_are_found_across_shards(spark):
    docs = [
        (doc_id, generate_text(60, doc_id, vocabulary=3)) for doc_id in range(12, 0, -1)
    ] + [(None, "w0 only here"), (0, None)]
    items = [(1, generate_text(20, 99, vocabulary=3)), (2, "unknown w0 only here")]
    expected = []
    for item_id, item_words in ((key, words(text)) for key, text in items):
        for offset in range(len(item_words)):
            matches = [
                (-length, doc_id is None, doc_id or 0, start)
                for doc_id, doc_words in ((key, words(text)) for key, text in docs)
                for start in range(len(doc_words))
                for length in range(1, len(item_words) - offset + 1)
                if doc_words[start : start + length]
                == item_words[offset : offset + length]
            ]
            if matches:
                neg_length, is_null_id, doc_id, start = min(matches)
                expected.append(
                    (
                        str(item_id),
                        offset,
                        -neg_length,
                        None if is_null_id else doc_id,
                        start,
                    )
                )
    matches_df = decontamination.longest_matches(
        documents(spark, docs), benchmark(spark, items), shard_bytes=400
    )
    assert_same_rows(matches_df, expected)


def test_removes_only_contaminated_rows(spark):
    decontaminated_df = decontamination.decontaminate(
        documents(spark, DOCS), benchmark(spark)
    )
    clean_docs = [
        doc
        for doc, (_, _, hit_positions, _) in zip(
            DOCS, brute_force_overlaps(DOCS, BENCHMARK_ITEMS)
        )
        if not hit_positions
    ]
    assert_same_rows(decontaminated_df.select("doc_id", "text"), clean_docs)
    assert preserves_extra_columns(decontaminated_df)


def test_handles_empty_inputs(spark):
    assert decontamination.decontaminate(
        documents(spark, DOCS), benchmark(spark, [])
    ).count() == len(DOCS)
    assert (
        decontamination.with_overlap(documents(spark, []), benchmark(spark)).collect()
        == []
    )
    assert (
        decontamination.longest_matches(
            documents(spark, [(1, None)]), benchmark(spark)
        ).collect()
        == []
    )


def test_overlap_job_matches_brute_force_on_sample_data(spark, medium_data):
    docs, items = (
        list(
            zip(
                *pq.read_table(
                    f"{medium_data}/{name}.parquet", columns=[id_column, "text"]
                )
                .to_pydict()
                .values()
            )
        )
        for name, id_column in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    expected = [
        (
            doc_id,
            num_words,
            len(hit_positions),
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            bool(hit_positions),
        )
        for doc_id, num_words, hit_positions, item_ids in brute_force_overlaps(
            docs, items
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(
        [row[:6] for row in jobs.benchmark_overlap(spark, medium_data).collect()],
        expected,
    )
