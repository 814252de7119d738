import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from firstbill.llm import jobs, specifications
from firstbill.llm.components import connected_components
from firstbill.llm.group_links import plan_comparisons, find_spanning_links
from firstbill.llm.minhash import Jaccard, MinHash, build_shingle_sets
from firstbill.llm.near_duplicates import find_near_duplicates
from firstbill.sources.tables import create_literal_table
from firstbill.sources.workspace import ship_package, store
from tests.comparison import assert_same_rows, connect_duckdb
from tests.llm.corpus import documents, preserves_extra_columns, generate_text


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def reference_connected_components(edges):
    component_ids = {node: node for edge in edges for node in edge}
    while any(component_ids[src] != component_ids[dst] for src, dst in edges):
        for src, dst in edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_adversarial_corpus():
    """Build a corpus with chained edits, near-threshold variants, a shared passage, exact duplicates and edge cases."""
    rng = random.Random(5)
    texts = [generate_text(120, 1)]
    for _ in range(40):
        texts.append(apply_random_edits(texts[-1], rng.choice([1, 2, 2, 4]), rng))
    texts += [
        apply_random_edits(generate_text(100, 2), rng.randrange(1, 5), rng)
        for _ in range(80)
    ]
    texts += [
        f"{generate_text(70, 3)} {generate_text(rng.randrange(3, 30), 100 + seed)}"
        for seed in range(60)
    ]
    texts += [generate_text(50, 4)] * 60 + [
        generate_text(50, 4).upper().replace(" ", "\n\t")
    ]
    texts += [
        generate_text(30_000, 5),
        apply_random_edits(generate_text(30_000, 5), 50, rng),
        "a b",
        "A  b",
        "a",
        "É",
        "é",
        "",
        " ",
        None,
        None,
    ]
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    return rows + [
        (None, generate_text(50, 4)),
        (2000, "twice"),
        (2000, "twice"),
        (2001, "a"),
        (2001, "É"),
    ]


@given(
    st.lists(st.none() | st.text("ab É\n\x1f", max_size=20), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_shingle_sets_and_jaccard_similarity_match_reference(texts, width):
    shingle_sets = build_shingle_sets(pa.array(texts, pa.string()), width)
    expected = [shingles(text, width) for text in texts]
    assert list(map(len, shingle_sets)) == list(map(len, expected))
    features = [hashes.tobytes() for hashes in shingle_sets]
    similarity = Jaccard(50)
    expected_matrix = [
        [2 * len(left & right) >= len(left | right) for right in expected]
        for left in expected
    ]
    assert similarity.matrix(features, list(features)).tolist() == expected_matrix
    assert [
        [similarity.distance(a, b) <= similarity.reach for b in features]
        for a in features
    ] == expected_matrix


def test_minhash_estimates_similarity_without_false_negatives_at_threshold():
    minhash = MinHash(0.85, 128, 0)
    rng = np.random.default_rng(0)
    similarity_estimates = []
    signature_filter = minhash.signature_test()
    for _ in range(500):
        union = rng.integers(2**64, size=200, dtype=np.uint64)
        signatures = np.stack(
            [minhash.signature(union[15:]), minhash.signature(union[:-15])]
        )
        similarity_estimates.append(np.mean(signatures[0] == signatures[1]))
        assert np.equal(*minhash.bands(signatures)).any()
        assert (
            signature_filter.distance(
                *(row.tobytes() for row in signatures.astype(np.uint8))
            )
            <= signature_filter.reach
        )
    assert np.mean(similarity_estimates) == pytest.approx(0.85, abs=0.005)


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(500, 900))]
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(110)]
    components_df = connected_components(
        create_literal_table(
            spark, [*edges, *edges[:9], (7, None), (-1, -1)], "a long, b long"
        )
    )
    assert_same_rows(
        components_df,
        [
            (node, component_id)
            for node, component_id in reference_connected_components(edges).items()
            if node != component_id
        ],
    )


def test_large_near_duplicate_cluster_produces_one_edge_per_member(spark):
    ship_package(spark)
    rows = [
        (
            1,
            member_id,
            member_id,
            np.array([*range(50), 100 + member_id], np.uint64).tobytes(),
        )
        for member_id in range(3000)
    ]
    members_df = store(
        create_literal_table(
            spark, rows, "group long, id long, centrality long, features binary"
        )
    )
    edges_df = find_spanning_links(members_df, Jaccard(85), store, block_rows=100)
    assert edges_df.agg(count("*"), F.min("other")).first() == (3000, 2999)


def make_single_group(spark, shingle_sets):
    ship_package(spark)
    rows = [
        (1, member_id, member_id, np.array(sorted(shingle_set), np.uint64).tobytes())
        for member_id, shingle_set in enumerate(shingle_sets)
    ]
    return store(
        create_literal_table(
            spark, rows, "group long, id long, centrality long, features binary"
        )
    )


def test_comparison_count_is_linear_for_multiple_clusters_in_one_group(spark):
    shingle_sets = [
        {*range(50), *range(100 * (i % 3 + 1), 100 * (i % 3 + 1) + 20), 1000 + i}
        for i in range(3000)
    ]
    # This set lies between the first and last clusters but is below the similarity threshold for both.
    shingle_sets[0] = {*range(50), *range(100, 110), *range(300, 310)}
    pivot_edge_dfs, tiles_df = plan_comparisons(
        make_single_group(spark, shingle_sets), Jaccard(85), store, block_rows=20
    )
    assert [edges_df.count() for edges_df in pivot_edge_dfs] == [1000, 1000, 999]
    assert tiles_df.count() < len(shingle_sets)


@pytest.mark.parametrize("percent", [80, 100])
def test_pivot_distance_pruning_preserves_connected_components(spark, percent):
    rng = random.Random(percent)
    centres = [set(range(start, start + 60)) for start in (0, 9, 17, 40)]
    shingle_sets = [
        rng.choice(centres) ^ set(rng.sample(range(100), rng.choice([0, 1, 4, 9, 14])))
        for _ in range(240)
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    expected = reference_connected_components(
        [(a, b) for (a, x), (b, y) in pairs if 100 * len(x & y) >= percent * len(x | y)]
    )
    edges_df = find_spanning_links(
        make_single_group(spark, shingle_sets), Jaccard(percent), store, block_rows=6
    )
    assert (
        reference_connected_components(edges_df.filter("id <> other").collect())
        == expected
    )


@pytest.mark.parametrize("width, percent, block_rows", [(3, 85, 8), (5, 80, 1024)])
def test_duplicate_groups_match_all_pairs_comparison(spark, width, percent, block_rows):
    rows = make_adversarial_corpus()
    doc_shingles = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    pairs = combinations(
        [
            (doc_id, shingle_set)
            for doc_id, shingle_set in doc_shingles
            if shingle_set and doc_id is not None
        ],
        2,
    )
    component_ids = reference_connected_components(
        [(a, b) for (a, x), (b, y) in pairs if 100 * len(x & y) >= percent * len(x | y)]
    )
    result = find_near_duplicates(
        documents(spark, rows), width, percent, block_rows=block_rows
    )
    assert_same_rows(
        result.report(),
        [
            (k, len(shingle_set), component_ids.get(k, k), component_ids.get(k, k) == k)
            for k, shingle_set in doc_shingles
        ],
    )
    assert_same_rows(
        result.documents().select("doc_id", "text"),
        {(k, t) for k, t in rows if component_ids.get(k, k) == k},
    )
    assert preserves_extra_columns(result.documents())


def test_near_duplicate_job_matches_reference_sql(spark, medium_data):
    expected = (
        connect_duckdb(medium_data)
        .sql(specifications.NEAR_DUPLICATE_GROUPS_SQL)
        .fetchall()
    )
    assert_same_rows(jobs.near_duplicate_groups(spark, medium_data), expected)


def test_empty_input_returns_no_rows(spark):
    result = find_near_duplicates(documents(spark, []))
    assert result.report().collect() == result.documents().collect() == []
