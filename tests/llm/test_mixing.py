import re
from collections import Counter
from itertools import accumulate, cycle

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from firstbill.llm.mixing import mix_sources
from firstbill.llm.tables import with_running_sums
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpus import preserves_extra_columns, generate_text, table

SCHEMA = "doc_id long, source string, text string"
ROWS = [
    *((doc_id, "hot", generate_text(5 + doc_id % 20, doc_id)) for doc_id in range(400)),
    *(
        (500 + i, ["Z", "a", "é", "😀", None][i % 5], generate_text(5 + i % 9, i))
        for i in range(100)
    ),
    *[(700, "same", "one\trow again and\x0bagain")] * 150,
    (None, "a", "no id"),
    (701, "a", None),
    (702, "blank", " \n"),
    (703, "hot", generate_text(900, 1)),
]


def size(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def compute_redistributed_targets(sizes, weights, budget):
    capped_targets = {}
    while True:
        uncapped_weights = {
            name: weight
            for name, weight in weights.items()
            if name not in capped_targets
        }
        targets = {
            name: (budget - sum(capped_targets.values()))
            * weight
            / sum(uncapped_weights.values())
            for name, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                name: 3 * sizes[name]
                for name in uncapped_weights
                if targets[name] > 3 * sizes[name]
            }
        ):
            return targets | capped_targets
        capped_targets |= newly_capped


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(table(spark, SCHEMA, ROWS), (5, 2, 1))


def test_source_totals_are_within_one_document_of_redistributed_targets(mix, capsys):
    sizes = Counter()
    for _, source, text in ROWS:
        sizes[source] += size(text)
    weights = dict(zip([*sorted(sizes.keys() - {None}), None], cycle((5, 2, 1))))
    targets = compute_redistributed_targets(sizes, weights, sizes.total())
    assert sum(targets[name] == 3 * sizes[name] for name in sizes) not in (
        0,
        len(sizes),
    )

    report = mix.report().collect()
    expected = [
        (doc_id, size(text), sizes[source], float(targets[source]))
        for doc_id, source, text in ROWS
    ]
    assert_same_rows([row[:4] for row in report], expected)
    assert sum(row.taken for row in report) <= sizes.total()
    for source, target in targets.items():
        source_rows = [row for row in report if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
        copy_counts = [row.copies for row in source_rows if row.size] or [0]
        assert max(copy_counts) - min(copy_counts) <= 1 and max(copy_counts) <= 3
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(mix.report(), capsys)
    )


def test_mix_prefix_preserves_source_proportions(mix):
    rows = sorted(mix.documents("offset").collect(), key=lambda row: row.offset)
    report = mix.report().collect()
    assert [row.offset for row in rows] == [
        0,
        *accumulate(size(row.text) for row in rows[:-1]),
    ]
    assert Counter(row.doc_id for row in rows) == Counter(
        row.doc_id for row in report for _ in range(row.copies)
    )
    targets = {
        row.source: row.target for row in report if row.source not in ("hot", "blank")
    }
    first_half = rows[: len(rows) // 2]
    target_fractions = [
        sum(size(row.text) for row in first_half if row.source == name) / targets[name]
        for name in targets
    ]
    assert max(target_fractions) - min(target_fractions) < 0.05
    assert preserves_extra_columns(mix.documents())


def test_selects_same_documents_with_and_without_offsets(mix):
    assert_same_rows(mix.documents(), mix.documents("offset").drop("offset"))


def test_cutoff_within_duplicate_rows_selects_exact_count(spark):
    rows = [(1, "same", "two words")] * 100 + [
        (doc_id, None, "two words") for doc_id in range(2, 102)
    ]
    mixed_df = mix_sources(table(spark, SCHEMA, rows), {"same": 3, None: 1}).documents()
    assert dict(mixed_df.groupBy("source").count().collect()) == {"same": 150, None: 50}


def test_text_is_not_shuffled_unless_offsets_are_requested(spark, capsys):
    rows = [
        (doc_id, "ab"[doc_id % 2], generate_text(5, doc_id)) for doc_id in range(60)
    ]
    mix = mix_sources(table(spark, SCHEMA, rows), (5, 2), size=col("doc_id") % 3)
    assert not re.search(r"\bExchange", get_physical_plan(mix.documents(), capsys))
    copy_counts = Counter(row.doc_id for row in mix.documents().collect())
    assert copy_counts == Counter(
        {row.doc_id: row.copies for row in mix.report().collect()}
    )


def test_mix_is_independent_of_partitioning(spark, mix, configure):
    configure({"shuffle.partitions": "3"})
    assert_same_rows(
        mix_sources(table(spark, SCHEMA, ROWS[::-1], partitions=1), (5, 2, 1)).report(),
        mix.report(),
    )


def test_applies_named_weights_with_reduced_budget(spark):
    rows = [(doc_id, "abc"[doc_id % 3], "two words") for doc_id in range(300)]
    mixed_df = mix_sources(
        table(spark, SCHEMA, rows), {"a": 3, "b": 1}, share=0.4
    ).documents()
    assert dict(mixed_df.groupBy("source").count().collect()) == {"a": 90, "b": 30}


@pytest.mark.parametrize(
    "rows, expected", [([], []), ([(1, None, None)], [(1, 0, 0, 0.0, 0, None, 0)])]
)
def test_empty_input_or_null_text_produces_empty_mix(spark, rows, expected):
    mix = mix_sources(table(spark, SCHEMA, rows), (5, 2, 1))
    assert mix.report().collect() == expected and mix.documents().count() == 0


def test_running_sums_distribute_skewed_group_across_partitions(spark):
    skewed_df = spark.range(3000).withColumn("group", when(col("id") % 10 == 0, "rare"))
    running_sums_df = with_running_sums(
        skewed_df, ["id"], {"total": col("id")}, by=["group"]
    )
    result = running_sums_df.withColumn("task", spark_partition_id()).collect()
    for group in ("rare", None):
        group_rows = sorted(row for row in result if row.group == group)
        assert [row.total for row in group_rows] == list(
            accumulate(row.id for row in group_rows)
        )
    assert max(Counter(row.task for row in result).values()) < 600
