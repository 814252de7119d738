from collections import Counter

import corpus_pipeline
from firstbill.cli import build_parser
from firstbill.llm.jobs import JOBS
from firstbill.sources.workspace import store
from tests.llm.corpus import preserves_extra_columns, generate_text, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def text(seed, num_words=150):
    return generate_text(num_words, seed, vocabulary=40)


def write_inputs(spark, data_dir, docs, labels, benchmark_items):
    for name, schema, rows in (
        ("documents", DOCUMENTS_SCHEMA, docs),
        ("labels", "doc_id long, quality int", labels),
        ("benchmark", "item_id long, text string", benchmark_items),
    ):
        table(spark, schema, rows).write.parquet(f"{data_dir}/{name}.parquet")


def test_each_stage_is_applied_and_filters_keep_clean_documents(spark, tmp_path):
    clean = {doc_id: text(doc_id) for doc_id in range(60)} | {
        None: text(60),
        61: text(61, 20_000),
    }
    # Synthetic low-quality, duplicate and benchmark-contaminated documents.
    low_quality = {
        100: text(100).upper().replace(" ", "!! "),
        101: "spam " * 300,
        102: None,
        103: "",
    }
    duplicates = {110: text(1), 111: text(2) + " w1"}
    contaminated = {120: f"{text(120)} {text(999, 20)}"}
    rows = [
        (k, t, None, ["a", "b", None][(k or 0) % 3], None)
        for k, t in (clean | low_quality | duplicates | contaminated).items()
    ]
    write_inputs(
        spark,
        tmp_path,
        rows + rows[:1],
        [(doc_id, 1) for doc_id in range(40)] + [(61, 1)],
        [(1, text(999, 20))],
    )

    docs_df, id_counts_by_stage = (
        spark.read.parquet(f"{tmp_path}/documents.parquet"),
        [],
    )
    input_schema = docs_df.schema
    for name, stage in corpus_pipeline.STAGES:
        docs_df = store(stage(spark, docs_df, str(tmp_path)))
        id_counts_by_stage.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )
        assert (
            name == "tokens"
            or docs_df.schema == input_schema
            and preserves_extra_columns(docs_df)
        )
    assert id_counts_by_stage[0] == Counter([0, *clean, *duplicates, *contaminated])
    assert id_counts_by_stage[1] == Counter([*clean, *contaminated])
    assert id_counts_by_stage[2] == Counter([*clean])
    assert (
        id_counts_by_stage[3].keys() < clean.keys()
        and max(id_counts_by_stage[3].values()) == 3
    )
    assert id_counts_by_stage[4] == id_counts_by_stage[3]


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_inputs(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_cli_exposes_corpus_jobs():
    parser = build_parser({job.__name__: job for job in JOBS})
    assert parser.parse_args(
        ["source_mix", "folder", "--weights", "3", "1"]
    ).weights == [3.0, 1.0]
