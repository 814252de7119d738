from decimal import Decimal
from itertools import product
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from firstbill.plans.cleaning import clean_numbers
from firstbill.plans.importing import import_analysis_file
from firstbill.sources import files, workspace
from firstbill.sources.delimited import (
    import_delimited,
    read_delimited,
    write_delimited,
)
from firstbill.sources.tables import read_analysis_table
from tests import tables
from tests.comparison import assert_same_rows

EDGE_CASE_TEXT = st.text(
    alphabet='a0 ;"\\\r\n\t#,ç\ufeff\x00\x1a\x85\u2028', max_size=6
)


@settings(max_examples=6, deadline=None, derandomize=True)
@given(st.lists(st.tuples(EDGE_CASE_TEXT, EDGE_CASE_TEXT), min_size=40))
@example([(text, text) for text in tables.EDGE_CASE_STRINGS])
@example([("".join(text), "".join(text)) for text in product('a";\x00\r\n', repeat=3)])
def test_delimited_round_trip_preserves_text(spark, tmp_path_factory, pairs):
    df = tables.make_dataframe(
        spark,
        "a string, n int, b string",
        [(a, n, b) for n, (a, b) in enumerate(pairs)],
    )
    path = write_delimited(df, str(tmp_path_factory.mktemp("text")), "export")
    assert_same_rows(read_delimited(spark, path, df.schema), df.replace("", None))


def test_import_infers_types_keeps_leading_zeros_and_parses_null_markers(
    spark, tmp_path
):
    lines = [
        "CODE;LIMITE;CIDADE;N;LONG;X;NONE",
        "00123;350.5;São João;-1;3000000000;1;",
        "7;NA;;NULL;1;2.5e1;N/A",
    ]
    path = tmp_path / "export.csv"
    path.write_bytes("\r\n".join([*lines, ""]).encode())
    df = import_delimited(spark, str(path), {"limite": "decimal(18,2)"})
    assert (
        " ".join(dtype for _, dtype in df.dtypes)
        == "string decimal(18,2) string int bigint double string"
    )
    assert df.collect() == [
        ("00123", Decimal("350.50"), "São João", -1, 3_000_000_000, 1.0, None),
        ("7", None, None, None, 1, 25.0, None),
    ]


def test_export_without_row_keys_can_be_imported_and_cleaned(
    spark, small_data, tmp_path
):
    source_df = read_analysis_table(spark, small_data)
    data_dir = str(tmp_path)
    write_delimited(source_df.drop("linha"), data_dir, "base_tratada")
    imported_df = import_analysis_file(spark, data_dir, output_dir=data_dir)
    assert (
        imported_df.dtypes == source_df.dtypes
        and imported_df.select("linha").distinct().count() == source_df.count()
    )
    assert_same_rows(
        clean_numbers(spark, data_dir).drop("linha"),
        clean_numbers(spark, small_data).drop("linha"),
    )


def test_rejects_header_that_does_not_match_schema(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text("b;a\n1;2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_delimited(spark, str(path), "a int, b int").collect()


def test_atomic_write_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "version.json")
    files.write_json_atomic(spark, path, {"branch": "JAÇANA"})
    with pytest.raises(FileExistsError):
        files.write_json_atomic(spark, path, {})
    assert files.read_json(spark, path) == {"branch": "JAÇANA"}
    assert files.list_names(spark, str(tmp_path)) == ["version.json"]


def test_cluster_requires_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_each_run_gets_unique_output_folder_under_checkpoint_directory(spark):
    first, second = (
        workspace.resolve_output_folder(spark, None, "job") for _ in range(2)
    )
    assert first != second and first.startswith(workspace.get_checkpoint_folder(spark))


def test_import_parses_float_postcodes_and_decimal_commas_and_logs_invalid_counts(
    spark, tmp_path, caplog
):
    lines = [
        "PROP_CEP_RESIDENCIAL;LIMITE",
        "1310100.0;350,5",
        "1310100.5;100.00",
        "7;R$ 5",
        ";",
    ]
    (tmp_path / "base_tratada.csv").write_text("\n".join(lines))
    rows = (
        import_analysis_file(spark, str(tmp_path))
        .orderBy("linha")
        .drop("linha")
        .collect()
    )
    assert rows == [
        (1310100, Decimal("350.50")),
        (None, Decimal(100)),
        (7, None),
        (None, None),
    ]
    assert (
        "1 values of limite" in caplog.text
        and "1 values of prop_cep_residencial" in caplog.text
    )


def test_file_is_splittable_unless_it_has_multiline_values(spark, tmp_path, configure):
    configure({"files.maxPartitionBytes": "8k"})
    path = tmp_path / "export.csv"
    path.write_text("n;name\n" + "".join(f'{n};"a;""{n}"""\n' for n in range(3000)))
    df = import_delimited(spark, str(path), {}, must_split=True)
    assert df.rdd.getNumPartitions() > 4 and sorted(df.collect()) == [
        (n, f'a;"{n}"') for n in range(3000)
    ]

    path.write_text('n;name\n1;"two\nlines"\n')
    assert import_delimited(spark, str(path), {}).collect() == [(1, "two\nlines")]
    with pytest.raises(ValueError, match="can't be split"):
        import_delimited(spark, str(path), {}, must_split=True)


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with workspace.scratch(spark) as materialize:
        (path,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
        assert files.exists(spark, path)
    assert not files.exists(spark, path)
