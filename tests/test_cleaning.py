from dataclasses import replace

import pytest

from firstbill.operators import cleaning
from firstbill.operators.cleaning import Cleaner
from firstbill.operators.encoding import Encoder, FeatureSet
from firstbill.operators.recipe import CleaningRecipe
from firstbill.operators.scaling import ColumnScaler, VectorScaler
from firstbill.plans import cleaning as jobs
from firstbill.plans import features
from firstbill.sources.delimited import read_delimited
from firstbill.sources.tables import read_analysis_table, read_table
from tests.comparison import assert_same_rows
from tests.tables import make_dataframe

NUMERIC_SCHEMA = "tempoempregado int, tempomoradiaanos int, prop_valor_renda_bruta string, score_bv double"


def fit_and_summarize(spark, *rows):
    df = make_dataframe(spark, NUMERIC_SCHEMA, rows)
    cleaner = Cleaner.fit(df, CleaningRecipe())
    return (
        cleaner.mean_income,
        cleaner.mean_score,
        df.filter(cleaner.within_caps()).count(),
    )


def test_means_exclude_rows_filtered_by_earlier_steps(spark):
    dropped_rows = [
        (41, 0, "1", 1.0),
        (0, 50, "1", 1.0),
        (None, 0, "1", 1.0),
        (0, 0, "14000", 1.0),
    ]
    retained_rows = [
        (40, 49, "10000", 100.0),
        (-1, 0, "0", float("nan")),
        (0, 0, "R$ 900", 300.0),
    ]
    assert fit_and_summarize(spark, *dropped_rows, *retained_rows) == (8000.0, 200.0, 3)


def test_income_outlier_pushes_imputed_values_over_cap(spark):
    assert fit_and_summarize(
        spark, (0, 0, "99000", 1.0), (0, 0, "1000", 100.0), (0, 0, None, 1.0)
    ) == (50000.0, 100.0, 1)


def test_mean_of_constant_column_is_exact(spark):
    assert fit_and_summarize(spark, *[(0, 0, "1199,99", 0.1)] * 30) == (
        1199.99,
        0.1,
        30,
    )


def test_all_null_income_yields_null_means_and_no_rows(spark):
    assert fit_and_summarize(spark, (0, 0, None, 1.0)) == (None, None, 0)


def test_missing_columns_are_listed_in_error(spark, small_data):
    raw_df = read_analysis_table(spark, small_data).drop("flx_irpf", "sexo")
    with pytest.raises(ValueError, match="missing columns: flx_irpf, sexo"):
        Cleaner.fit(raw_df, CleaningRecipe()).transform(raw_df)


def test_applies_custom_recipe(spark, small_data):
    recipe = replace(
        CleaningRecipe(),
        max_income=2500.0,
        postal_area_digits=2,
        income_band_edges=(2500.01,),
    )
    rows = jobs.clean_numbers(spark, small_data, recipe=recipe).dropna().collect()
    assert {(row.faixa_renda_bruta, len(row.cep3)) for row in rows} == {(0, 2)}


def test_clean_features_writes_output_and_data_quality_report(
    spark, damaged_data, tmp_path
):
    cleaned_df = jobs.clean_features(spark, damaged_data, output_dir=str(tmp_path))
    assert_same_rows(
        read_delimited(spark, str(tmp_path / "cleaned.csv"), cleaned_df.schema),
        cleaned_df.replace("", None),
    )

    issue_counts = dict(
        read_table(spark, str(tmp_path), "cleaning_issues")
        .groupBy("column_name")
        .sum("n")
        .collect()
    )
    incomes_df = jobs.parse_decimal_commas(
        spark, damaged_data, columns=(cleaning.INCOME,)
    )
    assert (
        issue_counts.pop(cleaning.INCOME)
        == incomes_df.filter("n_malformed = 1").count()
    )
    unmapped_df = jobs.ordinal_levels(spark, damaged_data).filter(
        "code IS NULL AND level IS NOT NULL"
    )
    assert issue_counts == dict(unmapped_df.groupBy("column_name").sum("n").collect())


def test_mode_imputation_breaks_ties_by_smallest_value(spark):
    df = make_dataframe(
        spark,
        "n int, t string, e int",
        [(10, "10", None), (9, "9", None), (None, None, None)],
    )
    assert_same_rows(
        cleaning.fill_with_modes(df, df.columns),
        [(10, "10", None), (9, "9", None), (9, "10", None)],
    )


def test_encoder_sorts_levels_by_code_point_and_encodes_unseen_as_zeros(spark):
    levels = ["", "B", "a", "\uffee", "\U0001f600"]
    df = make_dataframe(
        spark,
        "x int, c string",
        [(0, None), *((2, level) for level in reversed(levels))],
    )
    encoder = Encoder.fit(df, FeatureSet(("x",), ("c",)))
    assert encoder.features == [("x", None, 5), *(("c", level, 1) for level in levels)]

    encoded_df = encoder.transform(
        make_dataframe(
            spark, "x int, c string", [(None, ""), (3, "unseen"), (4, None)]
        ),
        ["x"],
    )
    assert {x: list(vector) for x, vector in encoded_df.collect()} == {
        None: [0, 1, 0, 0, 0, 0],
        3: [3, 0, 0, 0, 0, 0],
        4: [4, 0, 0, 0, 0, 0],
    }


@pytest.mark.parametrize(
    "leak", ["flg_naopagou", "linha", "vlr_entrada", "dias_atraso"]
)
def test_feature_set_rejects_target_leakage_columns(leak):
    with pytest.raises(ValueError, match=leak):
        FeatureSet(numeric=("limite", leak))


def test_scalers_use_population_stddev(spark):
    df = make_dataframe(spark, "constant double, x double", [(0.1, 1.0), (0.1, 5.0)])
    assert_same_rows(
        ColumnScaler.fit(df, df.columns).transform(df), [(0.0, -1.0), (0.0, 1.0)]
    )
    vectors_df = Encoder.fit(df, FeatureSet(("constant", "x"), ())).transform(df, [])
    assert VectorScaler.fit(vectors_df) == VectorScaler(
        factors=[0.0, 0.5], scaled_means=[0.0, 1.5]
    )


def test_saved_scaler_transforms_new_rows(spark, small_data, tmp_path):
    features.standardize_features(
        spark, small_data, output_dir=str(tmp_path), features=FeatureSet(("limite",))
    )
    scaler = ColumnScaler.from_table(read_table(spark, str(tmp_path), "scaling"))
    mean, stddev = scaler.moments["limite"]
    assert_same_rows(
        scaler.transform(
            make_dataframe(spark, "limite double", [(mean + 2 * stddev,)])
        ),
        [(2.0,)],
    )
