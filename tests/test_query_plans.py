"""Tests for the physical plan properties needed to scale to large tables."""

import re
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from firstbill.catalog import jobs
from firstbill.functions.dates import timestamp_ntz_literal
from firstbill.operators import cohorts, responses
from firstbill.operators.frames import spread
from firstbill.plans import cohorts as cohort_jobs
from firstbill.plans import proposals
from firstbill.plans.cohorts import read_card_database
from firstbill.sources.tables import read_table, write_table
from firstbill.sources.workspace import store
from tests.comparison import get_physical_plan

COHORT_RULES = (date(2018, 11, 24), date(2017, 1, 1), 90)
UNSCALABLE_OPERATOR_PATTERN = "Broadcast|Cartesian|Python|Arrow|Window|SinglePartition"


@pytest.fixture
def no_automatic_broadcast(configure):
    configure({"autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def plan(spark, small_data, capsys):
    return lambda name: get_physical_plan(jobs()[name](spark, small_data), capsys)


def parse_plan_operators(plan_text: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+(?: parquet)?)", plan_text, re.MULTILINE)


def test_cohort_filters_are_pushed_down(spark, small_data, capsys):
    cohort_df = cohorts.defaulters(read_card_database(spark, small_data), *COHORT_RULES)
    pushed_filters = " ".join(
        re.findall(r"PushedFilters: .*", get_physical_plan(cohort_df, capsys))
    )
    assert "GreaterThanOrEqual(datacadastro,2017-01-01)" in pushed_filters
    assert "LessThan(datainicioatraso,2018-08-26)" in pushed_filters
    assert "EqualTo(status,N)" in pushed_filters


def test_good_standing_cohort_uses_single_shuffle(
    no_automatic_broadcast, spark, small_data, monkeypatch, capsys
):
    monkeypatch.setattr(
        cohort_jobs, "write_table", lambda df, *_: get_physical_plan(df, capsys)
    )
    plan_text = cohort_jobs.good_standing_cohort(spark, small_data)
    assert (
        parse_plan_operators(plan_text).count("Exchange") == 1
        and "SortMergeJoin" not in plan_text
    )
    shuffle_input = re.search(r"\) Exchange\nInput .*", plan_text)[0]
    assert "idprofissao" in shuffle_input and "idtitular" not in shuffle_input


def test_skewed_date_with_null_tax_ids_is_split_across_partitions(
    spark, configure, large_data
):
    configure({"adaptive.coalescePartitions.enabled": "false"})
    db = read_card_database(spark, large_data)
    persons_df = db.persons.withColumns(
        {"datacadastro": lit(COHORT_RULES[1]), "cpf": lit(None).cast("string")}
    )
    df = cohorts.sort_by_registration(
        cohorts.good_standing(replace(db, persons=persons_df), COHORT_RULES[1], store)
    )
    partition_sizes = df.rdd.glom().map(len).collect()
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize(
    "name",
    ["holder_collections", "applicants_per_store", "intake_funnel", "proposal_details"],
)
def test_join_plans_avoid_unscalable_operators(no_automatic_broadcast, plan, name):
    assert not re.search(UNSCALABLE_OPERATOR_PATTERN, plan(name))


def test_hot_tax_ids_and_operation_codes_use_skew_join(
    spark, no_automatic_broadcast, configure, large_data, capsys
):
    configure(
        {
            "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "adaptive.skewJoin.skewedPartitionFactor": "2",
            "adaptive.advisoryPartitionSizeInBytes": "1k",
            # AQE splits a skewed partition by map output, so it needs multiple map tasks.
            "adaptive.coalescePartitions.enabled": "false",
        }
    )

    def add_skew(df, hash_columns, hot_keys):
        is_hot = xxhash64(*hash_columns) % 3 == 0
        return df.withColumns(
            {
                name: when(is_hot, value).otherwise(col(name))
                for name, value in hot_keys.items()
            }
        )

    db = read_card_database(spark, large_data)
    variables_df = proposals.proposal_variables(spark, large_data)
    cohort_df = cohorts.good_standing(
        replace(db, persons=add_skew(db.persons, ["nome"], {"cpf": "1"})),
        COHORT_RULES[1],
    )
    hot_proposal_key = {
        "codigooperacao": 1,
        "janela": timestamp_ntz_literal(datetime(2018, 11, 24)),
    }
    headers_df = add_skew(
        proposals.proposal_headers(spark, large_data),
        ["idresposta", "item_no"],
        hot_proposal_key,
    )
    for joined_df in (
        cohorts.label_cohorts(cohort_df.limit(0), cohort_df, variables_df),
        responses.pair(headers_df, variables_df),
    ):
        joined_df.collect()
        assert "skew=true" in get_physical_plan(joined_df, capsys)


def test_many_to_many_join_output_is_split_across_partitions(spark):
    row_id = col("id")
    columns = dict.fromkeys(responses.DETAIL_COLUMNS, lit("same")) | {
        "idresposta": row_id,
        "item_no": lit(1),
    }
    columns |= {
        "codigooperacao": greatest(row_id, lit(3999)),
        "resultado": row_id,
        "cpftitular": row_id,
    }
    items_df = spark.range(4100).withColumns(columns)
    joined_df = responses.pair(items_df.drop("cpftitular", "codigoloja"), items_df)
    checksum = F.sum(col("resultado") * col("cpftitular"))
    _, partition_sizes, checksums = zip(
        *joined_df.groupBy(spark_partition_id()).agg(count("*"), checksum).collect()
    )
    assert (
        sum(partition_sizes) == 4000**2 + 100
        and max(partition_sizes) < sum(partition_sizes) / 4
    )
    assert sum(checksums) == sum(range(4000)) ** 2 + sum(
        n * n for n in range(4000, 4100)
    )


def test_only_tables_with_few_files_are_repartitioned(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    multi_file_df = write_table(
        spark.range(1000, numPartitions=cores), str(tmp_path), "many"
    )
    assert spread(multi_file_df, "id") is multi_file_df
    assert (
        spread(
            write_table(multi_file_df.coalesce(1), str(tmp_path), "one"), "id"
        ).rdd.getNumPartitions()
        == cores
    )


@pytest.mark.parametrize(
    "name", ["clean_features", "feature_matrix", "downsample_majority", "iqr_outliers"]
)
def test_input_with_enough_partitions_is_not_shuffled(
    spark, small_data, tmp_path, capsys, name
):
    df = read_table(spark, small_data, "base_tratada")
    write_table(
        df.repartition(spark.sparkContext.defaultParallelism),
        str(tmp_path),
        "base_tratada",
    )
    assert "Exchange" not in parse_plan_operators(
        get_physical_plan(jobs()[name](spark, str(tmp_path)), capsys)
    )


@pytest.mark.parametrize(
    "name",
    [
        "missing_report",
        "low_information_report",
        "correlation_matrix",
        "approx_roc_auc",
    ],
)
def test_all_columns_share_one_scan(plan, name):
    assert parse_plan_operators(plan(name)).count("Scan parquet") == 1


def test_unused_columns_are_pruned(plan):
    assert (
        "ReadSchema: struct<flg_naopagou:int,prop_ns_score:int,score_bv:double>"
        in plan("prediction_metrics")
    )


def test_expensive_parsing_is_not_duplicated_in_filters(plan):
    assert plan("applicants_per_store").count("RLIKE") == 1
    assert plan("proposal_headers").count("from_json") == 2
