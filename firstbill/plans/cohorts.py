"""Card database jobs that build the two modelling cohorts and related reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from firstbill.catalog import job
from firstbill.operators import cohorts, profiling
from firstbill.operators.frames import broadcast_if_small, union_all
from firstbill.plans.proposals import proposal_variables
from firstbill.session import run_concurrently
from firstbill.sources import files, schemas
from firstbill.sources.delimited import write_delimited
from firstbill.sources.tables import (
    create_literal_table,
    find_tables,
    read_table,
    table_path,
    write_table,
)
from firstbill.sources.workspace import resolve_output_folder, scratch

AS_OF = date(2018, 11, 24)
COHORT_CUTOFF = date(2017, 1, 1)
REPORT_CUTOFF = date(2018, 1, 1)
MIN_DAYS_OVERDUE = 90


def _read_code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return broadcast_if_small(read_table(spark, data_dir, "t_dominio"))


def read_card_database(spark: SparkSession, data_dir: str) -> cohorts.CardDatabase:
    return cohorts.CardDatabase(
        persons=read_table(spark, data_dir, "t_pessoafisica"),
        holders=read_table(spark, data_dir, "t_titular"),
        limits=read_table(spark, data_dir, "t_limitecredito"),
        cases=read_table(spark, data_dir, "t_clientecobranca"),
        entries=read_table(spark, data_dir, "t_lancamento"),
        payments=read_table(spark, data_dir, "t_pagamento"),
        code_lists=_read_code_lookup(spark, data_dir),
    )


def _write_cohort(
    rows: DataFrame, output_dir: str | None, table_name: str
) -> DataFrame:
    return write_table(
        cohorts.sort_by_registration(rows),
        resolve_output_folder(rows.sparkSession, output_dir, table_name),
        table_name,
    )


@job
def defaulter_cohort(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    registered_since: date = COHORT_CUTOFF,
    min_days: int = MIN_DAYS_OVERDUE,
) -> DataFrame:
    """Extract first-payment defaulters with their demographics, debt and days overdue.

    A defaulter has never made a payment and has an open collection case more than ``min_days`` days old.
    The output is sorted by registration date.
    """
    cohort_df = cohorts.defaulters(
        read_card_database(spark, data_dir), as_of, registered_since, min_days
    )
    return _write_cohort(cohort_df, output_dir, "defaulter_cohort")


@job
def good_standing_cohort(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    registered_since: date = COHORT_CUTOFF,
) -> DataFrame:
    """Extract customers with no collection history, using the same schema as the defaulter cohort."""
    with scratch(spark) as materialize:
        cohort_df = cohorts.good_standing(
            read_card_database(spark, data_dir), registered_since, materialize
        )
        return _write_cohort(cohort_df, output_dir, "good_standing_cohort")


@job
def defaulter_store_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    registered_since: date = REPORT_CUTOFF,
) -> DataFrame:
    """List recent customers in collection who never paid, with the store where they registered."""
    report_df = cohorts.debtors_by_store(
        read_card_database(spark, data_dir), as_of, registered_since
    )
    return _write_cohort(report_df, output_dir, "defaulter_store_report")


@job
def labelled_base(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    registered_since: date = COHORT_CUTOFF,
    min_days: int = MIN_DAYS_OVERDUE,
) -> DataFrame:
    """Label both cohorts and join the self-reported variables from each customer's latest proposal.

    The result is written as a table, and as delimited text for analysts.
    """
    db = read_card_database(spark, data_dir)
    labelled_df = cohorts.label_cohorts(
        cohorts.defaulters(db, as_of, registered_since, min_days),
        cohorts.good_standing(db, registered_since),
        proposal_variables(spark, data_dir),
    )
    target_dir = resolve_output_folder(spark, output_dir, "labelled_base")
    written_df = write_table(labelled_df, target_dir, "labelled_base")
    write_delimited(written_df, target_dir, "labelled_base")
    return written_df


@job
def holder_collections(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return each cardholder's collection history and outstanding debt, including holders who have none."""
    table_names = ("t_titular", "t_clientecobranca", "t_lancamento")
    holders_df, cases_df, entries_df = (
        read_table(spark, data_dir, name) for name in table_names
    )
    return cohorts.collection_history(holders_df, cases_df, entries_df, as_of)


@job
def cohort_assignment(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    registered_since: date = COHORT_CUTOFF,
    min_days: int = MIN_DAYS_OVERDUE,
) -> DataFrame:
    """Return each cardholder's cohort, or the rule that excludes them from both cohorts."""
    assignments_df = cohorts.assign_cohorts(
        read_card_database(spark, data_dir), as_of, registered_since, min_days
    )
    return assignments_df.select(cohorts.HOLDER_ID, "outcome")


@job
def default_rate_by_store(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    registered_since: date = COHORT_CUTOFF,
    min_days: int = MIN_DAYS_OVERDUE,
) -> DataFrame:
    """Compute first-payment default rates by store and registration month."""
    db = read_card_database(spark, data_dir)
    return cohorts.compute_default_rates(
        db, cohorts.assign_cohorts(db, as_of, registered_since, min_days)
    )


@job
def profession_search(
    spark: SparkSession, data_dir: str, *, pattern: str = "%AUXILIAR%"
) -> DataFrame:
    """Find the persons whose profession matches a wildcard pattern."""
    persons_df = read_table(spark, data_dir, "t_pessoafisica")
    return cohorts.persons_by_profession(
        persons_df, _read_code_lookup(spark, data_dir), pattern
    )


@job
def source_table_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pattern: str = "%",
) -> DataFrame:
    """Copy card tables whose names match a wildcard pattern, and return row and non-missing counts per column."""
    target_dir = files.join(
        resolve_output_folder(spark, output_dir, "source_table_export"), "copies"
    )
    if files.qualify_path(spark, target_dir) == files.qualify_path(spark, data_dir):
        raise ValueError(f"the copies would replace their own source in {data_dir}")

    def copy_and_profile_table(table_name: str) -> DataFrame:
        written_df = write_table(
            spark.read.parquet(table_path(data_dir, table_name)), target_dir, table_name
        )
        return profiling.count_non_missing(written_df).withColumn(
            "table_name", lit(table_name)
        )

    table_names = [
        name
        for name in find_tables(spark, data_dir, pattern)
        if name in schemas.CARD_TABLES
    ]
    empty_df = create_literal_table(
        spark,
        [],
        "table_name string, column_name string, n_rows bigint, n_filled bigint",
    )
    return union_all(
        [empty_df, *run_concurrently(spark, copy_and_profile_table, table_names)]
    ).select(empty_df.columns)
