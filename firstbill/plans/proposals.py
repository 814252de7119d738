"""Reports on card proposals: parsed API responses and applicants per store."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from firstbill.catalog import job
from firstbill.operators import applicants, responses
from firstbill.operators.applicants import GRACE, HOUR, IntakeRules
from firstbill.operators.frames import spread
from firstbill.operators.ordering import batch_keys, estimate_range_bounds
from firstbill.sources.tables import read_table, table_path
from firstbill.sources.workspace import resolve_output_folder

DEFAULT_RULES = IntakeRules()


def read_routes(spark: SparkSession, data_dir: str, rules: IntakeRules) -> DataFrame:
    stores_df = applicants.intake_stores(read_table(spark, data_dir, "t_dominio"))
    return applicants.store_routes(
        read_table(spark, data_dir, "dim_depara"), stores_df, rules
    )


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "api_respostas"), "idresposta")


def _read_classified_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.classify(read_responses(spark, data_dir))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return applicants.timed(read_table(spark, data_dir, "propostas"))


@job
def proposal_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the API's list responses into one row per proposal."""
    return responses.headers(_read_classified_responses(spark, data_dir))


@job
def proposal_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each proposal's tax ID, store code and self-reported data from the variables responses."""
    return responses.variables(_read_classified_responses(spark, data_dir))


@job
def proposal_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each listed proposal to its applicant and store."""
    return responses.join_proposal_details(_read_classified_responses(spark, data_dir))


@job
def pending_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listed proposals whose variables are still missing, so that they can be requested again."""
    return responses.find_pending_proposals(_read_classified_responses(spark, data_dir))


@job
def request_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    max_retries: int = responses.MAX_RETRIES
) -> DataFrame:
    """Split responses into valid and rejected records, and report which requests were retried or never succeeded.

    A single pass writes the ``route=data`` and ``route=rejects`` partitions; ``status`` holds the rejection reason.
    """
    route = when(col("status") == responses.USABLE, "data").otherwise("rejects")
    routed_df = _read_classified_responses(spark, data_dir).withColumn("route", route)
    path = table_path(
        resolve_output_folder(spark, output_dir, "request_outcomes"), "responses"
    )
    routed_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("route").parquet(path)
    return responses.summarize_request_outcomes(
        spark.read.schema(routed_df.schema).parquet(path), max_retries
    )


@job
def detail_request_batches(
    spark: SparkSession, data_dir: str, *, batch_size: int = responses.BATCH_SIZE
) -> DataFrame:
    """Split each hour's proposal IDs into request batches for the variables API."""
    proposals_df = read_table(spark, data_dir, "propostas")
    valid_df = applicants.timed(proposals_df).filter(col(HOUR).isNotNull())
    return batch_keys(
        valid_df,
        [HOUR],
        "codigooperacao",
        batch_size,
        estimate_range_bounds(proposals_df, "codigooperacao"),
    )


@job
def applicants_per_store(
    spark: SparkSession, data_dir: str, *, rules: IntakeRules = DEFAULT_RULES
) -> DataFrame:
    """Count distinct applicants per hour and store, attributing each to the store of their first proposal."""
    return applicants.hourly_counts(
        read_feed(spark, data_dir), read_routes(spark, data_dir, rules), rules
    )


@job
def store_code_resolution(
    spark: SparkSession, data_dir: str, *, rules: IntakeRules = DEFAULT_RULES
) -> DataFrame:
    """Report how each store code resolves, to identify codes whose applicants are dropped or double-counted."""
    proposals_df = read_table(spark, data_dir, "propostas")
    return applicants.code_resolution(proposals_df, read_routes(spark, data_dir, rules))


@job
def intake_funnel(
    spark: SparkSession, data_dir: str, *, rules: IntakeRules = DEFAULT_RULES
) -> DataFrame:
    """Count the proposals remaining after each intake step, per hour."""
    return applicants.funnel(
        read_feed(spark, data_dir), read_routes(spark, data_dir, rules), rules
    )


@job
def late_proposals(
    spark: SparkSession, data_dir: str, *, grace: timedelta = GRACE
) -> DataFrame:
    """Report the proposals that arrived more than ``grace`` after the end of their hourly window."""
    return applicants.late_arrivals(read_feed(spark, data_dir), grace)


@job
def approx_applicant_reach(
    spark: SparkSession, data_dir: str, *, rules: IntakeRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate distinct applicants per store code. Summing hourly counts would overcount repeat applicants."""
    return applicants.estimated_reach(read_table(spark, data_dir, "propostas"), rules)
