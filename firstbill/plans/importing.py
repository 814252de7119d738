"""Ingestion of an analyst's delimited text export into a data folder."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from firstbill.catalog import job
from firstbill.operators.roles import ColumnRoles
from firstbill.sources import files
from firstbill.sources.delimited import MISSING_TOKENS, import_delimited
from firstbill.sources.schemas import ANALYSIS_TABLE, ROW_KEY
from firstbill.sources.tables import write_table
from firstbill.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)

# Columns whose types can't be inferred: identifiers, amounts parsed during cleaning, and monetary values.
DECLARED_TYPES = {
    **dict.fromkeys((ROW_KEY, "prop_cep_residencial"), "bigint"),
    **dict.fromkeys(("cpf", "prop_cpf_titular", *ColumnRoles.amounts), "string"),
    **dict.fromkeys(
        ("vlr_entrada", "limite", "prop_ns_lim_cp", "prop_ns_lim_lp"), "decimal(18,2)"
    ),
    "score_bv": "double",
}


@job
def import_analysis_file(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    file_name: str = f"{ANALYSIS_TABLE}.csv",
    missing: tuple[str, ...] = MISSING_TOKENS,
    must_split: bool = False,
) -> DataFrame:
    """Import a semicolon-delimited export as the analysis table used for profiling, cleaning and modelling.

    If the export has no row key, a surrogate key is generated that increases monotonically within each file.
    Unparseable numbers become null, and their counts are logged. A file with multiline values is read in a single
    task; set ``must_split`` to reject it instead.
    """
    parse_failures = Observation()
    df = import_delimited(
        spark,
        files.join(data_dir, file_name),
        DECLARED_TYPES,
        missing,
        must_split,
        parse_failures,
    )
    if ROW_KEY not in df.columns:
        df = df.select((monotonically_increasing_id() + 1).alias(ROW_KEY), "*")
    analysis_df = write_table(
        df,
        resolve_output_folder(spark, output_dir, "import_analysis_file"),
        ANALYSIS_TABLE,
    )
    for name, count in parse_failures.get.items():
        if count:
            log.warning("%d values of %s could not be read, and are null", count, name)
    return analysis_df
