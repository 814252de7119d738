"""Parse raw proposal service responses into rows.

The list service returns the proposals in an hourly window; the variables service returns their applicant and store.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    ceil,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    flatten,
    from_json,
    get,
    json_object_keys,
    lit,
    map_entries,
    pmod,
    posexplode,
    reverse,
    sequence,
    transform,
    when,
    xxhash64,
)

from firstbill.operators.frames import with_column_computed_once
from firstbill.session import run_concurrently
from firstbill.sources.workspace import store

LIST_SERVICE = "LISTA"
VARIABLES_SERVICE = "VARIAVEIS"
USABLE = "usable"
ERROR = "error"
MALFORMED = "malformed"
ERROR_KEY = "errorMessage"
MAX_RETRIES = 5
BATCH_SIZE = 20

HEADER_FIELDS = (
    "codigoOperacao",
    "codigoProposta",
    "instante",
    "instanteFim",
    "nomePolitica",
    "resultado",
)
HEADER_COLUMNS = tuple(field.lower() for field in HEADER_FIELDS)
PROPOSAL_KEY = ["janela", "codigooperacao"]
DETAIL_COLUMNS = ("janela", *HEADER_COLUMNS, "cpftitular", "codigoloja")

# Keys with more than MAX_PLAIN_REPEATS rows on both sides use a salted join, in blocks of about BLOCK_ROWS rows.
MAX_PLAIN_REPEATS, BLOCK_ROWS = 16, 500
_SALTED_JOIN_KEY = [*PROPOSAL_KEY, "header_block", "answer_block"]

# Maps output column names to their keys in the service response.
VARIABLE_KEYS = {
    "cpftitular": "PROP_CPF_TITULAR",
    "codigoloja": "PROP_COD_LOJA",
    "prop_valor_renda_bruta": "PROP_VALOR_RENDA_BRUTA",
    "prop_cep_residencial": "PROP_CEP_RESIDENCIAL",
    "prop_data_nascimento_titular": "PROP_DATA_NASCIMENTO_TITULAR",
}

LIST_BODY_SCHEMA = (
    "quantidadeTotal double, propostas array<struct<codigoOperacao bigint, codigoProposta string, "
    "instante string, instanteFim string, nomePolitica string, resultado string>>"
)
VARIABLES_BODY_SCHEMA = "propostas array<struct<codigoOperacao bigint, proposta struct<entradas array<map<string, string>>>>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _is_single_json_object(body: Column) -> Column:
    """Check that the body is exactly one JSON object.

    Spark's parser ignores anything after the first complete value, so the body is wrapped in an array that
    ends in a sentinel. The sentinel is parsed as the second element only if the body is exactly one value.
    It is the hash of the body, so the body can't contain it.
    """
    sentinel = xxhash64(body).cast("string")
    wrapped = concat(lit("["), body, lit(',{"_end":"'), sentinel, lit('"}]'))
    parsed = from_json(wrapped, "array<struct<_end string>>", _STRICT_JSON_OPTIONS)
    return exists(
        array(parsed),
        lambda values: get(values, 0).isNotNull()
        & get(values, 1)["_end"].eqNullSafe(sentinel),
    )


def response_status(body: Column) -> Column:
    """Classify a body as malformed (not one JSON object), error (has the error key, even if null) or usable."""
    # Only extract keys from the few bodies that could contain the error key, literally or Unicode-escaped.
    may_have_error_key = body.contains(ERROR_KEY) | body.rlike(r"\\u00[4-7]")
    return (
        when(~_is_single_json_object(body), MALFORMED)
        .when(
            may_have_error_key & array_contains(json_object_keys(body), ERROR_KEY),
            ERROR,
        )
        .otherwise(USABLE)
    )


def classify(responses: DataFrame) -> DataFrame:
    """Add each response's ``status``. The other operators in this module expect classified responses."""
    return with_column_computed_once(responses, "status", response_status(col("corpo")))


def rejects(classified_df: DataFrame) -> DataFrame:
    """Return error and malformed responses with all their columns, renaming ``status`` to ``reason``."""
    return classified_df.filter(col("status") != USABLE).withColumnRenamed(
        "status", "reason"
    )


def _parse_bodies(classified_df: DataFrame, service: str, schema: str) -> DataFrame:
    usable_df = classified_df.filter(
        (col("servico") == service) & (col("status") == USABLE)
    )
    return with_column_computed_once(
        usable_df, "body", from_json("corpo", schema, _STRICT_JSON_OPTIONS)
    )


def _explode_items(parsed_df: DataFrame) -> DataFrame:
    items_df = parsed_df.select(
        "idresposta", "janela", posexplode("body.propostas").alias("position", "item")
    )
    return items_df.select(
        "idresposta", (col("position") + 1).alias("item_no"), "janela", "item"
    )


def headers(classified_df: DataFrame) -> DataFrame:
    """Extract one header row per proposal from usable list responses."""
    parsed_df = _parse_bodies(classified_df, LIST_SERVICE, LIST_BODY_SCHEMA).filter(
        col("body.quantidadeTotal") > 0
    )
    fields = {field.lower(): col("item")[field] for field in HEADER_FIELDS}
    return _explode_items(parsed_df).withColumns(fields).drop("item")


def variables(classified_df: DataFrame) -> DataFrame:
    """Extract one row per proposal from usable variables responses, keeping the last value of duplicate keys."""
    items_df = _explode_items(
        _parse_bodies(classified_df, VARIABLES_SERVICE, VARIABLES_BODY_SCHEMA)
    )
    variable_maps = array_compact("item.proposta.entradas")
    items_df = items_df.withColumn(
        "latest_first", reverse(flatten(transform(variable_maps, map_entries)))
    )

    def get_last_value(key: str) -> Column:
        position = array_position("latest_first.key", key).cast("int")
        return get("latest_first", position - 1)["value"]

    values = {name: get_last_value(key) for name, key in VARIABLE_KEYS.items()}
    return items_df.withColumns(
        {"codigooperacao": col("item.codigoOperacao"), **values}
    ).drop("item", "latest_first")


def _find_skewed_keys(headers_df: DataFrame, variables_df: DataFrame) -> DataFrame:
    """Return the join keys that are skewed on both sides, with the number of salt blocks each side needs."""

    def count_blocks(df: DataFrame, output_col: str) -> DataFrame:
        key_counts = (
            df.groupBy(PROPOSAL_KEY).count().filter(col("count") > MAX_PLAIN_REPEATS)
        )
        return key_counts.select(
            *PROPOSAL_KEY, ceil(col("count") / BLOCK_ROWS).cast("int").alias(output_col)
        )

    return store(
        count_blocks(headers_df, "header_block").join(
            count_blocks(variables_df, "answer_block"), PROPOSAL_KEY
        )
    )


def _salt_and_replicate(
    df: DataFrame, skewed_keys: DataFrame, salt_col: str, other_salt_col: str
) -> DataFrame:
    """Salt each row that has a skewed key, and replicate it for every salt value on the other side."""
    salted_df = df.join(skewed_keys, PROPOSAL_KEY).withColumn(
        salt_col, pmod(F.hash("idresposta", "item_no"), col(salt_col))
    )
    salted_df = salted_df.withColumn(
        other_salt_col, explode(sequence(lit(0), col(other_salt_col) - 1))
    )
    # An explicit partition count stops AQE from coalescing these partitions based on their small input size.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return salted_df.repartition(num_partitions, *_SALTED_JOIN_KEY)


def pair(headers_df: DataFrame, variables_df: DataFrame) -> DataFrame:
    """Join materialized headers to their applicant and store. Duplicate keys join many-to-many.

    Adaptive query execution (AQE) handles keys that are skewed on one side, but can't detect many-to-many
    fan-out. Keys that are skewed on both sides are therefore salted into blocks of bounded size.
    """

    def join_details(
        left: DataFrame, right: DataFrame, join_key: list[str]
    ) -> DataFrame:
        return left.join(
            right.select(*join_key, "cpftitular", "codigoloja"), join_key
        ).select(*DETAIL_COLUMNS)

    skewed_keys = _find_skewed_keys(headers_df, variables_df)
    if skewed_keys.isEmpty():
        return join_details(headers_df, variables_df, PROPOSAL_KEY)
    salted_headers_df = _salt_and_replicate(
        headers_df, skewed_keys, "header_block", "answer_block"
    )
    salted_variables_df = _salt_and_replicate(
        variables_df, skewed_keys, "answer_block", "header_block"
    )
    non_skewed_df = join_details(
        headers_df.join(skewed_keys, PROPOSAL_KEY, "left_anti"),
        variables_df,
        PROPOSAL_KEY,
    )
    return non_skewed_df.unionByName(
        join_details(salted_headers_df, salted_variables_df, _SALTED_JOIN_KEY)
    )


def join_proposal_details(classified_df: DataFrame) -> DataFrame:
    """Join the headers and variables of all usable responses, parsing each body only once."""
    return pair(
        *run_concurrently(
            classified_df.sparkSession,
            store,
            [headers(classified_df), variables(classified_df)],
        )
    )


def find_pending_proposals(classified_df: DataFrame) -> DataFrame:
    """Return the listed proposals that have no usable variables response."""
    headers_df = headers(classified_df).filter(col("codigooperacao").isNotNull())
    received_keys = variables(classified_df).select(PROPOSAL_KEY).distinct()
    counts = headers_df.groupBy(PROPOSAL_KEY).agg(count("*").alias("n_listed"))
    return counts.join(received_keys, PROPOSAL_KEY, "left_anti")


def summarize_request_outcomes(
    classified_df: DataFrame, max_retries: int = MAX_RETRIES
) -> DataFrame:
    """Count each request's responses by status, and report if it succeeded first time, on a retry or not at all."""
    status = col("status")
    first_success = col("first_good_attempt")
    requests_df = classified_df.groupBy("idrequisicao").agg(
        count_distinct("tentativa").alias("n_attempts"),
        *(
            count_if(status == value).alias(f"n_{value}")
            for value in (USABLE, ERROR, MALFORMED)
        ),
        F.min(when(status == USABLE, col("tentativa"))).alias("first_good_attempt"),
    )
    outcome = (
        when(first_success <= 1, "ok")
        .when(first_success <= 1 + max_retries, "retried")
        .otherwise("failed")
    )
    return requests_df.withColumn("outcome", outcome)
