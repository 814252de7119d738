"""Call the proposal service and land every raw response.

Each request is a DataFrame row, sent from a Spark task. Responses are persisted before parsing, so downstream
stages never call the service again. Requests are read-only, so task retries are safe.
"""

import json
import logging
import time
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from http.client import HTTPException
from urllib.error import HTTPError

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    struct,
    to_json,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firstbill.functions.dates import format_instant
from firstbill.operators import responses
from firstbill.operators.frames import broadcast_if_small
from firstbill.operators.ordering import batch_keys, with_row_numbers
from firstbill.operators.responses import (
    BATCH_SIZE,
    ERROR_KEY,
    LIST_SERVICE,
    MAX_RETRIES,
    VARIABLES_SERVICE,
)
from firstbill.sources import files, schemas
from firstbill.sources.tables import create_literal_table, table_path
from firstbill.sources.workspace import materialize, ship_package

log = logging.getLogger(__name__)

# Takes a request (``servico``, JSON ``payload`` and ``tentativa``) and returns the response body.
Transport = Callable[[Mapping], str | None]

LANDING_SCHEMA = f"{schemas.INTAKE_TABLES['api_respostas']}, payload string"

# Approximate number of requests that each connection buffers in memory at a time.
REQUESTS_PER_CHUNK = 5000


@dataclass(frozen=True)
class HttpTransport:
    """Transport that POSTs each payload to its service's URL."""

    addresses: Mapping[str, str]
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 60.0

    def __call__(self, request: Mapping) -> str:
        headers = {"Content-Type": "application/json", **self.headers}
        http_request = urllib.request.Request(
            self.addresses[request["servico"]], request["payload"].encode(), headers
        )
        try:
            with urllib.request.urlopen(
                http_request, timeout=self.timeout_seconds
            ) as response:
                return response.read().decode(errors="replace")
        except HTTPError as error:
            return error.read().decode(errors="replace")


def build_period_payload(start: Column, end: Column) -> Column:
    return to_json(
        struct(
            format_instant(start).alias("instanteInicio"),
            format_instant(end).alias("instanteFim"),
        )
    )


def build_ids_payload(ids: Column) -> Column:
    return to_json(struct(ids.alias("codigoOperacao")))


def build_list_requests(hours_df: DataFrame, num_slices: int = 1) -> DataFrame:
    """Build proposal list requests for each ``janela``. More slices keep responses small for high-volume hours."""
    if num_slices < 1 or 3600 % num_slices:
        raise ValueError(
            f"an hour can't be cut into {num_slices} slices of whole seconds"
        )
    slices_df = (
        hours_df.select("janela")
        .distinct()
        .withColumn("slice", explode(sequence(lit(0), lit(num_slices - 1))))
    )
    slice_duration = timedelta(hours=1) / num_slices
    start = col("janela") + lit(slice_duration) * col("slice")
    payload = build_period_payload(
        start, start + lit(slice_duration - timedelta(milliseconds=1))
    )
    return slices_df.select(
        lit(LIST_SERVICE).alias("servico"), "janela", payload.alias("payload")
    )


def build_variables_requests(
    proposals_df: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Build variables requests for the given proposals, batching their IDs within each hour."""
    payload = build_ids_payload(col("codes"))
    batches_df = batch_keys(proposals_df, ["janela"], "codigooperacao", batch_size)
    return batches_df.select(
        lit(VARIABLES_SERVICE).alias("servico"), "janela", payload.alias("payload")
    )


def _is_successful_response(body: str | None) -> bool:
    try:
        response = json.loads(body or "")
    except ValueError:
        return False
    return isinstance(response, dict) and ERROR_KEY not in response


@dataclass(frozen=True)
class ProposalService:
    """Client for the proposal service, limited to ``connections`` concurrent requests."""

    transport: Transport
    connections: int = 8
    max_retries: int = MAX_RETRIES
    first_pause_seconds: float = 0.5
    batch_size: int = BATCH_SIZE
    slices_per_hour: int = 1

    def _attempts(self, request: Mapping) -> Iterator[dict]:
        """Yield each attempt at a request, retrying with exponential backoff until success or ``max_retries``."""
        for retry in range(self.max_retries + 1):
            if retry:
                time.sleep(self.first_pause_seconds * 2 ** (retry - 1))
            attempt = {
                **request,
                "tentativa": retry + 1,
                "idresposta": request["idresposta"] + retry,
            }
            try:
                body = self.transport(attempt)
            except (OSError, HTTPException):
                body = None
            yield attempt | {"corpo": body, "recebido_em": datetime.now()}
            if _is_successful_response(body):
                return

    def send(self, requests_df: DataFrame, data_dir: str) -> None:
        """Send each request (``servico``, ``janela``, ``payload``) and append every attempt to the landing table."""
        spark = requests_df.sparkSession
        max_ids_df = read_landed_responses(spark, data_dir).agg(
            *(zeroifnull(F.max(name)) for name in ("idrequisicao", "idresposta"))
        )
        max_request_id, max_response_id = max_ids_df.first()
        numbered_df = with_row_numbers(
            requests_df, ["janela", "payload"], "number"
        ).withColumns(
            {
                "idrequisicao": max_request_id + 1 + col("number"),
                "idresposta": max_response_id
                + 1
                + col("number") * (self.max_retries + 1),
            }
        )
        arrow_schema = to_arrow_schema(StructType.fromDDL(LANDING_SCHEMA))

        def send_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Buffer the input first so large responses and queued requests can't block the worker's socket.
            for batch in list(batches):
                for request in batch.to_pylist():
                    yield pa.RecordBatch.from_pylist(
                        list(self._attempts(request)), arrow_schema
                    )

        ship_package(spark)
        num_partitions = max(
            self.connections, numbered_df.count() // REQUESTS_PER_CHUNK
        )
        responses_df = (
            numbered_df.repartition(num_partitions, "number")
            .mapInArrow(send_partition, LANDING_SCHEMA)
            .coalesce(self.connections)
        )
        responses_df.write.mode("append").parquet(table_path(data_dir, "api_respostas"))

    def fetch(self, hours_df: DataFrame, data_dir: str) -> DataFrame:
        """Fetch proposal lists and then variables for the given hours, and return all their landed responses.

        Only data without a usable response is requested, so a rerun backfills what is missing.
        """
        spark = hours_df.sparkSession
        hours_df = materialize(hours_df.select("janela").distinct())
        hour_keys_df = broadcast_if_small(hours_df)

        def read_responses() -> DataFrame:
            return (
                read_landed_responses(spark, data_dir)
                .join(hour_keys_df, "janela", "left_semi")
                .select(StructType.fromDDL(LANDING_SCHEMA).names)
            )

        completed_df = (
            responses.classify(read_responses())
            .where(col("status") == responses.USABLE)
            .select("payload")
        )
        log.info("asking for the lists of %d hours", hours_df.count())
        pending_requests_df = build_list_requests(hours_df, self.slices_per_hour).join(
            completed_df, "payload", "left_anti"
        )
        self.send(pending_requests_df, data_dir)

        pending_proposals_df = materialize(
            responses.find_pending_proposals(responses.classify(read_responses()))
        )
        log.info(
            "asking for the variables of %d proposals", pending_proposals_df.count()
        )
        self.send(
            build_variables_requests(pending_proposals_df, self.batch_size), data_dir
        )
        return read_responses()


def read_landed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed responses with their request payloads. The result is empty before the first fetch."""
    path = table_path(data_dir, "api_respostas")
    return (
        spark.read.schema(LANDING_SCHEMA).parquet(path)
        if files.exists(spark, path)
        else create_literal_table(spark, [], LANDING_SCHEMA)
    )
