"""Join proposal headers with their variables as raw responses arrive.

Either side may arrive first, with an unbounded delay. A stream-stream join would have to keep both sides in
state indefinitely, with all rows of a hot key in one task. Instead, each micro-batch persists its records to
tables partitioned by day and uses a batch join to match them with stored records from the same hours.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from firstbill.catalog import job
from firstbill.functions.dates import timestamp_ntz_literal
from firstbill.operators import responses
from firstbill.session import run_concurrently
from firstbill.sources import files, schemas
from firstbill.sources.tables import (
    FILES_PER_BATCH,
    stream_table,
    table_path,
    write_partitions,
)
from firstbill.sources.workspace import resolve_output_folder
from firstbill.streaming.running import read_batches, run_stream, write_batch


def _remember(df: DataFrame, path: str, batch_id: int, days: list[date]) -> DataFrame:
    """Persist a micro-batch's records and return all stored records for ``days``, tagged with their batch IDs."""
    spark = df.sparkSession
    tagged_df = df.withColumns(
        {"day": col("janela").cast("date"), "batch": lit(batch_id).cast("bigint")}
    )
    write_partitions(tagged_df, path, "day", "batch")
    partition_dirs = set(files.list_names(spark, path)) & {f"day={day}" for day in days}
    if not partition_dirs:
        return tagged_df.limit(0)
    reader = spark.read.schema(tagged_df.schema).option("basePath", path)
    return reader.parquet(*(files.join(path, name) for name in partition_dirs))


def write_batch_pairs(batch_df: DataFrame, batch_id: int, folder: str) -> None:
    """Write the header-variables pairs completed by this micro-batch. Replaying a batch is idempotent."""
    hour = col("janela")
    hour_ranges = (
        batch_df.groupBy(hour.cast("date")).agg(F.min(hour), F.max(hour)).collect()
    )
    if not hour_ranges:
        return
    days, min_hours, max_hours = zip(*hour_ranges)
    in_hour_range = hour.between(
        timestamp_ntz_literal(min(min_hours)), timestamp_ntz_literal(max(max_hours))
    )

    classified_df = responses.classify(batch_df)
    write_batch(
        responses.rejects(classified_df), table_path(folder, "rejects"), batch_id
    )
    join_inputs = {
        "headers": responses.headers(classified_df),
        "variables": responses.variables(classified_df),
    }
    headers_df, variables_df = run_concurrently(
        batch_df.sparkSession,
        lambda name: _remember(
            join_inputs[name], table_path(folder, name), batch_id, days
        ).filter(in_hour_range),
        join_inputs,
    )
    is_current = col("batch") == batch_id
    is_earlier = col("batch") < batch_id
    pairs_df = responses.pair(
        headers_df.filter(is_current), variables_df.filter(is_current | is_earlier)
    ).unionByName(
        responses.pair(headers_df.filter(is_earlier), variables_df.filter(is_current))
    )
    write_batch(pairs_df, table_path(folder, "proposal_details"), batch_id)


@job
def stream_proposal_details(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: timedelta | None = None,
) -> DataFrame:
    """Join headers with their variables as responses arrive, quarantining errors and malformed bodies.

    Processes the available data and returns all pairs so far, or keeps running at the ``every`` trigger interval.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_proposal_details")
    responses_df = stream_table(spark, data_dir, "api_respostas", files_per_batch)
    writer = responses_df.writeStream.foreachBatch(
        lambda df, batch_id: write_batch_pairs(df, batch_id, folder)
    )
    run_stream(writer, folder, "proposal_details", every)
    return read_batches(
        spark,
        table_path(folder, "proposal_details"),
        f"janela timestamp_ntz, {schemas.PROPOSAL_SCHEMA}",
    )
