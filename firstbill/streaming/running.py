"""Run streaming queries and persist their micro-batches."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from firstbill.sources import files
from firstbill.sources.tables import create_literal_table

log = logging.getLogger(__name__)

_PROGRESS_INTERVAL_SECONDS = 5


def run_stream(
    writer: DataStreamWriter, folder: str, name: str, interval: timedelta | None = None
) -> None:
    """Process the available data and return, or keep running at the given trigger interval.

    The checkpoint is stored in the job's output folder, so the next run resumes where this one stopped.
    Logs a warning when the watermark drops rows.
    """
    trigger = (
        {"processingTime": f"{interval.total_seconds()} seconds"}
        if interval
        else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", files.join(folder, "progress", name))
        .trigger(**trigger)
        .start()
    )
    try:
        terminated, last_logged_batch_id = False, -1
        while not terminated:
            terminated = query.awaitTermination(_PROGRESS_INTERVAL_SECONDS)
            for progress in query.recentProgress:
                num_dropped = sum(
                    state.numRowsDroppedByWatermark for state in progress.stateOperators
                )
                if num_dropped and progress.batchId > last_logged_batch_id:
                    last_logged_batch_id = progress.batchId
                    log.warning(
                        "batch %d of %s dropped %d rows of hours that had closed",
                        last_logged_batch_id,
                        name,
                        num_dropped,
                    )
    finally:
        query.stop()


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch to a table. A replayed batch overwrites its own partition."""
    df.write.mode("overwrite").parquet(files.join(path, f"batch={batch_id}"))


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not files.exists(spark, path):
        return create_literal_table(spark, [], schema)
    return (
        spark.read.schema(schema).parquet(path).select(StructType.fromDDL(schema).names)
    )
