"""Score applicants as they arrive."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from firstbill.catalog import job
from firstbill.models.dataset import DatasetConfig
from firstbill.plans.modelling import DEFAULT_SETUP, load_or_train_scorecard
from firstbill.sources import files, schemas
from firstbill.sources.tables import FILES_PER_BATCH, stream_table, table_path
from firstbill.sources.workspace import resolve_output_folder
from firstbill.streaming.running import run_stream


@job
def stream_score_applicants(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: timedelta | None = None,
    setup: DatasetConfig = DEFAULT_SETUP,
) -> DataFrame:
    """Score a stream of raw applicant rows with a saved model and return all scores so far.

    A model is trained only if none exists in ``model_dir``, so restarts reuse the same model. Scoring is
    stateless, and the file sink commits each micro-batch exactly once.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_score_applicants")
    scorecard = load_or_train_scorecard(
        spark, data_dir, model_dir or files.join(folder, "model"), setup
    )
    scores_df = scorecard.score(
        stream_table(spark, data_dir, schemas.ANALYSIS_TABLE, files_per_batch)
    )
    path = table_path(folder, "streamed_scores")
    run_stream(
        scores_df.writeStream.format("parquet").option("path", path),
        folder,
        "scores",
        every,
    )
    return spark.read.schema(scores_df.schema).parquet(path)
