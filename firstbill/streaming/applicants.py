"""Count applicants from a stream of proposals.

State holds the first proposal per applicant and open hourly window. A window closes once arrival times pass its
deadline; it is then emitted exactly once and its state is evicted. A proposal's own arrival time determines
whether it is late, and available input is sorted by arrival time before aggregation, so results do not depend
on how a backlog is split into files and micro-batches.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when, window

from firstbill.catalog import job
from firstbill.functions.dates import as_event_time, timestamp_ntz_literal
from firstbill.operators import applicants
from firstbill.operators.applicants import GRACE, HOUR, IntakeRules
from firstbill.operators.frames import union_all
from firstbill.plans.intake import open_counters, settle_hours
from firstbill.plans.proposals import DEFAULT_RULES, read_routes
from firstbill.sources import files
from firstbill.sources.tables import (
    FILES_PER_BATCH,
    read_table,
    stream_table,
    table_path,
)
from firstbill.sources.workspace import materialize, resolve_output_folder
from firstbill.streaming.backlog import OrderedFeed, piece
from firstbill.streaming.running import read_batches, run_stream, write_batch

ARRIVAL_TIME_COLUMN = "recebido_em"
END_OF_FEED = datetime.max

_COUNTED_COLUMNS = (
    "codigooperacao",
    "instante",
    "nomepolitica",
    "cpftitular",
    "codigoloja",
    ARRIVAL_TIME_COLUMN,
)


def stream_first_proposals(
    feed_df: DataFrame, rules: IntakeRules, grace: timedelta
) -> DataFrame:
    """Return a stream of the hour and store code of each applicant's first proposal, emitted as each window closes."""
    is_eligible = rules.is_application() & (
        col(ARRIVAL_TIME_COLUMN) <= applicants.deadline(grace)
    )
    # Keep ineligible rows with null grouping keys so they still advance the watermark.
    proposals_df = applicants.timed(feed_df).select(
        as_event_time(
            when(is_eligible, col("instant")).otherwise(col(ARRIVAL_TIME_COLUMN))
        ).alias("event_time"),
        *(when(is_eligible, col(name)).alias(name) for name in (HOUR, "cpftitular")),
        "instant",
        "codigooperacao",
        "codigoloja",
    )
    # Spark uses the minimum of the two watermarks, so a future-dated proposal can't close windows early.
    arrivals_df = feed_df.select(
        as_event_time(col(ARRIVAL_TIME_COLUMN)).alias("event_time")
    )
    # The deadline is inclusive, so keep the window open for one extra millisecond.
    watermark_delay = f"{grace // timedelta(milliseconds=1) + 1} milliseconds"
    return (
        union_all(
            df.withWatermark("event_time", watermark_delay)
            for df in (proposals_df, arrivals_df)
        )
        .groupBy(window("event_time", "1 hour"), HOUR, "cpftitular")
        .agg(applicants.first_store().alias("codigoloja"))
    )


def advance_watermark(
    spark: SparkSession, output_dir: str, stream_name: str, now: datetime
) -> None:
    """Write a heartbeat telling a stream, once it has caught up, that no more data will arrive from before ``now``.

    No data arrives while the stores are closed, so a scheduler calls this to close the day's last window.
    """
    heartbeat_df = spark.range(1, numPartitions=1).select(
        timestamp_ntz_literal(now).alias(ARRIVAL_TIME_COLUMN)
    )
    heartbeat_df.write.mode("append").parquet(
        files.join(output_dir, "clock", stream_name)
    )


@dataclass(frozen=True)
class _HourlyCountStream:
    """A named stream of per-store applicant counts for closed hourly windows."""

    spark: SparkSession
    data_dir: str
    folder: str
    name: str
    rules: IntakeRules
    grace: timedelta
    files_per_batch: int

    def _landing(self) -> DataFrame:
        """Stream all new proposals and heartbeats in one batch, since any unread file may hold the earliest arrival."""
        heartbeat_dir = files.join(self.folder, "clock", self.name)
        files.make_folder(self.spark, heartbeat_dir)
        heartbeats_df = self.spark.readStream.schema(
            f"{ARRIVAL_TIME_COLUMN} timestamp_ntz"
        ).parquet(heartbeat_dir)
        proposals_df = stream_table(
            self.spark, self.data_dir, "propostas", files_per_batch=None
        )
        return union_all(
            [proposals_df.select(*_COUNTED_COLUMNS, piece()), heartbeats_df]
        )

    def deliver(
        self,
        sink: Callable[[DataFrame, int], None],
        close: bool,
        every: timedelta | None,
    ) -> None:
        """Run the stream and write to ``sink``. With ``close``, permanently end the feed after the available data."""
        if self.spark.conf.get("spark.sql.streaming.multipleWatermarkPolicy") != "min":
            raise RuntimeError(
                "spark.sql.streaming.multipleWatermarkPolicy must be min"
            )

        def write_counts(first_proposals_df: DataFrame, batch_id: int) -> None:
            # Evaluate the full micro-batch exactly once, because evaluating it is what commits the state.
            counts_df = materialize(
                applicants.count_by_code(first_proposals_df.dropna(subset=HOUR))
            )
            if not counts_df.isEmpty():
                sink(
                    applicants.credit_stores(
                        counts_df, read_routes(self.spark, self.data_dir, self.rules)
                    ),
                    batch_id,
                )

        landing_df = self._landing()
        ordered_dir = files.join(self.folder, "ordered", self.name)
        feed = OrderedFeed(
            self.spark,
            ordered_dir,
            [ARRIVAL_TIME_COLUMN, "codigooperacao"],
            self.files_per_batch,
        )
        counts_writer = stream_first_proposals(
            feed.follow(landing_df), self.rules, self.grace
        ).writeStream.foreachBatch(write_counts)

        def process_backlog(backlog_df: DataFrame, backlog_id: int) -> None:
            feed.release(
                backlog_df,
                backlog_id,
                lambda: run_stream(counts_writer, self.folder, self.name),
            )

        num_input_files = len(
            read_table(self.spark, self.data_dir, "propostas").inputFiles()
        )
        close_marker_path = files.join(self.folder, "closed", f"{self.name}.json")
        is_closed = files.exists(self.spark, close_marker_path)
        if is_closed and (
            every
            or files.read_json(self.spark, close_marker_path)["files"]
            != num_input_files
        ):
            raise RuntimeError(
                f"the feed in {self.folder} was closed, and would drop new proposals; use a new folder"
            )
        if is_closed or close and not every:
            if not is_closed:
                files.write_json_atomic(
                    self.spark, close_marker_path, {"files": num_input_files}
                )
            advance_watermark(self.spark, self.folder, self.name, END_OF_FEED)
        run_stream(
            landing_df.writeStream.foreachBatch(process_backlog),
            self.folder,
            f"{self.name}_landing",
            every,
        )


@job
def stream_hourly_applicants(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    grace: timedelta = GRACE,
    files_per_batch: int = FILES_PER_BATCH,
    close: bool = False,
    every: timedelta | None = None,
    rules: IntakeRules = DEFAULT_RULES,
) -> DataFrame:
    """Count distinct applicants per store and hour from a stream, excluding late proposals.

    Processes the available data, or keeps running at the ``every`` trigger interval. The next run with the same
    ``output_dir`` resumes any open windows. With ``close``, or without an ``output_dir`` to resume from, the feed
    is treated as complete and its remaining windows are emitted too.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_hourly_applicants")
    path = table_path(folder, "hourly_applicants")
    stream = _HourlyCountStream(
        spark, data_dir, folder, "hourly_applicants", rules, grace, files_per_batch
    )
    stream.deliver(
        lambda counts_df, batch_id: write_batch(counts_df, path, batch_id),
        close or not output_dir,
        every,
    )
    return read_batches(
        spark, path, f"{HOUR} timestamp_ntz, loja_id bigint, applicants bigint"
    )


@job
def stream_daily_counters(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    grace: timedelta = GRACE,
    files_per_batch: int = FILES_PER_BATCH,
    close: bool = False,
    every: timedelta | None = None,
    rules: IntakeRules = DEFAULT_RULES,
) -> DataFrame:
    """Update the daily counters from a stream, adding each hourly window exactly once as it closes.

    Resuming, ``close`` and ``every`` work as in ``stream_hourly_applicants``. Returns the counter table.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_daily_counters")
    counters = open_counters(spark, data_dir, folder)
    stream = _HourlyCountStream(
        spark, data_dir, folder, "daily_counters", rules, grace, files_per_batch
    )
    stream.deliver(
        lambda counts_df, _: settle_hours(counters, counts_df),
        close or not output_dir,
        every,
    )
    return counters.read()
