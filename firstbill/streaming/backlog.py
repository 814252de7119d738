"""Feed a backlog to a stream in sorted order.

The file stream source orders files by modification time, which is unrelated to row order. The backlog is therefore
range-partitioned into staging files, which are moved into the stream's source folder one batch at a time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, xxhash64

from firstbill.sources import files

_CHUNK = "piece"


def piece() -> Column:
    """Return a hash that identifies each row's input split by file path and block offset."""
    return xxhash64("_metadata.file_path", "_metadata.file_block_start").alias(_CHUNK)


def _parse_partition_index(part_file: str) -> int:
    return int(part_file.split("-")[1])


@dataclass(frozen=True)
class OrderedFeed:
    """A copy of a feed in ``folder`` that delivers each backlog as consecutive batches, ordered by ``order``."""

    spark: SparkSession
    folder: str
    order: Sequence[str]
    files_per_batch: int

    def __post_init__(self):
        if self.files_per_batch < 1:
            raise ValueError(
                f"a batch needs one file or more, not {self.files_per_batch}"
            )

    def follow(self, landing_df: DataFrame) -> DataFrame:
        """Return a stream that reads the rows of ``landing_df`` as they are released."""
        released_dir = files.join(self.folder, "released")
        files.make_folder(self.spark, released_dir)
        return self.spark.readStream.schema(landing_df.drop(_CHUNK).schema).parquet(
            released_dir
        )

    def release(
        self, backlog_df: DataFrame, backlog_id: int, consume: Callable[[], None]
    ) -> None:
        """Release a backlog in batches, calling ``consume`` after each. A replay resumes where it stopped."""
        # Range boundaries are sampled and may differ on replay, so partition each backlog only once.
        manifest_path = files.join(self.folder, "waiting", f"{backlog_id}.json")
        if not files.exists(self.spark, manifest_path):
            attempt_id = uuid4().hex
            batches = self._write_batches(
                backlog_df, files.join(self.folder, "waiting", attempt_id)
            )
            files.write_json_atomic(
                self.spark, manifest_path, {"attempt": attempt_id, "batches": batches}
            )
        manifest = files.read_json(self.spark, manifest_path)
        for batch in manifest["batches"]:
            for name in batch:
                if not files.exists(
                    self.spark, target := files.join(self.folder, "released", name)
                ):
                    files.move(
                        self.spark,
                        files.join(self.folder, "waiting", manifest["attempt"], name),
                        target,
                    )
            consume()

    def _write_batches(self, backlog_df: DataFrame, path: str) -> list[list[str]]:
        """Write one range partition per input split and return the file names of each batch.

        A backlog that fits in a single batch needs no ordering and is not repartitioned.
        """
        df = backlog_df.drop(_CHUNK)
        num_splits = backlog_df.agg(count_distinct(_CHUNK)).first()[0]
        if num_splits <= self.files_per_batch:
            df.write.parquet(path, compression="zstd")
            return [files.list_names(self.spark, path)]
        df.repartitionByRange(num_splits, *self.order).write.parquet(
            path, compression="zstd"
        )
        part_files = sorted(
            files.list_names(self.spark, path), key=_parse_partition_index
        )
        return [
            list(batch)
            for _, batch in groupby(
                part_files,
                lambda name: _parse_partition_index(name) // self.files_per_batch,
            )
        ]
