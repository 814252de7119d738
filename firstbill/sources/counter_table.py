"""A versioned Parquet table of daily applicant counters.

Parquet has no ``MERGE``, so each load rewrites the affected days to a new folder (copy-on-write) and then commits
a small version manifest. The manifest maps each day to its folder and lists the committed batches. Readers see the
previous snapshot until the commit, so an interrupted load leaves the table unchanged. Assumes a single writer.
"""

import logging
from collections.abc import Collection
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit
from pyspark.sql.types import StructType

from firstbill.operators.upsert import additive_upsert
from firstbill.sources import files, schemas
from firstbill.sources.tables import create_literal_table, table_path, write_table

log = logging.getLogger(__name__)

SCHEMA = schemas.INTAKE_TABLES["base_captacao"]
DATE_COLUMN = "dt_carga"
KEY_COLUMNS = ("loja_id", DATE_COLUMN)
COUNTER_COLUMN = "qnd_cpf_consultados"


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    last_id: int = 0
    load_of_day: dict[str, str] = field(default_factory=dict)
    load_of_batch: dict[str, str] = field(default_factory=dict)


class CounterTable:
    """Counters keyed by store and day. Each named batch of counts is applied exactly once."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._versions = files.join(path, "versions")
        self._rows = files.join(path, "rows")
        self._staging = files.join(path, "staging")
        self._ledger = files.join(path, "ledger")

    @classmethod
    def open(cls, path: str, initial_df: DataFrame) -> "CounterTable":
        """Open the table at ``path``, initialising it from ``initial_df`` if it doesn't exist."""
        table = cls(initial_df.sparkSession, path)
        version = table._current()
        if version.number == 0:
            table._commit(version, uuid4().hex, initial_df, [])
        return table

    def batches(self) -> set[str]:
        """Return the names of the committed batches."""
        return set(self._current().load_of_batch)

    def read(self) -> DataFrame:
        version = self._current()
        return self._read_days(version, version.load_of_day)

    def ledger(self, batches: Collection[str], schema: StructType) -> DataFrame:
        """Return the ledger entries of every load that included any of the given batches."""
        load_id_by_batch = self._current().load_of_batch
        paths = {table_path(self._ledger, load_id_by_batch[name]) for name in batches}
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else create_literal_table(self._spark, [], schema)
        )

    def add(
        self,
        batches: Collection[str],
        counts_df: DataFrame,
        ledger_df: DataFrame | None = None,
    ) -> bool:
        """Atomically add the counts of the given batches. Return False if all were already committed.

        ``ledger_df`` is written to the ledger as an audit trail of the records behind the counts.
        """
        version = self._current()
        committed_batches = set(batches) & set(version.load_of_batch)
        if committed_batches == set(batches):
            return False
        if committed_batches:
            raise ValueError(
                f"the counts include batches that were added before: {sorted(committed_batches)}"
            )

        load_id = uuid4().hex
        write_table(
            counts_df if ledger_df is None else ledger_df, self._ledger, load_id
        )
        staged_df = write_table(counts_df, self._staging, load_id)
        row_count_by_day = dict(
            staged_df.groupBy(col(DATE_COLUMN).cast("string")).count().collect()
        )
        log.info("staged %d store-days", sum(row_count_by_day.values()))
        target_df = self._read_days(version, row_count_by_day)
        if row_count_by_day:
            target_df = additive_upsert(
                target_df, staged_df, KEY_COLUMNS, COUNTER_COLUMN, version.last_id
            )
        self._commit(version, load_id, target_df, batches)
        files.remove(self._spark, table_path(self._staging, load_id))
        return True

    def _current(self) -> _TableVersion:
        manifest_names = files.list_names(self._spark, self._versions)
        if not manifest_names:
            return _TableVersion()
        return _TableVersion(
            **files.read_json(
                self._spark, files.join(self._versions, manifest_names[-1])
            )
        )

    def _read_days(self, version: _TableVersion, days: Collection[str]) -> DataFrame:
        """Read the given days in a single scan, excluding rows superseded by later loads."""
        load_id_by_day = {
            day: version.load_of_day[day] for day in version.load_of_day.keys() & days
        }
        if not load_id_by_day:
            return create_literal_table(self._spark, [], SCHEMA)
        paths = [
            table_path(self._rows, load_id) for load_id in set(load_id_by_day.values())
        ]
        df = self._spark.read.schema(f"{SCHEMA}, load string").parquet(*paths)
        min_date, max_date = (
            lit(bound(load_id_by_day)).cast("date") for bound in (min, max)
        )
        is_current = concat_ws(" ", col(DATE_COLUMN).cast("string"), "load").isin(
            *map(" ".join, load_id_by_day.items())
        )
        return df.filter(
            col(DATE_COLUMN).between(min_date, max_date) & is_current
        ).drop("load")

    def _commit(
        self,
        previous: _TableVersion,
        load_id: str,
        df: DataFrame,
        batches: Collection[str],
    ) -> None:
        written_df = write_table(
            df.withColumn("load", lit(load_id)).sortWithinPartitions(DATE_COLUMN),
            self._rows,
            load_id,
        )
        max_id_by_day = dict(
            written_df.groupBy(col(DATE_COLUMN).cast("string"))
            .agg(F.max("id"))
            .collect()
        )
        version = _TableVersion(
            number=previous.number + 1,
            last_id=max([previous.last_id, *max_id_by_day.values()]),
            load_of_day=previous.load_of_day | dict.fromkeys(max_id_by_day, load_id),
            load_of_batch=previous.load_of_batch | dict.fromkeys(batches, load_id),
        )
        path = files.join(self._versions, f"{version.number:010d}.json")
        files.write_json_atomic(self._spark, path, asdict(version))
        log.info(
            "published version %d of the counters, with %d days rewritten",
            version.number,
            len(max_id_by_day),
        )
