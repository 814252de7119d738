"""Intermediate results. They go to the shared folder in ``spark.checkpoint.dir`` and so outlive executors."""

import atexit
import io
import shutil
import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4
from zipfile import ZipFile

from pyspark.sql import DataFrame, SparkSession

from firstbill.sources import files

Materializer = Callable[[DataFrame], DataFrame]

_ARCHIVE_NAME = "firstbill.zip"
_ship_package_lock = threading.Lock()


def _create_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="firstbill-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Local sessions default to a temporary folder deleted on exit."""
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not configured_dir and context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        context.setCheckpointDir(configured_dir or _create_temp_folder())
    return configured_dir or context.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, requested: str | None, job: str) -> str:
    """Return the requested output folder, defaulting to a unique path under the checkpoint folder."""
    return (
        str(requested)
        if requested
        else files.join(get_checkpoint_folder(spark), f"{job}-{uuid4().hex}")
    )


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to compute it once and truncate its lineage, for reuse by downstream steps."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, enabling column pruning and accurate size statistics for joins."""
    return _write_and_read(df, resolve_output_folder(df.sparkSession, None, "table"))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``store`` that writes to a temporary folder, deleted when the context exits."""
    folder = resolve_output_folder(spark, None, "scratch")
    files.make_folder(spark, folder)
    try:
        yield lambda df: _write_and_read(df, files.join(folder, uuid4().hex))
    finally:
        files.remove(spark, folder)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors once per application, so tasks can import it without installing it."""
    package_dir = Path(__file__).parents[1]
    with _ship_package_lock:
        # If the package isn't a folder, it was loaded from an archive that spark-submit already distributed.
        if not package_dir.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        path = files.join(resolve_output_folder(spark, None, "package"), _ARCHIVE_NAME)
        files.write_atomic(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))
