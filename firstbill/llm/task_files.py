"""Direct file I/O from Spark tasks, on any shared file system that PyArrow supports."""

import io
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote, unquote
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from firstbill.sources import files

_BUFFER_BYTES = 2**20


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(uri, safe=":/@"))


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its fully qualified path. Raise ``FileExistsError`` if it is not empty."""
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    files.make_folder(spark, folder)
    return files.qualify_path(spark, folder)


def open_reader(uri: str) -> io.BufferedReader:
    file_system, path = _resolve_uri(uri)
    return io.BufferedReader(file_system.open_input_file(path), _BUFFER_BYTES)


@contextmanager
def writing(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so a failed task leaves no partial output."""
    file_system, path = _resolve_uri(uri)
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


@dataclass(frozen=True)
class QuerySet:
    """A materialized table that every task streams in batches. Unlike a broadcast, it need not fit in memory."""

    paths: tuple[str, ...]

    @classmethod
    def of(cls, materialized_df: DataFrame) -> "QuerySet":
        return cls(tuple(sorted(map(unquote, materialized_df.inputFiles()))))

    def blocks(self, batch_size: int = 4096) -> Iterator[pa.RecordBatch]:
        for file_system, path in map(_resolve_uri, self.paths):
            with pq.ParquetFile(path, filesystem=file_system) as parquet_file:
                yield from parquet_file.iter_batches(batch_size, use_threads=False)
