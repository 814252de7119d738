"""Read and write Parquet tables. A data folder holds one ``NAME.parquet`` file or folder per table."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firstbill.sources import files, schemas

SUFFIX = ".parquet"
# Limit the files per micro-batch so streaming state doesn't grow with the size of the backlog.
FILES_PER_BATCH = 16


def table_path(data_dir: str, name: str) -> str:
    return files.join(data_dir, name + SUFFIX)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared."""
    reader = (
        spark.read.schema(schemas.DECLARED_SCHEMAS[name])
        if name in schemas.DECLARED_SCHEMAS
        else spark.read
    )
    return reader.parquet(table_path(data_dir, name))


def read_analysis_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, schemas.ANALYSIS_TABLE)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a stream, in file arrival order. ``files_per_batch=None`` reads all new files in one batch."""
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(data_dir, name)
    if not files.is_folder(spark, path):
        # The file stream source rejects a single-file path but accepts a glob that matches only that file.
        path = files.join(data_dir, f"{{{name}{SUFFIX}}}")
    return reader.parquet(path)


def find_tables(spark: SparkSession, data_dir: str, pattern: str = "%") -> list[str]:
    """Return the names of the tables in ``data_dir`` that match a SQL ``LIKE`` pattern."""
    entries = files.list_names(spark, data_dir)
    names = [
        (entry.removesuffix(SUFFIX),) for entry in entries if entry.endswith(SUFFIX)
    ]
    tables_df = create_literal_table(spark, names, "name string")
    return sorted(
        row.name for row in tables_df.where(col("name").like(pattern)).collect()
    )


def write_table(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write ``df`` as a table in ``output_dir``, overwriting any previous output, and read it back."""
    path = table_path(output_dir, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Write a partitioned table, overwriting only the partitions in ``df`` so reruns are idempotent."""
    writer = (
        df.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .partitionBy(*partition_cols)
    )
    writer.option("partitionOverwriteMode", "dynamic").parquet(path)


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame of parameters or statistics that can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
