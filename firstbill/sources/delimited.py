"""Read and write semicolon-delimited UTF-8 CSV with a header, the format that analysts exchange."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    get,
    lit,
    posexplode_outer,
    regexp_replace,
    replace,
    transform,
    when,
)
from pyspark.sql.types import StructType

from firstbill.sources import files

log = logging.getLogger(__name__)

# Escape quotes by doubling them and preserve whitespace and line breaks, so values round-trip unchanged.
_CSV_OPTIONS = {
    "sep": ";",
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_LINE_END = "\n"

# Null markers written by spreadsheets and statistics packages.
MISSING_TOKENS = ("NA", "N/A", "#N/A", "NULL", "null", "NaN", "nan")


def write_delimited(df: DataFrame, output_dir: str, name: str) -> str:
    """Write ``df`` as a named CSV export, overwriting any previous output, and return its folder."""
    path = files.join(output_dir, f"{name}.csv")
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path, lineSep=_LINE_END)
    return path


def write_delimited_partitions(
    df: DataFrame, output_dir: str, name: str, partition_col: str
) -> str:
    """Write a named CSV export partitioned by ``partition_col``, overwriting only the partitions in ``df``.

    Rebalancing writes a small partition as one file and spreads a large one across many tasks.
    """
    path = files.join(output_dir, f"{name}.csv")
    writer = (
        df.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .partitionBy(partition_col)
    )
    writer.options(partitionOverwriteMode="dynamic", **_CSV_OPTIONS).csv(
        path, lineSep=_LINE_END
    )
    return path


def _build_reader(spark: SparkSession, multi_line: bool = True) -> DataFrameReader:
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=multi_line, enforceSchema=False, mode="FAILFAST"
    )


def read_delimited(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read CSV written by this module. Empty fields are null; a mismatched header or invalid value fails the job."""
    return _build_reader(spark).csv(path, schema, lineSep=_LINE_END)


def _infer_types(fields_df: DataFrame) -> dict[int, str]:
    """Map each column position to the narrowest type that fits its values. Leading zeros imply a string identifier."""
    value = col("col")
    type_order = ["int", "bigint", "double", "string"]
    integer_type = when(value.try_cast("int").isNotNull(), "int").when(
        value.try_cast("bigint").isNotNull(), "bigint"
    )
    value_type = (
        when(F.ascii(value) > ord("9"), "string")
        .when(value.rlike(r"\A-?(0|[1-9][0-9]*)\z"), integer_type.otherwise("string"))
        .when(
            value.rlike(r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"), "double"
        )
        .otherwise("string")
    )
    cells_df = fields_df.select(posexplode_outer("fields")).filter(value.isNotNull())
    observed_types = cells_df.select("pos", value_type).distinct().collect()
    # Sort from narrowest to widest so the dict keeps the widest type for each column.
    return dict(sorted(observed_types, key=lambda row: type_order.index(row[1])))


def _has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Return whether any line ends inside a quoted field. This scan can split a file across tasks."""
    line = col("value")
    return (
        not spark.read.text(path)
        .filter(line.contains('"') & line.rlike(r'(?:\A|;)"(?:[^"]++|"")*+\z'))
        .isEmpty()
    )


def _parse_number(text: Column, data_type: str) -> Column:
    """Cast text to a numeric type, accepting decimal commas and integers with an all-zero fraction."""
    normalized = replace(text, lit(","), lit("."))
    return regexp_replace(normalized, r"(?<=[0-9])\.0*\z", "").try_cast(data_type)


def import_delimited(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    missing_tokens: Sequence[str] = MISSING_TOKENS,
    must_split: bool = False,
    parse_errors: Observation | None = None,
) -> DataFrame:
    """Read CSV written by another tool, accepting any line ending and multiple null markers.

    Column names come from the header and are lowercased. ``column_types`` declares string and numeric columns; other
    types are inferred from all rows, which costs an extra scan. Unparseable values in declared numeric columns
    become null, and ``parse_errors`` records their count per column.

    Files are split across tasks unless a quoted value contains a line break. In that case each file is read by a
    single task, or ``ValueError`` is raised if ``must_split`` is set.
    """
    if multi_line := _has_quoted_line_breaks(spark, path):
        if must_split:
            raise ValueError(
                f"{path} has line breaks within quoted values, so its files can't be split"
            )
        log.warning(
            "%s has line breaks within quoted values, so each of its files is read by one task",
            path,
        )
    raw_df = _build_reader(spark, multi_line).csv(path)
    column_names = [name.lower() for name in raw_df.columns]
    # A single expression over all fields keeps the generated code small enough to compile, however wide the file.
    fields_df = raw_df.select(
        transform(
            array("*"), lambda value: when(~value.isin(*missing_tokens), value)
        ).alias("fields")
    )
    inferred_types = (
        {} if column_types.keys() >= set(column_names) else _infer_types(fields_df)
    )

    typed_cols, error_counts = [], []
    for position, name in enumerate(column_names):
        field = get("fields", position)
        if column_types.get(name, "string") == "string":
            typed_cols.append(
                field.cast(
                    column_types.get(name) or inferred_types.get(position, "string")
                )
            )
        else:
            typed_cols.append(_parse_number(field, column_types[name]))
            error_counts.append(
                count_if(field.isNotNull() & typed_cols[-1].isNull()).alias(name)
            )
    if parse_errors is not None:
        fields_df = fields_df.observe(
            parse_errors, *(error_counts or [lit(0).alias(column_names[0])])
        )
    return fields_df.select(*typed_cols).toDF(*column_names)
