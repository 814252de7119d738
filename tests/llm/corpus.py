"""Helpers for building synthetic test documents."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from firstbill.sources.tables import create_literal_table

# Column names that the operators use internally for intermediate results.
CONFLICTING_COLUMNS = (
    "row",
    "columns",
    "content",
    "node",
    "document",
    "position",
    "size",
    "kept",
    "draw",
    "digest",
    "_range",
)


def generate_text(num_words: int, seed: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def table(spark, schema: str, rows, partitions: int = 3) -> DataFrame:
    """Create a DataFrame with a few partitions and extra columns that test for name collisions."""
    return with_conflicting_columns(
        create_literal_table(spark, rows, schema).coalesce(partitions)
    )


def documents(spark, rows, partitions: int = 3) -> DataFrame:
    return table(spark, "doc_id long, text string", rows, partitions)


def preserves_extra_columns(df: DataFrame) -> bool:
    return df.select(*CONFLICTING_COLUMNS).distinct().collect() == [
        tuple(f"own {name}" for name in CONFLICTING_COLUMNS)
    ]
