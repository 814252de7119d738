"""Corpus pipeline from raw documents to training tokens: filter, deduplicate, decontaminate, mix and tokenize.

Each stage consumes the full output of the previous one. All stages but the last preserve the ``documents`` columns.
"""

from pyspark.sql import DataFrame, SparkSession

from firstbill.llm import jobs
from firstbill.llm.decontamination import decontaminate
from firstbill.llm.mixing import mix_sources
from firstbill.llm.near_duplicates import find_near_duplicates
from firstbill.llm.token_files import write_tokens
from firstbill.sources.tables import read_table
from firstbill.sources.workspace import resolve_output_folder, scratch, store

# Output directory for token files. Defaults to a new directory under ``spark.checkpoint.dir``.
TOKEN_DIR_CONFIG_KEY = "spark.firstbill.tokens.dir"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by importance resampling toward documents labelled as high quality. Null and blank texts are dropped."""
    return jobs.select_by_quality(docs, read_table(spark, sf_dir, "labels")).documents()


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% similar five-word shingles) and drop duplicate rows."""
    return find_near_duplicates(docs, shingle_words=5, percent=80).documents()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, preserving the total size."""
    return mix_sources(docs, jobs.SOURCE_WEIGHTS).documents()


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files for all rows, including duplicates, and return each row's location, length and checksum."""
    output_dir = resolve_output_folder(
        spark, spark.conf.get(TOKEN_DIR_CONFIG_KEY, None), "tokens"
    )
    write_tokens(docs, output_dir, jobs.get_default_tokenizer_path())
    return jobs.summarize_stored_tokens(spark, output_dir)


STAGES = [
    ("quality", keep_good_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
    ("tokens", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with scratch(spark) as materialize:
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        return store(STAGES[-1][1](spark, docs, sf_dir))
