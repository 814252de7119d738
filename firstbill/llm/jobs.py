"""Jobs that run the corpus operators on a data directory with these tables:

documents      doc_id, text, source, ...      labels         doc_id, quality (1 good, 0 bad)
benchmark      item_id, text                  embeddings     vec_id, embedding
pages          page_id, url, html             conversations  conv_id, turn, role, text
"""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
    try_element_at,
)

from firstbill.llm import (
    chat,
    credentials,
    decontamination,
    importance,
    token_files,
    warc,
)
from firstbill.llm.mixing import mix_sources
from firstbill.llm.near_duplicates import find_near_duplicates
from firstbill.llm.neighbours import HashIndex
from firstbill.llm.surrogates import replace_personal_data
from firstbill.sources.tables import read_table
from firstbill.sources.workspace import resolve_output_folder

log = logging.getLogger("firstbill")

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_SECRET_CONFIG_KEY = "spark.firstbill.surrogates.secret"
_DEMO_SECRET = "for trials only"


def get_default_tokenizer_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "give a tokenizer file, or set TOKENIZER_DIR to the folder with byte_bpe_50k.json"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def summarize_stored_tokens(spark: SparkSession, token_dir: str) -> DataFrame:
    """Decode a token directory and return each document's start offset, token count and the CRC-32 of its token ids."""
    tokenized_docs = token_files.read_documents(spark, token_dir, packed=True)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def encode_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents as entropy-coded token ids, then read the files back and return a summary."""
    token_dir = resolve_output_folder(spark, output_dir, "tokens")
    token_files.write_tokens(
        read_table(spark, data_dir, "documents"),
        token_dir,
        tokenizer_file or get_default_tokenizer_path(),
    )
    return summarize_stored_tokens(spark, token_dir)


def benchmark_overlap(
    spark: SparkSession, data_dir: str, window: int = decontamination.WINDOW_WORDS
) -> DataFrame:
    """Report each document's verbatim benchmark overlap: matched word count, spans and a summary of matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    overlap = decontamination.with_overlap(docs, benchmark, window).select(
        "doc_id", "overlap.*"
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "longest_match",
        _format_structs(col("hit_spans"), "start", "end").alias("hit_spans"),
    )


def _format_structs(structs: Column, *fields: str) -> Column:
    return array_join(
        transform(
            structs, lambda item: concat_ws(":", *(item[name] for name in fields))
        ),
        ",",
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credentials as ``kind:start:end``, with counts and a digest of the strong matches.

    An assignment's span covers only its value, not the key name. Spans with the same start follow detector order.
    """
    findings = credentials.find_secrets(read_table(spark, data_dir, "documents"))
    strong_kinds = [detector.kind for detector in credentials.STRONG_DETECTORS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    return findings.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(
            _format_structs(filter_by_kind(*strong_kinds), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_structs(col("secrets"), "kind", "start", "end").alias("spans"),
        size(F.filter("secrets", lambda secret: size(secret["linked_to"]) > 0))
        .cast("long")
        .alias("n_linked"),
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Report how many words each document contributes to the source mixture, along with its source's target."""
    return mix_sources(
        read_table(spark, data_dir, "documents"), weights, share, max_epochs, seed=seed
    ).report()


def select_by_quality(
    docs: DataFrame, labels: DataFrame, k: int | None = None, seed: int = 0
) -> importance.Selection:
    """Resample documents, using those labelled good as the target distribution."""
    model = importance.ImportanceModel.fit(
        docs, importance.select_target_documents(docs, labels)
    )
    return importance.resample(docs, model, k, seed=seed)


def quality_resampling(
    spark: SparkSession, data_dir: str, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Report each document's importance weight against those labelled good, and whether resampling selects it."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return select_by_quality(docs, labels, k, seed).report()


def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Search all embeddings for the ``k`` nearest by cosine to each one whose id is a multiple of ``query_every``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return HashIndex.build(embeddings).search(
        embeddings.filter(col("vec_id") % query_every == 0), k
    )


def format_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations with the instruction template, including each turn's span and loss mask."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as Zstandard-compressed WARC files, then read them back and list their records."""
    archive_dir = resolve_output_folder(spark, output_dir, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    page_id, refers_to = (
        try_element_at("headers", lit(name.lower())).cast("long")
        for name in (warc.PAGE_ID, warc.REFERS_TO_PAGE_ID)
    )
    return warc.read_archives(spark, archive_dir, payloads=False).select(
        page_id.alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        refers_to.alias("refers_to"),
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, percent: int = 85
) -> DataFrame:
    """Report each document's near-duplicate group and whether deduplication keeps it."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words, percent
    ).report()


def pseudonymize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace personal data in all documents with surrogate values.

    The secret key is read from ``spark.firstbill.surrogates.secret``. If it is unset, a publicly known demo key is used.
    """
    secret_key = spark.conf.get(SURROGATE_SECRET_CONFIG_KEY, None)
    if not secret_key:
        log.warning(
            "%s is not set, so anyone can test guesses against these surrogates",
            SURROGATE_SECRET_CONFIG_KEY,
        )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pseudonymized_docs = replace_personal_data(docs, secret_key or _DEMO_SECRET)
    return pseudonymized_docs.select(
        "doc_id", "text", size("entities").cast("long").alias("n_entities"), "entities"
    )


JOBS = (
    quality_resampling,
    near_duplicate_groups,
    benchmark_overlap,
    scan_secrets,
    pseudonymize,
    source_mix,
    encode_tokens,
    format_chats,
    archive_pages,
    nearest_neighbours,
)
