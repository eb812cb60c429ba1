"""Queries that run the text operators with production settings on the tables in a data directory.

The directory contains ``documents``, ``labels`` and ``pages``, each as ``<name>.parquet``.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, octet_length, sha2

from tickloom.llm.classifier import score_quality
from tickloom.llm.corpus import normalize_whitespace, text_or_empty
from tickloom.llm.exact_dedup import exact_duplicates
from tickloom.llm.html_text import extract_main_text
from tickloom.llm.mixing import MixConfig, assign_cyclic_weights, build_mix_report
from tickloom.llm.near_dedup import near_duplicates
from tickloom.llm.packing import pack_pieces
from tickloom.llm.quality_rules import evaluate_documents
from tickloom.llm.sharding import ShardTree, assign_shards
from tickloom.llm.substring_dedup import remove_repeated_spans
from tickloom.llm.tokens import tokenize_to_pieces
from tickloom.llm.url_filter import apply_url_rules, create_rules_df

QUALITY_SCORE_THRESHOLD = 0.3
RECORD_HEADER_BYTES = 16
SHARD_TREE = ShardTree.regular(regions=2, racks=4, shards=5)
SEQUENCE_TOKENS = 2048
END_ID = 0
TOKENIZER = "byte_bpe_50k.json"
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_training_mix_config(docs: DataFrame) -> MixConfig:
    """Configure cyclic source weights (3, 1, 2), a 150% word budget and at most 2x upsampling."""
    return MixConfig(
        assign_cyclic_weights(docs, (3, 1, 2)), budgets=(1.5,), max_repeats=2
    )


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces of at most 2,048 token ids, each with a checksum of its ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    pieces = tokenize_to_pieces(docs, tokenizer_path, SEQUENCE_TOKENS, END_ID)
    return pieces.withColumn("ids_crc32", crc32("ids"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix, including repeats."""
    docs = read_table(spark, data_dir)
    return build_mix_report(docs, build_training_mix_config(docs)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained with 20% of the labels held out."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    return score_quality(read_table(spark, data_dir), labels.filter(~held_out)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted"),
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 40 shards, and its shard after scaling to 41."""
    records = read_table(spark, data_dir).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("bigint") + RECORD_HEADER_BYTES).alias(
            "size"
        ),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    grown_shard = SHARD_TREE.grown().shard_of(col("doc_id"))
    return assign_shards(records, SHARD_TREE).withColumn("grown_shard", grown_shard)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, along with the matching rule."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, create_rules_df(spark, URL_RULES)).drop("url")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case; the largest id is kept."""
    return exact_duplicates(read_table(spark, data_dir), keep="largest")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pieces with their placements in 2,048-token sequences."""
    return pack_pieces(
        build_training_pieces(read_table(spark, data_dir)).drop("ids"), SEQUENCE_TOKENS
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", length("text").cast("bigint"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, failed rules, host status and ``kept`` flag."""
    return evaluate_documents(read_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "arrays_overlap(failed_rules, array('too_short', 'repetitive')) AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
        "host_failure_rate",
        "host_blocked",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as repeats of earlier documents, and hash the rest."""
    cleaned = remove_repeated_spans(
        read_table(spark, data_dir).select("doc_id", "text")
    )
    digest = sha2(normalize_whitespace(text_or_empty()), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return near_duplicates(read_table(spark, data_dir))
