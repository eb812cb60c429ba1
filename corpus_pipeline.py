"""Pipeline that turns raw documents into packed training sequences.

Every stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the input columns, regardless of their names. Every stage processes texts without
truncation, treats null text as an empty string, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.exact_dedup import drop_exact_duplicates
from tickloom.llm.mixing import mix_documents
from tickloom.llm.near_dedup import drop_near_duplicates
from tickloom.llm.packing import pack_with_ids
from tickloom.llm.quality_rules import filter_by_quality
from tickloom.llm.queries import (
    SEQUENCE_TOKENS,
    read_table,
    build_training_pieces,
    build_training_mix_config,
)
from tickloom.sources.scratch import materialize_to_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a rule (including null or empty texts) or have a blocked source."""
    return filter_by_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster, plus all rows with null ids."""
    return drop_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources (including null) to their target weights. Upsampling duplicates rows."""
    [mixed_df] = mix_documents(docs, build_training_mix_config(docs))
    return mixed_df


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates, into pieces and assign each a sequence position."""
    return pack_with_ids(build_training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result to the shared directory as Parquet."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_to_table(stage(spark, docs, sf_dir), name)
    return docs
