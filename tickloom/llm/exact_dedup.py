"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame operations.

Each input partition is a leaf that reduces its documents to a run of entries sorted by digest. Each
round merges blocks of ``fan_in`` runs into the first run of the block, until one run remains; a
fan-in of 2 gives a binomial tree. Duplicates are aggregated at every level, so even a text that
makes up a third of the corpus contributes at most ``fan_in`` entries to a merge.

A run is partitioned into slices of the digest range. The slice count grows with the run, so the
root has the same parallelism as the leaves. To guard against hash collisions, two entries merge
only if their byte length and a second, independent hash also match. The merge never shuffles the
texts themselves.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    conv,
    floor,
    isnull,
    lit,
    lower,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    substring,
    unhex,
    xxhash64,
)

from tickloom.llm.corpus import ascii_lower, identity, select_by_identity, text_or_empty
from tickloom.operators.skew import join_group_summary
from tickloom.sources.scratch import materialize_to_table

KeepStrategy = Literal["smallest", "largest"]

DEDUP_KEY_COLUMNS = ("digest", "n_bytes", "witness")
SLICES_PER_LEAF = 256


def exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    normalise: Callable[[Column], Column] = ascii_lower,
    fan_in: int = 8,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are duplicates if they are identical after ``normalise``; null is treated as empty.
    ``keep`` selects which id to retain per group, and a null id is retained only if the group has
    no other. Repeated rows each count towards the group size and get identical results. Other
    columns are ignored. Texts are never truncated, and empty input produces empty output.
    """
    entries = _build_digest_entries(docs, keep, normalise)
    groups = materialize_to_table(merge_runs(entries, fan_in), "groups")
    members = entries.select(*DEDUP_KEY_COLUMNS, "best.identity")
    return join_group_summary(members, groups, DEDUP_KEY_COLUMNS, "copies").select(
        "identity.doc_id",
        col("best.identity.doc_id").alias("keep_id"),
        col("copies").alias("group_size"),
        (col("identity") == col("best.identity")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    normalise: Callable[[Column], Column] = ascii_lower,
    fan_in: int = 8,
) -> DataFrame:
    """Return one full row per ``exact_duplicates`` group, even if that row is repeated."""
    groups = merge_runs(_build_digest_entries(docs, keep, normalise), fan_in)
    return select_by_identity(docs, groups.select("best.identity"))


def merge_runs(entries: DataFrame, fan_in: int) -> DataFrame:
    """Tree-merge the leaf runs, returning ``best`` and ``copies`` for each deduplication key."""
    if fan_in < 2:
        raise ValueError("A merge needs a fan-in of at least 2")
    num_leaves = (entries.agg(F.max("run")).first()[0] or 0) + 1
    runs = _aggregate_sorted_runs(entries, "run")
    leaves_per_run = 1
    while leaves_per_run < num_leaves:
        leaves_per_run *= fan_in
        runs = _merge_round(runs, leaves_per_run)
    return runs.drop("run", "slice")


def _merge_round(runs: DataFrame, leaves_per_run: int) -> DataFrame:
    """Merge the runs in each block of ``leaves_per_run`` leaves into the block's first run."""
    digest_fraction = (
        conv(F.hex(substring("digest", 1, 6)), 16, 10).cast("double") / 2.0**48
    )
    keyed_runs = runs.withColumns(
        {
            "run": col("run") - col("run") % leaves_per_run,
            "slice": floor(digest_fraction * (SLICES_PER_LEAF * leaves_per_run)),
        }
    )
    partition_cols = ("run", "slice")
    sorted_runs = keyed_runs.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, *DEDUP_KEY_COLUMNS
    )
    return _aggregate_sorted_runs(sorted_runs, *partition_cols)


def _aggregate_sorted_runs(entries: DataFrame, *run_cols: str) -> DataFrame:
    """Aggregate duplicates within each run. Spark plans ``min`` of a struct as a sort aggregate."""
    return entries.groupBy(*run_cols, *DEDUP_KEY_COLUMNS).agg(
        F.min("best").alias("best"), F.sum("copies").alias("copies")
    )


def _build_digest_entries(
    docs: DataFrame, keep: KeepStrategy, normalise: Callable[[Column], Column]
) -> DataFrame:
    # The merge retains the smallest rank, so bitwise NOT reverses the order to keep the largest id.
    rank = {"smallest": col("doc_id"), "largest": bitwise_not("doc_id")}[keep]
    sort_key = struct(
        isnull("doc_id").alias("nameless"), rank.alias("rank"), identity()
    )
    normalised = docs.select(
        sort_key.alias("best"), normalise(text_or_empty()).alias("text")
    )
    entries = normalised.select(
        spark_partition_id().cast("bigint").alias("run"),
        unhex(sha2("text", 256)).alias("digest"),
        octet_length("text").alias("n_bytes"),
        xxhash64("text").alias("witness"),
        "best",
        lit(1).cast("bigint").alias("copies"),
    )
    return materialize_to_table(entries, "digests")
