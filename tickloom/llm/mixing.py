"""Mix sources to target weights by hash-based sampling, using only DataFrame operations.

Every document has a deterministic sample hash (``draw``). A source is repeated in full as many
times as its target allows, and the remainder is sampled from documents whose hash is below a
threshold. The threshold comes from a histogram of word counts by source and hash prefix; only the
bucket containing the target is refined with further bits. Documents are never sorted or shuffled.

Mixes with the same seed are nested: a larger budget selects a superset of a smaller one.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    col,
    count_if,
    expr,
    get,
    inline,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tickloom.llm.corpus import text_or_empty, pack_row, word_count
from tickloom.operators.ordering import with_positions
from tickloom.operators.skew import join_lookup
from tickloom.sources.scratch import (
    materialize,
    materialize_with_aggregates,
    materialize_to_table,
)

SAMPLE_HASH_BITS = 60
# Each histogram has 2**12 buckets per source.
BUCKET_BITS = 12


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weights`` has the columns ``source`` and ``weight``; sources without a positive weight are
    excluded. Each budget is a multiple of the corpus word count. A document is sampled at most
    ``max_repeats`` times, and a source's shortfall is redistributed among the others by weight.
    """

    weights: DataFrame
    budgets: Sequence[float] = (1.0,)
    max_repeats: int = 1
    seed: int = 0

    def __post_init__(self):
        if not self.budgets or not all(
            0 <= budget < math.inf for budget in self.budgets
        ):
            raise ValueError("A recipe needs budgets, all finite and none negative")
        if self.max_repeats < 1:
            raise ValueError("A document must be allowed at least once")


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources in code point order, with null last."""
    sources = docs.select("source", lit(0).alias("corpus")).distinct()
    indexed_sources = with_positions(sources, ["corpus"], [asc_nulls_last("source")])
    weight_idx = (col("position") % len(weights)).cast("int")
    return indexed_sources.select(
        "source", get(lit(list(map(float, weights))), weight_idx).alias("weight")
    )


def build_mix_report(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Report ``size`` in words, the source's size and target, and ``copies`` per row and budget.

    Documents are never split, so a source misses its target by at most half a document. A null text
    has size 0, and a null source is treated as a regular source. Ids may be null or duplicated;
    rows with the same id and text share a sample hash and so count as one document. Other columns
    are ignored. Texts are never truncated, and empty input produces empty output.
    """
    doc_sizes = _materialize_sizes(docs, config)
    copy_counts = _with_copies(
        doc_sizes, _compute_sampling_thresholds(doc_sizes, config)
    )
    return copy_counts.select(
        "doc_id", "group.source", "budget", "size", "source_size", "target", "copies"
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> list[DataFrame]:
    """Return one DataFrame per budget, repeating each row as reported by ``build_mix_report``."""
    thresholds = _compute_sampling_thresholds(_materialize_sizes(docs, config), config)
    hashed_docs = _with_sample_hash(docs, config).drop("size")
    mixes = (
        _with_copies(hashed_docs, thresholds.filter(col("budget") == budget))
        for budget in config.budgets
    )
    return [mix.select(inline(array_repeat("row", col("copies")))) for mix in mixes]


def _with_sample_hash(docs: DataFrame, config: MixConfig) -> DataFrame:
    sample_hash = xxhash64(lit(config.seed), "doc_id", "text")
    return docs.select(
        pack_row(),
        # Wrap the source in a struct to make it a null-safe join key.
        struct("source").alias("group"),
        shiftrightunsigned(sample_hash, 64 - SAMPLE_HASH_BITS).alias("draw"),
        word_count(text_or_empty()).alias("size"),
    )


def _materialize_sizes(docs: DataFrame, config: MixConfig) -> DataFrame:
    return materialize_to_table(
        _with_sample_hash(docs, config).select("row.doc_id", "group", "draw", "size"),
        "sizes",
    )


def _with_copies(hashed_docs: DataFrame, thresholds: DataFrame) -> DataFrame:
    copies = expr("int(passes + if(draw < threshold, 1, 0))")
    return join_lookup(hashed_docs, thresholds, ["group"]).withColumn("copies", copies)


def _compute_sampling_thresholds(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the target, full ``passes`` and remainder ``threshold`` per source and budget."""
    targets = _compute_source_targets(doc_sizes, config).withColumns(
        {
            "passes": expr("bigint(round(target)) div greatest(source_size, 1)"),
            "wanted": expr("bigint(round(target)) % greatest(source_size, 1)"),
        }
    )
    pending = targets.filter("wanted > 0").selectExpr(
        "group", "budget", "wanted", "0L AS prefix"
    )
    resolved = []
    for remaining_bits in range(SAMPLE_HASH_BITS, 0, -BUCKET_BITS):
        boundary, counts = materialize_with_aggregates(
            _refine_boundary_buckets(doc_sizes, pending, remaining_bits),
            open=expr("count_if(lowest < highest)"),
        )
        # A bucket with one distinct hash is resolved: include it if that gets closer to the target.
        threshold = expr("lowest + if(2 * wanted >= words, 1, 0) AS threshold")
        resolved.append(
            boundary.filter("lowest = highest").select("group", "budget", threshold)
        )
        pending = boundary.filter("lowest < highest").select(
            "group", "budget", "wanted", "prefix"
        )
        if not counts["open"]:
            break
    thresholds = targets.join(
        reduce(DataFrame.union, resolved), ["group", "budget"], "left"
    )
    return materialize(thresholds.fillna({"threshold": 0}).drop("wanted"))


def _refine_boundary_buckets(
    doc_sizes: DataFrame, pending: DataFrame, remaining_bits: int
) -> DataFrame:
    """Split each pending bucket and find where its cumulative word count reaches ``wanted``."""
    prefixed = doc_sizes.filter("size > 0").withColumn(
        "prefix", shiftright("draw", remaining_bits)
    )
    next_prefix = shiftright("draw", remaining_bits - BUCKET_BITS).alias("prefix")
    histogram = (
        join_lookup(prefixed, pending, ["group", "prefix"])
        .groupBy("group", "budget", "wanted", next_prefix)
        .agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
    )
    running_total = F.sum("words").over(
        Window.partitionBy("group", "budget").orderBy("prefix")
    )
    remaining = histogram.withColumn(
        "wanted", col("wanted") - running_total + col("words")
    )
    return remaining.filter("wanted BETWEEN 1 AND words")


def _compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    weights = (
        config.weights.filter("weight > 0")
        .groupBy(struct("source").alias("group"))
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    sources = materialize(
        doc_sizes.groupBy("group")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "group", "left")
        .fillna({"weight": 0.0})
        .withColumn("supply", col("source_size") * config.max_repeats)
    )
    corpus_words = sources.agg(F.sum("source_size")).first()[0] or 0
    budget_targets = []
    for budget in dict.fromkeys(config.budgets):
        allocation = col("weight") * _solve_words_per_weight(
            sources, budget * corpus_words
        )
        target = least(allocation, "supply").alias("target")
        budget_targets.append(struct(lit(float(budget)).alias("budget"), target))
    return sources.select("group", "source_size", inline(array(*budget_targets)))


def _solve_words_per_weight(sources: DataFrame, words: float) -> float:
    """Find the words per unit weight by water-filling until no further source is exhausted."""
    words_per_weight, prev_num_exhausted = 0.0, -1
    while True:
        is_exhausted = col("supply") <= col("weight") * words_per_weight
        num_exhausted, exhausted_words, active_weight = sources.agg(
            count_if(is_exhausted),
            F.sum(when(is_exhausted, col("supply")).otherwise(0)),
            F.sum(when(~is_exhausted, col("weight"))),
        ).first()
        if num_exhausted <= prev_num_exhausted or not active_weight:
            return words_per_weight
        words_per_weight = (words - exhausted_words) / active_weight
        prev_num_exhausted = num_exhausted
