"""Rule-based quality filtering with host-level blocking.

Each document is checked against heuristic rules. Failures are then aggregated by host, and each
host's failure rate is shrunk towards the corpus rate by a beta prior fitted to all hosts. A mostly
low-quality host is blocked entirely, including pages that pass the rules, while a small host is
not blocked because of just two failing pages.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    expr,
    lit,
    size,
    sqrt,
    struct,
    when,
)

from tickloom.llm.corpus import pack_row
from tickloom.llm.text_stats import STATISTICS, text_statistics
from tickloom.operators.skew import join_lookup
from tickloom.sources.scratch import materialize

# Failure conditions, as SQL predicates over ``text_stats.STATISTICS``.
RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 20 * n_words",
}

# Minimum and maximum effective sample size of the prior, in documents.
PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class BetaPrior:
    """Prior on a host's failure rate, with its ``mean`` and effective sample size ``strength``."""

    mean: float
    strength: float


def evaluate_documents(
    docs: DataFrame,
    host: Column | str = "source",
    rules: Mapping[str, str] = RULES,
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Return each row's ``doc_id``, text statistics, ``failed_rules``, host status and ``kept``.

    A document is kept if it fails no rule and its host is not blocked. Null text has no words, so
    it is too short, and all null hosts form one group. Duplicate rows are each counted and returned.
    The id is only passed through, other columns are ignored, and empty input produces empty output.
    Texts are never truncated, and a value exactly at a threshold passes.
    """
    rule_results = materialize(_apply_rules(docs, col("doc_id"), host, rules))
    with_host_status = join_lookup(
        rule_results, evaluate_hosts(rule_results, max_failure_rate), ["host"]
    )
    return with_host_status.select(
        "doc_id",
        *STATISTICS,
        "failed_rules",
        col("host.name").alias("host"),
        "host_failure_rate",
        "host_blocked",
        _passes_quality_filter().alias("kept"),
    )


def filter_by_quality(
    docs: DataFrame,
    host: Column | str = "source",
    rules: Mapping[str, str] = RULES,
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` keeps, with all their columns.

    Statistics are computed twice, for the hosts and the filter, to avoid storing or shuffling text.
    """
    rule_results = _apply_rules(docs, pack_row(), host, rules)
    with_host_status = join_lookup(
        rule_results, evaluate_hosts(rule_results, max_failure_rate), ["host"]
    )
    return with_host_status.filter(_passes_quality_filter()).select("row.*")


def evaluate_hosts(rule_results: DataFrame, max_failure_rate: float) -> DataFrame:
    """Return the posterior failure rate of each ``host`` and whether it is blocked.

    A host is blocked if its rate exceeds the limit and is more than two standard deviations above
    the corpus rate: when all hosts are alike, the host carries no signal about document quality.
    """
    host_stats = materialize(
        rule_results.groupBy("host").agg(
            count("*").cast("double").alias("documents"),
            count_if(size("failed_rules") > 0).cast("double").alias("failures"),
        )
    )
    prior = fit_prior(host_stats)
    posterior_strength = col("documents") + prior.strength
    rate = (col("failures") + prior.mean * prior.strength) / posterior_strength
    stddev = sqrt(rate * (1 - rate) / (posterior_strength + 1))
    is_blocked = (rate > max_failure_rate) & (rate - 2 * stddev > prior.mean)
    return host_stats.select(
        "host", rate.alias("host_failure_rate"), is_blocked.alias("host_blocked")
    )


def fit_prior(host_stats: DataFrame) -> BetaPrior:
    """Fit a beta prior to per-host ``failures`` and ``documents`` by the method of moments.

    Between-host variance in excess of sampling noise determines the strength (Kleinman, 1973).
    """
    num_hosts, num_docs, num_failures, sum_sq_docs, weighted_sum_sq_rates = (
        host_stats.selectExpr(
            "count(*)",
            "sum(documents)",
            "sum(failures)",
            "sum(documents * documents)",
            "sum(failures * failures / documents)",
        ).first()
    )
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    mean = num_failures / num_docs if num_hosts else 0.0
    if not 0 < mean < 1:
        return BetaPrior(mean, max_strength)
    overdispersion = (weighted_sum_sq_rates - num_failures * mean) / (
        mean * (1 - mean)
    ) - (num_hosts - 1)
    max_overdispersion = num_docs - sum_sq_docs / num_docs - (num_hosts - 1)
    if overdispersion <= 0 or max_overdispersion <= 0:
        return BetaPrior(mean, max_strength)
    return BetaPrior(
        mean,
        min(max(max_overdispersion / overdispersion - 1, min_strength), max_strength),
    )


def _apply_rules(
    docs: DataFrame,
    passthrough_col: Column,
    host: Column | str,
    rules: Mapping[str, str],
) -> DataFrame:
    host_col = col(host) if isinstance(host, str) else host
    with_stats = docs.select(
        passthrough_col,
        # Wrap the host in a struct to make the join key null-safe.
        struct(host_col.alias("name")).alias("host"),
        text_statistics(docs.sparkSession, "text").alias("counts"),
    )
    failed_rules = array(
        *(when(expr(predicate), lit(rule)) for rule, predicate in rules.items())
    )
    flattened = with_stats.select("*", "counts.*").drop("counts")
    return flattened.withColumn("failed_rules", array_compact(failed_rules))


def _passes_quality_filter() -> Column:
    return (size("failed_rules") == 0) & ~col("host_blocked")
