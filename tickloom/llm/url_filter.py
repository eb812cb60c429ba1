"""URL filtering with allow and block rule lists of any size.

Each URL is expanded into expressions: every host suffix combined with every directory prefix of its
path. A rule can only match if its own host and directory are among them, so matching is an
equi-join. The join key is the first four bytes of the expression's SHA-256, which keeps the lookup
table probed by every expression small. The few hits are verified against the full digest, and the
longest matching rule takes precedence.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    concat,
    explode,
    flatten,
    least,
    length,
    lit,
    regexp_extract,
    replace,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from tickloom.llm.corpus import ascii_lower, text_or_empty, unpack_row, pack_row
from tickloom.operators.literals import literal_table
from tickloom.operators.skew import join_group_summary, join_lookup
from tickloom.sources.scratch import materialize, materialize_to_table

RULE_SCHEMA = {"verdict": "string", "host": "string", "path": "string"}

# Captures the host (after the first "://", up to "/", "?" or "#") and the path (up to "?" or "#").
URL_PATTERN = "://([^/?#]*)([^?#]*)"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a short list of (verdict, host, path) tuples."""
    return literal_table(spark, rules, RULE_SCHEMA)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matching ``rule`` and the ``verdict``.

    A rule matches its host and all subdomains (ASCII case-insensitive) if the URL path starts with
    the rule's path. Ties between equally long rules go to the longer host, then to ``block``. If no
    rule matches, the rule is null and the verdict is ``default``. This includes null URLs and URLs
    without ``://``, whose host and path are empty. Rules without a host or verdict are ignored, and
    a null rule path is treated as empty.

    Duplicate rows are preserved. The four output columns replace any of the same name, and all
    others are kept. URLs can be of any length, and empty input returns an empty DataFrame.
    """
    return unpack_row(
        _apply_rules(pages, rules, default, prefix_bytes),
        "host",
        "path",
        "rule",
        "verdict",
    )


def filter_allowed_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return the unmodified rows whose ``apply_url_rules`` verdict is ``allow``."""
    return (
        _apply_rules(pages, rules, default, 4)
        .filter("verdict = 'allow'")
        .select("row.*")
    )


def _apply_rules(
    pages: DataFrame, rules: DataFrame, default: str, prefix_bytes: int
) -> DataFrame:
    host, path = (
        regexp_extract(text_or_empty("url"), URL_PATTERN, group) for group in (1, 2)
    )
    parsed = pages.select(
        pack_row(), ascii_lower(host).alias("host"), path.alias("path")
    )
    url_counts = parsed.groupBy("host", "path").agg(F.count("*").alias("pages"))
    hashed_rules = _hash_rules(rules, prefix_bytes)
    best_rules = materialize_to_table(
        _select_best_rules(url_counts, hashed_rules, prefix_bytes), "addresses"
    )
    with_verdicts = join_group_summary(parsed, best_rules, ["host", "path"], "pages")
    return with_verdicts.fillna({"verdict": default})


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    valid_rules = rules.filter("host <> '' AND verdict IS NOT NULL").select(
        "verdict",
        ascii_lower(col("host")).alias("host"),
        text_or_empty("path").alias("path"),
    )
    rule = concat("host", "path")
    precedence = struct(
        length(rule).alias("length"),
        length("host").alias("host_length"),
        (col("verdict") == "block").alias("blocks"),
        rule.alias("rule"),
        "verdict",
    )
    digest = _digest(concat("host", _folder(col("path"), _count("path", "/"))))
    return materialize(
        valid_rules.distinct().select(
            _hash_prefix(digest, prefix_bytes),
            digest.alias("rule_digest"),
            col("path").alias("rule_path"),
            precedence.alias("precedence"),
            (_count("host", ".") + 1).alias("labels"),
            _count("path", "/").alias("slashes"),
        )
    )


def _select_best_rules(
    url_counts: DataFrame, rules: DataFrame, prefix_bytes: int
) -> DataFrame:
    # Limit expansion to the maximum rule depth, since deeper expressions cannot match.
    max_labels, max_slashes = rules.agg(F.max("labels"), F.max("slashes")).first()
    expressions = url_counts.withColumn(
        "expression", explode(_url_expressions(max_labels, max_slashes))
    )
    hashed = expressions.withColumn("digest", _digest(col("expression"))).drop(
        "expression"
    )
    with_prefix = hashed.select("*", _hash_prefix(col("digest"), prefix_bytes))
    prefix_hits = join_lookup(
        with_prefix, rules.select("prefix").distinct(), ["prefix"], "left_semi"
    )
    matches = join_lookup(prefix_hits, rules, ["prefix"]).filter(
        "digest = rule_digest AND startswith(path, rule_path)"
    )
    candidates = matches.select("host", "path", "pages", "precedence")
    return (
        url_counts.unionByName(candidates, allowMissingColumns=True)
        .groupBy("host", "path", "pages")
        .agg(F.max("precedence").alias("best"))
        .select("host", "path", "pages", "best.rule", "best.verdict")
    )


def _url_expressions(max_labels: int | None, max_slashes: int | None) -> Column:
    labels = split("host", r"\.")
    host_suffixes = transform(
        sequence(lit(1), least(size(labels), lit(max_labels or 1))),
        lambda count: array_join(F.slice(labels, -count, count), "."),
    )
    path_prefixes = transform(
        sequence(lit(0), least(_count("path", "/"), lit(max_slashes or 0))),
        lambda count: _folder(col("path"), count),
    )
    return flatten(
        transform(
            host_suffixes,
            lambda host: transform(path_prefixes, lambda path: concat(host, path)),
        )
    )


def _folder(path: Column, num_slashes: Column) -> Column:
    """Return the prefix of ``path`` up to and including its first ``num_slashes`` slashes."""
    prefix = call_function("substring_index", path, lit("/"), num_slashes)
    return when(num_slashes > 0, concat(prefix, lit("/"))).otherwise("")


def _count(col_name: str, character: str) -> Column:
    return length(col_name) - length(replace(col_name, lit(character)))


def _digest(expression: Column) -> Column:
    return unhex(sha2(expression, 256))


def _hash_prefix(digest: Column, prefix_bytes: int) -> Column:
    return substring(digest, 1, prefix_bytes).alias("prefix")
