"""Skew-aware joins using broadcasting and key salting."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    spark_partition_id,
    xxhash64,
)

from tickloom.sources.scratch import materialize_with_aggregates


@dataclass(frozen=True)
class ConfigurableLimit:
    """A size limit that can be overridden through the Spark config key ``name``."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured limit, or the default if it is unset."""
        return int(spark.conf.get(self.name, str(self.default)))


# Groups above this row count are considered hot and are split across several tasks.
MAX_GROUP_ROWS = ConfigurableLimit("spark.tickloom.maxGroupRows", 50_000)
# A lookup table is broadcast only if its measured size is within this many bytes.
MAX_BROADCAST_BYTES = ConfigurableLimit("spark.tickloom.maxBroadcastBytes", 64 << 20)
# Salt buckets grow once the hot rows would fill more than this many. Every hot group fills at
# least one bucket, so this also bounds the size of the broadcast table of hot groups.
MAX_SALT_BUCKETS = ConfigurableLimit("spark.tickloom.maxLanes", 1_000_000)


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with its broadcast eligibility and aggregates (``figures``)."""

    rows: DataFrame
    is_small: bool
    figures: Mapping[str, Any]

    def hinted(self) -> DataFrame:
        """Return the rows, with a broadcast hint if they are small enough.

        Intended for joins with unique keys on both sides, where a large lookup needs no salting.
        """
        return broadcast(self.rows) if self.is_small else self.rows


def build_lookup(
    df: DataFrame, columns: Sequence[str] | None = None, **aggregates: Column
) -> Lookup:
    """Materialize ``df``, estimating the size of the ``columns`` a join needs in the same pass."""
    dtypes = dict(df.dtypes)
    row_bytes = " + ".join(
        _value_size_sql(name, dtypes[name]) for name in columns or dtypes
    )
    materialized, metrics = materialize_with_aggregates(
        df, total_bytes=expr(f"sum({row_bytes})"), **aggregates
    )
    size_bytes = metrics.pop("total_bytes") or 0
    return Lookup(
        materialized, size_bytes <= MAX_BROADCAST_BYTES.of(df.sparkSession), metrics
    )


def _value_size_sql(name: str, dtype: str) -> str:
    if dtype in ("string", "binary"):
        return f"16L + nvl(octet_length(`{name}`), 0)"
    return f"16L + nvl(octet_length(to_json(`{name}`)), 0)" if "<" in dtype else "16L"


def find_hot_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return each hot group's ``group_hash`` and salt bucket count (``lanes``).

    Returns None if there are no hot groups.
    """
    groups = df.groupBy(xxhash64(*keys).alias("group_hash"))
    return _compute_salt_buckets(groups.agg(count("*").alias("size")))


def _compute_salt_buckets(sizes: DataFrame) -> DataFrame | None:
    limit = MAX_GROUP_ROWS.of(sizes.sparkSession)
    hot_groups, metrics = materialize_with_aggregates(
        sizes.filter(col("size") > limit), total=F.sum("size")
    )
    if metrics["total"] is None:
        return None
    bucket_size = max(
        limit, math.ceil(metrics["total"] / MAX_SALT_BUCKETS.of(sizes.sparkSession))
    )
    bucket_count = ceil(col("size") / bucket_size).alias("lanes")
    return hot_groups.select("group_hash", bucket_count).filter("lanes > 1")


def with_salt_bucket_count(
    df: DataFrame, keys: Sequence[str], hot_groups: DataFrame
) -> DataFrame:
    """Add ``lanes``, the salt bucket count of each row's group, which is 1 unless it is hot."""
    hashed = df.withColumn("group_hash", xxhash64(*keys))
    return (
        hashed.join(broadcast(hot_groups), "group_hash", "left")
        .withColumn("lanes", expr("coalesce(lanes, 1L)"))
        .drop("group_hash")
    )


def salt_hot_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot groups of ``left`` and replicate matching ``right`` rows to each salt bucket.

    Returns both sides and their new join keys. The salt includes the input partition ID, so even
    identical rows are spread across buckets, and it is deterministic across task retries.
    """
    return _apply_salt(left, right, keys, find_hot_groups(left, keys))


def _apply_salt(
    left: DataFrame, right: DataFrame, keys: Sequence[str], hot_groups: DataFrame | None
) -> tuple[DataFrame, DataFrame, list[str]]:
    if hot_groups is None:
        return left, right, list(keys)
    hashable = [
        name
        for name, dtype in left.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salted = left.withColumn("lane", xxhash64(spark_partition_id(), *hashable))
    left = with_salt_bucket_count(salted, keys, hot_groups).withColumn(
        "lane", expr("pmod(lane, lanes)")
    )
    salt_values = explode(expr("sequence(0L, lanes - 1)"))
    right = with_salt_bucket_count(right, keys, hot_groups).withColumn(
        "lane", salt_values
    )
    return left.drop("lanes"), right.drop("lanes"), [*keys, "lane"]


def join_lookup(
    df: DataFrame, lookup: DataFrame | Lookup, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup with a bounded number of rows per key (inner, left, semi or anti).

    A lookup within the broadcast limit is broadcast, which avoids shuffling ``df``. Otherwise
    the hot keys of ``df`` are salted. The join keys must have the same types on both sides.
    """
    prepared = lookup if isinstance(lookup, Lookup) else build_lookup(lookup)
    if prepared.is_small:
        return df.join(prepared.hinted(), list(keys), how)
    df, lookup_df, salted_keys = salt_hot_groups(df, prepared.rows, keys)
    return df.join(lookup_df, salted_keys, how).drop("lane")


def join_group_summary(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    count_column: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to its stored per-group summary, whose ``count_column`` holds the group sizes.

    The summary grows with the input, so it is never broadcast. The group sizes identify which
    groups to salt without another pass over ``df``.
    """
    sizes = summary.select(
        xxhash64(*keys).alias("group_hash"), col(count_column).alias("size")
    )
    df, summary, salted_keys = _apply_salt(
        df, summary, keys, _compute_salt_buckets(sizes)
    )
    return df.join(summary.hint("merge"), salted_keys, how).drop("lane")
