"""Backward and forward as-of lookups that avoid a per-key cross join."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    floor,
    isnull,
    last,
    lit,
    sequence,
    struct,
    when,
)

from tickloom.functions.times import DAY, to_micros, micros_between, time_bucket
from tickloom.operators.sequences import with_previous
from tickloom.operators.skew import join_lookup, salt_hot_groups


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: Column,
    right_time: str,
    *,
    tolerance: timedelta | None = None,
    width: timedelta = DAY,
    spread: bool = True,
) -> DataFrame:
    """Add a ``match`` struct with the key's latest ``right`` row at or before ``left_time``.

    ``match`` is null if there is no such row or it is more than ``tolerance`` earlier. Join keys
    and timestamps must be non-null, and ``right_time`` must be unique per key. Both sides are
    unioned and sorted within time blocks of length ``width``, and hot blocks of ``left`` are
    salted. Pass ``spread=False`` to skip skew detection when the rows per block are bounded.
    """
    match = struct(*(name for name in right.columns if name not in keys))
    probes = left.withColumn("moment", left_time).withColumn(
        "block", time_bucket("moment", width)
    )
    candidates = right.select(
        *keys, col(right_time).alias("moment"), match.alias("match")
    )
    if tolerance is None:
        candidates = candidates.withColumn("block", time_bucket("moment", width))
        candidates = candidates.unionByName(
            _forward_fill_blocks(candidates, probes, keys)
        )
    else:
        covered_blocks = sequence(
            time_bucket("moment", width), time_bucket("moment", width, tolerance)
        )
        candidates = candidates.withColumn("block", explode(covered_blocks))
    partition_cols = [*keys, "block"]
    if spread:
        probes, candidates, partition_cols = salt_hot_groups(
            probes, candidates, partition_cols
        )

    ordered_window = Window.partitionBy(*partition_cols).orderBy("moment", "is_probe")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    matched = (
        probes.unionByName(candidates, allowMissingColumns=True)
        .withColumn("is_probe", isnull("match"))
        .withColumn("match", last("match", ignorenulls=True).over(running_window))
        .filter("is_probe")
    )
    if tolerance is not None:
        within_tolerance = micros_between(f"match.{right_time}", "moment") <= to_micros(
            tolerance
        )
        matched = matched.withColumn("match", when(within_tolerance, col("match")))
    return matched.select(*left.columns, "match")


def with_next_boundary(
    df: DataFrame, position: Column, boundaries: DataFrame
) -> DataFrame:
    """Add ``mark``, the smallest value in single-column ``boundaries`` at or above ``position``.

    Both must be integers, such as epoch microseconds. Intended for a short, roughly evenly spaced
    list such as a schedule: the value range is split into as many buckets as there are boundaries,
    each bucket lists its candidate boundaries, and ``df`` is joined on the bucket.
    """
    boundaries = boundaries.toDF("mark").dropna().distinct()
    min_value, max_value, count = boundaries.agg(
        F.min("mark"), F.max("mark"), F.count("*")
    ).first()
    if not count:
        return df.withColumn("mark", lit(None).cast("bigint"))

    def to_bucket(col_name: str) -> Column:
        return expr(
            f"(greatest({col_name}, {min_value}L) - {min_value}L) div {(max_value - min_value) // count + 1}"
        )

    blocked_df = boundaries.withColumn("block", floor(to_bucket("mark") / 4096))
    boundaries_by_bucket = (
        with_previous(blocked_df, [], ["mark"], ["mark"])
        .select(
            "mark",
            explode(sequence(to_bucket("previous.mark"), to_bucket("mark"))).alias(
                "slot"
            ),
        )
        .groupBy("slot")
        .agg(collect_list("mark").alias("marks"))
    )
    bucketed_df = df.withColumn("position", position).withColumn(
        "slot", to_bucket("position")
    )
    return join_lookup(bucketed_df, boundaries_by_bucket, ["slot"], "left").select(
        *df.columns, expr("array_min(filter(marks, mark -> mark >= position)) AS mark")
    )


def _forward_fill_blocks(
    candidates: DataFrame, probes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the latest candidate from preceding blocks for each non-empty block."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        candidates.select(*keys, "block", struct("moment", "match").alias("mark"))
        .unionByName(probes.select(*keys, "block"), allowMissingColumns=True)
        .groupBy(*keys, "block")
        .agg(F.max("mark").alias("mark"))
        .withColumn("mark", last("mark", ignorenulls=True).over(preceding_window))
        .filter("mark IS NOT NULL")
        .select(*keys, "block", "mark.*")
    )
