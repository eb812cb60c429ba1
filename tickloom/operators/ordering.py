"""Running totals and ranks within groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    desc_nulls_last,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tickloom.operators.skew import find_hot_groups, join_lookup, with_salt_bucket_count
from tickloom.sources.scratch import materialize


def with_range_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition ordered groups into evenly sized blocks and add the ``block`` ID.

    Spark samples the partition boundaries, so they may differ between evaluations of the result.
    """
    return df.repartitionByRange(*keys, *order_by).withColumn(
        "block", spark_partition_id()
    )


def with_positions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``position``, a consecutive zero-based row number within each ordered group.

    Ties are broken arbitrarily. Rows are numbered within each sorted block, then offset by the row
    count of preceding blocks. The source partition ID spreads even identical rows across blocks.
    Keys must not be null.
    """
    # Range partitioning scans its input twice, first to sample it.
    source_df = materialize(df.withColumn("origin", spark_partition_id()))
    blocked_df = with_range_blocks(source_df, keys, [*order_by, "origin"])
    sorted_df = blocked_df.sortWithinPartitions(*keys, *order_by)
    indexed_df = materialize(
        sorted_df.withColumn("serial", monotonically_increasing_id())
    )
    running_count = F.sum("rows").over(Window.partitionBy(*keys).orderBy("block"))
    offsets = (
        indexed_df.groupBy(*keys, "block")
        .agg(count("*").alias("rows"), F.max("serial").alias("last"))
        .select(*keys, "block", (running_count - 1 - col("last")).alias("shift"))
    )
    return (
        join_lookup(indexed_df, offsets, [*keys, "block"])
        .withColumn("position", col("serial") + col("shift"))
        .drop("origin", "block", "serial", "shift")
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add a cumulative sum ``running_<name>`` and a group total ``total_<name>`` per measure.

    Cumulative sums include the current row, and ``order_by`` must be unique within a group. Each
    block of a group is summed in its own task, then offset by the sum of the preceding blocks.
    """
    blocked_df = materialize(with_range_blocks(df, keys, order_by))
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        blocked_df.groupBy(*keys, "block")
        .agg(
            *(
                F.sum(measure).alias(f"block_{name}")
                for name, measure in measures.items()
            )
        )
        .select(
            *keys,
            "block",
            *(
                F.sum(f"block_{name}").over(preceding_window).alias(f"running_{name}")
                for name in measures
            ),
            *(
                F.sum(f"block_{name}").over(group_window).alias(f"total_{name}")
                for name in measures
            ),
        )
    )
    block_window = Window.partitionBy(*keys, "block").orderBy(*order_by)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_cols = {
        f"running_{name}": zeroifnull(f"running_{name}")
        + F.sum(measure).over(running_window)
        for name, measure in measures.items()
    }
    return (
        blocked_df.join(offsets, [*keys, "block"])
        .withColumns(running_cols)
        .drop("block")
    )


def with_descending_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the descending rank of ``value_col`` per group, with nulls last and gaps after ties.

    Non-skewed groups use a single window. Hot groups are aggregated to a count per value, ranked
    block by block and joined back. Keys must not be null.
    """
    rank_window = Window.partitionBy(*keys).orderBy(desc_nulls_last(value_col))
    rank = F.rank().over(rank_window).cast("bigint")
    hot_groups = find_hot_groups(df, keys)
    if hot_groups is None:
        return df.withColumn(output_col, rank)
    with_bucket_counts = with_salt_bucket_count(df, keys, hot_groups)
    # Wrap the value in a struct to make the join key null-safe.
    hot_rows = (
        with_bucket_counts.filter("lanes > 1")
        .drop("lanes")
        .withColumn("tie", struct(value_col))
    )
    value_counts = hot_rows.groupBy(*keys, "tie").agg(count("*").alias("tied"))
    ranks = running_totals(
        value_counts, keys, [desc("tie")], {"rows": col("tied")}
    ).selectExpr(*keys, "tie", f"running_rows - tied + 1 AS {output_col}")
    ranked_regular_rows = (
        with_bucket_counts.filter("lanes = 1")
        .drop("lanes")
        .withColumn(output_col, rank)
    )
    ranked_hot_rows = join_lookup(hot_rows, ranks, [*keys, "tie"])
    return ranked_regular_rows.unionByName(ranked_hot_rows.drop("tie"))
