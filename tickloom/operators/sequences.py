"""Lag, lead and gaps-and-islands operators for series that may be too large for one task.

The input must have a ``block`` column that splits each series into contiguous ranges. The first
pass processes each block independently. Only boundary rows depend on other blocks, so the second
pass shuffles those few rows per block into one window partition (``lane``) per series, while all
other rows remain partitioned by block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    equal_null,
    expr,
    isnull,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    keep: Column | None = None,
) -> DataFrame:
    """Add a ``previous`` struct with the preceding row's ``columns``; null for a series' first row.

    ``keep`` filters the result and is pushed down before the second shuffle where safe.
    """
    return _with_neighbour(df, keys, order_by, "previous", lag(struct(*columns)), keep)


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    keep: Column | None = None,
) -> DataFrame:
    """Add a ``next`` struct with the following row's ``columns``. See ``with_previous``."""
    return _with_neighbour(df, keys, order_by, "next", lead(struct(*columns)), keep)


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    label: Column,
    columns: Sequence[str],
    lowest: str | None = None,
) -> DataFrame:
    """Collapse each maximal run of consecutive rows with the same ``label`` into one row.

    Null labels are forward-filled. The first of ``columns`` orders the series and must be unique
    within it. The result has the keys, ``label``, ``row_count``, ``first`` and ``last`` structs
    with the ``columns`` of the run's first and last rows, and a ``next`` struct with the following
    run's ``label`` and ``first``. The ``lowest`` output column holds the run's minimum of the
    column named by the ``lowest`` argument.
    """
    row_struct = struct(*columns)
    partial_runs = df.select(
        *keys,
        "block",
        label.alias("label"),
        row_struct.alias("first"),
        row_struct.alias("last"),
        lit(1).alias("row_count"),
        (col(lowest) if lowest else lit(None).cast("int")).alias("lowest"),
    ).withColumn("next", expr("if(false, struct(label, first), NULL)"))
    block_runs = _merge_partial_runs(
        partial_runs, [*keys, "block"], may_continue=lit(True)
    )
    # In each block, piece 0 holds the leading unlabelled rows and piece 1 the first labelled run.
    partitioned_runs = block_runs.withColumn(
        "lane", expr("if(piece > 1 AND next IS NOT NULL, block, NULL)")
    )
    return _merge_partial_runs(
        partitioned_runs, [*keys, "lane"], expr("piece <= 1")
    ).drop("lane", "piece")


def _with_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    neighbour: Column,
    keep: Column | None,
) -> DataFrame:
    keep = lit(True) if keep is None else keep
    block_window = Window.partitionBy(*keys, "block").orderBy(*order_by)
    boundary_window = Window.partitionBy(*keys, "lane").orderBy(*order_by)
    is_interior = lag("block").over(block_window) == lead("block").over(block_window)
    return (
        df.withColumns(
            {
                output_col: neighbour.over(block_window),
                "lane": when(is_interior, col("block")),
            }
        )
        .filter(isnull("lane") | keep)
        .withColumn(output_col, coalesce(output_col, neighbour.over(boundary_window)))
        .filter(keep)
        .drop("lane")
    )


def _merge_partial_runs(
    partial_runs: DataFrame, partition_cols: Sequence[str], may_continue: Column
) -> DataFrame:
    """Merge adjacent partial runs that share a label in each partition, and number the results."""
    ordered_window = Window.partitionBy(*partition_cols).orderBy("first")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    continues_run = may_continue & equal_null(
        "label", lag("label").over(ordered_window)
    )
    merged = (
        partial_runs.withColumn(
            "label", last("label", ignorenulls=True).over(running_window)
        )
        .withColumn("starts", ~continues_run)
        .withColumn("piece", count_if("starts").over(running_window))
        .groupBy(*partition_cols, "piece")
        .agg(
            expr("max(label) AS label"),
            expr("min(first) AS first"),
            expr("max(last) AS last"),
            expr("sum(row_count) AS row_count"),
            expr("min(lowest) AS lowest"),
            expr("max_by(next, last) AS next"),
        )
    )
    run_order_window = Window.partitionBy(*partition_cols).orderBy("piece")
    next_run = lead(struct("label", "first")).over(run_order_window)
    return merged.withColumn("next", coalesce("next", next_run))
