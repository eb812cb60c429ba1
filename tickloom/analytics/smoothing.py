"""Relative strength index (RSI) with Wilder's recursive smoothing."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lag, row_number, struct, when

# Upper bound on the natural log of a weight within a segment, well below double overflow.
_MAX_LOG_WEIGHT = 200


def with_smoothed_rsi(closes: DataFrame, periods: int = 14) -> DataFrame:
    """Add ``rsi_<periods>`` to hourly closes; null until ``periods`` price changes are available.

    The recurrence G = ((periods - 1) * G + gain) / periods expands to a geometrically weighted
    sum of gains. Factors common to gains and losses cancel in the RSI, so a running sum with
    increasing weights is sufficient. To avoid overflow, weights reset in each segment (the
    ``stretch`` column), and the decayed totals of earlier segments are added back. Each asset's
    window partition has one row per hour, regardless of polling frequency.
    """
    if periods < 2:
        raise ValueError("Smoothing needs at least two periods")
    growth = periods / (periods - 1)
    segment_size = int(_MAX_LOG_WEIGHT / math.log(growth))
    decay = growth**-segment_size
    sides = {"gain": "move", "loss": "-move"}

    asset_window = Window.partitionBy("asset_id").orderBy("hour_start")
    segment_window = Window.partitionBy("asset_id", "stretch").orderBy("hour_start")
    preceding = asset_window.rowsBetween(Window.unboundedPreceding, -1)
    ends_segment = expr(f"(step + 1) % {segment_size} = 0")
    weighted_sums = (
        closes.withColumns(
            {
                "move": col("close_usd") - lag("close_usd").over(asset_window),
                "moves": row_number().over(asset_window) - 1,
            }
        )
        .selectExpr(
            "*",
            f"greatest(moves - {periods}, 0) AS step",
            f"step div {segment_size} AS stretch",
            f"pow({growth}D, step % {segment_size}) AS weight",
        )
        .withColumns(
            {
                side: F.sum(expr(f"weight * greatest({delta}, 0)")).over(segment_window)
                for side, delta in sides.items()
            }
        )
        .withColumn(
            "past", collect_list(when(ends_segment, struct(*sides))).over(preceding)
        )
        .withColumns(
            {
                side: expr(
                    f"{side} + reduce(past, 0D, (sum, p) -> (sum + p.{side}) * {decay}D)"
                )
                for side in sides
            }
        )
    )
    rsi_sql = f"""
        CASE WHEN moves < {periods} THEN NULL
             WHEN gain + loss = 0 THEN 50D
             ELSE 100 * (gain / (gain + loss)) END"""
    return weighted_sums.selectExpr(*closes.columns, f"{rsi_sql} AS rsi_{periods}")
