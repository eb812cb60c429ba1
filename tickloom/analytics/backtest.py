"""Backtests of signals and indicators against forward returns."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline

from tickloom.functions.numbers import pct_change, pct_change_sql
from tickloom.functions.signals import CONFIRMED_BUY, SELL, TAKE_PROFIT
from tickloom.functions.statistics import correlation
from tickloom.operators.literals import literal_array, literal_table
from tickloom.operators.median import exact_median
from tickloom.operators.sequences import collapse_runs
from tickloom.schemas import FACT_INDICATORS
from tickloom.sources.scratch import materialize

# Candidate (side, RSI, z-score) thresholds for the peak and floor signals.
THRESHOLD_GRID = (
    *product(["peak"], [60, 65, 70, 75, 80], [1.5, 2.0, 2.5, 3.0]),
    *product(["floor"], [40, 35, 30, 25, 20], [-1.5, -2.0, -2.5, -3.0]),
)
_THRESHOLDS_SCHEMA = {"side": "string", "rsi_limit": "int", "z_limit": "double"}


def compute_hit_rates(labelled_signals: DataFrame) -> DataFrame:
    """Compute up/down rates and mean and median returns per signal and horizon (6h and 24h)."""
    keys = ["signal", "horizon_hours"]
    returns = materialize(
        labelled_signals.select(
            "signal",
            pct_change("target_price_next_6h", "price_usd").alias("after_6h"),
            pct_change("target_price_next_24h", "price_usd").alias("after_24h"),
        )
    ).selectExpr(
        "signal", "stack(2, 6, after_6h, 24, after_24h) AS (horizon_hours, return_pct)"
    )
    rates = returns.groupBy(*keys).agg(
        expr("count(*) AS signal_rows"),
        expr("count(return_pct) AS scored_rows"),
        expr("avg(int(return_pct > 0)) AS up_share"),
        expr("avg(int(return_pct < 0)) AS down_share"),
        expr("avg(return_pct) AS mean_return_pct"),
    )
    return rates.join(
        exact_median(returns, keys, "return_pct", "median_return_pct"), keys, "left"
    )


def compute_seasonality(intraday: DataFrame) -> DataFrame:
    """Compute the positive share and median of six-hour forward returns per weekday and hour."""
    keys = ["day_of_week", "hour_of_day"]
    returns = materialize(
        intraday.filter("price_usd > 0 AND target_price_next_6h IS NOT NULL").select(
            *keys,
            "asset_sk",
            "target_direction_next_6h",
            pct_change("target_price_next_6h", "price_usd").alias("return_pct"),
        )
    )
    stats = returns.groupBy(*keys).agg(
        expr("count(*) AS row_count"),
        expr("count(DISTINCT asset_sk) AS asset_count"),
        expr("avg(target_direction_next_6h) AS up_share"),
    )
    return stats.join(
        exact_median(returns, keys, "return_pct", "median_return_pct"), keys
    )


def simulate_trades(signals: DataFrame) -> DataFrame:
    """Pair each confirmed buy that opens a position with the next exit signal, if any.

    A position stays open until an exit signal; further buys do not open a new one.
    """
    trade_signal = expr(f"""
        if(signal IN ('{CONFIRMED_BUY}', '{TAKE_PROFIT}', '{SELL}'), signal, NULL)""")
    runs = collapse_runs(
        signals.filter("price_usd > 0"),
        ["asset_id"],
        trade_signal,
        ["event_time", "price_usd"],
        lowest="price_usd",
    )
    return runs.filter(col("label") == CONFIRMED_BUY).selectExpr(
        "asset_id",
        "first.event_time AS entry_time",
        "first.price_usd AS entry_price_usd",
        "next.first.event_time AS exit_time",
        "next.first.price_usd AS exit_price_usd",
        "next.label AS exit_signal",
        f"{pct_change_sql('next.first.price_usd', 'first.price_usd')} AS return_pct",
        "least(lowest, next.first.price_usd) AS low_price_usd",
    )


def sweep_thresholds(
    labelled_signals: DataFrame,
    grid: tuple[tuple[str, int, float], ...] = THRESHOLD_GRID,
) -> DataFrame:
    """Compute the trigger count and six-hour price reversal rate for each threshold pair."""
    rows = labelled_signals.filter(
        "price_usd IS NOT NULL AND target_price_next_6h IS NOT NULL"
    )
    min_abs_z = min(abs(z_limit) for _, _, z_limit in grid)
    trigger_condition = """
        if(side = 'peak',
           rsi_24h >= rsi_limit AND z_score_24h >= z_limit,
           rsi_24h <= rsi_limit AND z_score_24h <= z_limit)"""
    asset_counts = (
        rows.selectExpr(
            "asset_id",
            "rsi_24h",
            "z_score_24h",
            "sign(target_price_next_6h - price_usd) AS turn",
        )
        .filter(f"abs(z_score_24h) >= {min_abs_z}")
        .select("*", inline(literal_array(grid, _THRESHOLDS_SCHEMA)))
        .filter(trigger_condition)
        .groupBy(*_THRESHOLDS_SCHEMA, "asset_id")
        .agg(
            expr("count(*) AS fired"),
            expr("count_if(turn = if(side = 'peak', -1, 1)) AS hit"),
        )
    )
    grid_df = literal_table(rows.sparkSession, grid, _THRESHOLDS_SCHEMA)
    return (
        asset_counts.union(
            grid_df.selectExpr("*", "NULL AS asset_id", "0 AS fired", "0 AS hit")
        )
        .groupBy("side", "rsi_limit", expr("CAST(z_limit AS decimal(2,1)) AS z_limit"))
        .agg(
            expr("sum(fired) AS fired_rows"),
            expr("count(asset_id) AS asset_count"),
            expr("sum(hit) AS hit_rows"),
            expr("try_divide(sum(hit), sum(fired)) AS hit_rate"),
        )
    )


def compute_label_correlations(intraday: DataFrame) -> DataFrame:
    """Compute each indicator's daily correlation with the six-hour direction label."""
    pairs = intraday.unpivot(
        ["date_key", "target_direction_next_6h"],
        list(FACT_INDICATORS),
        "feature",
        "raw",
    ).selectExpr(
        "date_key",
        "feature",
        "if(target_direction_next_6h IS NULL, NULL, raw) AS value",
        "if(raw IS NULL, NULL, target_direction_next_6h) AS label",
    )
    return pairs.groupBy("date_key", "feature").agg(
        expr("count(value) AS pair_count"),
        correlation("value", "label").alias("correlation"),
        expr("avg(value) FILTER (WHERE label = 1) AS mean_when_up"),
        expr("avg(value) FILTER (WHERE label = 0) AS mean_when_not_up"),
    )
