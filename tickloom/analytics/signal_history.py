"""Signal history per asset: episodes, moving average crossovers and restatements."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tickloom.functions.signals import DEFAULT_THRESHOLDS, Thresholds
from tickloom.models.indicators import LOOKBACK, with_signals
from tickloom.models.scope import select_ticks_for_recompute
from tickloom.models.staging import DEDUP_ORDER, price_series, with_price_key
from tickloom.operators.sequences import collapse_runs, with_previous
from tickloom.sources.scratch import materialize


def find_signal_episodes(signals: DataFrame) -> DataFrame:
    """Collapse each asset's consecutive identical signals into episodes, with the next signal."""
    runs = collapse_runs(
        signals, ["asset_id"], col("signal"), ["event_time", "price_usd"]
    )
    return runs.selectExpr(
        "asset_id",
        "first.event_time AS start_time",
        "last.event_time AS end_time",
        "label AS signal",
        "row_count AS tick_count",
        "first.price_usd AS start_price_usd",
        "last.price_usd AS end_price_usd",
        "next.label AS next_signal",
    )


def find_crossovers(
    signals: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return rows where the price crosses its moving average, ignoring prices equal to it.

    A crossover is ``confirmed`` if it is upward with the RSI at or below the buy threshold, or
    downward with the RSI at or above the sell threshold.
    """
    signals_with_direction = signals.filter("z_score_24h <> 0").withColumn(
        "direction", expr("if(z_score_24h > 0, 'up', 'down')")
    )
    crossovers = with_previous(
        signals_with_direction,
        ["asset_id"],
        ["event_time"],
        ["event_time", "direction"],
        keep=expr("direction <> previous.direction"),
    )
    return crossovers.selectExpr(
        "asset_id",
        "event_time",
        "previous.event_time AS previous_time",
        "direction",
        "price_usd",
        "ma_24h_usd",
        "rsi_24h",
        f"if(direction = 'up', rsi_24h <= {thresholds.buy_rsi}, rsi_24h >= {thresholds.sell_rsi})"
        " AS confirmed",
    )


def find_restatements(ticks: DataFrame, new_ticks: DataFrame) -> DataFrame:
    """Return the signals of ``ticks`` that change when ``new_ticks`` are added.

    A new tick affects only the next 30.5 hours, so only that range is computed twice.
    """
    existing = materialize(
        select_ticks_for_recompute(ticks, new_ticks, LOOKBACK, lookahead=timedelta())
    )

    def compute_signals(df: DataFrame, prefix: str) -> DataFrame:
        prices = price_series(df, ["is_affected"])
        signals = with_price_key(with_signals(prices).filter("is_affected"))
        return signals.withColumnsRenamed(
            {"signal": f"{prefix}_signal", "price_usd": f"{prefix}_price_usd"}
        )

    before = compute_signals(existing, "old").select(
        "price_sk", "old_signal", "old_price_usd"
    )
    return (
        compute_signals(
            existing.union(new_ticks.select(*DEDUP_ORDER, lit(True))), "new"
        )
        .join(before, "price_sk")
        .filter("old_signal <> new_signal")
        .select(
            "price_sk",
            "asset_id",
            "event_time",
            "old_signal",
            "new_signal",
            "old_price_usd",
            "new_price_usd",
        )
    )
