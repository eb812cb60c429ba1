"""Predefined analytics queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import backtest, estimates, market, signal_history
from tickloom.analytics.identity import resolve_identity_groups
from tickloom.analytics.lineage import trace_signals
from tickloom.analytics.smoothing import with_smoothed_rsi
from tickloom.models.indicators import (
    LABEL_FEATURES,
    SHORT_HORIZON,
    forward_label,
    with_signals,
)
from tickloom.models.inputs import load_input_facts, load_input_prices
from tickloom.models.queries import star_view
from tickloom.models.staging import get_hourly_closes
from tickloom.sources.inputs import read_input


def daily_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily OHLC bars for charting."""
    return market.build_ohlc_bars(load_input_prices(spark, data_dir))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten best and ten worst performers."""
    return market.rank_top_movers(read_input(spark, data_dir, "ticks"))


def market_cap_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's assets by market cap, with their share of the total."""
    return market.compute_market_shares(read_input(spark, data_dir, "ticks"))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of assets with each signal and above their moving average."""
    return market.compute_market_breadth(
        with_signals(load_input_prices(spark, data_dir))
    )


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's market beta and correlation from hourly returns."""
    return market.compute_betas(load_input_prices(spark, data_dir))


def weekly_symbol_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the star schema by symbol and week, with subtotals and a grand total."""
    return market.build_weekly_summary(star_view(spark, data_dir))


def signal_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's runs of identical signals, with the signal that followed each run."""
    return signal_history.find_signal_episodes(
        with_signals(load_input_prices(spark, data_dir))
    )


def average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price crossovers of the 24-hour moving average and flag those the RSI confirms."""
    return signal_history.find_crossovers(
        with_signals(load_input_prices(spark, data_dir))
    )


def restated_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical signals changed by late-arriving or corrected ticks."""
    new_ticks = read_input(spark, data_dir, "new_ticks")
    return signal_history.find_restatements(
        read_input(spark, data_dir, "ticks"), new_ticks
    )


def signal_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each current signal to its input prices and their source snapshots."""
    history = read_input(spark, data_dir, "asset_history")
    return trace_signals(read_input(spark, data_dir, "ticks"), history)


def smoothed_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Wilder's 14-period RSI on hourly closes to cross-check the unsmoothed RSI."""
    return with_smoothed_rsi(get_hourly_closes(load_input_prices(spark, data_dir)))


def signal_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 6-hour and 24-hour forward return statistics for each signal type."""
    return backtest.compute_hit_rates(
        with_signals(load_input_prices(spark, data_dir), LABEL_FEATURES)
    )


def signal_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each entry signal with the next exit signal and compute the trade's return."""
    return backtest.simulate_trades(with_signals(load_input_prices(spark, data_dir)))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate 40 threshold pairs for the peak and floor signals by price reversal rate."""
    label = forward_label(SHORT_HORIZON)
    return backtest.sweep_thresholds(
        with_signals(load_input_prices(spark, data_dir), [label])
    )


def return_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate six-hour forward returns by weekday and hour of day."""
    return backtest.compute_seasonality(load_input_facts(spark, data_dir))


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each indicator's daily correlation with the six-hour direction label."""
    return backtest.compute_label_correlations(load_input_facts(spark, data_dir))


def approx_indicator_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and overall indicator quantiles to check threshold calibration."""
    return estimates.estimate_indicator_quantiles(load_input_facts(spark, data_dir))


def approx_active_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct assets and price keys per day, and distinct assets per trailing week."""
    return estimates.estimate_feed_coverage(read_input(spark, data_dir, "ticks"))


def approx_frequent_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assets that are most often the top performer in a snapshot."""
    return estimates.find_frequent_leaders(read_input(spark, data_dir, "ticks"))


def asset_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the id variants and relaunches that fragment a single asset's price history."""
    ticks, history = (
        read_input(spark, data_dir, name).select("asset_id", "explorer")
        for name in ("ticks", "asset_history")
    )
    return resolve_identity_groups(ticks.union(history))
