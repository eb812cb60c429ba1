"""Predefined forecasting and clustering queries over the tables in a data directory."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tickloom.ml import forecasts, regimes
from tickloom.models.indicators import with_signals
from tickloom.models.inputs import load_input_facts, load_input_prices
from tickloom.sources.inputs import read_input

TRAIN_CUTOFF = datetime(2026, 1, 5, tzinfo=timezone.utc)


def direction_classifier_6h(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAIN_CUTOFF
) -> DataFrame:
    """Train a six-hour direction classifier on data before the cutoff and score later prices."""
    return forecasts.forecast_direction(load_input_facts(spark, data_dir), cutoff)


def price_forecast_24h(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAIN_CUTOFF
) -> DataFrame:
    """Train a 24-hour price model on data before the cutoff and forecast later prices."""
    return forecasts.forecast_price(load_input_facts(spark, data_dir), cutoff)


def walk_forward_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest of the direction model with weekly retraining."""
    return forecasts.backtest_walk_forward(load_input_facts(spark, data_dir))


def trend_reversal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current asset's signal and six-hour trend reversal probability."""
    history = read_input(spark, data_dir, "asset_history")
    return forecasts.forecast_reversals(load_input_facts(spark, data_dir), history)


def market_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each asset's daily indicator profiles into four market regimes."""
    signals = with_signals(load_input_prices(spark, data_dir))
    return regimes.with_regime(regimes.compute_daily_profiles(signals))
