"""Read-only loaders for the base models shared by the predefined queries."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.models.facts import build_intraday_features
from tickloom.models.staging import price_series
from tickloom.sources.inputs import read_input


def load_input_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staged price series from the ticks in ``data_dir``."""
    return price_series(read_input(spark, data_dir, "ticks"))


def load_input_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the intraday fact from the ticks and asset history in ``data_dir``."""
    history = read_input(spark, data_dir, "asset_history")
    return build_intraday_features(read_input(spark, data_dir, "ticks"), history)
