"""Model features and a time-based train/test split that prevents look-ahead bias."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tickloom.functions.times import timestamp_or_now
from tickloom.models.indicators import TOLERANCE

# Each feature is 0 when its indicator is neutral or null. Outliers are soft-clipped with fixed
# constants, so no statistics from the scored rows leak into a model.
Z_SCORE = "3 * tanh(nvl(z_score_24h, 0) / 3)"
SCALED_RSI = "(rsi_24h - 50) / 50"
PRICE_MOMENTUM = "tanh(nvl(pct_change_since_last, 0) / 5)"
VOLUME_MOMENTUM = "tanh(nvl(volume_pct_change, 0) / 50)"
INDICATOR_INPUTS = (Z_SCORE, SCALED_RSI, PRICE_MOMENTUM, VOLUME_MOMENTUM)


def filter_labeled_before(
    facts: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Return the rows whose label for ``horizon`` was final before ``cutoff``."""
    return facts.filter(
        col("event_time") < timestamp_or_now(cutoff - horizon - TOLERANCE)
    )


def filter_from_cutoff(facts: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the rows at or after ``cutoff``."""
    return facts.filter(col("event_time") >= timestamp_or_now(cutoff))


def build_feature_vector(feature_exprs: Sequence[str]) -> Column:
    """Assemble SQL expressions into a Spark ML ``features`` vector column."""
    return array_to_vector(expr(f"array({', '.join(feature_exprs)})")).alias("features")
