"""Rules for deriving a trading signal from RSI, z-score and trend."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

TAKE_PROFIT = "TAKE_PROFIT"
STATISTICAL_FLOOR = "STATISTICAL_FLOOR"
CONFIRMED_BUY = "CONFIRMED_BUY"
SELL = "SELL"
OVERBOUGHT = "OVERBOUGHT"
OVERSOLD = "OVERSOLD"
NEUTRAL = "NEUTRAL"
NO_DATA = "NO_DATA"

ACTIONABLE_SIGNALS = (TAKE_PROFIT, STATISTICAL_FLOOR, CONFIRMED_BUY, SELL)
SIGNALS = (*ACTIONABLE_SIGNALS, OVERBOUGHT, OVERSOLD, NEUTRAL)

# Has the same sign as a tick's price minus its moving average, treating null as zero. The z-score's
# sign comes from exact integers, so it is correct even when the two are equal as doubles.
TICK_TREND = "if(price_usd IS NULL, -coalesce(ma_24h_usd, 0), z_score_24h)"


@dataclass(frozen=True)
class Thresholds:
    """Inclusive thresholds for the signal rules."""

    overbought_rsi: float = 70
    oversold_rsi: float = 30
    sell_rsi: float = 65
    buy_rsi: float = 35
    extreme_z: float = 2


DEFAULT_THRESHOLDS = Thresholds()


def classify_signal(
    rsi: str = "rsi_24h",
    z_score: str = "z_score_24h",
    trend: str = TICK_TREND,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> Column:
    """Return the first matching signal: extremes, then confirmed reversals, then warning zones.

    ``trend`` is positive when the price is above its moving average and negative when below.
    """
    extreme_z = limits.extreme_z
    return expr(f"""
        CASE WHEN {rsi} IS NULL THEN '{NO_DATA}'
             WHEN {rsi} >= {limits.overbought_rsi} AND {z_score} >= {extreme_z} THEN '{TAKE_PROFIT}'
             WHEN {rsi} <= {limits.oversold_rsi} AND {z_score} <= {-extreme_z}
                 THEN '{STATISTICAL_FLOOR}'
             WHEN {rsi} <= {limits.buy_rsi} AND {trend} > 0 THEN '{CONFIRMED_BUY}'
             WHEN {rsi} >= {limits.sell_rsi} AND {trend} < 0 THEN '{SELL}'
             WHEN {rsi} >= {limits.overbought_rsi} THEN '{OVERBOUGHT}'
             WHEN {rsi} <= {limits.oversold_rsi} THEN '{OVERSOLD}'
             ELSE '{NEUTRAL}' END
    """)
