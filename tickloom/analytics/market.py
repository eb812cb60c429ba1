"""Market-wide analytics: OHLC bars, top movers, market share, breadth and beta."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    first,
    lit,
    lower,
    rank,
    to_date,
    try_divide,
    unix_date,
)

from tickloom.functions.keys import canonical_id, has_valid_key
from tickloom.functions.numbers import is_finite, pct_change, price_units_sql, to_volume
from tickloom.functions.signals import SIGNALS
from tickloom.functions.statistics import correlation, slope
from tickloom.functions.times import HOUR, time_bucket
from tickloom.models.staging import get_hourly_closes
from tickloom.operators.latest import keep_latest
from tickloom.operators.median import exact_median
from tickloom.operators.ordering import running_totals, with_descending_rank
from tickloom.operators.skew import join_lookup
from tickloom.sources.scratch import materialize

MARKET_BUCKETS = 256


def build_ohlc_bars(prices: DataFrame) -> DataFrame:
    """Build daily OHLC bars from positive prices, with the day-over-day return.

    Volume comes from the closing row because it is a rolling total and must not be summed.
    """
    bars = (
        prices.filter("price_usd > 0")
        .groupBy("asset_id", to_date("event_time").alias("event_date"))
        .agg(
            expr("min_by(price_usd, event_time) AS open_usd"),
            expr("max(price_usd) AS high_usd"),
            expr("min(price_usd) AS low_usd"),
            expr("max_by(price_usd, event_time) AS close_usd"),
            expr("max_by(volume_usd_24h, event_time) AS volume_usd_24h"),
            expr("count(*) AS tick_count"),
        )
    )
    return (
        _with_previous_close(bars, unix_date("event_date"))
        .withColumn("volume_usd_24h", to_volume())
        .withColumn("return_pct", pct_change("close_usd", "previous_close"))
        .drop("previous_close")
    )


def rank_top_movers(ticks: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each day's 'best' and 'worst' assets by latest 24-hour change; ties share a rank.

    An asset in the global top N must also be in the top N of its hash bucket, so Spark can drop
    the rest before the shuffle. Ranking stays parallel even if all assets tie.
    """
    changes = _get_latest_daily_values(
        ticks.filter(is_finite("change_percent_24h")),
        lower("asset_id"),
        "change_percent_24h",
    )
    keys = ["event_date", "side"]
    sides = "stack(2, 'best', change_percent_24h, 'worst', -change_percent_24h) AS (side, merit)"
    bucket_window = Window.partitionBy(
        *keys, expr(f"pmod(hash(asset_id), {MARKET_BUCKETS})")
    )
    candidates = materialize(
        changes.selectExpr("*", sides)
        .withColumn("place", rank().over(bucket_window.orderBy(desc("merit"))))
        .filter(f"place <= {top_n}")
    )
    return (
        with_descending_rank(candidates, keys, "merit", "mover_rank")
        .filter(f"mover_rank <= {top_n}")
        .select(*keys, "asset_id", "change_percent_24h", "mover_rank")
    )


def compute_market_shares(ticks: DataFrame) -> DataFrame:
    """Rank each day's assets by latest market cap and compute their share of the total."""
    valid_ticks = ticks.filter(is_finite("market_cap_usd")).filter("market_cap_usd > 0")
    # Scale by a power of two so that sums of extreme values stay finite without losing precision.
    scaled_cap = col("market_cap_usd") / 2**32
    ranked = running_totals(
        _get_latest_daily_values(valid_ticks, canonical_id(), "market_cap_usd"),
        ["event_date"],
        [desc("market_cap_usd"), "asset_id"],
        {"assets": lit(1), "value": scaled_cap},
    )
    return ranked.select(
        "event_date",
        "asset_id",
        "market_cap_usd",
        col("running_assets").alias("cap_position"),
        try_divide(scaled_cap, "total_value").alias("share"),
        try_divide("running_value", "total_value").alias("cumulative_share"),
    )


def compute_market_breadth(signals: DataFrame) -> DataFrame:
    """Count the assets with each signal and above their moving average at each hourly close."""
    closing_signals = keep_latest(
        signals.selectExpr(
            "asset_id",
            "block",
            "date_trunc('hour', event_time) AS hour_start",
            "event_time",
            "signal",
            "z_score_24h > 0 AS is_above",
            "rsi_24h",
        ),
        ["asset_id", "block", "hour_start"],
    )
    return closing_signals.groupBy("hour_start").agg(
        expr("count(*) AS asset_count"),
        *(
            expr(f"count_if(signal = '{signal}') AS {signal.lower()}")
            for signal in SIGNALS
        ),
        expr("count_if(is_above) AS above_average"),
        expr("avg(rsi_24h) AS avg_rsi"),
    )


def compute_betas(prices: DataFrame) -> DataFrame:
    """Compute each asset's beta and correlation against the median hourly return of all assets."""
    closes = _with_previous_close(
        get_hourly_closes(prices), time_bucket("hour_start", HOUR)
    )
    # Dividing integer price units maps equal returns to one double, so zero variance is detected.
    delta = price_units_sql("(close_usd - previous_close)")
    base = price_units_sql("previous_close")
    returns = materialize(
        closes.filter("previous_close IS NOT NULL").selectExpr(
            "asset_id", "hour_start", f"{delta} / {base} AS own"
        )
    )
    market_returns = materialize(exact_median(returns, ["hour_start"], "own", "market"))
    return (
        join_lookup(returns, market_returns, ["hour_start"])
        .groupBy("asset_id")
        .agg(
            count("*").alias("hour_count"),
            slope("own", "market").alias("beta"),
            correlation("own", "market").alias("correlation"),
        )
    )


def build_weekly_summary(star: DataFrame) -> DataFrame:
    """Aggregate the joined star schema by symbol and week, with subtotals and a grand total."""
    asset_totals = star.groupBy(
        "asset_id",
        expr("coalesce(symbol, '') AS symbol"),
        expr("trunc(full_date, 'week') AS monday"),
    ).agg(
        expr("count(*) AS fact_rows"),
        expr("count_if(is_weekend = 1) AS weekend_rows"),
        expr("count(price_usd) AS priced_rows"),
        expr("sum(rsi_24h) AS rsi_total"),
    )
    measures = {
        "fact_rows": "sum(fact_rows)",
        "asset_count": "count(DISTINCT asset_id)",
        "weekend_rows": "sum(weekend_rows)",
        "priced_rows": "sum(priced_rows)",
        "avg_rsi": "sum(rsi_total) / sum(fact_rows)",
    }
    cube = asset_totals.cube("symbol", "monday").agg(
        expr("array('symbol_week', 'symbol', 'week', 'total')[grouping_id()] AS level"),
        *(expr(sql).alias(name) for name, sql in measures.items()),
    )
    return cube.selectExpr(
        "level",
        "coalesce(symbol, '') AS symbol",
        "coalesce(date_format(monday, 'yyyyMMdd'), '') AS week_start",
        *measures,
    )


def _get_latest_daily_values(
    ticks: DataFrame, asset_id: Column, value: str
) -> DataFrame:
    """Return the latest ``value`` per asset and day, breaking ties by the highest value."""
    keyed_values = ticks.filter(has_valid_key()).select(
        to_date("event_time").alias("event_date"),
        asset_id.alias("asset_id"),
        "event_time",
        value,
    )
    return keep_latest(keyed_values, ["asset_id", "event_date"]).drop("event_time")


def _with_previous_close(closes: DataFrame, period: Column) -> DataFrame:
    """Add the previous period's close. Each asset's window partition has one row per period."""
    previous_period = (
        Window.partitionBy("asset_id").orderBy(period).rangeBetween(-1, -1)
    )
    return closes.withColumn("previous_close", first("close_usd").over(previous_period))
