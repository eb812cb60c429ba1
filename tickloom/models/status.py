"""Dashboard status: the signal for each group of fact rows at its latest timestamp."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, zeroifnull

from tickloom import schemas
from tickloom.functions.signals import (
    DEFAULT_THRESHOLDS,
    TICK_TREND,
    Thresholds,
    classify_signal,
)
from tickloom.functions.times import timestamp_or_now
from tickloom.models.indicators import ROUNDING_ERROR
from tickloom.operators.latest import keep_latest

INDICATORS = ("price_usd", "ma_24h_usd", "z_score_24h", "rsi_24h")


def newest_per_version(
    intraday: DataFrame, as_of: datetime | None = None, per: Sequence[str] = ()
) -> DataFrame:
    """Return each asset version's latest indicators; only these rows can be a group's latest."""
    if as_of is not None:
        intraday = intraday.filter(col("event_time") <= timestamp_or_now(as_of))
    keys = ["asset_sk", *per]
    return keep_latest(intraday.select(*keys, "event_time", *INDICATORS), keys)


def get_latest_indicators(facts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's latest ``event_time`` and its mean indicators at that time.

    ``trend`` has the sign of the mean price minus the mean moving average. The sign is exact when
    all rows agree on it. Otherwise it is derived from stored doubles, so a difference within
    floating-point tolerance counts as zero. Likewise, a mean within tolerance of a one-decimal
    threshold is treated as equal to that threshold.
    """
    aggregations = {
        "rows_averaged": "count(*)",
        "price_usd": "double(sum(price_usd)) / greatest(count(price_usd), 1)",
        **{name: f"avg({name})" for name in INDICATORS[1:]},
        **{f"size_{name}": f"avg(abs({name}))" for name in INDICATORS[1:]},
        "lowest_trend": f"min({TICK_TREND})",
        "highest_trend": f"max({TICK_TREND})",
        "are_alike": "count(price_usd) IN (0, count(*))",
    }
    rel_tolerance = f"({ROUNDING_ERROR}D + rows_averaged * {2**-53}D)"
    price_diff = "nvl(price_usd, 0) - nvl(ma_24h_usd, 0)"
    indicators_by_time = (
        facts.groupBy(*group_cols, "event_time")
        .agg(*(expr(f"{agg_sql} AS {name}") for name, agg_sql in aggregations.items()))
        .selectExpr(
            *group_cols,
            "event_time",
            "rows_averaged",
            "price_usd",
            "ma_24h_usd",
            *(
                f"""if(rows_averaged > 1
                       AND abs({name} - round({name}, 1)) <= {rel_tolerance} * size_{name},
                       round({name}, 1), {name}) AS {name}"""
                for name in ("z_score_24h", "rsi_24h")
            ),
            f"""CASE WHEN are_alike AND (lowest_trend >= 0 OR highest_trend <= 0)
                         THEN lowest_trend + highest_trend
                     WHEN abs({price_diff}) > {rel_tolerance} * nvl(size_ma_24h_usd, 0) THEN {price_diff}
                     ELSE 0D END AS trend""",
        )
    )
    return keep_latest(indicators_by_time, group_cols)


def compute_group_status(
    facts: DataFrame, groups: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the latest indicators and signal per row of ``groups`` ('NO_DATA' if no facts)."""
    group_cols = groups.columns
    return groups.join(
        get_latest_indicators(facts, group_cols), group_cols, "left"
    ).select(
        *group_cols,
        zeroifnull("rows_averaged").alias("rows_averaged"),
        "event_time",
        *INDICATORS,
        classify_signal(trend="trend", limits=limits).alias("signal"),
    )


def compute_asset_signals(
    latest_facts: DataFrame, history: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each asset's current version and signal, given ``newest_per_version`` output."""
    is_open = "valid_to IS NULL AND asset_id IS NOT NULL"
    current_version_sql = f"max(if({is_open}, struct(valid_from, asset_sk, symbol, name), NULL)) AS current"
    return (
        history.join(latest_facts, "asset_sk", "left")
        .groupBy("asset_id")
        .agg(
            expr(current_version_sql),
            F.max(struct("event_time", *INDICATORS)).alias("fact"),
        )
        .filter("current IS NOT NULL")
        .select("asset_id", "current.*", "fact.*")
        .withColumn("signal", classify_signal(limits=limits))
        .select(*schemas.SIGNALS)
    )


def status_by_asset(
    intraday: DataFrame,
    history: DataFrame,
    as_of: datetime | None = None,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the signal for each asset with an open version, using facts from all its versions."""
    signals = compute_asset_signals(
        newest_per_version(intraday, as_of), history, limits
    )
    indicator_cols = (col(name).cast("double") for name in INDICATORS)
    return signals.select("asset_id", "event_time", *indicator_cols, "signal")


def status_by_symbol(
    intraday: DataFrame,
    history: DataFrame,
    as_of: datetime | None = None,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the signal for each symbol in ``history``, treating null as an empty string."""
    symbols = history.selectExpr("asset_sk", "coalesce(symbol, '') AS symbol")
    facts = newest_per_version(intraday, as_of).join(symbols, "asset_sk")
    return compute_group_status(facts, symbols.select("symbol").distinct(), limits)


def status_by_day(
    intraday: DataFrame,
    calendar: DataFrame,
    as_of: datetime | None = None,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the market-wide signal at the latest timestamp of each calendar day."""
    facts = newest_per_version(intraday, as_of, per=["date_key"])
    return compute_group_status(facts, calendar.select("date_key"), limits)


def build_asset_overview(
    intraday: DataFrame, history: DataFrame, signals: DataFrame
) -> DataFrame:
    """Enrich ``compute_asset_signals`` output with per-asset fact aggregates across versions."""
    version_stats = intraday.groupBy("asset_sk").agg(
        count("*").alias("fact_rows"),
        count("target_direction_next_6h").alias("labelled_rows"),
        F.sum("rsi_24h").alias("rsi_total"),
    )
    asset_stats = (
        version_stats.join(history, "asset_sk")
        .groupBy("asset_id")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            F.sum("labelled_rows").alias("labelled_rows"),
            expr("sum(rsi_total) / sum(fact_rows) AS avg_rsi"),
        )
    )
    count_cols = [
        zeroifnull(name).alias(name) for name in ("fact_rows", "labelled_rows")
    ]
    return signals.join(asset_stats, "asset_id", "left").select(
        "asset_id",
        "symbol",
        "name",
        *count_cols,
        "avg_rsi",
        "event_time",
        *INDICATORS,
        "signal",
    )
