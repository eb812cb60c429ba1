"""The latest-price and intraday fact tables, and the denormalised star schema view."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tickloom import schemas
from tickloom.functions.keys import has_valid_key, price_key
from tickloom.functions.times import (
    WEEK,
    date_key,
    timestamp_or_now,
    time_bucket,
    time_features,
)
from tickloom.models.history import join_current_version, get_open_asset_ids
from tickloom.models.indicators import FACT_FEATURES, LOOKBACK
from tickloom.models.scope import newest_prices, select_latest_lookback_ticks
from tickloom.models.staging import price_series
from tickloom.models.status import newest_per_version
from tickloom.operators.latest import keep_latest
from tickloom.operators.skew import join_lookup
from tickloom.operators.timeseries import with_features


def latest_prices(
    prices: DataFrame, history: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Return the latest staged price, even if null, for each asset with a current version."""
    latest = keep_latest(
        prices.select("asset_id", "event_time", "price_usd"), ["asset_id"]
    )
    return to_latest_prices_fact(join_current_version(latest, history), run_time)


def build_latest_prices_from_ticks(
    ticks: DataFrame, history: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Build the latest-price fact from raw ticks, staging only each asset's last second."""
    latest = newest_prices(ticks, assets=get_open_asset_ids(history))
    return to_latest_prices_fact(join_current_version(latest, history), run_time)


def to_latest_prices_fact(df: DataFrame, run_time: datetime | None) -> DataFrame:
    """Build the latest-price fact from one row per current asset, e.g. a full fact's signals."""
    time_columns = {"date_key": date_key(), "processed_at": timestamp_or_now(run_time)}
    return (
        df.filter("event_time IS NOT NULL")
        .withColumns(time_columns)
        .select(*schemas.LATEST_PRICES)
    )


def build_features_with_asset_sk(
    ticks: DataFrame, history: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Add fact columns to every staged price. ``asset_sk`` is null without a current version.

    Versions are joined on asset and time bucket, matching the window partitioning. This avoids
    reshuffling the prices and prevents hot keys, regardless of the dimension's size.
    """
    bucket = time_bucket("event_time", WEEK).alias("block")
    versions = join_current_version(
        ticks.filter(has_valid_key()).select("asset_id", bucket).distinct(), history
    )
    return (
        with_features(price_series(ticks, extra_columns), FACT_FEATURES, WEEK)
        .join(versions, ["asset_id", "block"], "left")
        .withColumns({"fact_sk": price_key(), **time_features()})
    )


def build_intraday_features(ticks: DataFrame, history: DataFrame) -> DataFrame:
    """Build the intraday fact using current asset versions, dropping assets without one."""
    return (
        build_features_with_asset_sk(ticks, history)
        .filter("asset_sk IS NOT NULL")
        .select(*schemas.INTRADAY)
    )


def compute_latest_features(
    ticks: DataFrame, history: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Compute the latest indicators per current version, using only the required lookback."""
    recent_ticks = select_latest_lookback_ticks(
        ticks, get_open_asset_ids(history), LOOKBACK, as_of
    )
    return newest_per_version(build_intraday_features(recent_ticks, history), as_of)


def join_dimensions(
    intraday: DataFrame, assets: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Join the fact to its dimensions, including closed versions so their rows are not lost."""
    asset_columns = ["asset_id", "symbol", "name", "is_current"]
    date_columns = ["full_date", "month_name", "week_of_year", "is_weekend"]
    joined = join_lookup(
        intraday, assets.select("asset_sk", *asset_columns), ["asset_sk"]
    )
    joined = join_lookup(
        joined, calendar.select("date_key", *date_columns), ["date_key"]
    )
    return joined.select(
        "fact_sk",
        *asset_columns,
        *date_columns,
        "event_time",
        "price_usd",
        "z_score_24h",
        "rsi_24h"
    )
