"""Lineage from each current signal to its input prices and their source snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, struct, when

from tickloom.functions.times import DAY
from tickloom.models.history import get_open_asset_ids
from tickloom.models.indicators import LOOKBACK, SHORT_HORIZON, TOLERANCE, with_signals
from tickloom.models.scope import select_latest_lookback_ticks
from tickloom.models.staging import (
    DEDUP_ORDER,
    to_fixed_point_ticks,
    price_series,
    with_price_key,
)
from tickloom.operators.latest import keep_latest
from tickloom.operators.skew import join_lookup
from tickloom.operators.timeseries import value_before
from tickloom.sources.scratch import materialize

DELIVERY_COLUMNS = ("processed_at", "snapshot_id")


def trace_signals(ticks: DataFrame, history: DataFrame) -> DataFrame:
    """Return the staged prices used by each current asset's signal, with their first delivery.

    The ``role`` is 'newest' for the signal's own price, 'window' for prices in the preceding 24
    hours, and 'base' for an earlier price used as the baseline for any of these.
    """
    assets = get_open_asset_ids(history)
    recent = select_latest_lookback_ticks(
        ticks, assets, LOOKBACK, carried=DELIVERY_COLUMNS
    )
    baseline = value_before({"base_time": "event_time"}, SHORT_HORIZON, TOLERANCE)
    columns = ["asset_id", "event_time", "price_usd", "base_time"]
    prices = materialize(
        with_signals(price_series(recent), [baseline]).select(*columns, "signal")
    )
    latest_signals = (
        keep_latest(prices.select("asset_id", "event_time", "signal"), ["asset_id"])
        .join(assets, "asset_id", "left_semi")
        .withColumnRenamed("event_time", "newest_time")
    )
    candidate_prices = join_lookup(
        prices.select(*columns), latest_signals, ["asset_id"]
    )
    in_window = col("event_time") >= col("newest_time") - lit(DAY)
    baseline_keys = candidate_prices.filter(in_window).selectExpr(
        "asset_id", "base_time AS event_time", "'base' AS role"
    )
    role = when(expr("event_time = newest_time"), "newest").when(in_window, "window")
    input_prices = (
        candidate_prices.join(
            baseline_keys.distinct(), ["asset_id", "event_time"], "left"
        )
        .withColumn("role", role.otherwise(col("role")))
        .filter("role IS NOT NULL")
    )
    return (
        with_price_key(input_prices)
        .join(_get_price_provenance(recent), "price_sk")
        .select(
            "price_sk",
            "asset_id",
            "signal",
            "role",
            "event_time",
            "price_usd",
            "source.snapshot_id",
            "source.processed_at",
            "competing_ticks",
        )
    )


def _get_price_provenance(ticks: DataFrame) -> DataFrame:
    """Return each price key's tick count and the first delivery of its deduplicated values."""
    return (
        with_price_key(to_fixed_point_ticks(ticks))
        .groupBy("price_sk", *DEDUP_ORDER)
        .agg(
            F.min(struct(*DELIVERY_COLUMNS)).alias("source"), count("*").alias("ticks")
        )
        .groupBy("price_sk")
        .agg(
            max_by("source", struct(*DEDUP_ORDER)).alias("source"),
            F.sum("ticks").alias("competing_ticks"),
        )
    )
