"""Streaming alerts, emitted when an asset's signal changes to an actionable one.

Alerts are never retracted, so each asset's series is append-only: a tick is dropped if one for
the same or a later second arrived before it. State is a table of each asset's last 30.5 hours
of prices. This lets a batch reuse the warehouse's window logic in parallel across many tasks,
whereas per-key state would confine a hot asset to a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from tickloom import schemas
from tickloom.functions.signals import ACTIONABLE_SIGNALS
from tickloom.functions.times import WEEK, time_bucket
from tickloom.models.indicators import LOOKBACK, with_signals
from tickloom.models.staging import to_fixed_point_ticks
from tickloom.operators.latest import keep_latest
from tickloom.operators.sequences import with_previous
from tickloom.operators.skew import join_lookup
from tickloom.sources.lakehouse import Lakehouse
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import Table
from tickloom.streaming.runner import AVAILABLE_NOW_TRIGGER, Trigger, start

ALERTS = {
    "asset_id": "string",
    "event_time": "timestamp",
    "signal": "string",
    "previous_signal": "string",
    "price_usd": schemas.PRICE,
    "z_score_24h": "double",
    "rsi_24h": "double",
    "batch_id": "string",
}
RECENT_PRICES = {
    "asset_id": "string",
    "event_time": "timestamp",
    "price_usd": schemas.PRICE,
}


def alerts_table(lake: Lakehouse) -> Table:
    """Return the output table of ``start_alerts``."""
    return lake.table("gold/alerts", ALERTS, "batch_id")


def recent_prices_table(lake: Lakehouse) -> Table:
    """Return the state table of ``start_alerts``."""
    return lake.table("state/alert_prices", RECENT_PRICES)


def emit_alerts(ticks: DataFrame, batch_id: int, lake: Lakehouse) -> None:
    """Write the alerts for a micro-batch, then update the state table.

    Replays are idempotent: a batch either sees the old state and overwrites its alerts with
    identical ones, or sees the updated state and finds no new ticks.
    """
    state_table = recent_prices_table(lake)
    stored_prices = state_table.read()
    series = materialize(
        stored_prices.withColumn("is_new", lit(False)).union(
            _select_in_order_prices(ticks, _get_series_ends(stored_prices)).withColumn(
                "is_new", lit(True)
            )
        )
    )
    is_alert = expr("is_new AND signal <> previous.signal") & col("signal").isin(
        *ACTIONABLE_SIGNALS
    )
    alerts = with_previous(
        with_signals(series), ["asset_id"], ["event_time"], ["signal"], is_alert
    )
    extra_columns = {
        "previous_signal": col("previous.signal"),
        "batch_id": lit(batch_id),
    }
    alerts_table(lake).replace_partitions(
        alerts.withColumns(extra_columns), arranged=True
    )

    in_lookback = col("event_time") >= col("series_end") - lit(LOOKBACK)
    state_table.overwrite(
        join_lookup(series, _get_series_ends(series), ["asset_id"]).filter(in_lookback)
    )


def start_alerts(
    ticks: DataFrame, lake: Lakehouse, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Emit alerts from ticks that arrive in ``processed_at`` order. Asset ids are lowercased."""
    writer = ticks.writeStream.foreachBatch(
        lambda batch, batch_id: emit_alerts(batch, batch_id, lake)
    )
    return start(writer, lake, "alerts", trigger)


def _get_series_ends(prices: DataFrame) -> DataFrame:
    return prices.groupBy("asset_id").agg(F.max("event_time").alias("series_end"))


def _select_in_order_prices(ticks: DataFrame, series_ends: DataFrame) -> DataFrame:
    """Keep one price per asset and second, dropping out-of-order ticks in and across batches."""
    candidates = to_fixed_point_ticks(ticks).selectExpr(
        "unix_seconds(event_time) AS second",
        "lower(asset_id) AS asset_id",
        "-unix_micros(processed_at) AS earliness",
        "event_time",
        "price_usd",
    )
    order_by = ["earliness", "event_time", "price_usd"]
    deduplicated = keep_latest(candidates, ["second", "asset_id"], order_by)
    new_prices = materialize(
        join_lookup(deduplicated, series_ends, ["asset_id"], "left")
        .filter("series_end IS NULL OR second > unix_seconds(series_end)")
        .select(
            *RECENT_PRICES, "earliness", time_bucket("event_time", WEEK).alias("block")
        )
    )
    # Drop a price if one for a later second arrived before it, in the same block or a later one.
    later_blocks_window = Window.partitionBy("asset_id").orderBy(desc("block"))
    later_block_arrivals = (
        new_prices.groupBy("asset_id", "block")
        .agg(F.max("earliness").alias("rival"))
        .withColumn(
            "rival",
            F.max("rival").over(
                later_blocks_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
    )
    same_block_window = Window.partitionBy("asset_id", "block").orderBy(
        desc("event_time")
    )
    return (
        new_prices.join(later_block_arrivals, ["asset_id", "block"])
        .withColumn(
            "rival", greatest("rival", F.max("earliness").over(same_block_window))
        )
        .filter("earliness = rival")
        .select(*RECENT_PRICES)
    )
