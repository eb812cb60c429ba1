"""Streaming jobs that replay the tables in a data directory into a new temporary lakehouse.

Rows are replayed in arrival order over several batches. After each batch, the streaming query
stops and is restarted from its checkpoint.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom import schemas
from tickloom.models.status import build_asset_overview
from tickloom.sources.inputs import read_input
from tickloom.sources.lakehouse import Lakehouse
from tickloom.streaming import (
    alerts,
    changes,
    ingest,
    live_prices,
    marts,
    monitors,
    sessions,
)
from tickloom.streaming.replay import replay_batches, split_by_arrival

BATCHES = 3

TickJob = Callable[[DataFrame, Lakehouse], StreamingQuery]


def stream_raw_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream feed responses through the raw zone to silver, loading each snapshot exactly once."""
    lake = Lakehouse.in_scratch_space(spark)
    batches = split_by_arrival(
        read_input(spark, data_dir, "feed_responses"), "fetched_at", BATCHES
    )
    for responses in replay_batches(batches, f"{lake.root}/inbox"):
        ingest.start_landing(responses, lake).awaitTermination()
        ingest.start_silver_loading(lake).awaitTermination()
    return lake.silver.read().select(*schemas.RANKED_TICKS)


def stream_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream historical and then new ticks into the star schema and return the asset overview."""
    batches = split_by_arrival(
        read_input(spark, data_dir, "ticks"), "processed_at", BATCHES - 1
    )
    lake = _replay(
        spark, marts.start_marts, [*batches, read_input(spark, data_dir, "new_ticks")]
    )
    return build_asset_overview(
        lake.intraday.read(), lake.history.read(), lake.signals.read()
    )


def stream_dedup_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ticks and drop those that arrive more than 72 hours late."""
    lake = _replay_ticks(
        spark, data_dir, monitors.start_deduplication, "snapshot_id", "price_usd"
    )
    return monitors.unique_ticks_table(lake).read().drop("batch_id")


def stream_hourly_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ticks and failed source checks per hourly event-time window."""
    lake = _replay_ticks(
        spark, data_dir, monitors.start_hourly_quality, "symbol", "price_usd"
    )
    return monitors.hourly_quality_table(lake).read()


def stream_listing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize ticks to show when each asset entered, left and re-entered the feed."""
    lake = _replay_ticks(spark, data_dir, sessions.start_listing_sessions, "rank")
    return sessions.listing_sessions_table(lake).read().drop("batch_id", "shelf")


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price for each asset. Late ticks never overwrite a newer price."""
    job = live_prices.start_live_prices
    lake = _replay_ticks(spark, data_dir, job, "price_usd", "volume_usd_24h")
    return live_prices.live_prices_table(lake).read()


def stream_asset_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change of symbol, name or explorer, including those between scheduled runs."""
    lake = _replay_ticks(
        spark, data_dir, changes.start_change_history, *schemas.TRACKED_COLUMNS
    )
    return changes.changes_table(lake).read()


def stream_signal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each signal transition to buy, sell, take profit or statistical floor."""
    lake = _replay_ticks(
        spark, data_dir, alerts.start_alerts, "price_usd", "volume_usd_24h"
    )
    return alerts.alerts_table(lake).read().drop("batch_id")


def _replay_ticks(
    spark: SparkSession, data_dir: str, job: TickJob, *columns: str
) -> Lakehouse:
    """Replay historical ticks through ``job`` with the asset ID, timestamps and ``columns``."""
    ticks = read_input(spark, data_dir, "ticks")
    ticks = ticks.select("asset_id", "event_time", "processed_at", *columns)
    return _replay(spark, job, split_by_arrival(ticks, "processed_at", BATCHES))


def _replay(
    spark: SparkSession, job: TickJob, batches: Iterable[DataFrame]
) -> Lakehouse:
    lake = Lakehouse.in_scratch_space(spark)
    for ticks in replay_batches(batches, f"{lake.root}/inbox"):
        job(ticks, lake).awaitTermination()
    return lake
