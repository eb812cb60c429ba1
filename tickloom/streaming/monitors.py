"""Streams backed by Spark's state store: tick deduplication and hourly data quality checks."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    count_if,
    current_timestamp,
    expr,
    first,
    lit,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.keys import has_valid_key, price_key
from tickloom.plans.merging import merge_into
from tickloom.quality.checks import is_missing
from tickloom.quality.freshness import LATENESS_LIMIT
from tickloom.sources.lakehouse import Lakehouse
from tickloom.sources.tables import Table
from tickloom.streaming.lateness import drop_late_ticks, with_arrival_watermark
from tickloom.streaming.runner import AVAILABLE_NOW_TRIGGER, Trigger, start

UNIQUE_TICKS = {
    "price_sk": "string",
    "asset_key": "string",
    "event_second": "timestamp",
    "snapshot_id": "bigint",
    "event_time": "timestamp",
    "price_usd": "double",
    "batch_id": "string",
}
HOURLY_QUALITY = {
    "hour_start": "timestamp",
    "row_count": "bigint",
    "missing_ids": "bigint",
    "missing_symbols": "bigint",
    "missing_prices": "bigint",
    "status": "string",
}


def unique_ticks_table(lake: Lakehouse) -> Table:
    """Return the output table of ``start_deduplication``."""
    return lake.table("silver/unique_ticks", UNIQUE_TICKS, "batch_id")


def hourly_quality_table(lake: Lakehouse) -> Table:
    """Return the output table of ``start_hourly_quality``."""
    return lake.table("gold/hourly_quality", HOURLY_QUALITY)


def start_deduplication(
    ticks: DataFrame,
    lake: Lakehouse,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    limit: timedelta = LATENESS_LIMIT,
) -> StreamingQuery:
    """Append the first on-time tick per case-insensitive asset id and second.

    A key's state is evicted once any further duplicate would be more than ``limit`` late. Uses an
    aggregation because streaming ``dropDuplicates`` would send all rows for a key to one task.
    """
    value_columns = ("snapshot_id", "event_time", "price_usd")
    keyed_ticks = drop_late_ticks(ticks.filter(has_valid_key()), limit).selectExpr(
        "lower(asset_id) AS asset_key",
        "date_trunc('second', event_time) AS event_second",
        "processed_at",
        *value_columns,
    )
    deduplicated = (
        with_arrival_watermark(keyed_ticks, "event_second", limit)
        .withColumn("batch_time", current_timestamp())
        .groupBy("asset_key", "event_second")
        .agg(
            expr("min(batch_time) = max(batch_time) AS is_new"),
            *(first(name).alias(name) for name in value_columns),
        )
        .filter("is_new")
        .withColumn("price_sk", price_key("asset_key"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        df = batch.withColumn("batch_id", lit(batch_id))
        unique_ticks_table(lake).replace_partitions(df, arranged=True)

    writer = deduplicated.writeStream.outputMode("update").foreachBatch(write_batch)
    return start(writer, lake, "unique_ticks", trigger)


def start_hourly_quality(
    ticks: DataFrame,
    lake: Lakehouse,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    limit: timedelta = LATENESS_LIMIT,
) -> StreamingQuery:
    """Count on-time ticks and their source check failures per hourly event-time window.

    State holds the windows that are still open, and each batch upserts their updated totals.
    """
    checks = {
        "missing_ids": "asset_id",
        "missing_symbols": "symbol",
        "missing_prices": "price_usd",
    }
    missing_flags = drop_late_ticks(ticks, limit).select(
        "event_time",
        "processed_at",
        *(is_missing(ticks, column).alias(name) for name, column in checks.items()),
    )
    hourly_counts = (
        with_arrival_watermark(missing_flags, "event_time", limit)
        .groupBy(window("event_time", "1 hour"))
        .agg(
            count("*").alias("row_count"),
            *(count_if(name).alias(name) for name in checks),
        )
        .selectExpr(
            "window.start AS hour_start",
            "row_count",
            *checks,
            f"if({' + '.join(checks)} = 0, 'pass', 'fail') AS status",
        )
    )

    def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
        merge_into(hourly_quality_table(lake), batch, "hour_start")

    writer = hourly_counts.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return start(writer, lake, "hourly_quality", trigger)
