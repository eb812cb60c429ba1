"""Predefined ingest jobs over a data directory. Jobs that write use a new scratch lakehouse."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    expr,
    format_string,
    zeroifnull,
)

from tickloom import schemas
from tickloom.functions.times import UNKNOWN_DAY
from tickloom.ingest import compaction, envelopes, silver
from tickloom.ingest.responses import land_responses, get_landed_partitions
from tickloom.sources.inputs import read_input
from tickloom.sources.lakehouse import Lakehouse, filter_time_range
from tickloom.sources.raw import day_path
from tickloom.sources.tables import publish_view

RANGE_START = datetime(2025, 12, 30, 12, tzinfo=timezone.utc)
RANGE_END = datetime(2026, 1, 5, 12, tzinfo=timezone.utc)


def land_raw_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land valid responses in the raw zone and return each snapshot's ingestion status."""
    raw_zone = Lakehouse.in_scratch_space(spark).raw
    status_df = land_responses(read_input(spark, data_dir, "feed_responses"), raw_zone)
    stored_df = raw_zone.read(
        all_plain=all(get_landed_partitions(status_df).values())
    ).select(
        "snapshot_id",
        format_string(day_path("%s", "%s", "%s"), *schemas.DAY_PARTITIONS).alias(
            "day_folder"
        ),
        zeroifnull(array_size("data")).alias("asset_count"),
    )
    return status_df.drop("is_plain", *schemas.DAY_PARTITIONS).join(
        stored_df, "snapshot_id", "left"
    )


def raw_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the responses, load them into silver, and read the ticks back."""
    lake = Lakehouse.in_scratch_space(spark)
    silver.ingest_responses(read_input(spark, data_dir, "feed_responses"), lake)
    return lake.silver.read().select(*schemas.RANKED_TICKS)


def flatten_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the archived envelopes into typed ticks, ranked within each snapshot."""
    return envelopes.flatten(read_input(spark, data_dir, "raw_envelopes"))


def snapshot_performance_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stored ticks by 24-hour change within each snapshot."""
    ticks_df = read_input(spark, data_dir, "ticks")
    return envelopes.with_performance_rank(
        ticks_df.select("snapshot_id", "asset_id", "event_time", "change_percent_24h")
    )


def backfill_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a lake of stored ticks from the archive and count rows per snapshot and day."""
    lake = _create_scratch_lake(spark, data_dir, "ticks")
    archive_df = read_input(spark, data_dir, "raw_envelopes")
    silver.backfill(lake.silver, archive_df)
    counts_df = (
        lake.silver.read()
        .groupBy("snapshot_id", _partition_date_key())
        .agg(count("*").alias("row_count"), count("price_usd").alias("priced_rows"))
    )
    origins_df = archive_df.selectExpr("snapshot_id", "'backfill' AS origin")
    return counts_df.join(origins_df, "snapshot_id", "left").selectExpr(
        "snapshot_id",
        "date_key",
        "ifnull(origin, 'stored') AS origin",
        "row_count",
        "priced_rows",
    )


def read_silver_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = RANGE_START,
    end: datetime = RANGE_END,
) -> DataFrame:
    """Register a lake of stored ticks as the ``silver_ticks`` view and query a time range."""
    view_df = publish_view(
        _create_scratch_lake(spark, data_dir, "ticks").silver.read(), "silver", "ticks"
    )
    return filter_time_range(view_df, start, end).select(
        "snapshot_id",
        "asset_id",
        "symbol",
        "price_usd",
        "volume_usd_24h",
        "event_time",
        "processed_at",
        *schemas.DAY_PARTITIONS,
    )


def compact_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load stored and new ticks into one lake, compact it, and summarize each day partition."""
    table = _create_scratch_lake(spark, data_dir, "ticks", "new_ticks").silver
    before_df = compaction.compact(table).select(
        _partition_date_key(), col("files").alias("files_before")
    )
    after_df = compaction.file_inventory(table).select(
        _partition_date_key(), col("files").alias("files_after")
    )
    grouped_by_day = table.read().groupBy(_partition_date_key())
    daily_stats_df = grouped_by_day.agg(
        count("*").alias("row_count"),
        count_distinct("snapshot_id").alias("snapshot_count"),
        count_distinct("asset_id").alias("asset_count"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )
    return daily_stats_df.join(before_df, "date_key").join(after_df, "date_key")


def _create_scratch_lake(
    spark: SparkSession, data_dir: str, *input_names: str
) -> Lakehouse:
    """Create a scratch lakehouse and load the named input tables into silver."""
    lake = Lakehouse.in_scratch_space(spark)
    for name in input_names:
        silver.load_ticks(lake.silver, read_input(spark, data_dir, name), load_id=name)
    return lake


def _partition_date_key() -> Column:
    return expr(f"if(year = '{UNKNOWN_DAY}', year, year || month || day) AS date_key")
