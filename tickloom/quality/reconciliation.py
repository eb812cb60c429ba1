"""Reconcile the raw zone, silver and the fact tables to account for dropped rows."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    isnotnull,
    lower,
    timestamp_seconds,
    unix_seconds,
    when,
)

from tickloom.functions.keys import canonical_id, has_valid_key
from tickloom.functions.numbers import to_price
from tickloom.functions.times import (
    HOUR,
    MINUTE,
    WEEK,
    date_key,
    to_micros,
    micros_between,
    time_bucket,
)
from tickloom.ingest.envelopes import explode_ticks
from tickloom.operators.asof import as_of_join
from tickloom.operators.sequences import with_previous
from tickloom.sources.scratch import materialize


def reconcile_staging(ticks: DataFrame) -> DataFrame:
    """Count the ticks per day that were dropped for an invalid key, deduplicated, or staged.

    ``conflicting_keys`` counts keys whose ticks have different prices, and ``unfit_prices`` counts
    ticks whose price cannot be cast to the decimal price type.
    """
    per_key = (
        ticks.withColumn("converted", to_price())
        .groupBy(
            unix_seconds("event_time").alias("second"),
            when(has_valid_key(), lower("asset_id")).alias("asset_key"),
        )
        .agg(
            expr("count(*) AS ticks"),
            expr("min(converted) < max(converted) AS conflicting"),
            expr("count(price_usd) - count(converted) AS unfit"),
        )
        .withColumn("keyed", isnotnull("asset_key"))
    )
    return per_key.groupBy(date_key(timestamp_seconds("second")).alias("date_key")).agg(
        expr("sum(ticks) AS rows_in"),
        expr("sum(if(keyed, 0, ticks)) AS unkeyed_rows"),
        expr("sum(if(keyed, ticks - 1, 0)) AS duplicate_rows"),
        expr("count_if(keyed) AS staged_rows"),
        expr("count_if(keyed AND conflicting) AS conflicting_keys"),
        expr("sum(if(keyed, unfit, 0)) AS unfit_prices"),
    )


def reconcile_snapshots(envelopes: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compare each archived envelope with its rows in silver.

    The status is 'empty', 'missing' (from silver), 'differs' (in total or priced rows) or 'loaded'.
    """

    def count_by_snapshot(df: DataFrame, layer: str) -> DataFrame:
        return df.groupBy("snapshot_id").agg(
            count("*").alias(f"{layer}_rows"),
            count("price_usd").alias(f"{layer}_priced_rows"),
        )

    count_cols = ["raw_rows", "silver_rows", "raw_priced_rows", "silver_priced_rows"]
    status = """
        CASE WHEN raw_rows + silver_rows = 0 THEN 'empty'
             WHEN silver_rows = 0 THEN 'missing'
             WHEN raw_rows <> silver_rows OR raw_priced_rows <> silver_priced_rows THEN 'differs'
             ELSE 'loaded' END AS status"""
    return (
        envelopes.select("snapshot_id")
        .join(count_by_snapshot(explode_ticks(envelopes), "raw"), "snapshot_id", "left")
        .join(count_by_snapshot(ticks, "silver"), "snapshot_id", "left")
        .fillna(0, count_cols)
        .selectExpr("snapshot_id", *count_cols, status)
    )


def find_assets_without_version(prices: DataFrame, history: DataFrame) -> DataFrame:
    """Find assets whose staged prices are dropped from the facts for lack of an open version.

    The reason is 'closed_only', 'other_spelling' (of a known id) or 'unknown'.
    """
    assets = prices.groupBy("asset_id").agg(
        count("*").alias("lost_rows"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )
    known_assets = history.groupBy("asset_id").agg(
        expr("bool_or(valid_to IS NULL) AS is_open")
    )
    canonical_ids = history.select(canonical_id().alias("spelling")).distinct()
    reason = """
        CASE WHEN is_open IS NOT NULL THEN 'closed_only'
             WHEN spelling IS NOT NULL THEN 'other_spelling'
             ELSE 'unknown' END AS reason"""
    return (
        assets.join(known_assets, "asset_id", "left")
        .filter("is_open IS NOT TRUE")
        .join(canonical_ids, canonical_id() == col("spelling"), "left")
        .selectExpr(
            "asset_id", reason, "lost_rows", "first_event_time", "last_event_time"
        )
    )


def find_series_gaps(
    prices: DataFrame,
    threshold: timedelta = 90 * MINUTE,
    poll_interval: timedelta = HOUR,
) -> DataFrame:
    """Find gaps between an asset's consecutive prices, with the number of missed polls in each."""
    gap_micros = micros_between("previous.event_time", "event_time")
    events = prices.select(
        "asset_id", "event_time", time_bucket("event_time", WEEK).alias("block")
    )
    gap_ends = with_previous(
        events,
        ["asset_id"],
        ["event_time"],
        ["event_time"],
        keep=gap_micros > to_micros(threshold),
    )
    return gap_ends.select(
        "asset_id",
        col("previous.event_time").alias("gap_start"),
        col("event_time").alias("gap_end"),
        (floor(gap_micros / to_micros(poll_interval) + 0.5) - 1).alias("missed_polls"),
    )


def with_recoverable_ticks(gaps: DataFrame, archived: DataFrame) -> DataFrame:
    """Add the number of distinct ``archived`` event times that fall inside each gap."""
    gaps = materialize(gaps)
    events = materialize(
        archived.filter(has_valid_key()).select("asset_id", "event_time").distinct()
    )
    recoverable = (
        as_of_join(events, gaps, ["asset_id"], col("event_time"), "gap_start")
        .filter("event_time > match.gap_start AND event_time < match.gap_end")
        .groupBy("asset_id", "match.gap_start")
        .agg(count("*").alias("recoverable_ticks"))
    )
    return gaps.join(recoverable, ["asset_id", "gap_start"], "left").fillna(
        0, "recoverable_ticks"
    )
