"""Sessionize ticks into the periods during which each asset is listed in the feed.

The output must include open sessions, which Spark's session windows can only emit by retaining
all sessions indefinitely. State is therefore stored in the table's ``shelf=open`` partition, which
holds the sessions that an on-time tick can still update. Each micro-batch overwrites that
partition and writes the sessions it closes to a partition named after its batch ID.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.keys import has_valid_key
from tickloom.functions.times import DAY, to_micros, micros_between, time_bucket
from tickloom.quality.freshness import LATENESS_LIMIT
from tickloom.sources.lakehouse import Lakehouse
from tickloom.sources.tables import Table
from tickloom.streaming.lateness import drop_late_ticks
from tickloom.streaming.runner import AVAILABLE_NOW_TRIGGER, Trigger, start

OPEN = "open"
LISTING_SESSIONS = {
    "asset_id": "string",
    "first_event_time": "timestamp",
    "last_event_time": "timestamp",
    "tick_count": "bigint",
    "best_rank": "int",
    "batch_id": "bigint",
    "shelf": "string",
}


def listing_sessions_table(lake: Lakehouse) -> Table:
    """Return the output table of ``start_listing_sessions``."""
    return lake.table("gold/listing_sessions", LISTING_SESSIONS, "shelf")


def update_listing_sessions(
    ticks: DataFrame,
    batch_id: int,
    lake: Lakehouse,
    limit: timedelta = LATENESS_LIMIT,
    absence: timedelta = DAY,
) -> None:
    """Merge a micro-batch into the open sessions, using their ``batch_id`` to skip replays."""
    table = listing_sessions_table(lake)
    state = table.read([(OPEN,)])
    valid_ticks = drop_late_ticks(ticks.filter(has_valid_key()), limit)
    max_processed_us = valid_ticks.agg(unix_micros(F.max("processed_at"))).first()[0]
    if (
        max_processed_us is None
        or not state.filter(col("batch_id") >= batch_id).isEmpty()
    ):
        return
    spans = valid_ticks.selectExpr(
        "lower(asset_id) AS asset_id",
        "event_time AS first_event_time",
        "event_time AS last_event_time",
        "1L AS tick_count",
        "rank AS best_rank",
    )
    # Pre-aggregate to reduce skew. Ticks in a bucket no longer than the timeout share a session.
    buckets = _merge_sessions(
        spans.groupBy("asset_id", time_bucket("first_event_time", absence))
    )
    partial_sessions = state.unionByName(buckets, allowMissingColumns=True)
    window = Window.partitionBy("asset_id").orderBy("first_event_time")
    prev_end = F.max("last_event_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gaps = partial_sessions.withColumn(
        "gap", micros_between(prev_end, "first_event_time")
    )
    with_session_ids = with_gaps.withColumn(
        "session", count_if(col("gap") > to_micros(absence)).over(window)
    )
    is_open = unix_micros("last_event_time") >= max_processed_us - to_micros(
        limit + absence
    )
    partition_value = when(is_open, OPEN).otherwise(str(batch_id))
    sessions = _merge_sessions(with_session_ids.groupBy("asset_id", "session"))
    output = sessions.withColumns({"batch_id": lit(batch_id), "shelf": partition_value})
    table.replace_partitions(output, arranged=True)


def start_listing_sessions(
    ticks: DataFrame,
    lake: Lakehouse,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    limit: timedelta = LATENESS_LIMIT,
    absence: timedelta = DAY,
) -> StreamingQuery:
    """Start a query that sessionizes ticks per asset, splitting on gaps longer than ``absence``.

    Ticks must arrive in ``processed_at`` order. Ticks more than ``limit`` late are dropped.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        update_listing_sessions(batch, batch_id, lake, limit, absence)

    return start(
        ticks.writeStream.foreachBatch(process_batch), lake, "listing_sessions", trigger
    )


def _merge_sessions(grouped_sessions: GroupedData) -> DataFrame:
    aggregations = {
        "first_event_time": F.min,
        "last_event_time": F.max,
        "tick_count": F.sum,
        "best_rank": F.min,
    }
    merged = grouped_sessions.agg(
        *(func(name).alias(name) for name, func in aggregations.items())
    )
    return merged.select("asset_id", *aggregations)
