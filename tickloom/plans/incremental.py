"""Incremental refresh and repair of the feature fact table.

Both read a wider time range than they write. A recomputed row uses the same ticks as it would
in a full build, so its indicators are never computed on truncated history.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, to_date, xxhash64

from tickloom import schemas
from tickloom.functions.keys import has_valid_key, price_key
from tickloom.functions.times import date_key, timestamp_or_now
from tickloom.models.facts import build_intraday_features, build_features_with_asset_sk
from tickloom.models.indicators import LOOKAHEAD, LOOKBACK
from tickloom.models.scope import select_ticks_for_recompute
from tickloom.operators.latest import get_high_watermark
from tickloom.operators.merge import upsert
from tickloom.operators.skew import MAX_BROADCAST_BYTES, Lookup
from tickloom.plans.merging import merge_into
from tickloom.quality.freshness import LATENESS_LIMIT
from tickloom.sources.lakehouse import count_rows_and_days, filter_time_range
from tickloom.sources.tables import Partition, Table

# Approximate size of one fact key in a broadcast hash table.
_KEY_BYTES = 128


def build_intraday(table: Table, ticks: DataFrame, history: DataFrame) -> None:
    """Compute all fact rows and overwrite ``table`` with them."""
    facts = table.arrange(
        build_intraday_features(ticks, history), *count_rows_and_days(ticks)
    )
    table.overwrite(facts, arranged=True)


def read_high_watermark(table: Table) -> datetime | None:
    """Return the latest event time from the table's last non-empty daily partition."""
    watermarks = (
        get_high_watermark(table.read([day])) for day in reversed(table.partitions())
    )
    return next(filter(None, watermarks), None)


def get_updates_since_watermark(
    table: Table,
    ticks: DataFrame,
    history: DataFrame,
    lookback: timedelta = LATENESS_LIMIT,
) -> DataFrame:
    """Return fact rows after the high watermark minus ``lookback``; all if the table is empty."""
    watermark = read_high_watermark(table)
    if watermark is None:
        return build_intraday_features(ticks, history)
    cutoff = watermark - lookback
    # Staging deduplicates prices per second, so start on a whole second.
    input_ticks = filter_time_range(
        ticks, start=(cutoff - LOOKBACK).replace(microsecond=0)
    )
    facts = build_intraday_features(input_ticks, history)
    return facts.filter(col("event_time") > timestamp_or_now(cutoff))


def refresh_intraday(
    table: Table,
    ticks: DataFrame,
    history: DataFrame,
    lookback: timedelta = LATENESS_LIMIT,
) -> None:
    """Upsert recent fact rows, filling in forward-looking labels whose data is now available.

    Does not need to know which ticks are new, but misses those more than ``lookback`` late.
    """
    merge_into(
        table, get_updates_since_watermark(table, ticks, history, lookback), "fact_sk"
    )


def compute_fact_drift(
    stored: DataFrame, ticks: DataFrame, history: DataFrame
) -> DataFrame:
    """Compare the ``stored`` facts with a full rebuild per day, to show when a repair is needed.

    Indicators are bit-for-bit reproducible, so rows are compared by a hash of their values. The
    asset version is excluded, since a row keeps the one that was current when it was written.
    """
    value_columns = [name for name in schemas.INTRADAY if name != "asset_sk"]

    def hash_rows(facts: DataFrame, name: str) -> DataFrame:
        # xxhash64 skips nulls, so also hash each column's null flag.
        row_hash = xxhash64(*value_columns, *map(isnull, value_columns))
        return facts.select("date_key", "fact_sk", row_hash.alias(name))

    rebuilt = hash_rows(build_intraday_features(ticks, history), "rebuilt")
    return (
        hash_rows(stored, "stored")
        .join(rebuilt, ["date_key", "fact_sk"], "full")
        .groupBy("date_key")
        .agg(
            expr("count_if(stored = rebuilt) AS sound_rows"),
            expr("count_if(stored <> rebuilt) AS outdated_rows"),
            expr("count_if(stored IS NULL) AS missing_rows"),
            expr("count_if(rebuilt IS NULL) AS surplus_rows"),
        )
    )


def repair_intraday(
    table: Table,
    ticks: DataFrame,
    changed_ticks: DataFrame,
    history: DataFrame,
    *,
    with_removals: bool = False,
) -> list[Partition]:
    """Recompute rows affected by ``changed_ticks`` of any age; return the rewritten partitions.

    ``ticks`` must contain all ticks, including the new ones. If ``with_removals`` is set,
    ``changed_ticks`` may also list ticks deleted from ``ticks``. A stored row is deleted if it has
    no remaining tick, or if its price now comes from an ``asset_id`` case variant with no current
    version. A table that does not exist yet is built in full.
    """
    if not table.exists():
        build_intraday(table, ticks, history)
        return table.partitions()
    input_ticks = select_ticks_for_recompute(ticks, changed_ticks, LOOKBACK, LOOKAHEAD)
    # The keys to delete come from the ticks alone, so new rows are computed only at write time.
    event_keys = input_ticks.filter("is_affected").select(*schemas.EVENT_KEYS)
    if with_removals:
        event_keys = event_keys.union(
            changed_ticks.filter(has_valid_key()).select(*schemas.EVENT_KEYS)
        )
    by_day = event_keys.groupBy(to_date("event_time").alias("day")).count()
    counts = dict(by_day.select(date_key("day"), "count").collect())
    days = table.checked([(day,) for day in counts])
    key_count = sum(counts.values())
    can_broadcast = key_count * _KEY_BYTES <= MAX_BROADCAST_BYTES.of(table.spark)
    stale_keys = Lookup(
        event_keys.select(price_key().alias("fact_sk")), can_broadcast, {}
    )

    affected = build_features_with_asset_sk(
        input_ticks, history, ["is_affected"]
    ).filter("is_affected")
    updates = table.conform(affected)
    if is_large := table.is_large(days, key_count):
        updates = table.arrange(updates, key_count, len(days))
    repaired = upsert(table.read(days, located=True), updates, "fact_sk", stale_keys)
    table.replace_partitions(
        repaired.filter("asset_sk IS NOT NULL"), days, arranged=is_large
    )
    return days
