"""Stage raw ticks into the deduplicated price series used by every model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_trunc,
    desc_nulls_last,
    lower,
    max_by,
    unix_seconds,
)

from tickloom import schemas
from tickloom.functions.keys import has_valid_key, price_key
from tickloom.functions.numbers import rounded_volume, to_price, to_volume

# Deduplication keeps the tick that sorts highest by these columns for each asset and second.
DEDUP_ORDER = ("event_time", "price_usd", "volume_usd_24h", "asset_id")


def to_fixed_point_ticks(ticks: DataFrame) -> DataFrame:
    """Drop ticks missing an ID or timestamp, cast prices to fixed point and round volumes."""
    return ticks.filter(has_valid_key()).withColumns(
        {"price_usd": to_price(), "volume_usd_24h": rounded_volume()}
    )


def price_series(ticks: DataFrame, passthrough_cols: Sequence[str] = ()) -> DataFrame:
    """Deduplicate ticks to one price per case-insensitive asset ID and second.

    The retained tick keeps its original ID casing, exact timestamp and ``passthrough_cols``. Null,
    zero and negative prices are not filtered out. Spark deduplicates within each task before the
    shuffle, so duplicates do not cause skew. The output has at most 86,400 rows per asset per day,
    which bounds the size of every downstream window over a time block.
    """
    dedup_window = Window.partitionBy(unix_seconds("event_time"), lower("asset_id"))
    row_number = F.row_number().over(
        dedup_window.orderBy(*map(desc_nulls_last, DEDUP_ORDER))
    )
    ranked = to_fixed_point_ticks(ticks).select(
        *DEDUP_ORDER, *passthrough_cols, row_number.alias("place")
    )
    return ranked.filter("place = 1").drop("place")


def with_price_key(prices: DataFrame) -> DataFrame:
    """Add ``price_sk``. It derives from ID and time, so it is added last to avoid shuffling it."""
    return prices.withColumn("price_sk", price_key())


def build_staged_prices(ticks: DataFrame) -> DataFrame:
    """Build the published price series, with its surrogate key and fixed-point volume."""
    prices = price_series(ticks).withColumn("volume_usd_24h", to_volume())
    return with_price_key(prices).select(*schemas.PRICES)


def get_hourly_closes(prices: DataFrame) -> DataFrame:
    """Return the last positive price per asset and clock hour, omitting hours without one."""
    return (
        prices.filter("price_usd > 0")
        .groupBy("asset_id", date_trunc("hour", "event_time").alias("hour_start"))
        .agg(max_by("price_usd", "event_time").alias("close_usd"))
    )
