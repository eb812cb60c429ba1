"""A live table of each asset's latest price."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom import schemas
from tickloom.functions.times import date_key
from tickloom.models.staging import DEDUP_ORDER, to_fixed_point_ticks
from tickloom.operators.latest import keep_latest
from tickloom.sources.lakehouse import Lakehouse
from tickloom.sources.tables import Table
from tickloom.streaming.runner import AVAILABLE_NOW_TRIGGER, Trigger, start

LIVE_PRICES = {
    "asset_id": "string",
    "date_key": "string",
    "price_usd": schemas.PRICE,
    "volume_usd_24h": schemas.VOLUME,
    "event_time": "timestamp",
}


def live_prices_table(lake: Lakehouse) -> Table:
    """Return the output table of ``start_live_prices``."""
    return lake.table("gold/live_prices", LIVE_PRICES)


def update_live_prices(ticks: DataFrame, lake: Lakehouse) -> None:
    """Upsert the latest price per asset. Late or duplicate ticks never replace a newer price."""
    table = live_prices_table(lake)
    candidates = (
        table.read()
        .select(*DEDUP_ORDER)
        .union(to_fixed_point_ticks(ticks).select(*DEDUP_ORDER))
    )
    latest = keep_latest(
        candidates, ["asset_id"], ["event_time", "price_usd", "volume_usd_24h"]
    )
    table.overwrite(latest.withColumn("date_key", date_key()))


def start_live_prices(
    ticks: DataFrame, lake: Lakehouse, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Maintain the latest price per case-sensitive asset id. Assets never expire."""
    writer = ticks.writeStream.foreachBatch(
        lambda batch, _: update_live_prices(batch, lake)
    )
    return start(writer, lake, "live_prices", trigger)
