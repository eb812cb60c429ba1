"""Incremental updates to the full star schema from a stream of ticks."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, to_date, unix_date, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from tickloom import schemas
from tickloom.functions.keys import has_valid_key
from tickloom.functions.times import SECOND, day_partition_columns, from_micros
from tickloom.ingest.silver import load_ticks
from tickloom.models.calendar import HORIZON_DAYS, build_calendar, date_bounds
from tickloom.models.facts import to_latest_prices_fact
from tickloom.models.history import (
    to_scd2_updates,
    newest_sightings,
    scd2_apply,
    has_scd2_changes,
)
from tickloom.models.status import compute_asset_signals
from tickloom.operators.latest import get_high_watermark
from tickloom.plans.incremental import repair_intraday
from tickloom.plans.summaries import newest_facts, observation_summary
from tickloom.sources.lakehouse import Lakehouse
from tickloom.sources.scratch import materialize
from tickloom.streaming.runner import AVAILABLE_NOW_TRIGGER, Trigger, start


def update_marts(ticks: DataFrame, batch_id: int, lake: Lakehouse) -> None:
    """Load a batch into silver, then update the history, calendar, both fact tables and signals.

    There is no lateness limit, and only the days around the batch's ticks are read. Replays are
    idempotent: the load time is the batch's maximum ``processed_at``, and each step leaves its
    table unchanged if the batch has already been applied.
    """
    daily_stats = (
        ticks.groupBy(struct(*day_partition_columns().values()).alias("folder"))
        .agg(
            unix_micros(F.max("processed_at")).alias("loaded_at"),
            F.max(when(has_valid_key(), unix_date(to_date("event_time")))).alias(
                "price_day"
            ),
        )
        .collect()
    )
    if not daily_stats:
        return
    loaded_at = from_micros(max(row.loaded_at for row in daily_stats))
    load_id = f"stream-{batch_id}-{loaded_at:%Y%m%d%H%M%S%f}"
    load_ticks(lake.silver, ticks, load_id, [tuple(row.folder) for row in daily_stats])
    history = _update_history(ticks, batch_id, lake, loaded_at)
    if price_days := {row.price_day for row in daily_stats} - {None}:
        _extend_calendar(ticks, lake, min(price_days), max(price_days) + HORIZON_DAYS)

    repair_intraday(lake.intraday, lake.silver.read(), ticks, history)
    signals = materialize(compute_asset_signals(newest_facts(lake), history))
    lake.latest_prices.overwrite(to_latest_prices_fact(signals, loaded_at))
    lake.signals.overwrite(signals)


def start_marts(
    ticks: DataFrame, lake: Lakehouse, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Update an empty or populated lakehouse from a stream, which must then be its only writer."""
    writer = ticks.writeStream.foreachBatch(
        lambda batch, batch_id: update_marts(batch, batch_id, lake)
    )
    return start(writer, lake, "marts", trigger)


def _update_history(
    ticks: DataFrame, batch_id: int, lake: Lakehouse, loaded_at: datetime
) -> DataFrame:
    """Merge a batch into the history. A latest-observations table avoids a full scan of silver."""
    summary_table = observation_summary(lake).table
    # On its first batch, the stream cannot know what was loaded since the last build.
    source_ticks = ticks if batch_id and summary_table.exists() else lake.silver.read()
    summary_table.overwrite(
        newest_sightings(
            summary_table.read().union(source_ticks.select(*schemas.OBSERVATIONS))
        )
    )
    history = lake.history.read()
    updates = to_scd2_updates(summary_table.read())
    if not has_scd2_changes(history, updates):
        return history
    # Version keys include the start time at second precision, so batches must not share a second.
    last_run = get_high_watermark(history, "valid_from")
    run_time = loaded_at if last_run is None else max(loaded_at, last_run + SECOND)
    lake.history.overwrite(scd2_apply(history, updates, run_time))
    return lake.history.read()


def _extend_calendar(
    ticks: DataFrame, lake: Lakehouse, first_day: int, last_day: int
) -> None:
    calendar = lake.calendar.read()
    if (
        len(calendar.filter(unix_date("full_date").isin(first_day, last_day)).collect())
        < 2
    ):
        stored_bounds = calendar.selectExpr(
            "full_date AS first_day", "full_date AS last_day"
        )
        lake.calendar.overwrite(build_calendar(stored_bounds.union(date_bounds(ticks))))
