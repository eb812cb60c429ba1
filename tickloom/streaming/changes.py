"""An event-time SCD Type 2 history of every change to asset metadata."""

from collections.abc import Collection
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_set,
    expr,
    struct,
    to_date,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from tickloom.models.history import RECENCY_ORDER, extract_observations
from tickloom.operators.latest import keep_latest
from tickloom.operators.literals import literal_table
from tickloom.operators.ordering import with_range_blocks
from tickloom.operators.sequences import with_next, with_previous
from tickloom.operators.skew import Lookup, join_lookup, build_lookup
from tickloom.schemas import OBSERVATIONS, TRACKED_COLUMNS
from tickloom.sources.lakehouse import Lakehouse
from tickloom.sources.scratch import materialize, materialize_with_aggregates
from tickloom.sources.tables import Table
from tickloom.streaming.runner import AVAILABLE_NOW_TRIGGER, Trigger, start

CHANGES = {
    "asset_id": "string",
    "valid_from": "timestamp",
    "valid_to": "timestamp",
    **TRACKED_COLUMNS,
}


def changes_table(lake: Lakehouse) -> Table:
    """Return the output table of ``start_change_history``."""
    return lake.table("gold/asset_changes", CHANGES)


def observations_table(lake: Lakehouse) -> Table:
    """Return the observation log, partitioned by epoch day. Replays add harmless duplicates."""
    return lake.table(
        "state/sightings", {**OBSERVATIONS, "epoch_day": "string"}, "epoch_day"
    )


def update_change_history(ticks: DataFrame, lake: Lakehouse) -> None:
    """Log a batch's observations and rebuild its assets' versions for the affected days.

    A late tick can split a version at any point, with the remainder starting at the next
    observation. All observations are therefore retained, but only the affected days and the next
    logged day after each are read. Later days are scanned only for assets absent on that next day.
    """
    log_table = observations_table(lake)
    target_table = changes_table(lake)
    incoming = extract_observations(ticks).withColumn(
        "epoch_day", _epoch_day("event_time")
    )
    log_table.append(incoming)
    asset_days, batch_stats = materialize_with_aggregates(
        incoming.select("asset_id", "epoch_day").distinct(),
        days=collect_set("epoch_day"),
    )
    if not batch_stats["days"]:
        return
    logged_days = sorted(int(day) for (day,) in log_table.partitions())
    next_day_map = {
        day: next_day
        for day, next_day in pairwise(logged_days)
        if day in batch_stats["days"]
    }
    rebuild_days = {*batch_stats["days"], *next_day_map.values()}
    assets = build_lookup(asset_days.select("asset_id").distinct())
    observations = _read_observations(log_table, rebuild_days, assets)
    if unread_days := [
        day
        for day in logged_days
        if day > min(rebuild_days) and day not in rebuild_days
    ]:
        absent = _find_assets_absent_next_day(asset_days, next_day_map, observations)
        if (since := absent.figures["since"]) is not None:
            observations = observations.union(
                _read_observations(
                    log_table, [day for day in unread_days if day > since], absent
                )
            )

    stored_versions = join_lookup(
        target_table.read(), assets, ["asset_id"], "left_semi"
    )
    retained_versions = stored_versions.filter(
        ~_epoch_day("valid_from").isin(*rebuild_days)
    )
    deduplicated = keep_latest(
        observations, ["event_time", "asset_id"], RECENCY_ORDER[1:]
    )
    candidates = retained_versions.select(
        "asset_id", "valid_from", *TRACKED_COLUMNS
    ).union(deduplicated.select("asset_id", "event_time", *TRACKED_COLUMNS))
    rebuilt_versions = materialize(
        _build_versions(materialize(candidates)).select(*CHANGES)
    )
    # Removing a version always changes its predecessor, so a one-way diff is sufficient.
    if not rebuilt_versions.subtract(stored_versions.select(*CHANGES)).isEmpty():
        unaffected_versions = join_lookup(
            target_table.read(), assets, ["asset_id"], "left_anti"
        )
        target_table.overwrite(unaffected_versions.unionByName(rebuilt_versions))


def start_change_history(
    ticks: DataFrame, lake: Lakehouse, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Record every change of symbol, name or explorer, with no lateness limit."""
    writer = ticks.writeStream.foreachBatch(
        lambda batch, _: update_change_history(batch, lake)
    )
    return start(writer, lake, "asset_changes", trigger)


def _epoch_day(time_column: str) -> Column:
    return unix_date(to_date(time_column))


def _read_observations(
    log_table: Table, days: Collection[int], assets: Lookup
) -> DataFrame:
    observations = log_table.read([(str(day),) for day in days])
    return join_lookup(observations, assets, ["asset_id"], "left_semi").select(
        *OBSERVATIONS
    )


def _find_assets_absent_next_day(
    asset_days: DataFrame, next_day_map: dict[int, int], observations: DataFrame
) -> Lookup:
    """Find assets absent on the logged day after an affected day, and the earliest such day."""
    schema = {"epoch_day": "int", "next_day": "int"}
    next_days = broadcast(
        literal_table(asset_days.sparkSession, next_day_map.items(), schema)
    )
    present = observations.select(
        "asset_id", _epoch_day("event_time").alias("next_day")
    ).distinct()
    absent = asset_days.join(next_days, "epoch_day").join(
        present, ["asset_id", "next_day"], "anti"
    )
    return build_lookup(absent.select("asset_id", "next_day"), since=F.min("next_day"))


def _build_versions(candidates: DataFrame) -> DataFrame:
    """Build one version per change in the tracked columns, each valid until the next change.

    Observations are not downsampled to one per second, so blocks are sized by row count, not time.
    """
    packed = candidates.select(
        "asset_id", "valid_from", struct(*TRACKED_COLUMNS).alias("tracked")
    )
    with_blocks = materialize(with_range_blocks(packed, ["asset_id"], ["valid_from"]))
    has_changed = expr("NOT tracked <=> previous.tracked")
    changes = with_previous(
        with_blocks, ["asset_id"], ["valid_from"], ["tracked"], keep=has_changed
    )
    return with_next(changes, ["asset_id"], ["valid_from"], ["valid_from"]).selectExpr(
        "asset_id", "valid_from", "next.valid_from AS valid_to", "tracked.*"
    )
