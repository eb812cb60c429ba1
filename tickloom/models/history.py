"""SCD Type 2 history of asset metadata, and joins from facts to asset versions."""

from collections.abc import Collection
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnull,
    lag,
    lead,
    lit,
    raise_error,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tickloom import schemas
from tickloom.functions.keys import blank_to_null, has_valid_key, version_key
from tickloom.functions.times import WEEK, timestamp_or_now
from tickloom.operators.asof import as_of_join, with_next_boundary
from tickloom.operators.intervals import build_timeline
from tickloom.operators.latest import keep_latest
from tickloom.operators.skew import join_lookup, build_lookup
from tickloom.schemas import TRACKED_COLUMNS
from tickloom.sources.scratch import materialize

# Sort key for an asset's observations. The highest value identifies the latest one.
RECENCY_ORDER = ("event_time", "processed_at", "name", "explorer", "symbol")

IS_CURRENT = "int(valid_to IS NULL) AS is_current"
DIMENSION_COLUMNS = (
    "asset_sk",
    "asset_id",
    *TRACKED_COLUMNS,
    "valid_from",
    "valid_to",
    IS_CURRENT,
)


def extract_observations(ticks: DataFrame) -> DataFrame:
    """Extract asset metadata from ticks with an ID and timestamp, converting blanks to null."""
    cleaned = ticks.filter(has_valid_key()).withColumns(
        {name: blank_to_null(name) for name in TRACKED_COLUMNS}
    )
    return cleaned.select(*schemas.OBSERVATIONS)


def newest_sightings(ticks: DataFrame) -> DataFrame:
    """Return the latest observation per exact asset ID, ordering by event time before load time."""
    return keep_latest(extract_observations(ticks), ["asset_id"], RECENCY_ORDER)


def get_latest_metadata(ticks: DataFrame) -> DataFrame:
    """Return each asset's latest symbol, name and explorer, with the source tick's load time."""
    return to_scd2_updates(newest_sightings(ticks))


def to_scd2_updates(observations: DataFrame) -> DataFrame:
    """Convert the output of ``newest_sightings`` to updates for ``scd2_apply``."""
    return observations.selectExpr(
        "asset_id", *TRACKED_COLUMNS, "processed_at AS updated_at"
    )


def scd2_apply(
    history: DataFrame,
    updates: DataFrame,
    run_time: datetime,
    tracked_columns: Collection[str] = TRACKED_COLUMNS,
    *,
    guarded: bool = False,
) -> DataFrame:
    """Merge ``updates``, one row per asset, into the SCD Type 2 history.

    Close open versions whose tracked values changed at ``run_time``, then insert a version for
    each incoming asset without an open one. Assets missing from ``updates`` stay open and no rows
    are deleted. The merge is idempotent.

    A ``guarded`` run can also be retried with different updates: versions it opened are replaced
    under the same key instead of closed. It fails if a version would close before ``valid_from``.
    """
    lookup = build_lookup(
        updates.withColumn("seen", _tracked_values(tracked_columns)),
        ["asset_id", "seen"],
    )
    tracked_lookup = replace(lookup, rows=lookup.rows.select("asset_id", "seen"))
    should_close = isnull("valid_to") & (
        col("seen") != _tracked_values(tracked_columns)
    )
    joined = join_lookup(history, tracked_lookup, ["asset_id"], "left")
    joined = joined.withColumn(
        "closed_at", when(should_close, timestamp_or_now(run_time))
    )
    closed_at = col("closed_at")
    if guarded:
        joined = joined.filter(
            ~col("asset_sk").eqNullSafe(version_key(time="closed_at"))
        )
        error_message = concat(
            lit("The run time precedes the open version of "), "asset_id"
        )
        closes_before_start = closed_at < col("valid_from")
        closed_at = when(closes_before_start, raise_error(error_message)).otherwise(
            closed_at
        )
    existing_versions = joined.withColumn("valid_to", coalesce("valid_to", closed_at))
    new_versions = (
        lookup.rows.join(get_open_asset_ids(existing_versions), "asset_id", "left_anti")
        .withColumn("valid_from", timestamp_or_now(run_time))
        .withColumn("asset_sk", version_key())
    )
    return existing_versions.unionByName(new_versions, allowMissingColumns=True).drop(
        "seen", "closed_at"
    )


def has_scd2_changes(history: DataFrame, updates: DataFrame) -> bool:
    """Return whether ``scd2_apply`` would close or open any version."""
    current = _filter_open_versions(history).select(
        "asset_id", _tracked_values(TRACKED_COLUMNS).alias("stored")
    )
    joined = updates.join(current, "asset_id", "left")
    return not joined.filter(
        ~col("stored").eqNullSafe(_tracked_values(TRACKED_COLUMNS))
    ).isEmpty()


def build_asset_dimension(history: DataFrame) -> DataFrame:
    """Build the asset dimension from all stored versions, adding a 0/1 ``is_current`` flag."""
    return history.selectExpr(*DIMENSION_COLUMNS)


def get_open_asset_ids(history: DataFrame) -> DataFrame:
    """Return the distinct asset IDs that have an open version."""
    return _filter_open_versions(history).select("asset_id").distinct()


def join_current_version(df: DataFrame, history: DataFrame, *columns: str) -> DataFrame:
    """Join the open version's ``asset_sk`` and ``columns`` to a table with few rows per asset.

    If several versions are open, use the latest to avoid fan-out. Drop assets with no open version.
    """
    versions = _filter_open_versions(history).select(
        "asset_id", "valid_from", "asset_sk", *columns
    )
    current = keep_latest(versions, ["asset_id"], ["valid_from", "asset_sk"]).drop(
        "valid_from"
    )
    return df.join(current, "asset_id")


def join_version_as_of(prices: DataFrame, history: DataFrame) -> DataFrame:
    """Join each staged price to the ``asset_sk``, ``symbol`` and ``name`` valid at its event time.

    ``matching_versions`` counts the valid versions. If they overlap, use the latest ``valid_from``.
    """
    versions = history.select(
        "asset_id", "asset_sk", "symbol", "name", "valid_from", "valid_to"
    )
    timeline = materialize(build_timeline(versions, ["asset_id"], "asset_sk"))
    joined = as_of_join(
        prices,
        timeline,
        ["asset_id"],
        col("event_time"),
        "since",
        width=WEEK,
        spread=False,
    )
    return joined.selectExpr(
        *prices.columns,
        *(f"match.winner.{name}" for name in ("asset_sk", "symbol", "name")),
        "coalesce(match.active, 0L) AS matching_versions",
    )


def replay_history(ticks: DataFrame, runs: DataFrame) -> DataFrame:
    """Rebuild the history from scratch as if a merge had run at each ``run_time``.

    No runs are re-executed. Each tick is assigned to the first run it was available to and reduced
    to at most one candidate per asset and run. A running maximum selects the latest as of each run.
    """
    observations = with_next_boundary(
        extract_observations(ticks),
        unix_micros("processed_at"),
        runs.select(unix_micros("run_time")),
    )
    window = Window.partitionBy("asset_id").orderBy("valid_from")
    tracked_values = struct(*TRACKED_COLUMNS)
    return (
        observations.groupBy("asset_id", timestamp_micros("mark").alias("valid_from"))
        .agg(F.max(struct(*RECENCY_ORDER)).alias("pick"))
        .filter("valid_from IS NOT NULL")
        .withColumn("pick", F.max("pick").over(window))
        .select("asset_id", "valid_from", "pick.*")
        .withColumn(
            "unchanged", tracked_values.eqNullSafe(lag(tracked_values).over(window))
        )
        .filter("NOT unchanged")
        .withColumns(
            {"valid_to": lead("valid_from").over(window), "asset_sk": version_key()}
        )
        .withColumnRenamed("processed_at", "updated_at")
        .select(*schemas.ASSET_HISTORY)
    )


def _tracked_values(tracked_columns: Collection[str]) -> Column:
    return struct(*(blank_to_null(name).alias(name) for name in tracked_columns))


def _filter_open_versions(history: DataFrame) -> DataFrame:
    return history.filter("valid_to IS NULL AND asset_id IS NOT NULL")
