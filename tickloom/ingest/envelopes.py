"""Flatten snapshot envelopes into typed, ranked ticks."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode

from tickloom import schemas
from tickloom.functions.numbers import parse_number, parse_number_sql
from tickloom.functions.times import epoch_to_time, timestamp_or_now
from tickloom.operators.ordering import with_descending_rank


def cast_asset_fields(asset_col: str) -> list[Column]:
    """Cast a struct of feed fields to silver columns. Strings are kept; invalid numbers are null."""
    columns = []
    for field, (name, data_type) in schemas.FEED_FIELDS.items():
        field_path = f"{asset_col}.{field}"
        value = (
            col(field_path)
            if data_type == "string"
            else parse_number(field_path, data_type)
        )
        columns.append(value.alias(name))
    return columns


def explode_ticks(envelopes_df: DataFrame) -> DataFrame:
    """Explode ``data`` into one typed tick per element, without position or rank."""
    exploded_df = envelopes_df.select(
        "snapshot_id",
        epoch_to_time("timestamp").alias("event_time"),
        explode("data").alias("asset"),
    )
    return exploded_df.select("snapshot_id", *cast_asset_fields("asset"), "event_time")


def flatten(envelopes_df: DataFrame) -> DataFrame:
    """Explode ``data`` into typed ticks with their ``position`` and ``performance_rank``.

    Each snapshot is a single row, so ranking within its array avoids a shuffle. After sorting,
    elements with equal change are ranked by the 1-based index of the first one in the tie.
    """
    change_sql = parse_number_sql("asset.changePercent24Hr", "double")
    ranked_df = envelopes_df.withColumn(
        "event_time", epoch_to_time("timestamp")
    ).selectExpr(
        "snapshot_id",
        "event_time",
        f"""sort_array(transform(data, (asset, i) -> struct({change_sql} AS change, i + 1 AS position,
                                                            asset AS asset)), false) AS entry""",
        """array_compact(transform(entry, (e, i) ->
               if(i > 0 AND e.change <=> get(entry, i - 1).change, NULL, i + 1))) AS starts""",
        """flatten(transform(starts, (start, i) -> array_repeat(
               bigint(start), coalesce(get(starts, i + 1), size(entry) + 1) - start)))
           AS performance_rank""",
    )
    exploded_df = ranked_df.selectExpr(
        "snapshot_id", "event_time", "inline(arrays_zip(entry, performance_rank))"
    )
    return exploded_df.select(
        "snapshot_id",
        "entry.position",
        *cast_asset_fields("entry.asset"),
        "event_time",
        "performance_rank",
    )


def normalize_envelopes(
    envelopes_df: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Convert envelopes to silver rows, with ``processed_at`` set to ``run_time`` (default: now)."""
    ticks_df = flatten(envelopes_df).withColumn(
        "processed_at", timestamp_or_now(run_time)
    )
    return ticks_df.select(*schemas.RANKED_TICKS)


def with_performance_rank(ticks_df: DataFrame) -> DataFrame:
    """Rank flattened ticks per snapshot by descending 24-hour change: NaN first, nulls last."""
    return with_descending_rank(
        ticks_df, ["snapshot_id"], "change_percent_24h", "performance_rank"
    )
