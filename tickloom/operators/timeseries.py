"""Time-range windows over irregular series, in linear time and with bounded partitions.

A plain ``PARTITION BY asset ORDER BY time RANGE ...`` window scales poorly for an asset with many
ticks: one task processes its whole history, and Spark re-aggregates a sliding frame for every
row. This module splits a series into time blocks, each padded with the overlapping rows that
its frames need. Within a block, every frame starts at the first row. Spark evaluates such
cumulative frames incrementally, and a sliding total is the difference between two of them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, sequence, unix_micros

from tickloom.functions.times import MICROSECOND, WEEK, to_micros, time_bucket

Expressions = Mapping[str, str]

# The row's event time in epoch microseconds, available to every feature expression.
TIME_COLUMN = "at_micros"
_SERIES_WINDOW = f"PARTITION BY asset_id, block ORDER BY {TIME_COLUMN}"


@dataclass(frozen=True)
class Feature:
    """Columns computed over a time window around each row of a series.

    The expression fields map column names to SQL and are evaluated in the order listed. Only
    the two passes may contain window functions, and only ``outputs`` appear in the result.
    Features computed together share both passes, so a shared name must have the same definition.
    """

    lookback: timedelta = timedelta()
    lookahead: timedelta = timedelta()
    inputs: Expressions = field(default_factory=dict)
    first_pass: Expressions = field(default_factory=dict)
    between_passes: Expressions = field(default_factory=dict)
    second_pass: Expressions = field(default_factory=dict)
    outputs: Expressions = field(default_factory=dict)


def cumulative_sql(aggregate: str, offset: timedelta = timedelta()) -> str:
    """Return SQL for ``aggregate`` from the block start to row time plus ``offset``, inclusive."""
    frame_end = f"{to_micros(offset)} FOLLOWING" if offset else "CURRENT ROW"
    return f"{aggregate} OVER ({_SERIES_WINDOW} RANGE BETWEEN UNBOUNDED PRECEDING AND {frame_end})"


def trailing_sql(aggregate: str, duration: timedelta) -> str:
    """Return SQL for an integer sum or count over the trailing ``duration``, both ends included."""
    return f"nvl({cumulative_sql(aggregate)}, 0L) - nvl({cumulative_sql(aggregate, -duration - MICROSECOND)}, 0L)"


def value_before(
    values: Expressions, offset: timedelta, tolerance: timedelta
) -> Feature:
    """Build a lag feature: ``values`` of the latest row ``offset`` earlier, within ``tolerance``.

    The values are null if no row falls in that range. Nulls in the latest row are not skipped.
    """
    match_time = cumulative_sql(f"last({TIME_COLUMN})", tolerance - offset)
    in_range = f"{match_time} >= {TIME_COLUMN} - {to_micros(offset + tolerance)}"
    return Feature(
        lookback=offset + tolerance,
        first_pass={
            name: f"if({in_range}, {cumulative_sql(f'last({value})', tolerance - offset)}, NULL)"
            for name, value in values.items()
        },
        outputs={name: name for name in values},
    )


def value_after(
    name: str, column: str, offset: timedelta, tolerance: timedelta
) -> Feature:
    """Build a lead feature: ``column`` of the earliest row ``offset`` later, within ``tolerance``.

    That row directly follows the last row before the range, so no reverse sort is needed.
    """
    if tolerance >= offset:
        raise ValueError(
            "The band must lie in the future: tolerance must be below offset"
        )
    before_range = offset - tolerance - MICROSECOND
    in_range = f"{cumulative_sql('last(next_at)', before_range)} <= {TIME_COLUMN} + {to_micros(offset + tolerance)}"
    return Feature(
        lookahead=offset + tolerance,
        first_pass={
            "next_at": f"lead({TIME_COLUMN}) OVER ({_SERIES_WINDOW})",
            f"next_{column}": f"lead({column}) OVER ({_SERIES_WINDOW})",
        },
        second_pass={
            name: f"if({in_range}, {cumulative_sql(f'last(next_{column})', before_range)}, NULL)"
        },
        outputs={name: name},
    )


def with_features(
    series: DataFrame, features: Sequence[Feature], width: timedelta | None = None
) -> DataFrame:
    """Add the outputs of ``features`` to a series with unique ``event_time`` per ``asset_id``.

    Uses one shuffle, one sort and at most two window passes, regardless of the number of
    features. The result includes a ``block`` column and is partitioned by asset and block, so the
    ``sequences`` operators need no further shuffle. ``width`` is the block duration and does not
    affect any value. It defaults to the larger of a week and ``2 * (lookback + lookahead)``.
    """
    lookback = max(feature.lookback for feature in features)
    lookahead = max(feature.lookahead for feature in features)
    width = width or max(WEEK, 2 * (lookback + lookahead))
    target_blocks = sequence(
        time_bucket("event_time", width, -lookahead),
        time_bucket("event_time", width, lookback),
    )
    df = series.select(
        "*",
        explode(target_blocks).alias("block"),
        unix_micros("event_time").alias(TIME_COLUMN),
    )
    # Shuffle and sort now; otherwise Spark would do so after helper columns widen the rows.
    df = df.repartition("asset_id", "block").sortWithinPartitions(
        "asset_id", "block", TIME_COLUMN
    )
    df = _select_with_expressions(df, ["*"], [feature.inputs for feature in features])
    df = _select_with_expressions(
        df, ["*"], [feature.first_pass for feature in features]
    )
    df = _select_with_expressions(
        df, ["*"], [feature.between_passes for feature in features]
    )
    df = _select_with_expressions(
        df, ["*"], [feature.second_pass for feature in features]
    )
    df = df.filter(time_bucket("event_time", width) == col("block"))
    return _select_with_expressions(
        df, [*series.columns, "block"], [feature.outputs for feature in features]
    )


def _select_with_expressions(
    df: DataFrame, columns: Sequence[str], expr_maps: Sequence[Expressions]
) -> DataFrame:
    merged = {
        name: sql for expressions in expr_maps for name, sql in expressions.items()
    }
    return df.selectExpr(
        *columns, *(f"{sql} AS {name}" for name, sql in merged.items())
    )
