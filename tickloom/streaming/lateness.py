"""Late data handling for stateful streams."""

from datetime import timedelta

from pyspark.sql import DataFrame

from tickloom.functions.times import SECOND, to_micros, micros_between


def drop_late_ticks(ticks: DataFrame, max_lateness: timedelta) -> DataFrame:
    """Keep only ticks processed at most ``max_lateness`` after their event time.

    The filter uses only each tick's own timestamps, so it is independent of batch boundaries.
    """
    return ticks.filter(
        micros_between("event_time", "processed_at") <= to_micros(max_lateness)
    )


def with_arrival_watermark(
    ticks: DataFrame, time_column: str, max_lateness: timedelta
) -> DataFrame:
    """Add a watermark on ``time_column``, capped at ``processed_at`` minus ``max_lateness``.

    With an event-time watermark alone, one future-dated tick would make Spark drop all subsequent
    on-time ticks. Spark uses the minimum of a query's watermarks, so a second watermark, on a
    branch that reads ``processed_at`` and emits no rows, acts as the cap. The extra second allows
    for a ``time_column`` that is truncated to whole seconds.
    """
    delay = f"{max_lateness // SECOND + 1} seconds"
    arrivals = ticks.selectExpr(f"processed_at AS {time_column}").withWatermark(
        time_column, delay
    )
    # Always false, but unlike a literal it does not let the optimizer prune the branch.
    empty_branch = arrivals.filter(f"year({time_column}) < 0")
    return ticks.withWatermark(time_column, delay).unionByName(
        empty_branch, allowMissingColumns=True
    )
