"""Data freshness checks and arrival lag metrics."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, to_date, unix_micros, when

from tickloom.functions.times import (
    HOUR,
    SECOND,
    timestamp_or_now,
    to_micros,
    micros_between,
)
from tickloom.operators.asof import with_next_boundary
from tickloom.operators.median import exact_median
from tickloom.sources.scratch import materialize

# Lookback window of an incremental build, which misses any tick loaded with a longer lag.
LATENESS_LIMIT = 72 * HOUR


@dataclass(frozen=True)
class FreshnessLimits:
    """Data age thresholds for the warning and error statuses."""

    warn_after: timedelta = 24 * HOUR
    error_after: timedelta = 48 * HOUR

    def judge(self, loaded_at: str, now: Column | str) -> dict[str, Column]:
        """Return ``age_hours`` and ``status`` for a load time. A null load time is an 'error'."""
        age = micros_between(loaded_at, now)
        status = (
            when(age <= to_micros(self.warn_after), "pass")
            .when(age <= to_micros(self.error_after), "warn")
            .otherwise("error")
        )
        return {"age_hours": age / to_micros(HOUR), "status": status}


DEFAULT_LIMITS = FreshnessLimits()


def freshness(
    ticks: DataFrame,
    now: datetime | None = None,
    limits: FreshnessLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return one row with the table's ``newest_processed_at``, its age and its status."""
    latest_load = ticks.agg(F.max("processed_at").alias("newest_processed_at"))
    return latest_load.withColumns(
        limits.judge("newest_processed_at", timestamp_or_now(now))
    )


def freshness_at_runs(
    ticks: DataFrame, runs: DataFrame, limits: FreshnessLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Add the freshness of the ticks as of each run's ``run_time``.

    A single pass aggregates the ticks to the latest load before each run. A run without a new load
    falls back to an earlier one, found as the next boundary over negated timestamps.
    """
    loads = ticks.select(unix_micros("processed_at").alias("loaded"))
    latest_loads = (
        with_next_boundary(loads, col("loaded"), runs.select(unix_micros("run_time")))
        .groupBy("mark")
        .agg(-F.max("loaded"))
        .drop("mark")
    )
    return (
        with_next_boundary(runs, -unix_micros("run_time"), materialize(latest_loads))
        .select(*runs.columns, expr("timestamp_micros(-mark) AS newest_processed_at"))
        .withColumns(limits.judge("newest_processed_at", "run_time"))
    )


def freshness_by_asset(
    ticks: DataFrame, limits: FreshnessLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return each asset's freshness relative to the latest load of the whole table."""
    reference_time = ticks.agg(F.max("processed_at")).scalar()
    return (
        ticks.filter("asset_id <> ''")
        .groupBy("asset_id")
        .agg(
            F.max("processed_at").alias("last_processed_at"),
            F.max("event_time").alias("last_event_time"),
        )
        .withColumn("clock", reference_time)
        .withColumns(limits.judge("last_processed_at", "clock"))
        .drop("clock")
    )


def compute_arrival_lags(ticks: DataFrame) -> DataFrame:
    """Summarize the lag between event time and load time for each load date."""
    lags = ticks.filter("event_time IS NOT NULL").select(
        to_date("processed_at").alias("load_date"),
        (micros_between("event_time", "processed_at") / to_micros(SECOND)).alias(
            "lag_seconds"
        ),
    )
    lag = col("lag_seconds")
    counts = {
        "row_count": F.count("*"),
        "early_rows": count_if(lag < 0),
        "over_1h_rows": count_if(lag > HOUR / SECOND),
        "over_72h_rows": count_if(lag > LATENESS_LIMIT / SECOND),
    }
    return (
        lags.groupBy("load_date")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.max(lag).alias("max_lag_seconds"),
        )
        .join(
            exact_median(lags, ["load_date"], "lag_seconds", "median_lag_seconds"),
            "load_date",
        )
        .select("load_date", *counts, "median_lag_seconds", "max_lag_seconds")
    )
