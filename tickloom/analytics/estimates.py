"""Approximate aggregations that avoid sorting or retaining all values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    date_add,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lower,
    to_date,
    unix_seconds,
    xxhash64,
)

from tickloom.functions.keys import has_valid_key
from tickloom.functions.numbers import is_finite
from tickloom.operators.skew import join_lookup
from tickloom.schemas import FACT_INDICATORS
from tickloom.sources.scratch import materialize

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# 2 ** 14 HyperLogLog registers keep the standard error of a distinct count below 1%.
SKETCH_BITS = 14


def estimate_indicator_quantiles(
    intraday: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of each indicator, per day and overall (period 'all')."""
    fractions_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    agg_exprs = [expr(f"""
            struct(count({name}) AS value_count,
                   approx_percentile({name}, array({fractions_sql}), {QUANTILE_ACCURACY}) AS estimates)
            AS {name}""") for name in FACT_INDICATORS]
    percentiles_sql = ", ".join(map(str, percentiles))
    return (
        intraday.rollup("date_key")
        .agg(*agg_exprs)
        .unpivot("date_key", list(FACT_INDICATORS), "indicator", "summary")
        .filter("summary.value_count > 0")
        .selectExpr(
            "*",
            f"inline(arrays_zip(array({percentiles_sql}), summary.estimates)) AS (percentile, estimate)",
        )
        .selectExpr(
            "coalesce(date_key, 'all') AS period",
            "indicator",
            "percentile",
            "summary.value_count",
            "estimate",
        )
    )


def estimate_feed_coverage(ticks: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Estimate daily distinct assets and price keys, and distinct assets over a trailing window.

    Scans the ticks once. The trailing count merges the daily HyperLogLog sketches.
    """
    daily_sketches = (
        ticks.filter(has_valid_key())
        .withColumn("asset_key", lower("asset_id"))
        .groupBy(to_date("event_time").alias("own_date"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64("asset_key"), SKETCH_BITS).alias("assets"),
            hll_sketch_estimate(
                hll_sketch_agg(
                    xxhash64("asset_key", unix_seconds("event_time")), SKETCH_BITS
                )
            ).alias("price_keys"),
        )
    )
    return (
        daily_sketches.withColumn(
            "age", expr(f"explode(sequence(0, {trailing_days - 1}))")
        )
        .groupBy(date_add("own_date", "age").alias("event_date"))
        .agg(
            expr("max(if(age = 0, row_count, NULL)) AS row_count"),
            expr("max(if(age = 0, hll_sketch_estimate(assets), NULL)) AS assets_day"),
            expr("max(if(age = 0, price_keys, NULL)) AS price_keys_day"),
            expr(
                f"hll_sketch_estimate(hll_union_agg(assets)) AS assets_{trailing_days}d"
            ),
        )
        .filter("row_count IS NOT NULL")
    )


def find_frequent_leaders(ticks: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return assets with at least ``min_share`` of all snapshot wins (highest 24-hour change).

    Finding the winners needs only a maximum per snapshot, not a full ranking. That leaves about
    one row per snapshot, so exact counts cost no more than a sketch.
    """
    join_keys = ["snapshot_id", "change_percent_24h"]
    maxima = ticks.groupBy("snapshot_id").agg(
        F.max("change_percent_24h").alias("change_percent_24h")
    )
    maxima = materialize(maxima.filter(is_finite("change_percent_24h")))
    asset_changes = ticks.filter("asset_id <> ''").select(*join_keys, "asset_id")
    wins = materialize(
        join_lookup(asset_changes, maxima, join_keys, "left_semi")
        .selectExpr("snapshot_id", "lower(asset_id) AS asset_id")
        .distinct()
        .groupBy("asset_id")
        .agg(count("*").alias("estimated_wins"))
    )
    total = wins.agg(F.sum("estimated_wins")).scalar()
    return wins.withColumn("total_wins", total).filter(
        f"estimated_wins >= {min_share} * total_wins"
    )
