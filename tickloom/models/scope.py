"""Select the ticks a computation needs, so that the rest are pruned before staging.

A scope has one row per lowercased ``asset_key`` and ``epoch_day``, with inclusive bounds
``first_second`` and ``last_second``. Like the staging deduplication key, it uses whole seconds and
is case-insensitive, so a group of duplicate ticks is always included or excluded as a whole.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, expr, greatest, lit

from tickloom.functions.keys import has_valid_key
from tickloom.functions.times import DAY, SECOND, timestamp_or_now
from tickloom.models.staging import DEDUP_ORDER, price_series
from tickloom.operators.skew import Lookup, join_lookup, build_lookup
from tickloom.sources.lakehouse import filter_time_range, filter_days
from tickloom.sources.scratch import materialize, materialize_with_aggregates

_SECONDS_PER_DAY = DAY // SECOND
_DAY_KEYS = ["asset_key", "epoch_day"]
_SECOND_KEYS = ["asset_key", "second"]
_LOWERCASE_ASSET_ID = "lower(asset_id)"


def select_ticks_for_recompute(
    ticks: DataFrame, new_ticks: DataFrame, lookback: timedelta, lookahead: timedelta
) -> DataFrame:
    """Return the ticks needed to recompute the features affected by ``new_ticks``.

    ``lookback`` and ``lookahead`` define the feature window. ``is_affected`` flags ticks whose
    output row may change; the others only provide window context.
    """
    new_spans = _to_second_spans(new_ticks.filter(has_valid_key()))
    affected_scope = _aggregate_daily_bounds(
        _split_spans_by_day(new_spans, before=lookahead, after=lookback)
    )
    span_lookup = build_lookup(_merge_spans_per_asset(affected_scope))
    padding = lookback + lookahead
    days = (
        _split_spans_by_day(new_spans, before=padding, after=padding)
        .select("epoch_day")
        .distinct()
        .collect()
    )
    keyed_ticks = _select_days_with_scope_keys(ticks, [day for (day,) in days]).select(
        *DEDUP_ORDER, *_SECOND_KEYS
    )
    scoped_ticks = (
        join_lookup(keyed_ticks, span_lookup, ["asset_key"])
        .filter(_in_spans_sql(before=lookback, after=lookahead))
        .selectExpr(*DEDUP_ORDER, f"{_in_spans_sql()} AS is_affected")
    )
    return scoped_ticks if span_lookup.is_small else materialize(scoped_ticks)


def newest_prices(
    ticks: DataFrame, as_of: datetime | None = None, assets: DataFrame | None = None
) -> DataFrame:
    """Return the latest staged price per case-sensitive ID, optionally limited to ``assets``.

    Only each ID's last second is staged at first. If deduplication picks another case variant, or
    the price is later than ``as_of``, the search for that ID looks back one day, then 32 times as
    far on each iteration. Only seconds in which the exact ID has a tick are staged, so a rare case
    variant of a high-volume asset does not pull in that asset's whole series.
    """
    if as_of is not None:
        ticks = filter_time_range(ticks, end=as_of.replace(microsecond=0) + SECOND)
    within_cutoff = (
        lit(True) if as_of is None else col("event_time") <= timestamp_or_now(as_of)
    )
    seconds_lookup = _build_seconds_lookup(_get_last_seconds(ticks, assets))
    spans = seconds_lookup.rows.selectExpr(
        "asset_id", "earliest", "second AS first_second"
    )
    resolved_dfs = []
    lookback_seconds = _SECONDS_PER_DAY
    while True:
        staged = price_series(_filter_to_seconds(ticks, seconds_lookup)).filter(
            within_cutoff
        )
        prices = staged.selectExpr("asset_id", "struct(event_time, price_usd) AS price")
        search_results, counts = materialize_with_aggregates(
            spans.unionByName(prices, allowMissingColumns=True)
            .groupBy("asset_id")
            .agg(
                *(
                    F.max(name).alias(name)
                    for name in ("earliest", "first_second", "price")
                )
            )
            .selectExpr(
                "*",
                "(unix_seconds(price.event_time) >= first_second) IS TRUE AS is_found",
                "NOT is_found AND earliest < first_second AS goes_on",
            ),
            open=count_if("goes_on"),
        )
        resolved_dfs.append(
            search_results.filter("is_found").select("asset_id", "price.*")
        )
        if not counts["open"]:
            return reduce(DataFrame.union, resolved_dfs)
        spans = (
            search_results.filter("goes_on")
            .selectExpr("asset_id", "earliest", "first_second - 1 AS last_second")
            .withColumn(
                "first_second",
                greatest("earliest", col("last_second") - lookback_seconds),
            )
        )
        seconds_lookup = _build_seconds_lookup(_get_tick_seconds(ticks, spans))
        lookback_seconds = 32 * lookback_seconds


def select_latest_lookback_ticks(
    ticks: DataFrame,
    assets: DataFrame,
    lookback: timedelta,
    as_of: datetime | None = None,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return the ticks in the ``lookback`` window ending at each asset's latest staged price."""
    spans = _split_spans_by_day(
        _to_second_spans(newest_prices(ticks, as_of, assets)), before=lookback
    )
    return materialize(
        _filter_to_scope(ticks, _aggregate_daily_bounds(spans)).select(
            *DEDUP_ORDER, *carried
        )
    )


def _get_last_seconds(ticks: DataFrame, assets: DataFrame | None) -> DataFrame:
    """Return ``asset_key`` and the ``earliest`` and last ``second`` per case-sensitive ID."""
    time_bounds = (
        ticks.filter(has_valid_key())
        .groupBy("asset_id")
        .agg(
            expr("lower(asset_id) AS asset_key"),
            expr("unix_seconds(min(event_time)) AS earliest"),
            expr("unix_seconds(max(event_time)) AS second"),
        )
    )
    return (
        time_bounds
        if assets is None
        else time_bounds.join(assets, "asset_id", "left_semi")
    )


def _get_tick_seconds(ticks: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the seconds in which each case-sensitive ID has a tick within its single span."""
    scope = _split_spans_by_day(spans.withColumnRenamed("asset_id", "asset_key"))
    scoped_ticks = _filter_to_scope(ticks, scope, asset_key="asset_id")
    return scoped_ticks.selectExpr("lower(asset_id) AS asset_key", "second").distinct()


def _build_seconds_lookup(seconds_df: DataFrame) -> Lookup:
    return build_lookup(
        seconds_df,
        _SECOND_KEYS,
        days=expr(f"collect_set(floor(second / {_SECONDS_PER_DAY}))"),
    )


def _filter_to_seconds(ticks: DataFrame, seconds_lookup: Lookup) -> DataFrame:
    """Return all ticks whose ``asset_key`` and ``second`` appear in ``seconds_lookup``."""
    key_lookup = replace(seconds_lookup, rows=seconds_lookup.rows.select(*_SECOND_KEYS))
    return join_lookup(
        _select_days_with_scope_keys(ticks, seconds_lookup.figures["days"]),
        key_lookup,
        _SECOND_KEYS,
        "left_semi",
    )


def _filter_to_scope(
    ticks: DataFrame, scope: DataFrame, asset_key: str = _LOWERCASE_ASSET_ID
) -> DataFrame:
    """Return the ticks that fall within ``scope``."""
    lookup = build_lookup(scope, days=collect_set("epoch_day"))
    keyed_ticks = _select_days_with_scope_keys(ticks, lookup.figures["days"], asset_key)
    return join_lookup(keyed_ticks, lookup, _DAY_KEYS).filter(
        "second BETWEEN first_second AND last_second"
    )


def _select_days_with_scope_keys(
    ticks: DataFrame, epoch_days: Sequence[int], asset_key: str = _LOWERCASE_ASSET_ID
) -> DataFrame:
    """Filter to ``epoch_days``, pruning other files and partitions, and add the scope join keys."""
    return filter_days(ticks, epoch_days).selectExpr(
        "*",
        f"{asset_key} AS asset_key",
        "unix_seconds(event_time) AS second",
        f"floor(second / {_SECONDS_PER_DAY}) AS epoch_day",
    )


def _to_second_spans(events: DataFrame) -> DataFrame:
    return events.selectExpr(
        "lower(asset_id) AS asset_key",
        "unix_seconds(event_time) AS first_second",
        "first_second AS last_second",
    )


def _split_spans_by_day(
    spans: DataFrame, before: timedelta = timedelta(), after: timedelta = timedelta()
) -> DataFrame:
    """Pad spans of any length by ``before`` and ``after``, then split them at day boundaries."""
    days_sql = f"explode(sequence(floor(opening / {_SECONDS_PER_DAY}), floor(closing / {_SECONDS_PER_DAY})))"
    daily_spans = spans.selectExpr(
        "asset_key",
        f"first_second - {before // SECOND} AS opening",
        f"last_second + {after // SECOND} AS closing",
    ).withColumn("epoch_day", expr(days_sql))
    return daily_spans.selectExpr(
        *_DAY_KEYS,
        f"greatest(opening, epoch_day * {_SECONDS_PER_DAY}) AS first_second",
        f"least(closing, (epoch_day + 1) * {_SECONDS_PER_DAY} - 1) AS last_second",
    )


def _aggregate_daily_bounds(daily_spans: DataFrame) -> DataFrame:
    bound_cols = (name for name in daily_spans.columns if name not in _DAY_KEYS)
    return daily_spans.groupBy(*_DAY_KEYS).agg(
        *(
            (F.min if name.startswith("first") else F.max)(name).alias(name)
            for name in bound_cols
        )
    )


def _merge_spans_per_asset(scope: DataFrame) -> DataFrame:
    """Collapse a scope to one row per asset, merging contiguous daily spans."""
    starts_sql = "collect_list(first_second)"
    ends_sql = "collect_list(last_second + 1)"
    return scope.groupBy("asset_key").agg(
        expr(f"sort_array(array_except({starts_sql}, {ends_sql})) AS starts"),
        expr(f"sort_array(array_except({ends_sql}, {starts_sql})) AS ends"),
    )


def _in_spans_sql(
    before: timedelta = timedelta(), after: timedelta = timedelta()
) -> str:
    """Build a SQL predicate for whether ``second`` falls in any of an asset's padded spans."""
    in_span_sql = f"second >= opening - {before // SECOND} AND second < ends[n] + {after // SECOND}"
    return f"exists(transform(starts, (opening, n) -> {in_span_sql}), found -> found)"
