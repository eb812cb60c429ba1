"""Tests for catalog queries using small synthetic inputs and hand-calculated results."""

import math
from datetime import date

import pyarrow.parquet as pq
import pytest
from pytest import approx

from tests.builders import arrow_table, at, hourly_prices, tick, asset_version
from tests.comparison import values
from tickloom.catalog import discover_queries
from tickloom.sources.inputs import INPUT_SCHEMAS

# Prices six hours apart. At 12 h and 18 h, gains total 7 and losses 3, so the RSI is exactly 70.
# The mean is 13.67 at 12 h and 13.75 at 18 h; at 24 h the RSI is 38.9 and the price is below its mean.
SWING_PRICES = [10.0, 17.0, 14.0, 14.0, 6.0]
# Build run times used by the catalog queries.
FIRST_RUN, SECOND_RUN = at(265), at(313)


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a query and collects selected columns. Omitted inputs are empty."""

    def run_query(name, columns, **tables):
        for table, schema in INPUT_SCHEMAS.items():
            pq.write_table(
                arrow_table(schema, tables.get(table, [])),
                tmp_path / f"{table}.parquet",
            )
        result = discover_queries()[name](spark, str(tmp_path))
        return values(result, *(result.columns if columns == "*" else columns.split()))

    return run_query


def make_asset_versions(*asset_ids):
    return [asset_version(asset_id, asset_id) for asset_id in asset_ids]


def test_daily_bars_skip_invalid_prices_and_compare_only_consecutive_days(run):
    ticks = [
        *hourly_prices("a", [0.0, 4.0, 9.0, 2.0, None, -1.0]),
        tick("a", at(24, microseconds=-1), 5.0, volume_usd_24h=None),
        tick("a", at(24), 6.0, volume_usd_24h=7.5),
        tick("a", at(72), 8.0),
    ]
    assert [row[1:] for row in run("daily_price_bars", "*", ticks=ticks)] == [
        (date(2026, 1, 1), 4, 9, 2, 5, None, 4, None),
        (date(2026, 1, 2), 6, 6, 6, 6, 7.5, 1, 20),
        (date(2026, 1, 4), 8, 8, 8, 8, 1000, 1, None),
    ]


def test_breadth_counts_each_asset_once_per_hour_without_forward_fill(run):
    flat = [tick("flat", at(12, minutes=minute)) for minute in (0, 30)]
    trailing_null = [
        tick("gap", at(12), 1.0),
        tick("gap", at(12.1), 2.0),
        tick("gap", at(12.9), None),
    ]
    ticks = hourly_prices("a", SWING_PRICES, 6) + flat + trailing_null
    columns = "hour_start asset_count overbought neutral above_average avg_rsi"
    assert run("market_breadth", columns, ticks=ticks)[2:4] == [
        (at(12), 3, 1, 2, 1, approx(170 / 3)),
        (at(18), 1, 1, 0, 1, 70),
    ]


def test_beta_uses_median_return_as_benchmark(run):
    # Asset returns are 0, 10, 20 and 30%, then their negatives, so market returns are +15% and -15%.
    series = {
        "flat": [5, 5, 5],
        "a": [100, 110, 99],
        "b": [100, 120, 96],
        "c": [100, 130, 91],
    }
    ticks = [
        row
        for asset_id, prices in series.items()
        for row in hourly_prices(asset_id, prices)
    ]
    assert run(
        "market_beta", "*", ticks=ticks + hourly_prices("gap", [1.0, 0.0, 9.0])
    ) == [
        ("a", 2, approx(2 / 3), approx(1)),
        ("b", 2, approx(4 / 3), approx(1)),
        ("c", 2, approx(2), approx(1)),
        ("flat", 2, 0, None),
    ]


def test_weekly_report_groups_null_with_empty_symbols_and_spans_year_boundary(run):
    ticks = [
        *hourly_prices("a", SWING_PRICES[:3], 6),
        tick("b", at(-72)),
        tick("b", at(95.9), None),
    ]
    history = [asset_version("1", "a", symbol=None), asset_version("2", "b", symbol="")]
    rows = run(
        "weekly_symbol_report",
        "*",
        ticks=[*ticks, tick("b", at(96))],
        asset_history=history,
    )
    weeks = [("", "20251229", 5, 2, 1, 4, 54), ("", "20260105", 1, 1, 0, 1, 50)]
    overall = ("", "", 6, 2, 1, 5, approx(320 / 6))
    assert rows == [
        ("symbol", *overall),
        *(("symbol_week", *week) for week in weeks),
        ("total", *overall),
        *(("week", *week) for week in weeks),
    ]


def test_signal_episode_spans_gap_and_preserves_null_price(run):
    ticks = [*hourly_prices("a", SWING_PRICES, 6), tick("a", at(900), None)]
    assert [row[1:] for row in run("signal_episodes", "*", ticks=ticks)] == [
        (at(0), at(6), "NEUTRAL", 2, 10, 17, "OVERBOUGHT"),
        (at(12), at(18), "OVERBOUGHT", 2, 14, 14, "NEUTRAL"),
        (at(24), at(900), "NEUTRAL", 2, 6, None, None),
    ]


def test_crossover_skips_prices_equal_to_average_and_confirms_at_rsi_threshold(run):
    # Asset b falls by 13 and then rises by 7, for an RSI of exactly 35 and a mean of 12.
    ticks = hourly_prices("a", [1, 3, 2, None, 1]) + hourly_prices(
        "b", [20, 7, 7, 14], 6
    )
    assert run("average_crossovers", "*", ticks=ticks) == [
        ("a", at(4), at(1), "down", 1, 1.75, 50, False),
        ("b", at(18), at(12), "up", 14, 12, 35, True),
    ]


def test_late_tick_restates_signals_but_replayed_tick_does_not(run):
    ticks = hourly_prices("a", SWING_PRICES, 6) + hourly_prices("b", SWING_PRICES, 6)
    # The price at 3 h raises both later means above 14 and is not the six-hour base for any row.
    new_ticks = [tick("a", at(3), 30.0), ticks[-2]]
    columns = "asset_id event_time old_signal new_signal old_price_usd new_price_usd"
    assert run("restated_signals", columns, ticks=ticks, new_ticks=new_ticks) == [
        ("a", at(hour), "OVERBOUGHT", "SELL", 14, 14) for hour in (12, 18)
    ]


def test_hit_rates_count_zero_return_as_neither_up_nor_down(run):
    ticks = hourly_prices("a", SWING_PRICES, 6) + hourly_prices("zero", [0.0, 5.0], 6)
    neutral = approx((70 - 300 / 17) / 2)
    overbought = approx(-400 / 14)
    assert run("signal_hit_rates", "*", ticks=ticks) == [
        ("NEUTRAL", 6, 5, 2, 0.5, 0.5, neutral, neutral),
        ("NEUTRAL", 24, 5, 1, 0, 1, -40, -40),
        ("OVERBOUGHT", 6, 2, 2, 0, 0.5, overbought, overbought),
        ("OVERBOUGHT", 24, 2, 0, None, None, None, None),
    ]


def test_sweep_thresholds_are_inclusive_and_hits_require_strict_reversal(run):
    # At 24 h the window is 1, 1, 1, 9, so z is 1.5. A loss of 2 and a gain of 8 make the RSI 80.
    ticks = [
        tick(asset_id, at(hour), price)
        for asset_id, next_price in [("turns", 8), ("stays", 9)]
        for hour, price in zip((-0.5, 6, 12, 18, 24, 30), (3, 1, 1, 1, 9, next_price))
    ]
    rows = run("threshold_sweep", "*", ticks=ticks)
    assert [row for row in rows if row[3]] == [
        ("peak", rsi, 1.5, 2, 2, 1, 0.5) for rsi in (60, 65, 70, 75, 80)
    ]
    assert [row[3:] for row in rows if not row[3]] == [(0, 0, 0, None)] * 35


def test_seasonality_interpolates_median_return_per_weekday_and_hour(run):
    series = {
        "a": [10, 11],
        "b": [10, 10],
        "c": [10, 1000],
        "d": [10, 5],
        "e": [0, 5],
        "f": [1, None],
    }
    ticks = [
        tick(asset_id, at(hour), price)
        for asset_id, prices in series.items()
        for hour, price in zip((95.9, 101.9), prices)
    ]
    rows = run(
        "return_seasonality",
        "*",
        ticks=ticks,
        asset_history=make_asset_versions(*series),
    )
    assert rows == [("1", 23, 4, 4, 0.5, approx(5))]


def test_correlation_requires_nonzero_variance_in_both_columns(run):
    # The labels are 1, 0, 0, 0 for the changes 0, 100, -50, 0.
    ticks = hourly_prices("a", [1, 2, 1, 1, 1], 6)
    rows = run(
        "feature_label_correlation",
        "*",
        ticks=ticks,
        asset_history=make_asset_versions("a"),
    )
    assert rows[:2] == [
        (
            "20260101",
            "pct_change_since_last",
            4,
            approx(-1 / math.sqrt(57)),
            0,
            approx(50 / 3),
        ),
        ("20260101", "rsi_24h", 4, None, 50, 50),
    ]
    assert [row[2:] for row in rows[4:]] == [(0, None, None, None)] * 4


def test_tied_leaders_count_once_each_and_nan_maximum_yields_no_leader(run):
    entries = [
        (1, "a", 5.0),
        (1, "A", 5.0),
        (1, "b", 5.0),
        (1, "c", 4.0),
        (2, "a", -1.0),
    ]
    entries += [
        (2, "c", None),
        (3, "b", math.nan),
        (3, "c", 9.0),
        (4, "", 2.0),
        (4, "c", 1.0),
    ]
    ticks = [
        tick(asset_id, at(), snapshot_id=n, change_percent_24h=change)
        for n, asset_id, change in entries
    ]
    assert run("approx_frequent_leaders", "*", ticks=ticks) == [
        ("a", 2, 3),
        ("b", 1, 3),
    ]


def test_asset_staleness_thresholds_are_exclusive(run):
    load_times = {
        "a": at(24),
        "b": at(24, microseconds=-1),
        "c": at(0),
        "d": at(0, microseconds=-1),
    }
    ticks = [
        tick(asset_id, None, processed_at=time)
        for asset_id, time in {**load_times, None: at(48)}.items()
    ]
    columns = "asset_id last_event_time age_hours status"
    assert run("stale_assets", columns, ticks=[*ticks, tick("a", at(2))]) == [
        ("a", at(2), 24, "pass"),
        ("b", None, approx(24), "warn"),
        ("c", None, 48, "warn"),
        ("d", None, approx(48), "error"),
    ]


def test_late_arrival_thresholds_are_exclusive(run):
    times = [
        at(100, seconds=1),
        at(100),
        at(99),
        at(99, seconds=-1),
        at(28),
        at(28, seconds=-1),
        None,
    ]
    ticks = [tick(None, time, processed_at=at(100)) for time in times]
    rows = run("late_arrivals", "*", ticks=ticks[:3], new_ticks=ticks[3:])
    assert rows == [(date(2026, 1, 5), 6, 1, 3, 1, 3600.5, 72 * 3600 + 1)]


def test_staging_reconciliation_accounts_for_every_row(run):
    price_groups = [[1.0, 2.0], [1.0, 1.000000001, None], [math.nan, 1e12]]
    ticks = [
        tick("aA"[n % 2], at(h), p)
        for h, prices in enumerate(price_groups)
        for n, p in enumerate(prices)
    ]
    assert run(
        "staging_reconciliation", "*", ticks=[*ticks, tick("", at()), tick("a", None)]
    ) == [
        ("20260101", 8, 1, 4, 3, 1, 2),
        ("unknown", 1, 1, 0, 0, 0, 0),
    ]


def test_snapshots_are_reconciled_by_row_and_price_counts(run):
    assets = [{"priceUsd": "NaN"}, None]
    archive = [
        (1, None, 5),
        (2, assets, 5),
        (3, assets, None),
        (4, assets, 5),
        (5, [], 5),
    ]
    stored = [(3, math.nan), (3, None), (4, None), (4, None), (5, 1.0), (6, 1.0)]
    ticks = [tick(None, None, price, snapshot_id=n) for n, price in stored]
    assert run("unloaded_snapshots", "*", ticks=ticks, raw_envelopes=archive) == [
        (1, 0, 0, 0, 0, "empty"),
        (2, 2, 0, 1, 0, "missing"),
        (3, 2, 2, 1, 1, "loaded"),
        (4, 2, 2, 1, 0, "differs"),
        (5, 0, 1, 0, 1, "differs"),
    ]


def test_orphan_assets_report_first_matching_reason(run):
    history = [
        *make_asset_versions("a", "B"),
        *(asset_version(key, "b", end=at(1)) for key in "12"),
        asset_version("3", None),
    ]
    ticks = [
        tick(asset_id, at(hour))
        for hour, asset_id in enumerate(["a", "b", "b", " A", "c"])
    ]
    assert run("orphan_assets", "*", ticks=ticks * 2, asset_history=history) == [
        (" A", "other_spelling", 1, at(3), at(3)),
        ("b", "closed_only", 2, at(1), at(2)),
        ("c", "unknown", 1, at(4), at(4)),
    ]


def test_cast_failures_are_distinguished_from_missing_and_blank_values(run):
    assets = [
        None,
        *({"rank": text, "supply": text} for text in ["", " ", " 7 ", "NaN", "7.5"]),
    ]
    rows = run("cast_failure_profile", "*", raw_envelopes=[(1, assets, None)])
    assert rows[4:7] == [
        ("rank", 1, 2, 1, 2, "7.5"),
        ("supply", 1, 2, 3, 0, None),
        ("volumeUsd24Hr", 6, 0, 0, 0, None),
    ]


def test_feed_change_check_flags_deviations_over_five_points_within_time_tolerance(run):
    times = [at(23.5, seconds=-1), at(23.5), at(24.5), at(24.5), at(24.5, seconds=1)]
    ticks = [tick("a", time, 150.0, change_percent_24h=44.0) for time in times]
    ticks += [
        tick("a", at(24), 150.0, change_percent_24h=change)
        for change in (45.0, math.nan)
    ]
    columns = "event_time base_price_usd observed_change"
    rows = run("feed_change_check", columns, ticks=[*ticks, tick("a", at(), 100.0)])
    assert rows == [(time, 100, 50) for time in times[1:4]]


def test_star_view_keeps_version_closed_by_later_run(run):
    ticks = [tick("a", at(47.9), name="New"), tick("b", at(48)), tick("unlisted", at())]
    history = [asset_version("1", "a", symbol=None), asset_version("2", "b")]
    columns = (
        "asset_id symbol name is_current full_date month_name week_of_year is_weekend"
    )
    assert run("star_view", columns, ticks=ticks, asset_history=history) == [
        ("a", None, "Name", 0, date(2026, 1, 2), "January", "01", 0),
        ("b", "SYM", "Name", 1, date(2026, 1, 3), "January", "01", 1),
    ]


def test_version_is_current_iff_valid_to_is_null(run):
    history = [
        asset_version("1", "a"),
        asset_version("2", "a"),
        asset_version("3", None),
        asset_version("4", "b", end=at(1e6)),
    ]
    rows = run("asset_dimension", "asset_sk is_current", asset_history=history)
    assert rows == [("1", 1), ("2", 1), ("3", 1), ("4", 0)]


def test_point_in_time_join_selects_latest_matching_version(run):
    history = [
        asset_version("1", "a", at(1)),
        asset_version("2", "a", at(2), at(3)),
        asset_version("3", "a", at(2), at(3)),
    ]
    ticks = hourly_prices("a", [1.0] * 4)
    columns = "event_time asset_sk matching_versions"
    rows = run(
        "prices_with_version_at_time", columns, ticks=ticks, asset_history=history
    )
    assert [row[1:] for row in rows] == [(None, 0), ("1", 1), ("3", 3), ("1", 1)]


def test_daily_status_averages_only_rows_at_latest_timestamp(run):
    ticks = [
        *hourly_prices("a", SWING_PRICES[:4], 6),
        tick("b", at(18), 4.0),
        tick("c", at(18), None),
    ]
    ticks.append(tick("d", at(18, microseconds=-1), 999.0))
    columns = "date_key rows_averaged price_usd ma_24h_usd rsi_24h signal"
    assert run(
        "market_status_by_day",
        columns,
        ticks=ticks,
        asset_history=make_asset_versions(*"abcd"),
    )[:2] == [
        ("20260101", 3, 9, 8.875, approx(170 / 3), "NEUTRAL"),
        ("20260102", 0, None, None, None, "NO_DATA"),
    ]


def test_intraday_fact_includes_volume_change_hour_and_weekday(run):
    volumes = zip((65.9, 71.9, 77.9, 83.9, 89.9), (200.0, 250.0, 0.0, 5.0, None))
    ticks = [tick("a", at(hour), volume_usd_24h=volume) for hour, volume in volumes]
    columns = "event_time volume_pct_change hour_of_day day_of_week"
    rows = run(
        "intraday_fact", columns, ticks=ticks, asset_history=make_asset_versions("a")
    )
    expected = [
        (0, 17, "7"),
        (25, 23, "7"),
        (-100, 5, "1"),
        (0, 11, "1"),
        (None, 17, "1"),
    ]
    assert [row[1:] for row in rows] == expected


def test_restarted_run_reassigns_surrogate_keys_only_after_cutoff(run):
    ticks = [tick("a", at(hour)) for hour in (128, 129, 200)]
    new_ticks = [tick("a", at(300), 2.0, name="New"), tick("late", at(100), 3.0)]
    columns = (
        "asset_id valid_from valid_to intraday_rows latest_event_time latest_price_usd"
    )
    assert run("hourly_run_restart", columns, ticks=ticks, new_ticks=new_ticks) == [
        ("a", FIRST_RUN, SECOND_RUN, 1, None, None),
        ("a", SECOND_RUN, None, 3, at(300), 2),
        ("late", SECOND_RUN, None, 0, at(100), 3),
    ]


def test_drift_distinguishes_stale_missing_and_extra_rows(run):
    ticks = [tick("a", at(hour)) for hour in (0, 2, 60, 300)]
    new_ticks = [
        tick("a", at(1), 9.0),
        tick("A", at(60, milliseconds=1)),
        tick("a", at(301)),
    ]
    rows = run(
        "drift_after_refresh",
        "*",
        ticks=ticks,
        new_ticks=new_ticks,
        asset_history=make_asset_versions("a"),
    )
    assert rows == [
        ("20260101", 1, 1, 1, 0),
        ("20260103", 0, 0, 0, 1),
        ("20260113", 2, 0, 0, 0),
    ]


def test_lineage_traces_window_and_base_prices_to_first_delivery(run):
    ticks = [tick("a", at(hour)) for hour in (3.6, 4.4, 9.9, 10, 34)]
    ticks += [tick("a", at(34), snapshot_id=7, processed_at=at(34))]
    ticks += [tick("A", at(34), 0.5, snapshot_id=0, processed_at=at(33))]
    columns = "event_time role snapshot_id competing_ticks"
    assert run(
        "signal_lineage", columns, ticks=ticks, asset_history=make_asset_versions("a")
    ) == [
        (at(4.4), "base", 1, 1),
        (at(10), "window", 1, 1),
        (at(34), "newest", 7, 3),
    ]
