"""Boundary tests for signal thresholds, with expected results computed from exact fractions."""

import random
from decimal import Decimal
from fractions import Fraction
from statistics import mean, variance

from tests.builders import (
    at,
    make_history_df,
    hourly_prices,
    make_ticks_df,
    asset_version,
)
from tests.comparison import values
from tickloom.analytics.backtest import sweep_thresholds
from tickloom.functions.signals import Thresholds
from tickloom.models import status
from tickloom.models.calendar import build_calendar_from_ticks
from tickloom.models.facts import build_intraday_features
from tickloom.models.indicators import SHORT_HORIZON, forward_label, with_signals
from tickloom.models.staging import price_series

PRICE_UNIT = Decimal("0.00000001")
# The last value is exactly two sample standard deviations above the series mean.
PRICE_PATTERN = [1, 2, 4, 9, 3, 4, 4, 6, 12]


def reaches_z_threshold(prices):
    exact_prices = [Fraction(price) for price in prices]
    return (exact_prices[-1] - mean(exact_prices)) ** 2 >= 4 * variance(exact_prices)


def test_z_score_signal_fires_at_threshold_but_not_just_below(spark):
    rng, series = random.Random(5), {}
    for scale in [
        Decimal(20_000),
        *(rng.randrange(1, 10**13) * PRICE_UNIT for _ in range(60)),
    ]:
        for sign, base in [(1, 0), (-1, 13)]:
            for offset in (-PRICE_UNIT, 0, PRICE_UNIT):
                *earlier, last = (
                    (base + sign * step) * scale for step in PRICE_PATTERN
                )
                series[f"{sign} {scale} {offset}"] = [*earlier, last + offset]
    rows = [
        row
        for asset_id, prices in series.items()
        for row in hourly_prices(asset_id, [*map(float, prices), None, 1.0], 3)
    ]
    signals = with_signals(
        price_series(make_ticks_df(spark, rows)), [forward_label(SHORT_HORIZON)]
    )
    last = signals.filter("event_time = '2026-01-02'")
    signal_names = {
        "1": ("OVERBOUGHT", "TAKE_PROFIT"),
        "-1": ("OVERSOLD", "STATISTICAL_FLOOR"),
    }
    assert dict(values(last, "asset_id", "signal")) == {
        asset_id: signal_names[asset_id.split()[0]][reaches_z_threshold(prices)]
        for asset_id, prices in series.items()
    }
    sweep_results = sweep_thresholds(last, (("peak", 70, 2.0), ("floor", 30, -2.0)))
    assert values(sweep_results, "fired_rows") == [2 * 61, 2 * 61]


def test_symbol_has_no_trend_when_mean_price_equals_mean_moving_average(spark):
    rng = random.Random(6)
    rows = []
    versions = []
    expected = {}
    for scale in [
        Decimal("0.1"),
        *(rng.randrange(10**4, 10**11) * PRICE_UNIT for _ in range(40)),
    ]:
        for offset in (-PRICE_UNIT, 0, PRICE_UNIT):
            symbol = f"{scale} {offset}"
            series_pair = [
                [step * scale for step in steps]
                for steps in ([8, 11, 20, 8], [8, 21, 25, 23])
            ]
            series_pair[1][-1] += offset
            for index, prices in enumerate(series_pair):
                rows += hourly_prices(f"{symbol} {index}", map(float, prices), 6)
                versions.append(
                    asset_version(
                        f"{symbol} {index}", f"{symbol} {index}", symbol=symbol
                    )
                )
            trend = sum(
                Fraction(prices[-1]) - mean(map(Fraction, prices))
                for prices in series_pair
            )
            expected[symbol] = "SELL" if trend < 0 else "NEUTRAL"
    history = make_history_df(spark, versions)
    symbol_status = status.status_by_symbol(
        build_intraday_features(make_ticks_df(spark, rows), history), history
    )
    assert dict(values(symbol_status, "symbol", "signal")) == expected


def test_status_functions_accept_custom_thresholds_and_as_of_time(spark):
    ticks = make_ticks_df(spark, hourly_prices("a", [1.0, 2.0]))
    history = make_history_df(spark, [asset_version("1", "a")])
    facts = build_intraday_features(ticks, history)
    thresholds = Thresholds(overbought_rsi=50)
    for status_fn, dimension in [
        (status.status_by_asset, history),
        (status.status_by_symbol, history),
        (status.status_by_day, build_calendar_from_ticks(ticks, horizon_days=0)),
    ]:
        result = status_fn(facts, dimension, at(0), thresholds)
        assert values(result, "price_usd", "signal") == [(1, "OVERBOUGHT")]
