import math
import random
from datetime import timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from tests.builders import at, make_df, tick, make_ticks_df
from tests.comparison import assert_same_rows, approx_tuple, values
from tickloom import schemas
from tickloom.functions.times import DAY, HOUR, WEEK
from tickloom.models.indicators import (
    FACT_FEATURES,
    forward_label,
    rolling_stats,
    with_signals,
)
from tickloom.models.staging import price_series
from tickloom.operators.timeseries import with_features

PRICE_UNIT = Decimal("0.00000001")


def make_prices_df(spark, points):
    prices = (
        (time, None if price is None else Decimal(price)) for time, price in points
    )
    rows = [
        {"asset_id": "a", "event_time": time, "price_usd": price}
        for time, price in prices
    ]
    return make_df(spark, schemas.PRICES, rows)


def collect_features(spark, points, *columns, features=FACT_FEATURES):
    rows = values(
        with_features(make_prices_df(spark, points), features), "event_time", *columns
    )
    return [row[1] if len(columns) == 1 else row[1:] for row in rows]


def test_staging_keeps_latest_tick_per_second_ignoring_id_case(spark):
    ticks = [
        tick("Alpha", at(milliseconds=900), 1.0),
        tick("alpha", at(milliseconds=100), 2.0),
        tick("alpha", at(1), None),
        tick("ALPHA", at(1), -3.0),
        tick("ALPHA", at(2), 4.000000001),
        tick("alpha", at(2), 4.0),
        tick("alpha ", at(2), math.nan),
        tick("", at()),
        tick(None, at()),
        tick("alpha", None),
    ]
    assert values(
        price_series(make_ticks_df(spark, ticks)), "event_time", "asset_id", "price_usd"
    ) == [
        (at(milliseconds=900), "Alpha", 1),
        (at(1), "ALPHA", -3),
        (at(2), "alpha", 4),
        (at(2), "alpha ", None),
    ]


def test_features_match_hand_computed_values(spark):
    points = [
        (at(6 * n), price) for n, price in enumerate([100, 110, 105, 120, 90, 90])
    ]
    feature_cols = ["ma_24h_usd", "z_score_24h", "rsi_24h", "pct_change_since_last"]
    label_cols = [
        "target_price_next_6h",
        "target_price_next_24h",
        "target_direction_next_6h",
    ]
    expected = [
        (100, 0, 50, 0, 110, 90, 1),
        (105, 0.707107, 50, 10, 105, 90, 0),
        (105, 0, 66.666667, -4.545455, 120, None, 1),
        (108.75, 1.317465, 83.333333, 14.285714, 90, None, 0),
        (105, -1.341641, 41.666667, -25, 90, None, 0),
        (103, -0.997054, 41.666667, 0, None, None, None),
    ]
    assert collect_features(spark, points, *feature_cols, *label_cols) == [
        approx(r, abs=1e-6) for r in expected
    ]


def test_tolerance_window_bounds_are_inclusive_at_microsecond_precision(spark):
    times = [at(), at(5.5, microseconds=-1), at(5.5), at(6.5), at(6.5, microseconds=1)]
    points = zip(times, range(10, 15))
    actual = collect_features(
        spark, points, "last_price_usd_6h", "target_price_next_6h"
    )
    assert actual == [(None, 12), (None, None), (10, None), (10, None), (None, None)]


def test_null_price_in_tolerance_window_is_not_skipped(spark):
    points = [(at(0), 1), (at(0.25), None), (at(5.75), None), (at(6), 2)]
    actual = collect_features(
        spark, points, "last_price_usd_6h", "target_price_next_6h"
    )
    assert actual == [(None, None)] * 4


@pytest.mark.parametrize("step", [1, -1, 0])
def test_rsi_is_fifty_for_monotonic_prices(spark, step):
    points = [(at(hour), 100 + step * hour) for hour in range(40)]
    assert set(collect_features(spark, points, "rsi_24h")) == {50}


def test_spike_outside_window_does_not_affect_rolling_stats(spark):
    points = [
        (at(0), "9999999999.99999999"),
        *((at(hour), "0.1") for hour in range(1, 30)),
    ]
    actual = collect_features(
        spark, points, "ma_24h_usd", "stddev_24h_usd", "z_score_24h"
    )
    assert set(actual[25:]) == {(0.1, 0, 0)}


@pytest.mark.parametrize("span", [6 * HOUR, 30 * DAY])
@pytest.mark.parametrize(
    "level, swing",
    [(0, 3), (2**40, 2), (10**18 - 9, 4), (-(10**18) + 9, 4), (0, 10**18 - 1)],
)
def test_rolling_stats_match_exact_arithmetic_at_any_price_level(
    spark, span, level, swing
):
    rng = random.Random(level)
    points = [
        (
            at(hour),
            (
                None
                if rng.random() < 0.1
                else (level + rng.randint(-swing, swing)) * PRICE_UNIT
            ),
        )
        for hour in range(-30, 30)
    ]
    expected = []
    for time, price in points:
        window = [
            Fraction(p) for t, p in points if time - span <= t <= time and p is not None
        ]
        mean = sum(window) / len(window) if window else None
        variance = sum((p - mean) ** 2 for p in window) / max(len(window) - 1, 1)
        stddev = math.sqrt(variance) if window else None
        z_score = 0 if not stddev else None
        if stddev and price is not None:
            z_score = float(Fraction(price) - mean) / stddev
        expected.append(approx_tuple([mean and float(mean), stddev, z_score], 1e-13))
    feature = rolling_stats(span)
    _, *columns = feature.outputs
    assert collect_features(spark, points, *columns, features=[feature]) == expected


def test_rolling_stats_scale_to_weeks_of_per_second_prices_without_overflow(spark):
    prices_df = spark.range(16 * 86_400).selectExpr(
        "'a' AS asset_id",
        "timestamp_seconds(id) AS event_time",
        f"CAST(if(id % 2 = 0, 9999999999.99, -9999999999.99) AS {schemas.PRICE}) AS price_usd",
    )
    full_windows_df = with_features(prices_df, [rolling_stats(WEEK)]).filter(
        "price_count_168h = 604801"
    )
    summary_df = full_windows_df.selectExpr(
        "count(*)", "min(abs(z_score_168h))", "max(abs(z_score_168h))"
    )
    assert tuple(summary_df.first()) == approx((9 * 86_400, 1, 1), abs=1e-5)


half_hourly_prices = st.dictionaries(
    st.integers(-80, 80).map(lambda n: at(n / 2)),
    st.none() | st.integers(-2, 50),
    min_size=30,
)


@settings(max_examples=4, deadline=None, database=None)
@given(half_hourly_prices)
def test_features_are_independent_of_time_bucket_width(spark, prices):
    prices_df = make_prices_df(spark, prices.items())
    narrow_buckets_df = with_features(
        prices_df, FACT_FEATURES, width=timedelta(hours=5)
    )
    assert_same_rows(
        narrow_buckets_df,
        with_features(prices_df, FACT_FEATURES).drop("block"),
        tolerance=0,
    )


@settings(max_examples=4, deadline=None, database=None)
@given(half_hourly_prices)
def test_signals_have_no_lookahead_bias(spark, prices):
    earlier_prices = [(time, price) for time, price in prices.items() if time < at()]
    actual_df = with_signals(make_prices_df(spark, prices.items())).filter(
        "event_time < '2026-01-01'"
    )
    assert_same_rows(
        actual_df, with_signals(make_prices_df(spark, earlier_prices)), tolerance=0
    )


def test_forward_label_requires_strictly_future_window():
    with pytest.raises(ValueError, match="future"):
        forward_label(HOUR, tolerance=HOUR)
