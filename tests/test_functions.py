import math
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import at, make_df
from tests.comparison import collect_records
from tickloom.functions import exact, keys, numbers, times
from tickloom.functions.signals import Thresholds, classify_signal


def evaluate(spark, schema, rows, column):
    return [
        row["it"]
        for row in collect_records(
            make_df(spark, schema, rows).select(column.alias("it"))
        )
    ]


def assert_maps(spark, data_type, column, cases):
    assert evaluate(spark, {"x": data_type}, zip(cases), column) == list(cases.values())


def test_epoch_is_parsed_as_seconds_up_to_ten_billion_then_milliseconds(spark):
    cases = {
        1767225600: at(),
        1767225600250: at(milliseconds=250),
        0: datetime(1970, 1, 1),
        10_000_000_000: datetime(2286, 11, 20, 17, 46, 40),
        10_000_000_001: datetime(1970, 4, 26, 17, 46, 40, 1000),
        253_402_300_799_999: datetime(9999, 12, 31, 23, 59, 59, 999_000),
        253_402_300_800_000: None,
        2**63 - 1: None,
        -1: None,
        None: None,
    }
    assert_maps(spark, "bigint", times.epoch_to_time("x"), cases)


def test_time_buckets_have_uniform_width_across_epoch(spark):
    epoch = datetime(1970, 1, 1)
    step = timedelta(microseconds=1)
    cases = {
        epoch - times.DAY - step: -2,
        epoch - step: -1,
        epoch: 0,
        epoch + times.DAY: 1,
    }
    assert_maps(spark, "timestamp", times.time_bucket("x", times.DAY), cases)


def test_naive_datetime_is_treated_as_utc():
    aware_time = datetime(2026, 1, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    assert (
        times.as_utc(at())
        == times.as_utc(aware_time)
        == at().replace(tzinfo=timezone.utc)
    )


def test_double_parsing_accepts_only_feed_number_format(spark):
    valid_cases = {"1e3": 1000.0, " -.5 ": -0.5, "+7.": 7.0, "-Infinity": -math.inf}
    invalid_cases = dict.fromkeys(
        ["n/a", "", " ", "1d", "0x1p3", "1,234.50 USD", "1\n", "٣", None]
    )
    assert_maps(
        spark,
        "string",
        numbers.parse_number("x", "double"),
        valid_cases | invalid_cases,
    )


def test_int_parsing_accepts_only_32_bit_integers(spark):
    cases = {
        " +7 ": 7,
        "007": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        "7.0": None,
    }
    assert_maps(spark, "string", numbers.parse_number("x", "int"), cases)


def test_prices_round_half_away_from_zero_to_eight_decimals(spark):
    cases = {
        4e-9: Decimal(0),
        5e-9: Decimal("0.00000001"),
        -1.000000005: Decimal("-1.00000001"),
        9999999999.5: Decimal("9999999999.5"),
        1e10: None,
        math.inf: None,
        math.nan: None,
    }
    assert_maps(spark, "double", numbers.to_price("x"), cases)


def test_price_key_ignores_case_and_fractional_seconds(spark):
    rows = [
        ("Alpha", at(milliseconds=100)),
        ("alpha", at(milliseconds=900)),
        ("alpha ", at()),
    ]
    schema = {"asset_id": "string", "event_time": "timestamp"}
    first, second, padded = evaluate(spark, schema, rows, keys.price_key())
    assert first == second == "6981BE64F94B321055A6ED7BA48D0C68" != padded


INDICATORS_SCHEMA = dict.fromkeys(
    ["rsi_24h", "z_score_24h", "price_usd", "ma_24h_usd"], "double"
)


def test_first_matching_signal_rule_takes_precedence(spark):
    cases = {
        (None, None, None, None): "NO_DATA",
        (70, 2, 12, 10): "TAKE_PROFIT",
        (30, -2, 8, 10): "STATISTICAL_FLOOR",
        (35, 1, 11, 10): "CONFIRMED_BUY",
        (20, 1, 11, 10): "CONFIRMED_BUY",
        (65, -1, 9, 10): "SELL",
        (80, -1, 9, 10): "SELL",
        (80, None, None, 10): "SELL",
        (70, 1.999999999, 11, 10): "OVERBOUGHT",
        (30, -1, 9, 10): "OVERSOLD",
        (35, 0, 10, 10): "NEUTRAL",
    }
    assert evaluate(spark, INDICATORS_SCHEMA, cases, classify_signal()) == list(
        cases.values()
    )


def test_signal_thresholds_are_configurable(spark):
    signal = classify_signal(limits=Thresholds(overbought_rsi=60, extreme_z=1))
    assert evaluate(spark, INDICATORS_SCHEMA, [(60, 1, 11, 10)], signal) == [
        "TAKE_PROFIT"
    ]


@pytest.mark.parametrize("bits, count", [(20, 3), (15, 4)])
@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(-(10**18), 10**18), st.integers(-9, 9)), min_size=20)
)
def test_multiprecision_squared_difference_is_exact_for_large_values(
    spark, bits, count, pairs
):
    a = exact.split("a", bits, count)
    b = exact.split("b", bits, count)
    aa, ab, bb = (
        exact.pack_digits(exact.multiply(*pair), bits)
        for pair in ((a, a), (a, b), (b, b))
    )
    squared_diff_sql = exact.to_double(
        [f"({x} - 2 * {y} + {z})" for x, y, z in zip(aa, ab, bb)], 2 * bits
    )
    df = make_df(
        spark, {"a": "bigint", "b": "bigint"}, [(n, n + delta) for n, delta in pairs]
    )
    assert [row[0] for row in df.selectExpr(squared_diff_sql).collect()] == [
        delta**2 for _, delta in pairs
    ]
