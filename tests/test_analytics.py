import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pytest import approx

from tests.builders import at, make_df, tick, make_ticks_df
from tests.comparison import approx_tuple, collect_records, run_reference_sql, values
from tests.settings import sample_dir
from tickloom import schemas
from tickloom.analytics import backtest, market, queries
from tickloom.analytics.identity import resolve_identity_groups
from tickloom.analytics.smoothing import with_smoothed_rsi
from tickloom.functions.times import HOUR, time_bucket


def recursive_rsi(closes, periods):
    deltas = [float(curr - prev) for prev, curr in zip(closes, closes[1:])]
    rsi_values, avg_gain, avg_loss = [None], 0, 0
    for count, delta in enumerate(deltas, 1):
        decay = 1 if count <= periods else (periods - 1) / periods
        avg_gain = avg_gain * decay + max(delta, 0) / periods
        avg_loss = avg_loss * decay + max(-delta, 0) / periods
        rsi = 100 * avg_gain / (avg_gain + avg_loss) if avg_gain + avg_loss else 50
        rsi_values.append(rsi if count >= periods else None)
    return rsi_values


@pytest.mark.parametrize("periods, hours", [(14, 9000), (2, 1500)])
def test_smoothed_rsi_matches_recursive_formula_over_long_history(
    spark, periods, hours
):
    rng = random.Random(periods)
    flat_start = [Decimal(5)] * 20
    flat_end = [Decimal(7)] * (hours // 2)
    closes = (
        flat_start
        + [Decimal(rng.randint(1, 10**6)) / 100 for _ in range(hours)]
        + flat_end
    )
    schema = {
        "asset_id": "string",
        "hour_start": "timestamp",
        "close_usd": schemas.PRICE,
    }
    closes_df = make_df(
        spark, schema, [("a", at(2 * n), close) for n, close in enumerate(closes)]
    )
    actual = values(
        with_smoothed_rsi(closes_df, periods), "hour_start", f"rsi_{periods}"
    )
    assert tuple(rsi for _, rsi in actual) == approx_tuple(
        recursive_rsi(closes, periods), 1e-9
    )


def test_trade_opens_on_first_buy_and_closes_on_next_exit(spark):
    buy, neutral = "CONFIRMED_BUY", "NEUTRAL"
    steps = [("SELL", 9), (buy, 4), (neutral, 2), (buy, 3), ("SELL", 0), (neutral, 3)]
    steps += [("TAKE_PROFIT", 5), ("SELL", 1), (buy, 8), (neutral, 7), (neutral, 9)]
    schema = {"asset_id": "string", "event_time": "timestamp"}
    schema |= {"signal": "string", "price_usd": schemas.PRICE}
    signals_df = make_df(
        spark, schema, [("a", at(hour), *step) for hour, step in enumerate(steps)]
    )
    trades_df = backtest.simulate_trades(
        signals_df.withColumn("block", time_bucket("event_time", 2 * HOUR))
    )
    assert values(trades_df, *trades_df.columns[1:]) == [
        (at(1), 4, at(6), 5, "TAKE_PROFIT", 25, 2),
        (at(8), 8, None, None, None, None, 7),
    ]


def test_market_shares_sum_to_one_when_total_market_cap_overflows(spark):
    ticks = [
        tick(asset_id, at(), market_cap_usd=1.5e308) for asset_id in ("a", " A", "b")
    ]
    shares_df = market.compute_market_shares(make_ticks_df(spark, ticks))
    assert values(shares_df, "share", "cumulative_share") == [(0.5, 0.5), (0.5, 1)]


def test_top_movers_include_all_tied_assets(spark, any_scale):
    ticks = [
        tick(f"asset {n}", at(), change_percent_24h=float(n == 0)) for n in range(40)
    ]
    counts_df = (
        market.rank_top_movers(make_ticks_df(spark, ticks))
        .groupBy("side", "mover_rank")
        .count()
    )
    assert values(counts_df, *counts_df.columns) == [
        ("best", 1, 1),
        ("best", 2, 39),
        ("worst", 1, 39),
    ]


def test_groups_assets_by_normalized_id_and_shared_explorer(spark, any_scale):
    rows = [
        ("d", "x"),
        ("c", "x"),
        (" C", "y"),
        ("b", "y"),
        ("e", "Y"),
        ("f", ""),
        ("g", ""),
    ]
    rows += [("", "x"), (None, "x"), ("", "z"), ("h", "z"), ("h", None)]
    groups_df = resolve_identity_groups(
        make_df(spark, {"asset_id": "string", "explorer": "string"}, rows)
    )
    assert values(groups_df, "asset_id", "group_id", "group_size") == [
        *((asset_id, " C", 4) for asset_id in (" C", "b", "c", "d")),
        *((asset_id, asset_id, 1) for asset_id in "efgh"),
    ]


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request):
    if request.param == "awkward":
        return request.getfixturevalue("awkward_dir")
    return sample_dir("sf0.01")


def test_approx_quantile_rank_error_is_within_half_percent(spark, data_dir):
    values_by_group = defaultdict(list)
    for row in collect_records(run_reference_sql("indicator_values", data_dir)):
        if row["value"] is not None:
            for period in (row["date_key"], "all"):
                values_by_group[period, row["feature"]].append(row["value"])
    estimates = collect_records(queries.approx_indicator_quantiles(spark, data_dir))
    assert len(estimates) == 7 * len(values_by_group)
    for row in estimates:
        group_values, quantile = (
            values_by_group[row["period"], row["indicator"]],
            row["percentile"] / 100,
        )
        tolerance = 1e-9 * abs(row["estimate"])
        count_below = sum(value < row["estimate"] - tolerance for value in group_values)
        count_at_or_below = sum(
            value <= row["estimate"] + tolerance for value in group_values
        )
        assert row["value_count"] == len(group_values)
        assert count_below <= (quantile + 0.005) * len(group_values) + 1
        assert count_at_or_below >= (quantile - 0.005) * len(group_values) - 1


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_counts = collect_records(run_reference_sql("exact_active_assets", data_dir))
    exact_by_date = {row.pop("event_date"): row for row in exact_counts}
    estimates = collect_records(queries.approx_active_assets(spark, data_dir))
    assert len(estimates) == len(exact_by_date)
    for row in estimates:
        expected = exact_by_date[row.pop("event_date")]
        assert row["row_count"] == expected["row_count"]
        assert row == approx(expected, rel=0.05)
