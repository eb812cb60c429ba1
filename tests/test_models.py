import hashlib
from datetime import date

import pytest

from tests.builders import (
    at,
    make_df,
    make_history_df,
    tick,
    make_ticks_df,
    asset_version,
)
from tests.comparison import assert_same_rows, collect_records, values
from tickloom import schemas
from tickloom.models import facts, history, status
from tickloom.models.calendar import build_calendar_from_ticks
from tickloom.models.staging import price_series
from tickloom.sources.scratch import materialize


def run_scd2_merge(history_df, ticks_df, run_time):
    return materialize(
        history.scd2_apply(history_df, history.get_latest_metadata(ticks_df), run_time)
    )


def test_scd2_versions_changed_assets_and_keeps_missing_assets_open(spark):
    history_df = make_history_df(
        spark, [asset_version(f"old {a}", a, explorer="") for a in "abcd"]
    )
    incoming_ticks = [
        tick("a", at(1), name="Renamed"),
        tick("b", at(1), explorer="https://example.org"),
        tick("c", at(1)),
        tick("e", at(1)),
    ]
    updated_df = run_scd2_merge(history_df, make_ticks_df(spark, incoming_ticks), at(2))
    assert values(updated_df, "asset_id", "valid_from", "valid_to") == [
        ("a", at(), at(2)),
        ("a", at(2), None),
        ("b", at(), at(2)),
        ("b", at(2), None),
        ("c", at(), None),
        ("d", at(), None),
        ("e", at(2), None),
    ]
    assert hashlib.md5(b"e|20260101020000").hexdigest().upper() in values(
        updated_df, "asset_sk"
    )
    assert_same_rows(
        run_scd2_merge(updated_df, make_ticks_df(spark, incoming_ticks), at(2)),
        updated_df,
    )


def test_scd2_closes_only_the_outdated_of_two_open_versions(spark):
    history_df = make_history_df(
        spark, [asset_version("1", "a"), asset_version("2", "a", name="Outdated")]
    )
    updated_df = run_scd2_merge(
        history_df, make_ticks_df(spark, [tick("a", at(1))]), at(2)
    )
    assert values(updated_df, "asset_sk", "valid_to") == [("1", None), ("2", at(2))]


def test_history_replay_matches_sequential_scd2_merges(spark):
    ticks_df = make_ticks_df(
        spark,
        [
            tick("a", at(0)),
            tick("a", at(1.2), name="Undone before the next run"),
            tick("a", at(1.5)),
            tick("a", at(2.5), name="Renamed"),
            tick("a", at(2.2), name="Late", processed_at=at(3.5)),
            tick("b", at(1), processed_at=at(2)),
            tick("b", at(3.5), symbol=""),
            tick("after the last run", at(9)),
        ],
    )
    expected_df = make_history_df(spark, [])
    for hour in (1, 2, 3, 4):
        expected_df = run_scd2_merge(
            expected_df, ticks_df.filter(f"processed_at <= '{at(hour)}'"), at(hour)
        )
    runs_df = make_df(spark, schemas.BUILD_RUNS, enumerate(map(at, [3, 1, 2, 2, 4])))
    assert expected_df.count() == 4
    assert_same_rows(history.replay_history(ticks_df, runs_df), expected_df)


def test_facts_join_to_one_current_version_or_are_dropped(spark):
    versions = [
        asset_version("3", "a", at(0)),
        asset_version("1", "a", at(1)),
        asset_version("2", "a", at(1)),
        asset_version("4", "closed", at(0), at(1)),
    ]
    ticks = [
        tick("a", at(1)),
        tick("a", at(2), None),
        tick("A", at(3)),
        tick("closed", at()),
    ]
    prices_df = price_series(make_ticks_df(spark, ticks))
    latest_df = facts.latest_prices(prices_df, make_history_df(spark, versions), at(9))
    assert values(latest_df, *schemas.LATEST_PRICES) == [
        ("2", "a", "20260101", None, at(2), at(9))
    ]


def test_calendar_extends_one_year_past_latest_price(spark):
    ticks_df = make_ticks_df(
        spark, [tick("a", at()), tick("a", at(25)), tick("", at(-99))]
    )
    days = {
        day["full_date"]: day
        for day in collect_records(build_calendar_from_ticks(ticks_df))
    }
    assert (len(days), min(days), max(days)) == (
        367,
        date(2026, 1, 1),
        date(2027, 1, 2),
    )
    expected_row = ["20270101", date(2027, 1, 1), 2027, 1, "January", "1", "53", 0]
    assert list(days[date(2027, 1, 1)].values()) == expected_row
    assert build_calendar_from_ticks(make_ticks_df(spark, [])).isEmpty()


@pytest.mark.parametrize("as_of", [None, at(200), at(300, milliseconds=100)])
def test_latest_features_match_full_build_when_last_second_is_deduplicated(
    spark, as_of
):
    rows = [
        tick(a, at(hour), 5.0 + hour * hour % 7)
        for a in ("a", "b")
        for hour in range(60)
    ]
    rows += [tick("a", at(300)), tick("A", at(300, milliseconds=50))]
    rows += [tick("b", at(300)), tick("b", at(300, milliseconds=200))]
    ticks_df = make_ticks_df(spark, rows)
    history_df = make_history_df(
        spark, [asset_version("1", "a"), asset_version("2", "b")]
    )
    expected_df = status.newest_per_version(
        facts.build_intraday_features(ticks_df, history_df), as_of
    )
    assert expected_df.count() == 2
    assert_same_rows(
        facts.compute_latest_features(ticks_df, history_df, as_of),
        expected_df,
        tolerance=0,
    )


def test_group_status_averages_all_rows_at_latest_event_time(spark):
    schema = {"g": "string", "event_time": "timestamp"} | dict.fromkeys(
        status.INDICATORS, "double"
    )
    rows = [
        ("x", at(1), 12, 10, 3, 90),
        ("x", at(1), None, 10, 1, 50),
        ("x", at(0), 1, 9, -9, 1),
    ]
    groups_df = make_df(spark, {"g": "string"}, zip("xy"))
    status_df = status.compute_group_status(make_df(spark, schema, rows), groups_df)
    assert values(status_df, *status_df.columns) == [
        ("x", 2, at(1), 12, 10, 2, 70, "TAKE_PROFIT"),
        ("y", 0, None, None, None, None, None, "NO_DATA"),
    ]
