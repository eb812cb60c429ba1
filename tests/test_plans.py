import json
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from tests.builders import (
    at,
    make_df,
    make_history_df,
    response,
    tick,
    make_ticks_df,
    asset_version,
)
from tests.comparison import assert_same_rows, values
from tickloom import schemas
from tickloom.ingest.silver import load_ticks
from tickloom.models.facts import build_intraday_features
from tickloom.models.staging import build_staged_prices
from tickloom.plans import build, incremental, publishing
from tickloom.plans.merging import merge_and_report, merge_into
from tickloom.sources.inputs import read_input
from tickloom.sources.lakehouse import Lakehouse

SCHEMA = {"key": "int", "value": "int", "day": "string"}


def hourly_ticks(asset_id, hours):
    return [tick(asset_id, at(hour), 50.0 + hour * hour % 23) for hour in hours]


@pytest.fixture
def history(spark):
    return make_history_df(spark, [asset_version("1", "a"), asset_version("2", "b")])


def test_merge_rewrites_only_affected_partitions(spark, lake):
    table = lake.table("table", SCHEMA, "day")
    table.overwrite(make_df(spark, SCHEMA, [(1, 1, "x"), (2, 2, "y"), (3, 3, "y")]))
    untouched_files = table.read([("x",)]).inputFiles()
    report_df = merge_and_report(
        table, make_df(spark, SCHEMA, [(3, None, "y"), (4, 4, "z")]), "key"
    )
    assert values(report_df, "key", "value", "action") == [
        (1, 1, "kept"),
        (2, 2, "kept"),
        (3, None, "replaced"),
        (4, 4, "inserted"),
    ]
    assert table.read([("x",)]).inputFiles() == untouched_files


def test_merge_without_updates_keeps_all_rows_and_skips_join(spark, lake, capsys):
    table = lake.table("table", SCHEMA, "day")
    table.overwrite(make_df(spark, SCHEMA, [(1, 1, "x"), (2, 2, "y")]))
    report_df = merge_and_report(table, make_df(spark, SCHEMA, []), "key")
    report_df.explain()
    assert "Join" not in capsys.readouterr().out
    assert values(report_df, "key", "value", "action") == [
        (1, 1, "kept"),
        (2, 2, "kept"),
    ]


def test_merge_applies_schema_evolution_to_all_partitions(spark, lake):
    old_table = lake.table("table", {**SCHEMA, "dropped": "int"}, "day")
    old_table.overwrite(
        make_df(spark, old_table.layout, [(1, 1, "x", 0), (2, 2, "y", 0)])
    )
    table = replace(old_table, layout={**SCHEMA, "value": "string", "added": "int"})
    merge_into(table, make_df(spark, table.layout, [(2, "two", "y", 5)]), "key")
    assert table.stored_layout() == table.layout
    assert values(table.read(), *table.layout) == [
        (1, "1", "x", None),
        (2, "two", "y", 5),
    ]


def test_incremental_refreshes_match_full_build_exactly(spark, lake, history):
    for end_hour in (120, 121, 200, 200):
        ticks_df = make_ticks_df(spark, hourly_ticks("a", range(end_hour)))
        incremental.refresh_intraday(lake.intraday, ticks_df, history)
    assert_same_rows(
        lake.intraday.read(), build_intraday_features(ticks_df, history), tolerance=0
    )


def test_refresh_skips_rows_at_or_before_cutoff(spark, lake, history):
    existing_ticks = hourly_ticks("a", [100])
    lake.intraday.overwrite(
        build_intraday_features(make_ticks_df(spark, existing_ticks), history)
    )
    late_ticks = [tick("a", at(28)), tick("b", at(28, microseconds=1))]
    incremental.refresh_intraday(
        lake.intraday, make_ticks_df(spark, existing_ticks + late_ticks), history
    )
    assert values(lake.intraday.read(), "event_time") == [
        at(28, microseconds=1),
        at(100),
    ]


def test_incremental_repairs_match_full_build_exactly(spark, lake, history):
    all_ticks = (
        hourly_ticks("a", range(0, 260, 2))
        + hourly_ticks("b", range(0, 260, 3))
        + [tick("a", at(-200))]
    )
    lake.intraday.overwrite(
        build_intraday_features(make_ticks_df(spark, all_ticks), history)
    )
    untouched_files = lake.intraday.read([("20260110",)]).inputFiles()
    corrections = [
        tick("a", at(61), 500.0),
        tick("b", at(90), 900.0),
        tick(None, at(240)),
    ]
    partition_emptying_ticks = [tick("A", at(-200, milliseconds=5))]
    for late_ticks in (corrections, partition_emptying_ticks + corrections):
        all_ticks += late_ticks
        ticks_df = make_ticks_df(spark, all_ticks)
        incremental.repair_intraday(
            lake.intraday, ticks_df, make_ticks_df(spark, late_ticks), history
        )
    assert_same_rows(
        lake.intraday.read(), build_intraday_features(ticks_df, history), tolerance=0
    )
    assert lake.intraday.read([("20260110",)]).inputFiles() == untouched_files


ticks_strategy = st.lists(
    st.builds(
        tick,
        st.sampled_from(["a", "a", "a", "A", "b"]),
        st.integers(-120, 120).map(lambda n: at(n / 2)),
        st.none() | st.integers(0, 30).map(float),
    ),
    min_size=60,
)


@settings(max_examples=3, deadline=None, database=None, phases=[Phase.generate])
@given(ticks_strategy, st.integers(1, 3))
def test_repair_matches_full_build_for_arbitrary_late_ticks(
    spark, tmp_path_factory, rows, late_count
):
    table = Lakehouse(spark, str(tmp_path_factory.mktemp("lake"))).intraday
    ticks_df = make_ticks_df(spark, rows)
    history_df = make_history_df(spark, [asset_version("1", "a")])
    table.overwrite(
        build_intraday_features(
            make_ticks_df(spark, reversed(rows[late_count:])), history_df
        )
    )
    incremental.repair_intraday(
        table, ticks_df, make_ticks_df(spark, rows[:late_count]), history_df
    )
    assert_same_rows(
        table.read(), build_intraday_features(ticks_df, history_df), tolerance=0
    )


def test_repair_handles_extreme_feed_timestamps(spark, lake, history, at_scale):
    existing_ticks = hourly_ticks("a", range(30))
    lake.intraday.overwrite(
        build_intraday_features(make_ticks_df(spark, existing_ticks), history)
    )
    times = [datetime(1970, 1, 1), at(9.5), datetime(9999, 12, 31, 23, 58)]
    incoming_ticks = [tick("a", time) for time in times]
    ticks_df = make_ticks_df(spark, existing_ticks + incoming_ticks)
    incremental.repair_intraday(
        lake.intraday, ticks_df, make_ticks_df(spark, incoming_ticks), history
    )
    assert_same_rows(
        lake.intraday.read(), build_intraday_features(ticks_df, history), tolerance=0
    )


def test_build_with_stop_after_skips_downstream_tables(spark, lake):
    ticks_df = make_ticks_df(spark, hourly_ticks("a", range(3)))
    published = build.build_warehouse(ticks_df, lake, at(5), stop_after="assets")
    assert list(published) == ["prices", "assets"]
    assert [table_dir.name for table_dir in Path(lake.root, "gold").iterdir()] == [
        "asset_history"
    ]
    assert values(spark.table("gold_assets"), "asset_id", "valid_from") == [
        ("a", at(5))
    ]
    with pytest.raises(ValueError, match="Unknown step"):
        build.build_warehouse(ticks_df, lake, at(5), stop_after="facts")


def test_failed_source_check_blocks_all_writes(spark, lake):
    invalid_ticks = [
        tick("a", at(), None),
        tick("a", at(), symbol=""),
        tick(None, at()),
    ]
    ticks_df = make_ticks_df(spark, [*invalid_ticks, tick(" ", at(), float("nan"))])
    report_df = build.build_if_source_passes(ticks_df, lake, at(5))
    assert values(report_df, "status", "row_count") == [
        ("failed", 3),
        *[("skipped", None)] * 6,
    ]
    assert not Path(lake.root).exists()
    assert values(build.quarantine_bad_ticks(ticks_df, lake), "asset_id") == [" "]
    assert_same_rows(lake.quarantine.read(), make_ticks_df(spark, invalid_ticks))


def test_registered_lakehouse_returns_same_rows_in_another_session(
    spark, lake, awkward_dir
):
    ticks_df = read_input(spark, awkward_dir, "ticks")
    load_ticks(lake.silver, ticks_df, "first")
    published = build.build_warehouse(ticks_df, lake, at(999))
    publishing.register(lake, "test_silver", "test_gold")
    new_ticks_df = make_ticks_df(spark, [tick("a", at(1000))])
    load_ticks(lake.silver, new_ticks_df, "second")
    publishing.register(lake, "test_silver", "test_gold")

    reader_session = spark.newSession()
    reader_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    published["prices"] = build_staged_prices(ticks_df.union(new_ticks_df))
    for name, expected_df in published.items():
        schema = "test_silver" if name == "prices" else "test_gold"
        assert_same_rows(
            reader_session.table(f"{schema}.{name}"), expected_df, tolerance=0
        )


def test_end_to_end_run_is_idempotent_and_logs_failed_checks(spark, lake, caplog):
    def make_body(hour):
        assets = [
            {"id": "a", "symbol": "A", "priceUsd": hour % 5},
            {"id": "b", "symbol": "B"},
        ]
        return json.dumps({"data": assets, "timestamp": 1767225600 + 3600 * hour})

    responses_df = make_df(
        spark,
        schemas.RESPONSES,
        [response(hour, make_body(hour)) for hour in range(30)],
    )
    tables = [
        lake.silver,
        lake.history,
        lake.calendar,
        lake.latest_prices,
        lake.intraday,
    ]
    signals = build.run_from_feed(responses_df, lake, at(31)).toArrow()
    first_run_contents = [table.read().toArrow() for table in tables]
    assert "not_null on ticks.price_usd failed for 30 rows" in caplog.text

    assert_same_rows(
        build.run_from_feed(responses_df, lake, at(31)), signals, tolerance=0
    )
    for table, expected in zip(tables, first_run_contents):
        assert_same_rows(table.read(), expected, tolerance=0)
    assert lake.raw.read().count() == 30
