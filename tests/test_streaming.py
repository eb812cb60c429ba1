import json
from pathlib import Path

import pytest

from tests.builders import (
    at,
    make_df,
    corrupt_parquet_files,
    response,
    tick,
    make_ticks_df,
)
from tests.comparison import assert_same_rows, values
from tickloom import schemas
from tickloom.ingest.silver import load_ticks
from tickloom.models.facts import build_intraday_features
from tickloom.plans.build import build_warehouse
from tickloom.sources.lakehouse import Lakehouse
from tickloom.sources.tables import Table
from tickloom.streaming import (
    alerts,
    changes,
    ingest,
    live_prices,
    marts,
    monitors,
    sessions,
)
from tickloom.streaming.replay import replay_batches, split_by_arrival


def run(lake, start_stream, *batches):
    batch_dfs = [make_ticks_df(lake.spark, rows) for rows in batches]
    for ticks in replay_batches(batch_dfs, f"{lake.root}/inbox"):
        query = start_stream(ticks, lake)
        query.awaitTermination()
    return query


def delete_last_commit(lake, stream_name):
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    commits_dir = Path(lake.progress_folder(stream_name), "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.glob("[0-9]*") if file.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def oscillating_ticks(asset_id, hours):
    return [
        tick(asset_id, at(hour), 50.0 + abs(hour % 48 - 24) + hour * 7 % 9)
        for hour in hours
    ]


def test_rows_with_same_arrival_time_stay_in_one_batch(spark):
    ticks = make_ticks_df(
        spark, [tick("a", None, processed_at=at(h)) for h in (5, 1, 1, 1, 1, 2, 3, 4)]
    )
    batches = split_by_arrival(ticks, "processed_at", 3)
    arrival_times = [values(batch, "processed_at") for batch in batches]
    assert arrival_times == [[at(1)] * 4, [at(2), at(3)], [at(4), at(5)]]


def test_snapshot_loads_to_silver_exactly_once_despite_redelivery_and_replay(
    spark, lake
):
    def make_batch(*snapshot_ids):
        body = json.dumps({"data": [{"id": "a"}] * 2, "timestamp": 1767225600})
        rows = [response(9, None), *(response(n, body) for n in snapshot_ids)]
        return make_df(spark, schemas.RESPONSES, rows)

    for responses in replay_batches(
        [make_batch(1, 2), make_batch(2, 3)], f"{lake.root}/inbox"
    ):
        ingest.start_landing(responses, lake).awaitTermination()
        ingest.start_silver_loading(lake).awaitTermination()
        delete_last_commit(lake, "landing")
        delete_last_commit(lake, "silver")
    assert values(lake.silver.read(), "snapshot_id") == [1, 1, 2, 2, 3, 3]


def test_deduplication_appends_first_on_time_tick_per_key_once(lake):
    start_stream = monitors.start_deduplication
    first_batch = [
        tick("a", at(0), 1.0),
        tick("future", at(5000), 2.0, processed_at=at(1)),
    ]
    run(
        lake,
        start_stream,
        first_batch,
        [tick("A", at(0, milliseconds=9), 9.0), tick("b", at(71), 3.0)],
    )
    delete_last_commit(lake, "unique_ticks")
    boundary_ticks = [
        tick("a", at(0), 9.0, processed_at=at(72)),
        tick("c", at(0), 4.0, processed_at=at(72)),
        tick("too late", at(0), 9.0, processed_at=at(72, microseconds=1)),
    ]
    run(lake, start_stream, boundary_ticks, [tick("d", at(4990), 5.0)])
    query = run(lake, start_stream, [tick("future", at(5000), 9.0)])
    assert values(monitors.unique_ticks_table(lake).read(), "price_usd") == [
        1,
        2,
        3,
        4,
        5,
    ]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_hourly_counts_are_idempotent_on_replay_and_include_late_ticks(lake):
    run(lake, monitors.start_hourly_quality, [tick("a", at(0.1))], [tick("a", at(0.2))])
    delete_last_commit(lake, "hourly_quality")
    late_batch = [tick("a", at(60)), tick("", at(0.3), None, processed_at=at(61))]
    run(lake, monitors.start_hourly_quality, late_batch, [])
    assert values(
        monitors.hourly_quality_table(lake).read(), *monitors.HOURLY_QUALITY
    ) == [
        (at(0), 3, 1, 0, 1, "fail"),
        (at(60), 1, 0, 0, 0, "pass"),
    ]


def test_late_tick_merges_two_sessions(lake):
    first_batch = [
        tick("a", at(0)),
        tick("A", at(48)),
        tick("a", at(72, microseconds=1)),
    ]
    run(
        lake,
        sessions.start_listing_sessions,
        first_batch,
        [tick("a", at(24), processed_at=at(80))],
    )
    stored = sessions.listing_sessions_table(lake).read()
    assert values(stored, "last_event_time", "tick_count") == [
        (at(48), 3),
        (at(72, microseconds=1), 1),
    ]


def test_session_is_evicted_from_state_once_no_on_time_tick_can_extend_it(spark, lake):
    table = sessions.listing_sessions_table(lake)

    def update_open_sessions(batch_id, *rows):
        sessions.update_listing_sessions(make_ticks_df(spark, rows), batch_id, lake)
        return values(table.read([(sessions.OPEN,)]), "asset_id", "tick_count")

    update_open_sessions(0, tick("a", at(0)), tick("b", at(0, microseconds=-1)))
    assert update_open_sessions(1, tick("c", at(96), processed_at=at(96))) == [
        ("a", 1),
        ("c", 1),
    ]
    closed_session_files = table.read([("1",)]).inputFiles()
    for _ in range(2):
        assert update_open_sessions(2, tick("a", at(24), processed_at=at(96))) == [
            ("a", 2),
            ("c", 1),
        ]
    assert update_open_sessions(3, tick("a", at(500))) == [("a", 1)]
    assert values(table.read(), "asset_id") == ["a", "a", "b", "c"]
    assert table.read([("1",)]).inputFiles() == closed_session_files


def test_late_tick_does_not_overwrite_newer_live_price(lake):
    run(
        lake,
        live_prices.start_live_prices,
        [tick("a", at(2), None)],
        [tick("a", at(1), 5.0)],
    )
    prices = live_prices.live_prices_table(lake).read()
    assert values(prices, "event_time", "price_usd") == [(at(2), None)]


def test_late_ticks_split_and_merge_versions(lake):
    def read_versions():
        return values(
            changes.changes_table(lake).read(), "valid_from", "valid_to", "name"
        )

    baseline = [tick("a", at(hour)) for hour in (0, 30, 90)]
    run(lake, changes.start_change_history, baseline, [tick("a", at(40), name="Other")])
    assert read_versions() == [
        (at(0), at(40), "Name"),
        (at(40), at(90), "Other"),
        (at(90), None, "Name"),
    ]
    delete_last_commit(lake, "asset_changes")
    run(
        lake, changes.start_change_history, [tick("a", at(40), processed_at=at(99))], []
    )
    assert read_versions() == [(at(0), None, "Name")]


def test_late_tick_scans_log_only_up_to_next_observation(spark, lake):
    def update_history(*rows):
        changes.update_change_history(make_ticks_df(spark, rows), lake)
        return changes.changes_table(lake).read()

    daily_ticks = [tick("a", at(24 * day)) for day in range(9)]
    files = update_history(
        *daily_ticks, tick("b", at(24 * 5)), tick("b", at(24 * 8))
    ).inputFiles()
    # The nine daily partitions start at epoch day 20454.
    corrupt_parquet_files(changes.observations_table(lake).path, "epoch_day=2045[678]")
    assert update_history(tick("a", at(1)), tick("a", at(200))).inputFiles() == files
    update_history(tick("a", at(2), name="Other"))
    versions = update_history(tick("b", at(121), name="Other")).filter("name = 'Other'")
    assert values(versions, "valid_from", "valid_to") == [
        (at(2), at(24)),
        (at(121), at(192)),
    ]


def test_alerts_are_emitted_exactly_once_with_bounded_state(spark, lake, monkeypatch):
    rows = oscillating_ticks("a", range(200))
    single_batch_lake = Lakehouse(spark, f"{lake.root}/at_once")
    alerts.emit_alerts(make_ticks_df(spark, rows), 0, single_batch_lake)

    alerts.emit_alerts(make_ticks_df(spark, rows[:100]), 0, lake)
    out_of_order_tick = tick("A", at(98.5), 9999.0, processed_at=at(101))
    second_batch = make_ticks_df(spark, [*rows[100:], out_of_order_tick])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "overwrite", lambda *_: 1 / 0)
        alerts.emit_alerts(second_batch, 1, lake)
    for _ in range(2):
        alerts.emit_alerts(second_batch, 1, lake)

    emitted = alerts.alerts_table(lake).read()
    assert set(values(emitted, "batch_id")) == {"0", "1"}
    assert_same_rows(
        emitted,
        alerts.alerts_table(single_batch_lake).read().drop("batch_id"),
        tolerance=0,
    )
    retained_times = values(alerts.recent_prices_table(lake).read(), "event_time")
    assert retained_times == [at(hour) for hour in range(169, 200)]


def test_marts_apply_late_ticks_and_are_idempotent_on_replay(spark, lake):
    first_batch = [
        *oscillating_ticks("a", range(60)),
        tick("b", at(3), 7.0),
        tick("b", at(59), 8.0),
    ]
    second_batch = [
        tick("a", at(10.5), 400.0, processed_at=at(59, minutes=1)),
        tick("a", at(59, seconds=1), name="Renamed", processed_at=at(59, minutes=1)),
        tick("B", at(59, milliseconds=1), 9.0, processed_at=at(59, minutes=1)),
    ]
    run(lake, marts.start_marts, first_batch, second_batch)
    rebuilt = build_intraday_features(
        make_ticks_df(spark, first_batch + second_batch), lake.history.read()
    )
    assert_same_rows(rebuilt, lake.intraday.read().drop("asset_sk"), tolerance=0)
    latest = values(lake.latest_prices.read(), "asset_id", "price_usd")
    assert latest == [("B", 9), ("a", 1), ("b", 7)]
    assert len(set(values(lake.history.read(), "asset_sk"))) == 4

    tables = [
        lake.silver,
        lake.history,
        lake.calendar,
        lake.intraday,
        lake.latest_prices,
    ]
    tables.append(lake.signals)
    before_replay = [table.read().toArrow() for table in tables]
    marts.update_marts(make_ticks_df(spark, second_batch), 1, lake)
    for table, expected in zip(tables, before_replay):
        assert_same_rows(table.read(), expected, tolerance=0)


def test_marts_resume_from_scheduled_build(spark, lake):
    load_ticks(
        lake.silver,
        make_ticks_df(spark, [tick("a", at(500), 2.0), tick("b", at(500))]),
        "first",
    )
    build_warehouse(lake.silver.read(), lake, at(501), stop_after="intraday")
    late_tick = tick("a", at(), name="Former name", processed_at=at(502))
    marts.update_marts(make_ticks_df(spark, [late_tick]), 0, lake)
    assert values(lake.latest_prices.read(), "asset_id", "price_usd") == [
        ("a", 2),
        ("b", 1),
    ]
    assert values(lake.history.read(), "name") == ["Name", "Name"]
    assert lake.intraday.read().count() == 3


def test_recent_and_month_old_ticks_affect_only_nearby_partitions(spark, lake):
    initial_ticks = oscillating_ticks("a", range(0, 24 * 30, 6))
    marts.update_marts(make_ticks_df(spark, initial_ticks), 0, lake)
    dimensions = [lake.history, lake.calendar]
    files = [table.read().inputFiles() for table in dimensions]
    corrupt_parquet_files(lake.silver.path, "*/*/day=1?")
    corrupt_parquet_files(lake.intraday.path, "date_key=2026011?")
    batch = [tick("a", at(715), 77.0), tick("a", at(50), 400.0, processed_at=at(716))]
    marts.update_marts(make_ticks_df(spark, batch), 1, lake)
    assert [table.read().inputFiles() for table in dimensions] == files
    assert values(lake.signals.read(), "price_usd") == [77]
    intact_filter = "date_key NOT LIKE '2026011%'"
    rebuilt = build_intraday_features(
        make_ticks_df(spark, initial_ticks + batch), lake.history.read()
    )
    assert_same_rows(
        lake.intraday.read().filter(intact_filter),
        rebuilt.filter(intact_filter),
        tolerance=0,
    )
