"""Tests for incremental builds: scan scope, backfills, crash recovery and clock skew."""

import random
from pathlib import Path

import pytest

from tests.builders import (
    at,
    make_df,
    hourly_prices,
    corrupt_parquet_files,
    tick,
    make_ticks_df,
)
from tests.comparison import assert_same_rows, values
from tickloom import schemas
from tickloom.ingest.silver import backfill_lake, load_ticks
from tickloom.models.facts import build_intraday_features, join_dimensions
from tickloom.models.indicators import LOOKBACK
from tickloom.models.scope import newest_prices, select_latest_lookback_ticks
from tickloom.models.staging import price_series
from tickloom.plans import summaries
from tickloom.plans.build import build_warehouse, quarantine_bad_ticks

START_EPOCH_SECONDS = 1767225600


def load_and_build(lake, rows, run_time, **options):
    load_ticks(
        lake.silver, make_ticks_df(lake.spark, rows), f"load of {hash(str(rows))}"
    )
    return build_warehouse(lake.silver.read(), lake, run_time, **options)


@pytest.fixture
def staged_counts(monkeypatch):
    """Record the number of ticks staged at each step of the latest-price lookup."""
    counts = []

    def price_series_spy(ticks):
        counts.append(ticks.count())
        return price_series(ticks)

    monkeypatch.setattr("tickloom.models.scope.price_series", price_series_spy)
    return counts


def test_latest_price_falls_back_when_deduplication_drops_newer_ticks(spark, any_scale):
    duplicates = [
        tick(asset_id, at(hour), 9.0)
        for asset_id in ("Ab", "AB")
        for hour in (1000, 1990, 2000)
    ]
    rows = [*hourly_prices("ab", [10.0] * 201, 10), *duplicates, tick("Ab", at(5), 2.0)]
    assert values(
        newest_prices(make_ticks_df(spark, rows)), "asset_id", "event_time", "price_usd"
    ) == [
        ("Ab", at(5), 2),
        ("ab", at(2000), 10),
    ]


def test_case_variant_lookup_stages_only_its_timestamps_and_only_if_requested(
    spark, staged_counts
):
    case_variants = [tick("Lead", at(1, minutes=10), 2.0), tick("Lead", at(499), 2.0)]
    ticks = make_ticks_df(spark, [*hourly_prices("lead", [3.0] * 500), *case_variants])
    assert values(newest_prices(ticks), "asset_id", "price_usd") == [
        ("Lead", 2),
        ("lead", 3),
    ]
    assert staged_counts == [2, 0, 1]

    staged_counts.clear()
    requested = make_df(
        spark, {"asset_id": "string"}, [("lead",), ("lead",), ("gone",), (None,)]
    )
    assert values(newest_prices(ticks, assets=requested), "asset_id", "price_usd") == [
        ("lead", 3)
    ]
    assert staged_counts == [2]


@pytest.mark.parametrize("last_hour", [None, 40])
def test_latest_price_lookup_matches_full_staging(spark, last_hour):
    rng = random.Random(5)
    asset_ids = [
        f"{prefix}{n}" for n in range(30) for prefix in ("ab", "Ab", "aB", "AB")
    ]
    rows = [
        (rng.choice(asset_ids), at(8 * rng.randrange(8)), rng.randint(1, 3))
        for _ in range(500)
    ]
    as_of = last_hour and at(last_hour)
    eligible = sorted(
        (time, price, asset_id)
        for asset_id, time, price in rows
        if time <= (as_of or time)
    )
    deduplicated = {
        (asset_id.lower(), time): (asset_id, time, price)
        for time, price, asset_id in eligible
    }
    expected = {row[0]: row for row in sorted(deduplicated.values())}
    ticks = make_ticks_df(
        spark, [tick(asset_id, time, float(price)) for asset_id, time, price in rows]
    )
    actual = values(newest_prices(ticks, as_of), "asset_id", "event_time", "price_usd")
    assert actual == list(expected.values())


def test_stale_case_variant_adds_only_its_own_lookback(spark):
    case_variants = [tick("Lead", at(hour, minutes=10)) for hour in (1, 300)]
    ticks = make_ticks_df(spark, [*hourly_prices("lead", [1.0] * 500), *case_variants])
    lookback_ticks = select_latest_lookback_ticks(
        ticks, ticks.select("asset_id"), LOOKBACK
    ).filter("asset_id = 'lead'")
    assert values(lookback_ticks, "event_time") == [
        at(hour) for hour in (*range(270, 301), *range(469, 500))
    ]


def test_incremental_build_skips_unchanged_partitions_and_includes_late_ticks(
    spark, lake
):
    initial_ticks = [
        *hourly_prices("a", [1.0] * 30, 24),
        tick("gone", at(300), None),
        tick("old", at(0)),
    ]
    load_and_build(lake, initial_ticks, at(700))
    corrupt_parquet_files(lake.silver.path, "*/*/day=1?")
    corrupt_parquet_files(lake.intraday.path, "date_key=2026011?")
    late_ticks = [
        tick("a", at(701), 2.0),
        tick("old", at(30), 3.0, name="New"),
        tick("a", at(-24), None),
    ]
    published = load_and_build(lake, late_ticks, at(702))
    latest = values(published["latest_prices"], "asset_id", "price_usd")
    assert latest == [("a", 2), ("gone", None), ("old", 3)]
    assert values(published["signals"], "asset_id", "name")[-1] == ("old", "New")
    assert values(published["calendar"], "date_key")[0] == "20251231"
    checks = published["check_results"].filter("table_name = 'ticks'")
    assert values(checks, "rows_checked", "failures") == [(35, 0), (35, 0), (35, 2)]


def test_summary_reflects_quarantine_and_recovers_from_truncated_manifest(spark, lake):
    load_ticks(
        lake.silver, make_ticks_df(spark, hourly_prices("a", [1.0, None], 24)), "first"
    )
    summary = summaries.price_summary(lake)
    silver = lake.silver.read()

    def refresh_prices(ticks):
        return values(
            summary.update(summaries.DailyRows.of_ticks(ticks, lake)), "price_usd"
        )

    assert (
        refresh_prices(silver),
        refresh_prices(quarantine_bad_ticks(silver, lake)),
    ) == ([None], [1])
    assert refresh_prices(silver.filter("price_usd > 5")) == []
    manifest = Path(f"{summary.table.path}.json")
    manifest.with_name(f".{manifest.name}.crc").unlink()
    manifest.write_text(manifest.read_text()[:20])
    assert refresh_prices(silver) == [None]


def test_backfill_of_any_age_updates_both_fact_tables(spark, lake):
    replaced = [
        tick("a", at(25), 500.0, snapshot_id=2),
        tick("b", at(100), 7.0, snapshot_id=3),
    ]
    baseline = hourly_prices("a", [1.0 + n % 5 for n in range(80)], 6)
    load_and_build(lake, [*baseline, tick("b", at(3), 4.0), *replaced], at(500))
    archive = [
        (2, [{"id": "a", "priceUsd": "9"}], START_EPOCH_SECONDS + 3600 * 49),
        (3, [], START_EPOCH_SECONDS),
    ]
    backfill_lake(lake, make_df(spark, schemas.ENVELOPES, archive), at(501))
    published = build_warehouse(lake.silver.read(), lake, at(502))
    rebuilt = build_intraday_features(lake.silver.read(), published["assets"])
    assert_same_rows(published["intraday"], rebuilt, tolerance=0)
    for table in ("latest_prices", "signals"):
        assert values(published[table], "asset_id", "price_usd") == [("a", 5), ("b", 4)]
    assert lake.pending_repairs.read().isEmpty()


def test_restart_after_rename_avoids_duplicate_facts_and_rejects_earlier_run_time(
    spark, lake
):
    load_and_build(lake, hourly_prices("a", [1.0] * 3), at(5), stop_after="assets")
    published = load_and_build(lake, [tick("a", at(3), name="Renamed")], at(5))
    assert values(published["assets"], "name", "valid_from", "valid_to") == [
        ("Renamed", at(5), None)
    ]
    star_view = join_dimensions(
        published["intraday"], published["assets"], published["calendar"]
    )
    assert star_view.count() == published["intraday"].count() == 4

    with pytest.raises(Exception, match="precedes the open version of a"):
        load_and_build(lake, [tick("a", at(4), name="Again")], at(4.5))
    assert values(lake.history.read(), "name", "valid_to") == [("Renamed", None)]


def test_observation_summary_reads_only_new_files_in_partition(spark, lake):
    def refresh_names():
        source = summaries.DailyRows.of_ticks(lake.silver.read(), lake)
        return values(
            summaries.observation_summary(lake).update(source), "asset_id", "name"
        )

    load_ticks(
        lake.silver, make_ticks_df(spark, [tick("a", at(5)), tick("b", at(5))]), "first"
    )
    assert refresh_names() == [("a", "Name"), ("b", "Name")]
    (processed_file,) = Path(lake.silver.path).rglob("*.parquet")
    late_ticks = [
        tick("a", at(4), name="Old"),
        tick("b", at(6), name="New"),
        tick("c", at(30)),
    ]
    load_ticks(lake.silver, make_ticks_df(spark, late_ticks), "second")
    # Deliberately corrupt the processed file so that reading it again would fail.
    processed_file.write_bytes(b"not parquet")
    assert refresh_names() == [("a", "Name"), ("b", "New"), ("c", "Name")]
