import json
import math

import pytest

from tests.builders import (
    at,
    make_df,
    make_history_df,
    response,
    tick,
    make_ticks_df,
    asset_version,
)
from tests.comparison import values
from tickloom import schemas
from tickloom.quality import checks, feed, freshness, reconciliation
from tickloom.quality.history_audit import audit_history


def test_table_checks_count_missing_values_and_orphan_keys(spark):
    schema = {"key": "string", "x": "double"}
    df = make_df(
        spark, schema, [("a", math.nan), ("A", None), ("", 1), (" ", 1), (None, 1)]
    )
    parent = make_df(spark, {"key": "string"}, zip(["a", "a", " ", None]))
    results = checks.run_table_checks(df, "rows", ["key", "x"], {"key": parent})
    assert values(results, "column_name", "check_name", "rows_checked", "failures") == [
        ("key", "not_null", 5, 2),
        ("key", "relationships", 5, 2),
        ("x", "not_null", 5, 1),
    ]


@pytest.mark.parametrize(
    "now, status",
    [
        (at(24), "pass"),
        (at(24, microseconds=1), "warn"),
        (at(48), "warn"),
        (at(49), "error"),
    ],
)
def test_freshness_thresholds_are_exclusive(spark, now, status):
    ticks = make_ticks_df(spark, [tick("a", None, processed_at=at())])
    assert values(freshness.freshness(ticks, now), "status") == [status]


def test_freshness_ignores_ticks_loaded_after_run_time(spark):
    ticks = make_ticks_df(
        spark, [tick("a", None, processed_at=at(hour)) for hour in (1, 2, 2, 99)]
    )
    runs = make_df(spark, schemas.BUILD_RUNS, enumerate(map(at, [0, 2, 2, 30, 60])))
    assert values(
        freshness.freshness_at_runs(ticks, runs), "run_id", "age_hours", "status"
    ) == [
        (0, None, "error"),
        (1, 0, "pass"),
        (2, 0, "pass"),
        (3, 28, "warn"),
        (4, 58, "error"),
    ]


def test_recoverable_ticks_count_distinct_archived_timestamps_strictly_inside_gap(
    spark,
):
    prices = make_ticks_df(spark, [tick("a", at(hour)) for hour in (0, 1.5, 4, 1000)])
    archived = make_ticks_df(
        spark, [tick("A", at(3)), *(tick("a", at(h)) for h in (1, 1.5, 2, 2, 4))]
    )
    gaps = reconciliation.with_recoverable_ticks(
        reconciliation.find_series_gaps(prices), archived
    )
    assert values(gaps, "gap_start", "missed_polls", "recoverable_ticks") == [
        (at(1.5), 2, 1),
        (at(4), 995, 0),
    ]


def test_history_audit_reports_every_issue(spark, any_scale):
    history = [
        asset_version("1", "a", at(0), at(1), name="sound"),
        asset_version("2", "a", at(1), None),
        asset_version("3", "a", at(2), at(4)),
        asset_version("4", "a", at(3), at(2), name="other"),
        asset_version("5", "a", at(5), at(6)),
        asset_version("6", "", at(1), at(0)),
    ]
    assert values(
        audit_history(make_history_df(spark, history)), "asset_sk", "issue", "next_sk"
    ) == [
        ("2", "left_open", "3"),
        ("2", "no_change", "3"),
        ("3", "overlap", "4"),
        ("4", "backward", "5"),
        ("4", "gap", "5"),
        ("5", "no_successor", None),
        ("6", "no_id", None),
    ]


def test_field_profile_lists_top_level_fields_by_json_type(spark):
    assets = [
        {"id": "1", "Id": 1, "tags": [{"nested": 1}]},
        {"id": None, "Id": True},
        {},
        {},
        5,
    ]
    body = json.dumps({"data": assets, "timestamp": 1767225600})
    profile = feed.profile_fields(
        make_df(spark, schemas.RESPONSES, [response(1, body)] * 2)
    )
    assert values(profile, "field_name", "json_type", "share", "is_declared") == [
        ("Id", "boolean", 0.25, False),
        ("Id", "number", 0.25, False),
        ("id", "null", 0.25, True),
        ("id", "string", 0.25, True),
        ("tags", "array", 0.25, False),
    ]
