"""Tests comparing the generic operators with brute-force results on data skewed to one hot key."""

import math
import random
import statistics
from datetime import timedelta
from itertools import accumulate, groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, expr

from tests.builders import at, make_df
from tests.comparison import assert_same_rows, values
from tickloom.operators.asof import as_of_join, with_next_boundary
from tickloom.operators.components import connected_components
from tickloom.operators.intervals import build_timeline
from tickloom.operators.latest import get_high_watermark, keep_latest
from tickloom.operators.median import exact_median
from tickloom.operators.merge import SchemaDiff, diff_schemas
from tickloom.operators.ordering import (
    running_totals,
    with_descending_rank,
    with_positions,
)
from tickloom.operators.sequences import collapse_runs, with_next, with_previous
from tickloom.operators.skew import (
    MAX_SALT_BUCKETS,
    find_hot_groups,
    join_lookup,
    build_lookup,
    salt_hot_groups,
)
from tickloom.session import overridden

KEYS = ["hot"] * 6 + ["a", "b", ""]
SERIES_SCHEMA = {"key": "string", "step": "int", "value": "int"}


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture
def series(rng):
    """Return rows sorted by key and step, with gaps that leave some ten-step blocks empty."""
    steps = {
        (rng.choice(KEYS), rng.choice([0, 100, 400]) + rng.randint(0, 60))
        for _ in range(300)
    }
    return [
        (key, step, rng.choice([1, 1, 2, 3, None, None])) for key, step in sorted(steps)
    ]


def make_blocked_df(spark, series):
    return make_df(spark, SERIES_SCHEMA, series).withColumn(
        "block", expr("step div 10")
    )


def group_by_key(rows):
    return [list(group) for _, group in groupby(rows, key=lambda row: row[0])]


def test_keep_latest_returns_full_rows_and_ranks_nulls_last(spark):
    rows = [
        ("a", 1, 9),
        ("a", 2, None),
        ("b", 1, None),
        ("b", 1, 3),
        ("b", 1, 3),
        ("c", None, 1),
    ]
    latest_df = keep_latest(make_df(spark, SERIES_SCHEMA, rows), ["key"], ["step"])
    assert values(latest_df, *SERIES_SCHEMA) == [
        ("a", 2, None),
        ("b", 1, 3),
        ("c", None, 1),
    ]


def test_high_watermark_is_none_without_event_times(spark):
    assert (
        get_high_watermark(make_df(spark, {"event_time": "timestamp"}, [(None,)]))
        is None
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_matches_standard_join(spark, any_scale, series, how):
    df = make_df(spark, SERIES_SCHEMA, [*series, *[(None, 0, 0)] * 9])
    lookup_df = make_df(
        spark, {"key": "string", "tag": "int"}, [("hot", 1), ("a", 2), (None, 3)]
    )
    assert_same_rows(
        join_lookup(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_few_wide_rows_exceed_broadcast_threshold(spark):
    assert build_lookup(spark.range(10_000)).is_small
    assert not build_lookup(
        spark.range(100).selectExpr("repeat(string(id), 1000000) AS text")
    ).is_small


def test_salt_bucket_size_grows_to_fit_all_hot_groups_within_limit(spark, at_scale):
    df = spark.range(300).selectExpr("if(id < 200, id div 100, id div 10) AS key")
    assert values(find_hot_groups(df, ["key"]), "lanes") == [3] * 10 + [25] * 2
    with overridden(spark, {MAX_SALT_BUCKETS.name: "6"}):
        assert values(find_hot_groups(df, ["key"]), "lanes") == [2, 2]


def test_positions_are_consecutive_and_ordered_despite_ties(spark, any_scale):
    df = spark.range(0, 900, 1, 5).selectExpr(
        "id % 3 = 0 AS key", "greatest(id, 600) AS value"
    )
    numbered_rows = values(
        with_positions(df, ["key"], ["value"]), "key", "position", "value"
    )
    assert [position for _, position, _ in numbered_rows] == [*range(600), *range(300)]
    assert [(key, value) for key, _, value in numbered_rows] == values(
        df, "key", "value"
    )


def test_salting_distributes_identical_rows_across_buckets(spark, at_scale):
    duplicates_df = spark.range(0, 4000, numPartitions=20).selectExpr("'hot' AS key")
    salted_df, _, join_keys = salt_hot_groups(
        duplicates_df, duplicates_df.distinct(), ["key"]
    )
    assert max(values(salted_df.groupBy(*join_keys).count(), "count")) <= 400


def test_previous_and_next_rows_are_found_across_blocks(spark, series):
    df = with_previous(make_blocked_df(spark, series), ["key"], ["step"], ["step"])
    df = with_next(df, ["key"], ["step"], ["step"])
    expected = []
    for group in group_by_key(series):
        steps = [None, *(step for _, step, _ in group), None]
        expected += [
            (group[0][0], *triple) for triple in zip(steps[1:], steps, steps[2:])
        ]
    actual_df = df.selectExpr(
        "key", "step", "previous.step AS before", "next.step AS after"
    )
    assert values(actual_df, *actual_df.columns) == expected


def test_with_previous_filter_pushdown_matches_post_filter(spark, series):
    df = make_blocked_df(spark, series)
    has_gap = expr("step - previous.step > 2")
    filtered_df = with_previous(df, ["key"], ["step"], ["step"], keep=has_gap)
    assert_same_rows(
        filtered_df, with_previous(df, ["key"], ["step"], ["step"]).filter(has_gap)
    )


def test_runs_span_block_boundaries_and_null_labels(spark, series):
    expected = []
    for group in group_by_key(series):
        labels = accumulate((value for *_, value in group), lambda acc, x: x or acc)
        runs = group_by_key(zip(labels, (step for _, step, _ in group)))
        for run, next_run in zip(runs, [*runs[1:], [(None, None)]]):
            (label, first), (_, last) = run[0], run[-1]
            expected.append((group[0][0], first, last, label, len(run), *next_run[0]))
    actual_df = collapse_runs(
        make_blocked_df(spark, series), ["key"], col("value"), ["step"]
    ).selectExpr(
        "key",
        "first.step AS first_step",
        "last.step AS last_step",
        "label",
        "row_count",
        "next.label AS next_label",
        "next.first.step AS next_step",
    )
    assert values(actual_df, *actual_df.columns) == expected


def test_running_totals_accumulate_across_blocks(spark, any_scale, series):
    totals_df = running_totals(
        make_df(spark, SERIES_SCHEMA, series), ["key"], ["step"], {"x": col("step")}
    )
    expected = []
    for group in group_by_key(series):
        sums = list(accumulate(step for _, step, _ in group))
        expected += [
            (key, step, running_sum, sums[-1])
            for (key, step, _), running_sum in zip(group, sums)
        ]
    assert values(totals_df, "key", "step", "running_x", "total_x") == expected


def test_hot_group_ranks_match_window_rank(spark, at_scale, rng):
    choices = [None, math.nan, math.inf, 0.0, -0.0, *map(float, range(-9, 9))]
    rows = [(rng.choice(KEYS), rng.choice(choices)) for _ in range(200)] + [
        ("cold", 1.0)
    ]
    df = make_df(spark, {"key": "string", "value": "double"}, rows)
    rank = F.rank().over(Window.partitionBy("key").orderBy(desc_nulls_last("value")))
    ranked_df = with_descending_rank(df, ["key"], "value", "rank")
    assert_same_rows(ranked_df, df.withColumn("rank", rank))


def test_medians_are_exact(spark, any_scale, rng):
    groups = {
        "single": [3.0],
        "far apart": [-1e12, 1e-9],
        "mostly equal": [0.0] * 50 + [-1.0, 5.0],
        "two clumps": [1 + n * 1e-12 for n in range(30)]
        + [1.01 + n * 1e-12 for n in range(30)],
        "narrow": [20 + rng.random() * 1e-7 for _ in range(301)] + [20.5],
        "wide": [rng.lognormvariate(0, 30) * rng.choice([1, -1]) for _ in range(100)]
        + [1e308],
    }
    rows = [(key, value) for key, group in groups.items() for value in [*group, None]]
    df = make_df(spark, {"key": "string", "x": "double"}, rows)
    medians = dict(values(exact_median(df, ["key"], "x", "median"), "key", "median"))
    assert medians == {key: statistics.median(group) for key, group in groups.items()}


@pytest.mark.parametrize("tolerance", [None, timedelta(hours=30)])
def test_as_of_join_matches_latest_row_at_or_before_timestamp(
    spark, any_scale, rng, tolerance
):
    right_rows = sorted(
        {(rng.choice(KEYS[:-1]), at(rng.randint(0, 90) * 6)) for _ in range(30)}
    )
    left_rows = [(rng.choice(KEYS), at(rng.randint(-10, 110) * 6)) for _ in range(200)]

    def find_latest_match(key, time):
        candidates = [
            t
            for k, t in right_rows
            if k == key and t <= time <= t + (tolerance or time - t)
        ]
        return max(candidates, default=None)

    joined_df = as_of_join(
        make_df(spark, {"key": "string", "time": "timestamp"}, left_rows),
        make_df(spark, {"key": "string", "since": "timestamp"}, right_rows),
        ["key"],
        col("time"),
        "since",
        tolerance=tolerance,
    )
    expected = [
        (key, time, find_latest_match(key, time)) for key, time in sorted(left_rows)
    ]
    assert values(joined_df, "key", "time", "match.since") == expected


@pytest.mark.parametrize("marks", [[], [5], [-40, -3, -3, 0, 1, 2, 3, 90, None]])
def test_next_boundary_is_smallest_at_or_above_value(spark, marks):
    boundaries_df = make_df(spark, {"value": "bigint"}, zip(marks))
    actual_df = with_next_boundary(spark.range(-50, 100), col("id"), boundaries_df)
    boundaries = [boundary for boundary in marks if boundary is not None]
    expected = [
        (n, min((b for b in boundaries if b >= n), default=None))
        for n in range(-50, 100)
    ]
    assert values(actual_df, "id", "mark") == expected


def test_timeline_selects_latest_of_overlapping_intervals(spark, any_scale, rng):
    intervals = []
    for interval_id in range(90):
        start, length = rng.randint(0, 40), rng.choice([-1, 0, 1, 1, 2, 3, 5, 25])
        intervals.append(
            (
                rng.choice(KEYS),
                start,
                interval_id,
                None if interval_id < 2 else start + length,
            )
        )
    schema = {"key": "string", "valid_from": "int", "id": "int", "valid_to": "int"}
    valid_intervals = [row for row in intervals if row[3] is None or row[3] > row[1]]
    expected = []
    endpoints = {
        (key, point)
        for key, start, _, stop in valid_intervals
        for point in {start, stop} - {None}
    }
    for key, time in sorted(endpoints):
        active = [
            r
            for r in valid_intervals
            if r[0] == key and r[1] <= time and (r[3] is None or time < r[3])
        ]
        expected.append((key, time, len(active), max(active)[2] if active else None))
    timeline_df = build_timeline(make_df(spark, schema, intervals), ["key"], "id")
    assert values(timeline_df, "key", "since", "active", "winner.id") == expected


def test_connected_components_handles_long_chains(spark, rng):
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), (500, 501), (501, 500), (600, 600)]
    roots_df = connected_components(make_df(spark, {"a": "int", "b": "int"}, edges))
    assert values(roots_df, "node", "root") == [
        *((node, 0) for node in range(1, 300)),
        (501, 500),
    ]


def test_connected_components_handles_high_degree_nodes(spark, at_scale):
    edges = [(50, leaf) for leaf in range(40)] + [(50, 70), (70, 60)]
    roots_df = connected_components(make_df(spark, {"a": "int", "b": "int"}, edges))
    assert values(roots_df, "node", "root") == [
        (node, 0) for node in (*range(1, 40), 50, 60, 70)
    ]


def test_schemas_are_compared_by_column_name_and_type():
    old_schema = {"a": "int", "b": "int", "c": "int"}
    diff = diff_schemas(old_schema, {"a": "int", "b": "string", "d": "int"})
    assert diff == SchemaDiff(added=("d",), removed=("c",), retyped=("b",))
    assert not diff_schemas(old_schema, dict(reversed(old_schema.items())))
