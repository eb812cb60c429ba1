"""Tests for physical plan properties that query results alone cannot verify."""

import re

import pytest

from tests.builders import at, tick, make_ticks_df
from tickloom.catalog import discover_queries
from tickloom.ingest.silver import load_ticks
from tickloom.models.inputs import load_input_facts
from tickloom.sources.lakehouse import filter_time_range

QUERIES = discover_queries()


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name, shuffles, windows",
    [
        ("flatten_envelopes", 0, 0),
        ("stage_prices", 1, 1),
        ("latest_metadata", 1, 0),
        ("momentum_6h", 2, 2),
        ("forward_labels", 2, 3),
        ("tick_signals", 2, 3),
        ("multi_span_z_scores", 2, 3),
        ("market_breadth", 3, 3),
        ("average_crossovers", 3, 5),
    ],
)
def test_plan_has_expected_shuffle_and_window_counts(
    spark, awkward_dir, plan_of, name, shuffles, windows
):
    plan = plan_of(QUERIES[name](spark, awkward_dir))
    assert (count_nodes(plan, "Exchange"), count_nodes(plan, "Window")) == (
        shuffles,
        windows,
    )
    assert not re.search("Python|SinglePartition|CartesianProduct|NestedLoop", plan)


def test_staging_prunes_columns_and_deduplicates_before_shuffle(
    spark, awkward_dir, plan_of
):
    plan = plan_of(QUERIES["stage_prices"](spark, awkward_dir))
    columns = (
        "asset_id:string,price_usd:double,volume_usd_24h:double,event_time:timestamp"
    )
    assert f"ReadSchema: struct<{columns}>" in plan
    assert "IsNotNull(event_time)" in plan
    assert "row_number(), 1, Partial" in plan


def test_fact_windows_partition_by_block_and_avoid_sliding_frames(
    spark, awkward_dir, plan_of
):
    plan = plan_of(load_input_facts(spark, awkward_dir))
    time_window_pattern = r"windowspecdefinition\((\w+)#\d+, (\w+)#\w+, at_micros"
    assert set(re.findall(time_window_pattern, plan)) == {("asset_id", "block")}
    assert set(re.findall(r"RangeFrame, ([^,]+),", plan)) == {"unboundedpreceding$()"}


def test_signal_filter_does_not_inflate_plan(spark, awkward_dir, plan_of):
    signals = QUERIES["tick_signals"](spark, awkward_dir)
    assert len(plan_of(signals.filter("signal = 'SELL'"))) < 2 * len(plan_of(signals))


def test_large_dimension_join_adds_no_fact_shuffle(
    spark, awkward_dir, plan_of, at_scale
):
    plan = plan_of(load_input_facts(spark, awkward_dir))
    exchanges = re.findall(r"^\(\d+\) Exchange\nInput.*", plan, re.MULTILINE)
    assert "Broadcast" not in plan
    assert sum("price_usd" in exchange for exchange in exchanges) == 2


def test_time_range_filter_is_pushed_down_to_scan(spark, lake, plan_of):
    load_ticks(lake.silver, make_ticks_df(spark, [tick("a", at())]), "first")
    plan = plan_of(filter_time_range(lake.silver.read(), at(1)))
    assert re.search(r"PartitionFilters: .*>= 20260101", plan)
    assert "GreaterThanOrEqual(event_time" in plan
