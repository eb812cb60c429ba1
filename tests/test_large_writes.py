"""Tests that large loads, builds and merges give the same results without shuffling full rows."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import at, make_df, hourly_prices, tick, make_ticks_df
from tests.comparison import assert_same_rows, run_reference_sql, values
from tickloom import schemas
from tickloom.ingest.compaction import compact
from tickloom.ingest.silver import backfill_lake, load_ticks
from tickloom.models.facts import build_intraday_features
from tickloom.operators.merge import with_flags
from tickloom.operators.skew import MAX_BROADCAST_BYTES
from tickloom.plans import queries
from tickloom.plans.build import build_warehouse
from tickloom.plans.merging import merge_and_report
from tickloom.session import overridden
from tickloom.streaming.marts import update_marts

PRICES = [1.0 + n * n % 23 for n in range(300)]
STORED_TICKS = [*hourly_prices("a", PRICES), *hourly_prices("b", PRICES)]
LATE_TICKS = [
    tick("a", at(20), 500.0),
    tick("a", at(200.5)),
    tick("B", at(90, milliseconds=5)),
]


@pytest.fixture
def shuffled(spark, monkeypatch, capsys):
    """Force large-data code paths and yield a function counting a column's shuffles in writes."""
    exchange_nodes = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **options):
        writer._df.explain("formatted")
        plan_nodes = capsys.readouterr().out.split("\n\n")
        exchange_nodes.extend(
            node for node in plan_nodes if ") Exchange\nInput" in node
        )
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    conf_overrides = {
        "spark.tickloom.maxRegroupedRows": "0",
        MAX_BROADCAST_BYTES.name: "5000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, conf_overrides):
        yield lambda column: sum(f"{column}#" in node for node in exchange_nodes)


def test_large_batch_does_not_shuffle_full_ticks_or_fact_rows(spark, lake, shuffled):
    for batch_id, rows in enumerate([STORED_TICKS, LATE_TICKS]):
        update_marts(make_ticks_df(spark, rows), batch_id, lake)
    assert shuffled("price_usd")
    assert not shuffled("market_cap_usd") and not shuffled("target_price_next_6h")
    expected_df = build_intraday_features(
        make_ticks_df(spark, STORED_TICKS + LATE_TICKS), lake.history.read()
    )
    assert_same_rows(lake.intraday.read(), expected_df, tolerance=0)


def test_with_flags_marks_exactly_the_rows_with_matching_keys(spark, lake, any_scale):
    table = lake.table("table", {"key": "string", "day": "string"}, "day")
    keys = [*(f"{n:04X}" for n in range(9000)), "0a", "0A", "A", "41", "", None]
    table.overwrite(
        make_df(spark, table.layout, [(key, "xy"[n % 2]) for n, key in enumerate(keys)])
    )
    flagged_keys = [*keys[:9000:7], "0A", "41"]
    rows = [
        *((key, True) for key in [*flagged_keys, *flagged_keys, "absent", None]),
        ("0001", False),
    ]
    flags_df = make_df(spark, {"key": "string", "hit": "boolean"}, rows)
    flagged_df = with_flags(table.read(located=True), flags_df, "key")
    assert values(flagged_df.filter("hit"), "key") == sorted(flagged_keys)
    assert flagged_df.filter("NOT hit").count() == len(keys) - len(flagged_keys)


def test_large_backfill_does_not_shuffle_existing_ticks_or_fact_rows(
    spark, lake, shuffled
):
    ticks_to_delete = [
        tick("a", at(25.5), 500.0, snapshot_id=2),
        tick("b", at(-100), snapshot_id=2),
    ]
    load_ticks(
        lake.silver, make_ticks_df(spark, STORED_TICKS + ticks_to_delete), "first"
    )
    build_warehouse(lake.silver.read(), lake, at(400))
    assert not shuffled("target_price_next_6h")
    backfill_lake(
        lake, make_df(spark, schemas.ENVELOPES, [(2, [], 1767225600)]), at(401)
    )
    assert shuffled("market_cap_usd") == 1, "only the archive's own ticks are regrouped"
    published = build_warehouse(lake.silver.read(), lake, at(402))
    expected_df = build_intraday_features(
        make_ticks_df(spark, STORED_TICKS), published["assets"]
    )
    assert_same_rows(published["intraday"], expected_df, tolerance=0)


def test_compaction_writes_each_file_in_a_separate_task(spark, lake):
    ticks_df = make_ticks_df(spark, hourly_prices("a", PRICES[:20], 24))
    for load_id in ("first", "second"):
        load_ticks(lake.silver, ticks_df, load_id)
    compact(lake.silver)
    task_ids = [
        re.search(r"/part-(\d+)", path)[1] for path in lake.silver.read().inputFiles()
    ]
    assert len(task_ids) == len(set(task_ids)) == 20
    assert_same_rows(lake.silver.read(), ticks_df.union(ticks_df))


def test_large_fact_write_and_repair_do_not_shuffle_fact_rows(
    spark, awkward_dir, shuffled
):
    repaired_df = queries.repair_intraday_fact(spark, awkward_dir)
    assert shuffled("price_usd") and not shuffled("target_price_next_6h")
    assert_same_rows(
        repaired_df, run_reference_sql("repair_intraday_fact", awkward_dir)
    )


def test_large_merge_and_report_do_not_shuffle_value_columns(
    spark, lake, tmp_path, shuffled
):
    table = lake.table("table", {"key": "int", "amount": "int", "day": "string"}, "day")

    def make_amounts_df(keys, amount):
        return make_df(
            spark, table.layout, [(key, amount, "xy"[key % 2]) for key in keys]
        )

    table.append(make_amounts_df(range(1000), 1), arranged=True)
    report_df = merge_and_report(table, make_amounts_df(range(600, 1200), None), "key")
    report_df.write.parquet(str(tmp_path / "report"))
    assert not shuffled("amount")
    assert values(report_df, "key", "amount", "action") == [
        *((key, 1, "kept") for key in range(600)),
        *((key, None, "replaced") for key in range(600, 1000)),
        *((key, None, "inserted") for key in range(1000, 1200)),
    ]
