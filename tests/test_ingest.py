"""Ingestion tests. All responses and documents are synthetic; malformed ones are intentional."""

import json
import math
from pathlib import Path

import pytest

from tests.builders import at, make_df, response, tick, make_ticks_df
from tests.comparison import assert_same_rows, values
from tickloom import schemas
from tickloom.ingest import compaction, silver
from tickloom.ingest.archive import load_archive, read_archive
from tickloom.ingest.envelopes import flatten
from tickloom.ingest.responses import land_responses, validate_responses
from tickloom.quality.feed import profile_fields

START_EPOCH_SECONDS = 1767225600


def document(*assets, hours=0):
    return {"data": list(assets), "timestamp": START_EPOCH_SECONDS + 3600 * hours}


def make_responses_df(spark, bodies):
    return make_df(
        spark, schemas.RESPONSES, [response(*item) for item in bodies.items()]
    )


def test_validation_requires_single_json_object_with_integer_timestamp(spark):
    cases = {
        ' \n{"timestamp": 0}\r\n': "landed",
        '{"timestamp": "x", "timestamp": 5}': "landed",
        '{"timestamp": 5} trailing': "bad_json",
        '{"timestamp": 5}, 7] trailing': "bad_json",
        '{"timestamp": 5}]': "bad_json",
        '{"timestamp": 5,}': "bad_json",
        "{'timestamp': 5}": "bad_json",
        '{"timestamp": 5, "x": NaN}': "bad_json",
        '[{"timestamp": 5}]': "bad_json",
        "null": "bad_json",
        "": "bad_json",
        None: "bad_json",
        '{"timestamp": "5"}': "bad_timestamp",
        '{"timestamp": 5.0}': "bad_timestamp",
        '{"timestamp": 5e3}': "bad_timestamp",
        '{"timestamp": 99999999999999999999}': "bad_timestamp",
        '{"Timestamp": 5}': "bad_timestamp",
        '{"data": {"timestamp": 5}}': "bad_timestamp",
    }
    rows = [response(n, body) for n, body in enumerate(cases)]
    rows += [response(99, '{"timestamp": 5}', http_status=429)] * 2
    validated_df = validate_responses(make_df(spark, schemas.RESPONSES, rows))
    expected = [*enumerate(cases.values()), (99, "http_error")]
    assert values(validated_df, "snapshot_id", "status") == expected


def test_landing_writes_document_once_and_unchanged_to_its_date_partition(spark, lake):
    asset = {"id": "line\nbreak é", "extra": [1, {"x": None}]}
    payload = {**document(asset, hours=-1), "note": 1.5}
    responses_df = make_responses_df(
        spark, {1: json.dumps(payload, indent=2), 2: "<html>"}
    )
    for _ in range(2):
        land_responses(responses_df.union(responses_df), lake.raw)
    (file,) = Path(lake.raw.path).rglob("part-*")
    assert file.parent == Path(lake.raw.path, "year=2025/month=12/day=31")
    assert json.loads(file.read_text(encoding="utf-8")) == {
        "snapshot_id": 1,
        "document": payload,
    }


def test_malformed_elements_do_not_drop_other_rows(spark, lake):
    malformed = [
        7,
        '{"id": "quoted"}',
        None,
        [],
        {"id": "b", "rank": 7.0, "priceUsd": 1e3, "x": {}},
    ]
    bodies = {
        1: json.dumps(document(*malformed)),
        2: json.dumps(document({"id": 12, "rank": 3})),
    }
    silver.ingest_responses(make_responses_df(spark, bodies), lake)
    assert values(
        lake.silver.read(), "snapshot_id", "asset_id", "rank", "price_usd"
    ) == [
        *[(1, None, None, None)] * 4,
        (1, "b", None, 1000.0),
        (2, "12", 3, None),
    ]


def test_rerun_replaces_its_snapshots_and_preserves_rest_of_partition(spark, lake):
    body = json.dumps(document({"id": "a"}, {"id": "a"}))
    silver.ingest_responses(make_responses_df(spark, {1: body, 2: body}), lake, at(1))
    silver.ingest_responses(make_responses_df(spark, {2: body, 3: body}), lake, at(2))
    loaded = values(lake.silver.read(), "snapshot_id", "processed_at")
    assert loaded == sorted([(1, at(1)), (2, at(2)), (3, at(2))] * 2)


def test_ties_share_a_rank_and_leave_a_gap(spark):
    changes = ["1", None, "5", "NaN", "5.0", "n/a", "-0", "0"]
    assets = [{"changePercent24Hr": change} for change in changes]
    rows = [
        (1, assets, START_EPOCH_SECONDS),
        (2, assets[:1], START_EPOCH_SECONDS),
        (3, [], START_EPOCH_SECONDS),
        (4, None, None),
    ]
    ticks_df = flatten(make_df(spark, schemas.ENVELOPES, rows))
    ranks = [
        rank
        for *_, rank in values(ticks_df, "snapshot_id", "position", "performance_rank")
    ]
    assert ranks == [4, 7, 2, 1, 2, 7, 5, 5, 1]


def test_large_snapshot_is_ranked_without_pairwise_comparison(spark, tmp_path):
    size = 100_000
    assets = [{"changePercent24Hr": n // 2} for n in range(size)]
    (tmp_path / "huge.json").write_text(json.dumps(document(*assets)))
    ticks_df = flatten(read_archive(spark, str(tmp_path)))
    assert (
        ticks_df.filter(
            f"performance_rank = {size - 1} - 2 * change_percent_24h"
        ).count()
        == size
    )


def test_read_archive_parses_individual_files_as_envelopes(spark, tmp_path):
    partition_dir = tmp_path / "year=2026" / "month=01"
    partition_dir.mkdir(parents=True)
    (partition_dir / "a.json").write_text(
        json.dumps(document({"id": "a", "priceUsd": "1"}), indent=2)
    )
    (partition_dir / "b.json").write_text(
        json.dumps(document("odd", {"id": "b", "priceUsd": 2}))
    )
    (partition_dir / "cut.json").write_text('{"data": [{"id')
    ticks_df = flatten(read_archive(spark, str(tmp_path)))
    assert values(ticks_df, "asset_id", "price_usd") == [
        (None, None),
        ("a", 1),
        ("b", 2),
    ]
    assert len(set(values(ticks_df, "snapshot_id"))) == 2


def test_ingests_valid_json_exceeding_spark_parser_limits(spark, lake):
    oversized_fields = [
        f'"supply": {"9" * 1100}',
        f'"nested": {"[" * 1100}{"]" * 1100}',
        f'"{"n" * 60_000}": true',
        f'"note": "{"s" * 21_000_000}"',
    ]
    bodies = {
        n: f'{{"data": [{{{field}, "id": "a{n}"}}], "timestamp": {START_EPOCH_SECONDS}}}'
        for n, field in enumerate(oversized_fields)
    }
    responses_df = make_responses_df(spark, bodies | {9: bodies[0].replace(",", "", 1)})
    for _ in range(2):
        report_df = silver.ingest_responses(responses_df, lake)
    assert values(report_df, "status") == ["bad_json", *["landed"] * 4]
    assert values(
        lake.silver.read(), "snapshot_id", "asset_id", "supply", "event_time"
    ) == [(n, f"a{n}", None if n else math.inf, at()) for n in range(4)]
    type_shares = values(
        profile_fields(responses_df).filter("field_name <> 'id'"), "json_type", "share"
    )
    assert type_shares == [
        (json_type, 0.25) for json_type in ("array", "boolean", "number", "string")
    ]


def test_numeric_literal_text_is_preserved_next_to_malformed_element(spark, lake):
    body = '{"data": [%s{"id": 1.50, "symbol": 1e3, "name": true}], "timestamp": 5}'
    for snapshot_id, prefix in enumerate(["", "5, ", "[], ", '"x", ']):
        silver.ingest_responses(
            make_responses_df(spark, {snapshot_id: body % prefix}), lake
        )
    valid_df = lake.silver.read().filter("asset_id IS NOT NULL")
    assert (
        values(valid_df, "asset_id", "symbol", "name") == [("1.50", "1e3", "true")] * 4
    )


def test_load_archive_validates_whole_files_and_identifies_them_by_full_path(
    spark, lake, tmp_path
):
    valid_json = json.dumps(document({"id": "a"}))
    cases = {
        "A/same.json": (valid_json, "loaded"),
        "B/same.json": (json.dumps(document({"id": "b"}), indent=1), "loaded"),
        "B/no bytes.json": ("", "bad_json"),
        "B/cut.json": (valid_json[:-1], "bad_json"),
        "B/twice.json": (valid_json + valid_json, "bad_json"),
        "B/undated.json": (
            '{"data": [{"id": "c"}], "timestamp": "5"}',
            "bad_timestamp",
        ),
        "B/quiet.json": (json.dumps(document()), "empty"),
    }
    for name, (text, _) in cases.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    reports = [load_archive(lake, str(tmp_path / subdir)) for subdir in "ABB"]
    assert values(lake.silver.read(), "asset_id") == ["a", "b"]
    statuses = [
        status for _, status in values(reports[0].union(reports[2]), "path", "status")
    ]
    assert statuses == [cases[name][1] for name in sorted(cases)]


def test_backfill_replaces_snapshots_across_date_partitions(spark, lake):
    existing_ticks = [
        tick("moves", at(0), snapshot_id=1),
        tick("vanishes", None, snapshot_id=2),
        tick("stays", at(24), snapshot_id=3),
    ]
    silver.load_ticks(lake.silver, make_ticks_df(spark, existing_ticks), "first")
    envelopes = [
        (1, [{"id": "moved"}], START_EPOCH_SECONDS + 86_400),
        (2, [], START_EPOCH_SECONDS),
    ]
    for _ in range(2):
        silver.backfill(lake.silver, make_df(spark, schemas.ENVELOPES, envelopes))
        assert values(lake.silver.read(), "asset_id", "day") == [
            ("moved", "02"),
            ("stays", "02"),
        ]


def test_load_ticks_is_idempotent_per_load_id(spark, lake):
    ticks_df = make_ticks_df(spark, [tick("a", at()), tick("a", at()), tick("a", None)])
    for load_id in ("first", "second", "first"):
        silver.load_ticks(lake.silver, ticks_df, load_id)
    assert values(lake.silver.read(), "load_id") == ["first"] * 3 + ["second"] * 3


@pytest.fixture
def fragmented(spark, lake):
    rows = [tick("a", at(), math.nan), tick("a", at(), math.nan), tick(None, None)]
    for load_id in range(3):
        silver.load_ticks(
            lake.silver,
            make_ticks_df(spark, [*rows, tick("", at(24 * load_id))]),
            str(load_id),
        )
    return lake.silver


def test_compaction_preserves_rows_and_skips_unfragmented_partitions(fragmented):
    original_rows = fragmented.read().toArrow()
    untouched_files = fragmented.read([("2026", "01", "02")]).inputFiles()
    inventory_before_df = compaction.compact(fragmented)
    assert values(inventory_before_df, "day", "files") == [
        ("01", 3),
        ("02", 1),
        ("03", 1),
        ("unknown", 3),
    ]
    assert set(values(compaction.file_inventory(fragmented), "files")) == {1}
    assert set(untouched_files) < set(fragmented.read().inputFiles())
    assert_same_rows(fragmented.read(), original_rows)


def test_compaction_replaces_no_files_on_row_count_mismatch(fragmented, monkeypatch):
    inventory_df = compaction.file_inventory(fragmented)
    stale_df = inventory_df.withColumn("row_count", inventory_df["row_count"] - 1)
    monkeypatch.setattr(compaction, "file_inventory", lambda table: stale_df)
    files = sorted(fragmented.read().inputFiles())
    with pytest.raises(compaction.CompactionError):
        compaction.compact(fragmented)
    assert sorted(fragmented.read().inputFiles()) == files
