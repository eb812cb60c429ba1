import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import arrow_table, at, response, tick
from tickloom import schemas
from tickloom.catalog import discover_queries
from tickloom.cli import main


def document(hour, price):
    assets = [{"id": "alpha", "symbol": "ALP", "priceUsd": price}]
    return json.dumps({"data": assets, "timestamp": 1767225600 + 3600 * hour})


def test_lakehouse_commands_end_to_end(spark, tmp_path, capsys):
    lake_dir, responses_path, archive_dir = (
        str(tmp_path / name) for name in ("lake", "responses", "archive")
    )
    rows = [response(hour, document(hour, "5")) for hour in (1, 2)]
    pq.write_table(arrow_table(schemas.RESPONSES, rows), responses_path)
    (tmp_path / "archive").mkdir()
    (tmp_path / "archive" / "first.json").write_text(document(0, "n/a"))

    def run_cli(*args):
        exit_code = main(args)
        return exit_code, capsys.readouterr().out.replace(" ", "")

    assert (
        "|landed|2|"
        in run_cli(
            "ingest", lake_dir, responses_path, "--run-time", "2026-01-01T03:00"
        )[1]
    )
    assert (
        "|loaded|"
        in run_cli("backfill", lake_dir, archive_dir, "--run-time", "2026-01-01T03:00")[
            1
        ]
    )
    assert "|2026|01|01|3|2|" in run_cli("compact", lake_dir)[1]
    assert run_cli("build", lake_dir, "--bad-ticks", "stop")[0] == 1
    assert run_cli("build", lake_dir, "--bad-ticks", "quarantine")[0] == 0
    assert (
        "|ALP|1|2026-01-0102:00:00|5.0|"
        in run_cli("status", lake_dir, "--by", "symbol")[1]
    )
    query = (
        "SELECT symbol, count(*) FROM gold_intraday NATURAL JOIN gold_assets GROUP BY 1"
    )
    assert "|ALP|2|" in run_cli("sql", lake_dir, query)[1]
    assert run_cli("drift", lake_dir)[0] == 1
    assert "|20260101|3|" in run_cli("repair", lake_dir, "2026-01-01")[1]
    assert run_cli("drift", lake_dir)[0] == 0
    assert run_cli("freshness", lake_dir, "--run-time", "2026-01-02T00:00")[0] == 0
    assert run_cli("freshness", lake_dir, "--run-time", "2026-01-04T00:00")[0] == 1


@pytest.mark.parametrize("in_place", [False, True])
def test_builds_signals_from_loaded_or_external_ticks(
    spark, tmp_path, capsys, in_place
):
    lake_dir = str(tmp_path / "lake")
    ticks_path = str(tmp_path / "ticks.parquet")
    pq.write_table(
        arrow_table(schemas.TICKS, [tick("a", at(), 5.0), tick("a", at(1), 7.0)]),
        ticks_path,
    )
    for _ in range(0 if in_place else 2):
        main(["load", lake_dir, ticks_path])
    assert main(["build", lake_dir, *["--ticks", ticks_path] * in_place]) == 0
    assert "|ticks|symbol|not_null|2|0|pass|" in capsys.readouterr().out.replace(
        " ", ""
    )
    main(["sql", lake_dir, "SELECT asset_id, ma_24h_usd, signal FROM gold_signals"])
    assert "|a|6.0|NEUTRAL|" in capsys.readouterr().out.replace(" ", "")
    assert Path(lake_dir, "silver").exists() != in_place


def test_nonexistent_lakehouse_path_exits_with_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="No ticks"):
        main(["status", f"{tmp_path}/nowhere"])


def test_query_command_writes_output(spark, awkward_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "cast_failure_profile",
                awkward_dir,
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert pq.read_table(tmp_path / "out").num_rows == 8


def test_all_builtin_queries_are_documented():
    markdown = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)`", markdown, re.MULTILINE) == list(
        discover_queries()
    )
