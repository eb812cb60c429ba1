"""Command-line interface for scheduled and manual lakehouse jobs."""

import argparse
import logging
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickloom import schemas
from tickloom.catalog import discover_queries
from tickloom.functions.times import timestamp_or_now
from tickloom.ingest import archive, compaction, silver
from tickloom.models import status
from tickloom.plans import build, incremental, publishing
from tickloom.quality.checks import is_bad_tick
from tickloom.quality.freshness import freshness
from tickloom.session import create_session
from tickloom.sources import files
from tickloom.sources.lakehouse import Lakehouse

EXIT_CHECK_FAILED = 1


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 if a check fails or the data is stale."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    result = options.run(options)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)
    failed = (
        options.fails_if is not None and not result.filter(options.fails_if).isEmpty()
    )
    return EXIT_CHECK_FAILED if failed else 0


def _ingest(options: argparse.Namespace) -> DataFrame:
    """Land fetched responses in the raw zone and load them into silver."""
    lake = _open_lakehouse(options, may_be_new=True)
    responses = lake.spark.read.schema(schemas.to_ddl(schemas.RESPONSES)).parquet(
        options.responses
    )
    return (
        silver.ingest_responses(responses, lake, options.run_time)
        .groupBy("status")
        .count()
    )


def _load(options: argparse.Namespace) -> DataFrame:
    """Load flat Parquet ticks into silver. Reloading a directory replaces its rows."""
    lake = _open_lakehouse(options, may_be_new=True)
    ticks = publishing.read_ticks(lake.spark, [options.ticks])
    silver.load_ticks(
        lake.silver, ticks, load_id=files.qualify_path(lake.spark, options.ticks)
    )
    return ticks.selectExpr("count(*) AS ticks")


def _backfill(options: argparse.Namespace) -> DataFrame:
    """Load an archive of JSON snapshots and report each file's status, unloaded files first."""
    lake = _open_lakehouse(options, may_be_new=True)
    report = archive.load_archive(lake, options.documents, options.run_time)
    return report.orderBy(col("status") == archive.LOADED, "path").select(
        "status", "path"
    )


def _build(options: argparse.Namespace) -> DataFrame:
    """Build or refresh the star schema and signals, and run the data quality checks."""
    lake = _open_lakehouse(options, may_be_new=True)
    if options.ticks:
        ticks = publishing.register_ticks_view(lake.spark, options.ticks)
    elif lake.silver.exists():
        ticks = lake.silver.read()
    else:
        raise SystemExit(
            f"No ticks have been loaded into {lake.root}; name some with --ticks"
        )
    if options.bad_ticks == "stop":
        return build.build_if_source_passes(
            ticks, lake, options.run_time, full_refresh=options.full_refresh
        )
    if options.bad_ticks == "quarantine":
        ticks = build.quarantine_bad_ticks(ticks, lake)
    tables = build.build_warehouse(
        ticks, lake, options.run_time, full_refresh=options.full_refresh
    )
    return tables["check_results"]


def _repair(options: argparse.Namespace) -> DataFrame:
    """After a build, recompute the fact rows affected by ticks loaded since a given time."""
    lake = _open_lakehouse(options)
    ticks = _read_usable_ticks(lake, options)
    new_ticks = ticks.filter(
        col("processed_at") >= timestamp_or_now(options.loaded_since)
    )
    repaired_days = incremental.repair_intraday(
        lake.intraday, ticks, new_ticks, lake.history.read()
    )
    return (
        lake.intraday.read(repaired_days)
        .groupBy("date_key")
        .count()
        .orderBy("date_key")
    )


def _drift(options: argparse.Namespace) -> DataFrame:
    """Count the rows per day that differ between the feature fact table and a full rebuild."""
    lake = _open_lakehouse(options)
    ticks = _read_usable_ticks(lake, options)
    history = lake.history.read()
    return incremental.compute_fact_drift(lake.intraday.read(), ticks, history).orderBy(
        "date_key"
    )


def _compact(options: argparse.Namespace) -> DataFrame:
    """Compact fragmented daily partitions in silver and report the pre-compaction state."""
    return compaction.compact(_open_lakehouse(options).silver).orderBy(
        *schemas.DAY_PARTITIONS
    )


def _freshness(options: argparse.Namespace) -> DataFrame:
    """Report the time since silver was last loaded."""
    return freshness(_open_lakehouse(options).silver.read(), options.run_time)


def _status(options: argparse.Namespace) -> DataFrame:
    """Report the trading signal for each asset or symbol."""
    lake = _open_lakehouse(options)
    status_fn = (
        status.status_by_symbol if options.by == "symbol" else status.status_by_asset
    )
    return status_fn(lake.intraday.read(), lake.history.read(), options.as_of).orderBy(
        options.by
    )


def _sql(options: argparse.Namespace) -> DataFrame:
    """Run a SQL statement against views such as silver_ticks, gold_intraday and gold_signals."""
    lake = _open_lakehouse(options)
    publishing.register_lakehouse_views(lake)
    return lake.spark.sql(options.statement)


def _register(options: argparse.Namespace) -> DataFrame:
    """Register the tables and views in the Spark catalog, or refresh their partition metadata."""
    lake = _open_lakehouse(options)
    publishing.register(lake, options.silver, options.gold)
    return lake.spark.sql(f"SHOW TABLES IN {options.gold}")


def _query(options: argparse.Namespace) -> DataFrame:
    """Run a predefined query over a directory of input tables."""
    return discover_queries()[options.name](create_session(), options.data_dir)


def _open_lakehouse(options: argparse.Namespace, may_be_new: bool = False) -> Lakehouse:
    lake = Lakehouse(create_session(), options.lake)
    if not (may_be_new or lake.silver.exists() or lake.history.exists()):
        raise SystemExit(f"No ticks have been loaded into {lake.root}")
    return lake


def _read_usable_ticks(lake: Lakehouse, options: argparse.Namespace) -> DataFrame:
    ticks = lake.silver.read()
    return ticks.filter(~is_bad_tick(ticks)) if options.skip_bad_ticks else ticks


def _build_parser() -> argparse.ArgumentParser:
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--rows", type=int, default=40, help="how many result rows to print"
    )
    output_args.add_argument(
        "--output", help="a new folder for the whole result as Parquet"
    )
    lake_args = argparse.ArgumentParser(add_help=False, parents=[output_args])
    lake_args.add_argument("lake", help="the root folder of the lakehouse")
    run_args = argparse.ArgumentParser(add_help=False, parents=[lake_args])
    run_args.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(timezone.utc),
        help="the time of this run, in UTC unless it names a zone; by default now",
    )

    parser = argparse.ArgumentParser(prog="tickloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name, handler, parent, fails_if=None) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=[parent], help=handler.__doc__)
        subparser.set_defaults(run=handler, fails_if=fails_if)
        return subparser

    add_command("ingest", _ingest, run_args).add_argument(
        "responses", help="responses as Parquet"
    )
    add_command("load", _load, lake_args).add_argument(
        "ticks", help="flat ticks as Parquet"
    )
    add_command("backfill", _backfill, run_args).add_argument(
        "documents", help="the archive's folder"
    )
    build_cmd = add_command(
        "build", _build, run_args, fails_if="status IN ('fail', 'failed')"
    )
    build_cmd.add_argument(
        "--ticks", nargs="+", help="Parquet ticks to read in place of silver"
    )
    build_cmd.add_argument(
        "--full-refresh", action="store_true", help="rebuild the feature fact"
    )
    build_cmd.add_argument(
        "--bad-ticks",
        choices=["report", "quarantine", "stop"],
        default="report",
        help="what to do about ticks that fail a source check",
    )
    repair_cmd = add_command("repair", _repair, lake_args)
    repair_cmd.add_argument("loaded_since", type=datetime.fromisoformat)
    drift_cmd = add_command(
        "drift", _drift, lake_args, "outdated_rows + missing_rows + surplus_rows > 0"
    )
    for subparser in (repair_cmd, drift_cmd):
        subparser.add_argument(
            "--skip-bad-ticks", action="store_true", help="as a quarantine does"
        )
    add_command("compact", _compact, lake_args)
    add_command("freshness", _freshness, run_args, fails_if="status = 'error'")
    status_cmd = add_command("status", _status, lake_args)
    status_cmd.add_argument("--by", choices=["asset_id", "symbol"], default="asset_id")
    status_cmd.add_argument(
        "--as-of", type=datetime.fromisoformat, help="a past moment"
    )
    add_command("sql", _sql, lake_args).add_argument("statement")
    register_cmd = add_command("register", _register, lake_args)
    for layer in ("silver", "gold"):
        register_cmd.add_argument(
            f"--{layer}", default=layer, help=f"the schema for {layer}"
        )
    query_cmd = add_command("query", _query, output_args)
    query_cmd.add_argument(
        "name", choices=discover_queries(), metavar="name", help="%(choices)s"
    )
    query_cmd.add_argument("data_dir", help="the folder of the input tables")
    return parser
