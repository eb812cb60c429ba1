"""The warehouse build, from silver ticks to the star schema and its data quality checks.

Every step is idempotent and stores its state only in tables. To restart a build that was
interrupted at any step, rerun it with the same run time.
"""

import logging
from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame

from tickloom.ingest.silver import ingest_responses
from tickloom.models.calendar import build_calendar
from tickloom.models.facts import to_latest_prices_fact, latest_prices
from tickloom.models.history import build_asset_dimension, to_scd2_updates, scd2_apply
from tickloom.models.staging import build_staged_prices
from tickloom.models.status import build_asset_overview, compute_asset_signals
from tickloom.operators.literals import literal_table
from tickloom.plans import summaries
from tickloom.plans.incremental import build_intraday, refresh_intraday, repair_intraday
from tickloom.plans.publishing import register_ticks_view, publish_model
from tickloom.quality.checks import is_bad_tick, mart_checks
from tickloom.sources.lakehouse import Lakehouse
from tickloom.sources.scratch import materialize

logger = logging.getLogger(__name__)

MODELS = ("prices", "assets", "calendar", "intraday", "latest_prices")
STEPS = (*MODELS, "signals", "check_results")

_NODE_REPORT_SCHEMA = {"node": "string", "status": "string", "row_count": "bigint"}


def build_warehouse(
    ticks: DataFrame,
    lake: Lakehouse,
    run_time: datetime,
    *,
    initial_history: DataFrame | None = None,
    full_refresh: bool = False,
    stop_after: str | None = None,
) -> dict[str, DataFrame]:
    """Build the star schema from ``ticks`` in ``lake``, and return the result of each step.

    ``initial_history`` seeds the asset history if the lake has none yet. An existing feature
    fact table is refreshed incrementally unless ``full_refresh`` is set. ``stop_after`` ends the
    build after that step. Failed checks are stored and logged but do not fail the build.

    If ``ticks`` is the lake's own silver table, later builds read only the days that have changed
    and those that the refresh needs. Rows affected by backfills since the last build are
    recomputed regardless of age.
    """
    if stop_after not in (None, *STEPS):
        raise ValueError(
            f"Unknown step {stop_after!r}; the steps are {', '.join(STEPS)}"
        )
    published = {}
    for step, df in _run_steps(ticks, lake, run_time, initial_history, full_refresh):
        published[step] = publish_model(step, df)
        if step == stop_after:
            break
    return published


def build_from_files(
    paths: Sequence[str], lake: Lakehouse, run_time: datetime
) -> dict[str, DataFrame]:
    """Build the warehouse from all ticks in external Parquet files, reading them in place."""
    ticks = register_ticks_view(lake.spark, paths)
    return {"ticks": ticks, **build_warehouse(ticks, lake, run_time)}


def build_if_source_passes(
    ticks: DataFrame,
    lake: Lakehouse,
    run_time: datetime,
    *,
    initial_history: DataFrame | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Build only if all ticks pass the source checks, and return the status of each build node.

    ``row_count`` is the number of failures for a check and the number of rows for a table.
    """
    bad_tick_count = ticks.filter(is_bad_tick(ticks)).count()
    if bad_tick_count:
        logger.warning("Build skipped: %d ticks fail the source checks", bad_tick_count)
        skipped = [(node, "skipped", None) for node in (*MODELS, "mart_checks")]
        report = [("source_checks", "failed", bad_tick_count), *skipped]
        return literal_table(lake.spark, report, _NODE_REPORT_SCHEMA)

    published = build_warehouse(
        ticks,
        lake,
        run_time,
        initial_history=initial_history,
        full_refresh=full_refresh,
    )
    mart_results = published["check_results"].filter("table_name = 'latest_prices'")
    node_reports = [
        literal_table(
            lake.spark, [("source_checks", "passed", 0)], _NODE_REPORT_SCHEMA
        ),
        *(
            published[model].selectExpr(f"'{model}'", "'built'", "count(*)")
            for model in MODELS
        ),
        mart_results.selectExpr(
            "'mart_checks'",
            "if(sum(failures) = 0, 'passed', 'failed')",
            "sum(failures)",
        ),
    ]
    return reduce(DataFrame.union, node_reports)


def quarantine_bad_ticks(ticks: DataFrame, lake: Lakehouse) -> DataFrame:
    """Overwrite the quarantine table with ticks that fail a source check; return the valid ones."""
    lake.quarantine.overwrite(ticks.filter(is_bad_tick(ticks)))
    return ticks.filter(~is_bad_tick(ticks))


def run_from_feed(
    responses: DataFrame, lake: Lakehouse, run_time: datetime
) -> DataFrame:
    """Run the scheduled pipeline (land, load, build, check) and return each asset's signal."""
    ingest_responses(responses, lake, run_time)
    published = build_warehouse(lake.silver.read(), lake, run_time)
    return build_asset_overview(
        published["intraday"], published["assets"], published["signals"]
    )


def _run_steps(
    ticks: DataFrame,
    lake: Lakehouse,
    run_time: datetime,
    initial_history: DataFrame | None,
    full_refresh: bool,
) -> Iterator[tuple[str, DataFrame]]:
    yield "prices", build_staged_prices(ticks)

    source = summaries.DailyRows.of_ticks(ticks, lake)
    metadata = to_scd2_updates(summaries.observation_summary(lake).update(source))
    use_initial_history = initial_history is not None and not lake.history.exists()
    history = initial_history if use_initial_history else lake.history.read()
    lake.history.overwrite(
        scd2_apply(history, metadata, run_time, guarded=not use_initial_history)
    )
    assets = build_asset_dimension(lake.history.read())
    yield "assets", assets

    totals = summaries.TickTotals(source, lake)
    lake.calendar.overwrite(build_calendar(totals.date_bounds()))
    calendar = lake.calendar.read()
    yield "calendar", calendar

    is_incremental = lake.intraday.exists() and not full_refresh
    _update_intraday(ticks, lake, assets, is_incremental)
    yield "intraday", lake.intraday.read()

    signals = materialize(compute_asset_signals(summaries.newest_facts(lake), assets))
    prices = summaries.price_summary(lake)
    if is_incremental:
        # An incremental refresh misses very late ticks, one of which may be an asset's latest.
        lake.latest_prices.overwrite(
            latest_prices(prices.update(source), assets, run_time)
        )
    else:
        lake.latest_prices.overwrite(to_latest_prices_fact(signals, run_time))
        prices.reset(source, lake.latest_prices.read())
    latest = lake.latest_prices.read()
    yield "latest_prices", latest

    lake.signals.overwrite(signals)
    yield "signals", lake.signals.read()

    checks = totals.source_checks().union(mart_checks(latest, assets, calendar))
    lake.check_results.overwrite(checks)
    results = lake.check_results.read()
    for check in results.filter("failures > 0").collect():
        logger.warning(
            "Check %(check_name)s on %(table_name)s.%(column_name)s failed for %(failures)d rows",
            check.asDict(),
        )
    yield "check_results", results


def _update_intraday(
    ticks: DataFrame, lake: Lakehouse, assets: DataFrame, is_incremental: bool
) -> None:
    backfilled = lake.pending_repairs.read()
    has_backfill = lake.pending_repairs.exists() and not backfilled.isEmpty()
    if is_incremental:
        refresh_intraday(lake.intraday, ticks, assets)
        if has_backfill:
            repair_intraday(
                lake.intraday, ticks, backfilled, assets, with_removals=True
            )
    else:
        build_intraday(lake.intraday, ticks, assets)
    if has_backfill:
        lake.pending_repairs.overwrite(lake.pending_repairs.read([]))
