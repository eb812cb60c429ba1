"""Predefined data quality reports over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.ingest.envelopes import explode_ticks
from tickloom.models.calendar import build_calendar_from_ticks
from tickloom.models.facts import build_latest_prices_from_ticks
from tickloom.models.inputs import load_input_prices
from tickloom.quality import checks, feed, freshness, reconciliation
from tickloom.quality.history_audit import audit_history
from tickloom.sources.inputs import read_input


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nine declared checks on silver and the latest-price fact."""
    ticks = read_input(spark, data_dir, "ticks")
    history = read_input(spark, data_dir, "asset_history")
    latest = build_latest_prices_from_ticks(ticks, history)
    calendar = build_calendar_from_ticks(ticks)
    return checks.source_checks(ticks).union(
        checks.mart_checks(latest, history, calendar)
    )


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether silver met its freshness thresholds at each build run."""
    runs = read_input(spark, data_dir, "build_runs")
    return freshness.freshness_at_runs(read_input(spark, data_dir, "ticks"), runs)


def stale_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check freshness per asset to detect stale prices and signals."""
    return freshness.freshness_by_asset(read_input(spark, data_dir, "ticks"))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival lag of stored and new ticks by load date."""
    ticks = read_input(spark, data_dir, "ticks").union(
        read_input(spark, data_dir, "new_ticks")
    )
    return freshness.compute_arrival_lags(ticks)


def staging_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver rows by day and staging outcome."""
    return reconciliation.reconcile_staging(read_input(spark, data_dir, "ticks"))


def unloaded_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each archived snapshot was fully loaded into silver."""
    archive = read_input(spark, data_dir, "raw_envelopes")
    return reconciliation.reconcile_snapshots(
        archive, read_input(spark, data_dir, "ticks")
    )


def orphan_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List assets dropped from the facts for lack of a current version, with the reason."""
    history = read_input(spark, data_dir, "asset_history")
    return reconciliation.find_assets_without_version(
        load_input_prices(spark, data_dir), history
    )


def tick_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in each asset's hourly series, with the number of archived ticks in each."""
    gaps = reconciliation.find_series_gaps(load_input_prices(spark, data_dir))
    archived = explode_ticks(read_input(spark, data_dir, "raw_envelopes"))
    return reconciliation.with_recoverable_ticks(gaps, archived)


def asset_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validity range errors in the stored asset history."""
    return audit_history(read_input(spark, data_dir, "asset_history"))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types that the feed sent each day."""
    return feed.profile_fields(read_input(spark, data_dir, "feed_responses"))


def cast_failure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the archived values that cast to null, per numeric field."""
    return feed.count_cast_outcomes(read_input(spark, data_dir, "raw_envelopes"))


def feed_change_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ticks whose reported 24-hour change is inconsistent with the stored prices."""
    return feed.find_price_change_mismatches(read_input(spark, data_dir, "ticks"))
