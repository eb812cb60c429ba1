"""Predefined build and merge jobs over a data directory, each run in a new scratch lakehouse."""

from dataclasses import replace
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, dayofweek, expr

from tickloom import schemas
from tickloom.functions.times import HOUR, date_key, time_features
from tickloom.ingest.silver import backfill_lake, load_ticks
from tickloom.models.history import join_current_version
from tickloom.models.queries import RUN_TIME
from tickloom.models.staging import build_staged_prices
from tickloom.operators.skew import join_lookup
from tickloom.plans import build, incremental, publishing
from tickloom.plans.merging import merge_and_report, merge_into
from tickloom.sources.inputs import read_input
from tickloom.sources.lakehouse import Lakehouse, count_rows_and_days
from tickloom.sources.tables import Table

NEXT_RUN_TIME = datetime(2026, 1, 14, 1, tzinfo=timezone.utc)
FEED_RUN_TIME = datetime(2026, 1, 17, 1, tzinfo=timezone.utc)

_DAY_COLUMNS = {"assets": "valid_from", "calendar": "full_date"}


def build_star_schema(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the full build and return control totals for each published table and day."""
    published = build.build_warehouse(
        read_input(spark, data_dir, "ticks"),
        Lakehouse.in_scratch_space(spark),
        run_time,
        initial_history=read_input(spark, data_dir, "asset_history"),
    )
    return reduce(
        DataFrame.union, (_compute_daily_totals(published[m], m) for m in build.MODELS)
    )


def gated_build(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run a build gated on the source checks, quarantine the bad ticks, and retry without them."""
    ticks = read_input(spark, data_dir, "ticks")
    history = read_input(spark, data_dir, "asset_history")
    lake = Lakehouse.in_scratch_space(spark)
    retry_lake = Lakehouse.in_scratch_space(spark)
    first = build.build_if_source_passes(ticks, lake, run_time, initial_history=history)
    valid_ticks = build.quarantine_bad_ticks(ticks, retry_lake)
    second = build.build_if_source_passes(
        valid_ticks, retry_lake, run_time, initial_history=history
    )
    return first.selectExpr("1 AS attempt", "*").union(
        second.selectExpr("2 AS attempt", "*")
    )


def hourly_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, load the new ticks, stop the next build after the ``assets`` step, and restart it.

    Returns every asset version with its intraday row count and latest price.
    """
    lake = Lakehouse.in_scratch_space(spark)
    history = read_input(spark, data_dir, "asset_history")
    load_ticks(lake.silver, read_input(spark, data_dir, "ticks"), load_id="ticks")
    build.build_warehouse(lake.silver.read(), lake, RUN_TIME, initial_history=history)

    load_ticks(
        lake.silver, read_input(spark, data_dir, "new_ticks"), load_id="new_ticks"
    )
    build.build_warehouse(lake.silver.read(), lake, NEXT_RUN_TIME, stop_after="assets")
    reopened = Lakehouse(spark, lake.root)
    published = build.build_warehouse(reopened.silver.read(), reopened, NEXT_RUN_TIME)

    counts = (
        published["intraday"].groupBy("asset_sk").agg(count("*").alias("intraday_rows"))
    )
    return (
        published["assets"]
        .select("asset_sk", "asset_id", "valid_from", "valid_to")
        .join(counts, "asset_sk", "left")
        .fillna(0, "intraday_rows")
        .join(_select_latest_prices(published["latest_prices"]), "asset_sk", "left")
    )


def feed_to_signals(
    spark: SparkSession, data_dir: str, run_time: datetime = FEED_RUN_TIME
) -> DataFrame:
    """Process the feed responses end to end and return each asset's current signal."""
    responses = read_input(spark, data_dir, "feed_responses")
    overview = build.run_from_feed(
        responses, Lakehouse.in_scratch_space(spark), run_time
    )
    return overview.drop("labelled_rows", "avg_rsi")


def serve_signals(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build, then query the published signals from a new session given only the lakehouse path."""
    lake = Lakehouse.in_scratch_space(spark)
    ticks, history = (
        read_input(spark, data_dir, name) for name in ("ticks", "asset_history")
    )
    build.build_warehouse(ticks, lake, run_time, initial_history=history)
    dashboard_session = spark.newSession()
    publishing.register_lakehouse_views(Lakehouse(dashboard_session, lake.root))
    return dashboard_session.sql("SELECT * FROM gold_signals")


def build_from_tick_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build from the existing and new tick files in place, and reconcile row counts per asset."""
    paths = [f"{data_dir}/{name}.parquet" for name in ("ticks", "new_ticks")]
    published = build.build_from_files(
        paths, Lakehouse.in_scratch_space(spark), NEXT_RUN_TIME
    )
    source_counts = (
        published["ticks"].groupBy("asset_id").agg(count("*").alias("source_rows"))
    )
    grouped_facts = published["intraday"].groupBy("asset_sk")
    fact_totals = grouped_facts.agg(
        count("*").alias("fact_rows"),
        F.min("event_time").alias("first_event_time"),
        avg("rsi_24h").alias("avg_rsi"),
    )
    result = (
        published["assets"]
        .select("asset_id", "asset_sk", "symbol", "name")
        .join(source_counts, "asset_id")
        .join(fact_totals, "asset_sk", "left")
        .fillna(0, "fact_rows")
        .join(_select_latest_prices(published["latest_prices"]), "asset_sk", "left")
    )
    return result.selectExpr("asset_id", "* EXCEPT (asset_id)")


def backfill_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, backfill the archive and build again. Returns the facts joined to their dimensions."""
    lake = Lakehouse.in_scratch_space(spark)
    history = read_input(spark, data_dir, "asset_history")
    load_ticks(lake.silver, read_input(spark, data_dir, "ticks"), load_id="ticks")
    build.build_warehouse(lake.silver.read(), lake, RUN_TIME, initial_history=history)
    backfill_lake(lake, read_input(spark, data_dir, "raw_envelopes"), RUN_TIME + HOUR)
    published = build.build_warehouse(lake.silver.read(), lake, RUN_TIME + 2 * HOUR)

    assets = published["assets"]
    latest = published["latest_prices"].selectExpr(
        "asset_id", "event_time AS latest_time"
    )
    current = join_current_version(latest, assets, "symbol").drop("asset_sk")
    versions = assets.select("asset_sk", "asset_id").join(current, "asset_id", "left")
    facts = join_lookup(published["intraday"], versions, ["asset_sk"])
    days = published["calendar"].select("date_key", "full_date")
    return join_lookup(facts, days, ["date_key"], "left").selectExpr(
        "fact_sk",
        "asset_id",
        "symbol AS current_symbol",
        "full_date",
        "event_time",
        "price_usd",
        "ma_24h_usd",
        *schemas.FACT_INDICATORS,
        *(name for name in schemas.INTRADAY if name.startswith("target_")),
        "event_time <=> latest_time AS is_latest",
    )


def refresh_intraday_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table, refresh its last 72 hours with new ticks, and report row actions."""
    table = _create_fact_table(spark, data_dir)
    ticks = read_input(spark, data_dir, "ticks").union(
        read_input(spark, data_dir, "new_ticks")
    )
    history = read_input(spark, data_dir, "asset_history")
    updates = incremental.get_updates_since_watermark(table, ticks, history)
    return merge_and_report(table, updates, "fact_sk")


def drift_after_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the fact table and report the daily drift caused by late-arriving ticks."""
    table = _create_fact_table(spark, data_dir)
    ticks = read_input(spark, data_dir, "ticks").union(
        read_input(spark, data_dir, "new_ticks")
    )
    history = read_input(spark, data_dir, "asset_history")
    incremental.refresh_intraday(table, ticks, history)
    return incremental.compute_fact_drift(table.read(), ticks, history)


def repair_intraday_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table, then repair it for new ticks of any age to match a full rebuild."""
    table = _create_fact_table(spark, data_dir)
    new_ticks = read_input(spark, data_dir, "new_ticks")
    ticks = read_input(spark, data_dir, "ticks").union(new_ticks)
    history = read_input(spark, data_dir, "asset_history")
    incremental.repair_intraday(table, ticks, new_ticks, history)
    return table.read()


def upsert_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged prices, upsert prices from the new ticks, and report each row's action."""
    stored, updates = (
        build_staged_prices(read_input(spark, data_dir, name)).withColumn(
            "date_key", date_key()
        )
        for name in ("ticks", "new_ticks")
    )
    schema = {**schemas.PRICES, "date_key": "string"}
    table = Lakehouse.in_scratch_space(spark).table("silver/prices", schema, "date_key")
    row_and_day_counts = count_rows_and_days(read_input(spark, data_dir, "ticks"))
    table.overwrite(table.arrange(stored, *row_and_day_counts), arranged=True)
    return merge_and_report(table, updates, "price_sk").drop("date_key")


def sync_fact_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a price fact table with its old schema, then merge new ticks with schema evolution.

    The new schema drops the volume, changes ``day_of_week`` to a string and adds ``hour_of_day``.
    """
    common_columns = [col("price_sk").alias("fact_sk"), "event_time", "price_usd"]
    old_rows = build_staged_prices(read_input(spark, data_dir, "ticks")).select(
        *common_columns, "volume_usd_24h", dayofweek("event_time").alias("day_of_week")
    )
    new_rows = (
        build_staged_prices(read_input(spark, data_dir, "new_ticks"))
        .withColumns(time_features())
        .select(*common_columns, "day_of_week", "hour_of_day")
    )
    old_table = Lakehouse.in_scratch_space(spark).table(
        "gold/price_fact", dict(old_rows.dtypes)
    )
    old_table.overwrite(old_rows)
    table = replace(old_table, layout=dict(new_rows.dtypes))
    merge_into(table, new_rows, "fact_sk")
    return table.read()


def _select_latest_prices(latest_prices: DataFrame) -> DataFrame:
    return latest_prices.selectExpr(
        "asset_sk", "event_time AS latest_event_time", "price_usd AS latest_price_usd"
    )


def _create_fact_table(spark: SparkSession, data_dir: str) -> Table:
    table = Lakehouse.in_scratch_space(spark).intraday
    ticks, history = (
        read_input(spark, data_dir, name) for name in ("ticks", "asset_history")
    )
    incremental.build_intraday(table, ticks, history)
    return table


def _compute_daily_totals(df: DataFrame, model: str) -> DataFrame:
    version_count_sql = "count(DISTINCT asset_sk)" if "asset_sk" in df.columns else "0L"
    price_sum_sql = "sum(price_usd)" if "price_usd" in df.columns else "NULL"
    return (
        df.groupBy(date_key(_DAY_COLUMNS.get(model, "event_time")).alias("date_key"))
        .agg(
            expr("count(*) AS row_count"),
            expr(f"{version_count_sql} AS version_count"),
            expr(f"CAST({price_sum_sql} AS decimal(38,8)) AS price_sum"),
        )
        .selectExpr(f"'{model}' AS table_name", "*")
    )
