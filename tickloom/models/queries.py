"""Predefined queries for each star schema model, over the tables in a data directory."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tickloom.functions.times import HOUR
from tickloom.models import facts, history, indicators, status
from tickloom.models.calendar import build_calendar_from_ticks
from tickloom.models.inputs import load_input_facts, load_input_prices
from tickloom.models.staging import build_staged_prices, with_price_key
from tickloom.operators.timeseries import Feature, with_features
from tickloom.sources.inputs import read_input
from tickloom.sources.lakehouse import Lakehouse
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import Table, publish_view

RUN_TIME = datetime(2026, 1, 12, 1, tzinfo=timezone.utc)
STATUS_AS_OF = datetime(2026, 1, 8, tzinfo=timezone.utc)
SPAN_HOURS = (6, 72, 168)

_PRICE_ID_COLUMNS = ("price_sk", "asset_id", "event_time")


def stage_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one fixed-point price per asset and second as the ``silver_prices`` view."""
    return publish_view(
        build_staged_prices(read_input(spark, data_dir, "ticks")), "silver", "prices"
    )


def rolling_stats_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 24-hour moving average, standard deviation and z-score for each price."""
    return _build_keyed_features(
        spark, data_dir, indicators.rolling_stats()
    ).selectExpr(
        *_PRICE_ID_COLUMNS,
        "price_usd",
        "price_count_24h AS price_count",
        "ma_24h_usd",
        "stddev_24h_usd",
        "z_score_24h",
    )


def multi_span_z_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages and z-scores over six-hour, three-day and one-week windows."""
    features = [indicators.rolling_stats(hours * HOUR) for hours in SPAN_HOURS]
    columns = [
        name
        for hours in SPAN_HOURS
        for name in (f"ma_{hours}h_usd", f"z_score_{hours}h")
    ]
    return _build_keyed_features(spark, data_dir, *features).select(
        *_PRICE_ID_COLUMNS, *columns
    )


def momentum_6h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each price and volume with the values about six hours earlier."""
    feature = indicators.momentum()
    return _build_keyed_features(spark, data_dir, feature).select(
        *_PRICE_ID_COLUMNS, *feature.outputs
    )


def relative_strength_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each price's six-hour gain and loss, and the 24-hour relative strength index."""
    feature = indicators.relative_strength()
    return _build_keyed_features(spark, data_dir, feature).select(
        *_PRICE_ID_COLUMNS, *feature.outputs
    )


def forward_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each price with the prices about 6 and 24 hours later, and the six-hour direction."""
    return _build_keyed_features(spark, data_dir, *indicators.LABEL_FEATURES).select(
        *_PRICE_ID_COLUMNS,
        "price_usd",
        "target_price_next_6h",
        "target_price_next_24h",
        "target_direction_next_6h",
    )


def tick_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price with its point-in-time dashboard signal."""
    signals = with_price_key(
        indicators.with_signals(load_input_prices(spark, data_dir))
    )
    return signals.select(*_PRICE_ID_COLUMNS, *status.INDICATORS, "signal")


def latest_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's latest symbol, name and explorer."""
    return history.get_latest_metadata(read_input(spark, data_dir, "ticks"))


def snapshot_asset_history(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Merge the latest metadata into the history table and report the action for each version."""
    table = Lakehouse.in_scratch_space(spark).history
    input_history = read_input(spark, data_dir, "asset_history")
    asset_history = _rebuild_table(table, input_history)
    merged = _rebuild_table(
        table,
        history.scd2_apply(asset_history, latest_metadata(spark, data_dir), run_time),
    )
    action = expr("""
        CASE WHEN was_open IS NULL THEN 'opened'
             WHEN was_open AND valid_to IS NOT NULL THEN 'closed'
             ELSE 'kept' END AS action""")
    previous_states = input_history.selectExpr(
        "asset_sk", "valid_to IS NULL AS was_open"
    )
    return merged.join(previous_states, "asset_sk", "left").select(
        *merged.columns, action
    )


def replay_asset_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a lost history table as the scheduled runs would have recorded it."""
    replayed = history.replay_history(
        read_input(spark, data_dir, "ticks"), read_input(spark, data_dir, "build_runs")
    )
    return _rebuild_table(
        Lakehouse.in_scratch_space(spark).history, replayed
    ).selectExpr(
        "asset_id",
        "valid_from",
        "valid_to",
        "symbol",
        "name",
        "explorer",
        "updated_at",
        history.IS_CURRENT,
    )


def asset_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored history with an ``is_current`` flag as the ``gold_assets`` view."""
    asset_history = read_input(spark, data_dir, "asset_history")
    return publish_view(history.build_asset_dimension(asset_history), "gold", "assets")


def prices_with_version_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each price to the asset symbol and name valid at its event time."""
    prices = load_input_prices(spark, data_dir).select(
        "asset_id", "event_time", "price_usd"
    )
    joined = history.join_version_as_of(
        prices, read_input(spark, data_dir, "asset_history")
    )
    return with_price_key(joined).select("price_sk", *joined.columns)


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the calendar dimension from the first price date to a year after the last."""
    calendar = build_calendar_from_ticks(read_input(spark, data_dir, "ticks"))
    return _rebuild_table(Lakehouse.in_scratch_space(spark).calendar, calendar)


def latest_prices_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table containing each current asset's latest price."""
    asset_history = read_input(spark, data_dir, "asset_history")
    latest = facts.build_latest_prices_from_ticks(
        read_input(spark, data_dir, "ticks"), asset_history
    )
    return _rebuild_table(Lakehouse.in_scratch_space(spark).latest_prices, latest)


def intraday_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the intraday fact table with indicators, labels and time features per staged price."""
    return _rebuild_table(
        Lakehouse.in_scratch_space(spark).intraday, load_input_facts(spark, data_dir)
    )


def star_view(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Join the fact to its dimensions after a later SCD2 merge has closed some asset versions."""
    asset_history = read_input(spark, data_dir, "asset_history")
    merged = history.scd2_apply(
        asset_history, latest_metadata(spark, data_dir), run_time
    )
    return facts.join_dimensions(
        load_input_facts(spark, data_dir),
        materialize(history.build_asset_dimension(merged)),
        materialize(build_calendar_from_ticks(read_input(spark, data_dir, "ticks"))),
    )


def market_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest trading signal for each current asset."""
    asset_history = read_input(spark, data_dir, "asset_history")
    latest = facts.compute_latest_features(
        read_input(spark, data_dir, "ticks"), asset_history
    )
    return status.status_by_asset(latest, asset_history)


def market_status_by_symbol(
    spark: SparkSession, data_dir: str, as_of: datetime = STATUS_AS_OF
) -> DataFrame:
    """Return the signal for each ticker symbol at the ``as_of`` timestamp."""
    asset_history = read_input(spark, data_dir, "asset_history")
    latest = facts.compute_latest_features(
        read_input(spark, data_dir, "ticks"), asset_history, as_of
    )
    return status.status_by_symbol(latest, asset_history, as_of)


def market_status_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one signal per calendar day, averaging all assets at that day's latest timestamp."""
    calendar = build_calendar_from_ticks(read_input(spark, data_dir, "ticks"))
    return status.status_by_day(load_input_facts(spark, data_dir), calendar)


def _build_keyed_features(
    spark: SparkSession, data_dir: str, *features: Feature
) -> DataFrame:
    return with_price_key(with_features(load_input_prices(spark, data_dir), features))


def _rebuild_table(table: Table, df: DataFrame) -> DataFrame:
    table.overwrite(df)
    return table.read()
