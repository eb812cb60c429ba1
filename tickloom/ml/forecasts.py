"""Direction, price and trend reversal forecasts from the feature fact table."""

from dataclasses import replace
from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    date_from_unix_date,
    exp,
    expr,
    isnotnull,
    lit,
    trunc,
    unix_date,
    when,
)

from tickloom.ml import features
from tickloom.ml.features import (
    INDICATOR_INPUTS,
    filter_from_cutoff,
    filter_labeled_before,
)
from tickloom.ml.linear import (
    LinearModel,
    compute_lda_weights,
    fit_least_squares,
    fit_logistic,
    moment_sums,
    to_probability,
)
from tickloom.models.indicators import LONG_HORIZON, SHORT_HORIZON, TOLERANCE
from tickloom.models.status import INDICATORS, status_by_asset
from tickloom.operators.latest import keep_latest
from tickloom.operators.literals import literal_table
from tickloom.schemas import FACT_INDICATORS
from tickloom.sources.scratch import materialize

DIRECTION_LABEL = "target_direction_next_6h"
NEXT_PRICE_LABEL = "target_price_next_24h"

# Log returns are soft-clipped to this limit so that price spikes do not dominate the fit.
MAX_LOG_RETURN = 0.25
_LOG_RETURN = f"""
    if({NEXT_PRICE_LABEL} > 0,
       {MAX_LOG_RETURN} * tanh(ln(double({NEXT_PRICE_LABEL}) / price_usd) / {MAX_LOG_RETURN}), NULL)"""

# The trend indicates whether the price is above or below its moving average. A reversal means the
# price six hours later is on the opposite side of that same average.
_TREND = "sign(nvl(z_score_24h, 0))"
REVERSAL_LABEL = (
    f"if({_TREND} = 0, NULL, int({_TREND} * (target_price_next_6h - ma_24h_usd) < 0))"
)
# Distance from the average, RSI and price momentum in the trend's direction, and volume momentum.
REVERSAL_INPUTS = (
    f"abs({features.Z_SCORE})",
    f"{_TREND} * {features.SCALED_RSI}",
    f"{_TREND} * {features.PRICE_MOMENTUM}",
    features.VOLUME_MOMENTUM,
)


def fit_direction(facts: DataFrame, cutoff: datetime) -> LinearModel:
    """Fit a six-hour direction classifier on the labels available at ``cutoff``."""
    return fit_logistic(
        filter_labeled_before(facts, cutoff, SHORT_HORIZON),
        INDICATOR_INPUTS,
        DIRECTION_LABEL,
    )


def forecast_direction(intraday: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the probability of a price rise for rows from ``cutoff`` on, training on earlier rows."""
    facts = materialize(
        intraday.select("fact_sk", "event_time", DIRECTION_LABEL, *FACT_INDICATORS)
    )
    return (
        filter_from_cutoff(facts, cutoff)
        .withColumn("prob_up", fit_direction(facts, cutoff).probability())
        .withColumn("predicted_direction", expr("int(prob_up >= 0.5)"))
        .drop(*FACT_INDICATORS)
    )


def forecast_price(intraday: DataFrame, cutoff: datetime) -> DataFrame:
    """Forecast the price 24 hours ahead for rows at or after ``cutoff`` with a positive price.

    The target is the log return, so one model serves assets at every price level. The intercept
    only reflects market drift during the training period, so it is excluded from predictions.
    """
    columns = ["fact_sk", "event_time", "price_usd", NEXT_PRICE_LABEL]
    facts = materialize(
        intraday.filter("price_usd > 0").select(*columns, *FACT_INDICATORS)
    )
    model = fit_least_squares(
        filter_labeled_before(facts, cutoff, LONG_HORIZON),
        INDICATOR_INPUTS,
        _LOG_RETURN,
    )
    predicted = col("price_usd") * exp(
        replace(model, intercept=0.0).score(MAX_LOG_RETURN)
    )
    return filter_from_cutoff(facts, cutoff).select(
        *columns, predicted.alias("predicted_price_usd")
    )


def backtest_walk_forward(intraday: DataFrame) -> DataFrame:
    """Score each week's labeled rows with a model trained only on labels known before that week.

    A single pass aggregates moments by the week in which each label became available. Cumulative
    sums give each week's training statistics, so the number of passes is independent of the
    number of weeks.
    """
    label_available_at = col("event_time") + lit(SHORT_HORIZON + TOLERANCE)
    facts = materialize(
        intraday.filter(isnotnull(DIRECTION_LABEL)).select(
            "fact_sk",
            DIRECTION_LABEL,
            array(lit(1.0), *map(expr, INDICATOR_INPUTS)).alias("inputs"),
            unix_date(trunc("event_time", "week")).alias("week"),
            unix_date(trunc(label_available_at, "week")).alias("known_in"),
        )
    )
    num_inputs = len(INDICATOR_INPUTS) + 1
    weekly_sums = (
        facts.groupBy("week", "known_in", DIRECTION_LABEL)
        .agg(moment_sums("inputs", num_inputs))
        .collect()
    )
    pending = sorted(weekly_sums, key=lambda row: -row.known_in)
    moments = np.zeros((2, num_inputs, num_inputs))
    models = []
    for week in sorted({row.week for row in weekly_sums}):
        while pending and pending[-1].known_in < week:
            row = pending.pop()
            moments[row[DIRECTION_LABEL]] += row.moments
        if training_rows := int(moments[:, 0, 0].sum()):
            models.append((week, training_rows, compute_lda_weights(moments)))
    schema = {"week": "int", "training_rows": "bigint", "weights": "array<double>"}
    weekly_models = broadcast(literal_table(facts.sparkSession, models, schema))
    log_odds = expr(
        " + ".join(f"weights[{i}] * inputs[{i}]" for i in range(num_inputs))
    )
    return facts.join(weekly_models, "week").select(
        "fact_sk",
        date_from_unix_date("week").alias("week_start"),
        DIRECTION_LABEL,
        "training_rows",
        to_probability(log_odds).alias("prob_up"),
    )


def fit_reversal(facts: DataFrame) -> LinearModel:
    """Fit a six-hour trend reversal classifier on all labeled rows."""
    return fit_logistic(facts, REVERSAL_INPUTS, REVERSAL_LABEL)


def forecast_reversals(intraday: DataFrame, history: DataFrame) -> DataFrame:
    """Return each current asset's signal, ``trend`` and reversal probability.

    The trend is 'up', 'down' or 'flat' (the price is null or equals its moving average). Flat
    trends have no forecast. ``expected_turn`` is the new direction when the reversal probability
    is at least 0.5.
    """
    columns = {
        "asset_sk",
        "event_time",
        "target_price_next_6h",
        *INDICATORS,
        *FACT_INDICATORS,
    }
    facts = materialize(intraday.select(*sorted(columns)))
    probability = when(expr(f"{_TREND} <> 0"), fit_reversal(facts).probability())
    latest_per_version = keep_latest(facts, ["asset_sk"]).join(history, "asset_sk")
    forecasts = latest_per_version.select(
        "asset_id",
        "event_time",
        expr(
            f"CASE {_TREND} WHEN 1 THEN 'up' WHEN -1 THEN 'down' ELSE 'flat' END AS trend"
        ),
        probability.alias("prob_reversal_6h"),
    )
    expected_turn = "if(prob_reversal_6h >= 0.5, if(trend = 'up', 'down', 'up'), NULL) AS expected_turn"
    return (
        status_by_asset(facts, history)
        .join(
            keep_latest(forecasts, ["asset_id"]).drop("event_time"), "asset_id", "left"
        )
        .selectExpr("*", expected_turn)
    )
