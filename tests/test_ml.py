"""Tests for the ML models, evaluated on held-out data."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, expr, isnotnull

from tests.builders import at, make_df
from tests.comparison import assert_same_rows, collect_records, values
from tests.settings import sample_dir
from tickloom import schemas
from tickloom.ml import forecasts, queries, regimes
from tickloom.ml.features import filter_from_cutoff, filter_labeled_before
from tickloom.models.indicators import SHORT_HORIZON
from tickloom.models.inputs import load_input_facts
from tickloom.models.queries import market_status
from tickloom.sources.scratch import materialize

LABEL = forecasts.DIRECTION_LABEL


@pytest.fixture(scope="module")
def facts(spark):
    return materialize(load_input_facts(spark, sample_dir("sf0.01")))


def join_z_score_baseline(scored_df, facts_df):
    baseline_df = facts_df.selectExpr("fact_sk", "nvl(z_score_24h, 0) AS z")
    return pd.DataFrame(collect_records(scored_df.join(baseline_df, "fact_sk")))


def roc_auc(scores, labels):
    positives = labels.sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (
        (rank_sum - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def log_loss(probabilities, labels):
    return -np.mean(
        labels * np.log(probabilities) + (1 - labels) * np.log(1 - probabilities)
    )


def fact(fact_sk, hours, label=None, **overrides):
    row = {
        "fact_sk": str(fact_sk),
        "event_time": at(hours),
        "price_usd": 2,
        "rsi_24h": 50,
    }
    return {**row, LABEL: label, **overrides}


def test_direction_model_is_competitive_with_z_score_baseline(facts):
    scored_pdf = join_z_score_baseline(
        forecasts.forecast_direction(facts, queries.TRAIN_CUTOFF), facts
    ).dropna()
    base_rate = (
        filter_labeled_before(facts, queries.TRAIN_CUTOFF, SHORT_HORIZON)
        .agg(avg(LABEL))
        .first()[0]
    )
    labels = scored_pdf[LABEL]
    assert roc_auc(scored_pdf.prob_up, labels) >= roc_auc(scored_pdf.z, labels) - 0.03
    assert log_loss(scored_pdf.prob_up, labels) <= 1.02 * log_loss(base_rate, labels)


def test_price_model_is_competitive_with_naive_forecast(facts):
    scored_pdf = join_z_score_baseline(
        forecasts.forecast_price(facts, queries.TRAIN_CUTOFF), facts
    ).dropna()
    scored_pdf = scored_pdf[scored_pdf[forecasts.NEXT_PRICE_LABEL] > 0]
    actual = (scored_pdf[forecasts.NEXT_PRICE_LABEL] / scored_pdf.price_usd).astype(
        float
    )
    predicted = scored_pdf.predicted_price_usd / scored_pdf.price_usd.astype(float)
    assert np.log(predicted / actual).abs().mean() <= 1.1 * np.log(actual).abs().mean()
    assert (
        predicted.rank().corr(actual.rank())
        >= scored_pdf.z.rank().corr(actual.rank()) - 0.08
    )


def test_walk_forward_backtest_trains_only_on_prior_weeks(facts):
    labeled_times = pd.Series(values(facts.where(isnotnull(LABEL)), "event_time"))
    weeks = join_z_score_baseline(
        forecasts.backtest_walk_forward(facts), facts
    ).groupby("week_start")
    assert len(weeks) == 3
    for week_start, week_pdf in weeks:
        train_count = (
            labeled_times < pd.Timestamp(week_start) - timedelta(hours=6.5)
        ).sum()
        assert set(week_pdf.training_rows) == {train_count}
        labels = week_pdf[LABEL]
        assert roc_auc(week_pdf.prob_up, labels) >= roc_auc(week_pdf.z, labels) - 0.04


def test_reversal_model_auc_is_well_above_chance(facts):
    model = forecasts.fit_reversal(
        filter_labeled_before(facts, queries.TRAIN_CUTOFF, SHORT_HORIZON)
    )
    holdout_df = filter_from_cutoff(facts, queries.TRAIN_CUTOFF).select(
        model.probability().alias("probability"),
        expr(forecasts.REVERSAL_LABEL).alias("reversed"),
    )
    scored_pdf = pd.DataFrame(collect_records(holdout_df)).dropna()
    assert roc_auc(scored_pdf.probability, scored_pdf.reversed) > 0.7


def test_reversal_forecast_adds_probabilities_to_current_signals(spark, awkward_dir):
    forecast_df = materialize(queries.trend_reversal_forecast(spark, awkward_dir))
    assert_same_rows(forecast_df, market_status(spark, awkward_dir))
    for trend, probability in values(forecast_df, "trend", "prob_reversal_6h"):
        assert 0 < probability < 1 if trend in ("up", "down") else probability is None


def test_training_excludes_labels_whose_horizon_reaches_cutoff(spark):
    rows = [fact(1, -6.5, 1), fact(2, -24.5, target_price_next_24h=9), fact(3, 0, 1)]
    facts_df = make_df(spark, schemas.INTRADAY, rows)
    direction_df = forecasts.forecast_direction(facts_df, at())
    assert values(direction_df, "fact_sk", "prob_up", "predicted_direction") == [
        ("3", 0.5, 1)
    ]
    assert values(forecasts.forecast_price(facts_df, at()), "predicted_price_usd") == [
        2
    ]


@pytest.mark.parametrize("labels", [(1, 1), (0, 1)], ids=["one label", "separable"])
def test_probabilities_stay_strictly_between_zero_and_one(spark, labels):
    rows = [fact(n, -99, labels[n % 2], z_score_24h=n % 2 * 1e-9) for n in range(40)]
    rows += [
        fact("huge", 1, z_score_24h=1e9, pct_change_since_last=1e20),
        fact("nulls", 1),
    ]
    scored_df = forecasts.forecast_direction(
        make_df(spark, schemas.INTRADAY, rows), at()
    )
    assert [0 < probability < 1 for probability in values(scored_df, "prob_up")] == [
        True,
        True,
    ]


def test_price_forecast_is_bounded_for_out_of_distribution_features(spark):
    rows = [
        fact(n, -99, z_score_24h=n * 1e-12, target_price_next_24h=n + 1)
        for n in range(9)
    ]
    rows += [fact("high", 1, z_score_24h=9), fact("low", 1, z_score_24h=-9)]
    scored_df = forecasts.forecast_price(make_df(spark, schemas.INTRADAY, rows), at())
    assert [1 < price < 4 for price in values(scored_df, "predicted_price_usd")] == [
        True,
        True,
    ]


def test_regime_clusters_have_lower_inertia_than_rsi_quartiles(spark):
    daily_pdf = pd.DataFrame(
        collect_records(queries.market_regime_clusters(spark, sample_dir("sf0.01")))
    )
    features = daily_pdf[list(regimes.PROFILE_AGGREGATES)].apply(
        lambda x: (x - x.mean()) / x.std(ddof=0)
    )
    centroids = features.groupby(daily_pdf.regime).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    assert centroids.mean_rsi.is_monotonic_increasing

    def compute_inertia(groups):
        return (
            ((features - features.groupby(groups).transform("mean")) ** 2).sum().sum()
        )

    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (distances.argmin(axis=1) == daily_pdf.regime).mean() >= 0.95
    quartiles = pd.qcut(daily_pdf.mean_rsi.rank(method="first"), 4, labels=False)
    assert compute_inertia(daily_pdf.regime) < compute_inertia(quartiles)


@pytest.mark.parametrize(
    "rsis, expected", [([], []), ([5, 5], [0, 0]), ([9, 1, 9], [0, 1, 1])]
)
def test_regime_ids_start_at_zero_with_fewer_points_than_clusters(
    spark, rsis, expected
):
    profiles_df = make_df(
        spark,
        dict.fromkeys(regimes.PROFILE_AGGREGATES, "double"),
        [(r, 0, 0) for r in rsis],
    )
    assert values(regimes.with_regime(profiles_df), "regime") == expected
