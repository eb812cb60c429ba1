"""Market regime clustering, an unsupervised alternative to the rule-based signals."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, lit, to_date

from tickloom.ml.features import build_feature_vector
from tickloom.sources.scratch import materialize

# Clustering features per asset and day. Regimes are ordered by the first feature.
PROFILE_AGGREGATES = {
    "mean_rsi": "avg(rsi_24h)",
    "mean_z": "avg(nvl(z_score_24h, 0))",
    "mean_abs_z": "avg(abs(nvl(z_score_24h, 0)))",
}


def compute_daily_profiles(signals: DataFrame) -> DataFrame:
    """Compute the mean RSI, z-score and absolute z-score per asset and day."""
    grouped = signals.groupBy("asset_id", to_date("event_time").alias("event_date"))
    return grouped.agg(
        *(expr(sql).alias(name) for name, sql in PROFILE_AGGREGATES.items())
    )


def with_regime(profiles: DataFrame, num_regimes: int = 4, seed: int = 1) -> DataFrame:
    """Cluster standardised profiles by k-means, numbering the clusters by ascending mean RSI."""
    profiles = materialize(profiles)
    stats_template = "(avg({0}), if(min({0}) < max({0}), stddev_pop({0}), 0))"
    stats = profiles.selectExpr(*map(stats_template.format, PROFILE_AGGREGATES)).first()
    if not any(stddev for _, stddev in stats):
        return profiles.withColumn("regime", lit(0))

    scaled_exprs = [
        f"({name} - {mean!r}D) / {stddev!r}D" if stddev else "0D"
        for name, (mean, stddev) in zip(PROFILE_AGGREGATES, stats)
    ]
    features_df = profiles.select("*", build_feature_vector(scaled_exprs))
    model = KMeans(k=num_regimes, seed=seed, maxIter=50, tol=5e-3).fit(features_df)
    clustered = model.transform(features_df)
    rsi_by_cluster = dict(clustered.groupBy("prediction").avg("mean_rsi").collect())
    sorted_clusters = lit(sorted(rsi_by_cluster, key=rsi_by_cluster.get))
    regime = (array_position(sorted_clusters, col("prediction")) - 1).cast("int")
    return clustered.select(*profiles.columns, regime.alias("regime"))
