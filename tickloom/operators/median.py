"""Exact medians of groups of any size, without sorting or shuffling their rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tickloom.operators.skew import MAX_GROUP_ROWS, join_lookup
from tickloom.sources.scratch import materialize

# Bounds are unknown on the first pass, so use log-scale buckets that grow by about 6 percent each.
_LOGARITHMIC_BUCKET = "floor(16 * signum(value) * (ln(abs(value) + 1e-6) - ln(1e-6)))"
_LINEAR_BUCKET = "if(low < high, floor((value - low) / (high - low) * 1024), 0)"


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of ``value_col`` per group as ``output_col``.

    Values must be finite and keys non-null. Spark's built-in median holds every distinct value of
    a group in one task's memory. To avoid that, histograms first narrow each group to a range with
    few rows around the median. Clamping the other values to that range preserves the median.
    ``df`` is scanned at least twice, so materialize it if it is expensive to compute.
    """
    values = df.selectExpr(*keys, f"double({value_col}) AS value").filter(
        "value IS NOT NULL"
    )
    clamped, bucket_sql = values, _LOGARITHMIC_BUCKET
    while True:
        bounds = materialize(_find_median_bounds(clamped, keys, bucket_sql))
        clamped = join_lookup(values, bounds, keys).withColumn(
            "value", expr("least(greatest(value, low), high)")
        )
        if bounds.filter(f"open_rows > {MAX_GROUP_ROWS.of(df.sparkSession)}").isEmpty():
            break
        # The lower and upper bounds fall in different buckets, so every pass narrows the range.
        bucket_sql = _LINEAR_BUCKET
    value_counts = clamped.groupBy(*keys, "value").count()
    return value_counts.groupBy(*keys).agg(
        expr("percentile(value, 0.5, count)").alias(output_col)
    )


def _find_median_bounds(
    values: DataFrame, keys: Sequence[str], bucket_sql: str
) -> DataFrame:
    """Return each group's ``low`` and ``high`` median bounds and its unresolved row count."""
    group_window = Window.partitionBy(*keys)
    histogram = (
        values.groupBy(*keys, expr(bucket_sql).alias("bucket"))
        .agg(
            expr("count(*) AS n"),
            expr("min(value) AS least"),
            expr("max(value) AS most"),
        )
        .withColumns(
            {
                "reach": F.sum("n").over(group_window.orderBy("bucket")),
                "total": F.sum("n").over(group_window),
            }
        )
        .selectExpr(
            "*",
            "(total + 1) div 2 BETWEEN reach - n + 1 AND reach AS has_lower",
            "total div 2 + 1 BETWEEN reach - n + 1 AND reach AS has_upper",
        )
    )
    # Middle values in different buckets are the lower bucket's max and the upper bucket's min.
    return histogram.groupBy(*keys).agg(
        expr("min(if(has_upper, least, most)) FILTER (WHERE has_lower) AS low"),
        expr("max(if(has_lower, most, least)) FILTER (WHERE has_upper) AS high"),
        expr("max(if(has_lower AND has_upper AND least < most, n, 0)) AS open_rows"),
    )
