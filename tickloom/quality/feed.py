"""Feed profiling: schema drift, numeric cast failures and implausible prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tickloom.functions.keys import has_valid_key
from tickloom.functions.numbers import is_finite, parse_number_sql, pct_change
from tickloom.functions.times import DAY
from tickloom.ingest.responses import (
    deduplicate_responses,
    may_exceed_parser_limits,
    parse_bodies,
    reparse_bodies,
)
from tickloom.models.indicators import TOLERANCE
from tickloom.models.staging import price_series
from tickloom.operators.asof import as_of_join
from tickloom.operators.literals import literal_table
from tickloom.schemas import FEED_FIELDS
from tickloom.sources.scratch import materialize

NUMERIC_FIELDS = {
    field: dtype for field, (_, dtype) in FEED_FIELDS.items() if dtype != "string"
}
CAST_OUTCOMES = ("missing", "blank", "parsed", "failed")

_JSON_TYPE = """
    CASE substring_index(coalesce(schema_of_variant(value), 'VOID'), '<', 1)
         WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null'
         WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END"""


def profile_fields(responses: DataFrame) -> DataFrame:
    """Count the asset objects in valid responses by day, field and JSON type."""
    parsed = parse_bodies(deduplicate_responses(responses))
    objects = "try_variant_get(document, '$.data', 'array<map<string, variant>>')"
    types = f"transform({objects}, fields -> transform_values(fields, (_, value) -> {_JSON_TYPE}))"
    reparsed = reparse_bodies(parsed.filter(may_exceed_parser_limits()).select("body"))
    counts = materialize(
        parsed.selectExpr("event_time", f"{types} AS field_types")
        .union(reparsed.select("event_time", "reading.field_types"))
        .selectExpr(
            "date(event_time) AS event_date",
            "explode(if(event_time IS NULL, NULL, field_types)) AS fields",
        )
        .filter("fields IS NOT NULL")
        .selectExpr(
            "event_date", "posexplode_outer(fields) AS (place, field_name, json_type)"
        )
        .groupBy("event_date", "field_name", "json_type")
        # Count each object once: at its first field, or at its null row if it has no fields.
        .agg(
            expr("count(*) AS occurrences"),
            expr("count_if(nvl(place, 0) = 0) AS objects"),
        )
    )
    daily_totals = counts.groupBy("event_date").agg(
        F.sum("objects").alias("day_objects")
    )
    return (
        counts.filter("field_name IS NOT NULL")
        .join(daily_totals, "event_date")
        .withColumn("share", expr("occurrences / day_objects"))
        .withColumn("is_declared", col("field_name").isin(*FEED_FIELDS))
        .drop("objects", "day_objects")
    )


def count_cast_outcomes(envelopes: DataFrame) -> DataFrame:
    """Count the ``CAST_OUTCOMES`` per numeric field and report its most frequent failed value."""
    stack_args = ", ".join(
        f"'{field}', asset.{field}, {parse_number_sql(f'asset.{field}', dtype)} IS NOT NULL"
        for field, dtype in NUMERIC_FIELDS.items()
    )
    outcome_counts = (
        envelopes.selectExpr("explode(data) AS asset")
        .selectExpr(
            f"stack({len(NUMERIC_FIELDS)}, {stack_args}) AS (field_name, text, parses)"
        )
        .selectExpr(
            "field_name",
            """CASE WHEN text IS NULL THEN 'missing' WHEN parses THEN 'parsed'
                    WHEN trim(text) = '' THEN 'blank' ELSE 'failed' END AS outcome""",
            "if(outcome = 'failed', text, NULL) AS failed_text",
        )
        .groupBy("field_name", "outcome", "failed_text")
        .count()
    )
    all_fields = literal_table(
        envelopes.sparkSession, zip(NUMERIC_FIELDS), {"field_name": "string"}
    )
    top_failure = (
        "min_by(failed_text, (-count, failed_text)) FILTER (WHERE outcome = 'failed')"
    )
    return (
        outcome_counts.unionByName(all_fields, allowMissingColumns=True)
        .groupBy("field_name")
        .agg(
            *(
                expr(f"sum(if(outcome = '{o}', count, 0)) AS {o}_count")
                for o in CAST_OUTCOMES
            ),
            expr(top_failure).alias("top_failed_text"),
        )
    )


def find_price_change_mismatches(
    ticks: DataFrame, max_pct_points: float = 5
) -> DataFrame:
    """Find ticks whose reported and observed 24-hour changes differ by over ``max_pct_points``.

    The baseline is the asset's latest staged price from about a day earlier, if it is positive.
    """
    columns = [
        "snapshot_id",
        "asset_id",
        "event_time",
        "price_usd",
        "change_percent_24h",
    ]
    valid_ticks = ticks.filter(
        has_valid_key() & is_finite("price_usd") & is_finite("change_percent_24h")
    )
    with_baseline = as_of_join(
        valid_ticks.select(*columns),
        price_series(ticks).select("asset_id", "event_time", "price_usd"),
        ["asset_id"],
        col("event_time") - lit(DAY - TOLERANCE),
        "event_time",
        tolerance=2 * TOLERANCE,
        width=DAY / 4,
    )
    return (
        with_baseline.selectExpr(*columns, "match.price_usd AS base_price_usd")
        .withColumn("observed_change", pct_change("price_usd", "base_price_usd"))
        .filter(f"abs(observed_change - change_percent_24h) > {max_pct_points}")
    )
