"""Not-null and foreign-key checks, and the check suites for silver and the latest prices."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
)

from tickloom.operators.skew import join_lookup

REQUIRED_IN_TICKS = ("asset_id", "symbol", "price_usd")
REQUIRED_IN_LATEST_PRICES = ("asset_id", "date_key", "price_usd", "processed_at")


def is_missing(df: DataFrame, column: str) -> Column:
    """Return true for nulls and empty strings. NaN and whitespace do not count as missing."""
    is_string = dict(df.dtypes)[column] == "string"
    return expr(f"{column} IS NULL OR {column} = ''") if is_string else isnull(column)


def is_bad_tick(ticks: DataFrame) -> Column:
    """Return true for a tick that fails any of the source checks."""
    return greatest(*(is_missing(ticks, column) for column in REQUIRED_IN_TICKS))


def run_table_checks(
    df: DataFrame,
    table_name: str,
    not_null: Sequence[str] = (),
    foreign_keys: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run a table's checks in a single pass and return one result row per check.

    ``foreign_keys`` maps a foreign-key column to a parent table with a column of the same name.
    """
    failure_conditions = {
        (column, "not_null"): is_missing(df, column) for column in not_null
    }
    for column, parent in (foreign_keys or {}).items():
        parent_keys = parent.selectExpr(column, f"true AS known_{column}").distinct()
        df = join_lookup(df, parent_keys, [column], "left")
        failure_conditions[column, "relationships"] = isnotnull(column) & isnull(
            f"known_{column}"
        )
    results = [
        struct(
            lit(table_name).alias("table_name"),
            lit(column).alias("column_name"),
            lit(check).alias("check_name"),
            count("*").alias("rows_checked"),
            count_if(condition).alias("failures"),
        )
        for (column, check), condition in failure_conditions.items()
    ]
    return with_status(
        df.agg(array(*results).alias("results")).selectExpr("inline(results)")
    )


def with_status(counts: DataFrame) -> DataFrame:
    """Add a pass/fail ``status`` column to the check results."""
    return counts.withColumn("status", expr("if(failures = 0, 'pass', 'fail')"))


def source_checks(ticks: DataFrame) -> DataFrame:
    """Run the three not-null checks on silver."""
    return run_table_checks(ticks, "ticks", REQUIRED_IN_TICKS)


def mart_checks(
    latest_prices: DataFrame, assets: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Run the six checks on the latest-price fact."""
    foreign_keys = {"asset_id": assets, "date_key": calendar}
    return run_table_checks(
        latest_prices, "latest_prices", REQUIRED_IN_LATEST_PRICES, foreign_keys
    )
