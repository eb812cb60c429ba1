"""The calendar dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, explode, sequence, to_date

from tickloom.functions.keys import has_valid_key
from tickloom.functions.times import date_key

HORIZON_DAYS = 365


def date_bounds(ticks: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Return the price date range as one row, with ``last_day`` extended by ``horizon_days``.

    Staging never changes a price's date, so the bounds can be computed from raw ticks.
    """
    return ticks.filter(has_valid_key()).agg(
        to_date(F.min("event_time")).alias("first_day"),
        date_add(to_date(F.max("event_time")), horizon_days).alias("last_day"),
    )


def build_date_spine(bounds: DataFrame) -> DataFrame:
    """Generate every ``full_date`` from the earliest ``first_day`` to the latest ``last_day``."""
    dates = sequence(F.min("first_day"), F.max("last_day"))
    return bounds.agg(dates.alias("days")).select(explode("days").alias("full_date"))


def build_calendar(bounds: DataFrame) -> DataFrame:
    """Add date attributes to ``build_date_spine``, using ISO weeks but calendar years."""
    dates = build_date_spine(bounds).select(
        date_key("full_date").alias("date_key"), "full_date"
    )
    return dates.selectExpr(
        "*",
        "year(full_date) AS year",
        "month(full_date) AS month",
        "date_format(full_date, 'MMMM') AS month_name",
        "string(quarter(full_date)) AS quarter",
        "format_string('%02d', weekofyear(full_date)) AS week_of_year",
        "int(weekday(full_date) >= 5) AS is_weekend",
    )


def build_calendar_from_ticks(
    ticks: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Build the calendar from the first price date to ``horizon_days`` after the last."""
    return build_calendar(date_bounds(ticks, horizon_days))
