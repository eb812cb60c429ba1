"""Parsing and conversion of numeric feed fields. Invalid values never raise an error."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tickloom import schemas

UNITS_PER_USD = 10**schemas.PRICE_SCALE

# Validate the format before casting, because Spark's casts also accept '1d' and '0x1p3'.
_NUMBER_PATTERNS = {"int": "[+-]?[0-9]+", "double": "[0-9.eE+-]+|[+-]?Infinity|NaN"}


def parse_number_sql(text: str, data_type: str) -> str:
    """Return the SQL expression for ``parse_number``, for use inside a SQL lambda."""
    pattern = rf"\A *({_NUMBER_PATTERNS[data_type]}) *\z"
    return f"if({text} RLIKE r'{pattern}', try_cast({text} AS {data_type}), NULL)"


def parse_number(text: str, data_type: str) -> Column:
    """Parse text as an 'int' or 'double', ignoring surrounding spaces; null if invalid."""
    return expr(parse_number_sql(text, data_type))


def is_finite(value: str) -> Column:
    """Check that a double is neither NaN nor infinite. Spark orders NaN above infinity."""
    return expr(f"abs({value}) < double('Infinity')")


def to_price(value: str = "price_usd") -> Column:
    """Cast a double to a decimal price; null if it is NaN, infinite or out of range."""
    return expr(f"try_cast({value} AS {schemas.PRICE})")


def to_volume(value: str = "volume_usd_24h") -> Column:
    """Cast a double to a decimal volume; null if it is NaN, infinite or out of range."""
    return expr(f"try_cast({value} AS {schemas.VOLUME})")


def rounded_volume(value: str = "volume_usd_24h") -> Column:
    """Round a double to the volume scale so it sorts and casts like the decimal volume.

    Decimals with over 18 digits are slow to sort and copy, so intermediate volumes stay doubles.
    Most have at most eight decimal places and skip the rounding.
    """
    scale_factor = f"{UNITS_PER_USD}D"
    return expr(f"""
        CASE WHEN abs({value}) >= 1e{schemas.VOLUME_DIGITS - schemas.PRICE_SCALE} THEN NULL
             WHEN rint({value} * {scale_factor}) / {scale_factor} = {value} THEN {value}
             ELSE round({value}, {schemas.PRICE_SCALE}) END""")


def price_units_sql(price: str) -> str:
    """Return SQL converting a decimal price or price difference to its unscaled integer value."""
    return f"bigint({price} * {UNITS_PER_USD})"


def pct_change_sql(value: str, base: str, otherwise: str = "NULL") -> str:
    """Return SQL for the percent change from ``base`` to ``value``, given a positive base.

    Decimal inputs are subtracted before the cast to double, so the sign is always correct.
    """
    return (
        f"if({base} > 0, 100 * double({value} - {base}) / double({base}), {otherwise})"
    )


def pct_change(value: str, base: str) -> Column:
    """Return the percent change from ``base`` to ``value``; null unless the base is positive."""
    return expr(pct_change_sql(value, base))
