"""Aggregates for statistics that are undefined on constant input."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation of two columns; null if either is constant.

    Both columns must be null on the same rows. Constant input is detected by comparing min and
    max, since a computed variance may be nonzero from rounding error alone.
    """
    return expr(f"""
        if(min({x}) < max({x}) AND min({y}) < max({y}),
           try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})), NULL)""")


def slope(y: str, x: str) -> Column:
    """Return the least-squares slope of ``y`` on ``x``; null if ``x`` is constant."""
    return expr(
        f"if(min({x}) < max({x}), try_divide(covar_pop({x}, {y}), var_pop({x})), NULL)"
    )
