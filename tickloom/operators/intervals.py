"""Flatten potentially overlapping validity intervals into a timeline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from tickloom.operators.latest import keep_latest
from tickloom.operators.ordering import running_totals
from tickloom.operators.skew import join_lookup
from tickloom.sources.scratch import materialize

_LEVELS = "explode(sequence(0, length(bin(total_ends)) - 1)) AS level"


def build_timeline(intervals: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Return the effective record at each endpoint of the ``[valid_from, valid_to)`` intervals.

    The result has one row per key and endpoint time ``since``, with the number of ``active``
    intervals and a ``winner`` struct holding the active row that started last. Ties go to the
    highest ``id_col``, which must be unique. A null ``valid_to`` is open-ended, and empty or
    inverted intervals are ignored.

    Uses a segment tree over each key's sorted endpoints. Each interval decomposes into a few
    aligned segments with power-of-two lengths, and each endpoint looks up the segment containing
    it at every level. Thus n intervals produce O(n log n) rows even if they all overlap.
    """
    row_struct = struct(*(name for name in intervals.columns if name not in keys))
    endpoints = (
        intervals.filter("valid_to IS NULL OR valid_to > valid_from")
        .withColumn("row", row_struct)
        .selectExpr("*", "stack(2, valid_from, 1, valid_to, -1) AS (since, step)")
        .select(*keys, id_col, "row", "since", "step")
        .dropna(subset=[*keys, "since"])
    )
    measures = {"ends": lit(1), "active": col("step")}
    indexed_endpoints = materialize(
        running_totals(endpoints, keys, ["since", id_col], measures)
    )

    index_ranges = indexed_endpoints.groupBy(*keys, id_col, "total_ends").agg(
        expr("min(struct(running_ends AS start, row)) AS entry"),
        expr("if(count(*) = 2, max(running_ends), total_ends + 1) AS stop"),
    )
    segments = (
        index_ranges.selectExpr("*", _LEVELS)
        .selectExpr(
            "*",
            "shiftright(entry.start - 1, level) + 1 AS low",
            "shiftright(stop, level) AS high",
        )
        .filter("low < high")
        .selectExpr(
            "*",
            "stack(2, if(low % 2 = 1, low, NULL), if(high % 2 = 1, high - 1, NULL)) AS span",
        )
        .filter("span IS NOT NULL")
        .groupBy(*keys, "level", "span")
        .agg(F.max("entry").alias("entry"))
    )
    probes = indexed_endpoints.selectExpr(
        *keys, "since", "running_ends", "running_active", _LEVELS
    ).withColumn("span", expr("shiftright(running_ends, level)"))
    matches = join_lookup(probes, segments, [*keys, "level", "span"], "left")
    return keep_latest(matches, [*keys, "since"], ["running_ends", "entry"]).selectExpr(
        *keys, "since", "running_active AS active", "entry.row AS winner"
    )
