"""Select the latest row per key."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, unix_micros

from tickloom.functions.times import from_micros


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("event_time",)
) -> DataFrame:
    """Deduplicate to the row that sorts highest by ``order_by`` for each key.

    The remaining columns break ties, and nulls sort lowest. Partial aggregation means each task
    emits one row per key, however many duplicates it reads.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_row = F.max(struct(*order_by, *other_cols)).alias("winner")
    return df.groupBy(*keys).agg(latest_row).select(*keys, "winner.*")


def get_high_watermark(df: DataFrame, time_col: str = "event_time") -> datetime | None:
    """Return the maximum timestamp in ``time_col``, or None if there is none."""
    return from_micros(df.agg(unix_micros(F.max(time_col))).first()[0])
