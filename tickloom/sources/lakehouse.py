"""Table definitions for a lakehouse under a single root directory."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, to_date, unix_date

from tickloom import schemas
from tickloom.functions.times import (
    MICROSECOND,
    UNKNOWN_DAY,
    date_key,
    timestamp_or_now,
)
from tickloom.session import configure
from tickloom.sources.raw import RawZone
from tickloom.sources.scratch import new_scratch_path
from tickloom.sources.tables import Table

# A predicate with more disjoint date ranges than this is too large to push down to the scan.
MAX_PUSHDOWN_RANGES = 32


class Lakehouse:
    """The raw zone and the silver and gold tables. Each is created on its first write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self.raw = RawZone(spark, f"{self.root}/raw")
        self.silver = self.table(
            "silver/ticks", schemas.SILVER, *schemas.DAY_PARTITIONS
        )
        self.quarantine = self.table("silver/quarantine", schemas.TICKS)
        self.history = self.table("gold/asset_history", schemas.ASSET_HISTORY)
        self.calendar = self.table("gold/calendar", schemas.CALENDAR)
        self.latest_prices = self.table("gold/latest_prices", schemas.LATEST_PRICES)
        self.intraday = self.table("gold/intraday", schemas.INTRADAY, "date_key")
        self.signals = self.table("gold/signals", schemas.SIGNALS)
        self.check_results = self.table("gold/check_results", schemas.CHECK_RESULTS)
        self.pending_repairs = self.table("state/pending_repairs", schemas.EVENT_KEYS)

    @classmethod
    def in_scratch_space(cls, spark: SparkSession) -> "Lakehouse":
        """Return an empty lakehouse at a new path in the session's shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark, "lakehouse"))

    def table(self, name: str, schema: schemas.Schema, *partition_by: str) -> Table:
        """Return the table at path ``name``, relative to the root."""
        high_cardinality = tuple(
            column for column in schema if column in schemas.HIGH_CARDINALITY_COLUMNS
        )
        return Table(
            self.spark, f"{self.root}/{name}", schema, partition_by, high_cardinality
        )

    def progress_folder(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream's offsets and state."""
        return f"{self.root}/progress/{stream_name}"


def count_rows_and_days(ticks: DataFrame) -> tuple[int, int]:
    """Return the row count and the number of distinct days, as needed by ``Table.arrange``."""
    daily_counts = ticks.groupBy(unix_date(to_date("event_time"))).count().collect()
    return sum(count for _, count in daily_counts), len(daily_counts)


def filter_time_range(
    ticks: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Filter ticks by ``event_time``, from ``start`` (inclusive) to ``end`` (exclusive).

    Spark cannot infer partition filters from a timestamp predicate, so the day partition
    columns, if present, are filtered too to enable partition pruning.
    """
    event_time = col("event_time")
    partition_key = concat(*schemas.DAY_PARTITIONS)
    time_filter = event_time.isNotNull()
    partition_filter = col("year") != UNKNOWN_DAY
    if start is not None:
        time_filter &= event_time >= timestamp_or_now(start)
        partition_filter &= partition_key >= date_key(timestamp_or_now(start))
    if end is not None:
        time_filter &= event_time < timestamp_or_now(end)
        partition_filter &= partition_key <= date_key(
            timestamp_or_now(end - MICROSECOND)
        )
    has_partition_columns = set(schemas.DAY_PARTITIONS) <= set(ticks.columns)
    return ticks.filter(
        time_filter & partition_filter if has_partition_columns else time_filter
    )


def filter_days(ticks: DataFrame, epoch_days: Collection[int]) -> DataFrame:
    """Filter ticks to the given UTC epoch days, pruning day partitions where possible."""
    days = set(epoch_days)
    if not days:
        return ticks.limit(0)
    range_starts = sorted(day for day in days if day - 1 not in days)
    range_ends = sorted(day + 1 for day in days if day + 1 not in days)
    if len(range_starts) > MAX_PUSHDOWN_RANGES:
        predicate = f"unix_date(date(event_time)) IN ({', '.join(map(str, days))})"
    else:
        midnight_sql = "timestamp(date_from_unix_date({}))".format
        predicate = " OR ".join(
            f"event_time >= {midnight_sql(start)} AND event_time < {midnight_sql(end)}"
            for start, end in zip(range_starts, range_ends)
        )
    if set(schemas.DAY_PARTITIONS) <= set(ticks.columns):
        date_keys = ", ".join(
            f"date_format(date_from_unix_date({day}), 'yyyyMMdd')" for day in days
        )
        ticks = ticks.filter(f"year || month || day IN ({date_keys})")
    return ticks.filter(predicate)
