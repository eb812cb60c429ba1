"""Materialized summaries of silver and the feature fact, so a run reads only changed partitions.

Each summary has a manifest of the files in every daily partition at the time it was built. Any
load, backfill, repair or compaction writes new files, so jobs need not report what they changed.
The manifest is written last, and a summary without a readable manifest is fully rebuilt.
"""

import hashlib
import json
import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    lit,
    struct,
    to_date,
    unix_date,
    when,
)

from tickloom import schemas
from tickloom.functions.keys import has_valid_key
from tickloom.functions.times import date_key
from tickloom.models.calendar import HORIZON_DAYS
from tickloom.models.history import RECENCY_ORDER, newest_sightings
from tickloom.models.scope import newest_prices
from tickloom.models.status import INDICATORS, newest_per_version
from tickloom.operators.literals import literal_table
from tickloom.quality.checks import (
    REQUIRED_IN_TICKS,
    is_bad_tick,
    is_missing,
    with_status,
)
from tickloom.sources import files
from tickloom.sources.lakehouse import Lakehouse
from tickloom.sources.scratch import materialize_with_aggregates
from tickloom.sources.tables import Table


@dataclass(frozen=True)
class DailyRows:
    """A DataFrame with its date partition columns and a fingerprint of each partition's files.

    Data from outside the lakehouse's own tables has neither, and always requires a full scan.
    """

    rows: DataFrame
    folders: Sequence[str] = ()
    fingerprints: Mapping[str, str] | None = None
    # Maps each digest in a fingerprint to its file name. Empty unless one scan reads all files.
    file_names: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def of_ticks(cls, ticks: DataFrame, lake: Lakehouse) -> "DailyRows":
        """Wrap ticks, tracking changes if they are all of silver or all that pass source checks."""
        if lake.silver.exists():
            silver = lake.silver.read()
            views = {"all": silver, "passing": silver.filter(~is_bad_tick(silver))}
            for name, view in views.items():
                if ticks.sameSemantics(view):
                    return cls.tracked(ticks, lake.silver.partition_by, name)
        return cls(ticks)

    @classmethod
    def tracked(
        cls, df: DataFrame, partition_cols: Sequence[str], view: str = "all"
    ) -> "DailyRows":
        """Fingerprint the input files of a ``view`` of a table that is partitioned by day."""
        digests = defaultdict(list)
        file_names = {}
        roots = set()
        for path in sorted(files.list_input_files(df)):
            root, *partition_dirs, name = path.rsplit("/", len(partition_cols) + 1)
            digest = hashlib.sha256(f"{view}/{name}".encode()).hexdigest()[:32]
            digests["".join(re.sub(".*=", "", part) for part in partition_dirs)].append(
                digest
            )
            file_names[digest] = name
            roots.add(root)
        fingerprints = {
            day: " ".join(day_digests) for day, day_digests in digests.items()
        }
        return cls(
            df, partition_cols, fingerprints, file_names if len(roots) == 1 else {}
        )

    def changed_since(self, manifest: Mapping[str, str]) -> list[str]:
        """Return the days whose files differ from those in ``manifest``."""
        return sorted({day for day, _ in manifest.items() ^ self.fingerprints.items()})

    def grown_since(self, manifest: Mapping[str, str]) -> dict[str, set[str]]:
        """Return the new file names for each day in ``manifest`` with append-only changes."""
        appended = {}
        for day in manifest.keys() & self.fingerprints.keys():
            previous, current = set(manifest[day].split()), set(
                self.fingerprints[day].split()
            )
            if self.file_names and previous < current:
                appended[day] = {
                    self.file_names[digest] for digest in current - previous
                }
        return appended

    def in_files(self, files_by_day: Mapping[str, set[str]]) -> DataFrame:
        """Return the rows in the given files of the given days, skipping all other files."""
        file_names = sorted(set().union(*files_by_day.values()))
        return self.on(sorted(files_by_day)).filter(
            col("_metadata.file_name").isin(file_names)
        )

    def on(self, days: Sequence[str]) -> DataFrame:
        """Return the rows for ``days``, pruning all other partitions."""
        return self.rows.filter(concat(*self.folders).isin(days))


@dataclass(frozen=True)
class LatestRowsSummary:
    """A table of the latest row per ``key`` by ``order``, selected from a source by ``pick``."""

    table: Table
    key: str
    pick: Callable[[DataFrame], DataFrame]
    order: Sequence[str] = ("event_time",)
    # Whether ``pick`` is a plain maximum, so appended rows need only be compared to the stored row.
    is_maximum: bool = False

    def update(self, source: DailyRows) -> DataFrame:
        """Incrementally refresh the table from the changed partitions and return it.

        A full scan happens only on the first run, or if a key lost every row of its latest day.
        """
        if source.fingerprints is None:
            return self.pick(source.rows)
        manifest = (
            _read_json_metadata(self.table.spark, self._note)
            if self.table.exists()
            else {}
        )
        changed_days = source.changed_since(manifest)
        if not changed_days:
            return self.table.read()
        appended = source.grown_since(manifest) if self.is_maximum else {}
        changed_days = [day for day in changed_days if day not in appended]
        if manifest.keys() - changed_days:
            merged, counts = materialize_with_aggregates(
                self._merged(source, changed_days, appended), lost=count_if("lost")
            )
            if not counts["lost"]:
                return self.reset(source, merged.select(self.key, "newest.*"))
        return self.reset(source, self.pick(source.rows))

    def reset(self, source: DailyRows, latest: DataFrame) -> DataFrame:
        """Overwrite the table with ``latest``, which must equal ``pick`` over the full source."""
        if source.fingerprints is None:
            return latest
        files.write_text(self.table.spark, self._note, "")
        self.table.overwrite(latest)
        files.write_text(self.table.spark, self._note, json.dumps(source.fingerprints))
        return self.table.read()

    @property
    def _note(self) -> str:
        return f"{self.table.path}.json"

    def _merged(
        self, source: DailyRows, days: Sequence[str], appended: Mapping[str, set[str]]
    ) -> DataFrame:
        stored = self.table.read().withColumn("holds", ~date_key().isin(days))
        changes = (
            source.on(days).union(source.in_files(appended))
            if appended
            else source.on(days)
        )
        updates = self.pick(changes).withColumn("holds", lit(True))
        value_cols = [
            name for name in self.table.layout if name not in (self.key, *self.order)
        ]
        latest = F.max(when(col("holds"), struct(*self.order, *value_cols)))
        needs_rescan = ~to_date(latest["event_time"]).eqNullSafe(
            to_date(F.max("event_time"))
        )
        grouped = stored.unionByName(updates).groupBy(self.key)
        return grouped.agg(latest.alias("newest"), needs_rescan.alias("lost"))


def observation_summary(lake: Lakehouse) -> LatestRowsSummary:
    """Return the summary of the latest symbol, name and explorer per exact asset id in silver."""
    table = lake.table("state/newest_sightings", schemas.OBSERVATIONS)
    return LatestRowsSummary(
        table, "asset_id", newest_sightings, RECENCY_ORDER, is_maximum=True
    )


def price_summary(lake: Lakehouse) -> LatestRowsSummary:
    """Return the summary of the latest staged price per exact asset id in silver."""
    table = lake.table(
        "state/newest_prices", {**schemas.EVENT_KEYS, "price_usd": schemas.PRICE}
    )
    return LatestRowsSummary(table, "asset_id", newest_prices)


def newest_facts(lake: Lakehouse) -> DataFrame:
    """Return the indicators of each asset version's latest row in the stored feature fact."""
    schema = {
        name: schemas.INTRADAY[name] for name in ("asset_sk", "event_time", *INDICATORS)
    }
    summary = LatestRowsSummary(
        lake.table("state/newest_facts", schema), "asset_sk", newest_per_version
    )
    return summary.update(
        DailyRows.tracked(lake.intraday.read(), lake.intraday.partition_by)
    )


class TickTotals:
    """Daily counts for the calendar and source checks, updated in one pass over changed days."""

    def __init__(self, source: DailyRows, lake: Lakehouse):
        self._spark = lake.spark
        if source.fingerprints is None:
            self._days = self._count(source.rows, ())
            return
        path = f"{lake.root}/state/tick_totals.json"
        state = _read_json_metadata(lake.spark, path) or {"files": {}, "days": {}}
        changed_days = source.changed_since(state["files"])
        self._days = {
            day: totals
            for day, totals in state["days"].items()
            if day not in changed_days
        }
        if changed_days:
            self._days |= self._count(source.on(changed_days), source.folders)
            state = {"files": source.fingerprints, "days": self._days}
            files.write_text(lake.spark, path, json.dumps(state))

    def date_bounds(self) -> DataFrame:
        """Return the same bounds as ``calendar.date_bounds``, using the daily totals."""
        days = [
            totals[bound]
            for totals in self._days.values()
            for bound in ("first", "last")
        ]
        return literal_table(self._spark, zip(set(days)), {"day": "int"}).selectExpr(
            "date_from_unix_date(day) AS first_day",
            f"first_day + {HORIZON_DAYS} AS last_day",
        )

    def source_checks(self) -> DataFrame:
        """Return the same rows as ``checks.source_checks``, using the daily totals."""

        def sum_metric(name: str) -> int:
            return sum(totals[name] for totals in self._days.values())

        counts = (
            ("ticks", column, "not_null", sum_metric("rows"), sum_metric(column))
            for column in REQUIRED_IN_TICKS
        )
        return with_status(literal_table(self._spark, counts, schemas.CHECK_RESULTS))

    @staticmethod
    def _count(ticks: DataFrame, partition_cols: Sequence[str]) -> dict[str, dict]:
        price_day = when(has_valid_key(), unix_date(to_date("event_time")))
        totals = struct(
            count("*").alias("rows"),
            F.min(price_day).alias("first"),
            F.max(price_day).alias("last"),
            *(
                count_if(is_missing(ticks, column)).alias(column)
                for column in REQUIRED_IN_TICKS
            ),
        )
        daily_totals = ticks.groupBy(concat(*partition_cols)).agg(totals)
        return {day: row.asDict() for day, row in daily_totals.collect()}


def _read_json_metadata(spark: SparkSession, path: str) -> dict:
    try:
        return json.loads(files.read_text(spark, path))
    except json.JSONDecodeError:
        return {}
