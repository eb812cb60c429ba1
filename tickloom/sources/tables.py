"""Single-writer tables stored as plain directories of zstd-compressed Parquet files."""

import math
import re
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickloom.operators.merge import LOCATION
from tickloom.operators.skew import ConfigurableLimit
from tickloom.schemas import Schema, to_ddl
from tickloom.session import overridden
from tickloom.sources import files

Partition = tuple[str, ...]

# Writes of up to this many rows are shuffled by partition, which is cheap and produces few files.
MAX_REPARTITION_ROWS = ConfigurableLimit("spark.tickloom.maxRegroupedRows", 500_000)
# A task keeps one file open per partition up to this limit, then falls back to sorting its rows.
MAX_OPEN_FILES = 64
# Small splits are coalesced into write tasks of about this many rows to avoid small files.
TASK_ROWS = 1_000_000

# An unpartitioned table is stored as the single partition part=all. Spark replaces a partition
# only after all tasks succeed, whereas a full overwrite truncates the table before any task starts.
_SOLE_COLUMN, _SOLE_VALUE = "part", "all"
_PLAIN_VALUE = re.compile(r"[\w-]+", re.ASCII)
# Marks a staging directory whose interrupted commit was completed by a later write.
_RECOVERED = "_RECOVERED"


@dataclass(frozen=True)
class Table:
    """A Parquet table with a declared schema, optionally partitioned by string columns.

    Overwrites stage their files and swap directories on job commit, so a failed job leaves the
    table unchanged and new rows can be derived from existing ones. If the application crashes
    mid-commit, reads use the staged files and the next write completes the commit.
    """

    spark: SparkSession
    path: str
    layout: Schema
    partition_by: tuple[str, ...] = ()
    # High-cardinality columns, for which Parquet would build a dictionary only to discard it.
    without_dictionary: tuple[str, ...] = ()

    def partitions(self) -> list[Partition]:
        """List the partitions that have a directory, in ascending order."""
        return sorted(self._roots())

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct table partitions present in ``df``."""
        if not self.partition_by:
            return [()]
        return self.checked(df.select(*self.partition_by).distinct().collect())

    @staticmethod
    def checked(values: Collection[Sequence[str]]) -> list[Partition]:
        """Validate rows of partition values and return them as sorted partitions."""
        partitions = [tuple(row) for row in values]
        # Spark would escape any other value in the directory name, which breaks path lookups.
        if invalid := [
            p for p in partitions if not all(_PLAIN_VALUE.fullmatch(v or "") for v in p)
        ]:
            raise ValueError(
                f"Partition values must be letters, digits, '-' or '_': {invalid}"
            )
        return sorted(partitions)

    def exists(self) -> bool:
        """Return whether any rows have ever been written."""
        return any(
            self._folders_under(root, limit=1)
            for root in [self.path, *self._unswapped()]
        )

    def read(
        self, partitions: Collection[Partition] | None = None, *, located: bool = False
    ) -> DataFrame:
        """Read the whole table or only ``partitions``. An unwritten table reads as empty.

        ``located`` adds the ``LOCATION`` columns to rows read from files.
        """
        extra_exprs = [f"{sql} AS {name}" for name, sql in LOCATION.items() if located]
        if partitions is None and self.partition_by and not self._unswapped():
            return self._scan(
                {self.path: [self.path]} if self.exists() else {}, *extra_exprs
            )
        paths_by_root = defaultdict(list)
        for partition, root in self._roots().items():
            if partitions is None or partition in partitions:
                paths_by_root[root].append(self._folder(partition, root))
        return self._scan(paths_by_root, *extra_exprs)

    def stored_layout(self) -> Schema:
        """Return the stored schema, which can differ from the declared one after a model change."""
        roots = self._roots()
        if not roots:
            return self.layout
        file_schema = dict(
            self.spark.read.parquet(self._folder(*min(roots.items()))).dtypes
        )
        return file_schema | dict.fromkeys(self.partition_by, "string")

    def register(self, name: str) -> None:
        """Register an external table in the catalog if needed, and discover any new partitions."""
        location, partition_clause = self._folder(()), ""
        if self.partition_by:
            location = self.path
            partition_clause = f"PARTITIONED BY ({', '.join(self.partition_by)})"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({to_ddl(self.layout)}) USING parquet {partition_clause}"
            " LOCATION :location",
            {"location": files.qualify_path(self.spark, location)},
        )
        if self.partition_by:
            self.spark.catalog.recoverPartitions(name)
        self.spark.catalog.refreshTable(name)

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the table schema, dropping extra columns and null-filling missing ones."""
        quoted_columns = {name: f"`{name}`" for name in df.columns}
        return df.selectExpr(
            *(
                f"CAST({quoted_columns.get(name, 'NULL')} AS {data_type}) AS `{name}`"
                for name, data_type in self.layout.items()
            )
        )

    def is_large(self, partitions: Collection[Partition], added_rows: int = 0) -> bool:
        """Return whether the rows in ``partitions`` plus ``added_rows`` exceed the shuffle limit."""
        limit = MAX_REPARTITION_ROWS.of(self.spark)
        return added_rows > limit or added_rows + self.read(partitions).count() > limit

    def arrange(self, df: DataFrame, row_count: int, partition_count: int) -> DataFrame:
        """Rebalance or coalesce about ``row_count`` rows for a write with ``arranged=True``.

        Large writes to few partitions are coalesced to avoid a shuffle.
        """
        if not self.partition_by:
            return df
        if (
            row_count <= MAX_REPARTITION_ROWS.of(self.spark)
            or partition_count > MAX_OPEN_FILES
        ):
            return self._regrouped(self.conform(df))
        parallelism = self.spark.sparkContext.defaultParallelism
        return df.coalesce(parallelism * math.ceil(row_count / TASK_ROWS / parallelism))

    def append(self, df: DataFrame, *, arranged: bool = False) -> None:
        """Append ``df``. Set ``arranged`` to skip the shuffle if each task has few partitions."""
        self._finish_swaps()
        self._write(df, "append", arranged)

    def overwrite(self, df: DataFrame, *, arranged: bool = False) -> None:
        """Overwrite the entire table with ``df``."""
        self.replace_partitions(df, self.partitions(), arranged=arranged)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[Partition] = (),
        *,
        arranged: bool = False,
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others in ``partitions``."""
        self._finish_swaps()
        old_files = {
            partition_dir: files.glob_paths(
                self.spark, f"{partition_dir}/*.parquet", limit=1
            )
            for partition_dir in map(self._folder, partitions)
        }
        self._swap_in(df, arranged)
        # Dynamic overwrite skips partitions with no new rows. Detect them by their leftover files.
        for partition_dir, sample_files in old_files.items():
            if any(files.exists(self.spark, path) for path in sample_files):
                empty_df = self.read([]).drop(*self.partition_by)
                empty_df.write.parquet(
                    partition_dir, mode="overwrite", compression="zstd"
                )

    def _scan(
        self, paths_by_root: Mapping[str, list[str]], *extra_exprs: str
    ) -> DataFrame:
        if not paths_by_root:
            return self.conform(self.spark.range(1).select().limit(0))
        scans = (
            self.spark.read.schema(to_ddl(self.layout))
            .option("basePath", root)
            .parquet(*paths)
            for root, paths in paths_by_root.items()
        )
        return reduce(
            DataFrame.union,
            (scan.selectExpr(*self._quoted(), *extra_exprs) for scan in scans),
        )

    def _quoted(self) -> list[str]:
        return [f"`{name}`" for name in self.layout]

    def _swap_in(self, df: DataFrame, arranged: bool) -> None:
        self._write(df, "overwrite", arranged, partitionOverwriteMode="dynamic")

    def _finish_swaps(self) -> None:
        # Copy the staged files rather than move them, since the pending write may read from them.
        for root in self._unswapped():
            if staged_paths := self._folders_under(root):
                self._swap_in(self._scan({root: staged_paths}), arranged=True)
            files.write_text(self.spark, f"{root}/{_RECOVERED}", "")

    def _write(self, df: DataFrame, mode: str, arranged: bool, **options: str) -> None:
        df = self.conform(df)
        if not self.partition_by:
            df = df.withColumn(_SOLE_COLUMN, lit(_SOLE_VALUE))
        elif not arranged:
            df = self._regrouped(df)
        options |= {
            f"parquet.enable.dictionary#{c}": "false" for c in self.without_dictionary
        }
        writer = df.write.options(**options).partitionBy(
            *(self.partition_by or [_SOLE_COLUMN])
        )
        writer_conf = {
            "spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES + 1)
        }
        with overridden(df.sparkSession, writer_conf if arranged else {}):
            writer.parquet(self.path, mode=mode, compression="zstd")

    def _regrouped(self, df: DataFrame) -> DataFrame:
        # Rebalancing yields few files per partition, while AQE splits a large day across tasks.
        return df.hint("rebalance", *self.partition_by)

    def _unswapped(self) -> list[str]:
        # Spark marks the staging directory complete just before the swap and deletes it just after.
        markers = files.glob_paths(self.spark, f"{self.path}/.spark-staging-*/_SUCCESS")
        roots = (marker.removesuffix("/_SUCCESS") for marker in markers)
        return [
            root
            for root in roots
            if not files.exists(self.spark, f"{root}/{_RECOVERED}")
        ]

    def _roots(self) -> dict[Partition, str]:
        """Map each partition to the table root or staging directory holding its latest data."""
        roots = [self.path, *self._unswapped()]
        return {
            self._partition(path): root
            for root in roots
            for path in self._folders_under(root)
        }

    def _folders_under(self, root: str, limit: int | None = None) -> list[str]:
        pattern = self._folder(("*",) * len(self.partition_by), root)
        return files.glob_paths(self.spark, pattern, limit)

    def _folder(self, partition: Partition, root: str | None = None) -> str:
        spec = dict(zip(self.partition_by, partition)) or {_SOLE_COLUMN: _SOLE_VALUE}
        return "/".join(
            [root or self.path, *(f"{name}={value}" for name, value in spec.items())]
        )

    def _partition(self, path: str) -> Partition:
        spec = dict(
            segment.split("=", 1) for segment in path.split("/") if "=" in segment
        )
        return tuple(spec[name] for name in self.partition_by)


def publish_view(df: DataFrame, layer: str, name: str) -> DataFrame:
    """Register and return ``df`` as the temporary view ``<layer>_<name>``, without copying data."""
    view_name = f"{layer}_{name}"
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.table(view_name)
