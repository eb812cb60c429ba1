"""The raw zone: unprocessed feed documents, stored as JSON Lines and partitioned by day."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tickloom import schemas
from tickloom.sources import files
from tickloom.sources.documents import reread
from tickloom.sources.tables import Partition

# Spark's JSON reader puts lines that do not match the declared schema into this column.
_CORRUPT_RECORD_COLUMN = "_corrupt_record"
_LINE_SCHEMA = schemas.to_ddl(
    {
        "snapshot_id": "bigint",
        "document": f"struct<{schemas.to_ddl(schemas.DOCUMENT)}>",
        _CORRUPT_RECORD_COLUMN: "string",
        **schemas.DAY_PARTITIONS,
    }
)


@dataclass(frozen=True)
class RawZone:
    """An append-only store with one line ``{"snapshot_id": ..., "document": ...}`` per snapshot.

    With one file per snapshot, listing the files would cost more than reading them.
    """

    spark: SparkSession
    path: str

    def append(self, documents: DataFrame) -> None:
        """Append rows with a ``snapshot_id``, a valid JSON ``body`` and day partition columns.

        Line breaks in valid JSON are always insignificant whitespace, so it is safe to replace
        them with spaces.
        """
        line = expr(
            r"""
            concat('{"snapshot_id":', snapshot_id,
                   ',"document":', replace(replace(body, '\n', ' '), '\r', ' '), '}')"""
        )
        lines = documents.select(line.alias("line"), *schemas.DAY_PARTITIONS)
        writer = lines.hint("rebalance", *schemas.DAY_PARTITIONS).write.mode("append")
        writer.partitionBy(*schemas.DAY_PARTITIONS).text(self.path)

    def exists(self) -> bool:
        """Return whether any data has landed."""
        return bool(files.glob_paths(self.spark, f"{self.path}/year=*", limit=1))

    def snapshot_ids(self, days: Collection[Partition]) -> DataFrame:
        """Return the snapshot ids in the given day partitions without parsing the documents."""
        lines = self._lines(days, "text", "value string")
        return lines.selectExpr(f"{_leading_id_sql('value')} AS snapshot_id")

    def read(
        self, days: Collection[Partition] | None = None, *, all_plain: bool = False
    ) -> DataFrame:
        """Read the envelopes and their day partition columns, optionally limited to ``days``.

        Set ``all_plain`` only if Spark's native JSON reader can parse every required document.
        """
        return _parse_envelopes(self._lines(days, "json", _LINE_SCHEMA), all_plain)

    def read_stream(self) -> DataFrame:
        """Read the envelopes as a stream that processes each newly landed file once."""
        files.make_dirs(self.spark, self.path)
        reader = self.spark.readStream.schema(_LINE_SCHEMA).option(
            "recursiveFileLookup", "true"
        )
        return _parse_envelopes(reader.json(self.path)).drop(*schemas.DAY_PARTITIONS)

    def _lines(
        self, days: Collection[Partition] | None, file_format: str, schema: str
    ) -> DataFrame:
        paths = (
            [self.path]
            if days is None
            else [f"{self.path}/{day_path(*day)}" for day in days]
        )
        existing_paths = [path for path in paths if files.exists(self.spark, path)]
        if not existing_paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.load(
            existing_paths, file_format, schema, basePath=self.path
        )


def day_path(year: str, month: str, day: str) -> str:
    """Return the path of a day partition, relative to the zone root."""
    return f"year={year}/month={month}/day={day}"


def _parse_envelopes(lines: DataFrame, all_plain: bool = False) -> DataFrame:
    """Parse envelopes, using Python only for corrupt records. Non-objects in ``data`` are null."""
    if all_plain:
        return lines.select("snapshot_id", "document.*", *schemas.DAY_PARTITIONS)
    return lines.withColumn(
        "reread", reread(lines.sparkSession, _CORRUPT_RECORD_COLUMN, "document")
    ).selectExpr(
        f"coalesce(snapshot_id, {_leading_id_sql(_CORRUPT_RECORD_COLUMN)}) AS snapshot_id",
        f"if({_CORRUPT_RECORD_COLUMN} IS NULL, document.data, reread.data) AS data",
        "coalesce(document.timestamp, reread.timestamp) AS timestamp",
        *schemas.DAY_PARTITIONS,
    )


def _leading_id_sql(line_column: str) -> str:
    return f"try_cast(substring_index(substring_index({line_column}, ',', 1), ':', -1) AS bigint)"
