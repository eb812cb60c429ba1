from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import at, make_df, tick, make_ticks_df
from tests.comparison import values
from tickloom.ingest.silver import load_ticks
from tickloom.session import overridden
from tickloom.sources import scratch
from tickloom.sources.lakehouse import filter_time_range

SCHEMA = {"day": "string", "n": "int"}


@pytest.fixture(params=[(), ("day",)], ids=["whole", "partitioned"])
def table(request, lake):
    return lake.table("table", SCHEMA, *request.param)


def test_missing_table_reads_as_empty_with_declared_schema(table):
    assert not table.exists()
    assert dict(table.read().dtypes) == SCHEMA
    assert table.read().isEmpty()


def test_overwrite_can_read_from_target_table(spark, table):
    table.append(make_df(spark, SCHEMA, [("01", 1), ("02", 2)]))
    table.overwrite(table.read().filter("n = 2").selectExpr("day", "n + 1 AS n"))
    assert values(table.read(), *SCHEMA) == [("02", 3)]
    table.overwrite(table.read().filter("n < 0"))
    assert table.read().isEmpty()


def test_failed_overwrite_leaves_table_unchanged(spark, table):
    table.append(make_df(spark, SCHEMA, [("01", 1)]))
    with pytest.raises(Exception, match="task lost"):
        table.overwrite(
            table.read().selectExpr("day", "if(n = 1, raise_error('task lost'), n) n")
        )
    assert values(table.read(), *SCHEMA) == [("01", 1)]


def test_table_with_interrupted_swap_is_not_treated_as_empty(spark, table):
    staged = replace(table, path=f"{table.path}/.spark-staging-1")
    staged.append(make_df(spark, SCHEMA, [("01", 1)]))
    assert table.exists()
    table.overwrite(table.read().selectExpr("day", "n + 1 AS n"))
    assert values(table.read(), *SCHEMA) == [("01", 2)]


def test_next_write_completes_interrupted_swap(spark, lake):
    table = lake.table("table", SCHEMA, "day")
    table.append(make_df(spark, SCHEMA, [("01", 10), ("02", 2), ("04", 4)]))
    staged = replace(table, path=f"{table.path}/.spark-staging-1")
    staged.append(make_df(spark, SCHEMA, [("02", 20), ("03", 30)]))
    assert values(table.read(), "n") == [4, 10, 20, 30]
    table.append(make_df(spark, SCHEMA, [("02", 21)]))
    assert values(table.read(), "n") == [4, 10, 20, 21, 30]
    assert not any("staging" in file for file in table.read().inputFiles())


def test_aggregates_are_recomputed_on_observation_timeout(spark, monkeypatch):
    for timeout_seconds in (60, 0):
        monkeypatch.setattr(scratch, "OBSERVATION_SECONDS", timeout_seconds)
        df, aggregates = scratch.materialize_with_aggregates(
            spark.range(4), total=F.sum("id")
        )
        assert (df.count(), aggregates) == (4, {"total": 6})


def test_replace_partitions_affects_only_listed_or_written_partitions(spark, lake):
    table = lake.table("table", SCHEMA, "day")
    table.append(make_df(spark, SCHEMA, [("01", 1), ("02", 2), ("03", 3)]))
    table.replace_partitions(
        make_df(spark, SCHEMA, [("03", 9), ("04", 4)]), [("02",), ("03",)]
    )
    assert values(table.read(), *SCHEMA) == [("01", 1), ("03", 9), ("04", 4)]
    assert values(table.read([("03",), ("05",)]), "n") == [9]


@pytest.mark.parametrize("value", ["a/../b", "12:00", "", None])
def test_partition_values_must_be_safe_directory_names(spark, lake, value):
    with pytest.raises(ValueError, match="Partition values"):
        lake.table("table", SCHEMA, "day").partitions_of(
            make_df(spark, SCHEMA, [(value, 1)])
        )


def test_silver_is_zstd_parquet_partitioned_by_day(spark, lake):
    load_ticks(
        lake.silver, make_ticks_df(spark, [tick("a", at(-1)), tick("a", None)]), "first"
    )
    assert lake.silver.partitions() == [
        ("2025", "12", "31"),
        ("unknown", "unknown", "unknown"),
    ]
    (file,) = Path(lake.silver.path, "year=2025/month=12/day=31").glob("*.parquet")
    columns = pq.read_metadata(file).row_group(0).to_dict()["columns"]
    assert {column["compression"] for column in columns} == {"ZSTD"}
    assert "INT96" not in {column["physical_type"] for column in columns}


def test_time_range_filter_prunes_partitions(spark, lake):
    hours = [-1, 11, 12, 47, 48]
    rows = [tick("a", None), *(tick("a", at(hour)) for hour in hours)]
    load_ticks(lake.silver, make_ticks_df(spark, rows), "first")
    for day in ("31", "03", "unknown"):
        for file in Path(lake.silver.path).glob(f"*/*/day={day}/*.parquet"):
            # Deliberately corrupt the file so the read fails unless its partition is pruned.
            file.write_bytes(b"not parquet")
    filtered = filter_time_range(lake.silver.read(), at(12), at(48))
    assert values(filtered, "event_time") == [at(12), at(47)]


def test_scratch_paths_are_unique_and_under_session_checkpoint_dir(spark):
    with overridden(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with overridden(
            spark, {scratch.CHECKPOINT_SETTING: "hdfs://shared/checkpoints/"}
        ):
            paths = {scratch.new_scratch_path(spark, "job") for _ in range(2)}
    assert len(paths) == 2
    assert all(path.startswith("hdfs://shared/checkpoints/job-") for path in paths)


def test_cluster_requires_configured_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(mock_spark)
