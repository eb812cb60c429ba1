"""Scratch space that outlives any executor: the folder named by ``spark.checkpoint.dir``."""

import json
import tempfile
import time
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import struct, to_json

from tickloom.session import overridden

CHECKPOINT_SETTING = "spark.checkpoint.dir"
RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
OBSERVATION_SECONDS = 2


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    path = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path:
        return path
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    path = tempfile.mkdtemp(prefix="tickloom-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique directory path in shared scratch storage."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate their lineage with a reliable checkpoint."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


def materialize_with_aggregates(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute ``aggregates`` as decoded JSON values in the same pass."""
    metrics_struct = struct(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    metrics_json = to_json(metrics_struct, {"ignoreNullFields": "false"}).alias(
        "figures"
    )
    observation = Observation()
    materialized = materialize(rows.observe(observation, metrics_json))
    # Observed metrics arrive as a listener event, which a busy application may drop.
    deadline = time.monotonic() + OBSERVATION_SECONDS
    while time.monotonic() < deadline:
        if observation._jo.future().isCompleted():
            if not observation._jo.getRow().size():
                break
            return materialized, json.loads(observation.get["figures"])
        time.sleep(0.002)
    return materialized, json.loads(materialized.agg(metrics_json).first()[0])


def materialize_to_table(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a large result as compressed Parquet, which supports column pruning.

    Spark cleans up the shuffle files for ``rows`` as soon as the table is written.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    with overridden(spark, RELEASE_SHUFFLES):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)
