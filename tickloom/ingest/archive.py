"""Load an archive containing one JSON file per snapshot."""

from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    isnotnull,
    lit,
    make_valid_utf8,
    regexp_replace,
    when,
    xxhash64,
)

from tickloom import schemas
from tickloom.ingest.responses import document_status, reparse_bodies
from tickloom.ingest.silver import backfill_lake
from tickloom.sources import files
from tickloom.sources.lakehouse import Lakehouse
from tickloom.sources.scratch import materialize_to_table

LOADED, EMPTY = "loaded", "empty"


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Recursively read ``.json`` files and return each one's ``path``, ``status`` and envelope.

    Like a response, a file is validated as a whole and may fail as 'bad_json' or 'bad_timestamp'.
    A valid file is 'loaded' if its ``data`` has elements and 'empty' otherwise. Archive files
    have no id, so ``snapshot_id`` is a hash of the full path: files with the same name in
    different directories are separate snapshots.
    """
    files_df = spark.read.load(
        archive_dir, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    body = make_valid_utf8(col("content").cast("string")).alias("body")
    valid_status = when(array_size("reading.data") > 0, LOADED).otherwise(EMPTY)
    status = coalesce(document_status(isnotnull("reading")), valid_status).alias(
        "status"
    )
    parsed_df = reparse_bodies(
        files_df.select(_normalize_uri("_metadata.file_path"), body)
    )
    documents_df = materialize_to_table(
        parsed_df.select("path", status, "reading.data", "reading.timestamp"), "archive"
    )
    # Spark lists zero-byte files but returns no rows for them.
    listed_df = spark.createDataFrame(
        pa.table({"uri": pa.array(files.list_input_files(files_df), "string")})
    )
    zero_byte_df = listed_df.select(_normalize_uri("uri")).join(
        documents_df, "path", "left_anti"
    )
    return documents_df.unionByName(
        zero_byte_df.withColumn("status", lit("bad_json")), allowMissingColumns=True
    ).withColumn("snapshot_id", xxhash64("path"))


def load_archive(
    lake: Lakehouse, archive_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Backfill from an archive and return each file's ``snapshot_id``, ``path`` and ``status``.

    A valid file replaces the rows previously loaded from it. Invalid files are skipped.
    """
    archive_df = read_archive(lake.spark, archive_dir)
    valid_df = archive_df.filter(col("status").isin(LOADED, EMPTY))
    backfill_lake(lake, valid_df.select(*schemas.ENVELOPES), run_time)
    return archive_df.select("snapshot_id", "path", "status")


def _normalize_uri(uri: str) -> Column:
    return regexp_replace(uri, r"^(\w+):///", "$1:/").alias("path")
