"""Compact the small files that repeated loads create in a partitioned table."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr

from tickloom.operators.literals import literal_table
from tickloom.operators.skew import join_lookup
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import Table

TARGET_FILE_BYTES = 128 << 20
# Rows are assigned to output files in chunks of this size to balance file sizes.
CHUNK_ROWS = 10_000


class CompactionError(RuntimeError):
    """Repartitioned row counts do not match the stored counts. The table is left unchanged."""


def file_inventory(table: Table) -> DataFrame:
    """Return the ``row_count``, number of ``files`` and total ``bytes`` of each partition."""
    df = table.read()
    if not table.exists():
        return df.selectExpr(
            *table.partition_by, "0L row_count", "0L files", "0L bytes"
        )
    files_df = df.groupBy(
        *table.partition_by, "_metadata.file_name", "_metadata.file_size"
    ).count()
    return files_df.groupBy(*table.partition_by).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
    )


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite partitions that have more files than their size requires.

    The repartitioned rows are checkpointed and their counts validated before any partition is
    overwritten. Returns the file inventory from before compaction.
    """
    partition_cols = table.partition_by
    inventory_df = materialize(file_inventory(table))
    targets_df = inventory_df.withColumn("wanted", ceil(col("bytes") / target_bytes))
    fragmented_df = targets_df.filter("files > wanted").select(
        *partition_cols, "row_count", "wanted"
    )
    partition_stats = {
        row[: len(partition_cols)]: row for row in fragmented_df.collect()
    }
    if not partition_stats:
        return inventory_df

    chunk_hash = expr(
        f"xxhash64(_metadata.file_name, _metadata.row_index div {CHUNK_ROWS})"
    )
    chunked_df = table.read(partition_stats).withColumn("stretch", chunk_hash)
    # Use one task per output file. Hash partitioning would assign several to the same task.
    file_counts = [stats.wanted for stats in partition_stats.values()]
    file_ranges = zip(partition_stats, file_counts, accumulate(file_counts, initial=0))
    file_ranges_df = literal_table(
        table.spark,
        [(*partition, count, offset) for partition, count, offset in file_ranges],
        {
            **dict.fromkeys(partition_cols, "string"),
            "wanted": "int",
            "first_file": "int",
        },
    )
    file_id = expr("int(first_file + pmod(stretch, wanted))")
    repartitioned_df = materialize(
        join_lookup(chunked_df, file_ranges_df, partition_cols).repartitionById(
            sum(file_counts), file_id
        )
    )
    row_counts = {
        row[:-1]: row[-1]
        for row in repartitioned_df.groupBy(*partition_cols).count().collect()
    }
    if row_counts != {
        partition: stats.row_count for partition, stats in partition_stats.items()
    }:
        raise CompactionError(
            f"The rows of {table.path} changed while it was being compacted"
        )
    table.replace_partitions(repartitioned_df, arranged=True)
    return inventory_df
