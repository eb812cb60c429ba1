"""Replay historical rows through a streaming job for backfills or testing."""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)


def split_by_arrival(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` by arrival time into at most ``num_batches`` batches of roughly equal size.

    ``arrival_col`` must be a non-null timestamp. Rows with equal timestamps stay in the same batch.
    """
    arrival_us = unix_micros(arrival_col)
    quantiles = [i / num_batches for i in range(1, num_batches)]
    bounds = (
        df.agg(percentile_approx(arrival_us, quantiles, 100)).first()[0]
        if quantiles
        else []
    )
    batches, remaining = [], df
    for upper_bound in sorted(set(bounds or [])):
        is_within_bound = col(arrival_col) <= timestamp_micros(lit(upper_bound))
        batches.append(remaining.filter(is_within_bound))
        remaining = df.filter(~is_within_bound)
    return [*batches, remaining]


def replay_batches(
    batches: Iterable[DataFrame], source_dir: str
) -> Iterator[DataFrame]:
    """Append each batch to ``source_dir`` and yield a streaming DataFrame over that directory.

    A job that processes all available data and stops after each append sees each batch as one
    micro-batch, and resumes from its checkpoint for the next.
    """
    for batch in batches:
        batch.write.parquet(source_dir, mode="append", compression="zstd")
        yield batch.sparkSession.readStream.schema(batch.schema).parquet(source_dir)
