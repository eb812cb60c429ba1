"""Helpers for building small test tables from Python rows. All assets and values are synthetic."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom import schemas

# A Thursday, so it starts an epoch-aligned 7-day window. Naive datetimes are UTC.
START = datetime(2026, 1, 1)


def at(hours: float = 0, **more: float) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(hours=hours, **more)


def tick(
    asset_id: str | None, event_time: datetime | None, price: float | None = 1.0, **more
) -> dict:
    """Build a silver tick row processed one minute after its event time."""
    return {
        "snapshot_id": 1,
        "asset_id": asset_id,
        "symbol": "SYM",
        "name": "Name",
        "price_usd": price,
        "volume_usd_24h": 1000.0,
        "event_time": event_time,
        "processed_at": (event_time or START) + timedelta(minutes=1),
        **more,
    }


def asset_version(
    asset_sk: str,
    asset_id: str | None,
    start: datetime = START,
    end: datetime | None = None,
    **more,
) -> dict:
    """Build an asset history row with the same default metadata as ``tick``."""
    return {
        "asset_sk": asset_sk,
        "asset_id": asset_id,
        "symbol": "SYM",
        "name": "Name",
        "updated_at": start,
        "valid_from": start,
        "valid_to": end,
        **more,
    }


def response(snapshot_id: int, body: str | None, http_status: int = 200) -> tuple:
    """Build a feed response row."""
    return snapshot_id, START, http_status, body


def arrow_table(schema: schemas.Schema, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from dicts (missing columns are null) or tuples in schema order."""
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(schemas.to_ddl(schema)))
    )


def make_df(
    spark: SparkSession, schema: schemas.Schema, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame from rows in either format accepted by ``arrow_table``."""
    return spark.createDataFrame(arrow_table(schema, rows))


def make_ticks_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the ticks schema."""
    return make_df(spark, schemas.TICKS, rows)


def make_history_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the asset history schema."""
    return make_df(spark, schemas.ASSET_HISTORY, rows)


def hourly_prices(
    asset_id: str, prices: Iterable[float | None], step: float = 1
) -> list[dict]:
    """Build ticks for one asset, starting at ``START`` and spaced ``step`` hours apart."""
    return [tick(asset_id, at(step * n), price) for n, price in enumerate(prices)]


def corrupt_parquet_files(base_dir: str, pattern: str) -> None:
    """Corrupt the Parquet files in matching directories so that any job reading them fails."""
    files = list(Path(base_dir).glob(f"{pattern}/*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"not parquet")
