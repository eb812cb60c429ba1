"""Expose a lakehouse to SQL through session-scoped views or the shared catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.functions.keys import KEY_TIME_FORMAT
from tickloom.models.history import DIMENSION_COLUMNS, build_asset_dimension
from tickloom.models.staging import DEDUP_ORDER, build_staged_prices
from tickloom.sources.lakehouse import Lakehouse
from tickloom.sources.tables import Table, publish_view

# Catalog views must be defined in SQL, so this duplicates the logic of ``build_staged_prices``.
_STAGED_PRICES_SQL = f"""
    SELECT upper(md5(lower(asset_id) || date_format(event_time, '{KEY_TIME_FORMAT}'))) AS price_sk,
           asset_id, price_usd, volume_usd_24h, event_time
    FROM (
        SELECT inline(array(max(struct({", ".join(DEDUP_ORDER)}))))
        FROM (
            SELECT asset_id, event_time, try_cast(price_usd AS {schemas.PRICE}) AS price_usd,
                   try_cast(volume_usd_24h AS {schemas.VOLUME}) AS volume_usd_24h
            FROM {{ticks}}
            WHERE event_time IS NOT NULL AND asset_id <> ''
        )
        GROUP BY unix_seconds(event_time), lower(asset_id)
    )"""


def publish_model(name: str, df: DataFrame) -> DataFrame:
    """Register a model as the session view ``silver_<name>`` or ``gold_<name>``, and return it."""
    return publish_view(df, "silver" if name in ("ticks", "prices") else "gold", name)


def read_ticks(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read flat Parquet ticks from files or nested directories into a single DataFrame."""
    reader = spark.read.schema(schemas.to_ddl(schemas.TICKS))
    return reader.parquet(*paths, recursiveFileLookup=True)


def register_ticks_view(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Register the Parquet ticks at ``paths`` as the session view ``silver_ticks``."""
    return publish_model("ticks", read_ticks(spark, paths))


def register_lakehouse_views(lake: Lakehouse) -> None:
    """Register the lakehouse's current tables as session views, using the same names as a build."""
    ticks = publish_model("ticks", lake.silver.read())
    publish_model("prices", build_staged_prices(ticks))
    publish_model("assets", build_asset_dimension(lake.history.read()))
    for name, table in _gold_tables(lake).items():
        publish_model(name, table.read())


def register(
    lake: Lakehouse, silver_schema: str = "silver", gold_schema: str = "gold"
) -> None:
    """Register a built lakehouse in the catalog as external tables and views for dashboards.

    No data is copied. Rerun after each build so that the catalog picks up new daily partitions.
    """
    spark = lake.spark
    for schema in (silver_schema, gold_schema):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    lake.silver.register(f"{silver_schema}.ticks")
    for name, table in _gold_tables(lake).items():
        table.register(f"{gold_schema}.{name}")
    views = {
        f"{silver_schema}.prices": _STAGED_PRICES_SQL.format(
            ticks=f"{silver_schema}.ticks"
        ),
        f"{gold_schema}.assets": f"SELECT {', '.join(DIMENSION_COLUMNS)} FROM {gold_schema}.asset_history",
    }
    for name, query in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def _gold_tables(lake: Lakehouse) -> dict[str, Table]:
    return {
        "asset_history": lake.history,
        "calendar": lake.calendar,
        "latest_prices": lake.latest_prices,
        "intraday": lake.intraday,
        "signals": lake.signals,
        "check_results": lake.check_results,
    }
