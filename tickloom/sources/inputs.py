"""Input tables that the predefined queries read from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.session import configure

INPUT_SCHEMAS = {
    "feed_responses": schemas.RESPONSES,
    "raw_envelopes": schemas.ENVELOPES,
    "ticks": schemas.TICKS,
    "new_ticks": schemas.TICKS,
    "asset_history": schemas.ASSET_HISTORY,
    "build_runs": schemas.BUILD_RUNS,
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, with its declared schema.

    Also applies the library's required settings to the session.
    """
    reader = configure(spark).read.schema(schemas.to_ddl(INPUT_SCHEMAS[name]))
    return reader.parquet(f"{data_dir}/{name}.parquet")
