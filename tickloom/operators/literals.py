"""Small literal tables, such as a parameter grid or a status row."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit

from tickloom.schemas import Schema, to_ddl


def literal_array(rows: Iterable[Sequence], schema: Schema) -> Column:
    """Build a constant array of structs from rows of strings, numbers and nulls."""
    rows_json = json.dumps([dict(zip(schema, row)) for row in rows])
    return from_json(
        lit(rows_json), f"array<struct<{to_ddl(schema)}>>", {"mode": "FAILFAST"}
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Build a DataFrame of literals. Unlike ``createDataFrame``, this starts no Python worker."""
    return spark.tvf.inline(literal_array(rows, schema))
