"""Fallback parser for the few feed documents that Spark's JSON readers cannot handle.

Those readers reject very long numbers, names and strings as well as deep nesting, fail on an array
with an element of the wrong type, and may reformat unquoted numbers. Python's parser does none of
this, and only hits its recursion limit at thousands of nesting levels.
"""

import json
import re

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, lit, nullif
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.session import add_package_to_worker_path

# ``field_types`` holds a map of field name to JSON type for each object in ``data``.
PARSED_DOCUMENT = {**schemas.DOCUMENT, "field_types": "array<map<string, string>>"}

_PLAIN_INTEGER = re.compile(r"-?[0-9]{1,18}")


class _RawJsonNumber(str):
    """An unquoted JSON number, preserved as its original text."""


_JSON_TYPES = {
    str: "string",
    _RawJsonNumber: "number",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}


def reread(
    spark: SparkSession, json_col: Column | str, root_key: str | None = None
) -> Column:
    """Parse JSON, or its ``root_key`` value, as ``PARSED_DOCUMENT``; null if not a valid object."""
    schema = StructType.fromDDL(schemas.to_ddl(PARSED_DOCUMENT))
    arrow_type = to_arrow_type(schema)

    def parse_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and _parse_document(text, root_key) for text in texts.to_pylist()],
            arrow_type,
        )

    add_package_to_worker_path(spark)
    return arrow_udf(parse_batch, schema)(nullif(json_col, lit("")))


def _parse_document(text: str, root_key: str | None) -> dict | None:
    try:
        # int() rejects NaN and Infinity, which are not valid JSON.
        document = json.loads(
            text,
            parse_int=_RawJsonNumber,
            parse_float=_RawJsonNumber,
            parse_constant=int,
        )
    except (ValueError, RecursionError):
        return None
    if root_key and isinstance(document, dict):
        document = document.get(root_key)
    if not isinstance(document, dict):
        return None
    timestamp = document.get("timestamp")
    data = document.get("data")
    is_epoch = isinstance(timestamp, _RawJsonNumber) and _PLAIN_INTEGER.fullmatch(
        timestamp
    )
    parsed = {"timestamp": int(timestamp) if is_epoch else None}
    if isinstance(data, list):
        parsed["data"] = [_parse_asset(element) for element in data]
        parsed["field_types"] = [
            {
                _as_text(name): _JSON_TYPES[type(value)]
                for name, value in element.items()
            }
            for element in data
            if isinstance(element, dict)
        ]
    return parsed


def _parse_asset(element: object) -> dict | None:
    if not isinstance(element, dict):
        return None
    return {field: _as_text(element.get(field)) for field in schemas.FEED_ASSET}


def _as_text(value: object) -> str | None:
    if value is None:
        return None
    text = value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)
    # A JSON escape can produce an unpaired surrogate, which UTF-8 cannot encode.
    return text.encode(errors="replace").decode()
