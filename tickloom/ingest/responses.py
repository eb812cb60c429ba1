"""Validate feed responses and land the valid ones in the raw zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from tickloom import schemas
from tickloom.functions.times import day_partition_columns, epoch_to_time
from tickloom.sources.documents import reread
from tickloom.sources.raw import RawZone
from tickloom.sources.scratch import materialize, materialize_with_aggregates
from tickloom.sources.tables import Partition

LANDED = "landed"
# Spark's JSON parser allows 1,000 digits or nesting levels. Name and string limits are higher.
MIN_PARSER_LIMIT = 1000


def parse_bodies(df: DataFrame) -> DataFrame:
    """Parse ``body`` into the variant ``document``; null unless it parses as exactly one object.

    ``event_time`` is the document's timestamp, provided it is an integer epoch within range.
    """
    # The parser ignores anything after the first value. To detect trailing content, wrap the body
    # in an array with its hash as a sentinel, which is second only if the body is exactly one value.
    parsed_df = df.selectExpr(
        "*",
        "xxhash64(body) AS seal",
        "try_parse_json(concat('[', body, ',', seal, ']')) AS sealed",
        r"""if(try_variant_get(sealed, '$[1]', 'bigint') = seal AND body RLIKE r'\A\s*\{',
               variant_get(sealed, '$[0]'), NULL) AS document""",
        "variant_get(document, '$.timestamp') AS stamp",
        "if(schema_of_variant(stamp) = 'BIGINT', try_cast(stamp AS bigint), NULL) AS epoch",
    )
    return parsed_df.select(
        *df.columns, "document", epoch_to_time("epoch").alias("event_time")
    )


def may_exceed_parser_limits() -> Column:
    """Check whether a rejected body is enclosed in braces and long enough to hit a parser limit."""
    return expr(rf"""
        document IS NULL AND nvl(octet_length(body), 0) > {MIN_PARSER_LIMIT}
        AND btrim(body, ' \t\r\n') LIKE '{{%}}'""")


def reparse_bodies(df: DataFrame) -> DataFrame:
    """Parse ``body`` into ``reading`` without Spark's parser limits and derive ``event_time``."""
    parsed_df = df.withColumn("reading", reread(df.sparkSession, "body"))
    return parsed_df.withColumn("event_time", epoch_to_time("reading.timestamp"))


def document_status(is_object: Column) -> Column:
    """Return 'bad_json' or 'bad_timestamp' for an invalid document, or null for a valid one."""
    return when(~is_object, "bad_json").when(isnull("event_time"), "bad_timestamp")


def deduplicate_responses(responses_df: DataFrame) -> DataFrame:
    """Keep one row per snapshot, as redeliveries are identical. HTTP errors get a null ``body``."""
    return responses_df.selectExpr(
        "snapshot_id",
        "http_status BETWEEN 400 AND 599 AS http_error",
        "if(http_error, NULL, body) AS body",
    ).dropDuplicates(["snapshot_id"])


def validate_responses(responses_df: DataFrame) -> DataFrame:
    """Materialize one row per snapshot with ``body``, ``status``, ``event_time`` and ``is_plain``.

    The status is the first match among 'http_error', 'bad_json' (not exactly one valid JSON
    object), 'bad_timestamp' (no integer epoch within range) and 'landed'. Only landed responses
    have an event time. ``is_plain`` marks documents that Spark's native reader supports.
    """
    all_assets_are_objects = expr("""
        nvl(forall(try_variant_get(document, '$.data', 'array<struct<id: string>>'),
                   asset -> asset IS NOT NULL), true)""")
    parsed_df, aggregates = materialize_with_aggregates(
        parse_bodies(deduplicate_responses(responses_df))
        .withColumn("is_object", isnotnull("document"))
        .withColumns(
            {
                "is_plain": col("is_object") & all_assets_are_objects,
                "retry": may_exceed_parser_limits(),
            }
        )
        .drop("document"),
        retries=count_if("retry"),
    )
    if aggregates["retries"]:
        reparsed_df = reparse_bodies(parsed_df.filter("retry"))
        reparsed_df = reparsed_df.withColumn("is_object", isnotnull("reading")).drop(
            "reading"
        )
        parsed_df = parsed_df.filter("NOT retry").unionByName(materialize(reparsed_df))
    http_error_status = when(col("http_error"), "http_error")
    status = coalesce(http_error_status, document_status(col("is_object")), lit(LANDED))
    return parsed_df.select(
        "snapshot_id", "body", status.alias("status"), "event_time", "is_plain"
    )


def land_responses(responses_df: DataFrame, raw_zone: RawZone) -> DataFrame:
    """Append new valid documents to the raw zone, partitioned by their event date.

    Returns a status row per snapshot: ``snapshot_id``, ``status``, ``event_time``, ``is_plain``
    and the day partition columns. Documents that were already stored also count as landed.
    """
    validated_df = validate_responses(responses_df).withColumns(day_partition_columns())
    documents_df = filter_landed(validated_df)
    if raw_zone.exists():
        existing_ids_df = raw_zone.snapshot_ids(get_landed_partitions(validated_df))
        documents_df = documents_df.join(existing_ids_df, "snapshot_id", "left_anti")
    raw_zone.append(documents_df)
    return validated_df.drop("body")


def filter_landed(status_df: DataFrame) -> DataFrame:
    """Return the rows whose status is 'landed'."""
    return status_df.filter(col("status") == LANDED)


def get_landed_partitions(status_df: DataFrame) -> dict[Partition, bool]:
    """Map each day partition with landed snapshots to whether all of them have ``is_plain`` set."""
    partitions_df = (
        filter_landed(status_df)
        .groupBy(*schemas.DAY_PARTITIONS)
        .agg(bool_and("is_plain"))
    )
    return {
        tuple(partition): all_plain for *partition, all_plain in partitions_df.collect()
    }
