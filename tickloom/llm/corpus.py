"""Column expressions and row helpers shared by the text operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    min_by,
    octet_length,
    regexp_count,
    regexp_replace,
    struct,
    translate,
    trim,
    when,
    xxhash64,
)

# Words are delimited by ASCII whitespace only.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
IDENTITY_TYPE = "struct<doc_id: bigint, version: bigint>"


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(col_name), lit(""))


def word_count(text: Column) -> Column:
    """Count the words in ``text``."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("bigint")


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim the result."""
    return trim(regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid collisions with temporary columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Reverse ``pack_row`` and append ``extra_cols``, replacing any columns of the same name."""
    original_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in original_cols), *extra_cols
    )


def identity() -> Column:
    """Build a composite key from ``doc_id`` and a text hash, as ids may be null or duplicated."""
    return (
        struct("doc_id", xxhash64(text_or_empty()))
        .cast(IDENTITY_TYPE)
        .alias("identity")
    )


def select_by_identity(docs_df: DataFrame, identities_df: DataFrame) -> DataFrame:
    """Return one row of ``docs_df`` per ``identity`` in ``identities_df``, using one shuffle.

    Ties on id and text are broken by a hash of the other columns, so the result is deterministic.
    """
    tiebreaker = xxhash64(col("row").dropFields("text").cast("string"))
    packed_df = docs_df.select(identity(), pack_row())
    deduplicated_df = packed_df.groupBy("identity").agg(
        min_by("row", tiebreaker).alias("row")
    )
    # Spark would push a semi-join below the aggregation, sending all copies of a row to one task.
    return deduplicated_df.join(
        identities_df.distinct().hint("merge"), "identity"
    ).select("row.*")
