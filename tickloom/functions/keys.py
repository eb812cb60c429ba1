"""Surrogate keys and asset id normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lower, trim

KEY_TIME_FORMAT = "yyyyMMddHHmmss"


def price_key(asset_id: str = "asset_id", time: str = "event_time") -> Column:
    """Build a price's surrogate key from the lowercased asset id and the time to the second."""
    return expr(
        f"upper(md5(lower({asset_id}) || date_format({time}, '{KEY_TIME_FORMAT}')))"
    )


def version_key(asset_id: str = "asset_id", time: str = "valid_from") -> Column:
    """Build a deterministic surrogate key for the asset version that starts at ``time``."""
    return expr(
        f"upper(md5({asset_id} || '|' || date_format({time}, '{KEY_TIME_FORMAT}')))"
    )


def canonical_id(asset_id: str = "asset_id") -> Column:
    """Normalize an asset id by lowercasing and trimming it."""
    return trim(lower(asset_id))


def has_valid_key() -> Column:
    """Check that a tick has an event time and a non-empty asset id. Never evaluates to null."""
    return expr("event_time IS NOT NULL AND asset_id IS NOT NULL AND asset_id <> ''")


def blank_to_null(column: str) -> Column:
    """Convert empty strings to null; the two are equivalent downstream of silver."""
    return expr(f"nullif({column}, '')")
