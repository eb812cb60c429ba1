"""Market data analytics on Spark: from raw price snapshots to a star schema and trading signals."""

__version__ = "0.1.0"
