"""Start streaming queries with checkpointing."""

from collections.abc import Mapping

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.session import overridden
from tickloom.sources.lakehouse import Lakehouse

# Keyword arguments for ``DataStreamWriter.trigger``.
Trigger = Mapping[str, object]

# Process all available data and stop, which suits scheduled runs. For a long-running query,
# pass something like {"processingTime": "1 minute"}.
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

_STREAM_SETTINGS = {
    # No output here waits for a watermark, so state eviction can wait for the next batch with data.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # The ingestion-time watermark only holds back the event-time watermark under the min policy.
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
}


def start(
    writer: DataStreamWriter, lake: Lakehouse, name: str, trigger: Trigger
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint in ``lake`` under ``name``."""
    writer = writer.option("checkpointLocation", lake.progress_folder(name)).trigger(
        **trigger
    )
    # A streaming query copies the session config at startup.
    with overridden(lake.spark, _STREAM_SETTINGS):
        return writer.start()
