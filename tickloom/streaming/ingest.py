"""Streaming ingestion in two stages: responses to the raw zone, then the raw zone to silver."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.ingest.responses import land_responses
from tickloom.ingest.silver import load_landed
from tickloom.sources.lakehouse import Lakehouse
from tickloom.streaming.runner import AVAILABLE_NOW_TRIGGER, Trigger, start


def start_landing(
    responses: DataFrame, lake: Lakehouse, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Land valid snapshots from a response stream in the raw zone, deduplicating redeliveries."""

    def land_batch(batch: DataFrame, _batch_id: int) -> None:
        land_responses(batch, lake.raw)

    return start(
        responses.writeStream.foreachBatch(land_batch), lake, "landing", trigger
    )


def start_silver_loading(
    lake: Lakehouse, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Load newly landed snapshots into silver as ticks. A replayed batch replaces its own rows."""

    def load_batch(batch: DataFrame, _batch_id: int) -> None:
        load_landed(lake.silver, batch)

    return start(
        lake.raw.read_stream().writeStream.foreachBatch(load_batch),
        lake,
        "silver",
        trigger,
    )
