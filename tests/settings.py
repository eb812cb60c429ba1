"""Spark session settings for the tests."""

import os

from tickloom.operators.skew import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS

LOCAL_SPARK_CONF = {
    "spark.master": "local[*]",
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Low thresholds force small tables onto the large-scale code paths: salting and no broadcast joins.
LARGE_SCALE_CONF = {
    MAX_GROUP_ROWS.name: "4",
    MAX_BROADCAST_BYTES.name: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def sample_dir(scale_factor: str = "sf0.001") -> str:
    """Return the sample data directory under TEST_DATA_DIR for a scale factor (sf0.001 to sf0.1)."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"
