"""Detect validity range errors in the asset history before they duplicate or drop fact rows."""

from pyspark.sql import DataFrame

from tickloom.operators.ordering import with_range_blocks
from tickloom.operators.sequences import with_next
from tickloom.schemas import TRACKED_COLUMNS

# Maps each issue to a SQL predicate on a version and the ``next`` version of the same asset.
ISSUE_CONDITIONS = {
    "backward": "valid_to < valid_from",
    "left_open": "valid_to IS NULL AND next IS NOT NULL",
    "overlap": "valid_to > next.valid_from",
    "gap": "valid_to < next.valid_from",
    "no_successor": "valid_to IS NOT NULL AND next IS NULL",
    "no_change": " AND ".join(
        ["next IS NOT NULL", *(f"{c} <=> next.{c}" for c in TRACKED_COLUMNS)]
    ),
}


def audit_history(history: DataFrame) -> DataFrame:
    """Return one row per version and issue. Versions without an asset id report only 'no_id'."""
    order_by = ["valid_from", "asset_sk"]
    versions = with_range_blocks(
        history.filter("asset_id <> ''"), ["asset_id"], order_by
    )
    issue_exprs = ", ".join(
        f"if({condition}, '{issue}', NULL)"
        for issue, condition in ISSUE_CONDITIONS.items()
    )
    issues = with_next(
        versions, ["asset_id"], order_by, [*order_by, *TRACKED_COLUMNS]
    ).selectExpr(
        "asset_sk",
        f"explode(array_compact(array({issue_exprs}))) AS issue",
        "asset_id",
        "next.asset_sk AS next_sk",
    )
    missing_id_rows = history.filter("asset_id IS NULL OR asset_id = ''")
    return issues.union(
        missing_id_rows.selectExpr("asset_sk", "'no_id'", "asset_id", "NULL")
    )
