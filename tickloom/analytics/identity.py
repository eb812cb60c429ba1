"""Entity resolution for asset ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from tickloom.functions.keys import canonical_id
from tickloom.operators.components import connected_components
from tickloom.operators.skew import join_lookup
from tickloom.sources.scratch import materialize


def resolve_identity_groups(asset_records: DataFrame) -> DataFrame:
    """Group the ids in (``asset_id``, ``explorer``) records into connected components.

    Ids are linked if they share a canonical id or an explorer. Each canonical id is one node.
    Nodes that share an explorer link only to its minimum node, so a widely shared explorer
    produces a star graph instead of all pairs. The ``group_id`` is the group's minimum asset id.
    """
    pairs = materialize(
        asset_records.filter("asset_id <> ''")
        .select("asset_id", "explorer")
        .distinct()
        .withColumn("node", canonical_id())
    )
    pairs_with_explorer = pairs.filter("explorer <> ''")
    hub_nodes = (
        pairs_with_explorer.groupBy("explorer")
        .agg(F.min("node").alias("centre"), F.max("node").alias("largest"))
        .filter("centre < largest")
        .drop("largest")
    )
    edges = join_lookup(pairs_with_explorer, hub_nodes, ["explorer"]).select(
        "node", "centre"
    )
    roots = connected_components(edges)
    members = materialize(
        join_lookup(
            pairs.select("asset_id", "node").distinct(), roots, ["node"], "left"
        ).select("asset_id", coalesce("root", "node").alias("root"))
    )
    groups = members.groupBy("root").agg(
        F.min("asset_id").alias("group_id"), count("*").alias("group_size")
    )
    return join_lookup(members, groups, ["root"]).drop("root")
