"""Sharding by weighted rendezvous hashing over a tree of regions, racks and shards.

Each key is routed down from the root. At each level, every child gets an exponentially distributed
score from a hash of the key and the child's id, divided by its weight, and the lowest is selected.
Children therefore receive keys in proportion to their weights, and scores are independent of
siblings: when weights change, a key can only leave a subtree whose weight decreased or enter one
whose weight increased (Weil et al., "CRUSH", 2006).
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from itertools import groupby, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from tickloom.llm.corpus import unpack_row, pack_row
from tickloom.operators.literals import literal_array
from tickloom.operators.ordering import with_positions


@dataclass(frozen=True, order=True)
class Shard:
    """A leaf of the shard tree. A weight of 0 drains the shard."""

    region: int
    rack: int
    number: int
    weight: float = 1.0


@dataclass(frozen=True)
class ShardTree:
    """The shard topology. The weight of a rack or region is the sum of its shards' weights."""

    shards: tuple[Shard, ...]

    def __post_init__(self):
        weights = [shard.weight for shard in self.shards]
        if min(weights, default=0) < 0 or not any(weights):
            raise ValueError("Weights must not be negative, and one must be positive")
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("Every shard needs its own number")

    @classmethod
    def regular(cls, regions: int, racks: int, shards: int) -> "ShardTree":
        """Build equal-weight shards numbered from 0: ``racks`` per region, ``shards`` per rack."""
        locations = enumerate(product(range(regions), range(racks), range(shards)))
        return cls(
            tuple(
                Shard(region, rack, number) for number, (region, rack, _) in locations
            )
        )

    def grown(self, weight: float = 1.0) -> "ShardTree":
        """Return a copy with one more shard, in a new region.

        Existing subtrees are unchanged, so keys move only to the new shard.
        """
        region = max(shard.region for shard in self.shards) + 1
        number = max(shard.number for shard in self.shards) + 1
        return ShardTree((*self.shards, Shard(region, 0, number, weight)))

    def reweighted(self, weights: Mapping[int, float]) -> "ShardTree":
        """Return a copy with the given weight overrides, keyed by shard number."""
        updated = (
            replace(shard, weight=weights.get(shard.number, shard.weight))
            for shard in self.shards
        )
        return ShardTree(tuple(updated))

    def shard_of(self, key: Column) -> Column:
        """Return the shard number for a key by selecting the lowest-scoring child at each level."""
        leaf_fields = "id bigint, weight double"
        rack = f"{leaf_fields}, children array<struct<{leaf_fields}>>"
        schema = {
            "id": "bigint",
            "weight": "double",
            "children": f"array<struct<{rack}>>",
        }
        active_shards = sorted(shard for shard in self.shards if shard.weight > 0)
        regions = literal_array(
            [node.values() for node in _build_nodes(active_shards, "region", "rack")],
            schema,
        )
        region = _select_child(regions, key, "region")
        rack = _select_child(region["children"], key, "rack")
        return _select_child(rack["children"], key, "shard")["id"].cast("int")


def assign_shards(df: DataFrame, tree: ShardTree, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within it, consecutive from 0 in hash order.

    The shard depends only on the key and the tree, so rows with equal keys (including nulls) share
    a shard but get distinct slots. Existing ``shard`` and ``slot`` columns are replaced, and all
    others are preserved. Each shard is numbered in parallel. Empty input produces empty output.
    """
    sharded = df.select(
        pack_row(),
        tree.shard_of(col(key)).alias("shard"),
        _slot_order(key).alias("turn"),
    )
    numbered = with_positions(sharded, ["shard"], ["turn"])
    return unpack_row(numbered.withColumnRenamed("position", "slot"), "shard", "slot")


def write_shards(
    df: DataFrame, tree: ShardTree, output_dir: str, key: str = "doc_id"
) -> None:
    """Write a new Parquet table partitioned by shard, with each shard's rows in slot order."""
    sharded = df.withColumn("shard", tree.shard_of(col(key)))
    sort_keys = ["shard", _slot_order(key)]
    ordered = sharded.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    ordered.write.partitionBy("shard").parquet(output_dir, compression="zstd")


def _slot_order(key: str) -> Column:
    return struct(xxhash64(key).alias("hash"), col(key).alias("key"))


def _build_nodes(shards: list[Shard], *levels: str) -> list[dict]:
    """Build nested nodes from sorted shards, grouping by the attributes named in ``levels``."""
    if not levels:
        return [{"id": shard.number, "weight": shard.weight} for shard in shards]
    nodes = []
    for node_id, members in groupby(shards, lambda shard: getattr(shard, levels[0])):
        children = _build_nodes(list(members), *levels[1:])
        weight = sum(child["weight"] for child in children)
        nodes.append({"id": node_id, "weight": weight, "children": children})
    return nodes


def _select_child(children: Column, key: Column, level: str) -> Column:
    def score_child(child: Column) -> Column:
        hash_bits = shiftrightunsigned(xxhash64(lit(level), child["id"], key), 11)
        score = -log((hash_bits + 1) / 2.0**53) / child["weight"]
        return struct(score.alias("draw"), child.alias("child"))

    return array_min(transform(children, score_child))["child"]
