from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from pytest import approx

from tests.comparison import values
from tests.llm.corpora import documents, with_conflicting_columns
from tickloom.llm.sharding import Shard, ShardTree, assign_shards, write_shards

TREE = ShardTree.regular(regions=3, racks=2, shards=2)
NUM_KEYS = 40_000


def moves(spark, old_tree, new_tree):
    shard_cols = (tree.shard_of(col("id")) for tree in (old_tree, new_tree))
    return {
        (old, new): count
        for old, new, count in spark.range(NUM_KEYS)
        .groupBy(*shard_cols)
        .count()
        .collect()
    }


def test_key_distribution_is_proportional_to_shard_weights(spark):
    tree = TREE.reweighted({0: 3.0, 5: 0.5, 10: 0.0, 11: 0.0})
    sizes = Counter()
    for (_, shard), count in moves(spark, TREE, tree).items():
        sizes[shard] += count
    for shard in tree.shards:
        assert sizes[shard.number] == approx(NUM_KEYS * shard.weight / 11.5, rel=0.08)


@pytest.mark.parametrize("tree", [TREE, TREE.grown(), ShardTree.regular(1, 1, 1)])
def test_adding_shard_moves_proportional_share_to_new_shard_only(spark, tree):
    moved = {
        pair: count
        for pair, count in moves(spark, tree, tree.grown()).items()
        if len({*pair}) > 1
    }
    assert {new for _, new in moved} == {len(tree.shards)}
    assert sum(moved.values()) == approx(NUM_KEYS / (len(tree.shards) + 1), rel=0.08)


def test_keys_move_only_to_subtrees_with_increased_weight(spark):
    for old, new in moves(spark, TREE, TREE.reweighted({0: 2.0})):
        subtree_size = next(
            (size for size in (4, 2, 1) if old // size != new // size), None
        )
        assert subtree_size is None or new // subtree_size == 0


def test_slots_are_contiguous_with_null_and_duplicate_keys(spark, at_scale):
    rows = [(n, "text") for n in range(300)] + [(None, None)] * 150 + [(7, "")] * 50
    sharded_df = assign_shards(with_conflicting_columns(documents(spark, rows)), TREE)
    assignments = values(sharded_df, "shard", "slot", "doc_id")
    sizes = Counter(shard for shard, *_ in assignments)
    assert [row[:2] for row in assignments] == [
        (n, slot) for n in sizes for slot in range(sizes[n])
    ]
    assert (
        len(assignments) == 500
        and len({(shard, key) for shard, _, key in assignments}) == 301
    )


def test_write_shards_preserves_slot_order(spark, tmp_path, at_scale):
    docs_df = documents(spark, {n: f"text {n}" for n in range(200)})
    write_shards(docs_df, TREE, str(tmp_path / "shards"))
    written = [
        (shard.number, text)
        for shard in TREE.shards
        for file in sorted(
            Path(tmp_path, "shards", f"shard={shard.number}").glob("*.parquet")
        )
        for text in pq.ParquetFile(file).read()["text"].to_pylist()
    ]
    assignments = values(assign_shards(docs_df, TREE), "shard", "slot", "text")
    assert written == [(shard, text) for shard, _, text in assignments]


@pytest.mark.parametrize(
    "shards", [(), (Shard(0, 0, 0, -1.0),), (Shard(0, 0, 1), Shard(1, 0, 1))]
)
def test_rejects_invalid_shard_tree(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)
