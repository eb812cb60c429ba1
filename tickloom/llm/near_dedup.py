"""Near-duplicate clustering with DartMinHash signatures and LSH banding.

1. Byte-identical texts are collapsed into one node, and each node's signature is split into bands.
2. The node with the fewest shingles in a bucket is its leader. Buckets with the same leader form a
   candidate group, so the join produces one row per member rather than one per pair.
3. A task compares a group's members exactly and emits just enough edges to connect the similar
   ones. A group too large for one task is partitioned, with the leader replicated to each part.
4. If a partitioned group still has several clusters, edges between its parts may be missing.
   Members that share too few shingles with other clusters are pruned, and the rest are compared
   block by block, skipping pairs within the largest cluster.

Every edge is therefore verified, and similar texts that share a bucket end up in the same cluster.
All steps are linear except the last comparison, which costs (members outside the largest cluster) *
(all remaining members). That only matters for a huge group whose members narrowly fail to match.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    greatest,
    inline,
    lit,
    sha2,
    struct,
    unhex,
)

from tickloom.llm.corpus import identity, select_by_identity, text_or_empty
from tickloom.llm.darts import (
    WeightedSets,
    build_shingle_sets,
    compute_minhash_signatures,
    cluster_similar_sets,
)
from tickloom.llm.words import iter_text_chunks
from tickloom.operators.components import connected_components
from tickloom.operators.skew import (
    ConfigurableLimit,
    join_group_summary,
    join_lookup,
    build_lookup,
)
from tickloom.session import add_package_to_worker_path
from tickloom.sources.scratch import materialize_to_table

# Approximate number of shingles compared per task, or twice this for a pair of blocks.
BLOCK_SHINGLES = ConfigurableLimit("spark.tickloom.llm.blockShingles", 400_000)
# Minimum cost of a document in shingles, which also bounds the number of documents per task.
MIN_DOC_COST = 100


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Similarity is the count-weighted Jaccard index over shingles of ``shingle_words`` words, after
    ASCII lowercasing. The probability that a pair shares no bucket is
    (1 - similarity ** band_rows) ** bands: by default 3 in a million at the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "The threshold must be in (0, 1], and the other values positive"
            )

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as a fraction, so that a pair exactly at the threshold matches."""
        return Fraction(self.threshold).limit_denominator(10_000)

    def shingles(self, texts: pa.Array) -> WeightedSets:
        """Build weighted shingle sets from the ASCII-lowercased texts."""
        return build_shingle_sets(pc.ascii_lower(texts), self.shingle_words)


def near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, its cluster's ``class_id`` and a ``kept`` flag.

    A cluster is a connected component of near-duplicates, identified by its smallest id, which is
    the document kept. Texts shorter than a shingle match only if their words are equal; null text
    is treated as empty. A row with a null id has no cluster and is kept. Duplicate rows get the
    same result, and different texts sharing an id may merge their clusters. Other columns are
    ignored. Texts are never truncated, and empty input produces empty output.
    """
    return _assign_clusters(docs, similarity).select(
        "identity.doc_id", "class_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the full rows that ``near_duplicates`` keeps, with repeated rows deduplicated."""
    return select_by_identity(
        docs, _assign_clusters(docs, similarity).filter("kept").select("identity")
    )


def _assign_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    add_package_to_worker_path(docs.sparkSession)
    sketches = _compute_lsh_sketches(docs, similarity)
    nodes = materialize_to_table(
        sketches.groupBy("digest").agg(
            F.min("identity.doc_id").cast("bigint").alias("node"),
            count("*").alias("copies"),
            first("size").alias("size"),
            first("buckets").alias("buckets"),
        ),
        "nodes",
    )
    texts = docs.select(
        col("doc_id").cast("bigint").alias("node"), text_or_empty().alias("text")
    )
    roots = _roots(
        _find_candidates(nodes.filter("node IS NOT NULL"), texts), similarity
    )
    members = join_group_summary(
        sketches.select("identity", "digest"),
        nodes.select("digest", "node", "copies").join(roots, "node", "left"),
        ["digest"],
        "copies",
    )
    return members.selectExpr(
        "identity",
        "if(identity.doc_id IS NULL, NULL, coalesce(root, node)) AS class_id",
        "identity.doc_id IS NULL OR identity.doc_id = coalesce(root, node) AS kept",
    )


def _compute_lsh_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's text ``digest``, ``size`` in shingles, and one LSH bucket per band."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingle_sets = similarity.shingles(chunk["text"])
            signatures = compute_minhash_signatures(
                shingle_sets, similarity.bands * similarity.band_rows
            )
            # Each hash occurs at only one signature position, so the sum also identifies the band.
            buckets = (
                signatures.reshape(-1, similarity.band_rows).sum(axis=1).view(np.int64)
            )
            offsets = (
                np.arange(shingle_sets.count + 1, dtype=np.int32) * similarity.bands
            )
            with_size = chunk.drop_columns("text").append_column(
                "size", shingle_sets.sizes().astype(np.int64)
            )
            yield with_size.append_column(
                "buckets", pa.ListArray.from_arrays(offsets, buckets)
            )

    text = text_or_empty()
    texts = docs.select(
        identity(), unhex(sha2(text, 256)).alias("digest"), text.alias("text")
    )
    identity_field = f"identity {texts.schema['identity'].dataType.simpleString()}"
    schema = f"{identity_field}, digest binary, size bigint, buckets array<bigint>"
    return materialize_to_table(texts.mapInArrow(sketch_batches, schema), "sketches")


def _find_candidates(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Return nodes sharing a bucket, with their text and (leader, parts) groups in ``circles``."""
    node_buckets = nodes.select("node", "size", explode("buckets").alias("bucket"))
    buckets = node_buckets.groupBy("bucket").agg(
        F.min(struct("size", "node"))["node"].alias("leader"), count("*").alias("nodes")
    )
    shared_buckets = materialize_to_table(buckets.filter("nodes > 1"), "buckets")
    joined = join_group_summary(node_buckets, shared_buckets, ["bucket"], "nodes")
    members = materialize_to_table(
        joined.select("leader", "node", "size").distinct(), "members"
    )
    num_parts = ceil(F.sum(_doc_cost()) / BLOCK_SHINGLES.of(nodes.sparkSession))
    split_groups = (
        members.groupBy("leader").agg(num_parts.alias("parts")).filter("parts > 1")
    )
    candidate_group = expr("struct(leader, nvl(parts, 1) AS parts)")
    memberships = (
        join_lookup(members, split_groups, ["leader"], "left")
        .groupBy("node")
        .agg(F.min("size").alias("size"), collect_set(candidate_group).alias("circles"))
    )
    with_texts = texts.join(memberships.hint("merge"), "node")
    return materialize_to_table(with_texts.dropDuplicates(["node", "text"]), "suspects")


def _roots(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node id in its cluster."""
    memberships = candidates.select("node", "size", "text", inline("circles"))
    cells_expr = (
        "if(node = leader, sequence(0L, parts - 1), array(pmod(xxhash64(node), parts)))"
    )
    assignments = memberships.selectExpr(
        "*", "node AS label", f"explode({cells_expr}) AS cell"
    )
    roots = connected_components(_find_similarity_edges(assignments, similarity))
    split_members = memberships.filter("parts > 1").select("leader", "node", "size")
    if split_members.isEmpty():
        return roots
    labelled = split_members.join(roots, "node", "left").withColumn(
        "label", coalesce("root", "node")
    )
    unresolved = _filter_unresolved_buckets(labelled)
    if unresolved is not None:
        unresolved = _filter_unresolved_buckets(
            _prune_by_shingle_overlap(unresolved, candidates, similarity)
        )
    if unresolved is None:
        return roots
    blocks = _block_pairs(unresolved.join(candidates.select("node", "text"), "node"))
    merged_roots = connected_components(_find_similarity_edges(blocks, similarity))
    remapped = join_lookup(
        roots, merged_roots.toDF("root", "new_root"), ["root"], "left"
    )
    return remapped.select("node", coalesce("new_root", "root").alias("root")).union(
        merged_roots
    )


def _find_similarity_edges(
    assignments: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges between the labels of similar texts in each (``leader``, ``cell``) group."""

    def compare_texts(group: pa.Table) -> pa.Table:
        labels = group["label"].to_numpy()
        shingle_sets = similarity.shingles(group["text"].combine_chunks())
        roots = cluster_similar_sets(shingle_sets, labels, similarity.exact_threshold)
        return pa.table(
            {"node": labels[roots != labels], "root": roots[roots != labels]}
        )

    grouped = assignments.select("leader", "cell", "label", "text").groupBy(
        "leader", "cell"
    )
    return grouped.applyInArrow(compare_texts, "node bigint, root bigint")


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame | None:
    """Return members of multi-cluster groups with group statistics, or None if there are none."""
    members = materialize_to_table(
        members.select("leader", "node", "size", "label"), "labels"
    )
    cluster_stats = members.groupBy("leader", "label").agg(
        F.sum(_doc_cost()).alias("load"), F.min("size").alias("smallest")
    )
    group_stats = cluster_stats.groupBy("leader").agg(
        F.max(struct("load", "label")).alias("largest"),
        F.sum("load").alias("load"),
        F.min("smallest").alias("smallest"),
    )
    unresolved = build_lookup(
        group_stats.filter("load > largest.load"), circles=count("*")
    )
    return (
        join_lookup(members, unresolved, ["leader"])
        if unresolved.figures["circles"]
        else None
    )


def _prune_by_shingle_overlap(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the members that share enough shingles with other clusters to reach the threshold.

    This eliminates candidate groups caused by shared boilerplate in otherwise different texts.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingle_sets = similarity.shingles(chunk["text"])
            node_rows = chunk.select(["node", "label"]).take(shingle_sets.owners)
            shingles = node_rows.append_column(
                "shingle", shingle_sets.elements.view(np.int64)
            )
            yield shingles.append_column("weight", shingle_sets.weights)

    labels = members.select("node", "label").distinct()
    texts = candidates.select("node", "text").join(labels.hint("merge"), "node")
    schema = "node bigint, label bigint, shingle bigint, weight bigint"
    shingles = materialize_to_table(
        texts.mapInArrow(explode_shingles, schema), "shingles"
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        count("*").alias("holders"),
        (F.min("label") < F.max("label")).alias("is_shared"),
    )
    overlaps = (
        join_group_summary(
            shingles,
            materialize_to_table(shingle_stats.filter("is_shared"), "shared"),
            ["shingle"],
            "holders",
        )
        .groupBy("node")
        .agg(F.sum("weight").alias("overlap"))
    )
    threshold = similarity.exact_threshold
    overlap = col("overlap")
    union_size = col("size") + greatest("smallest", overlap) - overlap
    could_match = overlap * threshold.denominator >= union_size * threshold.numerator
    return members.join(overlaps, "node").filter(could_match)


def _block_pairs(members: DataFrame) -> DataFrame:
    """Assign members to block pairs, covering all member pairs except within the largest cluster.

    That cluster's blocks are numbered last and are paired only with the preceding ``outer`` blocks.
    """
    limit = BLOCK_SHINGLES.of(members.sparkSession)
    return (
        members.selectExpr(
            "leader",
            "label",
            "text",
            "xxhash64(node) AS draw",
            "label = largest.label AS inside",
            f"ceil((load - largest.load) / {limit}) AS outer_blocks",
            f"ceil(largest.load / {limit}) AS inner_blocks",
        )
        .selectExpr(
            "*",
            "if(inside, outer_blocks + pmod(draw, inner_blocks), pmod(draw, outer_blocks)) AS own",
            "explode(sequence(0L, outer_blocks + if(inside, 0, inner_blocks) - 1)) AS other",
        )
        .withColumn(
            "cell", expr("greatest(own, other) * outer_blocks + least(own, other)")
        )
    )


def _doc_cost() -> Column:
    return greatest("size", lit(MIN_DOC_COST))
