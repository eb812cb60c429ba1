from fractions import Fraction

import numpy as np
import pytest
from pytest import approx

from tests.comparison import values
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_text,
    sliced_string_array,
    with_conflicting_columns,
)
from tickloom.llm import near_dedup
from tickloom.llm.darts import (
    WeightedSets,
    build_shingle_sets,
    compute_minhash_signatures,
    cluster_similar_sets,
)
from tickloom.llm.near_dedup import (
    BLOCK_SHINGLES,
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicates,
)
from tickloom.session import overridden


@pytest.mark.parametrize(
    "one, other",
    [
        ([1] * 900 + [0] * 100, [0] * 100 + [1] * 900),
        ([1000, 3, 0], [400, 3, 50]),
        ([0.2, 0.05, 1.5], [0.1, 0.3, 1.0]),
        ([1], [2]),
    ],
)
def test_minhash_match_rate_approximates_weighted_jaccard(one, other):
    weights = np.array([one, other], float)
    set_indices, element_indices = np.nonzero(weights)
    elements = np.random.default_rng(3).integers(0, 2**64, len(one), np.uint64)
    signatures = compute_minhash_signatures(
        WeightedSets(
            2,
            set_indices,
            elements[element_indices],
            weights[set_indices, element_indices],
        ),
        4096,
    )
    expected = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert np.mean(signatures[0] == signatures[1]) == approx(expected, abs=0.025)


def test_signatures_are_independent_of_batching(rng):
    texts = [*EDGE_CASE_TEXTS, random_text(rng, 30), random_text(rng, 40_000)]
    batched = compute_minhash_signatures(
        build_shingle_sets(sliced_string_array(texts), 5), 160
    )
    unbatched = [
        compute_minhash_signatures(
            build_shingle_sets(sliced_string_array([text]), 5), 160
        )[0]
        for text in texts
    ]
    assert np.array_equal(batched, unbatched)


def test_similarity_threshold_is_inclusive(rng):
    words = random_text(rng, 55).split()
    for extra_words, labels in [(10, [0, 0]), (11, [0, 1])]:
        shingle_sets = build_shingle_sets(
            sliced_string_array(
                [" ".join(words[:44]), " ".join(words[: 44 + extra_words])]
            ),
            5,
        )
        assert (
            cluster_similar_sets(shingle_sets, np.arange(2), Fraction(4, 5)).tolist()
            == labels
        )


@pytest.fixture
def texts(rng):
    """Build a corpus with a large cluster, shared boilerplate, an edit chain and unique texts."""
    template = random_text(rng, 150)
    boilerplate = random_text(rng, 120)
    edit_chain = [random_text(rng, 200)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 3))
    suffixes = [random_text(rng, rng.randint(5, 70)) for _ in range(40)]
    corpus = [
        *(apply_random_edits(rng, template, rng.randint(0, 4)) for _ in range(70)),
        *(f"{boilerplate} {suffix}" for suffix in suffixes),
        *(
            f"{boilerplate} {apply_random_edits(rng, suffix, 2)}"
            for suffix in suffixes[:10]
        ),
        *(random_text(rng, rng.randint(1, 90)) for _ in range(40)),
        *edit_chain,
        *EDGE_CASE_TEXTS,
        edit_chain[0].upper(),
        "la " * 260,
        "la " * 100,
    ]
    return dict(enumerate(rng.sample(corpus, len(corpus))))


def test_clusters_match_brute_force(spark, texts):
    clusters_df = near_duplicates(documents(spark, texts))
    expected = brute_force.near_duplicate_clusters(texts)
    assert values(clusters_df, *clusters_df.columns) == [
        (n, root, n == root) for n, root in expected.items()
    ]


def test_no_matches_are_lost_when_candidate_groups_span_tasks(spark, texts, at_scale):
    with overridden(spark, {BLOCK_SHINGLES.name: "900"}):
        clusters_df = near_duplicates(documents(spark, texts))
    assert dict(
        values(clusters_df, "doc_id", "class_id")
    ) == brute_force.near_duplicate_clusters(texts)


def test_pairs_sharing_only_oversized_buckets_are_compared_in_blocks(
    spark, rng, monkeypatch
):
    boilerplate = random_text(rng, 140)
    shared_text = random_text(rng, 60)
    suffixes = [
        *(random_text(rng, 60) for _ in range(20)),
        *(f"{shared_text} {n}" for n in range(15)),
    ]
    variants = [
        f"{boilerplate} {suffix}{extra}"
        for suffix in suffixes
        for extra in ("", " more")
    ]
    texts = dict(enumerate([boilerplate, *variants]))
    captured_members = []
    original_block_pairs = near_dedup._block_pairs
    monkeypatch.setattr(
        near_dedup,
        "_block_pairs",
        lambda members: captured_members.append(members)
        or original_block_pairs(members),
    )
    with overridden(spark, {BLOCK_SHINGLES.name: "900"}):
        clusters_df = near_duplicates(
            documents(spark, texts), SimilarityConfig(bands=2, band_rows=1)
        )
    assert dict(
        values(clusters_df, "doc_id", "class_id")
    ) == brute_force.near_duplicate_clusters(texts)
    compared_df = captured_members[0].join(
        clusters_df.withColumnRenamed("doc_id", "node"), "node"
    )
    assert len(set(values(compared_df, "label"))) > len(
        set(values(compared_df, "class_id"))
    )


def test_shared_boilerplate_alone_does_not_trigger_block_comparison(
    spark, rng, monkeypatch
):
    boilerplate = random_text(rng, 140)
    suffixes = [random_text(rng, 60) for _ in range(60)]
    texts = [
        f"{boilerplate} {apply_random_edits(rng, suffix, 1)}"
        for suffix in suffixes
        for _ in range(2)
    ]
    monkeypatch.setattr(near_dedup, "_block_pairs", None)
    with overridden(spark, {BLOCK_SHINGLES.name: "2000"}):
        clusters_df = near_duplicates(documents(spark, enumerate(texts)))
    assert values(clusters_df, "doc_id", "class_id") == [
        (n, n - n % 2) for n in range(120)
    ]


def test_keeps_one_full_row_per_cluster_with_long_and_edge_case_inputs(spark, rng):
    long_text = random_text(rng, 200_000)
    shared_prefix = random_text(rng, 5000)
    rows = [
        (2, long_text),
        (2, long_text),
        (3, apply_random_edits(rng, long_text, 500)),
        (None, "a b"),
        (4, "a b"),
        (5, None),
    ]
    rows += [
        (6, " "),
        *((n, f"{shared_prefix} {random_text(rng, 5000)}") for n in (7, 8)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert values(deduped_df, "doc_id") == [None, 2, 4, 5, 7, 8]
