from collections import Counter

import pytest
from pytest import approx

from tests.builders import make_df
from tests.comparison import collect_records, values
from tests.llm import brute_force
from tests.llm.corpora import documents, with_conflicting_columns
from tickloom.llm import mixing
from tickloom.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    mix_documents,
    build_mix_report,
)

WEIGHTS_SCHEMA = {"source": "string", "weight": "double"}


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "src10", "src2", "é", "\uffee", "\U0001f600", None]
    weights_df = assign_cyclic_weights(
        documents(spark, [(1, "", name) for name in sources * 2]), (3, 1, 2)
    )
    assert dict(weights_df.collect()) == dict(zip(sources, [3, 1, 2] * 3))


def test_samples_are_nested_and_within_half_a_document_of_targets(
    spark, rng, monkeypatch
):
    # Use coarse buckets so that finding the sampling cutoff takes several refinement passes.
    monkeypatch.setattr(mixing, "BUCKET_BITS", 4)
    doc_counts = {"hot": 1500, "middle": 400, None: 200, "scarce": 20, "unwanted": 50}
    weights = {"hot": 1, "middle": 2, None: 1, "scarce": 3, "unwanted": 0}
    sources = list(Counter(doc_counts).elements())
    rows = [
        (n, "word " * rng.randint(0, 20) or None, source)
        for n, source in enumerate(sources)
    ]
    config = MixConfig(
        make_df(spark, WEIGHTS_SCHEMA, weights.items()),
        budgets=(0.3, 1.5),
        max_repeats=2,
    )
    report = collect_records(build_mix_report(documents(spark, rows), config))
    sizes = Counter()
    sampled_words = Counter()
    copies = {}
    for _, text, source in rows:
        sizes[source] += len(brute_force.words(text))
    targets = {
        budget: brute_force.source_targets(sizes, weights, budget, 2)
        for budget in config.budgets
    }
    for row in report:
        budget, source = row["budget"], row["source"]
        assert (row["source_size"], row["target"]) == (
            sizes[source],
            approx(targets[budget][source]),
        )
        sampled_words[budget, source] += row["size"] * row["copies"]
        copies[budget, row["doc_id"]] = row["copies"]
    assert all(
        abs(num_words - targets[key[0]][key[1]]) <= 10.5
        for key, num_words in sampled_words.items()
    )
    assert all(0 <= copies[0.3, n] <= copies[1.5, n] <= 2 for n in range(len(rows)))


def test_mix_matches_report_regardless_of_partitioning(spark, at_scale):
    rows = [
        (n if n % 9 else None, f"text {n}", "s" if n % 3 else None) for n in range(90)
    ]
    rows += [rows[1], (100, None, "empty"), (101, "long " * 300_000, "long")]
    config = MixConfig(
        make_df(spark, WEIGHTS_SCHEMA, [("s", 1), (None, 1), ("empty", 1)]),
        (0.0005,),
        3,
    )
    docs = with_conflicting_columns(documents(spark, rows, partitions=7))
    [mixed_df] = mix_documents(docs, config)
    expected = Counter()
    for doc_id, copies in values(
        build_mix_report(documents(spark, rows[::-1]), config), "doc_id", "copies"
    ):
        expected[doc_id] += copies
    assert mixed_df.dtypes == docs.dtypes
    assert Counter(values(mixed_df, "doc_id")) == +expected
    assert expected.total() == approx(75, abs=2)


@pytest.mark.parametrize("budget, copies", [(0, [0, 0]), (9, [2, 2])])
def test_extreme_budgets_yield_zero_copies_or_max_repeats(spark, budget, copies):
    docs = documents(spark, [(1, "a b c", "x"), (2, "d", "y")])
    config = MixConfig(
        make_df(spark, WEIGHTS_SCHEMA, [("x", 1), ("y", 5)]), (budget,), max_repeats=2
    )
    assert values(build_mix_report(docs, config), "copies") == copies


@pytest.mark.parametrize(
    "budgets, max_repeats",
    [((), 1), ((1.0, -0.5), 1), ((float("nan"),), 1), ((1.0,), 0)],
)
def test_rejects_invalid_mix_config(spark, budgets, max_repeats):
    with pytest.raises(ValueError):
        MixConfig(spark.sql("SELECT 'a' AS source, 1 AS weight"), budgets, max_repeats)
