import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from tests.builders import make_df
from tests.comparison import collect_records, values
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    sliced_string_array,
    with_conflicting_columns,
)
from tickloom.llm import classifier, text_stats
from tickloom.llm.boosting import BoostingParams, fit_forest
from tickloom.llm.quality_rules import fit_prior, evaluate_documents, filter_by_quality


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab é#\n\r\t\u00a0", max_size=40), max_size=5))
def test_text_stats_match_brute_force(texts):
    for text, counts in zip(
        texts,
        text_stats.count_texts(sliced_string_array(texts)).to_pylist(),
        strict=True,
    ):
        assert brute_force.statistics(text).items() <= counts.items()


def test_text_stats_handle_edge_cases_and_long_texts_without_truncation(spark, rng):
    texts = [*EDGE_CASE_TEXTS, random_text(rng, 250_000, vocabulary=200) + " end#"]
    rows = [*enumerate(texts), (None, "one"), (3, "one")]
    evaluated_rows = collect_records(
        evaluate_documents(with_conflicting_columns(documents(spark, rows)))
    )
    assert len(evaluated_rows) == len(rows)
    for row in evaluated_rows:
        assert brute_force.statistics(dict(rows)[row["doc_id"]]).items() <= row.items()


def test_each_rule_triggers_just_past_its_threshold(spark, rng):
    repeated_phrase = random_text(rng, 15)
    line = "x y\n"
    cases = {
        random_text(rng, 49): ["too_short"],
        random_text(rng, 50): [],
        f"{repeated_phrase} {random_text(rng, 30)} {repeated_phrase}": [],
        f"{repeated_phrase} {random_text(rng, 29)} {repeated_phrase}": ["repetitive"],
        random_text(rng, 50) + "#" * 5: [],
        random_text(rng, 50) + "#" * 6: ["symbol_heavy"],
        line * 3 + random_text(rng, 50): [],
        line * 4 + random_text(rng, 50): ["repeated_lines"],
        random_text(rng, 50) + "x" * 1000: ["odd_word_length"],
    }
    evaluated_df = evaluate_documents(documents(spark, enumerate(cases)))
    expected = [
        (n, failed_rules, not failed_rules)
        for n, failed_rules in enumerate(cases.values())
    ]
    assert values(evaluated_df, "doc_id", "failed_rules", "kept") == expected


def test_blocks_host_only_with_sufficient_evidence(spark, rng, any_scale):
    passes_and_failures = {
        "large": (120, 10),
        "farm": (4, 40),
        None: (2, 30),
        "unlucky": (1, 2),
    }
    passes_and_failures |= {f"host {n}": (20, n % 3) for n in range(20)}
    rows = [
        (doc_id, random_text(rng, 60 if doc_id < passes else 5), host)
        for host, (passes, failures) in passes_and_failures.items()
        for doc_id in range(passes + failures)
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    filtered_df = filter_by_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert dict(filtered_df.groupBy("source").count().collect()) == {
        host: passes
        for host, (passes, _) in passes_and_failures.items()
        if host not in ("farm", None)
    }


def test_fit_prior_recovers_beta_distribution_parameters(spark):
    np_rng = np.random.default_rng(1)
    doc_counts = np_rng.integers(1, 200, 4000)
    failures = np_rng.binomial(doc_counts, np_rng.beta(2, 8, len(doc_counts)))
    schema = {"documents": "double", "failures": "double"}
    prior = fit_prior(
        make_df(spark, schema, zip(doc_counts.tolist(), failures.tolist()))
    )
    assert (prior.mean, prior.strength) == (approx(0.2, abs=0.01), approx(10, abs=1))


@pytest.fixture(scope="module")
def crossed():
    """Return features and labels, where the label is a nonlinear (XOR) function of two features."""
    features = np.random.default_rng(2).normal(size=(4000, 4))
    return features, ((features[:, 0] > 0.3) ^ (abs(features[:, 2]) > 1)).astype(float)


def test_forest_generalizes_feature_interaction_to_holdout_set(crossed):
    features, labels = crossed
    forest = fit_forest(features[:2000], labels[:2000])
    assert (
        np.mean((forest.probabilities(features[2000:]) > 0.5) == labels[2000:]) > 0.98
    )


def test_vectorized_prediction_matches_recursive_traversal(crossed):
    features, labels = crossed
    forest = fit_forest(features, labels, BoostingParams(trees=7, depth=3))

    def get_leaf_value(tree, row, node=0):
        if node >= 7:
            return forest.leaves[tree, node - 7]
        goes_right = row[forest.features[tree, node]] > forest.thresholds[tree, node]
        return get_leaf_value(tree, row, 2 * node + (2 if goes_right else 1))

    margins = np.array(
        [
            forest.bias + sum(get_leaf_value(tree, row) for tree in range(7))
            for row in features[:99]
        ]
    )
    assert forest.probabilities(features[:99]) == approx(1 / (1 + np.exp(-margins)))


def test_classifier_detects_unlabeled_low_quality_text_with_capped_training_set(
    spark, rng, monkeypatch
):
    # Deliberately corrupt texts in three ways to create negative examples.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: text[:40] * 9,
    ]
    texts = {n: random_text(rng, rng.randint(20, 200)) for n in range(600)}
    texts |= {n: corruptions[n // 3 % 3](texts[n]) for n in range(0, 600, 3)}
    edge_case_rows = [(1000 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    docs = with_conflicting_columns(
        documents(
            spark, [*texts.items(), *edge_case_rows, *edge_case_rows, (None, "x")]
        )
    )
    label_rows = [
        *((n, int(n % 3 > 0)) for n in range(400)),
        (1000, None),
        (None, 1),
        (5, 1),
    ]
    training_sizes = []
    monkeypatch.setattr(
        classifier,
        "fit_forest",
        lambda *args: training_sizes.append(len(args[0])) or fit_forest(*args),
    )
    labels_df = make_df(spark, {"doc_id": "bigint", "label": "int"}, label_rows)
    scored_rows = values(
        classifier.score_quality(docs, labels_df, max_training_rows=300),
        "doc_id",
        "score",
    )
    scores = dict(scored_rows)
    assert (training_sizes, len(scored_rows)) == ([300], 601 + 2 * len(edge_case_rows))
    assert [scores[n] > 0.5 for n in range(400, 600)] == [
        n % 3 > 0 for n in range(400, 600)
    ]
    assert (
        all(0 < score < 1 for score in scores.values()) and scores[1000] == scores[1001]
    )


def test_score_defaults_to_one_half_without_labels(spark):
    labels_df = make_df(spark, {"doc_id": "bigint", "label": "int"}, [])
    assert values(
        classifier.score_quality(documents(spark, {1: "a"}), labels_df), "score"
    ) == [0.5]
