import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import collect_records, values
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)
from tests.settings import LARGE_SCALE_CONF
from tickloom.llm.fm_index import FMIndex, WaveletTree
from tickloom.llm.substring_dedup import (
    MAX_ANCHOR_WORDS,
    SHARD_WORDS,
    remove_repeated_spans,
)
from tickloom.session import overridden

HOT_ANCHOR_CONF = LARGE_SCALE_CONF | {
    MAX_ANCHOR_WORDS.name: "250",
    SHARD_WORDS.name: "300",
}
passages = st.lists(
    st.tuples(st.text("abc", max_size=30), st.integers(0, 4)), min_size=1, max_size=6
)


def test_wavelet_tree_rank_and_range_minimum_match_linear_scan():
    rng = np.random.default_rng(4)
    symbols = rng.integers(0, 300, 1024)
    query_symbols = rng.integers(0, 320, 500)
    bounds = np.sort([rng.choice(1025, 2, replace=False) for _ in query_symbols]).T
    tree = WaveletTree(symbols, 320)
    expected_ranks = [
        np.sum(symbols[:end] == symbol) for symbol, end in zip(query_symbols, bounds[1])
    ]
    assert tree.rank(query_symbols, bounds[1]).tolist() == expected_ranks
    assert tree.smallest(bounds).tolist() == [
        symbols[start:end].min() for start, end in bounds.T
    ]


@settings(max_examples=150, deadline=None, database=None)
@given(passages, passages)
def test_matching_statistics_equal_brute_force_search_of_earlier_documents(
    indexed_docs, query_docs
):
    def to_arrays(rows):
        texts, doc_ids = zip(*rows)
        codes = [ord(letter) - ord("a") for letter in "".join(texts)]
        return (
            np.array(column, np.int64)
            for column in (codes, [*map(len, texts)], doc_ids)
        )

    def get_longest_match_length(text, doc_id):
        earlier_text = "|".join(
            other_text for other_text, other_id in indexed_docs if other_id < doc_id
        )
        return max(size for size in range(len(text) + 1) if text[:size] in earlier_text)

    actual = FMIndex(*to_arrays(indexed_docs), alphabet=3).matching_statistics(
        *to_arrays(query_docs)
    )
    assert actual.tolist() == [
        get_longest_match_length(text[start:], doc_id)
        for text, doc_id in query_docs
        for start in range(len(text))
    ]


@pytest.mark.parametrize(
    "window, limits", [(50, {}), (50, HOT_ANCHOR_CONF), (4, HOT_ANCHOR_CONF)]
)
def test_substring_dedup_matches_brute_force(spark, rng, window, limits):
    shared_text = random_text(rng, 70)
    long_text = random_text(rng, 3000)
    corpus = [
        *(
            f"{random_text(rng, 30, 3)} {shared_text} {random_text(rng, 30, 3)}"
            for _ in range(50)
        ),
        *(apply_random_edits(rng, long_text, edits) for edits in (0, 0, 0, 10, 40, 90)),
        *(random_text(rng, 100, 6) for _ in range(20)),
        *EDGE_CASE_TEXTS * 2,
        "la " * 50,
    ]
    texts = dict(enumerate(rng.sample(corpus, len(corpus))))
    with overridden(spark, limits):
        actual = collect_records(remove_repeated_spans(documents(spark, texts), window))
    expected = brute_force.kept_words(texts, window)
    assert {row["doc_id"]: brute_force.words(row["text"]) for row in actual} == expected
    assert all(
        row["n_words"] - row["n_removed"] == len(expected[row["doc_id"]])
        for row in actual
    )


def test_periodic_text_is_fully_removed_only_if_windows_occur_in_earlier_document(
    spark,
):
    texts = {1: "la " * 50, 2: "la " * 5000, 3: "do re " * 2500, 4: "do re " * 2500}
    deduped_df = remove_repeated_spans(documents(spark, texts))
    assert values(deduped_df, "doc_id", "n_removed") == [
        (1, 0),
        (2, 5000),
        (3, 0),
        (4, 5000),
    ]


@pytest.mark.parametrize("limits", [{}, HOT_ANCHOR_CONF])
def test_removes_earlier_spans_from_every_copy_of_hot_passage_in_first_document(
    spark, rng, limits
):
    shared_text = random_text(rng, 200)

    def make_text(num_copies):
        return " ".join(
            f"{random_text(rng, 60 + n)} {shared_text} {random_text(rng, 60)}"
            for n in range(num_copies)
        )

    # Only two spans of the passage occur before document 1, and they use different whitespace.
    parts = [*shared_text.split()[10:70], "between", *shared_text.split()[120:175]]
    texts = {0: "\t".join(parts), 1: " ".join([make_text(2)] * 3)}
    texts |= {n: make_text(1) for n in range(2, 90)}
    rows = [*texts.items(), (1, f"{random_text(rng, 7)} {texts[1]}")]
    with overridden(spark, limits):
        actual = values(remove_repeated_spans(documents(spark, rows)), "doc_id", "text")
    expected = [
        *brute_force.kept_words(texts, 50).items(),
        (1, brute_force.kept_words(dict(rows), 50)[1]),
    ]
    assert sorted((n, brute_force.words(text)) for n, text in actual) == sorted(
        expected
    )


def test_matches_only_full_windows_from_lower_doc_ids(spark, rng):
    window_text = random_text(rng, 50)
    other_text = random_text(rng, 60)
    long_text = random_text(rng, 200_000)
    whitespace_variant = window_text.replace(" ", "\t\n")
    rows = [
        (1, f"{long_text} {window_text}"),
        *[(2, f"keeps\nits {whitespace_variant}  own\tlayout ")] * 2,
        (3, window_text.rsplit(" ", 1)[0] + " differs"),
        (4, window_text.upper()),
        (5, f"{other_text} {other_text}"),
        (5, other_text),
        (None, f"{other_text} {window_text}"),
        (6, None),
    ]
    deduped_df = remove_repeated_spans(with_conflicting_columns(documents(spark, rows)))
    assert values(
        deduped_df.filter("n_removed > 0"), "doc_id", "text", "n_words", "removed"
    ) == 2 * [(2, "keeps\nits own\tlayout ", 54, [{"start": 2, "end": 52}])]
    unchanged_rows = values(deduped_df.filter("n_removed = 0"), "doc_id", "text")
    assert set(unchanged_rows) == {row for row in rows if row[0] != 2}
