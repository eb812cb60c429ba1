import hashlib
import re
from collections import defaultdict

import pytest

from tests.comparison import values
from tests.llm.brute_force import LOWER
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tickloom.llm.exact_dedup import drop_exact_duplicates, exact_duplicates, merge_runs
from tickloom.sources.scratch import materialize, materialize_to_table


@pytest.mark.parametrize(
    "keep, pick, fan_in", [("smallest", min, 2), ("largest", max, 8)]
)
def test_duplicate_groups_match_reference(spark, rng, at_scale, keep, pick, fan_in):
    long_text = "x" * 2_000_000
    choices = [
        *EDGE_CASE_TEXTS,
        *["Hot text", "HOT TEXT"] * 4,
        "hot  text",
        "École A",
        "école a",
        "École a",
    ]
    rows = [
        *enumerate(rng.choices(choices, k=300), -150),
        (-(2**63), long_text + "a"),
        (999, long_text + "b"),
    ]
    ids_by_digest = defaultdict(list)
    for doc_id, text in rows:
        ids_by_digest[
            hashlib.sha256((text or "").translate(LOWER).encode()).hexdigest()
        ].append(doc_id)
    result_df = exact_duplicates(
        documents(spark, rows, partitions=11), keep, fan_in=fan_in
    )
    assert values(result_df, *result_df.columns) == sorted(
        (doc_id, pick(ids), len(ids), doc_id == pick(ids), digest)
        for digest, ids in ids_by_digest.items()
        for doc_id in ids
    )


def test_keeps_one_full_row_per_group_with_null_and_duplicate_ids(spark):
    rows = [
        (None, "a", "s"),
        (7, "A", None),
        (7, "A", None),
        (7, "b", "s"),
        *[(None, None, "s")] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert values(deduped_df, "doc_id", "text") == [(None, None), (7, "A"), (7, "b")]
    assert values(exact_duplicates(docs), "group_size") == [1, 2, 2, 3, 3, 3]


def test_tie_break_is_independent_of_input_order(spark):
    rows = [(7, "same text", source) for source in ("a", "b", None, "c")]
    forward, backward = (
        values(
            drop_exact_duplicates(documents(spark, ordered_rows, partitions=1)),
            "source",
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert len(forward) == 1
    assert forward == backward


def test_tree_merge_has_logarithmic_depth_and_separates_hash_collisions(spark, capsys):
    entries_df = spark.range(16).selectExpr(
        "id AS run",
        "X'00112233445566' AS digest",
        "id % 2 AS n_bytes",
        "id % 4 div 2 AS witness",
        "struct(id) AS best",
        "1L AS copies",
    )
    merged_df = merge_runs(materialize(entries_df), fan_in=2)
    merged_df.explain()
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(run\S+ slice", capsys.readouterr().out
            )
        )
        == 4
    )
    assert values(merged_df, "best.id", "copies") == [(0, 4), (1, 4), (2, 4), (3, 4)]


def test_text_is_shuffled_only_once(spark, capsys):
    drop_exact_duplicates(
        materialize_to_table(documents(spark, {1: "a"}), "docs")
    ).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    text_column_pattern = re.compile(r"\b(row|first|text|valueWithExtremumOrdering)#")
    assert (
        sum(bool(text_column_pattern.search(columns)) for columns in exchange_inputs)
        == 1
    )
