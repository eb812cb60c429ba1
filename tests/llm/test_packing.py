import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.builders import make_df
from tests.comparison import collect_records
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    sliced_string_array,
    with_conflicting_columns,
)
from tickloom.llm.packing import (
    assemble_sequences,
    best_two_fit,
    pack_pieces,
    pack_with_ids,
)
from tickloom.llm.tokens import TOKEN_ID_DTYPE, CachingEncoder, tokenize_to_pieces

FRAGMENTS = [
    *"ab Z.,\n\t\r'1é×ÿ\u00a0\u2003\u0085\x1c漢\U0001f600",
    "'s",
    "  ",
    "the",
    "<|endoftext|>",
]


def tokenizer_path(name="byte_bpe_50k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def bins(lengths, capacity):
    patterns = best_two_fit(Counter(lengths), capacity)
    return [
        sorted(pattern.elements())
        for pattern, repeats in patterns
        for _ in range(repeats)
    ]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(tokenizer_path(request.param)).read_text(encoding="utf-8")
    return CachingEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=4)
)
def test_caching_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(sliced_string_array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_swapping_shortest_piece_for_a_pair_beats_greedy_packing():
    assert bins([5, 4, 3, 3, 3, 2], 10) == [[2, 3, 5], [3, 3, 4]]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=15), st.integers(1, 4))
def test_histogram_packing_matches_brute_force(lengths, copies):
    assert bins(lengths * copies, 20) == brute_force.best_two_fit(lengths * copies, 20)


def test_packing_plan_size_is_bounded_for_large_corpus(rng):
    histogram = {length: rng.randint(10**6, 10**8) for length in range(1, 2049)}
    patterns = list(best_two_fit(histogram, 2048))
    total_tokens = sum(length * count for length, count in histogram.items())
    assert len(patterns) < 2 * 2048
    assert sum(repeats for _, repeats in patterns) < 1.02 * total_tokens / 2048


def test_documents_round_trip_through_packed_sequences(spark, rng, any_scale):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 20_000),
        *(random_text(rng, rng.randint(1, 40)) for _ in range(150)),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    docs = with_conflicting_columns(documents(spark, rows))
    packed_df = pack_with_ids(
        tokenize_to_pieces(docs, tokenizer_path(), capacity=64, end_id=0), 64
    )
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_records(assemble_sequences(packed_df))
    }
    actual = Counter()
    for piece in collect_records(packed_df):
        ids = np.frombuffer(sequences[piece["sequence_id"]], TOKEN_ID_DTYPE)[
            piece["offset"] :
        ][: piece["length"]]
        actual[
            piece["doc_id"], piece["piece"], piece["start"], tuple(ids.tolist())
        ] += 1

    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = Counter()
    total_tokens = 0
    for doc_id, text in rows:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0)
        offsets, total_tokens = [
            0,
            *range(len(ids) % 64 or 64, len(ids) + 1, 64),
        ], total_tokens + len(ids)
        expected.update(
            (doc_id, n, offsets[n], ids[offsets[n] : end])
            for n, end in enumerate(offsets[1:])
        )
    assert actual == expected
    assert max(map(len, sequences.values())) == 64 * TOKEN_ID_DTYPE.itemsize
    assert len(sequences) <= total_tokens // 64 + 4


def test_rejects_piece_longer_than_capacity(spark):
    pieces_df = make_df(
        spark, {"doc_id": "bigint", "piece": "int", "length": "int"}, [(1, 0, 9)]
    )
    with pytest.raises(Exception, match="length from 1 to 8"):
        pack_pieces(pieces_df, 8)
