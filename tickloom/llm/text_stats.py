"""Exact word, character, line and repetition counts over full texts."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tickloom.llm.words import (
    TokenizedTexts,
    to_binary_array,
    iter_chunk_slices,
    factorize,
    first_occurrence_mask,
)
from tickloom.session import add_package_to_worker_path

# The characters counted by each character-class statistic.
CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_stops": ".",
    "n_commas": ",;:",
    "n_exclamations": "!?",
}

STATISTICS = (
    "n_words",
    "word_chars",  # code points in words
    "n_distinct_words",
    "n_doubled_words",  # words equal to the previous word
    "n_repeat_words",  # words in a trigram that occurs at least twice in the text
    "n_lines",  # non-blank lines; only a line feed ends a line
    "n_dup_lines",  # non-blank lines that duplicate an earlier line
    *CHARACTER_CLASSES,
)


def text_statistics(spark: SparkSession, text: Column | str) -> Column:
    """Return a struct column of ``STATISTICS``. All fields are 0 for a null or empty text."""
    add_package_to_worker_path(spark)
    schema = ", ".join(f"{name} bigint" for name in STATISTICS)
    return arrow_udf(count_texts, schema)(text)


def count_texts(texts: pa.Array) -> pa.Array:
    """Compute the ``STATISTICS`` struct for an Arrow batch of texts on an executor."""
    parts = []
    for rows in iter_chunk_slices(texts):
        words = TokenizedTexts(texts[rows])
        counts = _word_counts(words) | _line_counts(words) | _character_counts(words)
        parts.append(
            pa.StructArray.from_arrays(
                [counts[name] for name in STATISTICS], STATISTICS
            )
        )
    return pa.concat_arrays(parts)


def _word_counts(words: TokenizedTexts) -> dict[str, np.ndarray]:
    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.bincount(words.text_of[mask], minlength=len(words.counts))

    # Factorize after each added word so that n-gram codes stay exact within 64 bits.
    base = len(words.codes)
    unigrams = factorize(words.text_of * base + words.codes)
    is_repeated = np.bincount(unigrams)[unigrams] > 1
    starts = words.window_starts(3)
    starts = starts[
        is_repeated[starts] & is_repeated[starts + 1] & is_repeated[starts + 2]
    ]
    bigrams = factorize(unigrams[starts] * base + unigrams[starts + 1])
    trigrams = factorize(bigrams * base + unigrams[starts + 2])
    repeat_starts = starts[np.bincount(trigrams)[trigrams] > 1]
    in_repeat = np.zeros(base, bool)
    in_repeat[repeat_starts] = in_repeat[repeat_starts + 1] = in_repeat[
        repeat_starts + 2
    ] = True
    return {
        "n_words": words.counts,
        "n_distinct_words": count_per_text(first_occurrence_mask(unigrams)),
        "n_doubled_words": count_per_text(np.diff(unigrams, prepend=-1) == 0),
        "n_repeat_words": count_per_text(in_repeat),
    }


def _line_counts(words: TokenizedTexts) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(
        to_binary_array(words.data, words.byte_bounds), "\n"
    )
    lines = lines_by_text.flatten()
    is_non_blank = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]")
    text_indices = pc.list_parent_indices(lines_by_text).filter(is_non_blank).to_numpy()
    codes = lines.filter(is_non_blank).dictionary_encode().indices.to_numpy()
    is_duplicate = ~first_occurrence_mask(factorize(text_indices * len(codes) + codes))
    return {
        "n_lines": np.bincount(text_indices, minlength=len(words.counts)),
        "n_dup_lines": np.bincount(
            text_indices[is_duplicate], minlength=len(words.counts)
        ),
    }


def _character_counts(words: TokenizedTexts) -> dict[str, np.ndarray]:
    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(positions, words.byte_bounds))

    # Filter out lowercase letters first: they are most of the bytes and no count below needs them.
    positions = np.flatnonzero((words.data < ord("a")) | (words.data > ord("z")))
    in_word = words.in_word[positions]
    spaces, positions = positions[~in_word], positions[in_word]
    byte_values = words.data[positions]
    continuations = positions[byte_values & 0xC0 == 0x80]
    return {
        "word_chars": np.diff(words.byte_bounds)
        - count_per_text(spaces)
        - count_per_text(continuations),
        **{
            name: count_per_text(
                positions[np.isin(byte_values, list(characters.encode()))]
            )
            for name, characters in CHARACTER_CLASSES.items()
        },
    }
