"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa

from tests.builders import make_df

DOCUMENTS_SCHEMA = {"doc_id": "bigint", "text": "string", "source": "string"}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Ünïcode\u00a0is not\u2003space \U0001f600 \x1c \x00 İ\n",
    "a b c\na b c\n\n \n \na b c\r\n# $5 <b> & 100% *|*",
    "la " * 300,
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row identity size draw group host counts n_words kept digest run best node label lane lanes "
    "block position origin turn copies threshold spans start prefix shard slot a.b"
).split()


def random_text(rng: random.Random, num_words: int, vocabulary: int = 100_000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark, rows, partitions: int = 3):
    """Build a DataFrame from (doc_id, text, source) rows or a dict of texts keyed by id."""
    rows = list(rows.items() if isinstance(rows, dict) else rows)
    return make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(partitions)


def with_conflicting_columns(df):
    extra_columns = (f"map('{name}', 1) AS `{name}`" for name in CONFLICTING_COLUMNS)
    return df.selectExpr("*", *extra_columns)


def sliced_string_array(texts) -> pa.Array:
    """Return the texts as a slice of a larger Arrow array, as a Spark task receives them."""
    return pa.array(["before", *texts, "after"], pa.string())[1:-1]
