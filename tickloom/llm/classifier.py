"""Document quality classifier using boosted trees on full-text statistics.

Spark computes the statistics once per document. The model is trained on a bounded sample of the
labelled feature rows and is serialized to the executors as a few small arrays.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col, expr, xxhash64, zeroifnull

from tickloom.llm.boosting import BoostingParams, BoostedTrees, fit_forest
from tickloom.llm.text_stats import text_statistics
from tickloom.session import add_package_to_worker_path
from tickloom.sources.scratch import materialize_to_table

# Model features as SQL expressions over the ``text_statistics`` fields. Division by zero yields 0.
FEATURES = {
    "log_words": "log1p(n_words)",
    "word_length": "try_divide(word_chars, n_words)",
    "line_length": "try_divide(n_words, n_lines)",
    "distinct_words": "try_divide(n_distinct_words, n_words)",
    "vocabulary_growth": "try_divide(log1p(n_distinct_words), log1p(n_words))",
    "doubled_words": "try_divide(n_doubled_words, n_words)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
    "symbols": "try_divide(n_symbols, n_words)",
    "capitals": "try_divide(n_capitals, word_chars)",
    "digits": "try_divide(n_digits, word_chars)",
    "stops": "try_divide(n_stops, n_words)",
    "commas": "try_divide(n_commas, n_words)",
    "exclamations": "try_divide(n_exclamations, n_words)",
}

# Maximum number of labelled documents used for training (about 12 MB of features).
MAX_TRAINING_ROWS = 100_000


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Train on ``labels`` (doc_id, label) and return ``doc_id`` and ``score`` for each input row.

    The score is the probability of label 1 and depends only on the text. Null text is treated as
    an empty string. Duplicate rows are all scored but are deduplicated for training; null labels
    and null IDs are excluded from training. With no labels, every score is 0.5. Other columns are
    ignored. Text is never truncated, and empty input produces an empty result.
    """
    features = materialize_to_table(extract_document_features(docs), "features")
    return with_scores(
        features, fit_classifier(features, labels, max_training_rows, params)
    )


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``features`` array for each row."""
    stats_df = docs.select(
        "doc_id", text_statistics(docs.sparkSession, "text").alias("counts")
    )
    features = array(*(zeroifnull(expr(sql_expr)) for sql_expr in FEATURES.values()))
    return stats_df.select("doc_id", "counts.*").select(
        "doc_id", features.alias("features")
    )


def fit_classifier(
    features: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams = BoostingParams(),
) -> BoostedTrees:
    """Fit on up to ``max_training_rows`` labelled rows, sampled by lowest ``doc_id`` hash."""
    valid_labels = labels.filter("label IN (0, 1)").select("doc_id", "label").distinct()
    sample_key = xxhash64("doc_id").cast("double") / 2.0**64 + 0.5
    examples = materialize_to_table(
        features.join(valid_labels, "doc_id").distinct().withColumn("draw", sample_key),
        "examples",
    )
    # Downsample first so the final sort only processes roughly max_training_rows rows.
    sample_fraction = (1.1 * max_training_rows + 100) / max(examples.count(), 1)
    downsampled_df = examples.filter(col("draw") <= sample_fraction)
    sample = (
        downsampled_df.orderBy("draw", "label", "features")
        .limit(max_training_rows)
        .toArrow()
    )
    feature_matrix = _to_feature_matrix(sample["features"].combine_chunks())
    return fit_forest(
        feature_matrix, sample["label"].to_numpy().astype(np.float64), params
    )


def with_scores(features: DataFrame, model: BoostedTrees) -> DataFrame:
    """Replace the ``features`` column with the model's predicted ``score``."""

    def score_batch(batch: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_to_feature_matrix(batch)))

    add_package_to_worker_path(features.sparkSession)
    return features.withColumn(
        "score", arrow_udf(score_batch, "double")("features")
    ).drop("features")


def _to_feature_matrix(features: pa.ListArray) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURES))
