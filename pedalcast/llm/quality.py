"""A quality filter trained on pairwise preferences with the Bradley-Terry model.

A document's *raw score* is a weighted sum of its text features. The probability that one document
is preferred to another is the logistic function of the difference between their raw scores.
Preferences only rank documents, so the pass threshold is a quantile of the corpus's raw scores.
"""

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    exp,
    floor,
    greatest,
    least,
    lit,
    when,
)

from pedalcast.llm.dataflow import hash_sample
from pedalcast.llm.words import TokenizedTexts, iter_text_chunks, mix64, segment_sums
from pedalcast.runtime import materialise, ship_package

TEXT_FEATURES = (
    "alphabetic_words",
    "upper_case_words",
    "capitalised_words",
    "numeric_words",
    "single_symbols",
    "short_words",
    "sentence_ends",
    "clause_ends",
    "log_word_length",
    "log_lines_per_word",
    "repeated_words",
    "repeated_trigrams",
    "log_words",
)
MAX_EXAMPLES = 25_000
PAIRS_PER_EXAMPLE = 8
MAX_PAIRS = MAX_EXAMPLES * PAIRS_PER_EXAMPLE
L2_PENALTY = 1e-3

_PUNCTUATION = ".,;:!?\"'()"
_MAX_NEWTON_ITERATIONS = 50
# Raw scores are quantised to at most 2 * 64 * 256 + 1 values, so their exact histogram is small.
_SCORE_LIMIT = 64
_SCORE_RESOLUTION = 256
_QUANTILE_LEVELS = np.linspace(0, 1, 1_001)


@dataclass(frozen=True)
class QualityModel:
    """A linear model: weights for ``TEXT_FEATURES``, an intercept and a minimum passing raw score."""

    weights: tuple[float, ...]
    constant: float = 0.0
    threshold: float = 0.0

    def merit(self, features: Column) -> Column:
        """Return the quantised and clipped raw score for a feature vector."""
        terms = [features[i] * weight for i, weight in enumerate(self.weights)]
        raw_score = (
            floor(sum(terms, self.constant) * _SCORE_RESOLUTION) / _SCORE_RESOLUTION
        )
        return least(greatest(raw_score, lit(-_SCORE_LIMIT)), lit(_SCORE_LIMIT))

    def score(self, features: Column) -> Column:
        """Return the probability of being preferred to a text at the threshold; >= 0.5 passes."""
        return 1 / (1 + exp(self.threshold - self.merit(features)))


def compute_text_statistics(documents: DataFrame) -> DataFrame:
    """Materialise each row's ``doc_id`` and the feature vector of its full text (``statistics``).

    All features are 0 for text that is null or has no words. Other columns are ignored.
    """
    ship_package(documents.sparkSession)
    return materialise(
        documents.select("doc_id", _text_statistics_column("text").alias("statistics"))
    )


def fit_to_preferences(
    features_df: DataFrame,
    preferences_df: DataFrame,
    reject_share: float,
    max_pairs: int = MAX_PAIRS,
) -> QualityModel:
    """Fit a model to (``winner``, ``loser``) id pairs and set its threshold to reject
    ``reject_share`` of ``features_df``, the output of :func:`compute_text_statistics`.

    Ties at the threshold all pass. The weights are fitted on a hash-based sample of at most
    ``max_pairs`` pairs. Pairs with an unknown or null id are dropped.
    """
    pairs_df = preferences_df.select("winner", "loser")
    for id_col in pairs_df.columns:
        pairs_df = pairs_df.join(features_df.toDF(id_col, f"of_{id_col}"), id_col)
    sample = hash_sample(pairs_df, max_pairs).toArrow()
    model = _fit_bradley_terry(
        _to_feature_matrix(sample["of_winner"]), _to_feature_matrix(sample["of_loser"])
    )
    return _calibrate_threshold(
        model, features_df.withColumn("label", lit(None).cast("int")), reject_share
    )


def fit_to_labels(
    features_df: DataFrame,
    labels_df: DataFrame,
    reject_share: float | None = None,
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Fit a model to binary labels (``doc_id``, ``quality``), treating each 1 as preferred to each 0.

    The weights are fitted on pairs from a hash-based sample of at most ``max_examples`` documents
    per class. The threshold is the ``reject_share`` quantile if given, and otherwise the quantile
    (in steps of 0.1%) that minimises classification errors. Null, unknown and conflicting labels
    are dropped, and duplicates count once. If either class is absent, all texts get the same score
    and pass.
    """
    deduplicated_labels_df = (
        labels_df.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(
            when(F.min("quality") == F.max("quality"), F.min("quality")).alias("label")
        )
    )
    labelled_df = materialise(
        features_df.join(deduplicated_labels_df, "doc_id", "left")
    )

    def sample_features(label: int) -> np.ndarray:
        sample_df = hash_sample(labelled_df.filter(col("label") == label), max_examples)
        return _to_feature_matrix(sample_df.toArrow()["statistics"])

    positives = sample_features(1)
    negatives = sample_features(0)
    if not (len(positives) and len(negatives)):
        return QualityModel((0.0,) * len(TEXT_FEATURES))
    shifts, indices = np.indices(
        (PAIRS_PER_EXAMPLE, max(len(positives), len(negatives)))
    ).reshape(2, -1)
    model = _fit_bradley_terry(
        positives[indices % len(positives)],
        negatives[(indices + shifts) % len(negatives)],
    )
    return _calibrate_threshold(model, labelled_df, reject_share)


def drop_low_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Keep the rows whose text meets the threshold, preserving all columns. Requires no shuffle."""
    ship_package(documents.sparkSession)
    return documents.filter(
        model.merit(_text_statistics_column("text")) >= model.threshold
    )


def _fit_bradley_terry(winners: np.ndarray, losers: np.ndarray) -> QualityModel:
    """Minimise the L2-regularised mean logistic loss on feature differences by Newton's method."""
    if not len(winners):
        return QualityModel((0.0,) * len(TEXT_FEATURES))
    features = np.vstack([winners, losers])
    scale = np.maximum(features.std(axis=0), 0.01)
    differences = (winners - losers) / scale
    weights = np.zeros(len(TEXT_FEATURES))
    for _ in range(_MAX_NEWTON_ITERATIONS):
        error_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = L2_PENALTY * weights - error_prob @ differences / len(error_prob)
        hessian = (
            (differences.T * (error_prob * (1 - error_prob)))
            @ differences
            / len(error_prob)
        )
        step = np.linalg.solve(hessian + L2_PENALTY * np.eye(len(weights)), gradient)
        weights -= step
        if abs(step).max() < 1e-9:
            break
    weights /= scale
    return QualityModel(
        tuple(weights.tolist()), -float(features.mean(axis=0) @ weights)
    )


def _calibrate_threshold(
    model: QualityModel, labelled_df: DataFrame, reject_share: float | None
) -> QualityModel:
    """Set the threshold to a quantile of the raw scores, midway between two observed values."""
    if reject_share is not None and not 0 <= reject_share <= 1:
        raise ValueError(f"reject_share must be from 0 to 1, got {reject_share}")
    raw_score = model.merit(col("statistics"))
    label = col("label")
    histogram_df = labelled_df.groupBy(raw_score).agg(
        count("*"), *[count_if(label == n) for n in (0, 1)]
    )
    if not (rows := sorted(histogram_df.collect())):
        return model
    scores, *count_columns = np.array(rows).T
    thresholds = np.concatenate(
        [scores[:1] - 1, (scores[:-1] + scores[1:]) / 2, scores[-1:] + 1]
    )
    total_below, negatives_below, positives_below = (
        np.append(0, counts.cumsum()) for counts in count_columns
    )
    levels = _QUANTILE_LEVELS if reject_share is None else np.array([reject_share])
    quantile_indices = (
        total_below.searchsorted(np.rint(levels * total_below[-1]), "right") - 1
    )
    errors = (positives_below - negatives_below)[quantile_indices]
    best_thresholds = thresholds[quantile_indices[errors == errors.min()]]
    threshold = best_thresholds[
        abs(best_thresholds - (best_thresholds[0] + best_thresholds[-1]) / 2).argmin()
    ]
    return QualityModel(model.weights, model.constant, float(threshold))


def _to_feature_matrix(features: pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(features)
        .to_numpy()
        .reshape(-1, len(TEXT_FEATURES))
        .astype(float)
    )


def _text_statistics_column(text_col: str) -> Column:
    @arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        values = np.vstack(
            [_extract_text_features(chunk) for chunk in iter_text_chunks(texts)]
        ).astype(np.float32)
        offsets = np.arange(0, values.size + 1, len(TEXT_FEATURES), np.int32)
        return pa.ListArray.from_arrays(offsets, values.ravel())

    return extract_features(text_col)


def _extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``TEXT_FEATURES`` per text. Non-log features are fractions of its words."""
    words = TokenizedTexts.of(texts)
    n_words = np.maximum(words.counts, 1)

    def mean_per_text(vocab_values: pa.Array) -> np.ndarray:
        values = vocab_values.to_numpy(zero_copy_only=False)[words.codes]
        return segment_sums(values, words.bounds) / n_words

    def duplicate_fraction(values: np.ndarray, ngram_size: int) -> np.ndarray:
        spans = itertools.pairwise(words.bounds.tolist())
        sorted_ngrams = (
            np.sort(values[start : max(start, end - ngram_size + 1)])
            for start, end in spans
        )
        return (
            np.array(
                [
                    np.count_nonzero(ngrams[1:] == ngrams[:-1])
                    for ngrams in sorted_ngrams
                ]
            )
            / n_words
        )

    stripped = pc.utf8_trim(words.vocabulary, _PUNCTUATION)
    lengths = pc.utf8_length(words.vocabulary)
    is_alphabetic = pc.utf8_is_alpha(stripped)
    last_char = pc.utf8_slice_codeunits(words.vocabulary, -1)
    codes = words.codes.astype(np.uint64)
    n_lines = pc.count_substring(texts, "\n").fill_null(0).to_numpy() * (
        words.counts > 0
    )
    columns = {
        "alphabetic_words": mean_per_text(is_alphabetic),
        "upper_case_words": mean_per_text(
            pc.and_(pc.utf8_is_upper(stripped), pc.greater(lengths, 1))
        ),
        "capitalised_words": mean_per_text(pc.utf8_is_title(stripped)),
        "numeric_words": mean_per_text(pc.utf8_is_digit(stripped)),
        "single_symbols": mean_per_text(
            pc.and_not(pc.equal(lengths, 1), pc.utf8_is_alnum(stripped))
        ),
        "short_words": mean_per_text(pc.and_(is_alphabetic, pc.less_equal(lengths, 3))),
        "sentence_ends": mean_per_text(pc.is_in(last_char, pa.array([".", "?"]))),
        "clause_ends": mean_per_text(pc.is_in(last_char, pa.array([",", ";", ":"]))),
        "log_word_length": np.log1p(mean_per_text(lengths)),
        "log_lines_per_word": np.log1p(n_lines / n_words),
        "repeated_words": duplicate_fraction(words.codes, 1),
        "repeated_trigrams": duplicate_fraction(
            mix64(codes[:-2] << 32 | codes[1:-1]) + codes[2:], 3
        ),
        "log_words": np.log1p(words.counts),
    }
    return np.column_stack([columns[name] for name in TEXT_FEATURES])
