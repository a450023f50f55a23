"""Document quality scoring with a Bradley-Terry model.

A text's *strength* is a weighted sum of its features, and one text is preferred to another with probability
``sigmoid(strength - other strength)``. The weights minimise the logistic loss on observed preferences, which
depends only on feature differences. Documents are then filtered against a quantile of all scores.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, floor, xxhash64

from pumpledger.llm.quality_features import FEATURE_COUNT, text_features
from pumpledger.llm.ragged import Ragged
from pumpledger.llm.texts import map_texts

_NEWTON_STEPS = 100
# Standard deviation floor for scaling, to avoid amplifying features that barely vary in the training data.
_MIN_STDDEV = 0.01
# Number of equal-width histogram bins for scores from 0 to 1.
_SCORE_BINS = 2**16


@dataclass(frozen=True)
class QualityRanker:
    """A fitted model with feature ``weights`` and a baseline strength, ``par``, that scores 0.5."""

    weights: np.ndarray
    par: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is preferred to the baseline. Null is scored as empty text."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid((text_features(texts) * self.weights).sum(axis=1) - self.par)
            )

        return map_texts(text, score_batch, "double")


def fit_to_preferences(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 20_000,
    l2_penalty: float = 1.0,
) -> QualityRanker:
    """Fit a ranker to document pairs (``winner_id``, ``loser_id``), using their mean strength as the baseline.

    Trains on the ``max_pairs`` pairs with the lowest hashes, regularised by ``l2_penalty``. Pairs with a null or
    unknown id are ignored, and duplicate pairs carry more weight. With no pairs, every text scores 0.5.
    """
    sample = (
        preferences.select("winner_id", "loser_id")
        .dropna()
        .orderBy(xxhash64("winner_id", "loser_id"))
    )
    pairs = np.array(sample.take(max_pairs), np.int64).reshape(-1, 2)
    ids, features = _collect_features(docs, np.unique(pairs))
    winners, losers = np.searchsorted(ids, pairs[np.isin(pairs, ids).all(axis=1)]).T
    weights = _fit_bradley_terry(features, winners, losers, l2_penalty)
    return QualityRanker(weights, float((features @ weights).sum() / max(len(ids), 1)))


def fit_to_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    pairs_per_doc: int = 4,
    l2_penalty: float = 1.0,
) -> QualityRanker:
    """Fit a ranker to binary ``labels`` (``doc_id``, ``quality``), where label 1 is preferred to label 0.

    Trains on the ``max_examples`` labelled documents with the lowest hashes, pairing each with the opposite class
    at least ``pairs_per_doc`` times. Scores are then calibrated to the probability of label 1. Null labels,
    conflicting labels and labels for unknown documents are ignored. If either class is missing, every text scores
    the smoothed positive rate.
    """
    labels_by_doc = labels.where(
        col("quality").isin(0, 1) & col("doc_id").isNotNull()
    ).groupBy("doc_id")
    consistent_labels = labels_by_doc.agg(avg("quality").alias("quality")).where(
        col("quality").isin(0, 1)
    )
    sample = dict(consistent_labels.orderBy(xxhash64("doc_id")).take(max_examples))
    ids, features = _collect_features(docs, np.fromiter(sample, np.int64))
    is_pos = np.array([sample[doc_id] == 1 for doc_id in ids.tolist()], bool)

    n_pairs = (
        pairs_per_doc * max(is_pos.sum(), (~is_pos).sum())
        if 0 < is_pos.sum() < len(is_pos)
        else 0
    )
    rng = np.random.default_rng(0)
    winners, losers = (
        rng.permutation(np.resize(np.flatnonzero(mask), n_pairs))
        for mask in (is_pos, ~is_pos)
    )
    weights = _fit_bradley_terry(
        features, winners, losers, l2_penalty * max(n_pairs / max(len(is_pos), 1), 1)
    )

    # Platt scaling. The smoothed targets keep the slope finite even if the classes are perfectly separable.
    strengths = features @ weights
    mean = strengths.sum() / max(len(is_pos), 1)
    targets = np.where(
        is_pos, (is_pos.sum() + 1) / (is_pos.sum() + 2), 1 / ((~is_pos).sum() + 2)
    )
    slope, bias = _fit_logistic_regression(
        np.column_stack((strengths - mean, np.ones(len(is_pos)))), targets, 1e-6
    )
    return QualityRanker(weights * slope, float(mean * slope - bias))


def quantile_threshold(scored: DataFrame, reject_share: float | None = None) -> float:
    """Return the ``reject_share`` quantile of ``score``, to within 1/65,536. Scores below it are rejected.

    Tied scores are kept or rejected together, so the rejected fraction never exceeds ``reject_share``. It defaults
    to the expected fraction of low-quality documents, treating scores as probabilities. Returns 0 with no scores.
    """
    if reject_share is not None and not 0 <= reject_share <= 1:
        raise ValueError("The share to reject must lie between 0 and 1.")
    bins = scored.groupBy(floor(col("score") * _SCORE_BINS).alias("step"))
    histogram = sorted(
        row
        for row in bins.agg(count("score"), F.sum("score")).collect()
        if row.step is not None
    )
    if not histogram:
        return 0.0
    bins, counts, sums = np.array(histogram).T
    max_rejected = (
        round(counts.sum() - sums.sum())
        if reject_share is None
        else reject_share * counts.sum()
    )
    cutoff_idx = np.searchsorted(np.cumsum(counts), max_rejected, "right")
    return float(np.append(bins, bins[-1] + 1)[cutoff_idx] / _SCORE_BINS)


def drop_low_quality_documents(
    docs: DataFrame, ranker: QualityRanker, reject_share: float | None = None
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that score at or above the :func:`quantile_threshold`.

    Texts are scored twice, once for the threshold and once for the filter, to avoid shuffling them.
    """
    threshold = quantile_threshold(
        docs.select(ranker.score().alias("score")), reject_share
    )
    return docs.where(ranker.score() >= threshold)


def _collect_features(
    docs: DataFrame, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collect features for a bounded set of ids. Return the sorted ids found in ``docs`` and their feature rows."""

    def extract_features(texts: pa.Array) -> pa.Array:
        return Ragged(
            text_features(texts).reshape(-1), np.arange(len(texts) + 1) * FEATURE_COUNT
        ).to_lists()

    ids_df = docs.sparkSession.createDataFrame(pa.table({"doc_id": ids}))
    examples = docs.select("doc_id", "text").join(broadcast(ids_df), "doc_id", "semi")
    features_df = examples.select(
        "doc_id", map_texts("text", extract_features, "array<double>").alias("features")
    )
    table = (
        features_df.groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = table["features"].combine_chunks().flatten().to_numpy()
    return table["doc_id"].to_numpy(), features.reshape(-1, FEATURE_COUNT)


def _fit_bradley_terry(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray, l2_penalty: float
) -> np.ndarray:
    if not len(winners):
        return np.zeros(FEATURE_COUNT)
    stddev = np.maximum(features.std(axis=0), _MIN_STDDEV)
    differences = (features[winners] - features[losers]) / stddev
    return (
        _fit_logistic_regression(differences, np.ones(len(winners)), l2_penalty)
        / stddev
    )


def _fit_logistic_regression(
    inputs: np.ndarray, targets: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Minimise the logistic loss plus ``l2_penalty / 2`` times the squared weights, using damped Newton steps."""

    def loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + l2_penalty / 2 * weights @ weights

    weights = np.zeros(inputs.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(inputs @ weights)
        gradient = inputs.T @ (probs - targets) + l2_penalty * weights
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + l2_penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        if gradient @ step < 1e-8:
            break
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
