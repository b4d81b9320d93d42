"""A quality classifier based on Bradley-Terry ranking. The probability that one document is preferred to another is
the logistic function of the difference in their utilities, where utility is linear in the text features.

The model is trained on a bounded sample of preferences. Scores and the cutoff quantile are computed over all documents.
"""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.ranking import bounded_sample, exact_quantile
from tillstream.llm.tables import materialize
from tillstream.llm.text_features import FEATURES, feature_vector

# Each labelled document in the majority class is paired with this many from the minority class.
_PAIRS_PER_DOCUMENT = 4

_RANKING_PENALTY = 1.0
_CALIBRATION_PENALTY = 1e-3


@dataclass(frozen=True)
class QualityModel:
    """A linear model with ``utility = dot(weights, features)`` and ``score = logistic(slope * utility + intercept)``."""

    weights: tuple[float, ...]
    slope: float = 1.0
    intercept: float = 0.0

    def utility(self, text: Column | str) -> Column:
        terms = F.zip_with(
            feature_vector(text),
            F.lit(list(self.weights)),
            lambda feature, weight: feature * weight,
        )
        return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)

    def score(self, utility: Column) -> Column:
        return 1 / (1 + F.exp(-(self.slope * utility + self.intercept)))


def train_on_preferences(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = 20_000
) -> QualityModel:
    """Train on preference pairs (``winner_id``, ``loser_id``) that reference ``docs``.

    A score is the probability of being preferred to the average document. Uses at most ``max_pairs`` distinct pairs,
    sampled by hash. Pairs with a null or unknown id are ignored. With no valid pairs, every score is 0.5.
    """
    pairs_df = materialize(
        bounded_sample(
            preferences.select("winner_id", "loser_id").dropna().distinct(), max_pairs
        )
    )
    features_by_id = _collect_features_by_id(
        docs,
        pairs_df.select(F.explode(F.array("winner_id", "loser_id")).alias("doc_id")),
    )
    valid_pairs = sorted(
        pair
        for pair in pairs_df.collect()
        if pair.winner_id in features_by_id and pair.loser_id in features_by_id
    )
    winners, losers = (
        _to_feature_matrix([features_by_id[pair[side]] for pair in valid_pairs])
        for side in (0, 1)
    )
    return fit_ranking(winners, losers)


def train_on_labels(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000
) -> QualityModel:
    """Train on binary ``labels`` (``doc_id``, ``quality``), where 1 is preferred to 0.

    A score is the probability of label 1. Uses at most ``max_labelled`` distinct label rows, sampled by hash. Rows
    with a null or unknown id, or a label other than 0 or 1, are ignored. If a class is missing, every score is the
    smoothed fraction of positive labels.
    """
    valid_labels_df = labels.select("doc_id", "quality").filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    sample_df = materialize(bounded_sample(valid_labels_df.distinct(), max_labelled))
    features_by_id = _collect_features_by_id(docs, sample_df.select("doc_id"))
    examples = [
        (row.quality, features_by_id[row.doc_id])
        for row in sample_df.collect()
        if row.doc_id in features_by_id
    ]
    negatives, positives = (
        _to_feature_matrix(
            sorted(features for quality, features in examples if quality == label)
        )
        for label in (0, 1)
    )
    return _calibrate(
        fit_ranking(*_sample_pairs(positives, negatives)), positives, negatives
    )


def fit_ranking(winners: np.ndarray, losers: np.ndarray) -> QualityModel:
    """Fit a ranking model by minimising the logistic loss on winner-minus-loser feature differences."""
    if not len(winners):
        return QualityModel((0.0,) * len(FEATURES))
    all_features = np.concatenate([winners, losers])
    # Floor the standard deviation so a feature that is nearly constant in the sample cannot dominate an outlier's score.
    scale = np.maximum(all_features.std(axis=0), 0.05)
    weights = (
        _fit_logistic_regression(
            (winners - losers) / scale, np.ones(len(winners)), _RANKING_PENALTY
        )
        / scale
    )
    return QualityModel(
        tuple(weights.tolist()), intercept=-float(all_features.mean(axis=0) @ weights)
    )


def score_documents(
    docs: DataFrame, model: QualityModel, drop_share: float | None = None
) -> DataFrame:
    """Return ``doc_id``, ``utility``, ``score`` (0 to 1) and ``kept`` for each row of ``docs``.

    A document is kept if its utility is at or above the exact ``drop_share`` quantile of all documents.
    ``drop_share`` defaults to the model's expected fraction of low-quality documents: one minus the mean score.
    A score depends only on the full ``text``; null is scored as an empty string. Null ids and duplicate rows are
    preserved, other columns are ignored, and empty input gives empty output.
    """
    utilities_df = materialize(
        docs.select("doc_id", model.utility("text").alias("utility"))
    )
    scored_df = utilities_df.withColumn("score", model.score(F.col("utility")))
    if drop_share is None:
        drop_share = scored_df.agg(F.zeroifnull(F.avg(1 - F.col("score")))).first()[0]
    return scored_df.withColumn(
        "kept", F.col("utility") >= exact_quantile(utilities_df, "utility", drop_share)
    )


def _collect_features_by_id(docs: DataFrame, sample_ids: DataFrame) -> dict:
    """Collect the feature vectors of a bounded sample by ``doc_id``, taking the minimum vector for duplicate ids."""
    texts_df = docs.select("doc_id", "text").join(
        F.broadcast(sample_ids), "doc_id", "left_semi"
    )
    features_df = texts_df.select("doc_id", feature_vector("text").alias("features"))
    return dict(features_df.groupBy("doc_id").agg(F.min("features")).collect())


def _to_feature_matrix(rows: list[list[float]]) -> np.ndarray:
    return np.array(rows, float).reshape(-1, len(FEATURES))


def _sample_pairs(
    positives: np.ndarray, negatives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sample random (positive, negative) pairs, drawing evenly from the documents within each class."""
    pair_count = (
        _PAIRS_PER_DOCUMENT * max(len(positives), len(negatives))
        if len(positives) and len(negatives)
        else 0
    )
    rng = np.random.default_rng(0)
    return tuple(
        examples[rng.permutation(pair_count) % max(len(examples), 1)]
        for examples in (positives, negatives)
    )


def _calibrate(
    model: QualityModel, positives: np.ndarray, negatives: np.ndarray
) -> QualityModel:
    """Calibrate scores with Platt scaling (Platt, 1999). Pairs alone give a ranking but no decision boundary."""
    utilities = (
        np.concatenate([positives, negatives]) @ np.array(model.weights)
        + model.intercept
    )
    targets = np.repeat(
        [(len(positives) + 1) / (len(positives) + 2), 1 / (len(negatives) + 2)],
        [len(positives), len(negatives)],
    )
    slope, bias = _fit_logistic_regression(
        np.stack([utilities, np.ones_like(utilities)], axis=1),
        targets,
        _CALIBRATION_PENALTY,
    )
    return replace(
        model, slope=float(slope), intercept=float(slope * model.intercept + bias)
    )


def _fit_logistic_regression(
    inputs: np.ndarray, targets: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit L2-regularised logistic regression by Newton's method, halving any step that would increase the loss."""

    def loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + l2_penalty / 2 * weights @ weights

    weights = np.zeros(inputs.shape[1])
    for _ in range(100):
        probabilities = np.exp(-np.logaddexp(0, -inputs @ weights))
        hessian = (
            inputs.T * probabilities * (1 - probabilities)
        ) @ inputs + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, inputs.T @ (probabilities - targets) + l2_penalty * weights
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights
