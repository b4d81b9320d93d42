"""A sequence tagger for PII that the regex patterns miss: a conditional random field (CRF) over word shapes."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tillstream.llm import crf
from tillstream.llm.pii_patterns import Span
from tillstream.llm.ranking import bounded_sample
from tillstream.llm.text import null_to_empty
from tillstream.llm.word_shapes import CONTEXT_WORDS, WordTokenizer, WordBatch

_CONTEXT_OFFSETS = range(-CONTEXT_WORDS, CONTEXT_WORDS + 1)

_TRAINING_STEPS = 80
_LEARNING_RATE = 0.3
_L2_PENALTY = 0.1


@dataclass(frozen=True)
class Tagger:
    """A CRF with BIO labels: 0 is outside any span, ``2n + 1`` begins a ``kinds[n]`` span and ``2n + 2`` continues it.

    ``weights[offset, feature, label]`` scores a word's label given a feature of the context word at that offset.
    """

    kinds: list[str]
    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def spans(self, words: WordBatch) -> list[list[Span]]:
        """Return the Viterbi-decoded PII spans of each text, excluding leading and trailing punctuation."""
        emissions = _compute_emissions(
            self.weights, _build_feature_indices(words, self.features), words
        )
        labels = crf.viterbi(emissions, self.transitions, words.is_edge)
        kind_ids = (labels - 1) // 2
        boundaries = (
            np.flatnonzero((kind_ids[1:] != kind_ids[:-1]) | (labels[1:] % 2 == 1)) + 1
        )
        spans_by_text = [[] for _ in words.text_start]
        for first, last in zip(boundaries[:-1], boundaries[1:] - 1):
            if labels[first]:
                text_index = (
                    np.searchsorted(words.text_start, words.start[first], side="right")
                    - 1
                )
                start = (
                    words.start[first]
                    + words.types[words.type_no[first]].core.start
                    - words.text_start[text_index]
                )
                end = (
                    words.start[last]
                    + words.types[words.type_no[last]].core.stop
                    - words.text_start[text_index]
                )
                spans_by_text[text_index].append(
                    Span(self.kinds[kind_ids[first]], int(start), int(end))
                )
        return spans_by_text


def train_tagger(labelled_df: DataFrame, max_examples: int = 5000) -> Tagger:
    """Train a tagger on the ``text`` and ``spans`` (kind, start, end) columns by L2-regularised maximum likelihood.

    Uses at most ``max_examples`` distinct rows, sampled by hash. Null texts and spans are treated as empty,
    and spans with a null field are ignored. If the input has no spans, the resulting tagger detects nothing.
    """
    rows = bounded_sample(
        labelled_df.select(null_to_empty("text").alias("text"), "spans").distinct(),
        max_examples,
    ).collect()
    spans_by_text = [
        [Span(span.kind, span.start, span.end) for span in row.spans or [] if span]
        for row in rows
    ]
    return fit_tagger(
        [row.text for row in rows],
        [[span for span in spans if None not in span] for spans in spans_by_text],
    )


def fit_tagger(texts: list[str], spans_by_text: list[list[Span]]) -> Tagger:
    words = WordTokenizer().read(texts)
    kinds = sorted({span.kind for spans in spans_by_text for span in spans})
    feature_names = sorted(
        {feature for word_type in words.types for feature in word_type.features()}
    )
    feature_to_id = {name: feature_id for feature_id, name in enumerate(feature_names)}
    feature_indices = _build_feature_indices(words, feature_to_id)
    labels = _spans_to_labels(words, spans_by_text, kinds)
    weights = _AdamParameter(
        (len(_CONTEXT_OFFSETS), len(feature_to_id), 2 * len(kinds) + 1)
    )
    transitions = _AdamParameter((2 * len(kinds) + 1,) * 2)
    for _ in range(_TRAINING_STEPS):
        emissions = _compute_emissions(weights.value, feature_indices, words).astype(
            float
        )
        emission_grad, transition_grad = crf.compute_gradients(
            emissions, transitions.value, words.is_edge, labels
        )
        weights.step(
            _compute_weight_gradient(
                emission_grad, feature_indices, words, len(feature_to_id)
            )
        )
        transitions.step(transition_grad)
    return Tagger(kinds, feature_to_id, weights.value, transitions.value)


class _AdamParameter:
    """A parameter array updated by the Adam optimiser (Kingma and Ba, 2015), with L2 regularisation."""

    def __init__(self, shape: tuple[int, ...]) -> None:
        self.value, self._mean, self._square = np.zeros((3, *shape))
        self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        gradient = gradient + _L2_PENALTY * self.value
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.05 * (gradient**2 - self._square)
        first_moment = self._mean / (1 - 0.9**self._steps)
        second_moment = self._square / (1 - 0.95**self._steps)
        self.value -= (
            _LEARNING_RATE
            * (1 - self._steps / (_TRAINING_STEPS + 1))
            * first_moment
            / (np.sqrt(second_moment) + 1e-8)
        )


def _build_feature_indices(
    words: WordBatch, feature_to_id: dict[str, int]
) -> np.ndarray:
    """Return a 2 x N array of (word type id, feature id) pairs, skipping unknown features."""
    pairs = [
        (type_id, feature_to_id[name])
        for type_id, word_type in enumerate(words.types)
        for name in word_type.features()
        if name in feature_to_id
    ]
    return np.array(pairs, np.int64).reshape(-1, 2).T


def _compute_emissions(
    weights: np.ndarray, feature_indices: np.ndarray, words: WordBatch
) -> np.ndarray:
    """Compute emission scores per word and label. Weights are summed once per word type, then looked up per word."""
    type_ids, feature_ids = feature_indices
    scores = np.zeros((len(words.type_no), weights.shape[2]), np.float32)
    for offset, offset_weights in zip(_CONTEXT_OFFSETS, weights):
        type_scores = _sum_rows_by_group(
            offset_weights[feature_ids], type_ids, len(words.types)
        ).astype(np.float32)
        scores += type_scores.take(np.roll(words.type_no, -offset), axis=0)
    return scores


def _compute_weight_gradient(
    emission_grad: np.ndarray,
    feature_indices: np.ndarray,
    words: WordBatch,
    feature_count: int,
) -> np.ndarray:
    type_ids, feature_ids = feature_indices
    type_grads = (
        _sum_rows_by_group(
            emission_grad, np.roll(words.type_no, -offset), len(words.types)
        )
        for offset in _CONTEXT_OFFSETS
    )
    return np.stack(
        [
            _sum_rows_by_group(type_grad[type_ids], feature_ids, feature_count)
            for type_grad in type_grads
        ]
    )


def _sum_rows_by_group(
    rows: np.ndarray, group_ids: np.ndarray, group_count: int
) -> np.ndarray:
    return np.stack(
        [np.bincount(group_ids, column, group_count) for column in rows.T], axis=1
    )


def _spans_to_labels(
    words: WordBatch, spans_by_text: list[list[Span]], kinds: list[str]
) -> np.ndarray:
    """Convert spans to per-word BIO labels. A word is labelled with the kind of a span that overlaps it."""
    word_ends = (
        words.start
        + np.array([len(word_type.shape) for word_type in words.types])[words.type_no]
    )
    labels = np.zeros(len(words.start), np.int64)
    for text_start, spans in zip(words.text_start, spans_by_text):
        for kind, start, end in spans:
            first = np.searchsorted(word_ends, text_start + start, side="right")
            span_labels = labels[first : np.searchsorted(words.start, text_start + end)]
            span_labels[:] = 2 * kinds.index(kind) + 2
            span_labels[:1] -= 1
    return np.where(words.is_edge, 0, labels)
