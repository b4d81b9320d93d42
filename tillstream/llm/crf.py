"""A batched linear-chain conditional random field (Lafferty et al., 2001).

All sequences in a batch are packed into one array, separated and padded at both ends by *clamped* positions, whose
label is fixed to 0. Each recursion step advances every sequence by one position in a single vectorized operation.
"""

import numpy as np


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, is_clamped: np.ndarray
) -> np.ndarray:
    """Decode the highest-scoring labels, given ``emissions[position, label]`` and ``transitions[from, to]``."""
    steps = _steps(_find_candidate_positions(emissions, transitions) & ~is_clamped)
    best_scores = []
    for positions in steps:
        incoming = (
            (best_scores[-1][: len(positions), :, None] + transitions).max(axis=1)
            if best_scores
            else transitions[0]
        )
        best_scores.append(incoming + emissions[positions])
    labels = np.zeros(len(emissions), np.int16)
    for positions, scores in zip(reversed(steps), reversed(best_scores)):
        labels[positions] = (scores + transitions.T[labels[positions + 1]]).argmax(
            axis=1
        )
    return labels


def compute_gradients(
    emissions: np.ndarray,
    transitions: np.ndarray,
    is_clamped: np.ndarray,
    labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return negative log-likelihood gradients for emissions and transitions (expected minus observed counts)."""
    observed = np.eye(len(transitions))[labels]
    emission_weights = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    transition_weights = np.exp(transitions)
    emission_weights[is_clamped] = observed[is_clamped]
    forward = emission_weights.copy()
    backward = emission_weights.copy()
    steps = _steps(~is_clamped)
    for positions in steps:
        forward[positions] = _normalize_rows(
            forward[positions - 1] @ transition_weights * emission_weights[positions]
        )
    for positions in reversed(steps):
        backward[positions] = _normalize_rows(
            backward[positions + 1] @ transition_weights.T * emission_weights[positions]
        )
    beta = backward[1:] @ transition_weights.T
    scaled_alpha = forward[:-1] / (forward[:-1] * beta).sum(axis=1, keepdims=True)
    expected = np.concatenate([scaled_alpha * beta, observed[-1:]])
    return (
        expected - observed,
        scaled_alpha.T @ backward[1:] * transition_weights
        - observed[:-1].T @ observed[1:],
    )


def _find_candidate_positions(
    emissions: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return a mask that is false only where every optimal path has label 0.

    Clamping those positions splits long texts into a few short sequences. A run of non-zero labels can be optimal
    only if it scores at least as high as all zeros. Its gain has an upper bound at each position, and prefix sums
    give the highest bound over all runs through a position.
    """
    gain = np.full(len(emissions), -1e3)
    for label in range(1, len(transitions)):
        np.maximum(
            gain,
            emissions[:, label] - emissions[:, 0] + transitions[:, label].max(),
            out=gain,
        )
    gain -= transitions[0, 0]
    prefix_sums = np.cumsum(gain)
    max_run_gain = np.maximum.accumulate(prefix_sums[::-1])[
        ::-1
    ] - np.minimum.accumulate(prefix_sums - gain)
    return max_run_gain + transitions[:, 0].max() - transitions[0, 0] >= -1e-3


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)


def _steps(is_unclamped: np.ndarray) -> list[np.ndarray]:
    """Group unclamped positions by time step: entry ``t`` holds position ``t`` of each run, longest run first."""
    boundaries = np.flatnonzero(is_unclamped[1:] != is_unclamped[:-1]) + 1
    starts, lengths = boundaries[::2], boundaries[1::2] - boundaries[::2]
    starts = starts[np.argsort(-lengths, kind="stable")]
    active_counts = len(starts) - np.cumsum(np.bincount(lengths))[:-1]
    return [starts[:count] + step for step, count in enumerate(active_counts)]
