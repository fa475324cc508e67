"""A linear-chain conditional random field (CRF) with batched training and decoding.

Sequences are concatenated, and sequence ``n`` spans the tokens ``offsets[n]:offsets[n + 1]``. The
recurrences are vectorized across sequences and advance one position per step.
"""

from typing import NamedTuple

import numpy as np

from casewright.llm.arrays import sizes_to_offsets

_SEQUENCES_PER_DECODING = 4_096
_BATCH_SIZE = 32
_LEARNING_RATE = 0.3
_WEIGHT_DECAY = 1e-3


class Crf(NamedTuple):
    """CRF model parameters.

    Attributes:
        weights: Emission weights, indexed by feature and label.
        transitions: Transition scores, indexed by label and next label. The last row holds the
            start scores. Negative infinity marks a forbidden transition.
    """

    weights: np.ndarray
    transitions: np.ndarray


def _pack_sequences(offsets: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return token indices in time-major order, longest sequence first, and a slice per position."""
    lengths = np.diff(offsets)
    starts = offsets[np.argsort(-lengths, kind="stable")]
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = sizes_to_offsets(n_active)
    position = np.repeat(np.arange(len(n_active)), n_active)
    tokens = starts[np.arange(len(position)) - step_offsets[position]] + position
    return tokens, list(
        map(slice, step_offsets[:-1].tolist(), step_offsets[1:].tolist())
    )


def _decode(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    tokens, steps = _pack_sequences(offsets)
    scores = np.ascontiguousarray(emissions.take(tokens, axis=0).T)
    label_transitions = transitions[:-1]
    incoming = transitions[-1][:, None]
    for step in steps:
        scores[:, step] += incoming[:, : step.stop - step.start]
        incoming = (scores[:, None, step] + label_transitions[:, :, None]).max(axis=0)
    labels = np.empty(len(tokens), np.intp)
    next_labels = np.zeros(0, np.intp)
    for step in reversed(steps):
        scores[:, step.start : step.start + len(next_labels)] += label_transitions[
            :, next_labels
        ]
        labels[tokens[step]] = next_labels = scores[:, step].argmax(axis=0)
    return labels


def viterbi(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the labels on each sequence's best path, given emission scores by token and label."""
    labels = np.empty(len(emissions), np.intp)
    for start in range(0, len(offsets) - 1, _SEQUENCES_PER_DECODING):
        batch_offsets = offsets[start : start + _SEQUENCES_PER_DECODING + 1]
        batch = slice(batch_offsets[0], batch_offsets[-1])
        labels[batch] = _decode(
            emissions[batch], batch_offsets - batch_offsets[0], transitions
        )
    return labels


def forward_backward(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token label marginals and expected transition counts."""
    tokens, steps = _pack_sequences(offsets)
    potentials = np.exp(emissions - emissions.max(axis=1, keepdims=True))[tokens]
    exp_transitions = np.exp(transitions[:-1])
    forward = np.empty_like(potentials)
    incoming = np.exp(transitions[-1:])
    for step in steps:
        incoming = incoming[: step.stop - step.start]
        potentials[step] /= (incoming * potentials[step]).sum(axis=1, keepdims=True)
        forward[step] = incoming * potentials[step]
        incoming = forward[step] @ exp_transitions
    backward = np.ones_like(forward)
    counts = np.zeros_like(transitions)
    for prev_step, step in zip(reversed(steps[:-1]), reversed(steps)):
        prev_rows = slice(prev_step.start, prev_step.start + step.stop - step.start)
        weighted_backward = potentials[step] * backward[step]
        backward[prev_rows] = weighted_backward @ exp_transitions.T
        counts[:-1] += forward[prev_rows].T @ weighted_backward * exp_transitions
    marginals = np.empty_like(forward)
    marginals[tokens] = forward * backward
    counts[-1] = marginals[tokens[steps[0]]].sum(axis=0)
    return marginals, counts


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    n_features: int,
    allowed_transitions: np.ndarray,
    epochs: int,
) -> Crf:
    """Maximise the likelihood of ``labels`` with mini-batch AdaGrad. Sequences must be non-empty.

    Args:
        features: Feature indices for each token.
        allowed_transitions: Mask of permitted transitions, shaped like ``Crf.transitions``.
    """
    weights = np.zeros((n_features, allowed_transitions.shape[1]))
    transitions = np.zeros(allowed_transitions.shape)
    weight_accumulator = np.full_like(weights, 0.1)
    transition_accumulator = np.full_like(transitions, 0.1)
    transition_mask = np.where(allowed_transitions, 0, -np.inf)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        order = rng.permutation(len(offsets) - 1)
        for start in range(0, len(order), _BATCH_SIZE):
            batch = [
                np.arange(*offsets[n : n + 2])
                for n in order[start : start + _BATCH_SIZE]
            ]
            tokens = np.concatenate(batch)
            batch_offsets = sizes_to_offsets(map(len, batch))
            active_features, inverse = np.unique(features[tokens], return_inverse=True)
            emissions = weights[features[tokens]].sum(axis=1)
            emission_grad, transition_grad = forward_backward(
                emissions, batch_offsets, transitions + transition_mask
            )
            prev_labels = np.roll(labels[tokens], 1)
            prev_labels[batch_offsets[:-1]] = -1
            emission_grad[np.arange(len(tokens)), labels[tokens]] -= 1
            np.subtract.at(transition_grad, (prev_labels, labels[tokens]), 1)

            feature_grads = np.repeat(emission_grad.T, features.shape[1], axis=1)
            weight_grad = np.stack(
                [np.bincount(inverse.ravel(), row) for row in feature_grads], axis=1
            )
            weight_grad += _WEIGHT_DECAY * weights[active_features]
            weight_accumulator[active_features] += weight_grad**2
            weights[active_features] -= (
                _LEARNING_RATE
                * weight_grad
                / np.sqrt(weight_accumulator[active_features])
            )
            transition_accumulator += transition_grad**2
            transitions -= (
                _LEARNING_RATE * transition_grad / np.sqrt(transition_accumulator)
            )
    return Crf(
        weights.astype(np.float32), (transitions + transition_mask).astype(np.float32)
    )
