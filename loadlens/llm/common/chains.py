"""Linear-chain conditional random fields over a batch of sequences.

Emissions have shape (steps, tags, sequences), and ``transitions[i, j]`` scores the transition from tag
i to tag j. Shorter sequences are right-padded with arbitrary values; ``lengths`` excludes the padding.
"""

from __future__ import annotations

import numpy as np


def viterbi_forward(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Run the Viterbi forward pass, returning the score of the best path ending at each step and tag."""
    lattice = emissions.copy()
    transition_scores = transitions[:, :, None]
    for step in range(1, len(lattice)):
        lattice[step] += (lattice[step - 1][:, None] + transition_scores).max(axis=0)
    return lattice


def viterbi_backtrack(
    lattice: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Decode the best paths from a `viterbi_forward` lattice as tags of shape (steps, sequences)."""
    tags = np.zeros((len(lattice) + 1, len(lengths)), np.intp)
    for step in reversed(range(len(lattice))):
        transition_scores = np.where(
            step < lengths - 1, transitions[:, tags[step + 1]], 0
        )
        tags[step] = (lattice[step] + transition_scores).argmax(axis=0)
    return tags[:-1]


def loss_gradients(
    emissions: np.ndarray,
    transitions: np.ndarray,
    tags: np.ndarray,
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute gradients of the summed negative log-likelihood of ``tags`` using forward-backward."""
    steps, n_tags, _ = emissions.shape
    mask = (np.arange(steps)[:, None] < lengths)[:, None]
    exp_emissions = np.exp(
        emissions - emissions.max(axis=1, keepdims=True), dtype=np.float64
    )
    exp_transitions = np.exp(transitions, dtype=np.float64)
    forward = _normalise(exp_emissions)
    backward = np.ones_like(exp_emissions)
    for step in range(1, steps):
        forward[step] = _normalise(
            exp_emissions[step] * (exp_transitions.T @ forward[step - 1])
        )
    for step in reversed(range(1, steps)):
        prev_backward = _normalise(
            exp_transitions @ (exp_emissions[step] * backward[step])
        )
        np.copyto(backward[step - 1], prev_backward, where=mask[step])

    next_weights = (exp_emissions * backward)[1:]
    next_weights *= mask[1:] / ((exp_transitions.T @ forward[:-1]) * next_weights).sum(
        axis=1, keepdims=True
    )
    observed = ((tags[:, None] == np.arange(n_tags)[:, None]) & mask).astype(np.float64)
    return (
        _normalise(forward * backward) * mask - observed,
        exp_transitions * _sum_outer_products(forward[:-1], next_weights)
        - _sum_outer_products(observed[:-1], observed[1:]),
    )


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-2, keepdims=True)


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.tensordot(left, right, axes=([0, 2], [0, 2]))
