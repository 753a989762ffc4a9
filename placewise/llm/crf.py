"""Forward-backward inference for a linear-chain conditional random field.

Sequences are concatenated and processed as a single chain. The last axis of every array indexes
tokens.
"""

from __future__ import annotations

import numpy as np


def _scan_messages(factors: np.ndarray) -> np.ndarray:
    """Return the normalized message after each matrix in ``factors[from, to, token]``.

    Uses a parallel prefix scan: adjacent matrices are multiplied in pairs and the half-length chain
    is solved recursively, so the number of array operations is logarithmic in the chain length.
    """
    length = factors.shape[-1]
    messages = np.empty(factors.shape[1:])
    messages[:, :1] = factors[..., :1].sum(axis=0)
    if length > 1:
        pairs = np.einsum(
            "ijn,jkn->ikn", factors[..., : length - 1 : 2], factors[..., 1::2]
        )
        messages[:, 1::2] = _scan_messages(pairs / pairs.sum(axis=(0, 1)))
        messages[:, 2::2] = np.einsum(
            "in,ikn->kn", messages[:, 1:-1:2], factors[..., 2::2]
        )
    return messages / messages.sum(axis=0)


class ChainPosterior:
    """The posterior distribution over tags for a batch of concatenated sequences.

    ``emissions[tag, token]`` and ``transitions[from, to]`` are log potentials, and ``first`` is a
    boolean mask marking the first token of each sequence.
    """

    def __init__(
        self, emissions: np.ndarray, transitions: np.ndarray, first: np.ndarray
    ):
        potentials = np.exp(emissions - emissions.max(axis=0))
        self._first = first
        self._steps = np.exp(transitions)[:, :, None] * potentials
        self._steps[:, :, first] = potentials[:, first]
        self._forward = _scan_messages(self._steps)
        self._backward = np.ones_like(self._forward)
        reversed_steps = self._steps.transpose(1, 0, 2)[..., :0:-1]
        self._backward[:, :-1] = _scan_messages(reversed_steps)[:, ::-1]

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each tag at each token."""
        joint = self._forward * self._backward
        return joint / joint.sum(axis=0)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected count of each tag transition, excluding sequence boundaries."""
        joint = (
            self._forward[:, None, :-1] * self._steps[..., 1:] * self._backward[:, 1:]
        )
        return (joint / joint.sum(axis=(0, 1))) @ ~self._first[1:]
