"""A bidirectional GRU (Cho et al. 2014) that predicts class probabilities for every byte.

Each sequence is a column of a token matrix, padded at the end with ``PAD``. The input weights for ``PAD`` are
zero, so the backward hidden state stays zero until it reaches the last non-padding byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

PAD = 256

_DIRECTIONS = (slice(None), slice(None, None, -1))


class GruNetwork(NamedTuple):
    """GRU parameters. Weights are indexed by direction first, and gates are ordered reset, update, candidate."""

    inputs: np.ndarray
    """Input weights with shape (direction, gate, token, hidden unit)."""
    recurrent: np.ndarray
    """Recurrent weights with shape (direction, gate, previous hidden unit, hidden unit)."""
    readout: np.ndarray
    """Output weights with shape (direction, class, hidden unit)."""
    bias: np.ndarray


def init_network(
    classes: int, hidden_size: int, rng: np.random.Generator, dtype: type = np.float32
) -> GruNetwork:
    """Initialize random weights, with a negative update gate bias so that hidden states persist for several bytes."""
    input_weights = rng.normal(0, 0.5, (2, 3, PAD + 1, hidden_size))
    input_weights[:, 1] -= np.linspace(0, 3, hidden_size)
    input_weights[:, :, PAD] = 0
    recurrent_weights = rng.normal(
        0, hidden_size**-0.5, (2, 3, hidden_size, hidden_size)
    )
    output_weights = rng.normal(0, hidden_size**-0.5, (2, classes, hidden_size))
    return GruNetwork(
        *(
            weights.astype(dtype)
            for weights in (
                input_weights,
                recurrent_weights,
                output_weights,
                np.zeros((classes, 1)),
            )
        )
    )


def _forward_steps(
    input_weights: np.ndarray, recurrent_weights: np.ndarray, tokens: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the hidden state, both gates, the candidate and its recurrent projection for each step of one direction."""
    state = np.zeros((tokens.shape[1], input_weights.shape[-1]), input_weights.dtype)
    for step_tokens in tokens:
        input_proj = input_weights.take(step_tokens, axis=1)
        hidden_proj = state @ recurrent_weights
        with np.errstate(over="ignore"):
            reset, update = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
            candidate = (
                2 / (1 + np.exp(-2 * (input_proj[2] + reset * hidden_proj[2]))) - 1
            )
        state = state + update * (candidate - state)
        yield state, reset, update, candidate, hidden_proj[2]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def position_probabilities(network: GruNetwork, tokens: np.ndarray) -> np.ndarray:
    """Return probabilities with shape (position, class, sequence). Padded positions are zero."""
    logits = np.tile(network.bias, (len(tokens), 1, tokens.shape[1]))
    for direction, order in enumerate(_DIRECTIONS):
        steps = _forward_steps(
            network.inputs[direction], network.recurrent[direction], tokens[order]
        )
        for position_logits, (state, *_) in zip(logits[order], steps):
            position_logits += network.readout[direction] @ state.T
    return _softmax(logits) * (tokens != PAD)[:, None]


def _backprop_through_time(
    recurrent_weights: np.ndarray,
    tokens: np.ndarray,
    activations: list[np.ndarray],
    upstream_grads: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return one direction's input and recurrent weight gradients, given the upstream gradient of each hidden state."""
    states, reset, update, candidate, hidden_proj = activations
    prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
    d_candidate = update * (1 - candidate**2)
    d_gates = [
        d_candidate * hidden_proj * reset * (1 - reset),
        (candidate - prev_states) * update * (1 - update),
    ]
    d_hidden_proj = np.stack([*d_gates, d_candidate * reset])

    state_grads = upstream_grads.copy()
    recurrent_transposed = recurrent_weights.transpose(0, 2, 1).copy()
    carry = 1 - update
    for step in range(len(tokens) - 1, 0, -1):
        state_grads[step - 1] += state_grads[step] * carry[step] + (
            (state_grads[step] * d_hidden_proj[:, step]) @ recurrent_transposed
        ).sum(axis=0)

    hidden_size = states.shape[-1]
    flat_indices = (
        tokens[..., None].astype(np.intp) * hidden_size + np.arange(hidden_size)
    ).ravel()
    gate_grads = [
        np.bincount(
            flat_indices, (state_grads * d_gate).ravel(), (PAD + 1) * hidden_size
        )
        for d_gate in (*d_gates, d_candidate)
    ]
    input_grads = np.stack(gate_grads).reshape(3, PAD + 1, hidden_size)
    input_grads[:, PAD] = 0
    return input_grads, prev_states.reshape(-1, hidden_size).T @ (
        state_grads * d_hidden_proj
    ).reshape(3, -1, hidden_size)


def gradients(
    network: GruNetwork, tokens: np.ndarray, classes: np.ndarray
) -> GruNetwork:
    """Return gradients of the mean cross-entropy over non-padding positions, each labeled with its sequence's class."""
    activations = [
        [
            np.stack(values)
            for values in zip(
                *_forward_steps(
                    network.inputs[direction],
                    network.recurrent[direction],
                    tokens[order],
                )
            )
        ]
        for direction, order in enumerate(_DIRECTIONS)
    ]
    states = [cached[0][order] for cached, order in zip(activations, _DIRECTIONS)]
    logit_grads = _softmax(
        network.bias
        + sum(
            weights @ state.transpose(0, 2, 1)
            for weights, state in zip(network.readout, states)
        )
    )
    logit_grads[:, classes, np.arange(len(classes))] -= 1
    logit_grads *= (tokens != PAD)[:, None] / np.count_nonzero(tokens != PAD)

    upstream_grads = [
        logit_grads.transpose(0, 2, 1) @ weights for weights in network.readout
    ]
    input_grads, recurrent_grads = zip(
        *[
            _backprop_through_time(
                network.recurrent[direction],
                tokens[order],
                activations[direction],
                upstream_grads[direction][order],
            )
            for direction, order in enumerate(_DIRECTIONS)
        ]
    )
    readout_grads = np.stack([(logit_grads @ state).sum(axis=0) for state in states])
    return GruNetwork(
        np.stack(input_grads),
        np.stack(recurrent_grads),
        readout_grads,
        logit_grads.sum(axis=(0, 2))[:, None],
    )
