"""A bidirectional GRU that classifies every byte in a window (Kocmi and Bojar 2017).

The input is a matrix of byte values with one window per column, padded with ``PADDING``. Embedding and recurrent
weights are indexed by direction on axis 0, and by update gate, reset gate and candidate state on axis 1.
All three use the softsign activation ``x / (1 + |x|)`` (Glorot and Bengio 2010), which is much cheaper than ``tanh``.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

PADDING = 256
_DIRECTIONS = (slice(None), slice(None, None, -1))


class Weights(NamedTuple):
    embedding: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def init_weights(
    hidden_size: int, num_classes: int, rng: np.random.Generator
) -> Weights:
    """Initialize small random weights. Update gates partly retain the hidden state, and fully retain it on padding."""
    embedding = rng.normal(0, 0.3, (2, 3, PADDING + 1, hidden_size))
    embedding[:, 0] += np.linspace(0, 1.5, hidden_size)
    embedding[:, 0, PADDING] = 1e20
    recurrent = rng.normal(
        0, 0.5 / np.sqrt(hidden_size), (2, 3, hidden_size, hidden_size)
    )
    output = rng.normal(0, 1 / np.sqrt(hidden_size), (2, num_classes, hidden_size))
    return Weights(
        *(
            param.astype(np.float32)
            for param in (embedding, recurrent, output, np.zeros((num_classes, 1)))
        )
    )


def run_direction(
    weights: Weights,
    direction: int,
    windows: np.ndarray,
    state: np.ndarray,
    cache: list | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Run one direction from ``state``; return logits indexed by (position, class, window) and the final state."""
    embedding, recurrent, output = (param[direction] for param in weights[:3])
    logits = np.empty((len(windows), len(output), windows.shape[1]), dtype=output.dtype)
    for position in range(len(windows))[_DIRECTIONS[direction]]:
        activations = embedding.take(windows[position], axis=1, mode="clip")
        hidden_proj = state @ recurrent
        gates, (update, reset, candidate) = activations[:2], activations
        gates += hidden_proj[:2]
        _apply_activation(gates, hidden_proj[:2])
        gates *= 0.5
        gates += 0.5
        candidate += np.multiply(reset, hidden_proj[2], out=hidden_proj[0])
        _apply_activation(candidate, hidden_proj[0])
        prev_state, state = state, state - candidate
        state *= update
        state += candidate
        np.matmul(output, state.T, out=logits[position])
        if cache is not None:
            cache.append((prev_state, update, reset, candidate, hidden_proj[2], state))
    return logits, state


def to_probabilities(weights: Weights, logits: np.ndarray) -> np.ndarray:
    """Add the bias to the summed logits of both directions and apply softmax, in place."""
    logits += weights.bias
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def init_hidden_states(weights: Weights, batch_size: int) -> np.ndarray:
    """Return zeroed initial hidden states for both directions of ``batch_size`` texts."""
    return np.zeros(
        (2, batch_size, weights.recurrent.shape[-1]), dtype=weights.recurrent.dtype
    )


def predict_position_probabilities(
    weights: Weights,
    windows: np.ndarray,
    states: np.ndarray | None = None,
    cache: list | None = None,
) -> np.ndarray:
    """Return probabilities indexed by (position, class, window). ``cache`` collects activations for backpropagation.

    ``states`` holds both directions' initial hidden states (zeros by default) and is overwritten with the final ones.
    """
    states = init_hidden_states(weights, windows.shape[1]) if states is None else states
    logits = 0
    for direction, state in enumerate(states):
        direction_logits, states[direction] = run_direction(
            weights, direction, windows, state.copy(), cache
        )
        logits = logits + direction_logits
    return to_probabilities(weights, logits)


def compute_loss_and_gradient(
    weights: Weights,
    windows: np.ndarray,
    labels: np.ndarray,
    states: np.ndarray | None = None,
) -> tuple[float, Weights]:
    """Return the mean cross-entropy of non-padding positions against their window's label, and its BPTT gradient."""
    cache, (seq_len, batch_size) = [], windows.shape
    d_logits = predict_position_probabilities(weights, windows, states, cache)
    loss_weights = ((windows != PADDING) / np.count_nonzero(windows != PADDING)).astype(
        d_logits.dtype
    )
    loss = -np.sum(
        loss_weights * np.log(d_logits[:, labels, np.arange(batch_size)] + 1e-30)
    )
    d_logits[:, labels, np.arange(batch_size)] -= 1
    d_logits = (d_logits * loss_weights[:, None]).transpose(0, 2, 1)

    grads = Weights(*map(np.zeros_like, weights))
    grads.bias[:, 0] = d_logits.sum(axis=(0, 1))
    for direction, time_order in enumerate(_DIRECTIONS):
        prev_state, update, reset, candidate, hidden_proj, state = map(
            np.array, zip(*cache[direction * seq_len :][:seq_len])
        )
        # Jacobian diagonals of the state with respect to each gate's input and its projection of the previous state.
        jac_candidate = (1 - update) * _activation_derivative(candidate)
        jac_update = (
            (prev_state - candidate) * _activation_derivative(2 * update - 1) / 2
        )
        jac_input = np.stack(
            [
                jac_update,
                jac_candidate * hidden_proj * _activation_derivative(2 * reset - 1) / 2,
                jac_candidate,
            ]
        )
        jac_proj = np.stack([jac_input[0], jac_input[1], jac_candidate * reset])
        d_state = d_logits[time_order] @ weights.output[direction]
        recurrent_transposed = weights.recurrent[direction].transpose(0, 2, 1).copy()
        for t in range(seq_len - 1, 0, -1):
            d_state[t - 1] += d_state[t] * update[t] + (
                (d_state[t] * jac_proj[:, t]) @ recurrent_transposed
            ).sum(axis=0)

        num_tokens = seq_len * batch_size
        hidden_size = state.shape[-1]
        grads.output[direction] = d_logits[time_order].reshape(
            num_tokens, -1
        ).T @ state.reshape(num_tokens, hidden_size)
        grads.recurrent[direction] = prev_state.reshape(num_tokens, hidden_size).T @ (
            d_state * jac_proj
        ).reshape(3, num_tokens, hidden_size)
        flat_idx = (
            windows[time_order].astype(np.int64)[..., None] * hidden_size
            + np.arange(hidden_size)
        ).ravel()
        for d_embedding, d_input in zip(
            grads.embedding[direction], d_state * jac_input
        ):
            d_embedding.flat = np.bincount(flat_idx, d_input.ravel(), d_embedding.size)
    return float(loss), grads


def train(
    weights: Weights,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    num_steps: int,
    learning_rate: float = 0.03,
) -> None:
    """Train in place with Adam and linear learning rate decay, using one fixed-size (windows, labels) batch per step.

    Every other window starts from an unrelated window's final states, so the network learns to switch classes.
    """
    (first_moments, second_moments), states = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    ), None
    for step, (windows, labels) in zip(range(1, num_steps + 1), batches):
        states = init_hidden_states(weights, len(labels)) if states is None else states
        states[:, ::2] = 0
        _, grads = compute_loss_and_gradient(weights, windows, labels, states)
        clip_divisor = max(1.0, float(np.sqrt(sum(np.sum(grad**2) for grad in grads))))
        step_size = (
            learning_rate
            * (1 - (step - 1) / num_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad / clip_divisor - first_moment)
            second_moment += 0.01 * ((grad / clip_divisor) ** 2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)


def _apply_activation(values: np.ndarray, scratch: np.ndarray) -> None:
    np.abs(values, out=scratch)
    scratch += 1
    values /= scratch


def _activation_derivative(activations: np.ndarray) -> np.ndarray:
    """Compute the softsign derivative from its output values."""
    return (1 - np.abs(activations)) ** 2
