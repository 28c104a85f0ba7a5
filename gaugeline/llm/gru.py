"""A GRU network (Cho et al., 2014) with a class-factored softmax (Goodman, 2001).

The symbol probability is factored as ``P(class | state) * P(symbol | class, state)``, replacing one
large softmax with two small ones. Symbol streams are batched as parallel lanes, so each time step
takes only a few matrix operations. Symbol 0 marks the end of a document and resets the state.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from heapq import heapreplace
from itertools import pairwise
from math import prod
from typing import NamedTuple

import numpy as np

END_SYMBOL = 0
_LANES = 256
# Short streams use a smaller batch size so that training still takes about this many steps.
_MIN_STEPS = 64


class _Layers(NamedTuple):
    """Per-layer views of a flat vector. The last column of each output layer is its bias."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    bias: np.ndarray
    to_class: np.ndarray
    to_member: np.ndarray


@dataclass(frozen=True)
class Network:
    """The network architecture. Weights are one flat ``float32`` vector of length ``size``.

    Attributes:
        hidden: The size of the hidden state and of the symbol embeddings.
        classes, class_size: Symbol ``s`` is member ``s % class_size`` of class ``s // class_size``.
        window: The number of time steps to backpropagate through. State carries across windows.
    """

    hidden: int = 16
    classes: int = 32
    class_size: int = 32
    window: int = 24

    def __post_init__(self) -> None:
        if (
            min(self.hidden, self.classes, self.window) < 1
            or not 2 <= self.symbols <= 2**15
        ):
            raise ValueError("need a positive shape with 2 to 32768 symbols")

    @property
    def symbols(self) -> int:
        return self.classes * self.class_size

    @property
    def size(self) -> int:
        return sum(map(prod, self._shapes()))

    def initial_weights(self, frequencies: np.ndarray, seed: int) -> np.ndarray:
        """Return random weights that predict symbols in proportion to positive ``frequencies``."""
        weights = np.random.RandomState(seed).normal(0, self.hidden**-0.5, self.size)
        layers = self._layers(weights)
        by_class = frequencies.reshape(self.classes, self.class_size)
        layers.bias[:] = layers.to_class[:] = layers.to_member[:] = 0
        layers.bias[: self.hidden] = 1
        layers.to_class[:, -1] = np.log(by_class.sum(axis=1) / by_class.sum())
        layers.to_member[:, :, -1] = np.log(
            by_class / by_class.sum(axis=1, keepdims=True)
        )
        return weights.astype(np.float32)

    def train(self, weights: np.ndarray, stream: np.ndarray, rate: float) -> np.ndarray:
        """Return the weights after one Adam epoch on ``stream``, with truncated backpropagation."""
        batch_size = int(np.clip(len(stream) // (self.window * _MIN_STEPS), 1, _LANES))
        shape = (batch_size, -(-len(stream) // batch_size))
        inputs, targets = (
            np.resize(s, shape).T.copy() for s in (np.roll(stream, 1), stream)
        )
        weights = weights.copy()
        first_moment = np.zeros_like(weights)
        second_moment = np.zeros_like(weights)
        state = np.zeros((self.hidden, batch_size), weights.dtype)
        for step, start in enumerate(range(0, len(inputs), self.window), start=1):
            window = slice(start, start + self.window)
            gradient, state = self.gradient(
                weights, inputs[window], targets[window], state
            )
            gradient /= max(1.0, np.linalg.norm(gradient))
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            step_size = rate * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-4)
        return weights

    def gradient(
        self,
        weights: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean loss gradient and final state for a window of shape (steps, batch)."""
        layers = self._layers(weights)
        gradient = np.zeros_like(weights)
        states, recurrent_backward = _forward_recurrent(layers, inputs, state)
        _, output_backward = _forward_output(layers, states, targets)
        grads = self._layers(gradient)
        recurrent_backward(grads, output_backward(grads))
        return gradient / targets.size, states[-1]

    def log_likelihoods(
        self, weights: np.ndarray, stream: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-likelihood of each full document in ``stream``."""
        lanes, lane_offsets = _pack_sequences(lengths)
        starts = np.cumsum(lengths) - lengths
        shape = ((lane_offsets + lengths).max(), lanes.max() + 1)
        steps = np.arange(len(stream)) + np.repeat(lane_offsets - starts, lengths)
        indices = steps, np.repeat(lanes, lengths)
        symbols = np.full((shape[0] + 1, shape[1]), END_SYMBOL, stream.dtype)
        inputs, targets = symbols[:-1], symbols[1:]
        targets[indices] = stream

        layers = self._layers(weights)
        log_probs = np.empty(shape, weights.dtype)
        states = np.zeros((1, self.hidden, shape[1]), weights.dtype)
        for start in range(0, shape[0], self.window):
            window = slice(start, start + self.window)
            states, _ = _forward_recurrent(layers, inputs[window], states[-1])
            log_probs[window], _ = _forward_output(layers, states, targets[window])
        return np.add.reduceat(log_probs[indices], starts, dtype=np.float64)

    def _shapes(self) -> list[tuple[int, ...]]:
        hidden = self.hidden
        gates = [(3 * hidden, hidden), (3 * hidden, hidden), (3 * hidden, 1)]
        outputs = [
            (self.classes, hidden + 1),
            (self.classes, self.class_size, hidden + 1),
        ]
        return [(self.symbols, hidden), *gates, *outputs]

    def _layers(self, flat: np.ndarray) -> _Layers:
        shapes = self._shapes()
        parts = np.split(flat, np.cumsum([prod(shape) for shape in shapes]))
        return _Layers(*(part.reshape(shape) for part, shape in zip(parts, shapes)))


def _forward_recurrent(
    layers: _Layers, inputs: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, Callable]:
    """Return the hidden states, shaped (steps, hidden, batch), and the backward function."""
    hidden = len(state)
    embedded = layers.embedding.take(inputs, axis=0)
    gates = layers.from_input @ embedded.mT
    gates += layers.bias
    state_mask = (inputs != END_SYMBOL).astype(state.dtype)
    prev_states, states = np.empty((2, len(inputs), *state.shape), state.dtype)
    state_proj = np.empty_like(gates)
    update, reset, candidate = np.split(gates, 3, axis=1)
    for t in range(len(inputs)):
        np.multiply(state, state_mask[t], out=prev_states[t])
        np.matmul(layers.from_state, prev_states[t], out=state_proj[t])
        sigmoid_gates = gates[t, : 2 * hidden]
        sigmoid_gates += state_proj[t, : 2 * hidden]
        _sigmoid_in_place(sigmoid_gates)
        np.tanh(candidate[t] + reset[t] * state_proj[t, 2 * hidden :], out=candidate[t])
        state = np.add(
            candidate[t], update[t] * (prev_states[t] - candidate[t]), out=states[t]
        )

    def backward(grads: _Layers, d_states: np.ndarray) -> None:
        d_gates = np.empty_like(gates)
        d_state_proj = np.empty_like(gates[0])
        d_update, d_reset, d_candidate = np.split(d_gates, 3, axis=1)
        d_state = np.zeros_like(states[0])
        for t in reversed(range(len(inputs))):
            d_state += d_states[t]
            d_new = d_state * (1 - update[t])
            np.multiply(d_new, 1 - candidate[t] * candidate[t], out=d_candidate[t])
            np.multiply(d_new, states[t] - candidate[t], out=d_update[t])
            d_candidate_proj = np.multiply(
                d_candidate[t], reset[t], out=d_state_proj[2 * hidden :]
            )
            np.multiply(
                d_candidate_proj * state_proj[t, 2 * hidden :],
                1 - reset[t],
                out=d_reset[t],
            )
            d_state_proj[: 2 * hidden] = d_gates[t, : 2 * hidden]
            grads.from_state[:] += d_state_proj @ prev_states[t].T
            d_state = (
                d_state - d_new + layers.from_state.T @ d_state_proj
            ) * state_mask[t]
        grads.from_input[:] = (d_gates @ embedded).sum(axis=0)
        grads.bias[:, 0] = d_gates.sum(axis=0).sum(axis=1)
        d_embedded = layers.from_input.T @ d_gates
        symbols = inputs.ravel().astype(np.intp)
        for unit, column in enumerate(grads.embedding.T):
            column[:] = np.bincount(symbols, d_embedded[:, unit].ravel(), len(column))

    return states, backward


def _forward_output(
    layers: _Layers, states: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, Callable]:
    """Return the target log-probabilities and a backward function that returns state gradients."""
    steps, hidden, batch_size = states.shape
    n_classes, class_size, _ = layers.to_member.shape
    # Sort the targets by class so that each class needs only one matrix multiplication.
    order = np.argsort(targets.ravel() // class_size, kind="stable")
    classes, members = np.divmod(targets.ravel()[order], class_size)
    class_spans = [
        slice(*ends)
        for ends in pairwise(np.searchsorted(classes, range(n_classes + 1)))
    ]
    columns = np.arange(len(order))
    inverse_order = np.empty_like(order)
    inverse_order[order] = columns

    features = np.ones((steps, batch_size, hidden + 1), states.dtype)
    features[:, :, :hidden] = states.mT
    features = features.reshape(-1, hidden + 1).take(order, axis=0)
    p_class = layers.to_class @ features.T
    p_member = np.empty((class_size, len(order)), states.dtype)
    for to_member, span in zip(layers.to_member, class_spans):
        np.matmul(to_member, features[span].T, out=p_member[:, span])
    heads = [(p_class, (classes, columns)), (p_member, (members, columns))]
    log_probs = sum(_softmax_in_place(*head) for head in heads)

    def backward(grads: _Layers) -> np.ndarray:
        for probabilities, target_indices in heads:
            probabilities[target_indices] -= 1
        grads.to_class[:] = p_class @ features
        d_features = p_class.T @ layers.to_class[:, :hidden]
        for to_member, d_member, span in zip(
            layers.to_member, grads.to_member, class_spans
        ):
            np.matmul(p_member[:, span], features[span], out=d_member)
            d_features[span] += p_member[:, span].T @ to_member[:, :hidden]
        return (
            d_features.take(inverse_order, axis=0)
            .reshape(steps, batch_size, hidden)
            .mT.copy()
        )

    return log_probs[inverse_order].reshape(targets.shape), backward


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5


def _softmax_in_place(
    logits: np.ndarray, indices: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Apply softmax to each column in place and return the log-probabilities at ``indices``."""
    logits -= logits.max(axis=0)
    target_logits = logits[indices]
    totals = np.exp(logits, out=logits).sum(axis=0)
    logits *= 1 / totals
    return target_logits - np.log(totals)


def _pack_sequences(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's lane and offset, packing longest first into the least-loaded lane."""
    lane_heap = [
        (0, lane) for lane in range(min(_LANES, lengths.sum() // lengths.max()))
    ]
    lanes, lane_offsets = np.empty((2, len(lengths)), np.int64)
    for doc_index in np.argsort(-lengths):
        offset, lane = lane_offsets[doc_index], lanes[doc_index] = lane_heap[0]
        heapreplace(lane_heap, (offset + int(lengths[doc_index]), lane))
    return lanes, lane_offsets
