"""A gated recurrent network (Cho et al., 2014) with a class-factored softmax, in NumPy.

Each task concatenates its documents and splits them into lanes (parallel sequences in a batch), which are processed
one window at a time. The hidden state carries over between windows and is reset at the start of each document.
Backpropagation through time is truncated at window boundaries. Within a window, arrays have the axes
(step, unit, lane), so that each gate is contiguous in memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np

BPTT_WINDOW = 16
MAX_BATCH_SIZE = 768
_MIN_UPDATES = 48
# The class logits for this many hidden states fit in one CPU core's cache.
_STATES_PER_CHUNK = 512
_ADAM_DECAYS, _ADAM_EPSILON = (0.9, 0.99), 1e-4


class LayerViews(NamedTuple):
    """Named views into a flat weight or gradient vector. The last column of each output layer is its bias."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    to_class: np.ndarray
    to_symbol: np.ndarray


class _ForwardCache(NamedTuple):
    """Activations saved from a window's forward pass for use in the backward pass."""

    inputs: np.ndarray
    embedded: np.ndarray
    carried: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    before: np.ndarray
    after: np.ndarray


@dataclass(frozen=True)
class GruNetwork:
    """A GRU language model that predicts the next symbol's class, then the symbol within that class.

    Documents are passed as concatenated ``symbols`` with their boundary ``offsets``. Documents must not be empty.

    Attributes:
        class_bounds: class ``c`` contains the symbols from ``class_bounds[c]`` up to ``class_bounds[c + 1]``.
        width: the number of hidden units.
    """

    class_bounds: np.ndarray
    width: int
    weights: np.ndarray

    @classmethod
    def from_frequencies(
        cls, frequencies: np.ndarray, n_classes: int, width: int, seed: int = 0
    ) -> GruNetwork:
        """Initialize an untrained network whose predictions approximate ``frequencies``, given in descending order.

        Classes have equal total square-root frequency, so frequent symbols fall in small classes that are cheap to score.
        """
        sqrt_cumsum = np.sqrt(frequencies).cumsum()
        class_starts = np.searchsorted(
            sqrt_cumsum, np.linspace(0, sqrt_cumsum[-1], n_classes, endpoint=False)
        )
        class_bounds = np.append(np.unique(class_starts), len(frequencies))
        n_params = sum(map(math.prod, _shapes(class_bounds, width)))
        network = cls(class_bounds, width, np.zeros(n_params, np.float32))
        layers = network.layers(network.weights)
        rng = np.random.default_rng(seed)
        for layer in (layers.embedding, layers.from_input, layers.from_state):
            layer[:] = rng.normal(0, width**-0.5, layer.shape)
        # Spread the update gate biases so that initial memory timescales range from one word to a few dozen.
        layers.gate_bias[width : 2 * width, 0] = np.linspace(-1, 2, width)
        layers.to_class[:, -1] = np.log(
            np.add.reduceat(frequencies, class_bounds[:-1]) / frequencies.sum()
        )
        layers.to_symbol[:, -1] = np.log(frequencies / frequencies.sum())
        return network

    def layers(self, vector: np.ndarray) -> LayerViews:
        """Split a flat vector with the same layout as the weights into per-layer views."""
        shapes = _shapes(self.class_bounds, self.width)
        parts = np.split(vector, np.cumsum([math.prod(shape) for shape in shapes])[:-1])
        return LayerViews(*(part.reshape(shape) for part, shape in zip(parts, shapes)))

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the total log-likelihood (natural log) of each document."""
        lane_offsets = np.unique(
            offsets[
                np.searchsorted(
                    offsets, np.linspace(0, len(symbols), MAX_BATCH_SIZE + 1)
                )
            ]
        )
        layers = self.layers(self.weights)
        log_probs = np.empty(len(symbols))
        for positions, indices, cache in self._windows(
            layers, symbols, offsets, lane_offsets, BPTT_WINDOW * MAX_BATCH_SIZE
        ):
            log_probs[positions] = self._predict(
                layers,
                _gather_states_with_bias(cache.after, indices),
                symbols[positions],
            )[0]
        return np.add.reduceat(log_probs, offsets[:-1])

    def gradients(
        self, symbols: np.ndarray, offsets: np.ndarray, n_lanes: int
    ) -> Iterator[np.ndarray]:
        """Yield the gradient of each window's mean loss. In-place weight updates take effect from the next window."""
        lane_offsets = np.unique(
            np.linspace(0, len(symbols), n_lanes + 1).astype(np.int64)
        )
        layers = self.layers(self.weights)
        for positions, indices, cache in self._windows(
            layers, symbols, offsets, lane_offsets
        ):
            gradient = np.zeros(len(self.weights), self.weights.dtype)
            grads = self.layers(gradient)
            d_states = np.zeros((self.width, cache.inputs.size), gradient.dtype)
            _, d_gathered = self._predict(
                layers,
                _gather_states_with_bias(cache.after, indices),
                symbols[positions],
                grads,
            )
            for state_row, gathered_row in zip(d_states, d_gathered):
                state_row[indices] = gathered_row
            _backward(
                layers,
                cache,
                d_states.reshape(self.width, BPTT_WINDOW, -1).transpose(1, 0, 2),
                grads,
            )
            yield np.divide(gradient, len(indices), out=gradient)

    def trained(
        self, symbols: np.ndarray, offsets: np.ndarray, lr_range: tuple[float, float]
    ) -> GruNetwork:
        """Return a copy trained for one epoch with Adam, interpolating the learning rate linearly over ``lr_range``.

        Small inputs use fewer lanes to ensure enough updates. Those updates are noisier, so the rate is scaled down.
        """
        network = replace(self, weights=self.weights.copy())
        n_lanes = min(
            math.ceil(len(symbols) / (BPTT_WINDOW * _MIN_UPDATES)), MAX_BATCH_SIZE
        )
        n_updates = math.ceil(len(symbols) / (BPTT_WINDOW * n_lanes))
        (beta1, beta2), (moment1, moment2) = _ADAM_DECAYS, np.zeros(
            (2, len(self.weights)), self.weights.dtype
        )
        for step, gradient in enumerate(
            network.gradients(symbols, offsets, n_lanes), 1
        ):
            # The moments are stored as decayed sums. Folding their normalization into the scalars saves array passes.
            moment1 *= beta1
            moment1 += gradient
            moment2 *= beta2
            moment2 += np.square(gradient, out=gradient)
            moment1_scale, moment2_scale = (
                (1 - beta) / (1 - beta**step) for beta in _ADAM_DECAYS
            )
            lr = float(np.interp(step, (1, n_updates + 1), lr_range)) * math.sqrt(
                n_lanes / MAX_BATCH_SIZE
            )
            update = np.sqrt(moment2, out=gradient)
            update += _ADAM_EPSILON / math.sqrt(moment2_scale)
            np.divide(moment1, update, out=update)
            update *= lr * moment1_scale / math.sqrt(moment2_scale)
            network.weights[:] -= update
        return network

    def _windows(
        self,
        layers: LayerViews,
        symbols: np.ndarray,
        offsets: np.ndarray,
        lane_offsets: np.ndarray,
        target_size: int = 0,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, _ForwardCache]]:
        """Yield each window's target positions sorted by symbol, their flat indices in it, and its forward cache.

        When only a few long lanes remain, the window is extended to hold about ``target_size`` symbols.
        """
        inputs = np.roll(symbols, 1)
        inputs[offsets[:-1]] = len(layers.embedding) - 1
        longest_first = np.argsort(-np.diff(lane_offsets), kind="stable")
        starts = lane_offsets[:-1][longest_first]
        ends = lane_offsets[1:][longest_first]
        state = np.zeros((self.width, len(starts)), self.weights.dtype)
        while n_active := np.count_nonzero(starts < ends):
            n_steps = max(
                BPTT_WINDOW, min(target_size // n_active, ends[0] - starts[0])
            )
            positions = starts[:n_active] + np.arange(n_steps)[:, None]
            cache = _forward(
                layers, inputs.take(positions, mode="clip"), state[:, :n_active]
            )
            state, starts = cache.after[-1], starts + n_steps
            indices = np.flatnonzero(positions < ends[:n_active])
            indices = indices[
                np.argsort(symbols[positions.ravel()[indices]], kind="stable")
            ]
            yield positions.ravel()[indices], indices, cache

    def _predict(
        self,
        layers: LayerViews,
        states: np.ndarray,
        targets: np.ndarray,
        grads: LayerViews | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return log probabilities of sorted ``targets``. Given ``grads``, fill it and also return state gradients."""
        target_offsets = np.searchsorted(targets, self.class_bounds)
        classes = np.arange(len(target_offsets) - 1).repeat(np.diff(target_offsets))
        log_probs = np.zeros(len(targets), states.dtype)
        d_states = grads and np.zeros_like(states[:-1])

        def add_log_probs(
            layer_name: str, rows: slice, columns: slice, labels: np.ndarray
        ) -> None:
            grad_buffers = grads and (
                getattr(grads, layer_name)[rows],
                d_states[:, columns],
            )
            log_probs[columns] += _softmax_log_probs(
                getattr(layers, layer_name)[rows],
                states[:, columns],
                labels[columns],
                grad_buffers,
            )

        for start in range(0, len(targets), _STATES_PER_CHUNK):
            add_log_probs(
                "to_class",
                slice(None),
                slice(start, start + _STATES_PER_CHUNK),
                classes,
            )
        index_in_class = targets - self.class_bounds[classes]
        for (low, high), (start, end) in zip(
            pairwise(self.class_bounds.tolist()), pairwise(target_offsets.tolist())
        ):
            if high - low > 1 and end > start:
                add_log_probs(
                    "to_symbol", slice(low, high), slice(start, end), index_in_class
                )
        return log_probs, d_states


def _shapes(class_bounds: np.ndarray, width: int) -> list[tuple[int, ...]]:
    """Return the shapes of the :class:`LayerViews` fields. The last embedding row is the start-of-document token."""
    n_classes = len(class_bounds) - 1
    n_symbols = int(class_bounds[-1])
    recurrent = [
        (n_symbols + 1, width),
        (3 * width, width),
        (3 * width, width),
        (3 * width, 1),
    ]
    return [*recurrent, (n_classes, width + 1), (n_symbols, width + 1)]


def _gather_states_with_bias(states: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather a window's hidden states at the given flat indices, and append a constant bias unit of 1 to each."""
    gathered = np.ones((states.shape[1] + 1, len(indices)), states.dtype)
    for unit, row in enumerate(gathered[:-1]):
        states[:, unit].take(indices, out=row, mode="clip")
    return gathered


def _forward(
    layers: LayerViews, inputs: np.ndarray, state: np.ndarray
) -> _ForwardCache:
    width = len(state)
    embedded = layers.embedding.take(inputs, axis=0)
    carry_mask = (inputs != len(layers.embedding) - 1).astype(state.dtype)
    gates = np.empty((len(inputs), 3, *state.shape), state.dtype)
    candidate_proj, prev_states, next_states = np.empty(
        (3, len(inputs), *state.shape), state.dtype
    )
    bias = layers.gate_bias.repeat(inputs.shape[1], axis=1)
    for step, step_gates in enumerate(gates):
        flat_gates = np.matmul(
            layers.from_input, embedded[step].T, out=step_gates.reshape(3 * width, -1)
        )
        flat_gates += bias
        state = np.multiply(state, carry_mask[step], out=prev_states[step])
        state_proj = (layers.from_state @ state).reshape(step_gates.shape)
        candidate_proj[step] = state_proj[2]
        sigmoid_gates, (reset, update, candidate) = step_gates[:2], step_gates
        sigmoid_gates += state_proj[:2]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        candidate += reset * state_proj[2]
        np.tanh(candidate, out=candidate)
        state = np.subtract(state, candidate, out=next_states[step])
        state *= update
        state += candidate
    return _ForwardCache(
        inputs, embedded, carry_mask, gates, candidate_proj, prev_states, next_states
    )


def _backward(
    layers: LayerViews, cache: _ForwardCache, d_states: np.ndarray, grads: LayerViews
) -> None:
    """Backpropagate through time over one window, writing the weight gradients to ``grads``."""
    d_embedded = np.empty_like(cache.after)
    d_gates = np.empty_like(cache.gates[0])
    d_next = 0
    d_flat_gates = d_gates.reshape(len(layers.from_input), -1)
    ones = np.ones_like(cache.carried[0])
    for step in reversed(range(len(cache.gates))):
        reset, update, candidate = cache.gates[step]
        d_state = d_states[step] + d_next
        d_prev_direct = d_state * update
        d_candidate = d_state - d_prev_direct
        np.multiply(d_candidate, 1 - candidate * candidate, out=d_gates[2])
        np.multiply(
            d_candidate * (cache.before[step] - candidate), 2 * update, out=d_gates[1]
        )
        d_candidate_proj = d_gates[2] * reset
        np.multiply(
            d_candidate_proj * cache.recalled[step], 2 - 2 * reset, out=d_gates[0]
        )
        grads.from_input[:] += d_flat_gates @ cache.embedded[step]
        grads.gate_bias[:, 0] += d_flat_gates @ ones
        np.matmul(layers.from_input.T, d_flat_gates, out=d_embedded[step])
        d_gates[2] = d_candidate_proj
        grads.from_state[:] += d_flat_gates @ cache.before[step].T
        d_next = (d_prev_direct + layers.from_state.T @ d_flat_gates) * cache.carried[
            step
        ]
    inputs = cache.inputs.ravel().astype(np.int64)
    for unit in range(d_embedded.shape[1]):
        grads.embedding[:, unit] = np.bincount(
            inputs, d_embedded[:, unit].ravel(), len(grads.embedding)
        )


def _softmax_log_probs(
    weights: np.ndarray,
    states: np.ndarray,
    labels: np.ndarray,
    grads: tuple[np.ndarray, np.ndarray] | None,
) -> np.ndarray:
    """Return the log probability of each column's label, adding weight and state gradients to ``grads`` if given.

    The logits matrix is by far the largest array, so passes over it are minimized. The maximum is subtracted only if
    the exponentials risk overflow or underflow, and normalization is applied to the smaller arrays instead.
    """
    label_indices = labels * len(labels) + np.arange(len(labels))
    for subtract_max in (False, True):
        logits = weights @ states
        if subtract_max:
            logits -= logits.max(axis=0)
        label_logits = logits.take(label_indices)
        with np.errstate(over="ignore"):
            exp_sums = np.exp(logits, out=logits).sum(axis=0)
        if 1e-20 < exp_sums.min() and exp_sums.max() < 1e20:
            break
    if grads:
        (d_weights, d_states), inv_exp_sums = grads, 1 / exp_sums
        logits.ravel()[label_indices] -= exp_sums
        d_weights += logits @ (states * inv_exp_sums).T
        d_states += weights[:, :-1].T @ logits * inv_exp_sums
    return label_logits - np.log(exp_sums)
