"""A bidirectional LSTM that classifies each block of a page as main text or boilerplate.

Each block is represented by its sum-pooled tag path embeddings, mean-pooled word embeddings and numeric features.
A forward and a backward LSTM process these vectors, so every prediction uses context from the whole page.
"""

from __future__ import annotations

from collections.abc import Sequence
from copy import deepcopy
from dataclasses import dataclass
from itertools import pairwise
from typing import BinaryIO

import numpy as np

from rootward.llm.arrays import lengths_to_offsets, ranges
from rootward.llm.block_features import (
    MEASURES,
    PATH_SLOTS,
    WORD_SLOTS,
    SlotBags,
    BlockFeatures,
)

PATH_WIDTH = 16
WORD_WIDTH = 4
BLOCK_WIDTH = 48
STATE_WIDTH = 32
LEARNING_RATE, TUNING_RATE = 0.005, 0.002

Weights = dict[str, np.ndarray]

_DIRECTIONS = ("forward", "backward")


@dataclass(frozen=True)
class BlockLabeller:
    """Main-text block classifier. The last row of each dense matrix in ``weights`` is its bias."""

    weights: Weights

    @classmethod
    def untrained(cls, seed: int = 0) -> BlockLabeller:
        """Initialize a model. Embeddings start at zero, so names and words unseen in training contribute nothing."""
        rng = np.random.default_rng(seed)
        shapes = {
            "block": (PATH_WIDTH + WORD_WIDTH + MEASURES + 1, BLOCK_WIDTH),
            **dict.fromkeys(
                _DIRECTIONS, (STATE_WIDTH + BLOCK_WIDTH + 1, 4 * STATE_WIDTH)
            ),
            "verdict": (BLOCK_WIDTH + 2 * STATE_WIDTH + 1, 1),
        }
        weights = {
            name: rng.normal(0, shape[0] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        weights |= {
            "paths": np.zeros((PATH_SLOTS, PATH_WIDTH)),
            "words": np.zeros((WORD_SLOTS, WORD_WIDTH)),
        }
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    @classmethod
    def load(cls, file: str | BinaryIO) -> BlockLabeller:
        with np.load(file) as archive:
            return cls(
                {name: values.astype(np.float32) for name, values in archive.items()}
            )

    def save(self, file: str | BinaryIO) -> None:
        np.savez_compressed(
            file,
            **{
                name: values.astype(np.float16) for name, values in self.weights.items()
            },
        )

    def probabilities(self, pages: BlockFeatures) -> np.ndarray:
        """Return the probability that each block is main text."""
        return _ForwardPass(self.weights, pages).probabilities

    def gradients(self, pages: BlockFeatures, labels: np.ndarray) -> Weights:
        """Return the gradients of the mean cross-entropy loss with respect to the weights."""
        return _ForwardPass(self.weights, pages).gradients(labels)


def train(
    batches: Sequence[tuple[BlockFeatures, np.ndarray]],
    epochs: int,
    seed: int = 0,
    pretrained: BlockLabeller | None = None,
) -> BlockLabeller:
    """Train a labeller using Adam with weight decay and a learning rate that decays linearly to zero.

    If ``pretrained`` is given, fine-tune a copy of it at a lower learning rate.
    """
    labeller = deepcopy(pretrained) or BlockLabeller.untrained(seed)
    rng = np.random.default_rng(seed)
    initial_lr = TUNING_RATE if pretrained else LEARNING_RATE
    trainable_rows = dict.fromkeys(labeller.weights, slice(None))
    trainable_rows["paths"] = np.unique(
        np.concatenate([pages.gained.slots for pages, _ in batches])
    )
    first_moments = dict.fromkeys(trainable_rows, 0.0)
    second_moments = dict.fromkeys(trainable_rows, 0.0)
    batch_order = np.concatenate([rng.permutation(len(batches)) for _ in range(epochs)])
    for step, batch_index in enumerate(batch_order, 1):
        lr = initial_lr * (1 - (step - 1) / len(batch_order))
        for name, gradient in labeller.gradients(*batches[batch_index]).items():
            rows = trainable_rows[name]
            weights = labeller.weights[name]
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient[rows]
            second_moments[name] = (
                0.99 * second_moments[name] + 0.01 * gradient[rows] ** 2
            )
            update = (
                first_moments[name]
                / (1 - 0.9**step)
                / (np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-7)
            )
            weights[rows] -= lr * (update + 0.02 * weights[rows])
    return labeller


class _ForwardPass:
    """A forward pass over one batch that caches the activations needed for backpropagation."""

    def __init__(self, weights: Weights, pages: BlockFeatures):
        self._weights, self._pages = weights, pages
        self._word_counts = pages.words.sizes[:, None].astype(np.float32)
        pooled_words = _sum_pool(weights["words"], pages.words) / self._word_counts
        path_deltas = _sum_pool(weights["paths"], pages.gained) - _sum_pool(
            weights["paths"], pages.lost
        )
        self._inputs = np.hstack(
            [_cumsum_per_page(path_deltas, pages.lengths), pooled_words, pages.measures]
        )
        self._blocks = np.tanh(_dense(self._inputs, weights["block"]))
        self._readers = {
            direction: _Lstm(
                weights[direction], self._blocks, pages.lengths, direction == "backward"
            )
            for direction in _DIRECTIONS
        }
        self._context = np.hstack(
            [self._blocks, *(lstm.outputs() for lstm in self._readers.values())]
        )
        self.probabilities = _sigmoid(_dense(self._context, weights["verdict"]))[:, 0]

    def gradients(self, labels: np.ndarray) -> Weights:
        grads = {}
        d_logits = (self.probabilities - labels)[:, None] / len(labels)
        grads["verdict"], d_context = _dense_gradients(
            self._context, self._weights["verdict"], d_logits
        )
        d_blocks, *d_states = np.split(
            d_context, [BLOCK_WIDTH, BLOCK_WIDTH + STATE_WIDTH], axis=1
        )
        for (direction, lstm), d_outputs in zip(self._readers.items(), d_states):
            grads[direction], d_inputs = lstm.gradients(d_outputs)
            d_blocks = d_blocks + d_inputs
        d_blocks *= 1 - self._blocks**2
        grads["block"], d_inputs = _dense_gradients(
            self._inputs, self._weights["block"], d_blocks
        )
        d_paths, d_words, _ = np.split(
            d_inputs, [PATH_WIDTH, PATH_WIDTH + WORD_WIDTH], axis=1
        )
        d_path_deltas = _cumsum_per_page(d_paths[::-1], self._pages.lengths[::-1])[::-1]
        grads |= {
            name: np.zeros(self._weights[name].shape, self._weights[name].dtype)
            for name in ("paths", "words")
        }
        _accumulate_pool_gradients(grads["paths"], self._pages.gained, d_path_deltas)
        _accumulate_pool_gradients(grads["paths"], self._pages.lost, -d_path_deltas)
        _accumulate_pool_gradients(
            grads["words"], self._pages.words, d_words / self._word_counts
        )
        return grads


class _Lstm:
    """A batched LSTM over packed sequences, one per page, with no padding.

    Blocks are sorted by time step, then by descending page length, so the pages still active at each step are
    always a prefix of the previous step's rows.
    """

    def __init__(
        self,
        weights: np.ndarray,
        inputs: np.ndarray,
        lengths: np.ndarray,
        reverse: bool,
    ):
        page_length, step = np.repeat(lengths, lengths), ranges(0, lengths)
        step = page_length - 1 - step if reverse else step
        self._order = np.lexsort((-page_length, step))
        self._steps = [
            slice(start, stop)
            for start, stop in pairwise(lengths_to_offsets(np.bincount(step)))
        ]
        self._weights, self._inputs = weights, inputs[self._order]

        self._gates = _dense(self._inputs, weights[STATE_WIDTH:])
        self._states, self._cells, self._states_before, self._cells_before = np.zeros(
            (4, len(inputs), STATE_WIDTH), inputs.dtype
        )
        state = cell = np.zeros((len(lengths), STATE_WIDTH), inputs.dtype)
        for rows in self._steps:
            state = state[: rows.stop - rows.start]
            cell = cell[: rows.stop - rows.start]
            gates = self._gates[rows]
            self._states_before[rows], self._cells_before[rows] = state, cell
            gates += state @ weights[:STATE_WIDTH]
            gates[:, :-STATE_WIDTH] = _sigmoid(gates[:, :-STATE_WIDTH])
            gates[:, -STATE_WIDTH:] = np.tanh(gates[:, -STATE_WIDTH:])
            input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
            cell = forget_gate * cell + input_gate * candidate
            state = output_gate * np.tanh(cell)
            self._states[rows], self._cells[rows] = state, cell

    def outputs(self) -> np.ndarray:
        return self._in_page_order(self._states)

    def gradients(self, d_outputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight and input gradients, computed by backpropagation through time."""
        d_states = d_outputs[self._order]
        d_gates = np.empty_like(self._gates)
        d_state_next = d_cell_next = d_states[:0]
        for rows in reversed(self._steps):
            input_gate, forget_gate, output_gate, candidate = _split_gates(
                self._gates[rows]
            )
            tanh_cell = np.tanh(self._cells[rows])
            d_state = d_states[rows]
            d_state[: len(d_state_next)] += d_state_next
            d_cell = d_state * output_gate * (1 - tanh_cell**2)
            d_cell[: len(d_cell_next)] += d_cell_next
            d_gates[rows] = np.hstack(
                [
                    d_cell * candidate * input_gate * (1 - input_gate),
                    d_cell * self._cells_before[rows] * forget_gate * (1 - forget_gate),
                    d_state * tanh_cell * output_gate * (1 - output_gate),
                    d_cell * input_gate * (1 - candidate**2),
                ]
            )
            d_state_next = d_gates[rows] @ self._weights[:STATE_WIDTH].T
            d_cell_next = d_cell * forget_gate
        d_weights, d_concat = _dense_gradients(
            np.hstack([self._states_before, self._inputs]), self._weights, d_gates
        )
        return d_weights, self._in_page_order(d_concat[:, STATE_WIDTH:])

    def _in_page_order(self, packed: np.ndarray) -> np.ndarray:
        unpacked = np.empty_like(packed)
        unpacked[self._order] = packed
        return unpacked


def _split_gates(gates: np.ndarray) -> np.ndarray:
    return gates.reshape(len(gates), 4, STATE_WIDTH).swapaxes(0, 1)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _dense(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return inputs @ weights[:-1] + weights[-1]


def _dense_gradients(
    inputs: np.ndarray, weights: np.ndarray, d_outputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.vstack([inputs.T @ d_outputs, d_outputs.sum(axis=0)]),
        d_outputs @ weights[:-1].T,
    )


def _sum_pool(embeddings: np.ndarray, bags: SlotBags) -> np.ndarray:
    sums = np.zeros((len(bags.sizes), embeddings.shape[1]), embeddings.dtype)
    non_empty = np.flatnonzero(bags.sizes)
    sums[non_empty] = np.add.reduceat(
        embeddings.take(bags.slots, axis=0), lengths_to_offsets(bags.sizes)[non_empty]
    )
    return sums


def _cumsum_per_page(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of rows within each page, using float64 to limit rounding error on long pages."""
    sums = np.cumsum(rows, axis=0, dtype=np.float64)
    page_starts = lengths_to_offsets(lengths)[:-1]
    return (
        sums - np.repeat(sums[page_starts] - rows[page_starts], lengths, axis=0)
    ).astype(rows.dtype)


def _accumulate_pool_gradients(
    gradients: np.ndarray, bags: SlotBags, d_pooled: np.ndarray
) -> None:
    """Scatter-add into ``gradients`` one column at a time, since ``np.add.at`` is only fast on 1-D arrays."""
    for column, values in zip(gradients.T, d_pooled.T.astype(gradients.dtype)):
        np.add.at(column, bags.slots, np.repeat(values, bags.sizes))
