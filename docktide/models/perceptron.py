"""Per-task NumPy training and inference for a ReLU regression network whose parameters are one flat vector."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Adam's beta1, beta2 and epsilon (Kingma and Ba, 2015).
FIRST_DECAY = 0.9
SECOND_DECAY = 0.999
ADAM_PADDING = 1e-8
# Batches go through the layers in chunks of about this many rows, which fit in the CPU cache.
RUN_ROWS = 512


class TrainingConfig(NamedTuple):
    """Per-shard training settings: layer sizes from the input to the single output, and Adam hyperparameters."""

    sizes: tuple[int, ...]
    learning_rate: float
    penalty: float
    batch_rows: int
    seed: int
    max_epochs: int


class Buffers:
    """Preallocated arrays for the hidden layers' outputs and deltas on up to ``rows`` rows, reused across batches."""

    def __init__(self, sizes: Sequence[int], rows: int, dtype: np.dtype):
        self.outputs = [np.empty((rows, size), dtype) for size in sizes[1:-1]]
        self.deltas = [np.empty_like(output) for output in self.outputs]
        # np.maximum is several times faster against an array than against a scalar.
        self.zeros = [np.zeros_like(output[: 2 * RUN_ROWS]) for output in self.outputs]


def initial_parameters(sizes: Sequence[int], seed: int) -> np.ndarray:
    """Return a flat parameter vector with Glorot uniform initialization."""
    uniform = np.random.default_rng(seed).uniform
    layers = [
        uniform(-1, 1, (n_in + 1) * n_out) * np.sqrt(6 / (n_in + n_out))
        for n_in, n_out in pairwise(sizes)
    ]
    return np.concatenate(layers).astype(np.float32)


def predict(
    parameters: np.ndarray, sizes: Sequence[int], inputs: np.ndarray
) -> np.ndarray:
    layers = list(_unpack_layers(parameters, sizes))
    buffers = Buffers(sizes, 2 * RUN_ROWS, np.result_type(parameters, inputs))
    return np.concatenate(
        [
            _forward_pass(layers, inputs[chunk], buffers)[-1][:, 0]
            for chunk in _chunk_slices(len(inputs))
        ]
    )


def loss_and_gradient(
    parameters: np.ndarray,
    sizes: Sequence[int],
    inputs: np.ndarray,
    targets: np.ndarray,
    penalty: float,
    buffers: Buffers | None = None,
) -> tuple[float, np.ndarray]:
    """Return the L2-regularized loss, ``(MSE + penalty * sum(weights**2)) / 2``, and its gradient."""
    layers = list(_unpack_layers(parameters, sizes))
    buffers = buffers or Buffers(sizes, len(inputs), np.result_type(parameters, inputs))
    *layer_inputs, output = _forward_pass(layers, inputs, buffers)
    error = output - targets[:, None]
    deltas = [*(delta[: len(inputs)] for delta in buffers.deltas), error / len(targets)]
    for chunk in _chunk_slices(len(inputs)):
        for layer_idx in range(len(layers) - 1, 0, -1):
            delta = np.dot(
                deltas[layer_idx][chunk],
                layers[layer_idx][0].T,
                out=deltas[layer_idx - 1][chunk],
            )
            delta *= layer_inputs[layer_idx][chunk] > 0

    loss = np.mean(error**2) / 2
    gradient = np.empty_like(parameters)
    by_layer = list(zip(layer_inputs, deltas, layers, _unpack_layers(gradient, sizes)))
    for layer_input, delta, (weights, _), (weight_grad, bias_grad) in reversed(
        by_layer
    ):
        loss += penalty * np.vdot(weights, weights) / 2
        np.matmul(layer_input.T, delta, out=weight_grad)
        weight_grad += penalty * weights
        bias_grad[:] = delta.sum(axis=0)
    return float(loss), gradient


def train_epoch(
    config: TrainingConfig,
    state: np.ndarray,
    epoch: int,
    rows: np.ndarray,
    train_indices: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Run one Adam epoch over the shuffled rows at ``train_indices``. Return the updated state and the summed loss.

    Each row starts with its features, followed by its target. ``epoch`` is zero-based.
    """
    state = state.copy()
    loss_sum = 0.0
    n_features = config.sizes[0]
    order = np.random.default_rng([config.seed, epoch]).permutation(train_indices)
    batch_starts = range(0, len(order), config.batch_rows)
    buffers = Buffers(
        config.sizes, min(config.batch_rows, len(order)), np.result_type(state, rows)
    )
    for step, batch_start in enumerate(
        batch_starts, start=epoch * len(batch_starts) + 1
    ):
        batch = rows.take(order[batch_start : batch_start + config.batch_rows], axis=0)
        inputs = batch[:, :n_features]
        targets = batch[:, n_features]
        penalty = config.penalty / len(batch)
        loss, gradient = loss_and_gradient(
            state[0], config.sizes, inputs, targets, penalty, buffers
        )
        _adam_step(state, gradient, step, config.learning_rate)
        loss_sum += loss * len(batch)
    return state, loss_sum


def _adam_step(
    state: np.ndarray, gradient: np.ndarray, step: int, learning_rate: float
) -> None:
    """Apply one Adam update in place. The rows of ``state`` are the parameters, first moment and second moment."""
    parameters, first_moment, second_moment = state
    first_moment += (1 - FIRST_DECAY) * (gradient - first_moment)
    second_moment += (1 - SECOND_DECAY) * (gradient**2 - second_moment)
    step_size = (
        learning_rate * (1 - SECOND_DECAY**step) ** 0.5 / (1 - FIRST_DECAY**step)
    )
    parameters -= step_size * first_moment / (np.sqrt(second_moment) + ADAM_PADDING)


def _unpack_layers(
    parameters: np.ndarray, sizes: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each layer's weights and biases as views into ``parameters``."""
    start = 0
    for n_in, n_out in pairwise(sizes):
        layer = parameters[start : start + (n_in + 1) * n_out].reshape(n_in + 1, n_out)
        start += layer.size
        yield layer[:-1], layer[-1]


def _chunk_slices(rows: int) -> list[slice]:
    """Return consecutive slices of ``RUN_ROWS`` rows. The last slice also includes the remainder."""
    starts = range(0, max(rows - RUN_ROWS, 0) + 1, RUN_ROWS)
    return [slice(*bounds) for bounds in pairwise([*starts, rows])]


def _forward_pass(
    layers: Sequence[tuple[np.ndarray, ...]], inputs: np.ndarray, buffers: Buffers
) -> list[np.ndarray]:
    activations = [inputs, *(output[: len(inputs)] for output in buffers.outputs)]
    for chunk in _chunk_slices(len(inputs)):
        for (weights, biases), (layer_input, layer_output), zeros in zip(
            layers, pairwise(activations), buffers.zeros
        ):
            output = np.matmul(layer_input[chunk], weights, out=layer_output[chunk])
            output += biases
            np.maximum(output, zeros[: len(output)], out=output)
    weights, biases = layers[-1]
    return [*activations, activations[-1] @ weights + biases]
