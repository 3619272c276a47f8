"""A feed-forward neural network for regression, since MLlib's multilayer perceptron only supports classification.

Rows are hash-partitioned by id into a fixed number of mini-batches. Each step sums one mini-batch's gradient over all
shards and applies an Adam update (Kingma and Ba, 2015), whose moment estimates persist throughout training. The
schedule is therefore independent of the row count, and a given seed yields the same model under any partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise, product
from typing import NamedTuple, Self

import numpy as np

from onwing.models.base import ArrayPredictor, Predictor, Regressor, Trial, grouped
from onwing.models.data import Block, LabelSummary, TrainingSet
from onwing.models.passes import BlockStore, run_iterative

# (activation, derivative) pairs. Each derivative takes the activation's output as its argument.
ACTIVATIONS = {
    "relu": (lambda x: np.maximum(x, 0), lambda y: y > 0),
    "tanh": (np.tanh, lambda y: 1 - y * y),
}

_RATE_DIVISOR, _MOST_RATE_CUTS = 5, 2
_FIRST_MOMENT_DECAY = 0.9
_SECOND_MOMENT_DECAY = 0.999
# Rows per forward and backward pass, small enough for the layer outputs to fit in the CPU cache.
_CHUNK_ROWS = 512


@dataclass(frozen=True)
class Network(ArrayPredictor):
    """A network with all weights and biases in one flat vector. The output layer predicts the standardised label."""

    widths: np.ndarray
    activation: str
    parameters: np.ndarray
    label_mean: float
    label_std: float

    def layers(self, flat: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return views of each layer's weights and biases in ``flat``, which has the same layout as ``parameters``."""
        layers, start = [], 0
        for n_in, n_out in pairwise(self.widths):
            matrix = flat[start : start + (n_in + 1) * n_out].reshape(n_in + 1, n_out)
            layers.append((matrix[:-1], matrix[-1]))
            start += matrix.size
        return layers

    def forward(self, inputs: np.ndarray) -> list[np.ndarray]:
        """Run a forward pass and return the inputs followed by each layer's output."""
        activate, _ = ACTIVATIONS[self.activation]
        *hidden_layers, (output_weights, output_biases) = self.layers(self.parameters)
        outputs = [inputs]
        for weights, biases in hidden_layers:
            outputs.append(activate(outputs[-1] @ weights + biases))
        return [*outputs, outputs[-1] @ output_weights + output_biases]

    def predict_array(self, inputs: np.ndarray) -> np.ndarray:
        return self.label_mean + self.label_std * self.forward(inputs)[-1][:, 0]

    def gradient(
        self, inputs: np.ndarray, labels: np.ndarray, l2: float
    ) -> tuple[np.ndarray, float]:
        """Return the gradient of ``(squared error + l2 * squared weights) / (2 * rows)`` and the squared error.

        The objective measures errors and output weights in the label's units. Both results are divided by the
        label's variance, which does not change the location of any minimum.
        """
        _, derivative = ACTIVATIONS[self.activation]
        *layer_inputs, output = self.forward(inputs)
        errors = delta = output - (labels[:, None] - self.label_mean) / self.label_std
        gradient = np.empty_like(self.parameters)
        layers = list(
            zip(layer_inputs, self.layers(self.parameters), self.layers(gradient))
        )
        for layer_input, (weights, _), (weight_gradient, bias_gradient) in reversed(
            layers
        ):
            penalty = l2 if layer_input is layer_inputs[-1] else l2 / self.label_std**2
            weight_gradient[:] = layer_input.T @ delta + penalty * weights
            bias_gradient[:] = delta.sum(axis=0)
            if layer_input is not inputs:
                delta = delta.dot(weights.T) * derivative(layer_input)
        return gradient / len(labels), float((errors**2).sum())


@dataclass(frozen=True)
class MultilayerPerceptron(Regressor):
    """A multilayer perceptron regressor with early stopping.

    Training stops once the squared error has not improved by a relative ``tolerance`` for ``patience`` epochs.
    With ``adaptive_rate``, the first two plateaus each divide the learning rate by 5 instead.
    """

    hidden_layers: Sequence[int] = (100,)
    activation: str = "relu"
    l2: float = 1e-4
    learning_rate: float = 0.005
    adaptive_rate: bool = False
    n_batches: int = 16
    max_epochs: int = 500
    tolerance: float = 0.015
    patience: int = 3
    seed: int = 42

    predictor_type = Network

    def __post_init__(self) -> None:
        if self.activation not in ACTIVATIONS:
            raise ValueError(
                f"Unknown activation {self.activation!r}; choose from {', '.join(ACTIVATIONS)}"
            )
        object.__setattr__(self, "hidden_layers", tuple(self.hidden_layers))

    @property
    def kinship(self) -> Hashable:
        return self.hidden_layers, self.activation

    @classmethod
    def fit_trials(
        cls, data: TrainingSet, trials: Sequence[Trial[Self]]
    ) -> list[Predictor]:
        """Fit all trials, sharing one training run between those that differ only in ``adaptive_rate``.

        This works because an adaptive-rate run continues from where the constant-rate run stops.
        """
        run_keys = {
            trial: replace(trial, settings=replace(trial.settings, adaptive_rate=False))
            for trial in trials
        }
        runs = {
            run_keys[trial]: trial
            for trial in sorted(trials, key=lambda trial: trial.settings.adaptive_rate)
        }
        label_stats = {
            trial.held_out_fold: data.label_summary(trial.held_out_fold)
            for trial in trials
        }
        snapshots = {}
        for group in grouped(runs.values(), lambda trial: trial.settings.n_batches):
            n_batches = group[0].settings.n_batches
            shards = data.shards(
                ("batched", n_batches), partial(_split_into_minibatches, n_batches)
            )
            learners = [
                _NetworkTrainer(trial, data.n_inputs, label_stats[trial.held_out_fold])
                for trial in group
            ]
            snapshots |= zip(
                map(run_keys.get, group),
                run_iterative(data.spark, shards, partial(_train_networks, learners)),
            )
        return [
            snapshots[run_keys[trial]][-1 if trial.settings.adaptive_rate else 0]
            for trial in trials
        ]


def _split_into_minibatches(n_batches: int, shard: Block) -> list[Block]:
    """Split a shard into mini-batches by row key, using float32, which is much faster and enough for noisy gradients."""
    arrays = (
        shard.keys,
        shard.folds,
        shard.inputs.astype(np.float32),
        shard.labels.astype(np.float32),
    )
    batch_ids = shard.keys % np.uint64(n_batches)
    return [
        Block(*(array[batch_ids == batch_no] for array in arrays))
        for batch_no in range(n_batches)
    ]


def _train_networks(
    learners: Sequence[_NetworkTrainer], shards: BlockStore
) -> list[list[Network]]:
    """Train several networks in lockstep so that they share each pass over the data."""
    while active := [learner for learner in learners if not learner.done]:
        n_bytes = sum(learner.network.parameters.nbytes for learner in active)
        for batch_no in range(active[0].settings.n_batches):
            compute_gradients = partial(
                _compute_gradient_sums,
                [learner.lesson() for learner in active],
                batch_no,
            )
            for learner, sums in zip(active, shards.add_up(compute_gradients, n_bytes)):
                learner.step(sums[:-2], *sums[-2:])
        for learner in active:
            learner.end_epoch()
    return [learner.stops for learner in learners]


class _GradientRequest(NamedTuple):
    network: Network
    held_out_fold: int
    penalty_per_row: float


def _compute_gradient_sums(
    lessons: Sequence[_GradientRequest], batch_no: int, batches: Sequence[Block]
) -> list[np.ndarray]:
    """Return each request's gradient sum, squared error sum and row count over its training rows in one mini-batch."""
    batch = batches[batch_no]
    sums = [np.zeros(len(request.network.parameters) + 2) for request in lessons]
    for indices in grouped(
        range(len(lessons)), lambda index: lessons[index].held_out_fold
    ):
        rows = batch.training_rows(lessons[indices[0]].held_out_fold)
        inputs = batch.inputs[rows]
        labels = batch.labels[rows]
        for start, index in product(range(0, len(labels), _CHUNK_ROWS), indices):
            (network, _, penalty), chunk = lessons[index], slice(
                start, start + _CHUNK_ROWS
            )
            n_rows = len(labels[chunk])
            gradient, squared_error = network.gradient(
                inputs[chunk], labels[chunk], penalty * n_rows
            )
            sums[index][:-2] += n_rows * gradient
            sums[index][-2:] += squared_error, n_rows
    return sums


class _NetworkTrainer:
    """A network and its optimiser state. ``stops`` holds a snapshot from each plateau and from the final epoch."""

    def __init__(
        self,
        trial: Trial[MultilayerPerceptron],
        n_inputs: int,
        label_stats: LabelSummary,
    ):
        self.settings = trial.settings
        self.held_out_fold = trial.held_out_fold
        self.n_rows = label_stats.n_rows
        self.n_steps = self.epoch = self.stalled_epochs = 0
        self.error, self.best_error = 0.0, math.inf
        self.first_moment = self.second_moment = 0.0

        # Glorot uniform initialisation (Glorot and Bengio, 2010).
        widths = np.array([n_inputs, *self.settings.hidden_layers, 1])
        limits = np.concatenate(
            [np.full((a + 1) * b, math.sqrt(6 / (a + b))) for a, b in pairwise(widths)]
        )
        parameters = np.random.default_rng(self.settings.seed).uniform(-limits, limits)
        self.network = Network(
            widths,
            self.settings.activation,
            parameters,
            label_stats.mean,
            label_stats.std or 1.0,
        )
        self.stops = [] if self.settings.max_epochs else [self.network]

    @property
    def done(self) -> bool:
        return (
            self.epoch >= self.settings.max_epochs
            or len(self.stops) > _MOST_RATE_CUTS * self.settings.adaptive_rate
        )

    def lesson(self) -> _GradientRequest:
        network = replace(
            self.network, parameters=self.network.parameters.astype(np.float32)
        )
        return _GradientRequest(
            network, self.held_out_fold, self.settings.l2 / self.n_rows
        )

    def step(
        self, gradient_sum: np.ndarray, squared_error: float, n_rows: float
    ) -> None:
        """Apply one Adam update, skipping empty mini-batches."""
        if not n_rows:
            return
        gradient, self.n_steps, self.error = (
            gradient_sum / n_rows,
            self.n_steps + 1,
            self.error + squared_error,
        )
        self.first_moment += (1 - _FIRST_MOMENT_DECAY) * (gradient - self.first_moment)
        self.second_moment += (1 - _SECOND_MOMENT_DECAY) * (
            gradient**2 - self.second_moment
        )
        direction = self.first_moment / (1 - _FIRST_MOMENT_DECAY**self.n_steps)
        scale = (
            np.sqrt(self.second_moment / (1 - _SECOND_MOMENT_DECAY**self.n_steps))
            + 1e-8
        )
        learning_rate = self.settings.learning_rate / _RATE_DIVISOR ** len(self.stops)
        self.network = replace(
            self.network,
            parameters=self.network.parameters - learning_rate * direction / scale,
        )

    def end_epoch(self) -> None:
        self.epoch, self.stalled_epochs = self.epoch + 1, self.stalled_epochs + 1
        if self.error < self.best_error * (1 - self.settings.tolerance):
            self.best_error, self.stalled_epochs = self.error, 0
        if (
            self.stalled_epochs >= self.settings.patience
            or self.epoch >= self.settings.max_epochs
        ):
            self.stops.append(self.network)
            self.stalled_epochs = 0
        self.error = 0.0
