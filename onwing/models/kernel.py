"""Kernel support vector regression.

An exact solver needs the full kernel matrix. This module uses the Nystroem approximation with a fixed number of
landmarks (Williams and Seeger, 2001), which makes the model linear in that many features. The epsilon-insensitive
loss is minimised in rounds, with one pass over the data per step. Each round starts with an iteratively reweighted
least squares (IRLS) step, whose Hessian costs O(n_landmarks^2) per row. Quasi-Newton steps (Nocedal, 1980) then
update that Hessian using only gradients. Fits with the same kernel share its evaluation.

All matrices are factorised on the executors, because the threads of many concurrent fits would contend for the
driver's cores.
"""

from __future__ import annotations

import logging
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched, chain
from typing import NamedTuple, Self

import numpy as np

from onwing import cluster
from onwing.models.base import ArrayPredictor, Predictor, Regressor, Trial, grouped
from onwing.models.data import Block, TrainingSet
from onwing.models.passes import conclude_from, sum_over

logger = logging.getLogger(__name__)

KERNELS = ("rbf", "poly", "sigmoid")

_CHUNK_ROWS = 1024
_SAMPLES_PER_LANDMARK = 16
_CLUSTERING_STEPS = 5
_PASSES_PER_ROUND = 6
# Lower bound on a residual's distance from a kink of the loss, as a fraction of the label's standard deviation.
_SMOOTHING = 1e-3


@dataclass(frozen=True)
class KernelPredictor(ArrayPredictor):
    """A kernel model. ``weights`` has one entry per landmark, then the intercept, or is None for an unfitted kernel."""

    kernel: str
    gamma: float
    landmarks: np.ndarray
    weights: np.ndarray | None

    def similarities(self, inputs: np.ndarray) -> np.ndarray:
        products = inputs @ (self.gamma * self.landmarks.T)
        if self.kernel == "poly":
            return products * products * products
        if self.kernel == "sigmoid":
            return np.tanh(products)
        row_norms, landmark_norms = (
            self.gamma * (points**2).sum(axis=1) for points in (inputs, self.landmarks)
        )
        products *= 2
        products -= row_norms[:, None]
        products -= landmark_norms
        return np.exp(products, out=products)

    def predict_array(self, inputs: np.ndarray) -> np.ndarray:
        return self.similarities(inputs) @ self.weights[:-1] + self.weights[-1]


@dataclass(frozen=True)
class SupportVectorRegression(Regressor):
    """Minimises ``|f|^2 / 2 + c * sum(max(0, |error| - epsilon))``.

    ``gamma`` is a number, ``auto`` for 1 / n_inputs, or ``scale`` for 1 / total input variance. A fit that
    is still improving by more than ``tolerance`` per round after ``max_passes`` stops and logs a warning.
    """

    c: float = 10.0
    epsilon: float = 0.1
    kernel: str = "rbf"
    gamma: float | str = "auto"
    n_landmarks: int = 256
    max_passes: int = 100
    tolerance: float = 1e-4
    seed: int = 42

    predictor_type = KernelPredictor

    def __post_init__(self) -> None:
        if self.kernel not in KERNELS:
            raise ValueError(
                f"Unknown kernel {self.kernel!r}; choose from {', '.join(KERNELS)}"
            )

    @property
    def kinship(self) -> Hashable:
        return self.kernel, self.gamma, self.n_landmarks, self.seed

    @classmethod
    def fit_trials(
        cls, data: TrainingSet, trials: Sequence[Trial[Self]]
    ) -> list[Predictor]:
        landmark_keys = {
            (trial.settings.n_landmarks, trial.settings.seed) for trial in trials
        }
        landmarks = {
            key: data.view(("landmarks", *key), partial(_select_landmarks, data, *key))
            for key in landmark_keys
        }
        kernels = {
            svr.kinship: KernelPredictor(
                svr.kernel,
                svr.gamma_for(data),
                landmarks[svr.n_landmarks, svr.seed],
                None,
            )
            for svr in (trial.settings for trial in trials)
        }
        cluster.ship_package(data.spark)
        bases = (
            data.spark.sparkContext.parallelize(kernels.items(), len(kernels))
            .mapValues(_compute_orthonormal_basis)
            .collectAsMap()
        )
        solvers = [
            _Solver(data, t, kernels[t.settings.kinship], bases[t.settings.kinship])
            for t in trials
        ]
        while active := [solver for solver in solvers if not solver.done]:
            _run_solver_pass(
                data, grouped(active, lambda solver: solver.settings.kinship)
            )
        for settings in {solver.settings for solver in solvers if not solver.converged}:
            logger.warning("Stopped before converging: %s", settings)
        return [solver.predictor_at(solver.best.coefficients) for solver in solvers]

    def gamma_for(self, data: TrainingSet) -> float:
        if self.gamma == "scale":
            return 1 / (np.trace(data.training_products().covariance[:-1, :-1]) or 1.0)
        return 1 / data.n_inputs if self.gamma == "auto" else float(self.gamma)


def _select_landmarks(data: TrainingSet, n_landmarks: int, seed: int) -> np.ndarray:
    """Return the k-means centroids of a small sample.

    Centroids approximate the kernel better than randomly chosen rows (Zhang et al., 2008).
    """
    sample = np.unique(
        data.sample_inputs(n_landmarks * _SAMPLES_PER_LANDMARK, seed), axis=0
    )
    centroids = np.random.default_rng(seed).permutation(sample)[:n_landmarks]
    for _ in range(_CLUSTERING_STEPS):
        assignments = ((centroids**2).sum(axis=1) - 2 * sample @ centroids.T).argmin(
            axis=1
        )
        centroids = np.array(
            [
                sample[assignments == cluster_id].mean(axis=0)
                for cluster_id in np.unique(assignments)
            ]
        )
    return centroids


class _EvaluationRequest(NamedTuple):
    """A candidate model and the parameters a task needs to evaluate it."""

    predictor: KernelPredictor
    held_out_fold: int
    epsilon: float
    closest: float
    with_curvature: bool


def _run_solver_pass(data: TrainingSet, teams: Sequence[Sequence[_Solver]]) -> None:
    """Advance the solvers, grouped by kernel, by one pass. All must have completed the same number of passes."""
    solvers = list(chain(*teams))
    evaluate = partial(
        _evaluate_block, teams=[[solver.step for solver in group] for group in teams]
    )
    if solvers[0].starts_round:
        invert = partial(
            _invert_hessians, [(solver.basis, solver.penalty) for solver in solvers]
        )
        sums = conclude_from(
            data.blocks,
            evaluate,
            invert,
            sum(8 * len(solver.basis) ** 2 for solver in solvers),
        )
    else:
        sums = sum_over(data.blocks, evaluate)
    for solver, solver_sums in zip(solvers, batched(sums, 3), strict=True):
        solver.advance(*solver_sums)


def _invert_hessians(
    spaces: Sequence[tuple[np.ndarray, np.ndarray]], sums: list[np.ndarray]
) -> list[np.ndarray]:
    """Replace each loss Hessian in ``sums`` with the objective's inverse Hessian, given its basis and penalty."""
    results = []
    for (basis, penalty), (loss, gradient, hessian) in zip(
        spaces, batched(sums, 3), strict=True
    ):
        results += (
            loss,
            gradient,
            np.linalg.inv(basis.T @ hessian @ basis + np.diag(penalty)),
        )
    return results


def _evaluate_block(
    block: Block, teams: Sequence[Sequence[_EvaluationRequest]]
) -> list[np.ndarray]:
    """Sum the results of :func:`_evaluate_chunk` over a block, for each group of requests that share a kernel."""
    sums = [0.0] * (3 * sum(map(len, teams)))
    for start in range(0, len(block.labels), _CHUNK_ROWS):
        chunk = Block(
            *(values[start : start + _CHUNK_ROWS] for values in vars(block).values())
        )
        for index, value in enumerate(
            chain.from_iterable(_evaluate_chunk(chunk, group) for group in teams)
        ):
            sums[index] += value
    return sums


def _evaluate_chunk(
    chunk: Block, requests: Sequence[_EvaluationRequest]
) -> Iterator[np.ndarray]:
    """Yield each request's loss, gradient with respect to the weights, and Hessian (0 unless requested).

    The loss equals ``(|r - epsilon| + |r + epsilon|) / 2 - epsilon``. The Hessian comes from the quadratics that
    majorise each absolute value at the current residual, so a Newton step with it always lowers the objective.
    """
    predictors, folds, epsilons, min_distances, needs_hessian = zip(*requests)
    features = np.column_stack(
        [predictors[0].similarities(chunk.inputs), np.ones(len(chunk.labels))]
    )
    residuals = (
        np.array([predictor.weights for predictor in predictors]) @ features.T
        - chunk.labels
    )
    train_masks = chunk.folds != np.array(folds)[:, None]
    epsilons = np.array(epsilons)[:, None]

    shifted_residuals = np.array([residuals - epsilons, residuals + epsilons])
    distances = np.maximum(np.abs(shifted_residuals), np.array(min_distances)[:, None])
    slopes = shifted_residuals / distances
    losses = (
        ((slopes * shifted_residuals + distances).mean(axis=0) / 2 - epsilons)
        * train_masks
    ).sum(axis=1)
    gradients = (slopes.mean(axis=0) * train_masks) @ features
    for index, mask in enumerate(train_masks):
        hessian = 0.0
        if needs_hessian[index]:
            weighted_features = features[mask]
            weighted_features *= np.sqrt((1 / distances[:, index, mask]).mean(axis=0))[
                :, None
            ]
            hessian = weighted_features.T @ weighted_features
        yield from (losses[index], gradients[index], hessian)


class _Iterate(NamedTuple):
    """A coefficient vector with its objective value and gradient, both divided by ``c``."""

    coefficients: np.ndarray
    objective: float
    gradient: np.ndarray


class _Solver:
    """Optimiser state for one fit.

    ``proposal`` holds the coefficients to evaluate in the next pass, and ``best`` the current round's best iterate.
    """

    def __init__(
        self,
        data: TrainingSet,
        trial: Trial,
        kernel: KernelPredictor,
        basis: np.ndarray,
    ):
        self.settings = trial.settings
        self.held_out_fold = trial.held_out_fold
        self.kernel = kernel
        self.basis = basis
        label_stats = data.label_summary(trial.held_out_fold)
        self.label_std = label_stats.std or 1.0
        # In this basis, the function's norm equals the norm of its coefficients, excluding the intercept.
        self.penalty = np.append(
            np.full(self.basis.shape[1] - 1, 1 / self.settings.c), 0
        )
        self.proposal = np.append(np.zeros(self.basis.shape[1] - 1), label_stats.mean)
        self.best = self.round_start = _Iterate(
            self.proposal, np.inf, np.zeros_like(self.proposal)
        )
        self.inverse_curvature: np.ndarray | None = None
        self.secants: list[tuple[np.ndarray, np.ndarray]] = []
        self.n_passes, self.converged = 0, False

    @property
    def done(self) -> bool:
        return self.converged or self.n_passes >= self.settings.max_passes

    @property
    def starts_round(self) -> bool:
        """Whether the next pass starts a new round. The first round consists of a single pass."""
        return self.n_passes == 0 or self.n_passes % _PASSES_PER_ROUND == 1

    @property
    def step(self) -> _EvaluationRequest:
        # Rows start with nearly equal weights, which makes the first step a robust least-squares fit.
        min_distance = self.label_std * (_SMOOTHING if self.n_passes else 1)
        predictor = self.predictor_at(self.proposal)
        return _EvaluationRequest(
            predictor,
            self.held_out_fold,
            self.settings.epsilon,
            min_distance,
            self.starts_round,
        )

    def predictor_at(self, coefficients: np.ndarray) -> KernelPredictor:
        return replace(self.kernel, weights=self.basis @ coefficients)

    def advance(
        self, loss: float, gradient: np.ndarray, inverse_hessian: np.ndarray
    ) -> None:
        l2_grad = self.penalty * self.proposal
        current = _Iterate(
            self.proposal,
            l2_grad @ self.proposal / 2 + loss,
            l2_grad + gradient @ self.basis,
        )
        if self.starts_round:
            self.inverse_curvature = inverse_hessian
            self.best, self.round_start, self.secants = current, current, []
        else:
            # A step that overshoots is rejected, but its secant pair is kept and shortens the next step.
            coef_delta = current.coefficients - self.best.coefficients
            grad_delta = current.gradient - self.best.gradient
            if coef_delta @ grad_delta > 0:
                self.secants.append((coef_delta, grad_delta))
            self.best = min(self.best, current, key=lambda iterate: iterate.objective)
        self.n_passes += 1

        if self.starts_round and self.n_passes > 1:
            self.converged = self.best.objective >= self.round_start.objective * (
                1 - self.settings.tolerance
            )
            self.proposal = self.best.coefficients
        else:
            self.proposal = self.best.coefficients - self._newton_step(
                self.best.gradient, len(self.secants)
            )

    def _newton_step(self, gradient: np.ndarray, n_secants: int) -> np.ndarray:
        """Multiply the gradient by the inverse Hessian, BFGS-updated with the round's first ``n_secants`` pairs."""
        if not n_secants:
            return self.inverse_curvature @ gradient
        coef_delta, grad_delta = self.secants[n_secants - 1]
        alpha = coef_delta @ gradient / (coef_delta @ grad_delta)
        direction = self._newton_step(gradient - alpha * grad_delta, n_secants - 1)
        return (
            direction
            + (alpha - grad_delta @ direction / (coef_delta @ grad_delta)) * coef_delta
        )


def _compute_orthonormal_basis(kernel: KernelPredictor) -> np.ndarray:
    """Return an orthonormal basis of the landmarks' function space as weight columns, plus an intercept column."""
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.similarities(kernel.landmarks))
    is_significant = eigenvalues > 1e-10 * max(eigenvalues[-1], 1e-10)
    basis = np.pad(
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant]),
        [(0, 1), (0, 1)],
    )
    basis[-1, -1] = 1
    return basis
