"""Base classes and interfaces shared by all model families.

A :class:`Regressor` is an immutable set of hyperparameters. Each family fits many :class:`Trial` objects at once, so
the folds and candidates of a hyperparameter search share passes over the data. Each trial produces a
:class:`Predictor` that takes scaled inputs, and a :class:`Model` bundles a predictor with its input scaler.

An *estimates* DataFrame has one row per trial and training row, with the columns ``trial_no``, ``tested`` (whether
the row is in the trial's held-out fold), ``rul`` and ``predicted_rul``.
"""

from __future__ import annotations

import io
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import ClassVar, Generic, Self, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, posexplode

from onwing import cluster
from onwing.models.data import INPUTS, NO_FOLD, Block, InputScaler, TrainingSet
from onwing.models.passes import sum_over
from onwing.operators.arrays import to_matrix, to_vectors
from onwing.operators.folds import FOLD
from onwing.schema import LABEL, PREDICTION
from onwing.sources import files

METADATA_FILE = "model.json"
TRIAL = "trial_no"
TESTED = "tested"

_PARAMETERS_FILE = "parameters.npz"

Settings = TypeVar("Settings", bound="Regressor")


@dataclass(frozen=True)
class Trial(Generic[Settings]):
    """A single training run: its hyperparameters and the fold to hold out."""

    settings: Settings
    held_out_fold: int = NO_FOLD


@dataclass(frozen=True)
class FoldScore:
    """A trial's MSE on its held-out fold and on its training rows, and optionally its held-out MAE.

    ``test_scores`` and ``train_scores`` hold the results of custom scorers on the same two splits.
    """

    n_test: int
    test_mse: float
    train_mse: float
    test_mae: float | None = None
    test_scores: Mapping[str, float | None] = field(default_factory=dict)
    train_scores: Mapping[str, float | None] = field(default_factory=dict)

    @classmethod
    def of_estimates(cls, estimates: DataFrame) -> list[FoldScore]:
        """Compute a score for each trial in an estimates DataFrame, ordered by trial number."""
        metric_exprs = [
            f"count_if({TESTED})",
            f"avg(error * error) FILTER (WHERE {TESTED})",
            f"avg(error * error) FILTER (WHERE NOT {TESTED})",
            f"avg(error) FILTER (WHERE {TESTED})",
        ]
        errors = estimates.withColumn("error", F.abs(col(PREDICTION) - col(LABEL)))
        return [
            cls(*metrics)
            for _, *metrics in sorted(
                errors.groupBy(TRIAL).agg(*map(expr, metric_exprs)).collect()
            )
        ]

    @staticmethod
    def sums(errors: np.ndarray, test_mask: np.ndarray) -> np.ndarray:
        """Compute one block's partial aggregates from its errors and a mask of its held-out rows."""
        test_errors = errors[test_mask]
        train_errors = errors[~test_mask]
        return np.array(
            [
                len(test_errors),
                test_errors @ test_errors,
                np.abs(test_errors).sum(),
                len(train_errors),
                train_errors @ train_errors,
            ]
        )

    @classmethod
    def from_sums(cls, sums: np.ndarray) -> FoldScore:
        n_test, test_sse, test_abs_error_sum, n_train, train_sse = sums.tolist()
        return cls(
            int(n_test),
            test_sse / n_test,
            train_sse / n_train,
            test_abs_error_sum / n_test,
        )


def build_estimates_df(
    df: DataFrame,
    predictions: Column,
    trial_numbers: Sequence[int],
    folds: Sequence[int],
) -> DataFrame:
    """Explode each row's predictions into estimates, given the trial number and held-out fold per array position."""
    exploded_df = df.select(
        FOLD, LABEL, posexplode(predictions).alias("place", PREDICTION)
    )
    trial_expr, fold_expr = (
        f"array({', '.join(map(str, values))})[place]"
        for values in (trial_numbers, folds)
    )
    return exploded_df.selectExpr(
        f"{trial_expr} AS {TRIAL}",
        f"{FOLD} = {fold_expr} AS {TESTED}",
        LABEL,
        PREDICTION,
    )


def grouped[Item](
    items: Iterable[Item], key: Callable[[Item], Hashable]
) -> list[list[Item]]:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return list(groups.values())


def save_arrays(
    spark: SparkSession, model_dir: str, arrays: Mapping[str, object]
) -> None:
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    files.write_bytes(spark, files.join(model_dir, _PARAMETERS_FILE), buffer.getvalue())


def load_arrays(spark: SparkSession, model_dir: str) -> dict[str, np.ndarray]:
    archive = np.load(
        io.BytesIO(files.read_bytes(spark, files.join(model_dir, _PARAMETERS_FILE)))
    )
    return {
        name: array if array.ndim else array.item() for name, array in archive.items()
    }


class Predictor(ABC):
    @abstractmethod
    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_rul`` to a DataFrame that has a unique ``reading_id`` and scaled ``inputs``."""

    @abstractmethod
    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the fitted parameters to the model directory."""

    @classmethod
    @abstractmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load a predictor written by :meth:`save`."""

    def importances(self, n_inputs: int) -> np.ndarray | None:
        """Return feature importances, or ``None`` if the model family does not support them."""
        return None

    @classmethod
    def estimates(
        cls, data: TrainingSet, predictors: Sequence[Self], folds: Sequence[int]
    ) -> DataFrame:
        """Build the estimates DataFrame for predictors that were each fitted with one fold held out."""
        predictions = F.array(PREDICTION)
        trial_dfs = [
            build_estimates_df(
                predictor.predict(data.rows), predictions, [i], [folds[i]]
            )
            for i, predictor in enumerate(predictors)
        ]
        return reduce(DataFrame.union, trial_dfs)

    @classmethod
    def score_folds(
        cls,
        data: TrainingSet,
        predictors: Sequence[Self],
        folds: Sequence[int],
        with_mae: bool = False,
    ) -> list[FoldScore]:
        """Score each predictor on its held-out fold and on its training folds."""
        return FoldScore.of_estimates(cls.estimates(data, predictors, folds))


class ArrayPredictor(Predictor):
    """A predictor that is a dataclass of small arrays and scalars, evaluated with NumPy on Arrow batches."""

    @abstractmethod
    def predict_array(self, inputs: np.ndarray) -> np.ndarray:
        """Return one prediction per row of ``inputs``."""

    def as_column(self, spark: SparkSession, inputs: Column) -> Column:
        cluster.ship_package(spark)

        @arrow_udf("double")
        def predict_batch(vectors: pa.Array) -> pa.Array:
            return pa.array(self.predict_array(to_matrix(vectors)), pa.float64())

        return predict_batch(inputs)

    def predict(self, df: DataFrame) -> DataFrame:
        return df.withColumn(PREDICTION, self.as_column(df.sparkSession, col(INPUTS)))

    def to_arrays(self) -> dict[str, np.ndarray]:
        return vars(self)

    @classmethod
    def from_arrays(cls, arrays: dict[str, np.ndarray]) -> Self:
        return cls(**arrays)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        save_arrays(spark, model_dir, self.to_arrays())

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        return cls.from_arrays(load_arrays(spark, model_dir))

    @classmethod
    def estimates(
        cls, data: TrainingSet, predictors: Sequence[Self], folds: Sequence[int]
    ) -> DataFrame:
        cluster.ship_package(data.spark)

        @arrow_udf("array<double>")
        def predict_all(vectors: pa.Array) -> pa.Array:
            inputs = to_matrix(vectors)
            return to_vectors(
                np.column_stack(
                    [predictor.predict_array(inputs) for predictor in predictors]
                )
            )

        # The UDF is deterministic; marking it otherwise stops the optimiser from re-evaluating it per reference.
        predictions_df = data.rows.withColumn(
            "predictions", predict_all.asNondeterministic()(INPUTS)
        )
        return build_estimates_df(
            predictions_df, col("predictions"), range(len(predictors)), folds
        )

    @classmethod
    def score_folds(
        cls,
        data: TrainingSet,
        predictors: Sequence[Self],
        folds: Sequence[int],
        with_mae: bool = False,
    ) -> list[FoldScore]:
        def compute_error_sums(block: Block) -> list[np.ndarray]:
            errors_by_trial = (
                predictor.predict_array(block.inputs) - block.labels
                for predictor in predictors
            )
            return [
                FoldScore.sums(errors, block.folds == fold)
                for errors, fold in zip(errors_by_trial, folds)
            ]

        return [
            FoldScore.from_sums(sums)
            for sums in sum_over(data.blocks, compute_error_sums)
        ]


class Regressor(ABC):
    predictor_type: ClassVar[type[Predictor]]

    @property
    def kinship(self) -> Hashable:
        """Grouping key for candidates that share computation and are fitted together. Defaults to a single group."""
        return None

    @classmethod
    @abstractmethod
    def fit_trials(
        cls, data: TrainingSet, trials: Sequence[Trial[Self]]
    ) -> list[Predictor]:
        """Fit one predictor per trial."""

    @classmethod
    def score_trials(
        cls, data: TrainingSet, trials: Sequence[Trial[Self]], with_mae: bool = False
    ) -> list[FoldScore]:
        """Fit and score each trial without keeping its predictor."""
        folds = [trial.held_out_fold for trial in trials]
        return cls.predictor_type.score_folds(
            data, cls.fit_trials(data, trials), folds, with_mae
        )

    @classmethod
    def estimate_trials(
        cls, data: TrainingSet, trials: Sequence[Trial[Self]]
    ) -> DataFrame:
        """Fit each trial and return the combined estimates DataFrame."""
        folds = [trial.held_out_fold for trial in trials]
        return cls.predictor_type.estimates(data, cls.fit_trials(data, trials), folds)

    def fit(self, data: TrainingSet) -> Model:
        return Model(self, data.scaler, self.fit_trials(data, [Trial(self)])[0])


@dataclass(frozen=True)
class Model:
    """A fitted remaining useful life model. Load a saved one with :func:`onwing.models.catalog.load_model`."""

    settings: Regressor
    scaler: InputScaler
    predictor: Predictor

    def transform(self, readings: DataFrame) -> DataFrame:
        """Add ``predicted_rul`` to readings that have the model's input columns, which may contain nulls."""
        return self.predictor.predict(self.scaler.with_inputs(readings)).drop(INPUTS)

    def importances(self) -> dict[str, float]:
        """Return feature importances: absolute weights (linear), share of error reduction (trees), otherwise empty."""
        values = self.predictor.importances(len(self.scaler.names))
        return {} if values is None else dict(zip(self.scaler.names, values.tolist()))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model. The metadata file is written last, so its presence indicates a complete save."""
        self.predictor.save(spark, model_dir)
        metadata = {
            "regressor": type(self.settings).__name__,
            "settings": asdict(self.settings),
            "inputs": asdict(self.scaler),
        }
        files.write_json(spark, files.join(model_dir, METADATA_FILE), metadata)

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, families: Iterable[type[Regressor]]
    ) -> Model:
        """Load a saved model from one of the given families. Raises ``FileNotFoundError`` if it does not exist."""
        metadata = files.read_json(spark, files.join(model_dir, METADATA_FILE))
        settings = {family.__name__: family for family in families}[
            metadata["regressor"]
        ](**metadata["settings"])
        return cls(
            settings,
            InputScaler(**metadata["inputs"]),
            settings.predictor_type.load(spark, model_dir),
        )
