"""Registry of model families, each with its default hyperparameters and search space."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from onwing.models.base import Model, Regressor
from onwing.models.boosting import GradientBoosting
from onwing.models.forest import ExtraTrees, RandomForest
from onwing.models.kernel import KERNELS, SupportVectorRegression
from onwing.models.linear import ElasticNet, Lasso, Ridge
from onwing.models.neighbours import NearestNeighbours
from onwing.models.network import MultilayerPerceptron
from onwing.models.tuning import SearchSpace


@dataclass(frozen=True)
class ModelFamily:
    default: Regressor
    space: SearchSpace


# Hyperparameter values shared by several search spaces.
_TREE_COUNTS = (100, 200, 300)
_FOREST_DEPTHS = (10, 20, 30, None)
_LEARNING_RATES = (0.01, 0.1, 0.2)
_MIN_SPLIT_SIZES = (2, 5, 10)
_MIN_LEAF_SIZES = (1, 2, 4)
_SAMPLE_FRACTIONS = (0.8, 0.9, 1.0)
_L1_PENALTIES = (0.001, 0.01, 0.1, 1.0, 10.0)

FAMILIES = {
    "random_forest": ModelFamily(
        RandomForest(),
        SearchSpace(
            {
                "n_trees": _TREE_COUNTS,
                "max_depth": _FOREST_DEPTHS,
                "min_split": _MIN_SPLIT_SIZES,
                "min_leaf": _MIN_LEAF_SIZES,
                "split_inputs": ("sqrt", "log2", "all"),
            }
        ),
    ),
    "gradient_boosting": ModelFamily(
        GradientBoosting(),
        SearchSpace(
            {
                "n_trees": _TREE_COUNTS,
                "learning_rate": _LEARNING_RATES,
                "max_depth": (3, 5, 7),
                "min_split": _MIN_SPLIT_SIZES,
                "min_leaf": _MIN_LEAF_SIZES,
            }
        ),
    ),
    "extra_trees": ModelFamily(
        ExtraTrees(),
        SearchSpace(
            {
                "n_trees": _TREE_COUNTS,
                "max_depth": _FOREST_DEPTHS,
                "min_split": _MIN_SPLIT_SIZES,
                "min_leaf": _MIN_LEAF_SIZES,
            }
        ),
    ),
    "ridge": ModelFamily(
        Ridge(),
        SearchSpace({"alpha": (0.1, 1.0, 10.0, 100.0, 1000.0)}, exhaustive=True),
    ),
    "lasso": ModelFamily(
        Lasso(), SearchSpace({"alpha": _L1_PENALTIES}, exhaustive=True)
    ),
    "elastic_net": ModelFamily(
        ElasticNet(),
        SearchSpace(
            {"alpha": _L1_PENALTIES, "l1_ratio": (0.1, 0.3, 0.5, 0.7, 0.9)},
            exhaustive=True,
        ),
    ),
    "svr": ModelFamily(
        SupportVectorRegression(),
        SearchSpace(
            {
                "c": (0.1, 1.0, 10.0, 100.0),
                "gamma": ("scale", "auto", 0.001, 0.01, 0.1),
                "kernel": KERNELS,
            }
        ),
    ),
    "knn": ModelFamily(
        NearestNeighbours(),
        SearchSpace(
            {"k": (3, 5, 7, 9, 11), "weighting": ("uniform", "distance")},
            exhaustive=True,
        ),
    ),
    "mlp": ModelFamily(
        MultilayerPerceptron(),
        SearchSpace(
            {
                "hidden_layers": ((50,), (100,), (50, 50), (100, 50)),
                "activation": ("relu", "tanh"),
                "adaptive_rate": (False, True),
                "l2": (0.0001, 0.001, 0.01),
            }
        ),
    ),
    "subsampled_boosting": ModelFamily(
        GradientBoosting(max_depth=5, row_fraction=0.8, input_fraction=0.8),
        SearchSpace(
            {
                "n_trees": _TREE_COUNTS,
                "max_depth": (3, 5, 7),
                "learning_rate": _LEARNING_RATES,
                "row_fraction": _SAMPLE_FRACTIONS,
                "input_fraction": _SAMPLE_FRACTIONS,
            }
        ),
    ),
    "leaf_limited_boosting": ModelFamily(
        GradientBoosting(max_depth=10, max_leaves=31, min_leaf=20),
        SearchSpace(
            {
                "n_trees": _TREE_COUNTS,
                "max_depth": (5, 10, 15),
                "learning_rate": _LEARNING_RATES,
                "max_leaves": (31, 50, 100),
                "row_fraction": _SAMPLE_FRACTIONS,
            }
        ),
    ),
}


def select_families(names: Sequence[str] | None = None) -> dict[str, ModelFamily]:
    """Return the named model families, or all of them by default. Raises ``ValueError`` for unknown names."""
    unknown = [name for name in names or () if name not in FAMILIES]
    if unknown:
        raise ValueError(
            f"Unknown model families: {', '.join(unknown)}; choose from {', '.join(FAMILIES)}"
        )
    return {name: FAMILIES[name] for name in names or FAMILIES}


def load_model(spark: SparkSession, model_dir: str) -> Model:
    """Load a model of any family saved by :meth:`Model.save`. Raises ``FileNotFoundError`` if it is missing."""
    return Model.load(
        spark, model_dir, [type(family.default) for family in FAMILIES.values()]
    )
