"""Test that boosters with different minimum node sizes share trees and still match independent fits."""

import pytest

from onwing.models import passes, tuning
from onwing.models.boosting import GradientBoosting
from onwing.models.data import TrainingSet
from onwing.models.passes import conclude_from
from tests.support import size_limits


def readings(spark, label_expr):
    inputs = spark.range(600).selectExpr(
        "id", "double(id % 20) AS x", "double(id DIV 20) AS y"
    )
    return inputs.selectExpr(
        "id AS reading_id", "int(id % 3) AS fold_no", "x", "y", f"{label_expr} AS rul"
    )


def test_non_binding_node_size_limits_add_no_extra_passes(spark, monkeypatch):
    calls = []
    monkeypatch.setattr(
        passes, "conclude_from", lambda *args: calls.append(1) or conclude_from(*args)
    )
    limits = [(2, 2), (5, 1), (10, 4)]
    candidates = [
        GradientBoosting(2, max_depth=2, min_split=split, min_leaf=leaf)
        for split, leaf in limits
    ]
    with size_limits(spark, 50, 3), TrainingSet(
        readings(spark, "x + y"), ["x", "y"]
    ) as data:
        first, *others = tuning.cross_validate(data, candidates)
    assert all(other.folds == first.folds for other in others)
    assert len(calls) == 4


@pytest.mark.parametrize("task_rows", [32768, 50], ids=["one shard", "two shards"])
def test_candidates_with_binding_node_size_limits_match_independent_fits(
    spark, task_rows
):
    """The first stump splits on the step in x; the second on the spike in y, unless a node size limit prevents it."""
    configs = [(3, 2, 1), (1, 2, 30), (3, 2, 30), (2, 2, 100), (2, 500, 1), (2, 10, 4)]
    candidates = [
        GradientBoosting(n, 1.0, 1, None, split, leaf, row_fraction=0.9)
        for n, split, leaf in configs
    ]
    df = readings(spark, "IF(x > 9, 1000, 0) + IF(y = 29, 300, 0) + sin(id)")
    with size_limits(spark, task_rows, 3), TrainingSet(df, ["x", "y"]) as data:
        results = tuning.cross_validate(data, candidates)
        assert results == [
            tuning.cross_validate(data, [candidate])[0] for candidate in candidates
        ]
    assert (
        results[0].mean_mse
        < 1
        < results[2].mean_mse
        < results[1].mean_mse
        < results[4].mean_mse
    )
