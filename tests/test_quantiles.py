import numpy as np
import pyarrow as pa
import pytest

from onwing.operators.arrays import COLUMN_NO, VALUE, stack_columns
from onwing.operators.quantiles import (
    compute_column_quantiles,
    compute_grouped_quantiles,
    compute_bin_edges,
    compute_quantiles,
)
from tests.support import size_limits

QUANTILE_LEVELS = (0, 0.001, 0.25, 0.5, 0.6, 0.99, 1)


def generate_edge_case_columns(n_rows):
    rng = np.random.default_rng(n_rows)
    return {
        "normal": rng.normal(size=n_rows),
        "rising": np.arange(n_rows, dtype=float),
        "falling": -np.arange(n_rows, dtype=float),
        "heavy_tails": rng.standard_cauchy(n_rows) ** 9,
        "one_heavy_value": np.where(rng.random(n_rows) < 0.4, 0.3, rng.random(n_rows)),
        "two_values": np.arange(n_rows) % 2 * 1e300,
        "mostly_null": np.where(
            np.arange(n_rows) % 50 == 0, rng.random(n_rows), np.nan
        ),
        "one_null": np.where(np.arange(n_rows) == 1, np.nan, rng.random(n_rows)),
        "constant": np.full(n_rows, 0.1),
    }


def to_spark_df(spark, columns):
    return spark.createDataFrame(
        pa.table({name: pa.array(x, from_pandas=True) for name, x in columns.items()})
    )


@pytest.mark.parametrize(
    ("n_rows", "task_rows"), [(1, 32768), (6, 32768), (60_000, 32768), (60_000, 200)]
)
def test_column_and_grouped_quantiles_are_exact(spark, n_rows, task_rows):
    columns = generate_edge_case_columns(n_rows)
    df = to_spark_df(spark, columns)
    with size_limits(spark, task_rows, broadcast_rows=task_rows // 100):
        column_quantiles = compute_column_quantiles(df, list(columns), QUANTILE_LEVELS)
        levels = {f"q{index}": level for index, level in enumerate(QUANTILE_LEVELS)}
        grouped = sorted(
            compute_grouped_quantiles(
                stack_columns(df, list(columns)), [COLUMN_NO], VALUE, levels
            ).collect()
        )
    for (name, values), group in zip(columns.items(), grouped, strict=True):
        expected = pytest.approx(np.nanquantile(values, QUANTILE_LEVELS), rel=1e-9)
        assert [quantile.value for quantile in column_quantiles[name]] == expected, name
        assert list(group[2:]) == expected, name


@pytest.mark.parametrize("name", ["normal", "mostly_null", "two_values"])
def test_single_column_quantiles_with_high_or_low_cardinality(
    spark, tight_limits, name
):
    values = generate_edge_case_columns(500)[name]
    assert compute_quantiles(
        to_spark_df(spark, {name: values}), name, QUANTILE_LEVELS
    ) == pytest.approx(np.nanquantile(values, QUANTILE_LEVELS))


def test_bin_edges_are_deduplicated_and_exclude_min_and_max(spark):
    df = to_spark_df(spark, {"x": np.array([0.0] * 4 + [5.0] * 6 + [9.0])})
    assert compute_bin_edges(df, "x", 5) == [5.0]
