"""Helpers for building inputs and comparing results."""

from __future__ import annotations

import io
import json
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from onwing import cluster
from onwing.schema import MODEL_INPUTS, TABLE_SCHEMAS
from onwing.sources import scratch


def write_rows(path: Path, table: str, rows: Sequence[dict]) -> None:
    """Write rows to a Parquet file using the input table's schema. Missing fields are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))
        ),
        path,
    )


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables to a directory and return its path. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


@contextmanager
def size_limits(
    spark: SparkSession, task_rows: int, broadcast_rows: int, model_nodes: int = 0
) -> Iterator[None]:
    """Temporarily lower the size limits so that small tables exercise the large-table code paths."""
    settings = {
        cluster.TASK_ROWS_SETTING: task_rows,
        cluster.BROADCAST_ROWS_SETTING: broadcast_rows,
    }
    settings[cluster.MODEL_NODES_SETTING] = model_nodes or cluster.model_nodes(spark)
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: pa.Table, tolerance: float = 1e-8
) -> None:
    """Assert that column names, types and values match, ignoring row and column order. Null and NaN are distinct."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    sortable = [
        field for field in expected.schema if not pa.types.is_nested(field.type)
    ]
    order = [
        (field.name, "ascending")
        for field in sorted(sortable, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(order), expected.sort_by(order)
    for name in expected.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(expected_col.type):
            assert (
                actual_col.is_null().to_pylist() == expected_col.is_null().to_pylist()
            ), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=tolerance,
                err_msg=name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def collect_column(df: DataFrame, name: str, order: str = "reading_id") -> list:
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order])]


def read_json(path: Path) -> dict:
    return json.loads(path.read_text())


def read_csv_folder(directory: Path) -> pd.DataFrame:
    parts = [
        part.read_text().partition("\n")
        for part in sorted(directory.rglob("part-*.csv"))
    ]
    return pd.read_csv(
        io.StringIO(parts[0][0] + "\n" + "".join(body for _, _, body in parts))
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_pandas_readings(data_dir: str) -> pd.DataFrame:
    """Load the readings sorted by ID, with missing and infinite values as NaN. Add ``health_code`` and ``held_out``."""
    readings = pd.read_parquet(f"{data_dir}/readings.parquet").replace(
        [np.inf, -np.inf], np.nan
    )
    splits = pd.read_parquet(f"{data_dir}/split_lists.parquet")
    readings["health_code"] = readings.health_state.map(
        {"critical": 0, "healthy": 2}
    ).fillna(1)
    readings["held_out"] = readings.engine_id.isin(
        splits.engine_id[splits.split_name.isin(["validation", "test"])]
    )
    return readings.sort_values("reading_id", ignore_index=True)


def standardise(
    df: pd.DataFrame, train_df: pd.DataFrame, inputs: Sequence[str] = MODEL_INPUTS
) -> np.ndarray:
    """Mean-impute and standardise using statistics of the imputed training data. Constant columns become 0."""
    train_features = train_df[list(inputs)]
    stddevs = (
        train_features.fillna(train_features.mean())
        .std(ddof=0)
        .where(train_features.nunique() > 1)
    )
    return ((df[list(inputs)] - train_features.mean()) / stddevs).fillna(0).to_numpy()


def ridge_predictions(
    x: np.ndarray, y: np.ndarray, new_x: np.ndarray, alpha: float = 1.0
) -> np.ndarray:
    centred = x - x.mean(axis=0)
    weights = np.linalg.solve(
        centred.T @ centred + alpha * np.eye(x.shape[1]), centred.T @ (y - y.mean())
    )
    return y.mean() + (new_x - x.mean(axis=0)) @ weights


def rmse(errors: np.ndarray | pd.Series) -> float:
    return float(np.sqrt(np.nanmean(np.square(errors))))


def student_t_critical_value(dof: int, confidence: float = 0.95) -> float:
    """Return the two-sided critical value of Student's t-distribution.

    Uses bisection on the finite series in Abramowitz and Stegun, 26.7.3 and 26.7.4.
    """

    def central_probability(angle: float) -> float:
        odd = dof % 2
        term, total = math.cos(angle) ** odd, 0.0
        for power in range(odd, dof - 1, 2):
            total += term
            term *= math.cos(angle) ** 2 * (power + 1) / (power + 2)
        return (
            2 / math.pi * (angle + math.sin(angle) * total)
            if odd
            else math.sin(angle) * total
        )

    low, high = 0.0, math.pi / 2
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if central_probability(mid) < confidence else (low, mid)
    return math.sqrt(dof) * math.tan(low) if dof else math.nan


def list_shuffle_files(spark: SparkSession) -> set[Path]:
    """Return the shuffle data files that a local session has on disk."""
    local_dirs = spark._jsc.env().blockManager().diskBlockManager().localDirsString()
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def list_checkpoint_files(spark: SparkSession) -> set[Path]:
    """Return the checkpoint partition files that a local session has on disk."""
    scratch.get_checkpoint_dir(spark)
    return set(
        Path(urlparse(spark.sparkContext.getCheckpointDir()).path).rglob("part-*")
    )
