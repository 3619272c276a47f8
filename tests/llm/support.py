"""Synthetic test corpora and brute-force reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import combinations

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from onwing.llm.tables import CORPUS_SCHEMAS
from onwing.llm.workspace import BROADCAST_BYTES_CONF_KEY
from onwing.operators.skew import literal_table
from tests.support import size_limits

PYTHON_NODES = re.compile("Python|Pandas|Arrow|ExistingRDD")

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "document",
    "line",
    "bucket",
    "set_id",
    "tokens",
    "whole",
    "lot",
    "rank",
    "group",
    "host",
    "id",
    "vector",
    "label",
    "features",
    "n_words",
    "kept",
    "count",
    "_finding",
    "_record",
    "_entry",
    "_language",
    "_pieces",
    "a.b",
)


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    return literal_table(spark, list(rows), schema)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def generate_words(n_words: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9)))
        for _ in range(n_words)
    ]


def generate_text(n_words: int, seed: object) -> str:
    return " ".join(generate_words(n_words, seed))


def apply_random_edits(words: Sequence[str], n_edits: int, rng: random.Random) -> str:
    edited = list(words)
    for index in rng.sample(range(len(words)), n_edits):
        (edited[index],) = generate_words(1, rng.random())
    return " ".join(edited)


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def brute_force_components(
    n_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[int]:
    """Return the smallest node ID in each node's connected component by checking all pairs."""
    roots = list(range(n_nodes))
    for a, b in combinations(range(n_nodes), 2):
        if roots[a] != roots[b] and has_edge(a, b):
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    return roots


@contextmanager
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Force small tables through the large-table code paths: shuffle joins with salted keys."""
    spark.conf.set(BROADCAST_BYTES_CONF_KEY, 0)
    try:
        with size_limits(spark, task_rows=20, broadcast_rows=3):
            yield
    finally:
        spark.conf.unset(BROADCAST_BYTES_CONF_KEY)


def run_corpus_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in CORPUS_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()
