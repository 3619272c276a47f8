"""Distributed scoring for a model too large to collect or broadcast, stored as a table of size-bounded parts."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from onwing import cluster
from onwing.models.data import INPUTS
from onwing.operators.arrays import to_matrix
from onwing.operators.skew import SALT, salt_skewed_keys
from onwing.schema import ROW_ID

PART = "part_no"
TOTAL = "_total_of_parts"

_CHUNK_ROWS = 32_768

PartLoader = Callable[[pa.Table], Callable[[np.ndarray], np.ndarray]]


def sum_part_predictions(
    inputs_df: DataFrame, parts_df: DataFrame, n_parts: int, load_part: PartLoader
) -> DataFrame:
    """Sum the partial predictions of the model parts into a ``TOTAL`` per ``reading_id``.

    ``inputs_df`` has one row per reading and part, with the reading's id and ``inputs``. ``load_part`` builds a
    function that scores an input matrix from one part's rows in ``parts_df``. Both sides are shuffled by part, and
    skewed parts are salted and replicated, so no task holds more than one part and nothing is broadcast.
    """
    spark = inputs_df.sparkSession
    cluster.ship_package(spark)

    def score_part(readings: pa.Table, part: pa.Table) -> pa.Table:
        predict = load_part(part) if readings.num_rows else None
        predictions = [
            predict(to_matrix(batch[INPUTS]))
            for batch in readings.to_batches(_CHUNK_ROWS)
            if len(batch)
        ]
        return pa.table(
            {
                ROW_ID: readings[ROW_ID],
                TOTAL: pa.chunked_array(predictions, pa.float64()),
            }
        )

    salted_dfs = salt_skewed_keys(
        inputs_df.select(PART, ROW_ID, INPUTS), parts_df, [PART], xxhash64(ROW_ID)
    )
    n_partitions = max(cluster.get_shuffle_partitions(spark), n_parts)
    left, right = (
        df.repartition(n_partitions, PART, SALT).groupBy(PART, SALT)
        for df in salted_dfs
    )
    predictions_df = left.cogroup(right).applyInArrow(
        score_part, inputs_df.select(ROW_ID, lit(0.0).alias(TOTAL)).schema
    )
    return predictions_df.groupBy(ROW_ID).agg(F.sum(TOTAL).alias(TOTAL))
