"""Text quality scoring with an additive model of lookup tables over simple text features."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from onwing.llm import quality_features, texts
from onwing.llm.additive_model import AdditiveModel, BoostingParams
from onwing.llm.documents import hash_to_unit_interval
from onwing.llm.quality_features import FEATURES
from onwing.llm.workspace import Workspace
from onwing.operators.arrays import to_matrix


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    boosting_params: BoostingParams = BoostingParams(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> AdditiveModel:
    """Train a quality model on at most ``max_rows`` labelled documents, sampled by a hash of their ids.

    ``labels`` holds the id and a label of 0 or 1. Other labels and null ids are ignored, and multiple labels for an
    id are averaged. Duplicate documents count once. Only the sample's features and labels are collected to the
    driver. If there are no labelled documents, the model scores every text 0.5.
    """
    spark = docs.sparkSession
    raw_labels = labels.select(
        col(id_column).alias("id"), col(label_column).cast("double").alias("label")
    )
    mean_labels = (
        raw_labels.where("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(avg("label").alias("label"))
    )
    doc_texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    features_udf = texts.make_text_udf(spark, _extract_feature_lists, "array<float>")
    with Workspace(spark) as workspace:
        matched_labels = workspace.store(
            mean_labels.join(doc_texts.select("id").distinct(), "id")
        )
        sampled_labels = workspace.store(
            matched_labels.table.where(
                hash_to_unit_interval("id") * matched_labels.n_rows < max_rows
            )
        )
        features_df = doc_texts.join(sampled_labels.join_side, "id").select(
            "id", "label", features_udf("text").alias("features")
        )
        sample = (
            features_df.distinct()
            .orderBy(hash_to_unit_interval("id"), "features")
            .limit(max_rows)
            .toArrow()
        )
    features = to_matrix(sample["features"]).reshape(-1, len(FEATURES))
    return AdditiveModel.fit(features, sample["label"].to_numpy(), boosting_params)


def score_quality(
    docs: DataFrame, model: AdditiveModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, the probability of label 1, computed from the full text only. Null text is treated as empty."""

    def score_batch(batch: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(quality_features.measure(batch)))

    return docs.withColumn(
        "score",
        texts.make_text_udf(docs.sparkSession, score_batch, "double")(text_column),
    )


def _extract_feature_lists(batch: pa.Array) -> pa.Array:
    return texts.to_list_array(
        quality_features.measure(batch).ravel(),
        len(FEATURES) * np.arange(len(batch) + 1),
    )
