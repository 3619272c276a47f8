"""Five-stage pipeline from raw documents to packed training sequences. Each stage consumes the previous one's output.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. All stages but
the last preserve the input columns. Any column may contain nulls, and empty input produces empty output. Stages
process full texts without truncation and accept extra columns of any name. Duplicate rows are kept or dropped
together until the near-deduplication stage, which keeps one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from onwing.llm import decontamination, language_id, line_dedup, near_dedup, packing
from onwing.llm.documents import unique_column_name
from onwing.llm.queries import LANGUAGE_VOCABULARY, PACKING_TOKENIZER
from onwing.llm.tables import read_corpus_table
from onwing.llm.vocabularies import read_ranked_tokens, vocabulary_path
from onwing.sources import scratch
from onwing.sources.tables import write_parquet

NEAR_DUPLICATES = near_dedup.DocumentSimilarity(threshold=0.8)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on ``lang`` and drop documents with no letters or no likely language."""
    model = language_id.train_language_model(
        docs, read_ranked_tokens(vocabulary_path(LANGUAGE_VOCABULARY))
    )
    return language_id.filter_by_language(docs, model)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, and drop documents that become blank as a result."""
    n_removed_col = unique_column_name(docs, "n_removed")
    deduped_df = line_dedup.remove_duplicate_lines(docs, count_column=n_removed_col)
    is_unchanged = col(n_removed_col) == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    return (
        deduped_df.where(is_unchanged | col("text").rlike(r"\S"))
        .withColumn("n_chars", n_chars)
        .drop(n_removed_col)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near duplicates, at a similarity threshold of 0.8.

    Line deduplication leaves only the edited lines of a near duplicate, so the documents it modified are also
    compared on their original text.
    """
    originals_df = read_corpus_table(spark, sf_dir, "documents")
    return near_dedup.drop_near_duplicates(
        docs, NEAR_DUPLICATES, originals=originals_df
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item, or contain a shorter item in full."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2,048-token sequence."""
    return packing.pack_pieces(
        packing.tokenize_into_pieces(docs, vocabulary_path(PACKING_TOKENIZER))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed chunks.

    Each stage's output is written as Parquet under ``output_dir`` and read back as the next stage's input.
    ``output_dir`` defaults to a new directory in the cluster's shared storage.
    """
    base_dir = scratch.resolve_output_dir(spark, output_dir, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), base_dir, name)
    return docs
