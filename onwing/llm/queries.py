"""Queries with the signature ``(spark, data_dir)`` that run each operator on full tables with its standard settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, sha2

from onwing.llm import (
    decontamination,
    html_extraction,
    language_id,
    lexical_search,
    line_dedup,
    near_dedup,
    packing,
    personal_data,
    quality,
    sharding,
    url_filter,
    vector_search,
)
from onwing.llm.span_candidates import STRICT_GENERATORS
from onwing.llm.tables import read_corpus_table
from onwing.llm.vocabularies import read_ranked_tokens, vocabulary_path
from onwing.sources import scratch

ALLOWED_URLS = ("example.net/en/", "org/fr/")
BLOCKED_URLS = ("net/", "example.com/de/")
PACKING_TOKENIZER = "byte_bpe_50k.json"
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
N_SHARDS = 64
MIN_QUALITY = 0.3
QUERY_SAMPLE_INTERVAL = 20
N_NEIGHBOURS = 20


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching URL rule, falling back to its host's position in the link graph."""
    rules = url_filter.build_rule_table(spark, ALLOWED_URLS, BLOCKED_URLS)
    return url_filter.classify_urls(read_corpus_table(spark, data_dir, "pages"), rules)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams, and a digest of the matching item ids."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.measure_contamination(docs, items).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position and token id checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = packing.tokenize_into_pieces(
        docs, vocabulary_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def shard_assignments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each full document to one of 64 shards and return the written rows with their slot and shard.

    ``output_dir`` must not already exist. It defaults to a new directory under the cluster's shared scratch directory.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    shard_table = sharding.ShardTable.fill(N_SHARDS)
    output_path = scratch.resolve_output_dir(spark, output_dir, "shards")
    sharding.write_shards(docs, shard_table, output_path)
    # Pass the schema explicitly: an empty corpus writes no files to infer it from.
    return spark.read.schema(sharding.assign_shards(docs, shard_table).schema).parquet(
        output_path
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, holding out 20% of the labels from training."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _is_in_fold(0, of=5)
    model = quality.train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, one block per line."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return html_extraction.extract_main_text(pages).select(
        "page_id", "url", "text", "n_chars"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 approximate nearest neighbours by inner product for every 20th embedding, excluding self-matches."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    query_vectors = vectors.where(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return vector_search.search(
        vector_search.build_index(vectors), query_vectors, N_NEIGHBOURS
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, returning each document's text and removed line count."""
    return line_dedup.remove_duplicate_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using a Jaccard threshold of 0.85 on five-word shingles."""
    return near_dedup.find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )


def predicted_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_in_fold(2, of=4)
    vocabulary = read_ranked_tokens(vocabulary_path(LANGUAGE_VOCABULARY, tokenizer_dir))
    model = language_id.train_language_model(docs.where(~held_out), vocabulary)
    predictions = language_id.identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 10 documents by BM25 score for each benchmark item."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return lexical_search.rank_documents(docs, items)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts of ``certain`` spans by kind, a digest of those spans, and all spans to redact."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    spans_df = personal_data.find_personal_data(docs).withColumn(
        "certain", F.filter("spans", lambda span: span.certain)
    )
    counts = [
        expr(
            f"bigint(size(filter(certain, s -> s.kind = '{gen.kind}'))) AS n_{gen.kind}"
        )
        for gen in STRICT_GENERATORS
    ]
    digest = sha2(personal_data.format_spans(col("certain")), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id",
        *counts,
        digest,
        personal_data.format_spans(col("spans")).alias("spans"),
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``of``, equals ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
