"""Language identification using unigram models over a shared vocabulary, marginalised over all segmentations.

Each language has its own probabilities for the subword pieces of a public byte-level vocabulary, trained with
expectation-maximisation (EM). A text's likelihood under a language is the sum over all its segmentations into
pieces, computed with the forward algorithm.

Texts are lower-cased, and non-letter ASCII characters act only as word delimiters. No piece spans two words,
so the sum factorises and each distinct word in a batch is scored once. Word length is unbounded, which supports
scripts that are written without spaces.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from onwing.llm import texts
from onwing.llm.documents import (
    unique_column_name,
    hash_to_unit_interval,
    with_struct_fields,
)
from onwing.llm.lattice import WORD_START, PieceTrie, WordBuffer
from onwing.llm.workspace import Workspace
from onwing.operators.skew import collect_at_most, literal_table

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_LETTERS = bytes([*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)])
_WORD_BYTES = texts.byte_class(_LETTERS)
_VALID_PIECE_RE = re.compile(WORD_START + b"?[" + _LETTERS + b"]+")
# Smoothing: the probability mass each language assigns to a background model, to cover unseen pieces.
_BACKGROUND_WEIGHT = 1e-3
# Larger slices contain more duplicate words, which are scored only once.
_SLICE_BYTES = 3 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Unigram probabilities for each piece (rows) in each language (columns)."""

    languages: tuple[str, ...]
    trie: PieceTrie
    probabilities: np.ndarray

    def log_likelihoods(self, batch: pa.Array) -> np.ndarray:
        """Return log-likelihoods with one row per non-null text and one column per language."""
        words, word_ids, offsets = _deduplicate_words(batch)
        word_log_probs = self.trie.log_likelihoods(words, self.probabilities)
        return np.stack(
            [
                texts.reduce_segments(np.add, col.take(word_ids), offsets)
                for col in word_log_probs.T
            ],
            axis=1,
        )

    def predict(self, batch: pa.Array) -> pa.Array:
        labels = pa.array([*self.languages, UNDETERMINED])
        label_ids = np.full(len(batch), len(self.languages))
        scores = np.zeros(len(batch))
        if self.languages:
            log_probs = self.log_likelihoods(batch)
            has_letter = pc.match_substring_regex(batch, r"\pL").to_numpy(
                zero_copy_only=False
            )
            label_ids = np.where(has_letter, log_probs.argmax(axis=1), label_ids)
            scores = has_letter / np.exp(
                log_probs - log_probs.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return texts.to_struct_array(lang_pred=labels.take(label_ids), score=scores)


def train_language_model(
    docs: DataFrame,
    pieces: Iterable[bytes],
    documents_per_language: int = 2000,
    iterations: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train per-language probabilities for ``pieces`` on rows that have a label and contain at least one letter.

    A language with more than ``documents_per_language`` such rows is downsampled by hash to about that many.
    Texts are not truncated. Word counts and expected piece counts are computed on the executors; only the model
    is collected to the driver. If there are no usable rows, the model has no languages.
    """
    spark = docs.sparkSession
    texts.prepare_workers(spark)
    trie = PieceTrie(
        [
            WORD_START,
            *(bytes([letter]) for letter in _LETTERS),
            *filter(_VALID_PIECE_RE.fullmatch, pieces),
        ]
    )
    labelled_df = docs.where(
        F.col(label_column).isNotNull() & _has_letter(text_column)
    ).select(
        F.col(label_column).cast("string").alias("label"),
        F.col(text_column).alias("text"),
        hash_to_unit_interval(id_column, text_column).alias("ticket"),
    )
    label_counts = sorted(
        collect_at_most(
            labelled_df.groupBy("label").count(), MAX_LANGUAGES, "languages"
        )
    )
    uniform_probs = np.full((len(trie.pieces), len(label_counts)), 1 / len(trie.pieces))
    model = LanguageModel(
        tuple(label for label, _ in label_counts), trie, uniform_probs
    )
    if not label_counts:
        return model

    rates = [
        (label, lang_id, documents_per_language / n_docs)
        for lang_id, (label, n_docs) in enumerate(label_counts)
    ]
    with_rate_df = labelled_df.join(
        broadcast(
            literal_table(spark, rates, "label string, language int, rate double")
        ),
        "label",
    )
    partial_df = (
        with_rate_df.where("ticket < rate")
        .select("language", "text")
        .mapInArrow(_count_words, "language int, word binary, uses bigint")
    )
    with Workspace(spark) as workspace:
        word_counts = workspace.store(
            partial_df.groupBy("language", "word").agg(F.sum("uses").alias("uses"))
        ).table
        for _ in range(iterations):
            model = _run_em_step(model, word_counts)
    return model


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` (the most likely language of the full text) and ``score`` (its posterior under a uniform prior).

    Ties go to the language whose name sorts first. A text that is null or has no letters gets ``und`` and
    a score of 0, as does every text if the model has no languages. Duplicate rows get the same result.
    """
    return with_struct_fields(
        docs, _predict_language(docs.sparkSession, model, text_column)
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Iterable[str] | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with a score of at least ``min_score``. The schema is unchanged.

    By default all of the model's languages are accepted. If it has none, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.where(_has_letter(text_column))
    allowed = list(model.languages if languages is None else languages)
    temp_column = unique_column_name(docs, "_language")
    scored_df = docs.withColumn(
        temp_column, _predict_language(docs.sparkSession, model, text_column)
    )
    pred = F.col(temp_column)
    return scored_df.where(
        pred["lang_pred"].isin(allowed) & (pred["score"] >= min_score)
    ).drop(temp_column)


def _has_letter(text_column: str) -> Column:
    return F.col(text_column).rlike(r"\p{L}")


def _predict_language(
    spark: SparkSession, model: LanguageModel, text_column: str
) -> Column:
    model_bc = spark.sparkContext.broadcast(model)
    return_type = "struct<lang_pred:string,score:double>"
    return texts.make_text_udf(
        spark, lambda batch: model_bc.value.predict(batch), return_type, _SLICE_BYTES
    )(text_column)


def _deduplicate_words(batch: pa.Array) -> tuple[WordBuffer, np.ndarray, np.ndarray]:
    """Return the batch's distinct words, the word id of each occurrence, and each text's offsets into those ids."""
    data, offsets = texts.flatten_bytes(pc.utf8_lower(batch))
    starts, lengths = texts.find_runs(
        texts.translate_bytes(data, _WORD_BYTES, bool), offsets
    )
    encoded = pc.dictionary_encode(texts.hash_runs(data, starts, lengths))
    word_ids = encoded.indices.to_numpy().astype(np.int64)
    unique_idx = np.empty(len(encoded.dictionary), np.int64)
    unique_idx[word_ids] = np.arange(len(word_ids))
    return (
        WordBuffer(data, starts[unique_idx], lengths[unique_idx]),
        word_ids,
        np.searchsorted(starts, offsets),
    )


def _group_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for lang_id in batch["language"].unique():
            yield lang_id.as_py(), batch.filter(pc.equal(batch["language"], lang_id))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang_id, rows in _group_by_language(batches):
        for text_slice in texts.iter_slices(rows["text"], _SLICE_BYTES):
            (data, starts, lengths), word_ids, _ = _deduplicate_words(text_slice)
            words = texts.bytes_to_arrow(
                data[texts.concat_ranges(starts, lengths)],
                texts.counts_to_offsets(lengths),
            )
            lang_ids = np.full(len(words), lang_id, np.int32)
            yield pa.record_batch(
                {"language": lang_ids, "word": words, "uses": np.bincount(word_ids)}
            )


def _run_em_step(model: LanguageModel, word_counts: DataFrame) -> LanguageModel:
    """Run one EM iteration for all languages in a single pass."""
    model_bc = word_counts.sparkSession.sparkContext.broadcast(model)

    def compute_expected_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trie = model_bc.value.trie
        probabilities = model_bc.value.probabilities
        totals = np.zeros_like(probabilities)
        for lang_id, rows in _group_by_language(batches):
            data, offsets = texts.flatten_bytes(rows["word"])
            words = WordBuffer(data, offsets[:-1], np.diff(offsets))
            totals[:, lang_id] += trie.expected_counts(
                words, rows["uses"].to_numpy(), probabilities[:, lang_id]
            )
        flat_idx = np.flatnonzero(totals)
        yield pa.record_batch({"cell": flat_idx, "uses": totals.flat[flat_idx]})

    partial_df = word_counts.mapInArrow(
        compute_expected_counts, "cell bigint, uses double"
    )
    expected_counts = (
        partial_df.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    )
    model_bc.destroy()
    probs = np.zeros_like(model.probabilities)
    probs.flat[expected_counts["cell"].to_numpy()] = expected_counts["uses"].to_numpy()
    probs /= np.maximum(probs.sum(axis=0), 1)
    background = (probs.mean(axis=1, keepdims=True) + 1 / len(probs)) / 2
    return LanguageModel(
        model.languages,
        model.trie,
        (1 - _BACKGROUND_WEIGHT) * probs + _BACKGROUND_WEIGHT * background,
    )
