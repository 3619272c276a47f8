import math
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from onwing.llm import queries
from onwing.llm.language_id import (
    LanguageModel,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from onwing.llm.lattice import PieceTrie, WordBuffer
from tests.llm.support import table, with_conflicting_columns

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
TRIE = PieceTrie([b" ", b"a", b"b", b"\xff", b" a", b"ab", b"bab", b" abab", b"a\xff"])
WORDS = [b"a", b"abab", b"babab\xff", b"a\xffa", b"ababababab"]


def make_spellings(words):
    lengths = np.array([len(word) for word in words])
    return WordBuffer(
        np.frombuffer(b"".join(words), np.uint8), np.cumsum(lengths) - lengths, lengths
    )


def enumerate_segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(TRIE.pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


@pytest.fixture(params=[28, 3, 1], ids="legs of {} bytes".format)
def leg_bytes(request, monkeypatch):
    monkeypatch.setattr("onwing.llm.lattice._LEG_BYTES", request.param)


def reference_forward_sum(word, probabilities):
    log_probs = np.append(0, np.full(len(word), -np.inf))
    for start in range(len(word)):
        for piece, probability in zip(TRIE.pieces, probabilities):
            if word.startswith(piece, start):
                log_probs[start + len(piece)] = np.logaddexp(
                    log_probs[start + len(piece)],
                    log_probs[start] + math.log(probability),
                )
    return log_probs[-1]


def test_texts_with_long_unspaced_runs_match_reference_forward_sum():
    rng = random.Random(0)
    probabilities = np.random.default_rng(2).dirichlet(np.ones(len(TRIE.pieces)), 2).T
    runs = [
        "".join(rng.choices("ab", k=length))
        for length in (1, 26, 27, 28, 29, 55, 56, 3000)
    ]
    texts = [*runs, ", ".join(runs).upper()]
    words_per_text = [
        [b" " + word for word in text.lower().encode().split(b", ")] for text in texts
    ]
    expected = [
        [
            sum(reference_forward_sum(word, column) for word in words)
            for column in probabilities.T
        ]
        for words in words_per_text
    ]
    model = LanguageModel(("x", "y"), TRIE, probabilities)
    np.testing.assert_allclose(model.log_likelihoods(pa.array(texts)), expected)
    assert model.predict(pa.array(texts)).field("lang_pred").to_pylist() == [
        "xy"[np.argmax(scores)] for scores in expected
    ]


def test_forward_algorithm_sums_all_segmentations(leg_bytes):
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(TRIE.pieces)), 3).T
    expected = [
        sum(
            probabilities[path].prod(axis=0)
            for path in enumerate_segmentations(b" " + word)
        )
        for word in WORDS
    ]
    np.testing.assert_allclose(
        TRIE.log_likelihoods(make_spellings(WORDS), probabilities), np.log(expected)
    )


def test_expected_counts_weight_segmentations_by_probability(leg_bytes):
    probabilities = np.random.default_rng(1).dirichlet(np.ones(len(TRIE.pieces)))
    counts = np.arange(1, 6)
    expected = np.zeros(len(TRIE.pieces))
    for word, count in zip(WORDS, counts):
        paths = list(enumerate_segmentations(b" " + word))
        for path in paths:
            np.add.at(
                expected,
                path,
                count
                * probabilities[path].prod()
                / sum(probabilities[p].prod() for p in paths),
            )
    np.testing.assert_allclose(
        TRIE.expected_counts(make_spellings(WORDS), counts, probabilities), expected
    )


def test_long_low_probability_word_does_not_underflow():
    log_likelihoods = TRIE.log_likelihoods(
        make_spellings([b"\xff" * 4700]), np.full((len(TRIE.pieces), 1), 1e-10)
    )
    assert log_likelihoods[0, 0] == pytest.approx(4701 * math.log(1e-10))


def test_held_out_accuracy_without_label_leakage(spark, medium_dir, tmp_path):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    masked_df = docs.selectExpr(
        "doc_id", "text", "if(crc32(string(doc_id)) % 4 = 2, 'spoiled', lang) AS lang"
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    predictions = pd.merge(
        docs.toPandas(), queries.predicted_languages(spark, tmp_path).toPandas(), "left"
    )
    held_out = predictions[predictions.held_out]
    assert (
        predictions.score.between(0, 1).all()
        and (held_out.lang_pred == held_out.lang).mean() > 0.99
    )


def test_handles_edge_case_rows(spark):
    """The two synthetic languages share an alphabet, so only multi-character pieces distinguish them."""
    rng = random.Random(0)

    def make_text(syllables, n_words, sep=" "):
        return sep.join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))

    syllables_one = ["ka", "ró"]
    syllables_two = ["kó", "ra"]
    train_rows = [
        (1, make_text(syllables_one, 200), "one"),
        *[(2, make_text(syllables_two, 200), "two")] * 2,
        (3, None, "none"),
        (4, "ka", None),
    ]
    model = train_language_model(
        with_conflicting_columns(table(spark, train_rows, LABELLED_SCHEMA)),
        map(str.encode, syllables_one + syllables_two),
    )
    expected = {
        None: "und",
        "": "und",
        "12 …?": "und",
        make_text(syllables_one, 5).upper(): "one",
        make_text(syllables_two, 200_000, sep=""): "two",
    }
    docs = with_conflicting_columns(
        table(spark, [(None, text) for text in expected] * 2)
    ).selectExpr("*", "7 AS score")
    predictions = identify_languages(docs, model).collect()
    assert (
        len(predictions) == 10
        and {row.text: row.lang_pred for row in predictions} == expected
    )
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.9 < row.score <= 1
        for row in predictions
    )
    filtered_df = filter_by_language(docs, model, languages=["one"])
    assert filtered_df.columns == docs.columns and [
        row.score for row in filtered_df.collect()
    ] == [7, 7]


def test_breaks_ties_by_language_name(spark):
    model = train_language_model(
        table(spark, [(1, "a", "y"), (2, "a", "x")], LABELLED_SCHEMA), [], iterations=1
    )
    assert identify_languages(table(spark, [(1, "a")]), model).first()[2:] == ("x", 0.5)


def test_handles_empty_inputs(spark):
    model = train_language_model(table(spark, [], LABELLED_SCHEMA), [])
    docs = table(spark, [(1, "word"), (2, "1")])
    assert identify_languages(table(spark, []), model).collect() == []
    assert {row.lang_pred for row in identify_languages(docs, model).collect()} == {
        "und"
    }
    assert filter_by_language(docs, model).collect() == [(1, "word")]
