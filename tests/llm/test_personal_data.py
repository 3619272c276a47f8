"""All addresses, numbers and keys in these tests are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from onwing.llm import personal_data, queries
from onwing.llm.personal_data import (
    get_default_span_model,
    create_examples_df,
    find_personal_data,
    redact,
)
from onwing.llm.personal_data_examples import generate_labelled_texts
from onwing.llm.span_candidates import CONTEXT_FEATURES
from onwing.llm.span_model import SpanModel, Training
from tests.llm.support import PYTHON_NODES, table, with_conflicting_columns
from tests.support import get_physical_plan


def extract_digits(value):
    return [int(char) for char in value if char in "0123456789"]


def is_card(value):
    digits = extract_digits(value)[::-1]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_spans(text):
    matches = [
        (kind, match)
        for kind, (pattern, _) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
    ]
    valid_spans = [
        (kind, *match.span())
        for kind, match in matches
        if REFERENCE_RULES[kind][1](match[0])
    ]
    return sorted(valid_spans, key=lambda span: span[1])


def find_pii_spans(spark, texts):
    return [
        row.spans
        for row in sorted(
            find_personal_data(table(spark, enumerate(texts)).repartition(2)).collect()
        )
    ]


def test_rule_based_spans_match_reference_on_random_texts(spark):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        *"_@.- ()\né🙂٣7",
        "\N{BYTE ORDER MARK}",
        "+1",
        "1.2.3.4",
        "0255",
        "256",
    ]
    fragments += ["4111 1111 1111 1111", "+44 20 7946 0000", "00000000000000", "x.y"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(500)]
    actual = [
        [tuple(span[:3]) for span in spans if span.certain]
        for spans in find_pii_spans(spark, texts)
    ]
    assert actual == list(map(plain_spans, texts)) and {
        span[0] for spans in actual for span in spans
    } == set(REFERENCE_RULES)


def test_query_hashes_rule_based_spans_natively_without_false_positives(
    spark, medium_dir
):
    result = queries.personal_data_spans(spark, medium_dir)
    assert not PYTHON_NODES.search(
        get_physical_plan(result)
    ) and "Exchange" not in get_physical_plan(result)
    texts = dict(
        spark.read.parquet(f"{medium_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    rows = result.collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = [":".join(map(str, span)) for span in plain_spans(texts[row.doc_id])]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in expected) for kind in REFERENCE_RULES
        )
        # The strict regex treats two adjacent card numbers as one overlong match, so only the model can detect them.
        cards = [
            match
            for match in re.finditer(r"\b([0-9]{16})\b", texts[row.doc_id])
            if is_card(match[1])
        ]
        model_matches = {
            "secret": re.finditer(r'(?i)token = "(\w{40})"', texts[row.doc_id]),
            "card": cards,
        }
        expected += [
            f"{kind}:{match.start(1)}:{match.end(1)}"
            for kind, matches in model_matches.items()
            for match in matches
        ]
        assert row.spans == ",".join(
            sorted(set(expected), key=lambda span: int(span.split(":")[1]))
        )


def test_model_disambiguates_similar_values_by_format_and_context(spark):
    expected = {
        "You can call (212) 555-0187 after six.": "You can call [PHONE] after six.",
        "Tel: 2125550187, and nothing else": "Tel: [PHONE], and nothing else",
        "Your order 2125550187 has shipped": None,
        "She was born on 14.03.1961 in Graz": "She was born on [BIRTH_DATE] in Graz",
        "The bridge opened on 14.03.1961 in Graz": None,
        "ask jo.doe [at] example [dot] org": "ask [EMAIL]",
        "pay DE89 3704 0044 0532 0130 00 today": "pay [IBAN] today",
        "4111 1111 1111 1111 5500 0000 0000 0004": "[CARD] [CARD]",
        'secret_key = "9f86d081884c7d659a2feaa0c55ad015"': 'secret_key = "[SECRET]"',
        "fixed in commit 9f86d081884c7d659a2feaa0c55ad015": None,
        "🙂\N{BYTE ORDER MARK}a@example.org, 10.0.0.1@example.org +1 212 555 0187": (
            "🙂\N{BYTE ORDER MARK}[EMAIL], [EMAIL] [PHONE]"
        ),
        "From 1999-2004 about 1 250 000 people came at 12:30:45": None,
    }
    actual = redact(table(spark, enumerate(expected))).collect()
    assert [row.text for row in sorted(actual)] == [
        after or before for before, after in expected.items()
    ]


@pytest.fixture(scope="module")
def unseen(spark):
    return create_examples_df(spark, generate_labelled_texts(750, seed=1))


def test_recall_and_precision_on_held_out_spans(unseen):
    rows = find_personal_data(unseen, into="found").collect()
    expected, predicted = (
        {(i, *span[:3]) for i, row in enumerate(rows) for span in row[name]}
        for name in ("spans", "found")
    )
    assert len(expected & predicted) > 0.95 * len(expected) and len(
        expected & predicted
    ) > 0.93 * len(predicted)


def test_sql_scores_match_model_are_calibrated_and_depend_on_context(spark, unseen):
    model = get_default_span_model(spark)
    rows = (
        personal_data.label_candidates(unseen)
        .selectExpr("*", f"{model.probability('features')} AS p")
        .toPandas()
    )
    features = np.stack(rows.features)
    labels = rows.label.to_numpy()
    np.testing.assert_allclose(rows.p, model.probabilities(features), atol=1e-12)
    assert rows.p.mean() == pytest.approx(labels.mean(), abs=0.03)

    features[:, -len(CONTEXT_FEATURES) :] = 0
    ablated_model = SpanModel.fit(
        features,
        rows.kind.to_numpy(),
        labels,
        np.arange(len(rows)) % 3 == 0,
        Training(),
    )
    assert np.mean((ablated_model.probabilities(features) - labels) ** 2) > 2 * np.mean(
        (rows.p - labels) ** 2
    )


def test_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "7" * 200_000,
        "a" * 200_000 + " 1@",
        "a@b" + ".c" * 100_000,
        "+1" + " " * 200_000,
        "é a@b.c " * 5000,
    ]
    actual = find_pii_spans(spark, texts)
    assert [len(spans) for spans in actual] == [0, 0, 1, 0, 5000]
    assert actual[2][0][:3] == ("email", 0, 200_003) and actual[4][-1][:3] == (
        "email",
        39_994,
        39_999,
    )


def test_handles_edge_case_rows_and_empty_inputs(spark):
    docs = with_conflicting_columns(
        table(spark, [(None, None), (1, ""), *[(2, "a@b.c")] * 2])
    )
    conflicting_names = "_spans spans span hit hits has chars found value own no place digits terms around reach".split()
    docs = docs.selectExpr(
        "*", *[f"named_struct('start', 1) AS {name}" for name in conflicting_names]
    )
    redacted_df = redact(docs)
    assert redacted_df.columns == [*docs.columns, "n_redacted"]
    assert redacted_df.select("text", "n_redacted").collect() == [
        (None, 0),
        ("", 0),
        ("[EMAIL]", 1),
        ("[EMAIL]", 1),
    ]
    untrained_model = personal_data.train_span_model(
        table(spark, [(None, None)], personal_data.LABELLED_SCHEMA)
    )
    assert redact(table(spark, []), untrained_model).collect() == []
