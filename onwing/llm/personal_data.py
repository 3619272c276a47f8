"""Detect and redact personal data (PII), using only DataFrame operations and no shuffle.

Well-formed email addresses, IPv4 addresses, card numbers and international phone numbers are strict matches, marked
``certain``. In addition, lenient generators produce many overlapping candidates: obfuscated addresses, national phone
numbers, identity and account numbers, secrets and dates. Boosted trees score each candidate on its format and
surrounding text, and a calibrated threshold per kind selects those to redact.
"""

from __future__ import annotations

import json
import weakref

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    expr,
    from_json,
    inline,
    lit,
    transform,
)

from onwing.functions import sql
from onwing.llm import personal_data_examples, span_candidates
from onwing.llm.documents import unique_column_name
from onwing.llm.span_candidates import (
    FEATURES,
    IS_STRICT_HIT_EXPR,
    HIT_KIND_EXPR,
    PII_KINDS,
    LENIENT_GENERATORS,
    encode_fixed_width,
    build_hit_features,
    let,
    running,
    stretch,
)
from onwing.llm.span_model import SpanModel, Training

LABELLED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# One in this many texts is held out from training and used for calibration.
_CALIBRATION_INTERVAL = 3

_default_model_cache: weakref.WeakKeyDictionary[SparkSession, SpanModel] = (
    weakref.WeakKeyDictionary()
)


def label_candidates(labelled: DataFrame) -> DataFrame:
    """Return each lenient candidate's ``kind``, ``features`` and ``label`` (true for an exact match in ``spans``)."""
    matches_span = f"exists(spans, own -> (own.kind, own.start, own.end) = ({HIT_KIND_EXPR}, hit.start, hit.end))"
    candidate_struct = (
        f"named_struct('kind', {HIT_KIND_EXPR}, 'start', hit.start, 'features', {build_hit_features('chars')}, "
        f"'label', coalesce({matches_span}, false))"
    )
    candidates = let(
        "chars",
        encode_fixed_width("text"),
        f"transform({span_candidates.hits('text', LENIENT_GENERATORS)}, hit -> {candidate_struct})",
    )
    non_null_df = labelled.select("text", "spans").where("text IS NOT NULL")
    return non_null_df.selectExpr(
        "xxhash64(text) AS text_hash", f"inline({candidates})"
    )


def train_span_model(
    labelled: DataFrame, training: Training = Training(), max_candidates: int = 100_000
) -> SpanModel:
    """Train a model on texts annotated with the ``spans`` of all their personal data. See ``LABELLED_SCHEMA``.

    At most ``max_candidates`` candidates are used, taken from the texts with the lowest hashes. Null texts are
    ignored, and null spans are treated as empty. With no training candidates, the model always predicts 0.5.
    """
    rows = (
        label_candidates(labelled)
        .orderBy("text_hash", "start", "features")
        .limit(max_candidates)
        .collect()
    )
    features = np.array([row.features for row in rows], np.int64).reshape(
        -1, len(FEATURES)
    )
    kinds = np.array([row.kind for row in rows], str)
    labels = np.array([row.label for row in rows], bool)
    held_out = np.array(
        [row.text_hash % _CALIBRATION_INTERVAL == 0 for row in rows], bool
    )
    return SpanModel.fit(features, kinds, labels, held_out, training)


def create_examples_df(
    spark: SparkSession, examples: list[personal_data_examples.LabelledText]
) -> DataFrame:
    """Create a DataFrame of labelled texts, embedded in the query plan as a literal."""
    records = [
        {
            "text": text,
            "spans": [dict(zip(("kind", "start", "end"), span)) for span in spans],
        }
        for text, spans in examples
    ]
    parsed = from_json(lit(json.dumps(records)), f"array<struct<{LABELLED_SCHEMA}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))


def get_default_span_model(spark: SparkSession) -> SpanModel:
    """Return the model trained on the built-in examples, cached per session."""
    if spark not in _default_model_cache:
        _default_model_cache[spark] = train_span_model(
            create_examples_df(spark, personal_data_examples.generate_labelled_texts())
        )
    return _default_model_cache[spark]


def find_personal_data(
    docs: DataFrame,
    model: SpanModel | None = None,
    text_column: str = "text",
    into: str = "spans",
) -> DataFrame:
    """Add a column of detected personal data spans, each (``kind``, ``start``, ``end``, ``probability``, ``certain``).

    Positions are zero-based code point offsets, and ``end`` is exclusive. Spans are sorted by start, then in
    ``PII_KINDS`` order. Spans marked ``certain`` are always kept. A selected candidate nested in another span is
    dropped, and of candidates with the same range the most probable is kept. Texts are scanned in full, without
    truncation. A null or empty text has no spans, and duplicate rows get the same spans.
    """
    model = model or get_default_span_model(docs.sparkSession)
    text = f"coalesce({sql.quote(text_column)}, '')"
    probability = let(
        "features", build_hit_features("chars"), model.probability("features")
    )
    span_struct = (
        f"named_struct('kind', {HIT_KIND_EXPR}, 'start', hit.start, 'end', hit.end, "
        f"'probability', IF({IS_STRICT_HIT_EXPR}, 1D, {probability}), 'certain', {IS_STRICT_HIT_EXPR})"
    )
    scored_spans = let(
        "chars", encode_fixed_width(text), f"transform(hits, hit -> {span_struct})"
    )
    selected_spans = f"filter({scored_spans}, span -> span.certain OR span.probability >= {model.threshold('span.kind')})"
    spans = let(
        "hits",
        span_candidates.hits(text),
        f"IF(size(hits) > 0, {_remove_nested_spans(selected_spans)}, array())",
    )
    return docs.withColumn(into, expr(spans))


def redact(
    docs: DataFrame,
    model: SpanModel | None = None,
    text_column: str = "text",
    count_column: str = "n_redacted",
) -> DataFrame:
    """Replace each span from :func:`find_personal_data` with a placeholder such as ``[EMAIL]``, and add a span count.

    Overlapping spans are merged into one placeholder, using the kind of the first. A null text stays null.
    """
    spans_column = unique_column_name(docs, "_spans")
    text = sql.quote(text_column)
    previous_end = "coalesce(get(reach, no - 1), 0)"
    segment = f"IF(span.start < {previous_end}, '', concat({stretch('chars', previous_end, 'span.start')}, '[', upper(span.kind), ']'))"
    suffix = stretch("chars", "array_max(reach)")
    concatenated = f"concat(array_join(transform({spans_column}, (span, no) -> {segment}), ''), {suffix})"
    redacted = let(
        "chars",
        encode_fixed_width(text),
        let(
            "reach", running(f"{spans_column}.end", "greatest({x}, {y})"), concatenated
        ),
    )
    output_exprs = {
        text_column: f"IF(size({spans_column}) > 0, {redacted}, {text})",
        count_column: f"bigint(size({spans_column}))",
    }
    return sql.assign(
        find_personal_data(docs, model, text_column, spans_column), output_exprs
    ).drop(spans_column)


def format_spans(spans: Column) -> Column:
    """Format spans as a string, such as ``email:4:20,phone:31:45``."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def _sort_spans_by(spans: str, *keys: str) -> str:
    key_fields = ", ".join(f"'key_{i}', {key}" for i, key in enumerate(keys))
    return f"sort_array(transform({spans}, span -> named_struct({key_fields}, 'span', span))).span"


def _remove_nested_spans(spans: str) -> str:
    """Drop spans nested in another span, unless they are marked ``certain``.

    After sorting by start and then longest first, a span is nested if an earlier one ends at or after its end.
    """
    sorted_spans = _sort_spans_by(
        spans, "span.start", "-span.end", "NOT span.certain", "-span.probability"
    )
    filter_expr = "filter(ranked, (span, no) -> span.certain OR span.end > coalesce(get(reach, no - 1), 0))"
    outermost = let(
        "ranked",
        sorted_spans,
        let("reach", running("ranked.end", "greatest({x}, {y})"), filter_expr),
    )
    return _sort_spans_by(
        outermost,
        "span.start",
        f"array_position(array{PII_KINDS!r}, span.kind)",
        "span.end",
    )
