"""Parsers for the JSON results of training and evaluation runs, keyed by model.

Entries are parsed as variants, so one malformed entry does not invalidate its document and numbers can be
distinguished from numeric strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    concat,
    desc,
    explode_outer,
    from_json,
    get,
    lit,
    map_keys,
    posexplode_outer,
    sha2,
    size,
    to_json,
    transform,
    transform_values,
    try_parse_json,
    when,
)

from onwing.functions import sql
from onwing.functions.text import UNKNOWN
from onwing.schema import MODEL

# Columns extracted from a training entry, mapped to their JSON path and data type.
TRAINING_FIELDS = {
    **{
        f"{split}_{metric}": (f"$.{split}_results.{metric}", "double")
        for split in ("train", "val")
        for metric in ("rmse", "mae", "r2", "mape")
    },
    "training_seconds": ("$.training_time_seconds", "double"),
    "n_over": ("$.train_results.early_predictions", "bigint"),
    "n_under": ("$.train_results.late_predictions", "bigint"),
}
EVALUATION_METRICS = ("rmse", "mae", "r2")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Schema of every field read from an entry. Parsing with it keeps one value per duplicate key.
_SCORE_FIELDS = "rmse variant, mae variant, r2 variant, mape variant"
_ENTRY_SCHEMA = (
    f"struct<error variant, training_time_seconds variant, {_SCORE_FIELDS}, val_results struct<{_SCORE_FIELDS}>, "
    f"train_results struct<{_SCORE_FIELDS}, early_predictions variant, late_predictions variant, cv_scores variant>>"
)


def _parse_json_object(field: str | None, value_type: str) -> Column:
    """Parse ``body``, or its member ``field``, into a map. The result is null unless all of ``body`` is valid JSON.

    ``from_json`` ignores content after the first value and may return partial results for truncated input. The body
    is therefore parsed as the first of two array elements. The second is a sentinel holding the body's hash, which
    the body cannot contain, so finding it proves that the parser consumed the entire body without errors.
    """
    body_hash = sha2("body", 256)
    schema = f"map<string, {value_type}>"
    sentinel = concat(lit('{"'), body_hash, lit('": 0}'))
    if field:
        sentinel = concat(lit(f'{{"{field}": '), sentinel, lit("}"))
        schema = f"struct<{field}: {schema}>"
    parsed = from_json(
        concat(lit("["), "body", lit(","), sentinel, lit("]")),
        f"array<{schema}>",
        _STRICT_JSON_OPTIONS,
    )

    def extract_if_valid(maps: Column) -> Column:
        return when(
            (size(maps) == 2) & array_contains(map_keys(get(maps, 1)), body_hash),
            get(maps, 0),
        )

    return transform(array(parsed[field] if field else parsed), extract_if_valid)[0]


def _parse_model_entries(field: str | None = None) -> Column:
    """Parse a document's entries by model. Variants reject duplicate keys, so fall back to per-entry parsing."""

    def parse_entry(_: Column, entry: Column) -> Column:
        deduplicated_json = to_json(
            from_json(entry, _ENTRY_SCHEMA, _STRICT_JSON_OPTIONS)
        )
        return coalesce(try_parse_json(entry), try_parse_json(deduplicated_json))

    fallback_entries = transform_values(
        _parse_json_object(field, "string"), parse_entry
    )
    return coalesce(_parse_json_object(field, "variant"), fallback_entries)


def _number(variant: str, path: str, data_type: str = "double") -> str:
    type_expr = f"schema_of_variant(try_variant_get({variant}, '{path}', 'variant'))"
    return f"IF({type_expr} RLIKE '^(BIGINT|DECIMAL|DOUBLE)', try_variant_get({variant}, '{path}', '{data_type}'), NULL)"


def training_results(archive_df: DataFrame) -> DataFrame:
    """Return one row per successfully trained model in each parseable training run, ranked within the run.

    Models are ranked by validation error if the run has any, otherwise by cross-validation error.
    """
    entries_df = archive_df.where("run_kind = 'training'").select(
        "run_id", explode_outer(_parse_model_entries("results")).alias(MODEL, "entry")
    )
    fold_scores = (
        "try_variant_get(entry, '$.train_results.cv_scores', 'array<variant>')"
    )
    field_exprs = {
        name: _number("entry", *field_spec)
        for name, field_spec in TRAINING_FIELDS.items()
    }
    # Fold scores are stored negated, so that higher is better.
    field_exprs["errors"] = (
        f"array_compact(transform({fold_scores}, score -> -{_number('score', '$')}))"
    )
    successful_df = entries_df.where(
        "try_variant_get(entry, '$.error', 'variant') IS NULL"
    )
    results_df = successful_df.select(
        "run_id", MODEL, *sql.alias_expressions(field_exprs)
    ).where("train_rmse IS NOT NULL")

    def build_mean_expr(term: str) -> str:
        return f"try_divide(aggregate(errors, 0D, (total, error) -> total + {term}), size(errors))"

    # Window partitions are small: each holds one run, whose entries came from a single row.
    steps = (
        {"cv_mean": build_mean_expr("error")},
        {"cv_std": f"sqrt({build_mean_expr('pow(error - cv_mean, 2)')})"},
        {
            "score": "IF(count(val_rmse) OVER (PARTITION BY run_id) > 0, val_rmse, cv_mean)"
        },
        {
            "rank_no": f"row_number() OVER (PARTITION BY run_id ORDER BY score NULLS LAST, {MODEL})"
        },
    )
    for step in steps:
        results_df = sql.assign(results_df, step)
    *metric_cols, duration_col, n_over_col, n_under_col = TRAINING_FIELDS
    return results_df.select(
        "run_id",
        MODEL,
        *metric_cols,
        "cv_mean",
        "cv_std",
        duration_col,
        n_over_col,
        n_under_col,
        "rank_no",
    )


def evaluation_results(archive_df: DataFrame) -> DataFrame:
    """Return one row per model with a numeric RMSE per parseable evaluation run. ``entry_no`` is its index in the run."""
    entries_df = archive_df.where("run_kind = 'evaluation'").select(
        "run_id",
        "written_at",
        posexplode_outer(_parse_model_entries()).alias("entry_no", MODEL, "entry"),
    )
    metric_exprs = {name: _number("entry", f"$.{name}") for name in EVALUATION_METRICS}
    return sql.assign(entries_df, metric_exprs).drop("entry").where("rmse IS NOT NULL")


def get_best_evaluated_model(archive_df: DataFrame) -> dict:
    """Return the best model and its metrics from the latest parseable evaluation run, or ``Unknown`` and zeros."""
    sort_keys = (desc("written_at"), desc("run_id"), "rmse", "entry_no")
    best_row = evaluation_results(archive_df).orderBy(*sort_keys).first()
    best_result = best_row.asDict() if best_row else {MODEL: UNKNOWN}
    return {
        "best_model": best_result[MODEL],
        **{name: best_result.get(name) or 0.0 for name in EVALUATION_METRICS},
    }
