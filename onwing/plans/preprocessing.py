"""Preprocess telemetry for modelling, as a full pipeline or as individual steps on the raw sensors."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from onwing.operators import imputation, relevance, splitting
from onwing.operators.clipping import ZSCORE_THRESHOLD, Clipper
from onwing.operators.components import SensorCompressor
from onwing.operators.features import build_engine_history
from onwing.operators.preprocessor import Preprocessor, PreprocessSettings
from onwing.operators.scaling import Scaler
from onwing.schema import ENGINE, ROW_ID, SENSORS
from onwing.sources import files, tables
from onwing.sources.scratch import resolve_output_dir
from onwing.sources.tables import read_readings, read_table

logger = logging.getLogger(__name__)

PREPROCESSOR_FILE = "preprocessor.json"


def run_preprocessing(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    settings: PreprocessSettings = PreprocessSettings(),
) -> DataFrame:
    """Fit a preprocessor on Parquet or CSV telemetry and transform the same rows.

    Writes the table to ``processed.csv``, the fitted state to ``preprocessor.json``, and the shapes and
    totals to ``report.json``.
    """
    readings = tables.read_telemetry(spark, input_path)
    tables.warn_on_empty_columns(readings)
    preprocessor = Preprocessor(settings)
    processed = preprocessor.fit_transform(readings)
    tables.write_csv(processed, output_dir, "processed.csv")
    preprocessor.save(spark, files.join(output_dir, PREPROCESSOR_FILE))
    n_rows = preprocessor.state.n_rows
    shapes = {
        "shape_before": (n_rows, len(readings.columns)),
        "shape_after": (n_rows, len(processed.columns)),
    }
    _write_report(spark, output_dir, shapes | preprocessor.summary())
    return processed


def run_saved_preprocessor(
    spark: SparkSession, input_path: str, preprocessor_path: str, output_dir: str
) -> DataFrame:
    """Apply a saved preprocessor to new telemetry and write ``processed.csv``. The label column is optional."""
    preprocessor = Preprocessor.load(spark, preprocessor_path)
    readings = tables.read_telemetry(
        spark, input_path, required=[ENGINE], sensors=preprocessor.state.reports
    )
    processed = preprocessor.transform(readings)
    tables.write_csv(processed, output_dir, "processed.csv")
    return processed


def _write_report(spark: SparkSession, folder: str, report: dict) -> None:
    logger.info("Preprocessing report: %s", report)
    files.write_json(spark, files.join(folder, "report.json"), report)


def _rename_features_by_position(df: DataFrame) -> DataFrame:
    """Rename the features by position so that the output schema does not depend on the data."""
    feature_columns = tables.get_double_columns(df)
    return df.withColumnsRenamed(
        {
            name: f"feature_{position:02d}"
            for position, name in enumerate(feature_columns, 1)
        }
    )


def preprocess_telemetry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the model-ready table, with the top 20 features numbered in name order. See :func:`run_preprocessing`."""
    folder = resolve_output_dir(spark, output_dir, "preprocess_telemetry")
    return _rename_features_by_position(
        run_preprocessing(spark, tables.table_path(data_dir, "readings"), folder)
    )


def causal_preprocess(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the model-ready table using only the per-engine history available at prediction time.

    Fleet-wide statistics and feature selection are fitted on the training engines only and saved to
    ``preprocessor.json``, so neither held-out labels nor future held-out readings leak into any feature.
    """
    preprocessor = Preprocessor(PreprocessSettings(causal=True))
    readings = read_readings(spark, data_dir)
    train_df, _ = splitting.split_train_holdout(
        readings, read_table(spark, data_dir, "split_lists")
    )
    path = files.join(
        resolve_output_dir(spark, output_dir, "causal_preprocess"), PREPROCESSOR_FILE
    )
    preprocessor.fit(train_df).save(spark, path)
    return _rename_features_by_position(preprocessor.transform(readings))


def apply_preprocessor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a preprocessor on the training engines, save and reload it, then transform the held-out readings."""
    train_df, holdout_df = splitting.split_train_holdout(
        read_readings(spark, data_dir), read_table(spark, data_dir, "split_lists")
    )
    path = files.join(
        resolve_output_dir(spark, output_dir, "apply_preprocessor"), PREPROCESSOR_FILE
    )
    Preprocessor().fit(train_df).save(spark, path)
    return _rename_features_by_position(
        Preprocessor.load(spark, path).transform(holdout_df)
    )


def preprocessing_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count imputed and clipped values per candidate feature, and write totals and settings to ``report.json``."""
    preprocessor = Preprocessor().fit(read_readings(spark, data_dir))
    _write_report(
        spark,
        resolve_output_dir(spark, output_dir, "preprocessing_report"),
        preprocessor.summary(),
    )
    report = preprocessor.feature_report(spark)
    return report.select(
        "feature", "n_rows", "n_filled", "lower_bound", "upper_bound", "n_clipped"
    )


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all candidate features by linear dependence on remaining useful life (RUL), flagging those selected."""
    report = Preprocessor().fit(read_readings(spark, data_dir)).feature_report(spark)
    return report.select("feature", "r_squared", "f_score", "rank_no", "selected")


def feature_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each raw sensor's linear and non-linear dependence on RUL, flagging the top sensors on either score."""
    return relevance.score_features(read_readings(spark, data_dir), SENSORS)


def neighbour_mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all candidate features by mutual information with RUL, after imputation and clipping."""
    preprocessor = Preprocessor()
    candidates = preprocessor.candidates(read_readings(spark, data_dir))
    cleaned = preprocessor.fit_candidates(candidates).clean(candidates)
    return relevance.neighbour_mutual_information(cleaned, candidates.names)


def impute_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill null trend signals within each engine, falling back to 0."""
    trend_columns = [name for name in SENSORS if imputation.holds_change(name)]
    history = build_engine_history(read_readings(spark, data_dir)).assign(
        {"n_filled": imputation.count_nulls(trend_columns)}
    )
    return (
        imputation.fill_changes(history, trend_columns)
        .result()
        .select(ROW_ID, ENGINE, *trend_columns, "n_filled")
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in non-trend sensors with the engine median, falling back to the fleet median."""
    level_columns = [name for name in SENSORS if not imputation.holds_change(name)]
    readings = read_readings(spark, data_dir).select(ROW_ID, ENGINE, *level_columns)
    history = build_engine_history(readings).assign(
        {"n_gaps": imputation.count_nulls(level_columns)}
    )
    engine_imputed = imputation.fill_engine_medians(history, level_columns)
    imputed = imputation.fill_constants(
        engine_imputed, imputation.MedianFill.fit(engine_imputed, level_columns).medians
    )
    return imputed.selectExpr(
        *readings.columns,
        f"n_gaps - ({imputation.count_nulls(level_columns)}) AS n_filled",
    )


def _clip_sensors(
    readings: DataFrame, clipper: Clipper, count_column: str, folder: str
) -> DataFrame:
    report = {
        "outliers": clipper.count_outliers(readings, SENSORS),
        "bounds": clipper.bounds,
    }
    _write_report(readings.sparkSession, folder, report)
    return clipper.transform(readings.select(ROW_ID, *SENSORS), count_column)


def clip_iqr(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clip the sensors to their IQR bounds and write per-column outlier counts to ``report.json``."""
    readings = read_readings(spark, data_dir)
    clipper = Clipper.fit_iqr(readings, SENSORS)
    return _clip_sensors(
        readings,
        clipper,
        "n_clipped",
        resolve_output_dir(spark, output_dir, "clip_iqr"),
    )


def clip_zscore(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = ZSCORE_THRESHOLD,
) -> DataFrame:
    """Clip sensors with outliers to three standard deviations; write per-column outlier counts to ``report.json``."""
    readings = read_readings(spark, data_dir)
    clipper = Clipper.fit_zscore(readings, SENSORS, threshold)
    return _clip_sensors(
        readings,
        clipper,
        "n_outliers",
        resolve_output_dir(spark, output_dir, "clip_zscore"),
    )


def _fit_and_save_scaler(
    readings: DataFrame, method: str, output_dir: str | None
) -> Scaler:
    spark = readings.sparkSession
    scaler = Scaler.fit(readings, SENSORS, method)
    scaler.save(
        spark,
        files.join(
            resolve_output_dir(spark, output_dir, f"scale_{method}"), "scaler.json"
        ),
    )
    return scaler


def scale_standard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale the sensors to zero mean and unit variance, and save the statistics to ``scaler.json``."""
    readings = read_readings(spark, data_dir).select(ROW_ID, *SENSORS)
    return _fit_and_save_scaler(readings, "standard", output_dir).transform(readings)


def scale_robust(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale the sensors by median and interquartile range, and save the statistics to ``scaler.json``."""
    readings = read_readings(spark, data_dir).select(ROW_ID, *SENSORS)
    return _fit_and_save_scaler(readings, "robust", output_dir).transform(readings)


def scale_minmax(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Min-max scale the sensors using the training engines' range, and save the statistics to ``scaler.json``."""
    flagged = splitting.with_holdout_flag(
        read_readings(spark, data_dir), read_table(spark, data_dir, "split_lists")
    )
    readings = flagged.select(ROW_ID, splitting.HELD_OUT, *SENSORS)
    return _fit_and_save_scaler(
        readings.where(f"NOT {splitting.HELD_OUT}"), "minmax", output_dir
    ).transform(readings)


def pca_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_components: int = 3,
) -> DataFrame:
    """Project the sensors onto their principal components and save the fitted model to ``components.json``."""
    readings = read_readings(spark, data_dir).select(ROW_ID, ENGINE, *SENSORS)
    pca = SensorCompressor.fit(readings, SENSORS, n_components)
    pca.save(
        spark,
        files.join(
            resolve_output_dir(spark, output_dir, "pca_scores"), "components.json"
        ),
    )
    return pca.transform(readings)
