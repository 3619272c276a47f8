"""Create training, validation and test splits, and audit the manually maintained split lists."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from onwing import cluster
from onwing.functions.telemetry import with_health_code
from onwing.operators import density, folds, profiling, splitting
from onwing.operators.splitting import SplitSettings
from onwing.schema import CYCLE, ENGINE, HEALTH_CODE, LABEL, ROW_ID, SENSORS, SPLIT
from onwing.sources import files, split_files, tables
from onwing.sources.scratch import resolve_output_dir
from onwing.sources.tables import read_readings, read_table


def run_split(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    settings: SplitSettings = SplitSettings(),
) -> DataFrame:
    """Split raw or processed telemetry by engine and return each engine's split assignment.

    Writes the assignments to ``engines``, the training files described in :mod:`onwing.sources.split_files`, and the
    split sizes, label statistics and leakage check result to ``split_info.json``.
    """
    readings = with_health_code(tables.read_telemetry(spark, input_path))
    engine_splits = tables.write_parquet(
        splitting.split_engines(readings, settings), output_dir, "engines"
    )
    _, overlaps, dataset_summary, split_summaries = cluster.run_concurrently(
        spark,
        lambda: split_files.save_splits(
            splitting.with_split(readings, engine_splits), output_dir
        ),
        lambda: splitting.audit_leakage(readings, engine_splits).collect(),
        lambda: profiling.summarise_dataset(readings).first(),
        lambda: splitting.summarise_splits(readings, engine_splits).collect(),
    )
    n_overlapping_engines = sum(pair.n_engines for pair in overlaps)
    if n_overlapping_engines:
        raise RuntimeError(f"{n_overlapping_engines} engines ended up in two splits")
    split_info = {
        "settings": asdict(settings),
        "dataset": dataset_summary.asDict(),
        "splits": {row[SPLIT]: row.asDict() for row in split_summaries},
        "engines_in_two_splits": n_overlapping_engines,
    }
    files.write_json(spark, files.join(output_dir, "split_info.json"), split_info)
    return engine_splits


def split_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create a stratified 70/15/15 split and return each engine's assignment. See :func:`run_split`."""
    resolved_dir = resolve_output_dir(spark, output_dir, "split_dataset")
    return run_split(spark, tables.table_path(data_dir, "readings"), resolved_dir)


def rul_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reading to a stratum by health code and remaining useful life (RUL) quintile."""
    strata = splitting.add_label_strata(read_readings(spark, data_dir))
    return strata.select(ROW_ID, LABEL, HEALTH_CODE, "rul_bin", "stratum")


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five expanding-window folds that train on each engine's earlier readings and test on the next block."""
    readings = tables.read_telemetry(
        spark, tables.table_path(data_dir, "readings"), required=(ENGINE, CYCLE)
    )
    return folds.build_expanding_folds(readings).select(
        folds.FOLD, ROW_ID, ENGINE, "fold_role"
    )


def _read_readings_and_split_lists(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_readings(spark, data_dir), read_table(spark, data_dir, "split_lists")


def split_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and label statistics of each split in ``split_lists``."""
    return splitting.summarise_splits(*_read_readings_and_split_lists(spark, data_dir))


def split_state_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the health code distribution of each split in ``split_lists``, to check class balance."""
    return splitting.compute_health_distribution(
        *_read_readings_and_split_lists(spark, data_dir)
    )


def split_label_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of RUL for each split in ``split_lists``."""
    readings_with_split = splitting.with_split(
        *_read_readings_and_split_lists(spark, data_dir)
    )
    return density.compute_histogram(
        readings_with_split, [SPLIT], LABEL
    ).withColumnRenamed("n", "n_readings")


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the engines shared by each pair of splits. Such leakage makes test scores overly optimistic."""
    return splitting.audit_leakage(*_read_readings_and_split_lists(spark, data_dir))


def write_split_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the training files for each split in ``split_lists`` and return the reloaded features and labels."""
    resolved_dir = resolve_output_dir(spark, output_dir, "write_split_files")
    split_files.save_splits(
        with_health_code(
            splitting.with_split(*_read_readings_and_split_lists(spark, data_dir))
        ),
        resolved_dir,
    )
    return split_files.load_labelled(spark, resolved_dir).select(
        SPLIT, ROW_ID, HEALTH_CODE, *SENSORS, LABEL
    )
