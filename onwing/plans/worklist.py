"""End-to-end pipeline from raw telemetry to a prioritized engine maintenance worklist."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from onwing.models import comparison
from onwing.models.catalog import ModelFamily, select_families, load_model
from onwing.models.tuning import SearchSettings
from onwing.operators import fleet, metrics, splitting
from onwing.operators.folds import with_engine_folds
from onwing.operators.ordered import OrderedGroups
from onwing.operators.preprocessor import Preprocessor, PreprocessSettings
from onwing.operators.splitting import TEST, TRAIN, VALIDATION, SplitSettings
from onwing.plans import training
from onwing.plans.preprocessing import PREPROCESSOR_FILE
from onwing.schema import CYCLE, ENGINE, LABEL, MODEL, PREDICTION, ROW_ID, SPLIT
from onwing.sources import files, tables
from onwing.sources.scratch import (
    materialize,
    resolve_output_dir,
    short_lived_checkpoints,
)

logger = logging.getLogger(__name__)

STAGES = ("split", "preprocess", "train", "evaluate", "rank")

_PROGRESS_FILE = "finished_stages.json"


def _get_default_families() -> dict[str, ModelFamily]:
    return select_families(["ridge", "extra_trees"])


@dataclass(frozen=True)
class WorklistSettings:
    split: SplitSettings = SplitSettings()
    preprocessing: PreprocessSettings = PreprocessSettings()
    families: Mapping[str, ModelFamily] = field(default_factory=_get_default_families)
    tune: bool = False


def run_worklist(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    stage: str | None = None,
    settings: WorklistSettings = WorklistSettings(),
) -> DataFrame | None:
    """Run the stages not yet completed in ``output_dir``, or only ``stage`` if given.

    Stages share data only through their persisted outputs, so an interrupted run can resume. Rerunning a
    stage invalidates the downstream stages. Returns the worklist if all stages are complete, otherwise None.
    """
    if stage not in (None, *STAGES):
        raise ValueError(f"Unknown stage {stage!r}; choose from {', '.join(STAGES)}")
    progress_path = files.join(output_dir, _PROGRESS_FILE)
    n_finished = (
        len(files.read_json(spark, progress_path))
        if files.exists(spark, progress_path)
        else 0
    )
    if stage and STAGES.index(stage) > n_finished:
        raise ValueError(
            f"Stage {stage!r} needs stage {STAGES[n_finished]!r} to be finished first"
        )

    pipeline = _WorklistPipeline(spark, input_path, output_dir, settings)
    for stage_name in [stage] if stage else STAGES[n_finished:]:
        logger.info("Running stage %s", stage_name)
        files.write_json(spark, progress_path, STAGES[: STAGES.index(stage_name)])
        getattr(pipeline, stage_name)()
        n_finished = STAGES.index(stage_name) + 1
        files.write_json(spark, progress_path, STAGES[:n_finished])
    return pipeline.read("worklist") if n_finished == len(STAGES) else None


@dataclass
class _WorklistPipeline:
    spark: SparkSession
    input_path: str
    folder: str
    settings: WorklistSettings

    @cached_property
    def readings(self) -> DataFrame:
        return tables.read_telemetry(
            self.spark, self.input_path, required=(ENGINE, LABEL, CYCLE)
        )

    def path(self, name: str) -> str:
        return files.join(self.folder, name)

    def read(self, name: str, split: str | None = None) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        return df.where(col(SPLIT) == split) if split else df

    def predict(self, df: DataFrame) -> DataFrame:
        return load_model(self.spark, self.path(training.BEST_MODEL_FOLDER)).transform(
            df
        )

    def winner(self) -> str:
        return files.read_json(self.spark, self.path(training.RESULTS_FILE))[
            "best_model"
        ]

    def split(self) -> None:
        """Write each engine's split assignment to ``splits``."""
        tables.write_parquet(
            splitting.split_engines(self.readings, self.settings.split),
            self.folder,
            "splits",
        )

    def preprocess(self) -> None:
        """Fit the preprocessor on the training engines only and write all transformed readings to ``processed``."""
        readings_df = self.readings
        splits_df = self.read("splits")
        preprocessor = Preprocessor(self.settings.preprocessing)
        with short_lived_checkpoints():
            train_df = splitting.with_split(
                readings_df, splits_df.where(col(SPLIT) == TRAIN)
            )
            preprocessor.fit(train_df).save(self.spark, self.path(PREPROCESSOR_FILE))
        with short_lived_checkpoints():
            processed_df = splitting.with_split(
                preprocessor.transform(readings_df), splits_df
            )
            tables.write_parquet(processed_df, self.folder, "processed")

    def train(self) -> None:
        """Train and save every model, storing the one with the lowest validation error as ``best_model``."""
        train_df = self.read("processed", TRAIN)
        validation_df = self.read("processed", VALIDATION)
        tuning_kwargs = (
            {"search": SearchSettings(), "with_folds": with_engine_folds}
            if self.settings.tune
            else {}
        )
        result = training.train_and_save(
            train_df,
            validation_df,
            self.folder,
            self.settings.families,
            **tuning_kwargs,
        )
        if result.winner is None:
            raise RuntimeError(f"No model could be trained: {result.errors}")

    def evaluate(self) -> None:
        """Write the winner's errors on the test engines to ``test_metrics.json``."""
        scores = comparison.accuracy(
            self.predict(self.read("processed", TEST)), list(metrics.METRIC_EXPRS)
        )
        files.write_json(
            self.spark, self.path("test_metrics.json"), {self.winner(): scores}
        )

    def rank(self) -> None:
        """Score each engine's latest reading and write ``worklist``, sorted by ascending predicted RUL."""
        predictions_df = self.predict(fleet.get_latest_readings(self.read("processed")))
        engines_df = fleet.with_urgency(fleet.with_risk(predictions_df)).select(
            ENGINE,
            ROW_ID,
            coalesce(CYCLE, lit(0)).alias("cycles"),
            LABEL,
            SPLIT,
            lit(self.winner()).alias(MODEL),
            PREDICTION,
            "risk_pct",
            "risk_category",
            "priority",
            "days_until_failure",
        )
        ranked_df = (
            OrderedGroups.of(materialize(engines_df), (), [PREDICTION, ENGINE])
            .numbered("rank_no")
            .result()
        )
        tables.write_parquet(ranked_df.orderBy("rank_no"), self.folder, "worklist")


def telemetry_to_worklist(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model and rank all engines by predicted remaining useful life. See :func:`run_worklist`."""
    resolved_dir = resolve_output_dir(spark, output_dir, "telemetry_to_worklist")
    return run_worklist(spark, tables.table_path(data_dir, "readings"), resolved_dir)
