"""Command-line interface: ``python -m onwing COMMAND ...``, with one subcommand per job."""

from __future__ import annotations

import argparse
import importlib
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from onwing.functions.risk import RiskCurve
from onwing.models.catalog import FAMILIES
from onwing.models.journal import read_trials
from onwing.models.tuning import SearchSettings
from onwing.operators.fleet import EngineNotFoundError, FleetFilter
from onwing.operators.folds import N_FOLDS
from onwing.operators.metrics import ErrorSettings
from onwing.operators.preprocessor import OUTLIER_RULES, PreprocessSettings
from onwing.operators.scaling import SCALING_METHODS
from onwing.operators.splitting import SplitSettings
from onwing.plans import (
    dashboard,
    evaluation,
    exploration,
    ingestion,
    preprocessing,
    scoring,
    splits,
    training,
)
from onwing.plans.bundles import run_bundle_scoring, run_bundle_training
from onwing.plans.scorer_search import run_scorer_search
from onwing.plans.worklist import STAGES, run_worklist
from onwing.streaming.engine_features import run_engine_features
from onwing.streaming.fleet import run_daily_alerts, run_fleet_upsert
from onwing.streaming.ingestion import run_upload_merge
from onwing.streaming.runtime import StreamSettings
from onwing.streaming.scoring import DEPLOYED_MODEL, run_error_monitor, run_risk_scoring

# Unix domain sockets to the Python workers save tens of milliseconds on each of the many short training passes.
_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.unix.domain.socket.enabled": "true",
}


class _Subcommand:
    """A subcommand that passes its parsed arguments to a job as keyword arguments."""

    def __init__(
        self,
        subparsers: argparse._SubParsersAction,
        name: str,
        job: Callable,
        *required: str,
    ):
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        self.parser = subparsers.add_parser(name, help=summary, description=job.__doc__)
        self.parser.set_defaults(command=self)
        self.job = job
        self.groups: list[tuple[str, type, list[str]]] = []
        for arg_name in required:
            self.parser.add_argument(arg_name)

    def option(self, name: str, **kwargs: object) -> _Subcommand:
        self.parser.add_argument(f"--{name.replace('_', '-')}", **kwargs)
        return self

    def settings(
        self, param_name: str, settings_type: type, **options: dict
    ) -> _Subcommand:
        """Expose selected fields of a settings class as options and pass them to the job as one object."""
        for name, kwargs in options.items():
            self.option(
                name,
                default=getattr(settings_type, name),
                help="default: %(default)s",
                **kwargs,
            )
        self.groups.append((param_name, settings_type, list(options)))
        return self

    def run(self, spark: SparkSession, args: dict) -> object:
        for param_name, settings_type, field_names in self.groups:
            args[param_name] = settings_type(
                **{name: args.pop(name) for name in field_names}
            )
        return self.job(spark, **args)


def run_query(
    spark: SparkSession, name: str, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Run a query from onwing.plans by name, e.g. dashboard.fleet_alerts, and optionally save it as Parquet."""
    module_name, _, function_name = name.rpartition(".")
    result_df = getattr(
        importlib.import_module(f"onwing.plans.{module_name}"), function_name
    )(spark, data_dir)
    if save_to is None:
        return result_df
    result_df.write.parquet(save_to)
    return spark.read.parquet(save_to)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "onwing", description="Remaining-life analytics for fleet telemetry."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    _add_data_commands(subparsers)
    _add_model_commands(subparsers)
    _add_fleet_commands(subparsers)
    _add_streaming_commands(subparsers)
    return parser


def _add_preprocessing_options(command: _Subcommand) -> _Subcommand:
    return command.settings(
        "settings",
        PreprocessSettings,
        outlier_rule={"choices": OUTLIER_RULES},
        outlier_threshold={"type": float},
        scaler={"choices": SCALING_METHODS},
        n_features={"type": int},
        n_components={"type": int},
        causal={"action": "store_true"},
    )


def _add_data_commands(subparsers: argparse._SubParsersAction) -> None:
    _Subcommand(
        subparsers, "worklist", run_worklist, "input_path", "output_dir"
    ).option("stage", choices=STAGES)
    _Subcommand(subparsers, "query", run_query, "name", "data_dir").option("save_to")
    _Subcommand(
        subparsers, "ingest", ingestion.run_ingestion, "input_path", "output_dir"
    )
    _Subcommand(subparsers, "trace", exploration.engine_traces, "data_dir").option(
        "engine_id", type=int
    )
    load_cmd = _Subcommand(
        subparsers, "load-csv", ingestion.run_csv_loading, "input_path", "output_dir"
    )
    load_cmd.option("sensors", nargs="+", default=()).option(
        "texts", nargs="+", default=()
    )
    _add_preprocessing_options(
        _Subcommand(
            subparsers,
            "preprocess",
            preprocessing.run_preprocessing,
            "input_path",
            "output_dir",
        )
    )
    apply_job = preprocessing.run_saved_preprocessor
    _Subcommand(
        subparsers,
        "apply-preprocessor",
        apply_job,
        "input_path",
        "preprocessor_path",
        "output_dir",
    )
    _Subcommand(
        subparsers, "split", splits.run_split, "input_path", "output_dir"
    ).settings(
        "settings",
        SplitSettings,
        train_fraction={"type": float},
        validation_fraction={"type": float},
        seed={"type": int},
    )


def _add_model_commands(subparsers: argparse._SubParsersAction) -> None:
    train_cmd = _Subcommand(
        subparsers, "train", training.run_training, "readings_path", "model_dir"
    )
    train_cmd.option("split_lists_path").option(
        "model", choices=FAMILIES, default="random_forest"
    )

    compare_cmd = _Subcommand(
        subparsers,
        "compare",
        training.run_model_comparison,
        "readings_path",
        "output_dir",
    )
    compare_cmd.option("split_lists_path").option("fold_by_engine", action="store_true")
    compare_cmd.option("spare_test_engines", action="store_true")
    file_args = ("features_path", "labels_path")
    train_files_cmd = _Subcommand(
        subparsers, "train-files", training.run_file_training, *file_args, "output_dir"
    )
    train_files_cmd.option(
        "validation_paths", nargs=2, metavar=("FEATURES", "LABELS")
    ).option("sensors", nargs="+")
    for command in (compare_cmd, train_files_cmd):
        command.option("families", nargs="+", choices=FAMILIES).option(
            "n_folds", type=int, default=N_FOLDS
        )
        command.option("tune", action="store_true")
        command.settings(
            "search",
            SearchSettings,
            n_draws={"type": int},
            scorer={"metavar": "NAME[=AGGREGATE]"},
        )

    forests_cmd = _Subcommand(
        subparsers,
        "grow-forests",
        training.run_forest_growing,
        "readings_path",
        "models_dir",
    )
    forests_cmd.option("split_lists_path")
    tune_cmd = _Subcommand(
        subparsers, "tune", run_scorer_search, "readings_path", "output_dir"
    )
    tune_cmd.option("scorers", nargs="+", default=["mse"], metavar="NAME[=AGGREGATE]")
    tune_cmd.option(
        "grid",
        type=json.loads,
        help="a JSON object with the values to try for each setting",
    )
    bundle_cmd = _Subcommand(
        subparsers, "train-bundle", run_bundle_training, "readings_path", "bundle_dir"
    )
    _add_preprocessing_options(bundle_cmd)
    for command in (tune_cmd, bundle_cmd):
        command.option("family", choices=FAMILIES, default="ridge").option(
            "n_folds", type=int, default=N_FOLDS
        )
    _Subcommand(
        subparsers,
        "score-bundle",
        run_bundle_scoring,
        "readings_path",
        "bundle_dir",
        "output_dir",
    )
    _Subcommand(subparsers, "trials", read_trials, "folder")

    preprocessed_cmd = _Subcommand(
        subparsers,
        "train-preprocessed",
        training.run_preprocessed_training,
        "readings_path",
        "output_dir",
    )
    preprocessed_cmd.option("model", choices=FAMILIES, default="ridge")
    scoring_args = ("preprocessor_path", "model_dir", "output_dir")
    _Subcommand(
        subparsers,
        "score-uploads",
        scoring.run_upload_scoring,
        "uploads_path",
        "history_path",
        *scoring_args,
    )
    _Subcommand(
        subparsers,
        "predict",
        scoring.run_prediction,
        "readings_path",
        "model_dir",
        "output_dir",
    )

    test_args = ("readings_path", "split_lists_path")
    dir_args = ("models_dir", "output_dir")
    eval_cmd = _Subcommand(
        subparsers,
        "evaluate",
        scoring.run_trained_model_evaluation,
        *test_args,
        *dir_args,
    )
    eval_files_cmd = _Subcommand(
        subparsers, "evaluate-files", scoring.run_file_evaluation, *file_args, *dir_args
    )
    for command in (eval_cmd, eval_files_cmd.option("metadata_path")):
        command.settings(
            "errors",
            ErrorSettings,
            **{field.name: {"type": float} for field in fields(ErrorSettings)},
        )
    eval_stored_job = scoring.run_stored_model_evaluation
    _Subcommand(
        subparsers,
        "evaluate-stored",
        eval_stored_job,
        *test_args,
        "terms_path",
        "nodes_path",
        "output_dir",
    )

    label_risk_cmd = _Subcommand(
        subparsers,
        "label-risk",
        evaluation.label_failure_risk,
        "data_dir",
        "output_dir",
    )
    label_risk_cmd.settings(
        "curve", RiskCurve, threshold={"type": float}, steepness={"type": float}
    )


def _add_fleet_commands(subparsers: argparse._SubParsersAction) -> None:
    snapshot_cmd = _Subcommand(
        subparsers,
        "snapshot",
        dashboard.run_snapshot,
        "forecasts_path",
        "advice_path",
        "output_dir",
    )
    snapshot_cmd.option("as_of", type=datetime.fromisoformat)
    dashboard_job = dashboard.run_evaluation_dashboard
    dashboard_cmd = _Subcommand(
        subparsers,
        "dashboard",
        dashboard_job,
        "results_dir",
        "advice_path",
        "output_dir",
    )
    dashboard_cmd.option("as_of", type=datetime.fromisoformat)
    _Subcommand(
        subparsers, "changes", dashboard.run_snapshot_comparison, "dashboard_dir"
    )
    export_cmd = _Subcommand(
        subparsers, "export", dashboard.export_fleet, "data_dir", "output_dir"
    )
    export_cmd.option("category").option("term").option(
        "as_of", type=datetime.fromisoformat
    )
    search_cmd = _Subcommand(subparsers, "search", dashboard.search_fleet, "data_dir")
    search_cmd.settings(
        "selection",
        FleetFilter,
        category={},
        term={},
        min_rul={"type": float},
        max_rul={"type": float},
    )
    _Subcommand(
        subparsers, "engine", dashboard.look_up_engine, "data_dir", "display_id"
    )


def _add_streaming_commands(subparsers: argparse._SubParsersAction) -> None:
    def add_command(name: str, job: Callable, *input_args: str) -> _Subcommand:
        command = _Subcommand(subparsers, name, job, *input_args, "output_dir")
        return command.settings(
            "settings", StreamSettings, interval={}, files_per_batch={"type": int}
        )

    add_command("stream-uploads", run_upload_merge, "uploads_path")
    add_command("stream-features", run_engine_features, "readings_path")
    risk_cmd = add_command(
        "stream-risk", run_risk_scoring, "readings_path", "terms_path"
    )
    risk_cmd.option("model_name", default=DEPLOYED_MODEL)
    add_command("stream-errors", run_error_monitor, "predictions_path", "readings_path")
    add_command("stream-fleet", run_fleet_upsert, "forecasts_path")
    add_command("stream-alerts", run_daily_alerts, "forecasts_path")


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("onwing").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName("onwing")
        .config(map=_SESSION_SETTINGS)
        .getOrCreate()
    )
    try:
        result = args.pop("command").run(spark, args)
    except (FileNotFoundError, EngineNotFoundError) as error:
        parser.exit(1, f"{error}\n")
    if isinstance(result, DataFrame):
        result.show()
    elif result is not None:
        print(json.dumps(result, indent=2, ensure_ascii=False, default=str))
