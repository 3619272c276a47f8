import inspect
import json
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest

from onwing import cli
from onwing.sources import scratch
from tests.support import read_json


def run(*args):
    cli.main([str(arg) for arg in args])


def test_command_arguments_match_job_signatures():
    parser = cli.build_parser()
    assert "worklist" in parser.format_help()
    for subparser in parser._subparsers._group_actions[0].choices.values():
        arguments = vars(
            subparser.parse_args(["x"] * len(subparser._get_positional_actions()))
        )
        command = arguments.pop("command")
        command.job = inspect.signature(command.job).bind
        command.run(None, arguments)


def test_split_train_and_predict_end_to_end(spark, small_dir, tmp_path):
    readings_path = f"{small_dir}/readings.parquet"
    run("split", readings_path, tmp_path, "--train-fraction", 0.5, "--seed", 1)
    assert read_json(tmp_path / "split_info.json")["settings"]["train_fraction"] == 0.5
    run(
        "train",
        readings_path,
        tmp_path / "model",
        "--model",
        "lasso",
        "--split-lists-path",
        tmp_path / "engines",
    )
    run("predict", tmp_path / "full/split_name=test", tmp_path / "model", tmp_path)
    predictions = pd.read_parquet(tmp_path / "predictions")
    assert (
        len(predictions)
        == read_json(tmp_path / "split_info.json")["splits"]["test"]["n_readings"]
    )
    assert predictions.predicted_rul.corr(predictions.rul) > 0.6


def test_query_command_saves_result(spark, small_dir, tmp_path, capsys):
    run(
        "query",
        "dashboard.risk_distribution",
        small_dir,
        "--save-to",
        tmp_path / "counts",
    )
    assert len(pd.read_parquet(tmp_path / "counts")) == 3
    assert "Critical" in capsys.readouterr().out


def test_engine_command_prints_json_or_reports_not_found(spark, odd_dir, capsys):
    run("engine", odd_dir, "ENG-0001")
    assert json.loads(capsys.readouterr().out)["engine_id"] == 1
    with pytest.raises(SystemExit, match="1"):
        run("engine", odd_dir, "ENG-9999")
    assert "Engine not found" in capsys.readouterr().err


def test_cluster_requires_shared_checkpoint_dir():
    def make_fake_session(master, checkpoint_dir):
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _: None,
        )
        return SimpleNamespace(
            sparkContext=context, conf=SimpleNamespace(get=lambda *_: checkpoint_dir)
        )

    assert (
        scratch.get_checkpoint_dir(make_fake_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    assert Path(
        scratch.get_checkpoint_dir(make_fake_session("local[2]", None))
    ).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(make_fake_session("yarn", None))
