"""Tests for reading telemetry files and run archives. The corrupted inputs are synthetic."""

import pytest

from onwing.sources import files, run_archive, split_files, tables
from onwing.sources.tables import read_telemetry


def write_files(directory, **contents):
    directory.mkdir(exist_ok=True)
    for name, text in contents.items():
        (directory / f"{name}.csv").write_text(text)
    return [directory / f"{name}.csv" for name in contents]


def test_csv_files_in_directory_are_unioned_by_column_name(spark, tmp_path):
    reordered_csv = "\ufeffRUL,y,engine_id\r\n200,7,2\r\n300,8,3\r\n"
    write_files(
        tmp_path / "a b", a="engine_id,rul,x\n1,100,0.5\n", b=reordered_csv, c=""
    )
    telemetry = read_telemetry(spark, tmp_path / "a b")
    assert telemetry.columns == ["reading_id", "engine_id", "rul", "x", "y"]
    assert sorted(telemetry.collect()) == [
        (0, 1, 100, 0.5, None),
        (1, 2, 200, None, 7),
        (2, 3, 300, None, 8),
    ]


def test_schema_inference_tolerates_malformed_sensor_values_and_preserves_decimals(
    spark, tmp_path, caplog
):
    text = "engine_id,flight_cycle_number,rul,vibration,crew\n9007199254740993,212.0,10.7,ERR,Ada\n2,3,5,1.5,Bo\n"
    telemetry = read_telemetry(spark, *write_files(tmp_path, a=text))
    assert [dtype for _, dtype in telemetry.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "double",
        "double",
        "string",
    ]
    assert sorted(telemetry.collect()) == [
        (0, 9007199254740993, 212, 10.7, None, "Ada"),
        (1, 2, 3, 5, 1.5, "Bo"),
    ]
    assert (
        "vibration has 1 unreadable values" in caplog.text and "crew" not in caplog.text
    )


@pytest.mark.parametrize("engine", ["E1", "1.5", ""])
def test_rejects_non_integer_engine_ids(spark, tmp_path, engine):
    with pytest.raises(ValueError, match="1 rows have no integer as engine_id"):
        read_telemetry(
            spark,
            *write_files(
                tmp_path, a=f"reading_id,engine_id,rul\n1,{engine},2\n2,7,3\n"
            ),
        )


def test_format_is_detected_from_first_data_file(spark, tmp_path):
    for path in (
        "one.csv/_SUCCESS",
        "one.csv/.x.csv.crc",
        "one.csv/day=1/part.parquet",
        "two/day=1/part.CSV.gz",
    ):
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).touch()
    assert [
        files.is_csv_data(spark, tmp_path / name) for name in ("one.csv", "two")
    ] == [False, True]


def test_features_and_labels_join_by_line_order_regardless_of_partitioning(
    spark, tmp_path
):
    feature_csv = "".join(f"{n}.000000000\n" for n in range(900))
    label_csv = "".join(f"{2 * n}\n" for n in range(900))
    paths = write_files(
        tmp_path,
        features=f"x\n{feature_csv}",
        labels=f"RUL\n{label_csv}",
        short="rul\n1\n",
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    joined_df = split_files.read_features_with_labels(session, *paths[:2]).select(
        "reading_id", "x", "rul", "engine_id"
    )
    assert sorted(joined_df.collect()) == [(n, n, 2 * n, None) for n in range(900)]
    with pytest.raises(ValueError, match="do not pair up"):
        split_files.read_features_with_labels(spark, paths[0], paths[2])
    with pytest.raises(FileNotFoundError):
        split_files.read_features_with_labels(spark, paths[0], tmp_path / "absent.csv")


def test_archive_skips_malformed_json_and_tolerates_duplicate_keys(spark):
    training_template = '{"results": {"good": {"train_results": {"rmse": 1}}%s}}'
    evaluation_template = '{"good": {"rmse": 1}%s}'
    duplicate_keys = ', "odd": {"note": 1, "note": 2, "rmse": 2, "train_results": {"rmse": 2}}, "text": {"rmse": "3"}'
    bodies = [
        (kind, body)
        for kind, template in (
            ("training", training_template),
            ("evaluation", evaluation_template),
        )
        for body in (
            template % duplicate_keys,
            *(
                template % "" + suffix
                for suffix in (",{}] junk", ",null] junk", " junk", "]")
            ),
        )
    ]
    rows = [(run_id, kind, None, body) for run_id, (kind, body) in enumerate(bodies)]
    archive = spark.createDataFrame(
        rows, "run_id long, run_kind string, written_at timestamp_ntz, body string"
    )
    train_df = run_archive.training_results(archive).select(
        "run_id", "model_name", "train_rmse"
    )
    eval_df = run_archive.evaluation_results(archive).select(
        "run_id", "model_name", "rmse"
    )
    assert sorted(train_df.union(eval_df).collect()) == [
        (0, "good", 1),
        (0, "odd", 2),
        (5, "good", 1),
        (5, "odd", 2),
    ]


def test_guarded_cast_matches_try_cast_and_profiling_skips_sensor_integer_counts(spark):
    values = [
        "ERR",
        "7",
        " 1e3",
        "-.5",
        "NaN",
        "inf",
        "Infinity",
        "none",
        "",
        "é",
        "true",
        None,
    ]
    raw_df = spark.createDataFrame(
        [(value, value) for value in values], "probe string, other string"
    )
    actual, expected = zip(
        *raw_df.selectExpr(
            tables._cast_to_double("probe"), "try_cast(probe AS double)"
        ).collect()
    )
    assert str(actual) == str(expected)
    profiles = tables._profile_column_types(raw_df, raw_df.columns, {"probe"})
    assert profiles["probe"][:3] == profiles["other"][:3] == (12, 10, 6)
    assert (profiles["probe"].n_integers, profiles["other"].n_integers) == (0, 2)
