"""Tests for loading telemetry from CSV, using synthetic edge cases and malformed input."""

import csv
import io
from itertools import product

import pytest

from onwing.operators.skew import literal_table
from onwing.plans.ingestion import run_csv_loading
from onwing.sources import csv_files
from onwing.sources.tables import read_telemetry, write_csv
from tests.support import read_json

SPECIAL_CHARS = ["a", ",", '"', "\\", "\n", "\r", " ", "é"]


def write_file(path, text):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(text.encode())
    return path


def test_csv_round_trip_preserves_arbitrary_strings(spark, tmp_path):
    short_strings = [
        "".join(chars)
        for length in range(4)
        for chars in product(SPECIAL_CHARS, repeat=length)
    ]
    notes = [
        None,
        *short_strings,
        "a\n7,8,b",
        "#1",
        "null",
        "\t",
        "发动机 🙂",
        "reading_id,engine_id,rul,note",
        "long\n" * 20_000,
    ]
    rows = [(reading_id, 1, 2, note, note) for reading_id, note in enumerate(notes)]
    df = literal_table(
        spark,
        rows,
        "reading_id long, engine_id long, rul long, health_state string, note string",
    )
    path = write_csv(df.coalesce(3), tmp_path, "written")
    assert sorted(read_telemetry(spark, path, sensors=()).collect()) == rows


def test_reading_ids_follow_file_order_with_mixed_headers_and_line_endings(
    spark, tmp_path, tight_limits
):
    expected = []
    for file_index, (line_ending, note) in enumerate(
        product(["\n", "\r\n"], ["plain", 'two\nlines, "quoted"', "two\r\nlines"])
    ):
        columns, buffer = ["engine_id", "rul", "note"][
            :: 1 if file_index % 2 else -1
        ], io.StringIO()
        records = [
            {"engine_id": file_index, "rul": rul, "note": note} for rul in (9, 8)
        ]
        csv_rows = [
            columns,
            *([record[column] for column in columns] for record in records),
        ]
        csv.writer(buffer, lineterminator=line_ending).writerows(csv_rows)
        write_file(
            tmp_path / "in" / f"{file_index}.csv",
            "\ufeff" * (file_index > 3) + buffer.getvalue(),
        )
        expected += [
            (2 * file_index, file_index, 9, note),
            (2 * file_index + 1, file_index, 8, note),
        ]
    loaded_df = read_telemetry(spark, tmp_path / "in").select(
        "reading_id", "engine_id", "rul", "note"
    )
    assert sorted(loaded_df.collect()) == expected


def test_file_is_split_into_partitions_unless_it_has_multiline_fields(spark, tmp_path):
    session = spark.newSession()
    lines = "".join(f'{n},"a, ""b""",5" pipe\n' for n in range(300))
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    for last_record, is_splittable in (
        ("300,x,y\n", True),
        ('300,5" pipe,"x\ny"\n', False),
    ):
        path = write_file(
            tmp_path / f"{is_splittable}.csv", f"no,a,b\n{lines}{last_record}"
        )
        raw_df = csv_files.read_raw_csv(session, str(path), "no")
        assert (raw_df.rdd.getNumPartitions() > 1) == is_splittable
        assert raw_df.count() == 301 and raw_df.first() == ("0", 'a, "b"', '5" pipe')


def test_casts_sensors_to_double_and_infers_other_types_losslessly(
    spark, tmp_path, caplog
):
    text = (
        "Engine_ID,RUL,Probe,dead,bay,ratio,washed,tag,code,blank\n"
        "1,9,ERR,ERR,3,0.5,true,7,007,\n1,8,inf,ERR,,2,False,8,008,\n2,7,2.5,,4,1e3,,x,009,\n"
    )
    path = write_file(tmp_path / "in" / "merged.txt", text)
    loaded_df = run_csv_loading(
        spark, path, tmp_path / "out", sensors=["Probe", "dead", "gone"], texts=["code"]
    )
    expected_types = (
        "double",
        "double",
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
        "string",
    )
    assert tuple(dtype for _, dtype in loaded_df.dtypes[3:]) == expected_types
    assert [row[3:] for row in sorted(loaded_df.collect())] == [
        (None, None, 3, 0.5, True, "7", "007", None),
        (None, None, None, 2, False, "8", "008", None),
        (2.5, None, 4, 1000, None, "x", "009", None),
    ]
    expected_report = {
        "n_rows": 3,
        "n_columns": 11,
        "empty_columns": ["dead", "blank"],
        "absent_sensors": ["gone"],
    }
    assert (
        read_json(tmp_path / "out/load_report.json") == expected_report
        and "without any value: dead, blank" in caplog.text
    )


def test_header_only_file_loads_as_empty_dataframe(spark, tmp_path):
    loaded_df = run_csv_loading(
        spark,
        write_file(tmp_path / "in.csv", "engine_id,rul,probe\n"),
        sensors=["probe"],
    )
    assert loaded_df.collect() == [] and dict(loaded_df.dtypes)["probe"] == "double"


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("engine_id,x\n1,2\n", "columns: rul"),
        ("rul,RUL\n", "once"),
        ('rul,"a\nb"\n', "one line"),
        ("\n", "a header"),
    ],
)
def test_rejects_invalid_or_missing_files(spark, tmp_path, text, complaint):
    with pytest.raises(ValueError, match=complaint):
        run_csv_loading(spark, write_file(tmp_path / "in.csv", text))
    with pytest.raises(FileNotFoundError):
        run_csv_loading(spark, tmp_path / "absent.csv")
