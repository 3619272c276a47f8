import random

import pandas as pd
import pytest

import corpus_pipeline
from onwing.llm.tables import CORPUS_SCHEMAS
from tests.llm.support import (
    generate_text,
    generate_words,
    table,
    with_conflicting_columns,
    apply_random_edits,
)

BENCHMARK_PASSAGE = generate_text(15, "benchmark")


def write_corpus(spark, data_dir, rows):
    with_conflicting_columns(
        table(spark, rows, CORPUS_SCHEMAS["documents"])
    ).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, [(1, BENCHMARK_PASSAGE)], CORPUS_SCHEMAS["benchmark"]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    words = generate_words(300, "original")
    unique_text = generate_text(30, "own")
    near_duplicate = "\n".join(
        [apply_random_edits(words[:150], 2, random.Random(0)), " ".join(words[150:])]
    )
    lines = [generate_text(12, f"line {line_no}") for line_no in range(30)]
    texts = {
        1: " ".join(words) + "\nSubscribe now",
        2: None,
        3: "",
        4: "12345",
        5: f"Subscribe now\n{unique_text}",
        6: " ".join(words),
        7: near_duplicate,
        8: f"{generate_text(40, 'leak')} {BENCHMARK_PASSAGE.upper()}",
        10: "\n".join(lines),
        11: "\n".join([*lines[:15], generate_text(12, "edited line"), *lines[16:]]),
        9: generate_text(30_000, "long"),
    }
    rows = [
        (doc_id, text, "xx", "web", len(text or "")) for doc_id, text in texts.items()
    ]
    write_corpus(
        spark,
        tmp_path,
        [*rows, rows[-1], (None, generate_text(20, "nameless"), None, None, None)],
    )
    packed = corpus_pipeline.run(spark, str(tmp_path), tmp_path / "out").toPandas()

    outputs = {
        name: pd.read_parquet(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    }
    assert {
        name: sorted(output_df.doc_id.fillna(0)) for name, output_df in outputs.items()
    } == {
        "language_id": [0, 1, 5, 6, 7, 8, 9, 9, 10, 11],
        "line_dedup": [0, 1, 5, 7, 8, 9, 9, 10, 11],
        "near_dedup": [0, 1, 5, 8, 9, 10],
        "decontamination": [0, 1, 5, 9, 10],
    }
    input_columns = list(pd.read_parquet(tmp_path / "documents.parquet").columns)
    assert all(
        list(output_df.columns) == input_columns for output_df in outputs.values()
    )
    clean_df = outputs["decontamination"].set_index("doc_id")
    assert list(clean_df.text[[1, 5, 9]]) == [
        texts[1],
        unique_text,
        texts[9],
    ] and clean_df.n_chars[5] == len(unique_text)
    assert (
        set(packed.doc_id.fillna(0)) == {0, 1, 5, 9, 10}
        and (packed.ids.map(len) == 4 * packed.length).all()
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None, None, None)]], ids=["no rows", "only nulls"]
)
def test_each_stage_handles_empty_or_all_null_input(spark, tmp_path, rows):
    write_corpus(spark, tmp_path, rows)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    counts = [
        stage(spark, docs, str(tmp_path)).count() for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == [0, *[len(rows)] * 4]
