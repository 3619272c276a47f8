import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from onwing.operators import folds, splitting
from onwing.operators.splitting import SplitSettings
from onwing.plans import splits
from onwing.sources import split_files
from onwing.sources.tables import read_readings
from tests.support import (
    collect_column,
    read_pandas_readings,
    get_physical_plan,
    read_csv_folder,
    read_json,
    write_tables,
)


@given(st.lists(st.integers(0, 10**12), min_size=1, max_size=18), st.fractions(0, 1))
def test_allocations_sum_to_total_and_are_within_one_of_exact_quota(sizes, fraction):
    total = math.ceil(fraction * sum(sizes))
    allocations = splitting.allocate_proportionally(total, sizes)
    assert sum(allocations) == total
    for allocation, size in zip(allocations, sizes):
        assert allocation <= size
        assert abs(allocation * sum(sizes) - total * size) < max(sum(sizes), 1)


def test_split_fractions_are_exact_and_validated():
    assert math.ceil(SplitSettings().test_share * 260) == 39
    with pytest.raises(ValueError):
        SplitSettings(0.9, 0.2)


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_engines_are_split_proportionally_within_each_stratum(
    spark, request, tight_limits, tables
):
    data_dir = request.getfixturevalue(tables)
    by_engine = (
        read_pandas_readings(data_dir)
        .sort_values(["flight_cycle_number", "reading_id"])
        .groupby("engine_id")
    )
    mean_rul = by_engine.rul.mean()
    n_bins = max(1, min(5, len(mean_rul) // 10))
    bin_edges = mean_rul.quantile(np.arange(1, n_bins) / n_bins).to_numpy()
    expected_bins = (mean_rul.to_numpy()[:, None] >= bin_edges - 1e-9).sum(
        axis=1
    ) + 0 * mean_rul

    engines = (
        splitting.split_engines(read_readings(spark, data_dir))
        .toPandas()
        .sort_values("engine_id")
    )
    assert list(engines.n_readings) == list(by_engine.size())
    assert list(engines.health_code) == list(by_engine.health_code.first())
    np.testing.assert_array_equal(engines.rul_bin, expected_bins)

    remaining = engines
    for split_name, remaining_pct in (("test", 100), ("validation", 85)):
        in_split = remaining.split_name == split_name
        assert in_split.sum() == math.ceil(15 * len(remaining) / remaining_pct)
        strata = in_split.groupby(
            [remaining.health_code, remaining.rul_bin], dropna=False
        )
        assert (strata.sum() - strata.size() * in_split.mean()).abs().max() < 1
        remaining = remaining[~in_split]


def test_split_depends_on_seed_but_not_row_order(spark, small_dir):
    readings = read_readings(spark, small_dir)

    def assign_splits(df, *settings):
        return collect_column(
            splitting.split_engines(df, SplitSettings(*settings)),
            "split_name",
            order="engine_id",
        )

    baseline = assign_splits(readings)
    assert (
        assign_splits(readings.orderBy("fan_stall_margin").repartition(5)) == baseline
    )
    assert assign_splits(readings, 0.7, 0.15, 7) != baseline
    assert set(assign_splits(readings, 0.8, 0)) == {"train", "test"}


def test_split_dataset_writes_each_split_and_metadata(spark, small_dir, tmp_path):
    engines = splits.split_dataset(spark, small_dir, tmp_path).toPandas()
    info = read_json(tmp_path / "split_info.json")
    assert (info["dataset"]["n_engines"], info["engines_in_two_splits"]) == (
        len(engines),
        0,
    )
    for name, group in engines.groupby("split_name"):
        full_df, features, labels = (
            read_csv_folder(tmp_path / subdir / f"split_name={name}")
            for subdir in ("full", "features", "labels")
        )
        assert set(full_df.engine_id) == set(group.engine_id)
        assert (
            len(full_df)
            == len(features)
            == len(labels)
            == info["splits"][name]["n_readings"]
            == group.n_readings.sum()
        )
        assert not {
            "rul",
            "engine_id",
            "fd_set",
            "flight_cycle_number",
            "recorded_at",
        } & set(features.columns)


def test_warns_on_split_leakage_and_small_training_set(spark, tmp_path, caplog):
    split_lists = [{"engine_id": 1, "split_name": name} for name in ("train", "test")]
    data_dir = write_tables(
        tmp_path, readings=[{"reading_id": 1, "engine_id": 1}], split_lists=split_lists
    )
    splits.split_leakage(spark, data_dir)
    splits.split_statistics(spark, data_dir)
    assert "1 engines are in both the train and the test split" in caplog.text
    assert "Only 1 training readings" in caplog.text


def test_feature_columns_exclude_ids_and_timestamps(spark):
    df = spark.range(1).selectExpr(
        "1 AS ID", "2 AS Timestamp", "3 AS rul", "'a' AS note", "4D AS x"
    )
    assert split_files.get_feature_columns(df) == ["x"]
    with pytest.raises(ValueError, match="No feature column"):
        split_files.get_feature_columns(df.drop("x"))


def test_load_labelled_validates_feature_label_alignment(spark, tmp_path, caplog):
    with pytest.raises(FileNotFoundError):
        split_files.load_labelled(spark, tmp_path)
    df = spark.range(4).selectExpr(
        "id AS reading_id",
        "'train' AS split_name",
        "nullif(id, 2) AS rul",
        "id / 3 AS x",
    )
    split_files.save_splits(df, tmp_path)
    assert collect_column(
        split_files.load_labelled(spark, tmp_path, "train"), "rul"
    ) == [0, 1, None, 3]
    assert "Null labels" in caplog.text
    with pytest.raises(FileNotFoundError):
        split_files.load_labelled(spark, tmp_path, "test")
    (tmp_path / "labels/split_name=train/stray.csv").write_text("reading_id,rul\n9,9\n")
    with pytest.raises(ValueError, match="4 feature rows but 5 label rows"):
        split_files.load_labelled(spark, tmp_path)


def test_expanding_folds_grow_and_skip_engines_with_too_few_readings(spark):
    readings = spark.range(18).selectExpr(
        "id AS reading_id", "id DIV 13 AS engine_id", "-id AS flight_cycle_number"
    )
    fold_sizes = (
        folds.build_expanding_folds(readings)
        .groupBy("fold_no")
        .pivot("fold_role", ["train", "test"])
        .count()
    )
    assert sorted(fold_sizes.collect()) == [
        (fold, 3 + 2 * fold, 2) for fold in range(5)
    ]
    with pytest.raises(ValueError, match="flight_cycle_number"):
        folds.build_expanding_folds(readings.drop("flight_cycle_number"))


def test_consecutive_folds_assign_remainder_rows_to_first_folds(spark, tight_limits):
    readings = spark.range(503).selectExpr("id * id - 99 AS reading_id")
    expected = [
        fold
        for fold, indices in enumerate(np.array_split(range(503), 5))
        for _ in indices
    ]
    assert collect_column(folds.with_consecutive_folds(readings), "fold_no") == expected


def test_engine_folds_assign_each_engine_to_one_fold(spark, small_dir):
    assignments = folds.with_engine_folds(read_readings(spark, small_dir)).toPandas()
    assert assignments.groupby("engine_id").fold_no.nunique().max() == 1
    assert set(assignments.fold_no) == set(range(5))


def test_lifecycle_strata_fall_back_to_label_bins_without_cycles(spark):
    readings = spark.range(5).selectExpr(
        "id AS reading_id", "1 AS engine_id", "id AS flight_cycle_number", "id AS rul"
    )
    assert collect_column(splitting.add_lifecycle_strata(readings), "stratum") == [
        None,
        "Early",
        "Mid_Early",
        "Mid_Late",
        "Late",
    ]
    assert collect_column(
        splitting.add_lifecycle_strata(readings.drop("flight_cycle_number")), "stratum"
    ) == list("01234")


def test_join_is_materialised_when_split_lists_exceed_broadcast_limit(
    spark, tight_limits
):
    readings = spark.range(40).selectExpr("id AS reading_id", "id % 10 AS engine_id")
    split_lists = spark.range(6).selectExpr("id AS engine_id", "'test' AS split_name")
    result_dfs = [
        *splitting.split_train_holdout(readings, split_lists),
        splitting.with_split(readings, split_lists),
    ]
    result_dfs.append(splitting.with_strictest_split(readings, split_lists))
    assert [df.count() for df in result_dfs] == [16, 24, 24, 40]
    assert not any("Join" in get_physical_plan(df) for df in result_dfs)
