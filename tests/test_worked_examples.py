"""Test queries on small datasets against hand-calculated results."""

import math
from datetime import date, datetime

import pytest

from onwing.plans import (
    dashboard,
    evaluation,
    exploration,
    ingestion,
    preprocessing,
    splits,
)
from onwing.schema import FAN_MARGIN, SENSORS
from tests.support import write_tables

NAN = float("nan")


def make_records(names, rows, **constants):
    return [constants | dict(zip(names.split(), row)) for row in rows]


READINGS = make_records(
    f"reading_id engine_id flight_cycle_number rul health_state {FAN_MARGIN}",
    [
        (1, 1, 25, 30, "healthy", 0.0),
        (2, 1, 25, 30, "healthy", -0.0),
        (3, 1, 100, 0, "critical", 3.0),
        (4, 2, 0, 10, "", 2.0),
        (5, 2, 8, 10, "Critical", 2.0),
        (6, 3, 5, None, None, NAN),
        (7, 3, 5, None, None, None),
        (8, 3, 5, None, None, math.inf),
    ],
    **dict.fromkeys(SENSORS, 1.0) | {"fan_stall_margin_trend": None},
    fd_set="A",
    recorded_at=datetime(2025, 1, 1),
)
PREDICTIONS = make_records(
    "model_name reading_id predicted_rul",
    [
        ("a", 1, 40.0),
        ("a", 1, 40.0),
        ("a", 3, -20.0),
        ("a", 4, 10.0),
        ("a", 5, NAN),
        ("a", 6, 1.0),
        ("a", 99, 1.0),
    ]
    + [("b", 2, 17.0)],
)
# Risk is 66% at a predicted RUL of 43.37, 33% at 57.08, and 80% at 36.14.
FORECASTS = make_records(
    "forecast_id engine_id issued_at predicted_rul",
    [
        (1, 1, datetime(2025, 1, 1), 300.0),
        *[(2, 1, datetime(2025, 3, 30, 23), 50.0)] * 2,
        (3, 2, datetime(2025, 3, 31), 99.0),
        (4, 2, datetime(2025, 3, 31), 50.5),
        (5, 3, datetime(2025, 3, 1), NAN),
        (6, 4, datetime(2025, 3, 2), 36.2),
        (7, 12345, datetime(2025, 3, 31), -5.0),
        (8, 12346, datetime(2025, 3, 31), 43.3),
        (9, 7, datetime(2025, 3, 31), 43.4),
        (10, 8, datetime(2025, 3, 31), 250.0),
    ],
    flight_cycle_number="n/a",
    health_status="",
)
NODES = make_records(
    "model_name tree_no node_no feature threshold contribution",
    [
        ("m", 1, 1, FAN_MARGIN, 2.0, None),
        ("m", 1, 2, None, None, 10.0),
        ("m", 1, 3, None, None, 20.0),
        ("m", 2, 1, FAN_MARGIN, 0.0, None),
        ("m", 2, 3, None, None, 0.5),
        ("old", 1, 1, "bleed_flow", 0.0, None),
    ],
)
CSV_BODIES = [
    '\ufeffengine_id,rul,x\r\n1,,\r\n\r\n2,"5",\r\n3,4\r\n4,"5,6',
    "RUL,engine_id\n1,2",
    "\ufeff\n",
    None,
]


@pytest.fixture(scope="module")
def rows_of(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        readings=READINGS,
        predictions=PREDICTIONS,
        forecasts=FORECASTS,
        model_nodes=NODES,
        csv_uploads=make_records("upload_id body", enumerate(CSV_BODIES)),
        split_lists=make_records(
            "engine_id split_name",
            [(1, "train"), (1, "train"), (2, "train"), (2, "test")],
        ),
        advice_texts=make_records(
            "tier reason advice", [("Critical", "Worn", "Ground it")]
        ),
    )

    def run_query(query, where="true", columns="*"):
        result_df = query(spark, data_dir).where(where).select(*columns.split())
        return result_df.orderBy(*result_df.columns).collect()

    return run_query


def test_upload_validation_results(rows_of):
    assert rows_of(ingestion.validate_uploads) == [
        (0, "accepted", "", 3, 4, 2, "x"),
        (1, "refused", "rul", 2, 1, 0, ""),
        (2, "empty", "", 0, 0, 0, ""),
        (3, "empty", "", 0, 0, 0, ""),
    ]


def test_duplicate_detection_normalises_signed_zeros_and_missing_values(rows_of):
    duplicates = rows_of(
        exploration.duplicate_readings, columns="reading_id first_reading_id copy_no"
    )
    assert duplicates == [(2, 1, 1), (7, 6, 1), (8, 6, 2)]


def test_clean_readings_keeps_empty_strings_and_fills_null_trends_with_zero(rows_of):
    cleaned_rows = rows_of(
        exploration.clean_readings, columns="reading_id fan_stall_margin_trend"
    )
    assert cleaned_rows == [(1, 0), (3, 0), (4, 0), (5, 0)]


def test_fault_detection_ignores_globally_constant_sensors(rows_of):
    faults = rows_of(exploration.stuck_sensors)
    assert faults == [
        (2, FAN_MARGIN, "stuck", 2, 2, 2),
        (3, FAN_MARGIN, "dead", 3, 0, None),
    ]


def test_health_states_are_counted_without_normalisation(rows_of):
    assert rows_of(
        exploration.health_state_distribution,
        columns="rank_no health_state n_readings pct is_known",
    ) == [
        (1, None, 3, 37.5, False),
        (2, "healthy", 2, 25, True),
        (3, "", 1, 12.5, False),
        (4, "Critical", 1, 12.5, False),
        (5, "critical", 1, 12.5, True),
    ]


def test_pairwise_density_bin_counts(rows_of):
    pair_filter = f"feature_x = 'rul' AND feature_y = '{FAN_MARGIN}'"
    bin_counts = rows_of(
        exploration.pairwise_density, pair_filter, "health_state bin_x bin_y n_readings"
    )
    assert bin_counts == [
        ("", 10, 20, 1),
        ("Critical", 10, 20, 1),
        ("critical", 0, 29, 1),
        ("healthy", 29, 0, 2),
    ]


def test_perfect_predictor_has_mutual_information_equal_to_label_entropy_and_null_f_score(
    rows_of,
):
    scores = {row.feature: row[1:] for row in rows_of(preprocessing.feature_relevance)}
    assert scores[FAN_MARGIN] == (
        5,
        None,
        pytest.approx(-0.8 * math.log(0.4) - 0.2 * math.log(0.2)),
        True,
    )
    assert scores["temp_ratio_hpt_lpc"] == (5, None, 0, False)
    assert scores["fan_stall_margin_trend"] == (0, None, None, False)


def test_state_mix_counts_each_engine_once_per_split(rows_of):
    expected = [("test", 0, 0, 0), ("test", 1, 2, 1), ("test", 2, 0, 0)]
    expected += [("train", 0, 1, 0.2), ("train", 1, 2, 0.4), ("train", 2, 2, 0.4)]
    assert rows_of(splits.split_state_mix) == expected


def test_label_histograms(rows_of):
    assert len(rows_of(splits.split_label_histogram)) == 60
    non_empty_bins = rows_of(
        splits.split_label_histogram,
        "n_readings > 0",
        "split_name bin_no bin_low n_readings",
    )
    assert non_empty_bins == [
        ("test", 15, 10, 2),
        ("train", 0, 0, 1),
        ("train", 10, 10, 2),
        ("train", 29, 29, 2),
    ]


def test_alignment_audit(rows_of):
    expected = [("a", 7, 1, 1, 1, 1, 3, 1, False), ("b", 1, 0, 0, 0, 0, 1, 5, False)]
    assert rows_of(evaluation.prediction_alignment_audit) == expected


def test_residual_histogram_and_grid(rows_of):
    non_empty_bins = rows_of(
        evaluation.residual_histogram, "n > 0", "model_name bin_no bin_low n"
    )
    assert non_empty_bins == [
        ("a", 0, -20, 1),
        ("a", 20, 0, 1),
        ("a", 29, 9, 1),
        ("b", 15, -13, 1),
    ]
    assert rows_of(
        evaluation.residual_grid, columns="model_name x_axis x_bin e_bin"
    ) == [
        *[("a", "actual", *cell) for cell in ((0, 0), (10, 20), (29, 29))],
        *[("a", "predicted", *cell) for cell in ((0, 0), (15, 20), (29, 29))],
        ("b", "actual", 15, 15),
        ("b", "predicted", 15, 15),
    ]


def test_lifecycle_stage_is_early_at_25_percent_and_unknown_at_cycle_zero(rows_of):
    assert rows_of(evaluation.errors_by_lifecycle_stage) == [
        ("a", "Early", 1, 1, 10, 10, 10, pytest.approx(math.e - 1)),
        ("a", "Late", 1, 1, 20, 20, -20, pytest.approx(math.exp(20 / 13) - 1)),
        ("a", "Unknown", 1, 1, 0, 0, 0, 0),
        ("b", "Early", 1, 1, 13, 13, -13, pytest.approx(math.e - 1)),
    ]


def test_fleet_from_predictions_uses_model_with_lowest_rmse(rows_of):
    columns = "display_id reading_id cycles predicted_rul health_status failure_reason priority days_until_failure"
    assert rows_of(dashboard.fleet_from_predictions, columns=columns) == [
        ("ENG-0001", 3, 100, -20, "Bad", "Worn", "High", 1),
        ("ENG-0002", 4, 0, 10, "Bad", "Worn", "High", 2),
        ("ENG-0003", 6, 5, 1, "Bad", "Worn", "High", 1),
    ]


def test_alerts_at_threshold_boundaries(rows_of):
    assert rows_of(
        dashboard.fleet_alerts, columns="alert_name n_engines first_engines"
    ) == [
        ("critical_category", 4, "ENG-0003, ENG-0004, ENG-12345"),
        ("high_risk", 2, None),
        ("low_rul", 5, None),
    ]


def test_rul_histogram_bins_include_upper_bound(rows_of):
    assert [row.n_engines for row in rows_of(dashboard.rul_histogram)] == [
        6,
        1,
        0,
        0,
        1,
        0,
    ]


def test_risk_scatter_at_risk_curve_midpoint(rows_of):
    assert rows_of(dashboard.risk_scatter, "engine_id = 1") == [
        (1, "ENG-0001", 50, 50, "Warning", 13)
    ]


def test_health_trend_forward_fills_forecasts(rows_of):
    daily_rows = rows_of(dashboard.health_trend)
    assert len(daily_rows) == 31 and daily_rows[0] == (
        date(2025, 3, 1),
        "03/01",
        1,
        0,
        1,
    )
    assert [daily_rows[i][2:] for i in (1, 28, 29, 30)] == [
        (1, 0, 2),
        (1, 0, 2),
        (0, 1, 2),
        (1, 3, 4),
    ]


def test_completeness_counts_null_and_nan_as_missing_but_not_placeholder_strings(
    rows_of,
):
    expected = [
        ("all", 10, 21, pytest.approx(73.75)),
        ("latest", 8, 17, pytest.approx(73.4375)),
    ]
    assert rows_of(dashboard.forecast_completeness) == expected
