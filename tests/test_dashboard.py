import json
from datetime import datetime

import pytest

from onwing.operators.fleet import EngineNotFoundError, FleetFilter, filter_by_engine
from onwing.plans import dashboard, dashboard_sql
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    read_json,
    run_sql,
    write_tables,
)

AS_OF = datetime(2025, 6, 1, 8, 30, 5)


def test_missing_input_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        dashboard.build_fleet_snapshot(spark, tmp_path)


@pytest.mark.parametrize(("category", "term"), [("ALL", ""), ("", "eng-")])
def test_unfiltered_export_preserves_edge_case_strings(
    spark, odd_dir, tmp_path, category, term
):
    exported_df = dashboard.export_fleet(
        spark, odd_dir, tmp_path, category, term, AS_OF
    )
    assert_same_rows(exported_df, run_sql(odd_dir, dashboard_sql.BUILD_FLEET_SNAPSHOT))
    assert [path.name for path in tmp_path.iterdir()] == [
        "engine_data_20250601_083005.csv"
    ]


@pytest.mark.parametrize(
    ("term", "engines"),
    [("%_", {1}), ("ÉTAT", {2}), ("etat", set()), ("unknown", {1, 3})],
)
def test_search_terms_are_literal_and_ignore_case_but_not_accents(
    spark, tmp_path, term, engines
):
    notes = {
        1: {"failure_reason": "100%_done"},
        2: {"health_status": "état"},
        3: {"action_required": "100 done"},
    }
    forecasts = [
        {"forecast_id": n, "engine_id": n, "issued_at": AS_OF, **note}
        for n, note in notes.items()
    ]
    matched_df = dashboard.search_fleet(
        spark, write_tables(tmp_path, forecasts=forecasts), FleetFilter(term=term)
    )
    assert {row.engine_id for row in matched_df.collect()} == engines


def test_filtered_summary_when_no_rows_or_all_rows_match(spark, small_dir):
    no_match_summary = dashboard.filtered_fleet_summary(
        spark, small_dir, FleetFilter(term="no such words")
    ).first()
    assert no_match_summary[1:] == (0, True, 0, 0, 0, 0)
    unfiltered_summary = dashboard.filtered_fleet_summary(
        spark, small_dir, FleetFilter()
    ).first()
    assert unfiltered_summary[1:] == (
        no_match_summary.n_total,
        False,
        None,
        None,
        None,
        None,
    )


def test_summary_json_values_are_rounded(spark, small_dir, tmp_path):
    summary = dashboard.fleet_summary(spark, small_dir, tmp_path).first()
    saved_summary = read_json(tmp_path / "summary.json")
    assert (saved_summary["mean_risk_pct"], saved_summary["rmse"]) == (
        round(summary.mean_risk_pct, 2),
        round(summary.rmse, 4),
    )


def test_engine_lookup_by_display_id(spark, tmp_path):
    forecast = {
        "forecast_id": 1,
        "engine_id": 7,
        "issued_at": AS_OF,
        "flight_cycle_number": "90",
        "predicted_rul": 40,
    }
    advice = {
        "tier": "Critical",
        "reason": "Worn",
        "advice": "Ground it",
        "checklist": ["Inspect"],
    }
    data_dir = write_tables(tmp_path, forecasts=[forecast], advice_texts=[advice])
    engine = dashboard.look_up_engine(spark, data_dir, "ENG-0007")
    assert (engine["failure_reason"], engine["priority_score"]) == ("Worn", 159)
    assert engine["recommended_actions"] == ["Inspect"]
    assert engine["risk_factors"] == [
        "73.1% risk of failure",
        "90 cycles flown",
        "40.0 cycles of life remaining",
    ]
    with pytest.raises(EngineNotFoundError):
        dashboard.look_up_engine(spark, data_dir, "ENG-7")


def test_engine_lookup_uses_predicate_pushdown(spark, small_dir):
    engine_df = filter_by_engine(
        spark.read.parquet(f"{small_dir}/forecasts.parquet"), "ENG-0007"
    )
    assert "EqualTo(engine_id,7)" in get_physical_plan(engine_df)


def test_risk_distribution_uses_partial_aggregation_and_column_pruning(
    spark, small_dir
):
    plan = get_physical_plan(dashboard.risk_distribution(spark, small_dir))
    assert "partial_max_by" in plan
    assert "failure_reason" not in plan
