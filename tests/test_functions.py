import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from onwing.functions import risk, sql, text
from onwing.functions.telemetry import lifecycle_stage
from onwing.operators.skew import literal_table


def evaluate(spark, expression, values, data_type="double"):
    df = literal_table(spark, [(value,) for value in values], f"x {data_type}")
    return [
        row[0]
        for row in df.select(
            expr(expression) if isinstance(expression, str) else expression
        ).collect()
    ]


@pytest.mark.parametrize(
    ("life", "age", "expected"),
    [
        (0.0, 100, (0.993307, "Bad", "Critical", "High", 1, 199)),
        (43.0, 100, (0.668188, "Bad", "Critical", "High", 14, 152)),
        (44.0, 100, (0.645656, "Bad", "Warning", "High", 14, 149)),
        (50.0, 100, (0.5, "Bad", "Warning", "Medium", 18, 133)),
        (57.0, 100, (0.331812, "Good", "Warning", "Medium", 23, 114)),
        (58.0, 100, (0.310026, "Good", "Safe", "Medium", 24, 111)),
        (120.0, 400, (0.000911, "Good", "Safe", "Low", 59, 60)),
        (120.0, 401, (0.000911, "Good", "Safe", "Medium", 59, 60)),
        (305.0, 0, (0.0, "Good", "Safe", "Low", 152, -1)),
        (1e300, 0, (0.0, "Good", "Safe", "Low", 2**63 - 1, -(2**63))),
    ],
)
def test_risk_rules_at_boundary_values(spark, life, age, expected):
    curve, x = risk.RiskCurve(), col("x")
    risk_pct = curve.percent(x)
    rules = struct(
        F.round(curve.probability(x), 6),
        curve.health_status(x),
        risk.risk_category(risk_pct),
        risk.maintenance_priority(risk_pct, x, lit(age)),
        risk.days_until_failure(risk_pct, x),
        risk.priority_score(risk_pct, x),
    )
    assert evaluate(spark, rules, [life]) == [expected]


def test_clean_label_matches_python_strip_and_title(spark):
    labels = [
        " GOOD ",
        "fair\t",
        "on-watch",
        "état moyen",
        "o'clock",
        "2nd",
        " wide ",
        "ПЛОХО",
        "",
        " \n",
    ]
    cleaned = evaluate(spark, text.clean_label(col("x")), [*labels, None], "string")
    assert cleaned == [*(label.strip().title() for label in labels), "Unknown"]


def test_display_ids_are_zero_padded_without_truncation(spark):
    assert evaluate(spark, text.display_id(col("x")), [7, 123456], "bigint") == [
        "ENG-0007",
        "ENG-123456",
    ]


def test_parse_double_accepts_only_finite_decimal_numbers(spark):
    cases = {
        " +1.5e2 ": 150.0,
        ".5": 0.5,
        "1e999": None,
        "NaN": None,
        "1d": None,
        "0x1p2": None,
        "1\n": None,
        "": None,
    }
    assert evaluate(spark, sql.parse_double("x"), cases, "string") == list(
        cases.values()
    )


def test_numeric_literals_preserve_full_precision(spark):
    values = [0.1 + 0.2, -1e-300, 5e-324, math.inf, -math.inf, None]
    assert evaluate(spark, sql.numbers(values), [0.0]) == [values]


def test_lifecycle_stage_upper_bounds_are_inclusive(spark):
    stages = evaluate(
        spark, lifecycle_stage(col("x")), [0.0, 0.25, 0.26, 0.75, 1.0, 1.5, None]
    )
    assert stages == [None, "Early", "Mid_Early", "Mid_Late", "Late", None, None]
