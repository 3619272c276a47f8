"""Business rules that derive risk, priority and urgency from the predicted remaining useful life (RUL)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import ceil, exp, floor, greatest, least, lit, when

SAFE, WARNING, CRITICAL = RISK_CATEGORIES = ("Safe", "Warning", "Critical")

# Maintenance policy thresholds. Risk is in percent; RUL and age are in flight cycles.
SAFE_MAX_RISK = 33
WARNING_MAX_RISK = 66
HIGH_PRIORITY_RISK = 70
HIGH_PRIORITY_RUL = 50
MEDIUM_PRIORITY_RISK = 40
MEDIUM_PRIORITY_RUL = 100
MEDIUM_PRIORITY_AGE = 400
CYCLES_PER_DAY = 2


@dataclass(frozen=True)
class RiskCurve:
    """A logistic curve that maps RUL to failure probability, equal to 0.5 at ``threshold`` cycles."""

    threshold: float = 50.0
    steepness: float = 0.1

    def probability(self, rul: Column) -> Column:
        return 1 / self._inverse_probability(rul)

    def percent(self, rul: Column) -> Column:
        return 100 / self._inverse_probability(rul)

    def health_status(self, rul: Column) -> Column:
        return when(rul > self.threshold, "Good").otherwise("Bad")

    def _inverse_probability(self, rul: Column) -> Column:
        return 1 + exp(self.steepness * (rul - self.threshold))


def risk_category(risk_pct: Column) -> Column:
    return (
        when(risk_pct <= SAFE_MAX_RISK, SAFE)
        .when(risk_pct <= WARNING_MAX_RISK, WARNING)
        .otherwise(CRITICAL)
    )


def diagnosis_tier(risk_pct: Column) -> Column:
    """Return the tier of the predefined diagnosis. Uses the priority thresholds, not the category thresholds."""
    return (
        when(risk_pct > HIGH_PRIORITY_RISK, CRITICAL)
        .when(risk_pct > MEDIUM_PRIORITY_RISK, WARNING)
        .otherwise(SAFE)
    )


def is_high_priority(risk_pct: Column, rul: Column) -> Column:
    return (risk_pct > HIGH_PRIORITY_RISK) | (rul < HIGH_PRIORITY_RUL)


def maintenance_priority(risk_pct: Column, rul: Column, age: Column) -> Column:
    is_medium = (
        (risk_pct > MEDIUM_PRIORITY_RISK)
        | (rul < MEDIUM_PRIORITY_RUL)
        | (age > MEDIUM_PRIORITY_AGE)
    )
    return (
        when(is_high_priority(risk_pct, rul), "High")
        .when(is_medium, "Medium")
        .otherwise("Low")
    )


def days_until_failure(risk_pct: Column, rul: Column) -> Column:
    """Estimate the whole days until failure, with a minimum of 1. A risk of 100% halves the estimate."""
    return greatest(lit(1), _truncate(rul / CYCLES_PER_DAY * (1 - risk_pct / 200)))


def priority_score(risk_pct: Column, rul: Column) -> Column:
    """Return an urgency score for ranking, which increases with risk and decreases with RUL."""
    return _truncate(risk_pct + (100 - rul / 3))


def confidence(risk_pct: Column) -> Column:
    """Return the heuristic confidence score shown on the detail page. It is not a statistical measure."""
    return least(lit(100.0), 60 + risk_pct / 2)


def _truncate(value: Column) -> Column:
    """Truncate towards zero. Unlike a cast, this does not raise an overflow error on very large values."""
    return when(value < 0, ceil(value)).otherwise(floor(value))
