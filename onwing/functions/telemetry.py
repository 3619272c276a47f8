"""Health codes and lifecycle stages derived from a single reading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, when

from onwing.schema import HEALTH_CODE, STATE

# Ordinal encoding of the health states reported by inspectors. Any other value is treated as degraded.
HEALTH_CODES = {"critical": 0, "degraded": 1, "healthy": 2}
UNKNOWN_HEALTH_CODE = HEALTH_CODES["degraded"]

# Lifecycle stages and their inclusive upper bounds, as fractions of an engine's observed life.
LIFECYCLE_STAGES = {"Early": 0.25, "Mid_Early": 0.5, "Mid_Late": 0.75, "Late": 1.0}


def health_code() -> Column:
    """Encode ``health_state`` as an ordinal code, using exact string matching."""
    cases = " ".join(
        f"WHEN '{state}' THEN {code}" for state, code in HEALTH_CODES.items()
    )
    return expr(f"CASE {STATE} {cases} ELSE {UNKNOWN_HEALTH_CODE} END")


def with_health_code(readings: DataFrame) -> DataFrame:
    """Add a ``health_code`` column, or return the input unchanged if it has no health state column."""
    return (
        readings.withColumn(HEALTH_CODE, health_code())
        if STATE in readings.columns
        else readings
    )


def lifecycle_stage(life_fraction: Column) -> Column:
    """Map a life fraction in (0, 1] to its lifecycle stage. Values outside that range map to null."""
    stage = when(life_fraction <= 0, lit(None).cast("string"))
    for name, upper_bound in LIFECYCLE_STAGES.items():
        stage = stage.when(life_fraction <= upper_bound, name)
    return stage
