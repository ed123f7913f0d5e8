"""Alert rules and the expected-gear model.

Rules are plain boolean Columns under SQL three-valued logic: a comparison
with NULL is NULL, and a row alerts when the OR of its rules is TRUE. Rules
read only reading fields (speed, rpm, gear and the expected gear derived from
speed), so Catalyst can filter readings before they are joined to the fleet.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# The project's alert limits: strict speed limit in km/h and rpm limit.
SPEED_LIMIT = 200
RPM_LIMIT = 6000
# Expected gear step: one gear per 30 km/h.
GEAR_STEP = 30
# The speed limit of the two-rule variant described in the project's prose.
PROSE_SPEED_LIMIT = 120


def expected_gear(speed: Column | str = "speed", step: int = GEAR_STEP) -> Column:
    """speed / step rounded to the nearest integer, halves away from zero, as INT.

    Not clamped to the gearbox: 0-14 km/h expect gear 0, 225 km/h gear 8.
    """
    speed = F.col(speed) if isinstance(speed, str) else speed
    return F.round(speed / F.lit(float(step))).cast("int")


def overspeed(limit: int = SPEED_LIMIT) -> Column:
    return F.col("speed") > F.lit(limit)


def wrong_gear() -> Column:
    """Gear differs from the expected gear; NULL if either is NULL (not null-safe)."""
    return F.col("gear") != F.col("expected_gear")


def high_rpm(limit: int = RPM_LIMIT) -> Column:
    return F.col("rpm") > F.lit(limit)


def default_rules() -> dict[str, Column]:
    """The three rules the detection stage applies, by name."""
    return {"overspeed": overspeed(), "wrong_gear": wrong_gear(), "high_rpm": high_rpm()}


def prose_rules() -> dict[str, Column]:
    """Variant: speed above 120 or wrong gear, without the rpm rule."""
    return {"overspeed": overspeed(PROSE_SPEED_LIMIT), "wrong_gear": wrong_gear()}


def any_rule(rules: dict[str, Column] | None = None) -> Column:
    """OR of the rules; TRUE exactly when at least one rule is TRUE."""
    rules = default_rules() if rules is None else rules
    return reduce(or_, rules.values())


def fired(rule: Column) -> Column:
    """A rule's result with NULL read as not firing."""
    return F.coalesce(rule, F.lit(False))
