"""Display formats and bands used by the dashboard figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadpulse.functions.codec import as_column

# Speed bands of the velocity gauge (km/h, strict): above 130 warning, above 160 critical.
SPEED_WARNING = 130
SPEED_CRITICAL = 160
# Red zones of the gauges: speed past 130 on the speed gauge, rpm past 6500 on the rpm gauge.
SPEED_RED_ZONE = 130
RPM_RED_ZONE = 6500


def signed(c: Column | str) -> Column:
    """Integer with an explicit sign; zero is written '+0'; NULL stays NULL."""
    c = as_column(c)
    return F.when(c.isNotNull(), F.format_string("%+d", c))


def thousands(c: Column | str) -> Column:
    """Integer with comma thousands groups, e.g. '464,114'."""
    return F.format_number(as_column(c), 0)


def speed_band(c: Column | str, warning: int = SPEED_WARNING, critical: int = SPEED_CRITICAL) -> Column:
    """'critical', 'warning' or 'normal' by strict thresholds; NULL for NULL."""
    c = as_column(c)
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(c > critical, F.lit("critical"))
            .when(c > warning, F.lit("warning"))
            .otherwise(F.lit("normal")))


def red_zone(c: Column | str, threshold: int) -> Column:
    """TRUE past the gauge's red-zone threshold (strict); NULL for NULL."""
    return as_column(c) > F.lit(threshold)
