"""Per-line delivery flags, as every delivery KPI uses them.

Statuses are compared exactly: 'late delivery' or 'Late delivery ' is not
late.  A NULL condition counts as unmet (flag 0) but the line stays in every
denominator.  The three measures are kept apart on purpose: on-time reads
the days and includes cancelled lines, OTIF excludes cancelled lines, and
"late" reads the status rather than the days.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delivery status labels of the source system.
LATE = "Late delivery"
ADVANCE = "Advance shipping"
ON_TIME = "Shipping on time"
CANCELED = "Shipping canceled"
DELIVERED_STATUSES = (LATE, ADVANCE, ON_TIME)
KNOWN_STATUSES = (LATE, ADVANCE, ON_TIME, CANCELED)

REAL = "days_for_shipping_real"
SCHEDULED = "days_for_shipping_scheduled"
STATUS = "delivery_status"


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def delay_days(real: str = REAL, scheduled: str = SCHEDULED) -> Column:
    """Real minus scheduled transit days; NULL when either is NULL."""
    return (F.col(real) - F.col(scheduled)).cast("int")


def is_on_time(real: str = REAL, scheduled: str = SCHEDULED) -> Column:
    return _flag(F.col(real) <= F.col(scheduled))


def is_otif(real: str = REAL, scheduled: str = SCHEDULED, status: str = STATUS) -> Column:
    return _flag((F.col(real) <= F.col(scheduled)) & (F.col(status) != F.lit(CANCELED)))


def is_late(status: str = STATUS) -> Column:
    return _flag(F.col(status) == F.lit(LATE))


def is_cancelled(status: str = STATUS) -> Column:
    return _flag(F.col(status) == F.lit(CANCELED))


def flag_columns(real: str = REAL, scheduled: str = SCHEDULED, status: str = STATUS) -> dict[str, Column]:
    """All five per-line measures, keyed by their output names."""
    return {
        "delay_days": delay_days(real, scheduled),
        "is_on_time": is_on_time(real, scheduled),
        "is_otif": is_otif(real, scheduled, status),
        "is_late": is_late(status),
        "is_cancelled": is_cancelled(status),
    }
