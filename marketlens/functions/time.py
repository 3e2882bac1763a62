"""Calendar fields, wall-clock durations and the late-delivery label.

All inputs are ``timestamp_ntz`` (wall-clock, no zone).  Every function
here reads wall-clock fields only, so nothing depends on the session time
zone and a daylight-saving change never shortens or lengthens a day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400.0
SECONDS_PER_HOUR = 3600.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Signed seconds (with microseconds) from ``start`` to ``end``; null if either is null.

    Subtracting two ``timestamp_ntz`` values yields a zone-free day-time
    interval, whose fields (which all carry the sign) are summed exactly in
    decimal.  ``timestamp_diff`` is avoided: it resolves wall-clock times in
    the session zone and so gains or loses an hour across a clock change.
    """
    iv = _col(end) - _col(start)
    secs = (F.extract(F.lit("DAY"), iv) * 86400
            + F.extract(F.lit("HOUR"), iv) * 3600
            + F.extract(F.lit("MINUTE"), iv) * 60
            + F.extract(F.lit("SECOND"), iv))
    return secs.cast("double")


def days_between(start: str | Column, end: str | Column) -> Column:
    """Signed fractional days: 12 hours is 0.5, an earlier end is negative."""
    return seconds_between(start, end) / SECONDS_PER_DAY


def hours_between(start: str | Column, end: str | Column) -> Column:
    return seconds_between(start, end) / SECONDS_PER_HOUR


def day_of_week_sunday0(ts: str | Column) -> Column:
    """Day of week with Sunday 0 and Saturday 6 (Spark's ``dayofweek`` starts at 1)."""
    return F.dayofweek(_col(ts)) - 1


def calendar_columns(ts: str | Column, prefix: str = "purchase") -> list[Column]:
    """Year, month (1-12), day of week (Sunday 0) and hour (0-23) of a timestamp."""
    t = _col(ts)
    return [
        F.year(t).alias(f"{prefix}_year"),
        F.month(t).alias(f"{prefix}_month"),
        day_of_week_sunday0(t).alias(f"{prefix}_day_of_week"),
        F.hour(t).alias(f"{prefix}_hour"),
    ]


def promised_delivery_days(purchase: str | Column = "order_purchase_timestamp",
                           estimate: str | Column = "order_estimated_delivery_date") -> Column:
    """Estimated delivery minus purchase time, in fractional, signed days."""
    return days_between(purchase, estimate)


def late_label(delivered: str | Column = "order_delivered_customer_date",
               estimated: str | Column = "order_estimated_delivery_date") -> Column:
    """Null when undelivered; 1 when delivered strictly after the estimate; else 0.

    Full timestamps are compared, so one second past a midnight estimate is
    late and an exact tie is on time.  A delivered order without an estimate
    is 0 (a plain ``cast`` of the comparison would make it null).
    """
    d, e = _col(delivered), _col(estimated)
    return (F.when(d.isNull(), F.lit(None).cast("int"))
            .when(d > e, F.lit(1))
            .otherwise(F.lit(0)))
