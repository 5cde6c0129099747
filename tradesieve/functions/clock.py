"""Time arithmetic on ``timestamp_ntz`` values.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone,
which shifts values that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_HOUR = 60

_ORIGIN = datetime.min


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, the convention for all stored timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def moment(time: datetime) -> Column:
    """Return ``time`` as a ``timestamp_ntz`` literal."""
    return F.lit(time.isoformat()).cast("timestamp_ntz")


def date_literal(time: datetime) -> Column:
    """Return the date part of ``time`` as a literal."""
    return F.lit(time.date().isoformat()).cast("date")


def load_day() -> Column:
    """Return the date part of ``loaded_at``."""
    return F.col("loaded_at").cast("date")


def rejection_month() -> Column:
    """Return ``rejected_at`` truncated to the first day of the month."""
    return F.trunc(F.col("rejected_at").cast("date"), "month")


def minute_interval(minutes: int) -> Column:
    """Return an interval literal for the given number of minutes."""
    return F.expr(f"INTERVAL {minutes:d} MINUTES")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from ``start`` to ``end``, truncating fractional seconds."""
    return (end - start).cast("bigint")


def period_index(time: Column, length: int = MINUTES_PER_HOUR) -> Column:
    """Return the index of the tumbling window of ``length`` minutes that contains ``time``.

    Grouping by this index and converting once per group is much cheaper than rounding each timestamp.
    """
    return F.call_function(
        "div", seconds_between(moment(_ORIGIN), time), F.lit(length * 60)
    )


def period_start(index: Column, length: int = MINUTES_PER_HOUR) -> Column:
    """Return the start timestamp of the tumbling window at ``index``."""
    return moment(_ORIGIN) + minute_interval(length) * index


def ceil_period_index(time: Column, every: int = MINUTES_PER_HOUR) -> Column:
    """Return the index of the first tumbling window that starts at or after ``time``."""
    return period_index(time - F.expr("INTERVAL 1 MICROSECOND"), every) + 1
