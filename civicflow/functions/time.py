"""Wall-clock time arithmetic on zone-less timestamps.

All expressions work on ``TIMESTAMP_NTZ`` values and never pass through the
session time zone, so a wait from 02:30 to 04:00 is 1.5 hours on every date.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def ntz_literal(value: str | _dt.datetime) -> Column:
    """A zone-less timestamp literal from ISO text or a naive datetime."""
    text = value.isoformat(sep="T") if isinstance(value, _dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``; the fraction is dropped toward zero."""
    return (end - start).cast("long")


def wait_days(created: Column, closed: Column) -> Column:
    """Wait in fractional days from whole seconds; NULL when either side is NULL."""
    return whole_seconds_between(created, closed) / F.lit(float(SECONDS_PER_DAY))


def wait_hours(created: Column, closed: Column) -> Column:
    """Wait in fractional hours from whole seconds."""
    return whole_seconds_between(created, closed) / F.lit(3600.0)


def monday_weekday(ts: Column) -> Column:
    """Weekday with Monday = 0 and Sunday = 6."""
    return F.weekday(ts)


def time_part_columns(ts: Column, prefix: str) -> list[Column]:
    """Year, month, day of month, hour and weekday (Monday = 0) of a timestamp."""
    return [
        F.year(ts).alias(f"{prefix}_year"),
        F.month(ts).alias(f"{prefix}_month"),
        F.dayofmonth(ts).alias(f"{prefix}_day"),
        F.hour(ts).alias(f"{prefix}_hour"),
        monday_weekday(ts).alias(f"{prefix}_weekday"),
    ]


def calendar_columns(date: Column) -> list[Column]:
    """Calendar attributes of a date: year, month, day, weekday and is_weekend."""
    wd = monday_weekday(date)
    return [
        F.year(date).alias("year"),
        F.month(date).alias("month"),
        F.dayofmonth(date).alias("day"),
        wd.alias("weekday"),
        (wd >= 5).cast("int").alias("is_weekend"),
    ]


def micros_of_second(ts: Column) -> Column:
    """The microseconds within the second of a timestamp (0 to 999,999)."""
    return (F.extract(F.lit("SECOND"), ts) * MICROS_PER_SECOND).cast("long") % MICROS_PER_SECOND


def cursor_text(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` plus ``.ffffff`` only when the microseconds are not zero."""
    whole = F.translate(F.date_trunc("second", ts).cast("string"), " ", "T")
    micros = micros_of_second(ts)
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    return F.when(ts.isNotNull(), F.concat(whole, F.coalesce(fraction, F.lit(""))))


def ntz_to_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a wall-clock timestamp, zone-free."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    second_of_day = F.hour(ts) * 3600 + F.minute(ts) * 60
    return (
        days * MICROS_PER_DAY
        + second_of_day.cast("long") * MICROS_PER_SECOND
        + (F.extract(F.lit("SECOND"), ts) * MICROS_PER_SECOND).cast("long")
    )


def micros_to_ntz(micros: Column) -> Column:
    """Inverse of :func:`ntz_to_micros`."""
    days = F.floor(micros / MICROS_PER_DAY)
    rest = micros - days * MICROS_PER_DAY
    seconds = (rest / F.lit(MICROS_PER_SECOND)).cast("decimal(18,6)")
    return F.expr(_EPOCH) + F.make_dt_interval(days.cast("int"), F.lit(0), F.lit(0), seconds)
