"""Column expressions used across jobs. All are built-in Spark functions, so
they stay inside whole-stage code generation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floor of the change timestamp: a missing creation or update time counts as this.
CHANGE_TIME_FLOOR = "2001-01-01 00:00:00"


def as_date(day: dt.date | str) -> dt.date:
    """A date parameter given as a date or as ISO text."""
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(day)


def as_timestamp(ts: dt.datetime | str) -> dt.datetime:
    """A UTC timestamp parameter given as a datetime or as ISO text."""
    value = ts if isinstance(ts, dt.datetime) else dt.datetime.fromisoformat(ts)
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def previous_day(run_date: dt.date | str) -> dt.date:
    """The snapshot day a run publishes: the calendar day before the run date."""
    return as_date(run_date) - dt.timedelta(days=1)


def ts_literal(ts: dt.datetime | str) -> Column:
    """A timestamp literal for an absolute instant, independent of the session time zone."""
    value = as_timestamp(ts)
    micros = (value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def upper_is(col: Column, text: str) -> Column:
    """Case-insensitive equality of a text column with ``text`` (NULL stays NULL)."""
    return F.upper(col) == F.lit(text.upper())


def guarded_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as double, 0 when the numerator is 0.

    Only the numerator is guarded: a zero denominator with a non-zero
    numerator is a data error and raises under ANSI division.
    """
    return (F.when(numerator == 0, F.lit(0.0))
            .otherwise(numerator.cast("double") / denominator.cast("double")))


def change_time(updated: Column, created: Column, floor: str = CHANGE_TIME_FLOOR) -> Column:
    """Later of the update and creation times, each defaulting to ``floor``.

    Both defaults are needed: with one side NULL, an older other side is also
    raised to the floor.
    """
    floor_ts = ts_literal(floor)
    return F.greatest(F.coalesce(updated, floor_ts), F.coalesce(created, floor_ts))


def date_key(col: Column) -> Column:
    """A date as eight digits, yyyyMMdd."""
    return F.date_format(col, "yyyyMMdd")


def elapsed_minutes(now: Column, ts: Column) -> Column:
    """Minutes from ``ts`` to ``now`` as a double."""
    return (F.unix_micros(now) - F.unix_micros(ts)).cast("double") / F.lit(60_000_000.0)


def id_text(col: Column) -> Column:
    """An integral id as plain decimal text (no sign padding, no scale)."""
    return col.cast("long").cast("string")


def text_date_default(col: Column, text: str, pattern: str = "dd-MMM-yyyy") -> Column:
    """``col``, or the date written as ``text`` in ``pattern`` when it is NULL."""
    return F.coalesce(col, F.to_date(F.lit(text), pattern))
