"""Column expressions shared by the analytics tables.

All of these are built from Spark's own functions, so they stay inside
whole-stage code generation; none needs a Python UDF.

Time differences count *unit boundaries crossed* (23:59:59.9 to
00:00:00.1 is one day, one hour and one second), computed on epoch
milliseconds so the answer does not depend on the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double; NULL on a NULL or zero divisor."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def conversion_rate(
    numerator: Column | str, denominator: Column | str, decimal_places: int = 2
) -> Column:
    """Rounded percentage ``numerator / denominator * 100``.

    NULL on a zero or NULL denominator and not capped at 100.  Rounds half
    away from zero.
    """
    return F.round(safe_divide(numerator, denominator) * F.lit(100.0), decimal_places)


def growth_rate(current: Column | str, previous: Column | str) -> Column:
    """``(current - previous) / previous * 100``, unrounded; NULL on a NULL or zero base."""
    cur, prev = col(current).cast("double"), col(previous).cast("double")
    return F.try_divide(cur - prev, prev) * F.lit(100.0)


def _unit_index(ts: Column | str, unit_ms: int) -> Column:
    return F.floor(F.unix_millis(col(ts)) / F.lit(unit_ms)).cast("long")


def day_index(ts: Column | str) -> Column:
    """Days since 1970-01-01 of a UTC timestamp."""
    return _unit_index(ts, MS_PER_DAY)


def hour_index(ts: Column | str) -> Column:
    return _unit_index(ts, MS_PER_HOUR)


def second_index(ts: Column | str) -> Column:
    return _unit_index(ts, MS_PER_SECOND)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Calendar-day boundaries (UTC) crossed from ``start`` to ``end``."""
    return day_index(end) - day_index(start)


def hours_between(start: Column | str, end: Column | str) -> Column:
    return hour_index(end) - hour_index(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return second_index(end) - second_index(start)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(day_index(ts).cast("int"))


def month_start_date(ts: Column | str) -> Column:
    """First day of the UTC month of a timestamp, as a date."""
    return F.trunc(utc_date(ts), "month")


def _day_to_timestamp(days: Column) -> Column:
    return F.timestamp_seconds(days.cast("long") * F.lit(86_400))


def month_start(ts: Column | str) -> Column:
    """First instant of the UTC month of a timestamp, as a timestamp."""
    return _day_to_timestamp(F.unix_date(month_start_date(ts)))


def week_start(ts: Column | str) -> Column:
    """Monday 00:00 UTC of the week of a timestamp, as a timestamp.

    Day 0 of the epoch was a Thursday, so a day index ``d`` lies
    ``(d + 3) mod 7`` days after its Monday.
    """
    d = day_index(ts)
    return _day_to_timestamp(d - F.pmod(d + F.lit(3), F.lit(7)))


def epoch_millis_to_timestamp(ms: Column | str) -> Column:
    """UTC timestamp of epoch milliseconds, milliseconds kept."""
    return F.timestamp_millis(col(ms))


def threshold_ladder(
    value: Column | str, steps: Sequence[tuple[float, str]], otherwise: str
) -> Column:
    """Searched CASE: the first ``(threshold, label)`` with ``value >= threshold`` wins.

    A NULL value falls through to ``otherwise``.
    """
    v = col(value)
    expr = None
    for threshold, label in steps:
        expr = (F.when if expr is None else expr.when)(v >= F.lit(threshold), F.lit(label))
    return expr.otherwise(F.lit(otherwise)) if expr is not None else F.lit(otherwise)


def conditional_sum(predicate: Column, value: Column | str) -> Column:
    """Sum of ``value`` over rows matching ``predicate``; other rows add 0."""
    return F.sum(F.when(predicate, col(value)).otherwise(F.lit(0)))


def conditional_count_distinct(predicate: Column, value: Column | str) -> Column:
    """Exact distinct count of ``value`` over rows matching ``predicate``."""
    return F.count_distinct(F.when(predicate, col(value)))
