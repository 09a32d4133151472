"""Durations and time arithmetic on timestamps without time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from pedalwise.functions._util import col

MICROS_PER_MINUTE = 60_000_000
_EPOCH = _dt.datetime(1970, 1, 1)


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a timestamp without time zone."""
    return duration_micros(F.lit(_EPOCH).cast("timestamp_ntz"), ts)


def duration_micros(start: Column | str, end: Column | str) -> Column:
    """Exact elapsed microseconds from ``start`` to ``end`` (negative when ``end`` is earlier).

    Subtracting timestamps without time zone gives their wall-clock distance in any session time
    zone. (``timestamp_diff`` converts both to zoned time first and so jumps at clock changes.)
    """
    seconds = (col(end) - col(start)).cast("interval second").cast("decimal(20,6)")
    return (seconds * F.lit(1_000_000)).cast("bigint")


def total_micros(micros: Column | str) -> Column:
    """Sum of microseconds as a decimal: a few open-ended trips would overflow a 64-bit total."""
    return F.sum(col(micros).cast("decimal(28,0)"))


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Elapsed minutes as a fractional double (150 s gives 2.5); 0 if a time is missing or ``end`` is earlier."""
    return F.greatest(duration_micros(start, end) / F.lit(float(MICROS_PER_MINUTE)), F.lit(0.0))


def hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to its hour, kept without time zone."""
    ts = col(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def add_seconds(ts: Column | str, seconds: Column | str) -> Column:
    """``ts`` plus a whole number of seconds; NULL seconds give NULL, negative ones go back."""
    return F.timestamp_add("SECOND", col(seconds), col(ts))


def exact_mean_minutes(sum_micros: Column | str, rows: Column | str) -> Column:
    """Mean duration in minutes from an exact microsecond total and a row count.

    One correctly rounded division, so the result does not depend on summation order.
    """
    return col(sum_micros) / (col(rows) * F.lit(float(MICROS_PER_MINUTE)))


def rounded_mean_minutes(sum_micros: Column | str, rows: Column | str, places: int = 2) -> Column:
    """Mean duration in minutes rounded half up to ``places`` decimals, computed exactly.

    With S the summed microseconds and n the rows, the result is
    floor((S * 10^p + 30e6 * n) / (60e6 * n)) / 10^p -- integer arithmetic, so no binary
    floating error can move a value across a rounding boundary (1.005 stays 1.01).
    """
    scale = 10 ** places
    s = col(sum_micros).cast("decimal(38,0)")
    n = col(rows).cast("decimal(38,0)")
    numerator = s * F.lit(scale) + n * F.lit(MICROS_PER_MINUTE // 2)
    denominator = n * F.lit(MICROS_PER_MINUTE)
    # Floor division done exactly: the numerator minus its remainder is a multiple of the
    # denominator, so the decimal quotient is a whole number whatever scale Spark keeps.
    whole = (numerator - F.pmod(numerator, denominator)) / denominator
    return whole.cast("double") / F.lit(float(scale))
