"""Parsing of the text columns found in raw tables: coordinates, mixed dates, ISO timestamps.

Patterns are anchored with ``\\z`` (true end of input): Java's ``$`` would also accept a
trailing newline. Every parse uses a ``try_`` form, so unreadable text becomes NULL instead of
failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pedalwise.functions._util import col

# Coordinates: only ASCII digits, '.' and '-'.
COORDINATE_PATTERN = r"^[0-9.-]+\z"
# Dates as users type them: ISO year-month-day or French day/month/year.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
FRENCH_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
# ISO-8601 date, optionally followed by a space or 'T' and a time with up to six fractional digits.
ISO_TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)?\z")


def parse_coordinate(c: Column | str, precision: int = 18, scale: int = 8) -> Column:
    """Text made only of digits, '.' and '-' as ``DECIMAL(precision, scale)``, else NULL.

    The cast rounds half up to ``scale`` places. Text that passes the pattern but is not a
    number ('1.2.3', '-') or does not fit the precision also gives NULL.
    """
    c = col(c)
    return F.when(c.rlike(COORDINATE_PATTERN), c.try_cast(f"decimal({precision},{scale})"))


def parse_mixed_date(c: Column | str) -> Column:
    """Exactly ``YYYY-MM-DD`` or ``DD/MM/YYYY`` as a date; impossible dates and other text give NULL."""
    c = col(c)
    return (F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
            .when(c.rlike(FRENCH_DATE_PATTERN), F.try_to_date(c, "dd/MM/yyyy")))


def extract_year_text(c: Column | str, from_end: bool = False) -> Column:
    """The first (or last) four characters as an integer, NULL when they are not a number."""
    c = col(c)
    part = F.right(c, F.lit(4)) if from_end else F.left(c, F.lit(4))
    return part.try_cast("int")


def iso_timestamp(c: Column | str) -> Column:
    """ISO-8601 text (date, optional ' ' or 'T' time, up to 6 fractional digits) as TIMESTAMP_NTZ.

    Already typed timestamps pass through. Any other text, including impossible dates, is NULL.
    """
    c = col(c)
    return F.when(c.cast("string").rlike(ISO_TIMESTAMP_PATTERN),
                  c.cast("string").try_cast("timestamp_ntz"))


def to_day(c: Column | str) -> Column:
    """Calendar day of an ISO timestamp or date text, or of a typed timestamp."""
    return iso_timestamp(c).cast("date")
