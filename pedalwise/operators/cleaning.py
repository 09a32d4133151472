"""Row filters and column reshaping used by the cleaning jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalwise.functions.parsing import FRENCH_DATE_PATTERN, extract_year_text
from pedalwise.functions.temporal import MICROS_PER_MINUTE, duration_micros


def project_rename(df: DataFrame, mapping: Sequence[tuple[str | Column, str]]) -> DataFrame:
    """Select, order and rename columns: each pair is (source column or expression, output name)."""
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(dst)
                       for src, dst in mapping])


def not_null(cols: Iterable[str]) -> Column:
    """True when every listed column is non-NULL (NaN counts as a value)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def require_not_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows with a NULL in any required column. Unlike ``dropna``, NaN is kept."""
    return df.where(not_null(cols))


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL by a per-column constant, cast to the column's type; empty strings stay."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({
        c: F.coalesce(F.col(c), F.lit(v).cast(types[c])) for c, v in defaults.items() if c in types
    })


def filter_pattern(df: DataFrame, column: str, regex: str) -> DataFrame:
    """Keep rows whose column matches ``regex`` (anchor it yourself); NULL never matches."""
    return df.where(F.col(column).rlike(regex))


def min_duration_condition(start: Column | str, end: Column | str, minutes: float = 2) -> Column:
    """True when both times are present and ``end`` lies at least ``minutes`` after ``start``.

    Compared in exact microseconds, so fractions count: 119.2 s fails and 120 s passes a
    two-minute threshold.
    """
    micros = duration_micros(start, end)
    return micros.isNotNull() & (micros > 0) & (micros >= F.lit(int(minutes * MICROS_PER_MINUTE)))


def filter_min_duration(df: DataFrame, start: str, end: str, minutes: float = 2) -> DataFrame:
    """Keep rows that end after they start and last at least ``minutes``."""
    return df.where(min_duration_condition(start, end, minutes))


def birth_year_condition(c: Column | str, after: int = 1920) -> Column:
    """Text starting with a four-digit year above ``after``, or exactly DD/MM/YYYY with such a year.

    The first form is not end-anchored, so '1985/03/12' passes; the year ``after`` itself fails.
    """
    c = F.col(c) if isinstance(c, str) else c
    leading = c.rlike(r"^[0-9]{4}") & (extract_year_text(c) > F.lit(after))
    french = c.rlike(FRENCH_DATE_PATTERN) & (extract_year_text(c, from_end=True) > F.lit(after))
    return F.coalesce(leading | french, F.lit(False))


def filter_birth_year(df: DataFrame, column: str, after: int = 1920) -> DataFrame:
    return df.where(birth_year_condition(column, after))


_TEXT_LIKE = (T.StringType, T.DateType, T.TimestampType, T.TimestampNTZType)
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)


def select_by_type(df: DataFrame) -> tuple[str, str]:
    """Names of the first text column and the first integer or floating column.

    Inferred dates and timestamps count as text, as a CSV reader that leaves them unparsed would
    see them. Raises ``ValueError`` when either kind is missing.
    """
    text = next((f.name for f in df.schema.fields if isinstance(f.dataType, _TEXT_LIKE)), None)
    number = next((f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)), None)
    if text is None or number is None:
        raise ValueError("the dataset needs both a text column and a numeric column")
    return text, number
