"""Grouping helpers: keep-one-per-key, counts, exact means, distinct counts, grand totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalwise.session import checkpoint_root


def distinct_on(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep one whole row per key: the first under ``order_by``.

    The order must be total for the result to be repeatable; ``dropDuplicates`` keeps an
    arbitrary row and is not.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return (df.withColumn("_keep_rank", F.row_number().over(w))
              .where(F.col("_keep_rank") == 1).drop("_keep_rank"))


def group_count(df: DataFrame, keys: Sequence[str | Column], column: str | None = None,
                alias: str = "count") -> DataFrame:
    """``COUNT(*)`` or ``COUNT(column)`` per group; NULL keys form their own group."""
    measure = F.count(F.lit(1)) if column is None else F.count(F.col(column))
    return df.groupBy(*keys).agg(measure.alias(alias))


def group_avg_rounded(df: DataFrame, keys: Sequence[str | Column], column: str, places: int = 2,
                      alias: str = "average") -> DataFrame:
    """Mean of ``column`` per group, rounded half away from zero to ``places`` decimals.

    The mean is taken over a decimal copy of the values, so ties such as 1.005 round up as
    written rather than as their nearest binary double. For durations, prefer the exact
    microsecond form in ``functions.temporal.rounded_mean_minutes``.
    """
    exact = F.avg(F.col(column).cast("decimal(38,12)"))
    return df.groupBy(*keys).agg(F.round(exact, places).cast("double").alias(alias))


def group_count_distinct(df: DataFrame, keys: Sequence[str | Column], column: str,
                         alias: str = "distinct_count") -> DataFrame:
    """Exact count of distinct non-NULL values per group."""
    return df.groupBy(*keys).agg(F.count_distinct(F.col(column)).alias(alias))


def with_grand_total(df: DataFrame, column: str, alias: str = "grand_total") -> DataFrame:
    """Append the sum of ``column`` over all rows as a column.

    The total is a one-row aggregate joined back by broadcast, so no step gathers the rows
    into a single partition (a window without partitioning would). ``df`` is checkpointed first
    (to the session's checkpoint folder) so that it is computed once for both uses.
    """
    checkpoint_root(df.sparkSession)
    df = df.checkpoint()
    total = df.agg(F.sum(column).alias(alias)).withColumn("_total_key", F.lit(0))
    return (df.withColumn("_total_key", F.lit(0))
              .join(F.broadcast(total), "_total_key").drop("_total_key"))


def share_pct(part: Column | str, whole: Column | str) -> Column:
    """``part / whole * 100`` as a double, NULL when ``whole`` is 0 or NULL."""
    part = F.col(part) if isinstance(part, str) else part
    whole = F.col(whole) if isinstance(whole, str) else whole
    return F.when(whole != 0, part.cast("double") / whole.cast("double") * F.lit(100.0))
