"""Sorting with NULLs last, previews and top-k with a stable tie-break."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asc_last(c: str | Column) -> Column:
    """Ascending with NULLs last (SQL databases commonly sort NULLs last; Spark sorts them first)."""
    return F.asc_nulls_last(c) if isinstance(c, str) else c.asc_nulls_last()


def desc_last(c: str | Column) -> Column:
    return F.desc_nulls_last(c) if isinstance(c, str) else c.desc_nulls_last()


def sort_rows(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Ascending sort on several keys, NULLs last. Strings compare by code point."""
    return df.orderBy(*[asc_last(k) for k in keys])


def preview(df: DataFrame, n: int, order_by: Sequence[str | Column]) -> DataFrame:
    """The first ``n`` rows under a total order (a top-n sort, not a full sort)."""
    return df.orderBy(*[asc_last(k) for k in order_by]).limit(n)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_alias: str = "rank") -> DataFrame:
    """The ``k`` first rows under ``order`` with their rank 1..k.

    ``orderBy().limit()`` runs as a per-partition top-k followed by a merge of at most
    k rows per partition, so no full sort or single-partition gather of the input happens.
    The rank is then numbered over the k survivors only.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_alias, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    rank_alias: str = "rank", salt_buckets: int = 32) -> DataFrame:
    """The ``k`` first rows under ``order`` within each group, with their rank.

    Two passes keep a hot group from landing in one task: rows are first cut to the top k
    within (group, salt) buckets, then the at most ``k * salt_buckets`` survivors per group are
    ranked. ``order`` must be total (break ties) for the result to be exact and repeatable.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
    pre = Window.partitionBy(*keys, "_salt").orderBy(*order)
    survivors = (df.withColumn("_salt", salt)
                   .withColumn("_pre_rank", F.row_number().over(pre))
                   .where(F.col("_pre_rank") <= k).drop("_pre_rank", "_salt"))
    w = Window.partitionBy(*keys).orderBy(*order)
    return (survivors.withColumn(rank_alias, F.row_number().over(w).cast("int"))
                     .where(F.col(rank_alias) <= k))
