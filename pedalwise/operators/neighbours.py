"""Neighbouring rows in a time-ordered sequence per key, however many rows one key has."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_next(df: DataFrame, key: str, day: Column, order: Sequence[Column], following: Column) -> DataFrame:
    """Append ``_next``: the value of the struct ``following`` in the key's next row under ``order``.

    ``order`` must sort by ``day`` first. Rows are ordered within each (key, day); only a day's last row
    looks for the first row of the key's next day with rows. So a busy key is spread over as many tasks as it has
    days, and no window holds more than a day's rows or one row per day. The last row of a key has NULL.
    """
    placed = df.withColumns({"_day": day, "_following": following}).repartition(key, "_day")
    within = Window.partitionBy(key, "_day").orderBy(*order)
    ranked = placed.withColumns({"_in_day": F.lead("_following").over(within), "_place": F.row_number().over(within)})
    firsts = ranked.where("_place = 1").select(F.col(key).alias("_key"), F.col("_day").alias("_first_day"), "_following")
    days = Window.partitionBy("_key").orderBy("_first_day")
    after = firsts.select("_key", F.col("_first_day").alias("_of_day"), F.lead("_following").over(days).alias("_later"))
    joined = ranked.join(after, (F.col(key) == F.col("_key")) & (F.col("_day") == F.col("_of_day")), "left")
    return joined.select(*df.columns, F.coalesce("_in_day", "_later").alias("_next"))


def with_before(df: DataFrame, key: str, at: str, aggregate: Callable[[str], Column], value: str,
                descending: bool = False) -> DataFrame:
    """Append ``aggregate`` of ``value`` over the key's rows before each row in the order of timestamp ``at``.

    The result comes in two parts, which the caller combines: ``_today`` for earlier rows of the same day and
    ``_other_days`` for the days before; each is NULL where there are none. As in ``with_next``, a busy key is spread
    over its days. ``descending`` turns the order around. A key must not have two rows with the same ``at``.
    """
    sort = F.desc if descending else F.asc
    placed = df.withColumn("_day", F.to_date(at)).repartition(key, "_day")
    within = Window.partitionBy(key, "_day").orderBy(sort(at)).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy("_key").orderBy(sort("_of_day")).rowsBetween(Window.unboundedPreceding, -1)
    days = (placed.groupBy(F.col(key).alias("_key"), F.col("_day").alias("_of_day")).agg(aggregate(value).alias("_whole_day"))
            .select("_key", "_of_day", aggregate("_whole_day").over(across).alias("_other_days")))
    joined = placed.withColumn("_today", aggregate(value).over(within)).join(
        days, (F.col(key) == F.col("_key")) & (F.col("_day") == F.col("_of_day")), "left")
    return joined.select(*df.columns, "_today", "_other_days")
