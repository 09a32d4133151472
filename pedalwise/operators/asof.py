"""As-of lookup: for each event, the best matching record at or before its time, per key.

Spark has no as-of join. This one is built from windows and equi-joins in two levels so that
no single key (a heavy rider, say) has to be sorted in one task:

1. Within each (key, time bucket), events and records are interleaved by time and a running
   minimum of the record's rank picks the best record seen so far.
2. Across buckets, records are first reduced to the best one per (key, bucket); a running
   minimum over the (key, bucket) grid, excluding the current bucket, gives the best record of
   any earlier bucket. Per key this grid has at most one row per bucket, however many events
   the key has.

The final answer is the better of the two. ``rank`` must be a struct whose minimum is the best
record; its first field should order by time, latest first, for "most recent" semantics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalwise.functions.temporal import epoch_micros, hour_start


def _bucket(c: Column, unit: str) -> Column:
    if unit == "hour":
        return hour_start(c)
    if unit == "day":
        return F.to_date(c)
    return F.date_trunc(unit, c)


def asof_lookup(events: DataFrame, records: DataFrame, key: str, event_time: str,
                record_time: str, rank: Column, bucket_unit: str = "hour") -> DataFrame:
    """Append ``_best``: the minimum ``rank`` among records with the same key at or before the event.

    ``events`` keep all their columns and rows (repeats included); events with a NULL key or
    time get NULL. ``rank`` is evaluated over ``records``.
    """
    ev_cols = events.columns
    ev = (events.withColumn("_t", F.col(event_time))
                .withColumn("_bucket", _bucket(F.col(event_time), bucket_unit))
                .withColumn("_k", F.col(key)))
    rec = (records.where(F.col(key).isNotNull() & F.col(record_time).isNotNull())
                  .select(F.col(key).alias("_k"), F.col(record_time).alias("_t"),
                          _bucket(F.col(record_time), bucket_unit).alias("_bucket"),
                          rank.alias("_rank")))
    rank_type = rec.schema["_rank"].dataType

    # Level 1: inside each (key, bucket), records sort before events at the same instant.
    tagged_ev = ev.withColumn("_is_event", F.lit(1)).withColumn("_rank", F.lit(None).cast(rank_type))
    tagged_rec = rec.withColumn("_is_event", F.lit(0))
    for c in ev_cols:
        if c not in tagged_rec.columns:
            tagged_rec = tagged_rec.withColumn(c, F.lit(None).cast(events.schema[c].dataType))
    # Both levels are keyed by (key, bucket). The grid below needs fewer columns than the
    # window, so the planner reads the inputs a second time for it instead of sharing this
    # shuffle; that re-read of a few narrow columns is cheaper at scale than writing the whole
    # interleaved table to a checkpoint.
    both = tagged_ev.unionByName(tagged_rec.select(*tagged_ev.columns)).repartition("_k", "_bucket")
    running = (Window.partitionBy("_k", "_bucket").orderBy("_t", "_is_event")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    in_bucket = (both.withColumn("_in_bucket", F.min("_rank").over(running))
                     .where(F.col("_is_event") == 1))

    # Level 2: best record of every earlier bucket, on a (key, bucket) grid.
    grid = (both.where(F.col("_k").isNotNull())
            .groupBy("_k", "_bucket")
            .agg(F.min("_rank").alias("_bucket_best"), F.max("_is_event").alias("_has_event")))
    earlier = (Window.partitionBy("_k").orderBy("_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    prior = (grid.withColumn("_prior", F.min("_bucket_best").over(earlier))
                 .where(F.col("_has_event") == 1)
                 .select("_k", "_bucket", "_prior"))

    joined = in_bucket.join(prior, ["_k", "_bucket"], "left")
    best = F.least(F.col("_in_bucket"), F.col("_prior"))
    return joined.select(*[F.col(c) for c in ev_cols], best.alias("_best"))


def latest_first(ts: str | Column, *tiebreaks: Column) -> Column:
    """Rank struct for :func:`asof_lookup`: the latest time first, then ``tiebreaks`` ascending."""
    micros = epoch_micros(ts)
    fields: Sequence[Column] = [(-micros).alias("neg_time"), *tiebreaks]
    return F.struct(*fields)
