"""Counts per key kept up to date as files arrive, with late rows counted in their own bucket.

Each micro-batch is reduced to one count per key and appended to a partial-count table under
its batch id. The current counts are the sum of all partials, with a replayed batch's
duplicate rows removed by (batch id, key). No streaming state store is needed, so rows arriving
arbitrarily late still land in their own hour without any watermark, and nothing is ever
rewritten. ``compact_counts`` folds the partials into a snapshot from time to time; readers then
combine the latest snapshot with the partials of later batches only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwise.functions.temporal import hour_start
from pedalwise.plans.silver import silver_rentals, silver_sessions
from pedalwise.sources.layers import OutputArea
from pedalwise.streaming.ingest import raw_file_stream


def maintain_counts(stream: DataFrame, keys: Sequence[Column], count_name: str, partials_path: str,
                    checkpoint: str) -> None:
    """Append per-batch counts of ``stream`` by ``keys`` to ``partials_path`` until caught up."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
         .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("append").parquet(partials_path))

    query = (stream.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _snapshot_area(spark: SparkSession, partials_path: str) -> OutputArea:
    return OutputArea(spark, f"{partials_path.rstrip('/')}_snapshots")


def _latest_snapshot(spark: SparkSession, partials_path: str) -> tuple[DataFrame | None, int]:
    """The latest compacted snapshot and the last batch it covers (-1 without one)."""
    try:
        snapshot = _snapshot_area(spark, partials_path).read("counts")
    except (LookupError, AnalysisException):
        return None, -1
    through = snapshot.agg(F.max("through_batch")).first()[0]
    return snapshot, -1 if through is None else int(through)


def _folded(spark: SparkSession, partials_path: str, key_names: Sequence[str], count_name: str,
            up_to: int | None = None) -> DataFrame:
    snapshot, through = _latest_snapshot(spark, partials_path)
    partials = spark.read.parquet(partials_path).where(F.col("batch_id") > through)
    if up_to is not None:
        partials = partials.where(F.col("batch_id") <= up_to)
    parts = partials.dropDuplicates(["batch_id", *key_names]).select(*key_names, count_name)
    if snapshot is not None:
        parts = snapshot.select(*key_names, count_name).unionByName(parts)
    return parts.groupBy(*key_names).agg(F.sum(count_name).cast("bigint").alias(count_name))


def current_counts(spark: SparkSession, partials_path: str, key_names: Sequence[str], count_name: str) -> DataFrame:
    """Summed counts per key over all batches, each batch counted once.

    When a compacted snapshot exists, it stands for every batch up to its ``through_batch`` and
    only later partials are added to it.
    """
    return _folded(spark, partials_path, key_names, count_name)


def compact_counts(spark: SparkSession, partials_path: str, key_names: Sequence[str], count_name: str) -> DataFrame:
    """Fold the partials written so far into a new published snapshot; returns its row count.

    The latest batch may still be writing, so only the batches before it are folded. The snapshot
    records the last batch it covers, and readers add all later partials. Nothing is deleted: partials covered by a snapshot can be
    expired by storage retention rules.
    """
    first, latest = spark.read.parquet(partials_path).agg(F.min("batch_id"), F.max("batch_id")).first()
    if first == latest:
        return 0
    up_to = latest - 1
    folded = _folded(spark, partials_path, key_names, count_name, up_to=up_to).withColumn(
        "through_batch", F.lit(up_to).cast("bigint"))
    run = _snapshot_area(spark, partials_path).start_run()
    run.write("counts", folded)
    return run.commit()


def station_departures(spark: SparkSession, folder: str, partials_path: str, checkpoint: str,
                       max_files_per_trigger: int = 1) -> DataFrame:
    """Hourly departures per start station over all rental files seen so far."""
    rentals = silver_rentals(raw_file_stream(spark, folder, "bike_rentals", max_files_per_trigger))
    maintain_counts(rentals, [F.col("station_start_id"),
                              hour_start("start_time").alias("hour_start")],
                    "departures", partials_path, checkpoint)
    return current_counts(spark, partials_path, ["station_start_id", "hour_start"], "departures")


def hourly_device_sessions(spark: SparkSession, folder: str, partials_path: str, checkpoint: str,
                           max_files_per_trigger: int = 1) -> DataFrame:
    """Sessions per (login hour, device type) over all session files seen so far."""
    sessions = silver_sessions(raw_file_stream(spark, folder, "user_session_logs", max_files_per_trigger))
    maintain_counts(sessions, [hour_start("start_time").alias("hour_start"), F.col("device_type")],
                    "sessions", partials_path, checkpoint)
    return current_counts(spark, partials_path, ["hour_start", "device_type"], "sessions")
