"""Keep the Gold table current as rental batches arrive, merging instead of rebuilding.

Two Parquet tables, both partitioned by day, are kept with Spark's own partition overwrite:

* ``contributions`` holds what each batch adds to each group and rider, in a partition per day and batch;
* ``gold`` holds the finished groups, and only the days that a batch touches are written again, from the
  contributions of those days.

A batch that is replayed after a crash writes the same partitions again, so nothing is lost or counted twice.
Late rentals just touch an older day. Distinct riders and mean durations are exact, because they are computed
from riders and microseconds and never from earlier results. The work per batch grows with the days it touches.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwise.functions.temporal import rounded_mean_minutes, total_micros
from pedalwise.operators.joins import enrich_rentals
from pedalwise.plans.gold import GOLD_COLUMNS, GOLD_KEYS
from pedalwise.plans.silver import silver_rentals
from pedalwise.session import checkpoint_root
from pedalwise.streaming.ingest import raw_file_stream

_GROUP = "city_name STRING, station_name STRING, bike_type STRING, subscription_type STRING"
_CONTRIBUTIONS = (f"{_GROUP}, user_id BIGINT, total_rentals BIGINT, rows BIGINT, sum_micros DECIMAL(38,0), "
                  "rental_date DATE, batch BIGINT")
_GOLD = f"{_GROUP}, total_rentals BIGINT, average_duration_minutes DOUBLE, unique_users BIGINT, rental_date DATE"


class GoldState:
    """The stored Gold table and the contributions behind it, under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.contributions = f"{root.rstrip('/')}/contributions"
        self.stored = f"{root.rstrip('/')}/gold"

    def record(self, enriched: DataFrame, batch_id: int) -> list:
        """Store what a batch of joined rentals contributes; returns the days it touches."""
        checkpoint_root(self.spark)
        added = (enriched.withColumn("rental_date", F.to_date("start_time")).repartition("rental_date")
                 .groupBy(*GOLD_KEYS, "user_id")
                 .agg(F.count("id").alias("total_rentals"), F.count("*").alias("rows"),
                      total_micros("duration_micros").alias("sum_micros"))
                 .withColumn("batch", F.lit(batch_id).cast("long")).checkpoint())
        self._replace(added, self.contributions, ["rental_date", "batch"])
        return [row.rental_date for row in added.select("rental_date").distinct().collect()]

    def refresh(self, days: list) -> None:
        """Write the groups of ``days`` again from all their contributions."""
        if not days:
            return
        folders = [f"{self.contributions}/rental_date={day.isoformat()}" for day in days]
        parts = self.spark.read.schema(_CONTRIBUTIONS).option("basePath", self.contributions).parquet(*folders)
        groups = parts.repartition(len(days), "rental_date").groupBy(*GOLD_KEYS).agg(
            F.sum("total_rentals").alias("total_rentals"), F.sum("rows").alias("rows"),
            F.sum("sum_micros").alias("sum_micros"), F.count_distinct("user_id").alias("unique_users"))
        average = rounded_mean_minutes("sum_micros", "rows").alias("average_duration_minutes")
        self._replace(groups.select(*GOLD_KEYS, "total_rentals", average, "unique_users"), self.stored, ["rental_date"])

    def merge(self, enriched: DataFrame, batch_id: int) -> None:
        """Merge one batch of joined rentals into Gold; merging it again changes nothing."""
        self.refresh(self.record(enriched, batch_id))

    def gold(self) -> DataFrame:
        """The stored Gold table."""
        try:
            return self.spark.read.schema(_GOLD).parquet(self.stored).select(*GOLD_COLUMNS)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            return self.spark.createDataFrame([], _GOLD).select(*GOLD_COLUMNS)

    @staticmethod
    def _replace(df: DataFrame, path: str, partitions: list[str]) -> None:
        """Write ``df`` in place of the partitions it has rows for.

        ``df`` comes dealt out by day before it is grouped, so its rows move once and a day goes into one file.
        """
        (df.write.partitionBy(*partitions).mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").parquet(path))


def merge_rental_stream(spark: SparkSession, folder: str, state_root: str, checkpoint: str,
                        bikes: DataFrame, stations: DataFrame, cities: DataFrame, users: DataFrame,
                        subscriptions: DataFrame, max_files_per_trigger: int = 1) -> DataFrame:
    """Merge every rental file in ``folder`` into the Gold state; returns the stored Gold table.

    The dimension tables are the cleaned Silver tables, fixed for the life of the stream.
    """
    state = GoldState(spark, state_root)
    rentals = silver_rentals(raw_file_stream(spark, folder, "bike_rentals", max_files_per_trigger))

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        state.merge(enrich_rentals(batch, bikes, stations, cities, users, subscriptions), batch_id)

    query = (rentals.writeStream.foreachBatch(merge_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return state.gold()
