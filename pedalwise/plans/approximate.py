"""Approximate answers with stated error bounds, for questions that are costly to answer exactly.

* Distinct riders per (day, city): HyperLogLog sketches (``hll_sketch_agg``) at 0.8% relative
  standard error -- a bounded state per group instead of a shuffle of every (group, user). Small
  groups have small sketches.
* Duration quantiles per city: Greenwald-Khanna summaries (``percentile_approx``), whose rank
  error is at most n / accuracy.
* Busiest start stations: frequent-item sketches (``approx_top_k``), shuffling one sketch of fixed
  size per partition however skewed the stations are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwise.plans import silver
from pedalwise.plans.gold import enriched_from_raw
from pedalwise.sources.tables import RawTables

# Each sketch has up to 2**14 registers: a relative standard error of 1.04 / sqrt(2**14).
DISTINCT_LOG2_REGISTERS = 14
QUANTILE_ACCURACY = 10_000
# Stations tracked per sketch: counts are off by at most 0.03% of all rentals.
STATIONS_TRACKED = 10_000


def approx_unique_users_by_city_day(enriched: DataFrame) -> DataFrame:
    """Exact rentals and estimated distinct riders per (day, city), clamped to [1, rentals]."""
    grouped = (enriched.groupBy(F.to_date("start_time").alias("rental_date"), "city_name")
               .agg(F.count(F.lit(1)).alias("rentals"),
                    F.hll_sketch_agg("user_id", DISTINCT_LOG2_REGISTERS).alias("_riders")))
    clamped = F.least(F.col("rentals"), F.greatest(F.lit(1), F.hll_sketch_estimate("_riders")))
    return grouped.select("rental_date", "city_name", "rentals", clamped.cast("bigint").alias("approx_unique_users"))


def approx_duration_quantiles_by_city(enriched: DataFrame) -> DataFrame:
    """Exact rentals and estimated median and 90th percentile minutes per city."""
    q = F.percentile_approx("duration_minutes", [0.5, 0.9], QUANTILE_ACCURACY)
    return (enriched.groupBy("city_name")
            .agg(F.count(F.lit(1)).alias("rentals"), q.alias("_q"))
            .select("city_name", "rentals", F.col("_q")[0].alias("median_minutes"),
                    F.col("_q")[1].alias("p90_minutes")))


def approx_top_start_stations(rentals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest start stations by a one-pass heavy-hitter sketch."""
    top = F.expr(f"approx_top_k(station_start_id, {int(k)}, {STATIONS_TRACKED})")
    return (rentals.where("station_start_id IS NOT NULL").agg(top.alias("_top"))
            .select(F.inline("_top").alias("station_start_id", "approx_departures")))


# --- runners -----------------------------------------------------------------------------------

def run_approx_unique_users_by_city_day(spark: SparkSession, source: str) -> DataFrame:
    return approx_unique_users_by_city_day(enriched_from_raw(RawTables(spark, source)))


def run_approx_duration_quantiles_by_city(spark: SparkSession, source: str) -> DataFrame:
    return approx_duration_quantiles_by_city(enriched_from_raw(RawTables(spark, source)))


def run_approx_top_start_stations(spark: SparkSession, source: str) -> DataFrame:
    return approx_top_start_stations(silver.silver_rentals(RawTables(spark, source).bike_rentals))
