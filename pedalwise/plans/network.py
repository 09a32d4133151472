"""The station network: trip flows between stations and a random-walk importance ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwise.operators.graph import flow_rank
from pedalwise.plans import silver
from pedalwise.sources.tables import RawTables


def station_flow_rank(spark: SparkSession, rentals: DataFrame) -> DataFrame:
    """Station importance from trips: PageRank over trip counts between stations."""
    edges = (rentals.where(F.col("station_start_id").isNotNull() & F.col("station_end_id").isNotNull())
             .groupBy(F.col("station_start_id").alias("src"), F.col("station_end_id").alias("dst"))
             .agg(F.count(F.lit(1)).alias("weight")))
    ranks = flow_rank(spark, edges)
    return ranks.select(F.col("node").alias("station_id"), F.col("rank").alias("flow_rank"))


def station_rebalancing_needs(rentals: DataFrame) -> DataFrame:
    """Departures, arrivals and net inflow per station and hour of day, to plan bike moves.

    Each trip yields a departure event (start station, hour of its start) and an arrival event
    (end station, hour of its end); both come out of one scan through ``stack`` and are counted in
    one grouping, whose partial aggregation pre-sums hot stations in every task. Events without a
    station are left out. One row per (station_id, hour) with any event; net_inflow is arrivals
    minus departures (negative: the station empties at that hour).
    """
    events = rentals.select(F.expr(
        "stack(2, station_start_id, hour(start_time), 1, 0, station_end_id, hour(end_time), 0, 1) "
        "AS (station_id, hour, departure, arrival)"))
    return (events.where(F.col("station_id").isNotNull())
            .groupBy("station_id", "hour")
            .agg(F.sum("departure").cast("bigint").alias("departures"),
                 F.sum("arrival").cast("bigint").alias("arrivals"))
            .withColumn("net_inflow", F.col("arrivals") - F.col("departures")))


def run_station_rebalancing_needs(spark: SparkSession, source: str) -> DataFrame:
    return station_rebalancing_needs(silver.silver_rentals(RawTables(spark, source).bike_rentals))


def run_station_flow_rank(spark: SparkSession, source: str) -> DataFrame:
    return station_flow_rank(spark, silver.silver_rentals(RawTables(spark, source).bike_rentals))


# --- reference SQL (DuckDB) --------------------------------------------------------------------

STATION_REBALANCING_NEEDS_SQL = silver.with_ctes(silver.SILVER_RENTALS_CTE) + """
SELECT station_id, CAST(hour AS INTEGER) AS hour, CAST(SUM(departure) AS BIGINT) AS departures,
       CAST(SUM(arrival) AS BIGINT) AS arrivals, CAST(SUM(arrival) - SUM(departure) AS BIGINT) AS net_inflow
FROM (SELECT station_start_id AS station_id, hour(start_time) AS hour, 1 AS departure, 0 AS arrival FROM silver_rentals
      UNION ALL
      SELECT station_end_id, hour(end_time), 0, 1 FROM silver_rentals)
WHERE station_id IS NOT NULL GROUP BY ALL"""
